"""Reference SQL (DuckDB dialect) stating what the data-quality jobs return."""

from tvpulse.plans.viewing_sql import VALID_VIEWING_ROWS

UNMAPPED_APP_NAMES = VALID_VIEWING_ROWS + r"""
SELECT app_name, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(DISTINCT contract) AS BIGINT) AS contracts,
       CAST(SUM(total_duration) AS BIGINT) AS duration, MIN(event_date) AS first_day, MAX(event_date) AS last_day
FROM categorized WHERE category = 'Other' GROUP BY app_name"""

SEARCH_ENTRY_LATENESS = r"""
SELECT event_date, by_month,
       CASE WHEN NOT by_month THEN CAST(date_diff('day', CAST(datetime AS DATE), event_date) AS INTEGER) END AS lateness_days,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM (
    SELECT datetime, length(entry_name) = 6 AS by_month,
           CASE WHEN regexp_full_match(entry_name, '[0-9]{8}') THEN CAST(try_strptime(entry_name, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(entry_name, '[0-9]{6}') THEN CAST(try_strptime(entry_name || '01', '%Y%m%d') AS DATE)
           END AS event_date
    FROM search_log
) t
WHERE event_date IS NOT NULL
GROUP BY 1, 2, 3"""

VIEWING_DUPLICATE_RECORDS = r"""
SELECT _id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT file_name) AS BIGINT) AS files,
       MIN(file_name) AS first_file, MAX(file_name) AS last_file
FROM viewing_log WHERE _id IS NOT NULL GROUP BY _id HAVING COUNT(*) > 1"""
