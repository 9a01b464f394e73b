"""Reference SQL (DuckDB dialect) stating what the viewing jobs return.

Each constant is a complete query over the raw tables registered as views
under their names (``viewing_log``, ``profile_state``). Tests run them in
DuckDB and compare with the Spark jobs.
"""

# Valid viewing rows with their day and category; shared by the queries below.
VALID_VIEWING_ROWS = r"""
WITH flat AS (
    SELECT _id,
           CASE WHEN _source IS NOT NULL THEN _source.Contract ELSE Contract END AS contract,
           CASE WHEN _source IS NOT NULL THEN _source.Mac ELSE Mac END AS mac,
           CASE WHEN _source IS NOT NULL THEN _source.AppName ELSE AppName END AS app_name,
           CAST(CASE WHEN _source IS NOT NULL THEN _source.TotalDuration ELSE TotalDuration END AS BIGINT) AS total_duration,
           CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
                THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS event_date
    FROM viewing_log
), ingest AS (
    SELECT *,
           CASE WHEN event_date IS NULL THEN 'bad_file_name'
                WHEN contract IS NULL AND mac IS NULL AND app_name IS NULL AND total_duration IS NULL THEN 'empty_record'
                ELSE 'ok' END AS status
    FROM flat
), categorized AS (
    SELECT _id, contract, mac, app_name, total_duration, event_date,
           CASE WHEN app_name = 'RELAX' THEN 'Giải Trí'
                WHEN app_name IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET') THEN 'Phim Truyện'
                WHEN app_name = 'CHILD' THEN 'Thiếu Nhi'
                WHEN app_name = 'SPORT' THEN 'Thể Thao'
                WHEN app_name IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus') THEN 'Truyền Hình'
                ELSE 'Other' END AS category
    FROM ingest
    WHERE status = 'ok'
)"""

# Daily profiles (rows mode) of every valid day.
_DAILY_ALL = r""", daily_all AS (
    SELECT contract, event_date,
           CAST(COALESCE(SUM(CASE WHEN category = 'Giải Trí' THEN total_duration END), 0) AS BIGINT) AS entertainment,
           CAST(COALESCE(SUM(CASE WHEN category = 'Phim Truyện' THEN total_duration END), 0) AS BIGINT) AS movies,
           CAST(COALESCE(SUM(CASE WHEN category = 'Thiếu Nhi' THEN total_duration END), 0) AS BIGINT) AS children,
           CAST(COALESCE(SUM(CASE WHEN category = 'Thể Thao' THEN total_duration END), 0) AS BIGINT) AS sports,
           CAST(COALESCE(SUM(CASE WHEN category = 'Truyền Hình' THEN total_duration END), 0) AS BIGINT) AS tv,
           CAST(COUNT(*) AS BIGINT) AS total_devices,
           CAST(COUNT(DISTINCT mac) AS BIGINT) AS distinct_devices
    FROM categorized
    WHERE contract IS NOT NULL
    GROUP BY contract, event_date
)"""

_ACC = r""", acc AS (
    SELECT contract,
           CAST(SUM(entertainment) AS BIGINT) AS entertainment, CAST(SUM(movies) AS BIGINT) AS movies,
           CAST(SUM(children) AS BIGINT) AS children, CAST(SUM(sports) AS BIGINT) AS sports,
           CAST(SUM(tv) AS BIGINT) AS tv,
           CAST(MAX(total_devices) AS BIGINT) AS total_devices,
           CAST(MAX(distinct_devices) AS BIGINT) AS distinct_devices,
           CAST(COUNT(*) AS BIGINT) AS active_days
    FROM daily_all
    WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
    GROUP BY contract
)"""

_LABELS = r"""
           CASE greatest(entertainment, movies, children, sports, tv)
                WHEN entertainment THEN 'Giải Trí' WHEN movies THEN 'Phim Truyện' WHEN children THEN 'Thiếu Nhi'
                WHEN sports THEN 'Thể Thao' ELSE 'Truyền Hình' END AS most_watched,
           COALESCE(NULLIF(concat_ws(', ',
                CASE WHEN entertainment > 0 THEN 'Giải Trí' END, CASE WHEN movies > 0 THEN 'Phim Truyện' END,
                CASE WHEN children > 0 THEN 'Thiếu Nhi' END, CASE WHEN sports > 0 THEN 'Thể Thao' END,
                CASE WHEN tv > 0 THEN 'Truyền Hình' END), ''), 'No watch') AS taste"""

# The content fact over 2022-04-01 .. 2022-04-20, as CTE ``fact``.
_FACT = _DAILY_ALL + _ACC + r""", fact AS (
    SELECT contract, entertainment, movies, children, sports, tv, total_devices, active_days,""" + _LABELS + r"""
    FROM acc
)"""

VIEWING_LOG_INGEST = VALID_VIEWING_ROWS + r"""
SELECT _id, contract, mac, app_name, total_duration, event_date, status FROM ingest"""

CATEGORIZED_VIEWING = VALID_VIEWING_ROWS + r"""
SELECT _id, contract, mac, app_name, total_duration, event_date, category FROM categorized"""

CATEGORY_DISTRIBUTION = VALID_VIEWING_ROWS + r"""
SELECT event_date, category, CAST(COUNT(*) AS BIGINT) AS records FROM categorized GROUP BY event_date, category"""

DAILY_CATEGORY_ACTIVITY = VALID_VIEWING_ROWS + r"""
SELECT event_date, category, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(DISTINCT contract) AS BIGINT) AS contracts, CAST(SUM(total_duration) AS BIGINT) AS duration
FROM categorized GROUP BY event_date, category"""

CONTENT_INTERACTIONS_FACT = VALID_VIEWING_ROWS + _FACT + r"""
SELECT * FROM fact"""

CONTENT_INTERACTIONS_DISTINCT_DEVICES = VALID_VIEWING_ROWS + _DAILY_ALL + _ACC + r"""
SELECT contract, entertainment, movies, children, sports, tv, distinct_devices AS total_devices, active_days,""" + _LABELS + r"""
FROM acc"""

DAILY_PROFILE_STORE = VALID_VIEWING_ROWS + _DAILY_ALL + r"""
SELECT contract, event_date, entertainment, movies, children, sports, tv, total_devices, CAST(1 AS BIGINT) AS active_days
FROM daily_all"""

PROFILE_STATE_UPSERT = VALID_VIEWING_ROWS + _FACT + r"""
SELECT COALESCE(s.contract, f.contract) AS contract,
       CAST(COALESCE(s.entertainment, 0) + COALESCE(f.entertainment, 0) AS BIGINT) AS entertainment,
       CAST(COALESCE(s.movies, 0) + COALESCE(f.movies, 0) AS BIGINT) AS movies,
       CAST(COALESCE(s.children, 0) + COALESCE(f.children, 0) AS BIGINT) AS children,
       CAST(COALESCE(s.sports, 0) + COALESCE(f.sports, 0) AS BIGINT) AS sports,
       CAST(COALESCE(s.tv, 0) + COALESCE(f.tv, 0) AS BIGINT) AS tv,
       CAST(greatest(COALESCE(s.total_devices, 0), COALESCE(f.total_devices, 0)) AS BIGINT) AS total_devices,
       CAST(COALESCE(s.active_days, 0) + COALESCE(f.active_days, 0) AS BIGINT) AS active_days,
       DATE '2022-04-20' AS as_of
FROM profile_state s FULL OUTER JOIN fact f ON s.contract = f.contract"""

CONTRACT_ENGAGEMENT_MART = VALID_VIEWING_ROWS + _FACT + r"""
SELECT contract,
       CASE WHEN active_days >= 20 THEN 'High' WHEN active_days >= 10 THEN 'Medium' ELSE 'Low' END AS engagement_level,
       most_watched, taste
FROM fact"""

ENGAGEMENT_REPORT = VALID_VIEWING_ROWS + _FACT + r"""
SELECT CASE WHEN active_days >= 20 THEN 'High' WHEN active_days >= 10 THEN 'Medium' ELSE 'Low' END AS engagement_level,
       CAST(COUNT(*) AS BIGINT) AS contracts
FROM fact GROUP BY 1 ORDER BY 1"""

RELATIVE_ENGAGEMENT = VALID_VIEWING_ROWS + _FACT + r""", observed AS (
    SELECT CAST(COUNT(DISTINCT event_date) AS BIGINT) AS observed_days
    FROM categorized WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
)
SELECT contract, active_days, observed_days,
       CASE WHEN active_days * 100 >= 60 * observed_days THEN 'High'
            WHEN active_days * 100 >= 30 * observed_days THEN 'Medium' ELSE 'Low' END AS engagement_level
FROM fact, observed"""

RELATIVE_ENGAGEMENT_REPORT = VALID_VIEWING_ROWS + _FACT + r""", observed AS (
    SELECT COUNT(DISTINCT event_date) AS observed_days
    FROM categorized WHERE event_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
)
SELECT CASE WHEN active_days * 100 >= 60 * observed_days THEN 'High'
            WHEN active_days * 100 >= 30 * observed_days THEN 'Medium' ELSE 'Low' END AS engagement_level,
       CAST(COUNT(*) AS BIGINT) AS contracts
FROM fact, observed GROUP BY 1 ORDER BY 1"""

ANALYTICS_CONTENT_BEHAVIOR = VALID_VIEWING_ROWS + _FACT + r"""
SELECT contract, most_watched, taste, active_days, total_devices, entertainment, movies, children, sports, tv FROM fact"""

DIM_CONTRACT = VALID_VIEWING_ROWS + _FACT + r"""
SELECT DISTINCT contract FROM fact"""

DIM_CONTENT_CATEGORY = r"""
SELECT category FROM (VALUES ('Giải Trí'), ('Phim Truyện'), ('Thiếu Nhi'), ('Thể Thao'), ('Truyền Hình')) t(category)"""

DIM_MOST_WATCHED = VALID_VIEWING_ROWS + _FACT + r"""
SELECT DISTINCT most_watched AS category FROM fact WHERE most_watched IS NOT NULL"""

DIM_DEVICE_PROFILE = VALID_VIEWING_ROWS + _FACT + r"""
SELECT DISTINCT total_devices FROM fact"""

DIM_ACTIVITY_LEVEL = VALID_VIEWING_ROWS + _FACT + r"""
SELECT DISTINCT CASE WHEN active_days >= 20 THEN 'Highly Active' WHEN active_days >= 10 THEN 'Moderately Active'
                     ELSE 'Low Activity' END AS activity_level
FROM fact"""

ENGAGEMENT_BY_FAVOURITE = VALID_VIEWING_ROWS + _FACT + r"""
SELECT CASE WHEN active_days >= 20 THEN 'High' WHEN active_days >= 10 THEN 'Medium' ELSE 'Low' END AS engagement_level,
       most_watched, CAST(COUNT(*) AS BIGINT) AS contracts
FROM fact GROUP BY 1, 2"""
