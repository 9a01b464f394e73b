"""Reference SQL (DuckDB dialect) stating what the search jobs return.

Each constant is a complete query over the raw tables registered as views
under their names (``search_log``, ``keyword_genres``, ``model_responses``).
Tests run them in DuckDB and compare with the Spark jobs.
"""

# Search rows with the date named by their entry and a status.
SEARCH_LOG_INGEST = r"""
SELECT event_id, user_id, keyword, event_date,
       CASE WHEN event_date IS NULL THEN 'bad_entry_name' ELSE 'ok' END AS status
FROM (
    SELECT event_id, user_id, keyword,
           CASE WHEN regexp_full_match(entry_name, '[0-9]{8}') THEN CAST(try_strptime(entry_name, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(entry_name, '[0-9]{6}') THEN CAST(try_strptime(entry_name || '01', '%Y%m%d') AS DATE)
           END AS event_date
    FROM search_log
) t"""

# Searches per period, user and keyword, as CTE ``counts``; June 2022 is before, July 2022 after.
_COUNTS = r"""
WITH ingest AS (""" + SEARCH_LOG_INGEST + r"""
), tagged AS (
    SELECT CASE WHEN event_date >= DATE '2022-06-01' AND event_date < DATE '2022-07-01' THEN 'before'
                WHEN event_date >= DATE '2022-07-01' AND event_date < DATE '2022-08-01' THEN 'after' END AS period,
           user_id, keyword
    FROM ingest WHERE status = 'ok'
), counts AS (
    SELECT period, user_id, keyword, CAST(COUNT(*) AS BIGINT) AS searches
    FROM tagged WHERE period IS NOT NULL AND user_id IS NOT NULL
    GROUP BY period, user_id, keyword
), tops AS (
    SELECT period, user_id, keyword, searches FROM (
        SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY searches DESC, keyword ASC NULLS LAST) AS rn
        FROM counts) r
    WHERE rn = 1
), pairs AS (
    SELECT b.user_id, b.keyword AS keyword_before, a.keyword AS keyword_after
    FROM tops b JOIN tops a ON a.user_id = b.user_id AND b.period = 'before' AND a.period = 'after'
)"""

USER_PERIOD_TOP_KEYWORDS = _COUNTS + r"""
SELECT period, user_id, keyword, searches FROM tops"""

PAIRED_TOP_KEYWORDS = _COUNTS + r"""
SELECT user_id, keyword_before, keyword_after FROM pairs"""

_VOCAB = r""", vocab AS (
    SELECT keyword, freq, CAST(rn AS INTEGER) AS rank FROM (
        SELECT keyword, freq, row_number() OVER (ORDER BY freq DESC, keyword ASC) AS rn FROM (
            SELECT keyword, CAST(COUNT(*) AS BIGINT) AS freq FROM (
                SELECT keyword_before AS keyword FROM pairs UNION ALL SELECT keyword_after FROM pairs) u
            WHERE keyword IS NOT NULL GROUP BY keyword) f) r
    WHERE rn <= 1000
)"""

KEYWORD_VOCABULARY = _COUNTS + _VOCAB + r"""
SELECT keyword, freq, rank FROM vocab"""

KEYWORD_BATCHES = _COUNTS + _VOCAB + r"""
SELECT CAST((rank - 1) // 20 AS INTEGER) AS batch_id,
       list(keyword ORDER BY rank) AS keywords,
       '[' || string_agg(CAST(to_json(keyword) AS VARCHAR), ', ' ORDER BY rank) || ']' AS request
FROM vocab GROUP BY 1"""

SEARCH_BEHAVIOR_FACT_CURATED = _COUNTS + r""", m AS (
    SELECT keyword, genre FROM keyword_genres WHERE genre IS NOT NULL
)
SELECT p.user_id, p.keyword_before, p.keyword_after, b.genre AS category_before, a.genre AS category_after,
       CASE WHEN b.genre = a.genre THEN 'Unchanged' ELSE 'Changed' END AS trending_type,
       CASE WHEN b.genre = a.genre THEN 'Unchanged' ELSE b.genre || '-' || a.genre END AS previous
FROM pairs p JOIN m b ON p.keyword_before = b.keyword JOIN m a ON p.keyword_after = a.keyword"""

KEYWORD_DAILY_SEARCHES = r"""
SELECT CAST(datetime AS DATE) AS day, keyword, CAST(COUNT(*) AS BIGINT) AS searches,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM search_log WHERE datetime IS NOT NULL AND keyword IS NOT NULL
GROUP BY 1, 2"""

PSEUDONYMIZED_SEARCH_LOG = r"""
SELECT event_id, datetime, keyword, platform, network_type, action, user_plans, entry_name,
       substr(sha256(user_id), 1, 16) AS anon_user_id
FROM search_log"""

PENDING_BATCHES = r"""
SELECT batch_id, attempts, last_error FROM (
    SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS attempts,
           arg_max(error, attempt) AS last_error,
           arg_max(CASE WHEN error IS NOT NULL OR response IS NULL OR regexp_full_match(response, '\s*') THEN 1 ELSE 0 END,
                   attempt) AS failed
    FROM model_responses GROUP BY batch_id) t
WHERE failed = 1"""
