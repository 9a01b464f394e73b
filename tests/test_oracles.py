"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from tests.conftest import data_dir
from tests.oracle import duck, oracle_rows, rows_of
from tvpulse.plans import quality, quality_sql, search, search_sql, sharing, streams, viewing, viewing_sql

CASES = [
    (viewing.viewing_log_ingest, viewing_sql.VIEWING_LOG_INGEST),
    (viewing.categorized_viewing, viewing_sql.CATEGORIZED_VIEWING),
    (viewing.category_distribution, viewing_sql.CATEGORY_DISTRIBUTION),
    (viewing.daily_category_activity, viewing_sql.DAILY_CATEGORY_ACTIVITY),
    (viewing.content_interactions_fact, viewing_sql.CONTENT_INTERACTIONS_FACT),
    (viewing.content_interactions_distinct_devices, viewing_sql.CONTENT_INTERACTIONS_DISTINCT_DEVICES),
    (viewing.merge_contract_profiles, viewing_sql.CONTENT_INTERACTIONS_FACT),
    (viewing.daily_profile_store, viewing_sql.DAILY_PROFILE_STORE),
    (viewing.profile_state_upsert, viewing_sql.PROFILE_STATE_UPSERT),
    (viewing.engagement_report, viewing_sql.ENGAGEMENT_REPORT),
    (viewing.contract_engagement_mart, viewing_sql.CONTRACT_ENGAGEMENT_MART),
    (viewing.relative_engagement, viewing_sql.RELATIVE_ENGAGEMENT),
    (viewing.relative_engagement_report, viewing_sql.RELATIVE_ENGAGEMENT_REPORT),
    (viewing.analytics_content_behavior, viewing_sql.ANALYTICS_CONTENT_BEHAVIOR),
    (viewing.dim_contract, viewing_sql.DIM_CONTRACT),
    (viewing.dim_content_category, viewing_sql.DIM_CONTENT_CATEGORY),
    (viewing.dim_most_watched, viewing_sql.DIM_MOST_WATCHED),
    (viewing.dim_device_profile, viewing_sql.DIM_DEVICE_PROFILE),
    (viewing.dim_activity_level, viewing_sql.DIM_ACTIVITY_LEVEL),
    (search.search_log_ingest, search_sql.SEARCH_LOG_INGEST),
    (search.user_period_top_keywords, search_sql.USER_PERIOD_TOP_KEYWORDS),
    (search.paired_top_keywords, search_sql.PAIRED_TOP_KEYWORDS),
    (search.keyword_vocabulary, search_sql.KEYWORD_VOCABULARY),
    (search.keyword_batches, search_sql.KEYWORD_BATCHES),
    (search.search_behavior_fact_curated, search_sql.SEARCH_BEHAVIOR_FACT_CURATED),
    (search.keyword_daily_searches, search_sql.KEYWORD_DAILY_SEARCHES),
    (search.pending_batches, search_sql.PENDING_BATCHES),
    (sharing.pseudonymized_search_log, search_sql.PSEUDONYMIZED_SEARCH_LOG),
    (streams.streaming_viewing_ingest, viewing_sql.VIEWING_LOG_INGEST),
    (streams.streaming_search_ingest, search_sql.SEARCH_LOG_INGEST),
    (streams.streaming_daily_profiles, viewing_sql.DAILY_PROFILE_STORE),
    (streams.streaming_contract_profiles, viewing_sql.CONTENT_INTERACTIONS_FACT),
    (streams.streaming_top_keywords, search_sql.USER_PERIOD_TOP_KEYWORDS),
    (streams.streaming_keyword_daily_searches, search_sql.KEYWORD_DAILY_SEARCHES),
    (quality.unmapped_app_names, quality_sql.UNMAPPED_APP_NAMES),
    (quality.search_entry_lateness, quality_sql.SEARCH_ENTRY_LATENESS),
    (quality.viewing_duplicate_records, quality_sql.VIEWING_DUPLICATE_RECORDS),
    (viewing.engagement_by_favourite, viewing_sql.ENGAGEMENT_BY_FAVOURITE),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, scratch):
    root = f"{data_dir()}/{folder}"
    if not os.path.exists(f"{root}/viewing_log.parquet"):
        pytest.skip(f"no {folder} data")
    kwargs = {}
    if "output" in job.__code__.co_varnames:
        kwargs["output"] = f"{scratch}/out"
    if "store" in job.__code__.co_varnames:
        kwargs["store"] = f"{scratch}/store"
    if "workdir" in job.__code__.co_varnames:
        kwargs["workdir"] = f"{scratch}/work"
    got_cols, got = rows_of(job(spark, root, **kwargs))
    want_cols, want = oracle_rows(duck(root), sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
