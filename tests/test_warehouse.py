from tvpulse.plans import search, viewing, warehouse

NAMES = {
    "fact_content_interactions": "fact", "fact_search_behavior": "fact",
    "dim_contract": "dimension", "dim_content_category": "dimension", "dim_most_watched": "dimension",
    "dim_device_profile": "dimension", "dim_activity_level": "dimension", "dim_user": "dimension",
    "dim_keyword": "dimension", "dim_category": "dimension", "dim_trend_type": "dimension", "dim_period": "dimension",
    "analytics_content_behavior": "view", "analytics_search_behavior": "view",
    "mart_contract_engagement": "mart", "mart_interest_change_summary": "mart", "mart_search_stability": "mart",
}


def test_publish_registers_all_names_and_is_repeatable(spark, small_root):
    first = {r["name"]: (r["kind"], r["rows"]) for r in warehouse.warehouse_publish(spark, small_root).collect()}
    assert {k: v[0] for k, v in first.items()} == NAMES
    for name, (_, rows) in first.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] == rows
    again = {r["name"]: (r["kind"], r["rows"]) for r in warehouse.warehouse_publish(spark, small_root).collect()}
    assert again == first
    assert first["fact_content_interactions"][1] == viewing.content_fact_frame(spark, small_root).count()
    assert first["fact_search_behavior"][1] == search.search_fact_frame(spark, small_root).count()


def test_mart_laws(spark, mid_root):
    fact = search.search_fact_frame(spark, mid_root)
    n = fact.count()
    summary = warehouse.interest_change_summary(spark, mid_root)
    assert sum(r["users"] for r in summary.collect()) == n
    stab = warehouse.stability_report(spark, mid_root).collect()
    assert [r["trending_type"] for r in stab] == sorted(r["trending_type"] for r in stab)
    assert abs(sum(r["percentage"] for r in stab) - 100) <= 0.01 * len(stab)
    top = warehouse.top_transitions(spark, mid_root).collect()
    assert len(top) <= 10 and all(" → " in r["transition"] for r in top)
    users = [r["users"] for r in top]
    assert users == sorted(users, reverse=True)
    report = viewing.engagement_report(spark, mid_root).collect()
    assert sum(r["contracts"] for r in report) == viewing.content_fact_frame(spark, mid_root).count()


def test_views_and_counts_follow_the_facts(spark, small_root):
    content, trend = viewing.content_fact_frame(spark, small_root).collect(), search.search_fact_frame(spark, small_root).collect()
    view = warehouse.analytics_search_behavior(spark, small_root)
    assert view.columns == ["user_id", "keyword_before", "keyword_after", "category_before", "category_after", "trending_type", "previous"]
    assert sorted(map(tuple, view.collect())) == sorted(tuple(r[c] for c in view.columns) for r in trend)
    counts = {tuple(r) for r in warehouse.fact_row_counts(spark, small_root).collect()}
    assert counts == {("fact_content_interactions", len(content)), ("fact_search_behavior", len(trend))} and content and trend


def test_the_written_genre_mapping_equals_the_resolved_genres(spark, small_root):
    written = search.genre_mapping_from_responses(spark, small_root)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, search.resolved_keyword_genres(spark, small_root).collect()), key=str)


def test_command_line_runs_a_job(spark, small_root, scratch, capsys):
    from tvpulse.__main__ import main

    assert main(["engagement_report", small_root, "--show", "5"], spark=spark) == 0
    assert "engagement_level" in capsys.readouterr().out
    assert main(["dim_contract", small_root, "--output", f"{scratch}/dim"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/dim").count() == viewing.content_fact_frame(spark, small_root).count()
