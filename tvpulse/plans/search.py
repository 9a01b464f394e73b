"""Search jobs over a data root holding ``search_log``, ``model_responses`` and ``keyword_genres``.

The trend fact compares each user's dominant keyword in two periods, labelled
with genres. Genres come either from stored classifier responses (parsed and
resolved here) or from the curated keyword list.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.config import BATCH_SIZE, DEFAULT_PERIODS, MAX_KEYWORDS, PeriodPair
from tvpulse.operators import classify as cls
from tvpulse.operators import demand, interests, related, sessions
from tvpulse.operators import search as ops
from tvpulse.operators.checks import require_columns
from tvpulse.operators.warehouse import SEARCH_FACT_COLUMNS
from tvpulse.plans.facts import built_once
from tvpulse.sources.lake import checkpointed, output_dir, read_table, shared_dir
from tvpulse.sources.sinks import write_parquet
from tvpulse.sources.search import SEARCH_SCHEMA, ingest_search, read_search_ingest, rows_in_range, write_search_ingest


def raw_search(spark: SparkSession, root: str) -> DataFrame:
    """The raw search table read with its declared schema, after checking the stored columns."""
    require_columns(read_table(spark, root, "search_log"), "search_log")
    return read_table(spark, root, "search_log", SEARCH_SCHEMA)


def model_responses(spark: SparkSession, root: str) -> DataFrame:
    """The stored classifier calls read with their declared schema, after checking the stored columns."""
    require_columns(read_table(spark, root, "model_responses"), "model_responses")
    return read_table(spark, root, "model_responses", cls.RESPONSE_SCHEMA)


def period_counts(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Searches per period, user and keyword over one pruned scan of the search log."""
    start = min(periods.before.start, periods.after.start)
    end = max(periods.before.end, periods.after.end)
    rows = rows_in_range(raw_search(spark, root), start, end)
    return ops.keyword_counts(ops.tag_periods(rows, periods))


def pairs_frame(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Top keyword before and after for users seen in both periods, as a lazy plan."""
    return ops.paired_top_keywords(period_counts(spark, root, periods), periods)


def classifier_genres(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Resolved genres of every keyword in the stored classifier responses."""
    return cls.resolve_genres(cls.salvaged_records(model_responses(spark, root)), strict=strict)


def search_fact_frame(
    spark: SparkSession,
    root: str,
    periods: PeriodPair = DEFAULT_PERIODS,
    max_keywords: int = MAX_KEYWORDS,
    pairs: DataFrame | None = None,
    mapping: DataFrame | None = None,
) -> DataFrame:
    """The classifier-labelled trend fact as a lazy plan.

    Only vocabulary keywords keep a genre, so the mapping has at most
    ``max_keywords`` rows.
    """
    pairs = pairs if pairs is not None else pairs_frame(spark, root, periods)
    if mapping is None:
        mapping = vocabulary_genres(spark, root, pairs, max_keywords)
    return ops.label_trend(ops.attach_genres(pairs, mapping)).select(*SEARCH_FACT_COLUMNS)


def vocabulary_genres(spark: SparkSession, root: str, pairs: DataFrame, max_keywords: int = MAX_KEYWORDS) -> DataFrame:
    """Resolved classifier genres of the vocabulary keywords (at most ``max_keywords`` rows).

    The stored answers are few (one per classifier call), so they are resolved
    independently of the log work, and the vocabulary then selects its keywords.
    """
    vocab = ops.keyword_vocabulary(pairs, max_keywords)
    return classifier_genres(spark, root).join(vocab.select("keyword"), "keyword", "left_semi")


def curated_fact_frame(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS, pairs: DataFrame | None = None) -> DataFrame:
    """The trend fact labelled from the curated keyword list; Spark sizes the joins at run time."""
    pairs = pairs if pairs is not None else pairs_frame(spark, root, periods)
    mapping = read_table(spark, root, "keyword_genres").select("keyword", "genre")
    return ops.label_trend(ops.attach_genres(pairs, mapping)).select(*SEARCH_FACT_COLUMNS)


def stored_search_fact(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS, max_keywords: int = MAX_KEYWORDS) -> DataFrame:
    """The classifier-labelled trend fact, built by the first job that needs it and read back by the others."""

    def build() -> DataFrame:
        return labelled_pairs(spark, root, periods, max_keywords)[0]

    return built_once(spark, root, "facts/search", ["search_log", "model_responses"], (periods, max_keywords), build)


def labelled_pairs(spark: SparkSession, root: str, periods: PeriodPair, max_keywords: int) -> tuple[DataFrame, bool]:
    """The trend fact over materialised inputs, and whether any vocabulary keyword has a genre.

    Paired users are materialised first (a reliable checkpoint in the shared
    folder), then the vocabulary's genres (at most ``max_keywords`` rows), so
    responses are parsed once and both genre lookups read small stored data.
    """
    pairs = checkpointed(pairs_frame(spark, root, periods))
    mapping = checkpointed(vocabulary_genres(spark, root, pairs, max_keywords))
    return search_fact_frame(spark, root, periods, max_keywords, pairs=pairs, mapping=mapping), not mapping.isEmpty()


# ---- registered jobs ----------------------------------------------------


def search_log_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ingest raw search rows in one pass: ok rows by month, rows with a bad entry name apart; returns all."""
    out = output or output_dir(spark, "search_log_ingest", root)
    write_search_ingest(ingest_search(raw_search(spark, root)), out)
    return read_search_ingest(spark, out)


def user_period_top_keywords(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Each user's most searched keyword in each period (ties to the smaller text, NULL last)."""
    return ops.top_keywords(period_counts(spark, root, periods))


def paired_top_keywords(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Users seen in both periods with their top keyword in each."""
    return pairs_frame(spark, root, periods)


def keyword_vocabulary(spark: SparkSession, root: str, max_keywords: int = MAX_KEYWORDS, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """The most frequent top keywords among paired users: the keywords worth classifying."""
    return ops.keyword_vocabulary(pairs_frame(spark, root, periods), max_keywords)


def keyword_batches(
    spark: SparkSession, root: str, max_keywords: int = MAX_KEYWORDS, batch_size: int = BATCH_SIZE, periods: PeriodPair = DEFAULT_PERIODS
) -> DataFrame:
    """The vocabulary in fixed-size request batches, most frequent first, each as a JSON list."""
    return cls.keyword_batches(keyword_vocabulary(spark, root, max_keywords, periods), batch_size)


def salvaged_response_records(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-genre records recovered from each stored answer by the four-step repair."""
    return cls.salvaged_records(model_responses(spark, root)).drop("requested")


def extracted_response_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Elements of the first balanced JSON array of each stored answer."""
    return cls.extracted_arrays(model_responses(spark, root))


def resolved_keyword_genres(spark: SparkSession, root: str) -> DataFrame:
    """One genre per keyword from the stored answers: first in a batch, latest batch wins."""
    return classifier_genres(spark, root)


def resolved_keyword_genres_strict(spark: SparkSession, root: str) -> DataFrame:
    """Resolved genres keeping only allowed genres of requested keywords."""
    return classifier_genres(spark, root, strict=True)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose latest call failed or returned no text, to send again."""
    return cls.pending_batches(model_responses(spark, root))


def response_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Answers from which no usable record can be recovered."""
    responses = model_responses(spark, root)
    return cls.parse_failures(responses, cls.salvaged_records(responses))


def classifier_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often resolved genres agree with the curated list, per curated genre."""
    return cls.label_agreement(classifier_genres(spark, root), read_table(spark, root, "keyword_genres"))


def genre_mapping_from_responses(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Parse every stored response once, keep the records, resolve and write the mapping."""
    out = output or output_dir(spark, "genre_mapping", root)
    write_parquet(cls.salvaged_records(model_responses(spark, root)), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    write_parquet(cls.resolve_genres(records), f"{out}/mapping")
    return spark.read.parquet(f"{out}/mapping")


def search_behavior_fact(
    spark: SparkSession,
    root: str,
    periods: PeriodPair = DEFAULT_PERIODS,
    max_keywords: int = MAX_KEYWORDS,
    output: str | None = None,
) -> DataFrame:
    """Build and write the classifier-labelled trend fact.

    Nothing is written when no vocabulary keyword has a genre; the result is
    then an empty typed table.
    """
    out = output or output_dir(spark, f"fact_search_behavior/{periods.label}-{max_keywords}", root)
    fact, labelled = labelled_pairs(spark, root, periods, max_keywords)
    if not labelled:
        return fact.limit(0)
    write_parquet(fact, out)
    return spark.read.parquet(out).select(*SEARCH_FACT_COLUMNS)


def search_behavior_fact_curated(
    spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS, output: str | None = None
) -> DataFrame:
    """Build and write the trend fact labelled from the curated keyword list."""
    out = output or output_dir(spark, f"fact_search_behavior_curated/{periods.label}", root)
    write_parquet(curated_fact_frame(spark, root, periods), out)
    return spark.read.parquet(out).select(*SEARCH_FACT_COLUMNS)


def keyword_daily_searches(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searchers per keyword and event day, for trend charts."""
    return ops.keyword_daily_searches(raw_search(spark, root))


def search_fact_from_entries(
    spark: SparkSession,
    base: str,
    responses: DataFrame,
    output: str,
    periods: PeriodPair = DEFAULT_PERIODS,
    max_keywords: int = MAX_KEYWORDS,
) -> DataFrame:
    """The trend fact from raw entry folders: each period is read from the entries named by its months."""
    from tvpulse.functions.dates import months_between
    from tvpulse.sources.search import read_period_parquet

    parts = [
        read_period_parquet(spark, base, month)
        for p in (periods.before, periods.after)
        for month in months_between(p.start, p.end)
    ]
    raw = reduce(lambda a, b: a.unionByName(b), parts)
    start = min(periods.before.start, periods.after.start)
    end = max(periods.before.end, periods.after.end)
    counts = ops.keyword_counts(ops.tag_periods(rows_in_range(raw, start, end), periods))
    shared_dir(spark)
    pairs = checkpointed(ops.paired_top_keywords(counts, periods))
    vocab = ops.keyword_vocabulary(pairs, max_keywords)
    genres = cls.resolve_genres(cls.salvaged_records(responses))
    mapping = checkpointed(genres.join(vocab.select("keyword"), "keyword", "left_semi"))
    fact = ops.label_trend(ops.attach_genres(pairs, mapping))
    if mapping.isEmpty():
        return fact.select(*SEARCH_FACT_COLUMNS).limit(0)
    write_parquet(fact.select(*SEARCH_FACT_COLUMNS), output)
    return spark.read.parquet(output)


def keyword_trend_breakouts(spark: SparkSession, root: str, days: int = 7, factor: float = 3.0, min_searches: int = 5) -> DataFrame:
    """Keywords whose daily searches jump to several times their trailing average: emerging titles."""
    return ops.trend_breakouts(keyword_daily_searches(spark, root), days, factor, min_searches)


def classification_requests(
    spark: SparkSession, root: str, max_keywords: int = MAX_KEYWORDS, batch_size: int = BATCH_SIZE, periods: PeriodPair = DEFAULT_PERIODS
) -> DataFrame:
    """The next classifier run: prompts for the vocabulary keywords that no stored call has answered."""
    return cls.unanswered_requests(keyword_vocabulary(spark, root, max_keywords, periods), model_responses(spark, root), batch_size)


def weekly_interest_stability(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, how many users kept the genre of their top keyword; month-only entries name no week and don't count."""
    dated = raw_search(spark, root).where(F.length("entry_name") == 8)
    return ops.weekly_stability(ingest_search(dated).where("status = 'ok'"), classifier_genres(spark, root))


def keyword_genres_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Curated genres of all searched spellings, so that missing accents cost neither labels nor classifier calls."""
    return ops.genres_by_title(raw_search(spark, root), read_table(spark, root, "keyword_genres"))


def related_searches(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles most strongly shared by the same users as each title, for "people also searched"."""
    return related.related_titles(related.user_titles(raw_search(spark, root)))


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten titles for every user that are related to what the user searched, but were not searched yet."""
    titled = checkpointed(related.user_titles(raw_search(spark, root)))
    return related.suggested_titles(titled, related.related_titles(titled))


def search_sessions(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Each user's sittings: how long they search and how they refine what they type."""
    return sessions.search_sessions(raw_search(spark, root), minutes)


def user_genre_profiles(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS, output: str | None = None) -> DataFrame:
    """Write each user's genre shares before and after, from all searches rather than the top keyword."""
    out = output or output_dir(spark, f"user_genre_profiles/{periods.label}", root)
    rows = rows_in_range(raw_search(spark, root), min(periods.before.start, periods.after.start), max(periods.before.end, periods.after.end))
    write_parquet(interests.genre_profiles(rows, classifier_genres(spark, root), periods), out)
    return spark.read.parquet(out)


def conflicting_title_genres(spark: SparkSession, root: str) -> DataFrame:
    """Titles to which the classifier gave different genres, for an editor to settle."""
    return interests.conflicting_genres(cls.salvaged_records(model_responses(spark, root)), raw_search(spark, root))


def title_demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2022, 7, 25)) -> DataFrame:
    """Searches of each title in the week from ``start`` and what was expected before."""
    return demand.weekly_forecast(demand.title_days(raw_search(spark, root)), start)
