"""Keyword classification as Spark jobs: batches, backend calls, parsing and label resolution.

The flow is vocabulary -> batches -> responses -> parsed records -> one genre
per keyword. Backend calls run on executors through ``mapInPandas`` with a
bounded number of concurrent tasks; parsing runs in Arrow-batched UDFs, once
per response; resolution is plain aggregation.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.config import ALLOWED_GENRES, BATCH_SIZE
from tvpulse.functions.json_repair import extract_elements, salvage_records
from tvpulse.functions.shipping import ship_package

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("requested", T.ArrayType(T.StringType())),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

_RECORD = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("genre", T.StringType())])
_ELEMENT = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]
)


# ---- batches -------------------------------------------------------------


def json_string(col: F.Column) -> F.Column:
    """A string as a JSON string literal, with only the escapes JSON requires."""
    quoted = F.to_json(F.array(col))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def keyword_batches(vocab: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Fixed-size batches of the ranked vocabulary, most frequent first, with the JSON request text."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    grouped = (
        vocab.withColumn("batch_id", F.floor((F.col("rank") - 1) / batch_size).cast("int"))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "keyword"))).alias("items"))
    )
    keywords = F.transform(F.col("items"), lambda x: x["keyword"])
    quoted = F.transform(keywords, json_string)
    request = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return grouped.select("batch_id", keywords.alias("keywords"), request.alias("request"))


#: What a model is told about each batch; the keywords follow as a JSON list.
LABELLING_RULES = """You label search keywords of a television service with the genre of the title they name.

Genres: {genres}. Give a keyword one of them at most.
- Chinese titles are always C-DRAMA and Korean titles always K-DRAMA, whatever they are about.
- Leave out channels, people, generic terms and every keyword that you are not sure about.
- Answer with nothing but a JSON array of objects with two fields: "keyword", unchanged, and "genre".

Keywords: """


def with_prompts(batches: DataFrame, allowed: tuple[str, ...] = ALLOWED_GENRES) -> DataFrame:
    """Add each batch's whole ``prompt``: the labelling rules and its ``request``."""
    return batches.withColumn("prompt", F.concat(F.lit(LABELLING_RULES.format(genres=", ".join(allowed))), "request"))


def answered_keywords(responses: DataFrame) -> DataFrame:
    """The distinct keywords of all calls that returned text without an error."""
    answered = responses.where(F.col("error").isNull() & F.col("response").isNotNull() & ~F.col("response").rlike(r"^\s*$"))
    return answered.select(F.explode("requested").alias("keyword")).distinct()


def unanswered_requests(vocab: DataFrame, responses: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batches, with prompts, of the ranked keywords that no call has answered, numbered on from the last call's batch."""
    left = vocab.join(answered_keywords(responses), "keyword", "left_anti")
    ranked = left.withColumn("rank", F.row_number().over(Window.orderBy("rank")))  # at most the vocabulary's size
    last = responses.agg(F.max("batch_id")).first()[0]
    number = F.col("batch_id") + F.lit(0 if last is None else last + 1).cast("bigint")
    return with_prompts(keyword_batches(ranked, batch_size)).select(number.alias("batch_id"), "keywords", "prompt")


def unanswered_batches(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """What is left of ``batches`` without the keywords already answered, with ``next_attempt``.

    A batch that was sent before with the same keywords keeps its number and
    goes on counting attempts. Others get new numbers after the last one used.
    """
    single = batches.select("batch_id", F.posexplode("keywords").alias("pos", "keyword"))
    left = single.join(answered_keywords(responses), "keyword", "left_anti").groupBy("batch_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "keyword"))), lambda x: x["keyword"]).alias("keywords")
    )
    sent = responses.groupBy("batch_id").agg(
        F.max_by("requested", "attempt").alias("sent"), (F.max("attempt") + 1).cast("int").alias("attempts")
    )
    same = F.coalesce(F.col("sent") == F.col("keywords"), F.lit(False))
    last = responses.agg(F.max("batch_id")).first()[0]
    turn = F.row_number().over(Window.partitionBy("same").orderBy("batch_id"))  # one row per batch of the vocabulary
    numbered = left.join(batches.drop("keywords", "request"), "batch_id").join(sent, "batch_id", "left").withColumn("same", same)
    return (
        numbered.withColumn("next_attempt", F.when(F.col("same"), F.col("attempts")).otherwise(1))
        .withColumn("batch_id", F.when(F.col("same"), F.col("batch_id")).otherwise(turn + F.lit(-1 if last is None else last)))
        .drop("same", "sent", "attempts")
    )


# ---- backends ------------------------------------------------------------


class Classifier(Protocol):
    """Answers one batch of keywords with the model's raw text.

    When the batches carry a ``hints`` column, it is passed as a second
    argument (a dict, or None for a batch without hints).
    """

    def __call__(self, keywords: list[str], *hints) -> str: ...


BackendFactory = Callable[[], Classifier]


def run_batches(
    batches: DataFrame,
    backend: BackendFactory,
    run_id: str,
    concurrency: int = 4,
    max_attempts: int = 3,
    first_attempt: DataFrame | None = None,
    retry_pause: float = 0.0,
) -> DataFrame:
    """Send each batch to the classifier and return one row per call, failures included.

    ``backend`` is a picklable factory; each task builds one client and sends its
    batches in turn, so at most ``concurrency`` calls are in flight. A failed
    call is retried up to ``max_attempts`` times; every attempt is a row with
    either the response text or the error. ``first_attempt`` (batch_id,
    next_attempt) continues numbering for batches sent before. If an executor
    is lost, Spark reruns its task and the service sees those calls again, but
    only the rerun's rows are committed, so the stored calls hold no duplicates.
    """
    if concurrency < 1 or max_attempts < 1:
        raise ValueError("concurrency and max_attempts must be positive")
    ship_package(batches.sparkSession)
    with_hints = "hints" in batches.columns
    todo = batches.select("batch_id", "keywords", *(["hints"] if with_hints else []))
    if first_attempt is not None:
        todo = todo.join(first_attempt.select("batch_id", "next_attempt"), "batch_id", "left")
    else:
        todo = todo.withColumn("next_attempt", F.lit(1))
    hint_col = [F.col("hints")] if with_hints else [F.lit(None).cast("map<string,string>").alias("hints")]
    todo = todo.select(
        F.col("batch_id").cast("bigint"), "keywords", F.coalesce("next_attempt", F.lit(1)).cast("int").alias("next_attempt"), *hint_col
    )

    def call_all(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for pdf in parts:
            rows = []
            for batch_id, keywords, first, hints in zip(pdf["batch_id"], pdf["keywords"], pdf["next_attempt"], pdf["hints"]):
                kws = [str(k) for k in keywords]
                extra = (_as_dict(hints),) if with_hints else ()
                for n in range(int(first), int(first) + max_attempts):
                    response, error = None, None
                    try:
                        if client is None:
                            client = backend()
                        response = client(kws, *extra)
                    except Exception as exc:  # the service's failure is data, kept as a row
                        error = f"{type(exc).__name__}: {exc}"
                    rows.append((int(batch_id), n, run_id, kws, response, error, dt.datetime.now()))
                    if error is None:
                        break
                    if retry_pause:
                        time.sleep(retry_pause)
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return todo.repartition(concurrency, "batch_id").mapInPandas(call_all, RESPONSE_SCHEMA)


def _as_dict(value) -> dict | None:
    """A map column value from Arrow (dict, list of pairs or None) as a dict."""
    if value is None:
        return None
    if isinstance(value, dict):
        return value
    return dict(value)


# ---- parsing -------------------------------------------------------------


@F.pandas_udf(T.ArrayType(_RECORD))
def _salvage_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: salvage_records(t) if isinstance(t, str) else [])


@F.pandas_udf(T.ArrayType(_ELEMENT))
def _extract_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: extract_elements(t) if isinstance(t, str) else [])


def salvaged_records(responses: DataFrame) -> DataFrame:
    """One row per recovered object record: batch_id, attempt, pos, keyword, genre, requested."""
    ship_package(responses.sparkSession)
    parsed = responses.where(F.col("response").isNotNull()).select(
        "batch_id", "attempt", "requested", _salvage_udf(F.col("response")).alias("records")
    )
    # The outer form keeps Spark from adding a size filter that would run the parser a second time.
    return parsed.select(
        "batch_id", "attempt", "requested", F.posexplode_outer("records").alias("pos", "rec")
    ).where(F.col("pos").isNotNull()).select(
        F.col("batch_id").cast("bigint"),
        F.col("attempt").cast("int"),
        F.col("pos").cast("int"),
        F.col("rec.keyword").alias("keyword"),
        F.col("rec.genre").alias("genre"),
        "requested",
    )


def extracted_arrays(responses: DataFrame) -> DataFrame:
    """Every element of the first balanced array of each response, objects or not."""
    ship_package(responses.sparkSession)
    parsed = responses.where(F.col("response").isNotNull()).select(
        "batch_id", "attempt", _extract_udf(F.col("response")).alias("elements")
    )
    return parsed.select("batch_id", "attempt", F.posexplode_outer("elements").alias("pos", "el")).where(
        F.col("pos").isNotNull()
    ).select(
        F.col("batch_id").cast("bigint"),
        F.col("attempt").cast("int"),
        F.col("pos").cast("int"),
        F.col("el.is_object").alias("is_object"),
        F.col("el.keyword").alias("keyword"),
        F.col("el.genre").alias("genre"),
    )


# ---- resolution ----------------------------------------------------------


def resolve_genres(records: DataFrame, strict: bool = False, allowed: tuple[str, ...] = ALLOWED_GENRES) -> DataFrame:
    """One genre per keyword: first record per batch wins, then the latest batch wins.

    Within a (batch_id, attempt) the record with the smallest ``pos`` is taken
    for each keyword and dropped if its keyword or genre is NULL or empty; with
    ``strict`` it is also dropped when the genre is not allowed or the keyword
    was not requested. Across batches the latest (batch_id, attempt) survivor
    wins. All steps are aggregations that combine map-side.
    """
    rec = records.where(F.col("keyword").isNotNull())
    aggs = [F.min_by("genre", "pos").alias("genre")]
    if strict:
        rec = rec.withColumn("in_request", F.coalesce(F.array_contains("requested", F.col("keyword")), F.lit(False)))
        aggs.append(F.min_by("in_request", "pos").alias("in_request"))
    taken = rec.groupBy("batch_id", "attempt", "keyword").agg(*aggs)
    keep = F.col("genre").isNotNull() & (F.col("genre") != "") & (F.col("keyword") != "")
    if strict:
        keep = keep & F.col("genre").isin(list(allowed)) & F.col("in_request")
    survivors = taken.where(keep)
    return survivors.groupBy("keyword").agg(
        F.max_by("genre", F.struct("batch_id", "attempt")).alias("genre")
    )


def pending_batches(responses: DataFrame) -> DataFrame:
    """Batches whose latest attempt failed or returned no text: batch_id, attempts, last_error."""
    latest = F.max_by(F.struct("error", "response"), "attempt")
    per_batch = responses.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"), latest.alias("last")
    )
    failed = F.col("last.error").isNotNull() | F.col("last.response").isNull() | F.col("last.response").rlike(r"^\s*$")
    return per_batch.where(failed).select(
        F.col("batch_id").cast("bigint"), "attempts", F.col("last.error").alias("last_error")
    )


def parse_failures(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Responses with text but no record holding both a non-empty keyword and genre."""
    usable = (
        records.where(
            F.col("keyword").isNotNull() & (F.col("keyword") != "") & F.col("genre").isNotNull() & (F.col("genre") != "")
        )
        .select("batch_id", "attempt")
        .distinct()
    )
    return (
        responses.where(F.col("response").isNotNull())
        .join(usable, ["batch_id", "attempt"], "left_anti")
        .select(
            F.col("batch_id").cast("bigint"),
            F.col("attempt").cast("int"),
            F.coalesce(F.size("requested"), F.lit(0)).cast("int").alias("requested_keywords"),
            F.length("response").cast("int").alias("response_chars"),
        )
    )


def label_agreement(resolved: DataFrame, curated: DataFrame) -> DataFrame:
    """Per curated genre (NULL is a group): keywords in both tables and how many agree exactly."""
    joined = resolved.select("keyword", F.col("genre").alias("resolved")).join(
        curated.select("keyword", F.col("genre").alias("curated_genre")), "keyword", "inner"
    )
    return joined.groupBy("curated_genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("keywords"),
        F.count(F.when(F.col("resolved") == F.col("curated_genre"), 1)).cast("bigint").alias("agree"),
    ).withColumn("agreement", (F.col("agree") / F.col("keywords")).cast("double"))
