"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, reads them from
Parquet, and returns a DataFrame that is written for the next. All but the last
return the columns of the input documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.llm.decontaminate import find_items
from tvpulse.llm.jobs import token_totals
from tvpulse.llm.line_dedup import drop_repeated_lines
from tvpulse.llm.ngram_join import ngram_groups
from tvpulse.llm.packing import pack_documents
from tvpulse.llm.tables import stored
from tvpulse.llm.toxicity import score_toxicity
from tvpulse.sources.lake import read_table, run_dir


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents but those found by id and text, so that a repeated or missing id costs no other text."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7; missing and empty texts stay."""
    return _without(docs, score_toxicity(docs, read_table(spark, root, "labels")).where("score >= 0.7"))


def _repetitive(deduplicated: DataFrame) -> Column:
    """Whether a document loses half of its text or more."""
    return (deduplicated["deduplicated.n_dropped"] > 0) & (2 * F.length(deduplicated["deduplicated.text"]) <= F.length(deduplicated["text"]))


def _repeated_copies(docs: DataFrame) -> DataFrame:
    """Id and text hash of the near copies among documents that consist of repeated lines for half or more."""
    lines = drop_repeated_lines(docs.select("doc_id", "text"), keep_one=False)
    texts = lines.where(_repetitive(lines)).select("doc_id", "text").distinct()
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "repetitive-texts")
    groups = ngram_groups(texts, doc_id="row", n=5, percent=80).groupBy("component_id").count()
    alone = groups.where("count = 1").select(F.col("component_id").alias("row"))  # a group is named after its first row
    return stored(texts.join(alone, "row", "left_anti").select("doc_id", F.xxhash64("text").alias("text_hash")), "repetitive-copies")


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that larger ids repeat; those left with white space only go.

    A document that would lose half of its text or more is either a page of common lines, which loses them, or
    a near copy of another document. A copy stays whole, so that the next stage can tell what it is a copy of instead
    of meeting its remains. ``n_chars`` follows the new text. Missing texts and repeated rows stay.
    """
    new, rest = F.col("deduplicated.text"), F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    rows = drop_repeated_lines(docs.select("doc_id", "text", rest))
    copies = _repeated_copies(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.lit(True).alias("copy"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    judged = rows.where(_repetitive(rows)).join(copies, same, "left").select(*rows.columns, "copy")
    rows = rows.where(~_repetitive(rows)).withColumn("copy", F.lit(None).cast("boolean")).unionAll(judged)

    cut = (F.col("deduplicated.n_dropped") > 0) & F.col("copy").isNull()
    rows = rows.where(~cut | new.rlike(r"[^\x20\x09-\x0D]"))
    size = F.when(cut, F.length(new)).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.when(cut, new).otherwise(F.col("text")), "n_chars": size}
    return rows.select(*(changed.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose five-word shingles agree to 80 percent.

    Of rows that repeat an id and text one stays. Documents without words are
    no copies of each other, and of those without an id each text stays.
    """
    groups = ngram_groups(docs, n=5, percent=80)
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.xxhash64("row.text").eqNullSafe(F.col("text_hash"))
    return rows.join(chosen, same).groupBy("doc_id", "text_hash").agg(F.first("row").alias("row")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; missing and empty texts stay."""
    return _without(docs, find_items(docs, read_table(spark, root, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens go in the training sequences; a missing or empty text is one end mark."""
    return pack_documents(token_totals(docs), size=F.col("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_copies", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing each one's result to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
