"""Find documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Documents with the same set form a class and only classes are
compared. Each class sorts its n-grams from rare to frequent; two sets that
are similar enough must share an n-gram among the first few (the prefix), so
classes meet only there. Length, position and suffix filters drop most pairs
that met by chance, and each remaining pair is verified once on the texts.

Links matter here for the groups they form. So each prefix n-gram first links
its classes to the one that holds it earliest, and only classes which are then
still in different groups are compared with each other. A group of thousands
of near copies costs thousands of comparisons instead of millions, and no
group misses a member.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tvpulse.llm.components import components
from tvpulse.llm.tables import ready, stored, utf8
from tvpulse.llm.words import shingle_sets

#: Counters of n-gram frequency; n-grams that share a counter only blur the order from rare to frequent.
COUNTERS = 1 << 20
_PART = 1 << 14
#: Classes of n-grams whose sizes the suffix filter compares.
BINS = 64


def ngram_counts(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """How many documents hold the n-grams of each counter, over all documents.

    Every task counts its own documents and the partial counts are added by
    part, so neither memory nor the result grows with the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for grams in shingle_sets(utf8(batch.column(0)), n):
                np.add.at(total, (grams % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = [i for i in range(COUNTERS // _PART) if total[i * _PART : (i + 1) * _PART].any()]
        packed = [zlib.compress(total[i * _PART : (i + 1) * _PART].tobytes(), 1) for i in parts]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(x), np.int64) for x in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    kind = "part int, counts binary"
    counts = np.zeros(COUNTERS, np.int64)
    parts = ready(docs).select(text).mapInArrow(count, kind).groupBy("part").applyInPandas(add, kind)
    for row in parts.collect():  # at most COUNTERS numbers, whatever the input
        counts[row["part"] * _PART : (row["part"] + 1) * _PART] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return counts


def _needed(a, b, percent: int):
    """The smallest overlap of two sets of these sizes that reaches the threshold."""
    return F.ceil((a + b) * F.lit(percent) / F.lit(100 + percent))


def _described(docs: DataFrame, doc_id: str, text: str, n: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: set size, a digest of the set, its n-grams by class, and its prefix, rare n-grams first."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, digests, bins, prefixes = [], [], [], []
            for grams in shingle_sets(utf8(batch.column(2)), n):
                size = len(grams)
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if size else None)
                by_bin = np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=BINS)
                bins.append(by_bin.astype(np.uint32).tobytes())
                order = np.lexsort((grams, counts[(grams % np.uint64(COUNTERS)).astype(np.int64)]))
                prefixes.append(grams[order[: size - (size * percent + 99) // 100 + 1 if size else 0]].view(np.int64))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)),
                pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bins, pa.binary()), lists],
                ["doc_id", "text_hash", "size", "digest", "bins", "prefix"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("string"))
    return rows.mapInArrow(describe, "doc_id long, text_hash long, size long, digest binary, bins binary, prefix array<long>")


@F.arrow_udf(LongType())
def _most_shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Suffix filter: two sets can't share more n-grams of a class than the smaller number that either has."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint32).reshape(-1, BINS) for v in (a, b))
    return pa.array(np.minimum(x, y).sum(axis=1, dtype=np.int64))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of classes that reach the threshold, decided on a text of each class."""
    sides = classes.select("node", "size", "bins")
    a, b = (sides.select(*(F.col(c).alias(f"{side}_{c}") for c in sides.columns)) for side in "ab")
    pairs = (
        pairs.join(a, F.col("a") == F.col("a_node"))
        .join(b, F.col("b") == F.col("b_node"))
        .where(_most_shared("a_bins", "b_bins") >= _needed(F.col("a_size"), F.col("b_size"), percent))
        .select("a", "b")
    )
    pairs = stored(pairs, "ngram-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "doc_id", "text_hash"), "node")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("hash"), F.col(text).cast("string").alias("text"))
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")), "ngram-texts")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(utf8(left), n), shingle_sets(utf8(right), n), strict=True):
            both = np.concatenate((x, y))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return (
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
        .where(similar("a_text", "b_text"))
        .select("a", "b")
    )


def _met(apart: DataFrame, percent: int, block: int) -> DataFrame:
    """Pairs ``x``, ``y`` of classes in different groups that share a prefix n-gram, ``x`` the smaller set.

    Sizes fall into bands as wide as the threshold allows, so a class meets only
    those of its own band and the next. Where more than ``block`` classes would meet, both sides are
    dealt over parts and each pair of parts is a task of its own.
    """
    band = F.floor(F.log("size") / math.log(100.01 / percent)).cast("int")
    rows = apart.select("gram", band.alias("band"), F.struct("size", "node", "place", "component").alias("x"))
    many = rows.groupBy("gram", "band").count().where(F.col("count") > block)
    many = many.select("gram", F.explode(F.array("band", F.col("band") - 1)).alias("band"), "count").groupBy("gram", "band").agg(F.max("count").alias("count"))
    many = stored(many.select("gram", "band", F.ceil(F.col("count") / block).cast("int").alias("parts")), "ngram-common")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for each part of the other side."""
        side = side.join(many, ["gram", "band"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        return side.withColumn(own, F.pmod(F.xxhash64("x.node"), "parts").cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    larger = rows.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))
    x, y = dealt(rows, "left", "right"), dealt(larger, "right", "left").withColumnRenamed("x", "y")
    return x.join(y, ["gram", "band", "left", "right"]).where("x.component <> y.component and (x.size < y.size or x.size = y.size and x.node < y.node)")


def ngram_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, block: int = 2048) -> DataFrame:
    """Groups of documents connected by near-equal n-gram sets.

    Returns one row per input row: ``doc_id``, ``text_hash`` (Spark's xxhash64 of
    the text), ``n_shingles`` (size of its set) and ``component_id``, the smallest
    id in its group. Two documents link when 100 * shared >= percent * union.

    A text with fewer than ``n`` words is one n-gram. Missing texts and texts
    without words have size 0 and link with nothing, so their group is their own
    id. Rows that repeat an id count as documents of their own. A missing id
    stays missing and is never a group's smallest unless the group has no other.
    Other columns are ignored. ``block`` bounds how many classes with a common
    n-gram meet in one task.
    """
    counts = ngram_counts(docs, text, n)
    rows = stored(_described(docs, doc_id, text, n, percent, counts), "ngram-sets")
    classes = rows.where("size > 0").groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "text_hash", "size", "bins", "prefix"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one")
    )
    classes = stored(classes.select("digest", F.monotonically_increasing_id().alias("node"), "one.*"), "ngram-classes")

    places = classes.select("node", "size", F.posexplode("prefix").alias("place", "gram"))
    first = places.groupBy("gram").agg(F.count("*").alias("held"), F.min(F.struct("place", "node", "size")).alias("first")).where("held > 1")
    places = stored(places.join(first.drop("held"), "gram"), "ngram-places")

    def close(size_a, place_a, size_b, place_b):
        """Length filter, and position filter: what follows the shared n-gram must be long enough on both sides."""
        return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
            F.least(size_a - place_a, size_b - place_b) >= _needed(size_a, size_b, percent)
        )

    col = F.col
    met = places.where(col("node") != col("first.node")).where(close(col("size"), col("place"), col("first.size"), col("first.place")))
    met = met.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct().checkpoint()
    links = stored(_verified(met, classes, docs, doc_id, text, n, percent), "ngram-links")
    groups = components(links)

    apart = places.drop("first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = apart.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(apart.join(mixed.select("gram"), "gram"), "ngram-apart")
    rest = _met(apart, percent, block).where(close(col("x.size"), col("x.place"), col("y.size"), col("y.place")))
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().join(met, ["a", "b"], "left_anti").checkpoint()
    links = links.unionAll(stored(_verified(rest, classes, docs, doc_id, text, n, percent), "ngram-links"))

    member = classes.select("node", "digest", "doc_id").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(least, "component").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
