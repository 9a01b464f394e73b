"""Draw the documents of a corpus that look most like a target collection.

Words and runs of words are hashed into buckets, whose frequencies in the corpus
and in the target give each bucket a weight, its log importance. A document's
score is the sum of its features' weights plus Gumbel noise, so that taking the
highest scores draws without replacement in proportion to importance.

Text is handled as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks
all other ASCII characters but letters and digits, after which splitting yields
the words. The checksum of a run of words extends that of the run before it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, stored, utf8

#: Lower-cases A-Z and turns what is no part of a word into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of text that are split at a time, and distinct features that a task counts before it reduces them to buckets.
_SPAN, _HELD = 1 << 20, 1 << 18


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that bound the memory for very long texts."""
    plain, start = (text or b"").translate(WORD_BYTES), 0
    while 0 <= (end := plain.find(b" ", start + _SPAN)):
        yield plain[start:end].split()
        start = end
    yield plain[start:].split()


def features(text: bytes | None, n: int) -> Iterator[list[int]]:
    """Checksums of all runs of 1 to ``n`` words joined by single spaces, in lists of bounded length."""
    held: list[bytes] = []  # the last words of the list before
    for words in word_lists(text):
        old = len(held)
        words = held + words
        sums = list(map(crc32, words))
        yield sums[old:]
        for size in range(2, n + 1):
            sums = [crc32(word, crc32(b" ", before)) for before, word in zip(sums, words[size - 1 :], strict=False)]
            yield sums[max(0, old - size + 1) :]
        held = words[len(words) - n + 1 :] if n > 1 else []


def bucket_counts(docs: DataFrame, text: str, n: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(buckets, np.int64), Counter()

        def reduce() -> None:
            np.add.at(total, np.fromiter(seen.keys(), np.int64, len(seen)) % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for value in utf8(batch.column(0)):
                for sums in features(value, n):
                    seen.update(sums)
                if len(seen) > _HELD:
                    reduce()
        reduce()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    counted = ready(docs).select(F.col(text).cast("string")).mapInArrow(count, "bucket long, features long")
    out = np.zeros(buckets, np.int64)
    for bucket, number in counted.groupBy("bucket").sum("features").collect():  # one row for each bucket at most
        out[bucket] = number
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, with one feature added to each bucket."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variable that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def ranked(rows: DataFrame, order: list[Column], most: int) -> DataFrame:
    """Number the rows in ``order`` from 1 in the column ``rank``; ranks beyond ``most`` are null.

    The rows are sorted across all tasks; each row's place in its part and the
    sizes of the parts before it give its rank, so no task sees all rows.
    """
    placed = stored(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked-rows")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for number, size in sorted(placed.groupBy(part.alias("part")).count().collect()):  # one row for each task
        offsets.append((number, before))
        before += size
    starts = placed.sparkSession.createDataFrame(offsets, "_part long, _before long")
    rank = F.col("_before") + place + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn("rank", F.when(rank <= most, rank)).drop("_at", "_part", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    n: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, those most like ``target``.

    Features are all runs of 1 to ``n`` words. Returns one row per input row:
    ``doc_id``, ``n_features``, ``weight`` (importance), ``score`` (with noise) and ``rank``, from 1
    for the highest score; documents that are not drawn have none. Ties go to
    the smaller id.

    Missing texts have no words and weight 0. Rows that repeat an id share its
    noise and are drawn each; those without an id count as one with an empty id
    and follow others of their score. An empty target gives frequent words low
    weights. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, n, buckets), bucket_counts(target, target_text, n, buckets))

    @F.arrow_udf("words long, n_features long, weight long")
    def weigh(column: pa.Array) -> pa.Array:
        rows = []
        for value in utf8(column):
            words = size = weight = 0
            for i, sums in enumerate(features(value, n)):
                words += len(sums) if i % n == 0 else 0
                size += len(sums)
                weight += int(gains[np.array(sums, np.int64) % buckets].sum()) if sums else 0
            rows.append((words, size, weight))
        columns = zip(*rows, strict=True) if rows else [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["words", "n_features", "weight"])

    weighed = ready(docs).select(F.col(doc_id).alias("doc_id"), weigh(F.col(text).cast("string")).alias("w")).select("doc_id", "w.*")
    weighed = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "importance")
    long_enough = F.col("words") >= min_words
    most = weighed.where(long_enough).count() * percent // 100
    order = [F.desc(long_enough), F.desc("score"), F.asc_nulls_last("doc_id")]
    return ranked(weighed, order, most).select("doc_id", "n_features", "weight", "score", "rank")
