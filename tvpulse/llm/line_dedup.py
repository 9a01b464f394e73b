"""Remove lines that many documents repeat, keeping each in one document.

Two Bloom filters find the suspects cheaply. Every task notes the lines of its
documents in a once-seen filter and those it meets again in a twice-seen one;
merged over all tasks, the twice-seen filter holds every line that occurs in
two documents or more, and few others. Only lines it holds are shuffled, as
128-bit digests, to be counted exactly and to choose the document that keeps
them.

The filters' size follows the number of lines up to ``max_filter_bytes``.
Beyond that more lines pass the filter and are shuffled; the result is the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, stored, utf8

_WHITE = b" \t\n\x0b\x0c\r"
_PART = 1 << 13
#: Filter bits that each line sets.
_PROBES = 3


def _keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Each line's key, or None for a line that is too short to compare."""
    keys: list[bytes | None] = []
    for line in (text or b"").lower().split(b"\n"):  # bytes.lower() changes A-Z only
        key = line.strip(_WHITE)
        size = len(key)
        if size < 4 * min_chars and size >= min_chars:
            size = len(key.decode("utf-8", "replace"))
        keys.append(key if size >= min_chars else None)
    return keys


def _digests(text: bytes | None, min_chars: int) -> set[bytes]:
    import xxhash

    return {xxhash.xxh3_128_digest(k) for k in _keys(text, min_chars) if k is not None}


def _bits(digests: list[bytes], size: int) -> np.ndarray:
    """The filter bits of each digest, one row for each probe."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    step = np.arange(_PROBES, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + step * (halves[:, 1] | np.uint64(1))) & np.uint64(size - 1)).astype(np.int64)


def _has(held: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether a filter, eight bits to a byte, has each of the bits."""
    return (held[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _set(held: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(held, bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8))


def repeated_filter(docs: DataFrame, text: str, min_chars: int, max_filter_bytes: int) -> np.ndarray:
    """The twice-seen filter over all documents, eight bits to a byte. A task holds two filters of this size."""
    lines = docs.agg(F.sum(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    size = max(8 * _PART, min(1 << (8 * int(lines)).bit_length(), 8 * (1 << max_filter_bytes.bit_length() - 1)))

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)
        for batch in batches:
            held: list[bytes] = []
            for value in [*utf8(batch.column(0)), None]:
                held += _digests(value, min_chars)
                if held and (value is None or len(held) > 4096):
                    bits = _bits(held, size)
                    again = _has(once, bits).all(axis=0)
                    # A line can also meet itself within these few thousand.
                    order = np.lexsort(bits[::-1])
                    same = (bits[:, order[1:]] == bits[:, order[:-1]]).all(axis=0)
                    again[order[1:][same]] = True
                    _set(twice, bits[:, again])
                    _set(once, bits)
                    held = []
        once, twice = once.reshape(-1, _PART), twice.reshape(-1, _PART)
        for i in np.flatnonzero(once.any(axis=1)).tolist():
            packed = (pa.array([zlib.compress(x[i].tobytes(), 1)], pa.binary()) for x in (once, twice))
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), *packed], ["part", "once", "twice"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(_PART, np.uint8), np.zeros(_PART, np.uint8)
        for x, y in zip(rows["once"], rows["twice"], strict=True):
            seen = np.frombuffer(zlib.decompress(x), np.uint8)
            twice |= np.frombuffer(zlib.decompress(y), np.uint8) | (once & seen)
            once |= seen
        return pd.DataFrame({"part": rows["part"][:1], "twice": [twice.tobytes()]})

    noted = ready(docs).select(F.col(text).cast("string")).mapInArrow(note, "part long, once binary, twice binary")
    out = np.zeros(size // 8, np.uint8)
    for row in noted.groupBy("part").applyInPandas(merge, "part long, twice binary").collect():  # max_filter_bytes at most
        out[row["part"] * _PART : (row["part"] + 1) * _PART] = np.frombuffer(row["twice"], np.uint8)
    return out


def _id_filter(ids: DataFrame, max_filter_bytes: int) -> np.ndarray:
    """A filter with one bit for each id, about eight times as many bits as ids."""
    size = min(1 << (8 * ids.count() + 1024).bit_length(), 8 * (1 << max_filter_bytes.bit_length() - 1))
    bit = F.xxhash64("id").bitwiseAND(F.lit(size - 1))
    words = ids.select(F.shiftright(bit, 5).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int")).alias("bits"))
    held = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()  # max_filter_bytes / 4 rows at most
    out = np.zeros(size // 32, "<u4")
    out[held["word"].to_numpy()] = held["bits"].to_numpy()
    return out.view(np.uint8)


def drop_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    max_filter_bytes: int = 1 << 25,
    keep_one: bool = True,
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more from all but the document with the largest id.

    Lines end at ``\\n``. They are compared without white space at their ends and
    with A-Z lower-cased; those of fewer than ``min_chars`` characters always
    stay. A document that keeps a line keeps all its copies. Without ``keep_one``
    no document keeps them.

    Returns the input with a column ``deduplicated`` (in place of one that has this name): the
    kept lines as ``text`` and ``n_lines`` and ``n_dropped``. A missing or empty text is one empty line
    and becomes an empty text. Rows that repeat an id count as documents of their
    own, and all rows with a line's largest id keep it; missing ids are smaller
    than any other. The input may have any further columns.

    Texts are shuffled only if their document loses lines, and a few others that
    a filter over the ids of these documents lets through.
    """
    twice = repeated_filter(docs, text, min_chars, max_filter_bytes)

    @F.arrow_udf("array<binary>")
    def suspects(column: pa.Array) -> pa.Array:
        size, out = 8 * len(twice), []
        for value in utf8(column):
            held = sorted(_digests(value, min_chars))
            if held:
                held = [held[i] for i in np.flatnonzero(_has(twice, _bits(held, size)).all(axis=0))]
            out.append(held)
        return pa.array(out, pa.list_(pa.binary()))

    found = ready(docs).select(F.col(doc_id).alias("id"), F.explode(suspects(F.col(text).cast("string"))).alias("line"))
    found = stored(found, "suspected-lines")
    repeated = found.groupBy("line").agg(F.count("*").alias("held"), F.max("id").alias("keeper")).where(F.col("held") >= min_docs)
    repeated = stored(repeated, "repeated-lines")  # a join of stored tables can split a very common line
    dropped = found.join(repeated, "line")
    if keep_one:
        dropped = dropped.where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = stored(dropped.groupBy("id").agg(F.collect_set("line").alias("lines")), "dropped-lines")
    touched = _id_filter(dropped, max_filter_bytes)

    @F.arrow_udf("boolean")
    def may_lose_lines(hashes: pa.Array) -> pa.Array:
        return pa.array(_has(touched, hashes.to_numpy(zero_copy_only=False) & (8 * len(touched) - 1)))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rewritten(column: pa.Array, lines: pa.Array) -> pa.Array:
        import xxhash

        texts, counts, gone = [], [], []
        for value, drop in zip(utf8(column), lines.to_pylist(), strict=True):
            value, drop = value or b"", set(drop or ())
            all_lines = value.split(b"\n")
            if drop:
                keys = _keys(value, min_chars)
                value = b"\n".join(x for x, k in zip(all_lines, keys, strict=True) if k is None or xxhash.xxh3_128_digest(k) not in drop)
                gone.append(sum(k is not None and xxhash.xxh3_128_digest(k) in drop for k in keys))
            else:
                gone.append(0)
            texts.append(value)
            counts.append(len(all_lines))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    whole = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))
    lines = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    unchanged = F.struct(whole.alias("text"), lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    loses = may_lose_lines(F.xxhash64(F.col("row")[doc_id]))
    # Always joined by shuffling, so that small and large inputs follow the same plan.
    together = rows.where(loses).join(dropped.hint("merge"), F.col("row")[doc_id].eqNullSafe(F.col("id")), "left")
    # Declared to vary, since a filter on its result would otherwise run it twice.
    changed = together.select("row", rewritten.asNondeterministic()(F.col("row")[text].cast("string"), F.col("lines")).alias("deduplicated"))
    out = changed.unionAll(rows.where(~loses).select("row", unchanged.alias("deduplicated")))
    return out.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "deduplicated"), "deduplicated")
