"""Pack documents into training sequences of a few permitted lengths, wasting little.

Documents are placed from long to short, each into the open sequence whose free
space fits it most tightly. When none fits, a new one is opened at the length
that should cost least for each token it will hold, judged by the shorter
documents that are left to fill it. In the end every sequence shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, stored

#: Permitted sequence lengths in tokens.
LENGTHS = (2048, 4096, 8192, 16384)
#: Sequence length at which attention costs as much as the rest of a layer.
ATTENTION_EQUALS = 32768


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear work plus attention, which grows with the square."""
    return length * (1 + length / ATTENTION_EQUALS)


def pack(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size its bin, its place in the bin, and the bin's final length."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    falling = -sizes[order]
    left = np.concatenate((np.cumsum(sizes[order][::-1])[::-1], [0]))  # what is still to be placed from here on
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    opened: list[int] = []
    spaces: list[int] = []  # the different free spaces of open bins, sorted
    by_space: dict[int, list[int]] = {}
    free = 0
    for at, item in enumerate(order):
        size = int(sizes[item])
        i = bisect_left(spaces, size)
        if i < len(spaces):
            space = spaces[i]
            number = by_space[space].pop()
            if not by_space[space]:
                del by_space[space], spaces[i]
            free -= space
        else:
            def per_token(length: int) -> float:
                gap = length - size
                fitting = int(left[max(at + 1, int(np.searchsorted(falling, -gap)))])
                return sequence_cost(length) / (size + min(gap, max(0, fitting - free)))

            space = min((x for x in lengths if x >= size), key=per_token)
            number = len(used)
            used.append(0)
            opened.append(space)
        bins[item], places[item] = number, used[number]
        used[number] += size
        if space > size:
            if space - size not in by_space:
                insort(spaces, space - size)
            by_space.setdefault(space - size, []).append(number)
            free += space - size
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return bins, places, final[bins]


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    size: Column | None = None,
    lengths: Sequence[int] = LENGTHS,
    group_tokens: int = 1 << 26,
    group_rows: int = 1 << 20,
) -> DataFrame:
    """Assign every token of every document to a training sequence.

    ``size`` gives a document's number of tokens. By default tokens are the
    bytes of the column ``text`` in UTF-8 and one end mark, so a missing or empty
    text is one token. Documents longer than the longest sequence are cut into
    pieces of that length and a rest.

    Returns one row per piece: ``doc_id``, ``start`` and ``size`` (its tokens in the
    document), ``sequence_id``, ``place`` (its first token in the sequence) and
    ``sequence_length``. Rows that repeat an id are packed as documents of their
    own. Pieces are spread over groups of about ``group_tokens`` tokens, and ``group_rows`` pieces at most,
    that are packed independently, so a task's memory doesn't grow with the
    input or with one id; only sizes are shuffled, no texts.
    """
    longest = max(lengths)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else size
    sized = ready(docs).select(F.col(doc_id).cast("long").alias("doc_id"), size.cast("long").alias("total"), F.monotonically_increasing_id().alias("row"))
    sized = stored(sized, "document-sizes").where("total > 0")  # a filter before would compute sizes twice
    tokens, parts = sized.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum(F.ceil(F.col("total") / longest)), F.lit(0))).first()
    groups = max(tokens // group_tokens, 2 * parts // group_rows) + 1
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))).alias("start")
    pieces = sized.select("doc_id", "total", "row", starts).select(
        "doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).cast("long").alias("size"), F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("group")
    )

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "size"], ignore_index=True)
        bins, places, final = pack(rows["size"].to_numpy(np.int64), lengths)
        return rows[["doc_id", "start", "size"]].assign(sequence_id=rows["group"] * 2**32 + bins, place=places, sequence_length=final)

    return pieces.groupBy("group").applyInPandas(
        place, "doc_id long, start long, size long, sequence_id long, place long, sequence_length long"
    )
