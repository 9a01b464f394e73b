"""Divide documents over shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts are indivisible. From large to small, each enters the
shard whose free capacity it fits most tightly, found in a balanced tree; the
capacity is the smallest at which the wanted number of shards holds everything.

Only a bounded number of pieces is placed this way. Groups that are tiny beside
a shard travel in bundles that are made in parallel, most of them coarse and
some fine, so that the fine ones can fill the last gaps.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.tables import stored

#: A coarse bundle is this part of a shard, and a fine bundle that part.
COARSE, FINE = 200, 20_000
#: One small group in so many travels in a fine bundle.
FINE_SHARE = 64


class FreeSpaces:
    """Free capacities of open shards in a binary tree over all values, whose depth never changes."""

    def __init__(self, largest: int):
        self._top = 1 << largest.bit_length()
        self._held: dict[int, int] = defaultdict(int)
        self._shards: dict[int, list[int]] = defaultdict(list)

    def _count(self, space: int, change: int) -> None:
        node = space | self._top
        while node:
            self._held[node] += change
            node >>= 1

    def add(self, space: int, shard: int) -> None:
        self._shards[space].append(shard)
        self._count(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest space of at least ``size`` and its shard."""
        node = size | self._top
        if not self._held[node]:
            while node > 1 and (node & 1 or not self._held[node | 1]):
                node >>= 1
            if node <= 1:
                return None
            node |= 1
        while node < self._top:
            node = 2 * node if self._held[2 * node] else 2 * node + 1
        space = node - self._top
        self._count(space, -1)
        return space, self._shards[space].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size, using as few shards of this capacity as best fit finds.

    No size may be larger than the capacity.
    """
    spaces, shards, used = FreeSpaces(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = spaces.take(sizes[i])
        if found is None:
            found, used = (capacity, used), used + 1
        spaces.add(found[0] - sizes[i], found[1])
        shards[i] = found[1]
    return shards


def divide(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, for this number of shards of nearly equal sums.

    A size above the mean of what is left gets a shard of its own. The others
    are packed at the smallest capacity that suffices.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    out, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        out[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if rest:
        held = [sizes[i] for i in rest]
        low = max(-(-left // (shards - alone)), held[0])
        step, best = max(1, low >> 14), None
        while best is None or max(best) >= shards - alone:  # first find a capacity that suffices
            best, top = best_fit_decreasing(held, low + step), low + step
            step *= 2
        low = max(low, top - step // 2)
        while top - low > max(1, low >> 14):
            middle = (low + top) // 2
            packed = best_fit_decreasing(held, middle)
            if max(packed) < shards - alone:
                best, top = packed, middle
            else:
                low = middle
        for i, shard in zip(rest, best, strict=True):
            out[i] = alone + shard
    return out


def shard_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 40, overhead: int = 16, rows_per_task: int = 1 << 20) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    A document's size is its text in UTF-8 plus ``overhead``. Equal texts share a
    shard, and a missing text counts as empty. If one text's copies outweigh an
    equal share, they fill a shard alone and the others share the rest evenly.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, which numbers the shard's rows from 0 without gaps. Rows that repeat
    an id each get a slot.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(value) + overhead).cast("long").alias("size"),
        F.crc32(value).alias("text_crc32"),
        F.unhex(F.md5(value)).alias("digest"),
    )
    rows = stored(rows, "shard-rows")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("held"))
    total, count, held = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()

    fine = F.pmod(F.xxhash64("digest"), F.lit(FINE_SHARE)) == 0
    unit = F.when(fine, F.lit(max(1, total // shards // FINE))).otherwise(F.lit(max(1, total // shards // COARSE)))
    bucket = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(count // rows_per_task + 1))
    groups = groups.select("digest", "bytes", fine.alias("fine"), unit.alias("unit"), bucket.alias("bucket"))
    running = F.sum("bytes").over(Window.partitionBy("bucket", "fine").orderBy("digest").rowsBetween(Window.unboundedPreceding, -1))
    small = groups.where("bytes < unit").withColumn("bundle", F.floor(F.coalesce(running, F.lit(0)) / F.col("unit")))
    large = groups.where("bytes >= unit").withColumn("bundle", F.lit(None).cast("long"))
    key = F.when(F.col("bundle").isNull(), F.hex("digest")).otherwise(F.concat_ws("-", "bucket", "fine", "bundle"))
    groups = stored(small.unionByName(large).select("digest", "bytes", key.alias("piece")), "shard-groups")

    # A shard has about COARSE coarse pieces and FINE / FINE_SHARE fine ones, so this list is short at any scale.
    pieces = groups.groupBy("piece").agg(F.sum("bytes").alias("bytes")).orderBy("piece").collect()
    places = divide([p["bytes"] for p in pieces], shards)
    placed = docs.sparkSession.createDataFrame([(p["piece"], s) for p, s in zip(pieces, places, strict=True)], "piece string, shard int")
    rows = rows.join(groups.join(placed, "piece").select("digest", "shard"), "digest").drop("digest")

    # One shard can hold most rows, all copies of a text or without an id.
    spread = rows.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(held // rows_per_task + 1)))
    spread = stored(spread, "shard-places")
    before = F.sum("held").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = spread.groupBy("shard", "part").agg(F.count("*").alias("held")).select("shard", "part", F.coalesce(before, F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return spread.withColumn("within", within).join(first, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).cast("long").alias("slot")
    )
