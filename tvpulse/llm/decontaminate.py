"""Find passages of test items in documents, allowing for edits.

An item may differ from a passage by a number of edits that depends on its
length. Cut into one piece more than it may have edits, at least one piece
must be in the passage unchanged. So one automaton searches all pieces in each
text at once, and only around its hits is the edit distance computed, with the
bits of one long number standing for a whole column of the distance table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready


#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Han.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(f"(?:(?![{_UNSPACED}])\\w)+|[{_UNSPACED}]{{2}}")
_IN_WORD = re.compile(f"(?![{_UNSPACED}])\\w(?![{_UNSPACED}])\\w")


def plain(text: str | None) -> str:
    """The text in lower case with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of nearly equal length that make up the item, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_bits(item: str) -> dict[str, int]:
    """For each letter a number whose bits mark its places in the item."""
    out: dict[str, int] = {}
    for i, letter in enumerate(item):
        out[letter] = out.get(letter, 0) | 1 << i
    return out


def closest(item: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """The least edit distance between the item and any passage of the text, and where that passage ends.

    Myers' bit-parallel search: ``up`` and ``down`` mark where the distance
    rises or falls from one row of the item to the next.
    """
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, now = full, 0, size
    best, end = size, 0
    for i, letter in enumerate(text):
        same = item.get(letter, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        if rise & last:
            now += 1
        elif fall & last:
            now -= 1
        rise = rise << 1 & full
        fall = fall << 1 & full
        up = fall | ~(diagonal | rise) & full
        down = rise & diagonal
        if now < best:
            best, end = now, i + 1
    return best, end


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether the passage begins and ends at word borders."""
    return not (start and _IN_WORD.match(text, start - 1)) and not _IN_WORD.match(text, end - 1)


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of bounded size."""
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_percent: int = 5,
    min_words: int = 1,
    block_chars: int = 1 << 23,
) -> DataFrame:
    """The test items that occur in each document.

    Both sides are compared in lower case with white space collapsed. An item of
    n characters matches a passage at most ``n * edit_percent // 100`` edits
    away. Returns one row for each document and item: ``doc_id``, ``text_hash``
    (Spark's xxhash64 of the text), ``item_id``, ``edits`` (the least found) and
    ``ends_at`` (where that passage ends in the plain text).

    Items too short for any edit must occur unchanged and at word borders.
    Single words are found wherever they are used, so a collection with such
    items may call for ``min_words``, which leaves out items of fewer words (two letters count
    as a word in scripts without spaces). Missing and blank items are never found.
    Items with equal texts are all reported; repeated rows
    of items or documents give repeated results. The items are read in blocks of
    ``block_chars`` characters and every block is searched in all documents.
    """
    wanted = items.select(F.col(item_id).cast("long"), F.col(item_text).cast("string")).dropna(subset=[item_text])
    source = ready(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    schema = "doc_id long, text_hash long, item_id long, edits int, ends_at long"
    found = [source.mapInArrow(_searcher(block, edit_percent, min_words), schema) for block in _blocks(wanted, block_chars)]
    if not found:
        return source.limit(0).mapInArrow(_searcher([], edit_percent, min_words), schema)
    return reduce(DataFrame.unionAll, found)


def _searcher(block: list[tuple[int, str]], edit_percent: int, min_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        owners: dict[str, list[tuple[int, int]]] = {}
        known: list[tuple[str, list[int], int]] = []
        by_text: dict[str, list[int]] = {}
        for item, value in block:
            if (value := plain(value)) and (min_words < 2 or len(_WORD.findall(value)) >= min_words):
                by_text.setdefault(value, []).append(item)
        for value, ids in by_text.items():
            edits = len(value) * edit_percent // 100
            for at, piece in pieces(value, edits):
                owners.setdefault(piece, []).append((len(known), at))
            known.append((value, ids, edits))
        if not known:
            return
        tree = ahocorasick.Automaton()
        for piece, places in owners.items():
            tree.add_word(piece, (len(piece), places))
        tree.make_automaton()
        bits = [letter_bits(value) for value, *_ in known]
        for batch in batches:
            rows: list[tuple] = []
            for doc, value, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for item, edits, end in _in_text(plain(value), tree, known, bits):
                    rows += [(doc, digest, i, edits, end) for i in known[item][1]]
            yield pa.RecordBatch.from_pydict(
                dict(zip(("doc_id", "text_hash", "item_id", "edits", "ends_at"), map(list, zip(*rows, strict=True)) if rows else ([], [], [], [], []), strict=True)),
                schema=pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int64())]),
            )

    return search


def _in_text(text: str, tree, known: list, bits: list) -> list[tuple[int, int, int]]:
    """Items within their budget: number, edits and the passage's end."""
    starts: dict[int, set[int]] = {}
    for end, (size, places) in tree.iter(text):
        for item, at in places:
            starts.setdefault(item, set()).add(end + 1 - size - at)
    out = []
    for item, places in starts.items():
        value, _, edits = known[item]
        if not edits:
            ends = [start + len(value) for start in places if _stands_alone(text, start, start + len(value))]
            out += [(item, 0, min(ends))] if ends else []
            continue
        best, reach = (edits + 1, 0), -1
        for start in sorted(places):
            if start <= reach:  # the last window covers this one
                continue
            window = text[max(0, start - edits) : start + len(value) + 3 * edits + 1]
            distance, end = closest(bits[item], len(value), window)
            best = min(best, (distance, max(0, start - edits) + end))
            reach = start + edits
        if best[0] <= edits:
            out.append((item, *best))
    return out
