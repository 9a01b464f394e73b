"""Find license notices in texts.

Overlapping windows of words are compared with the notices by MinHash: each
band of the signature is the least value of one hash function over the window's
two-word shingles, and one equal band makes a window a candidate. For a window
that holds a notice the similarity is at least about 0.2, and with 32 bands of
one value such a window is missed less than once in a thousand times. A
candidate counts if it really contains enough of the notice's shingles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.license_texts import SIMILAR_TEXTS, notices
from tvpulse.llm.tables import ready, utf8
from tvpulse.llm.words import distinct, joined, words

#: Wordings by which texts state a license.
NOTICES = notices()
BANDS = 32
_SHINGLE = 2
#: Percent of a text that a copy must hold to be told from similar licenses.
_SURE = 98
#: Texts searched at once.
_TEXTS = 64
_MOST = np.uint64((1 << 64) - 1)
#: Punctuation, which differs between copies of a notice, as do the comment signs before its lines.
_MARKS = string.punctuation.encode()
_ODD = np.random.default_rng(17).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Notice(NamedTuple):
    """A notice's name, its distinct shingles in order, and how many it has with repeats."""

    name: str
    grams: np.ndarray
    size: int


def _step(size: int) -> int:
    """Windows are two steps long and begin at every step, so one of them holds any run as long as a step."""
    return max(2, 1 << (size - 1).bit_length())


def _signatures(known: list[Notice]) -> dict[int, list[dict[int, list[int]]]]:
    """For each step and band the notices by their least value."""
    out: dict[int, list[dict[int, list[int]]]] = {}
    for number, notice in enumerate(known):
        bands = out.setdefault(_step(notice.size), [{} for _ in range(BANDS)])
        for band, least in enumerate((notice.grams[:, None] * _ODD).min(axis=0).tolist()):
            bands[band].setdefault(least, []).append(number)
    return out


def _tables(signatures: dict[int, list[dict[int, list[int]]]]) -> dict[int, np.ndarray]:
    """For each step and band which upper 16 bits the least values have, to pass over most windows quickly."""
    out = {step: np.zeros((BANDS, 1 << 16), bool) for step in signatures}
    for step, bands in signatures.items():
        for band, values in enumerate(bands):
            out[step][band, [v >> 48 for v in values]] = True
    return out


def _candidates(grams: np.ndarray, starts: np.ndarray, signatures: dict, tables: dict[int, np.ndarray]) -> set[tuple[int, int]]:
    """Texts and notices of which a window has an equal band; ``starts`` are the texts' first shingles."""
    top = max(tables)
    padded = np.full(-(-len(grams) // top) * top, _MOST)
    found = set()
    for band in range(BANDS):
        padded[: len(grams)] = grams * _ODD[band]
        least, step = padded, 1
        while step < top:
            least, step = np.minimum(least[::2], least[1::2]), step * 2
            if step not in tables:
                continue
            window = np.minimum(least, np.append(least[1:], _MOST))
            for i in np.flatnonzero(tables[step][band, (window >> np.uint64(48)).astype(np.int64)]).tolist():
                if numbers := signatures[step][band].get(int(window[i])):
                    first, last = np.searchsorted(starts, (i * step, (i + 2) * step - 1), "right") - 1
                    found.update((text, number) for text in range(first, last + 1) for number in numbers)
    return found


def _different(places: list[int], kinds: list[int], reach: int) -> list[int]:
    """For each place how many different shingles begin within ``reach`` words from it."""
    held: dict[int, int] = {}
    out, end = [], 0
    for place, kind in zip(places, kinds, strict=True):
        while end < len(places) and places[end] < place + reach:
            held[kinds[end]] = held.get(kinds[end], 0) + 1
            end += 1
        out.append(len(held))
        held[kind] -= 1
        if not held[kind]:
            del held[kind]
    return out


def _stretches(grams: np.ndarray, notice: Notice, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Places of a notice in a text, from left to right: different shingles found, percent, and where they stand."""
    kinds = np.minimum(np.searchsorted(notice.grams, grams), len(notice.grams) - 1)
    places = np.flatnonzero(notice.grams[kinds] == grams)
    kinds = kinds[places]
    total = len(notice.grams)
    if 100 * len(distinct(kinds)) < percent * total:
        return
    # A stretch may be a quarter longer than the notice; among equally full ones that of the notice's own length is right.
    reach = notice.size * 5 // 4 + 1
    wide, close = (_different(places.tolist(), kinds.tolist(), n) for n in (reach, notice.size))
    at = 0
    while at < len(places):
        if 100 * wide[at] < percent * total:
            at += 1
            continue
        near = range(at, int(np.searchsorted(places, places[at] + reach)))
        at = max(near, key=lambda i: (wide[i], close[i], -i))
        end = int(np.searchsorted(places, places[at] + (notice.size if close[at] == wide[at] else reach)))
        yield wide[at], 100 * wide[at] // total, places[at:end]
        at = end


def _best(hits: list[tuple[int, int, str, np.ndarray]], size: int) -> Iterator[tuple[int, int, str, np.ndarray]]:
    """Without hits that mostly consist of words by which a fuller notice was found.

    Versions of a license differ in few words, and long notices contain short ones.
    """
    taken = np.zeros(size, bool)
    for _, equal in groupby(sorted(hits, key=lambda h: h[:2], reverse=True), key=lambda h: h[:2]):
        kept = [hit for hit in equal if 2 * np.count_nonzero(taken[hit[3]]) <= len(hit[3])]
        for hit in kept:
            taken[hit[3]] = True
        yield from kept


def _in_texts(texts: list[bytes | None], known: list[Notice], signatures: dict, tables: dict[int, np.ndarray], percent: int) -> Iterator[tuple[int, str, int, int, int]]:
    """Notices in texts: the text's number, name, first word, words, and how much of the notice is there."""
    hashes = list(words([(t or b"").translate(None, _MARKS) for t in texts]))
    starts = np.cumsum([0, *map(len, hashes)])
    grams = joined(np.concatenate(hashes), _SHINGLE)
    if not len(grams) or not known:
        return
    for text, pairs in groupby(sorted(_candidates(grams, starts[:-1], signatures, tables)), key=lambda c: c[0]):
        own = grams[starts[text] : max(starts[text], starts[text + 1] - _SHINGLE + 1)]
        hits = [(found, held, known[n].name, places) for _, n in pairs for found, held, places in _stretches(own, known[n], percent)]
        if hits:
            spoken = [i for i, word in enumerate(texts[text].split()) if word.translate(None, _MARKS)]
            for _, held, name, places in sorted(_best(hits, len(own)), key=lambda h: (h[2], h[3][0])):
                first, last = spoken[places[0]], spoken[places[-1] + _SHINGLE - 1]
                yield text, name if held >= _SURE else SIMILAR_TEXTS.get(name, name), first, last - first + 1, held


def find_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every place where a document holds at least ``percent`` of a notice's two-word shingles.

    Returns ``doc_id``, ``license``, ``first_word`` (from 0), ``words`` and ``contained`` (percent).
    Where notices share most of their words, only the one found most fully is reported. A changed copy of a
    text that resembles another license's is reported under both names.
    Words are compared with A-Z lower-cased and without ASCII punctuation. Notices of fewer than two words can't
    be found; missing and empty texts hold none; repeated rows are reported each.
    """
    known = []
    for name, notice in (NOTICES if notices is None else notices).items():
        grams = joined(next(words([notice.encode().translate(None, _MARKS)])), _SHINGLE)
        if len(grams):
            known.append(Notice(name, distinct(grams), len(grams)))
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("contained", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = _signatures(known)
        tables = _tables(signatures)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
            rows = [
                (ids[at + text], *hit)
                for at in range(0, len(texts), _TEXTS)
                for text, *hit in _in_texts(texts[at : at + _TEXTS], known, signatures, tables, percent)
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    rows = ready(docs).select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(scan, "doc_id long, license string, first_word long, words long, contained long")
