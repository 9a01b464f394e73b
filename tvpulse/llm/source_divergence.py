"""Compare the word frequencies of a corpus's sources, language by language.

Each source gives every common word of its language a share, and two sources
differ by the sum of the absolute differences of their shares. Sources use
only some of the words, so the differences are summed row by row: a source adds
its words' effects, found through an index from words to sources, to one row of
sums with a place for each other source. What words that a source lacks add is
known from its share for absent words alone, and is corrected in whole.

Shares are integers (parts of a thousand million), so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, stored, utf8

#: Lower-cases A-Z and blanks all other ASCII characters but letters.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Occurrences that are added to every word's count.
SMOOTHING = 5
#: Different words of sources that a task counts before it passes them on; bytes of text that are split at a time.
_HELD, _SPAN = 1 << 18, 1 << 20
#: Pairs of sources that a task passes on at a time.
_PAIRS = 1 << 18


def _terms(text: bytes | None) -> Counter:
    """How often each word occurs in a text."""
    plain, start, found = (text or b"").translate(LETTER_BYTES), 0, Counter()
    while 0 <= (end := plain.find(b" ", start + _SPAN)):
        found.update(plain[start:end].split())
        start = end
    found.update(plain[start:].split())
    return found


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Documents and occurrences of each word by language and source: ``lang``, ``source``, ``term``, ``docs``, ``count``.

    Every source also has a row with an empty term and no occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def emit() -> pa.RecordBatch:
            rows = [(*group, term, docs[term], number) for group, (docs, counts) in held.items() for term, number in counts.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            out = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            held.clear()
            return pa.RecordBatch.from_arrays([*out[:2], out[2].cast(pa.string()), *out[3:]], ["lang", "source", "term", "docs", "count"])

        size = 0
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group, value in zip(groups, utf8(batch.column(2)), strict=True):
                if group not in held:
                    held[group] = Counter(), Counter({b"": 0})
                docs, counts = held[group]
                size -= len(counts)
                found = _terms(value)
                docs.update(found.keys())
                counts.update(found)
                size += len(counts)
                if size > _HELD:
                    yield emit()
                    size = 0
        yield emit()

    rows = ready(docs).select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(count, "lang string, source string, term string, docs long, count long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``, by long division so that no product overflows."""
    above, below = count + SMOOTHING, F.greatest(total + SMOOTHING * terms, F.lit(1))
    digits = F.lit(0).cast("long")
    for _ in range(3):
        digits = digits * 1000 + F.call_function("div", above * 1000, below)
        above = above * 1000 % below
    return digits + 1


class Shares:
    """The shares of some words in all sources of a language.

    ``source`` and ``term`` number the entries' sources and words, ``share`` is the share of
    each entry, and ``absent`` each source's share for a word that it lacks.
    """

    def __init__(self, source: np.ndarray, term: np.ndarray, share: np.ndarray, absent: np.ndarray):
        self.absent, self.terms = absent, int(term.max(initial=-1)) + 1
        order = np.lexsort((share, source))
        self._terms, self._shares = term[order], share[order]
        self._keys = (source[order] << 31) + self._shares  # shares are below 2**31
        self._sums = np.concatenate(([0], np.cumsum(self._shares)))
        self._edges = np.searchsorted(self._keys, np.arange(len(absent) + 1) << 31)
        by_term = np.argsort(term, kind="stable")
        self._sources, self._held = source[by_term], share[by_term]
        self._starts = np.searchsorted(term[by_term], np.arange(self.terms + 1))

    def _apart(self, source, level) -> np.ndarray:
        """The summed distances between the shares of the sources' own words and a level for each."""
        first, last = self._edges[source], self._edges[source + 1]
        cut = np.searchsorted(self._keys, (source << 31) + level)
        return level * (2 * cut - first - last) + self._sums[first] + self._sums[last] - 2 * self._sums[cut]

    def distances(self, source: int) -> np.ndarray:
        """The distance of one source from each, over all words."""
        own = slice(self._edges[source], self._edges[source + 1])
        terms, shares = self._terms[own], self._shares[own]
        absent, mine = self.absent, self.absent[source]
        everyone = np.arange(len(absent))
        sizes = self._edges[1:] - self._edges[:-1]
        out = np.abs(mine - absent) * (self.terms - len(terms) - sizes)
        out += self._apart(np.full(len(absent), source), absent) + self._apart(everyone, np.full(len(absent), mine))
        # Words that both have were counted as if each lacked the other's.
        starts, counts = self._starts[terms], self._starts[terms + 1] - self._starts[terms]
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        peers, theirs, ours = self._sources[places], self._held[places], np.repeat(shares, counts)
        np.add.at(out, peers, np.abs(ours - theirs) - np.abs(ours - absent[peers]) - np.abs(mine - theirs) + np.abs(mine - absent[peers]))
        return out


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between all sources over one block of words; rows without a term hold a source's share for absent words."""
    table = pa.Table.from_batches(batches).combine_chunks()
    marks = table.filter(table["term"].is_null())
    names = marks["source"].combine_chunks()
    rows = table.filter(table["term"].is_valid())
    numbers = {name: i for i, name in enumerate(names.to_pylist())}
    source = np.array([numbers[x] for x in rows["source"].to_pylist()], np.int64)
    term = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    shares = Shares(source, term, rows["share"].to_numpy(), marks["share"].to_numpy())
    step = max(1, _PAIRS // len(names))
    for low in range(0, len(names), step):
        some = np.arange(low, min(low + step, len(names)))
        a, b = np.repeat(some, len(names)), np.tile(np.arange(len(names)), len(some))
        value = np.concatenate([shares.distances(i) for i in some])[a != b]
        a, b = a[a != b], b[a != b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([table["lang"][0].as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)], ["lang", "source", "item", "value"]
        )


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, top_terms: int = 50, block: int = 1 << 18
) -> DataFrame:
    """How far the sources of each language are apart, and by which words each stands out.

    Words are runs of letters and non-ASCII characters, with A-Z lower-cased. A
    language's words are those in at least ``min_docs`` of its documents. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * ``pair``: every other source of the language with its distance, largest first.
    * ``term``: up to ``top_terms`` words that the source uses more than the language as a whole.

    Ties go to the item that is smaller in UTF-8. Missing texts, languages and
    sources count as empty ones. A source without words is compared all the
    same; where a language has no common words all distances are 0. Repeated
    rows count each.

    Words are dealt over blocks of about ``block`` entries that are summed in
    tasks of their own, so a task's memory depends on that and on the number of
    sources, whatever the size of the corpus or of one source.
    """
    counts = stored(term_counts(docs, text, lang, source), "source-terms")
    words = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("everywhere"), F.count("*").alias("sources"))
    words = stored(words.where(F.col("docs") >= min_docs).drop("docs"), "common-terms")
    langs = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"), F.sum("sources").alias("entries"))
    kept = counts.join(words, ["lang", "term"]).select("lang", "source", "term", "count", "everywhere")
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total", "entries"]).withColumn("blocks", F.call_function("div", F.col("entries"), F.lit(block)) + 1), "source-totals")

    own = share(F.col("count"), F.col("total"), F.col("terms"))
    shares = stored(
        kept.join(groups, ["lang", "source"]).select(
            "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", own.alias("share"), share(F.col("everywhere"), F.col("lang_total"), F.col("terms")).alias("usual")
        ),
        "source-shares",
    )
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("share")
    )
    pairs = shares.drop("usual").unionByName(absent).groupBy("lang", "block").applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
    return pairs.unionAll(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns))
