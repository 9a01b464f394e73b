"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, letters of other scripts that look Latin
become Latin, and digits or signs that stand for letters become those letters.
One automaton then finds all terms in a text. A term is a whole word or the
first letters of words, and counts unless it stands in an exception phrase.
The weights found are divided by the text's length, and a curve fitted to the
labels turns the result into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, stored

#: Cyrillic and Greek letters, and what they look like.
LOOKALIKES = dict(zip("аеорсхуіѕјкмтвнαεικνορτυχ", "aeopcxyisjkmtbhaeikvoptux", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
_FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
_APART = re.compile(r"[\W\d_]+")
#: Lengths of the word beginnings that can be terms.
STEMS = (4, 5)
#: Different terms that a task counts before it passes them on.
_HELD = 300_000


def folded(text: str | None) -> str:
    """The text's folded words, each between single spaces."""
    return f" {_APART.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


def _terms(words: set[str]) -> set[str]:
    """Terms are written with a space where a word begins or ends."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for n in STEMS for w in words if len(w) > n}


@dataclass
class Lexicon:
    """Terms with weights, phrases in which terms don't count, and the curve's offset and slope."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    offset: float = -4.0
    slope: float = 1.0

    def matcher(self):
        """A function from a text to its weight per length and the words that counted."""
        import ahocorasick

        tree = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            tree.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            tree.add_word(phrase, (len(phrase), None))
        tree.make_automaton()

        def match(text: str | None) -> tuple[float, list[int], str]:
            plain = folded(text)
            if not len(tree) or plain.isspace():
                return 0.0, [], plain
            best: dict[int, float] = {}
            spared: set[int] = set()
            for end, (size, weight) in tree.iter(plain):
                start = end + 1 - size
                if weight is None:
                    spared.update(i for i in range(start, end) if plain[i] == " ")
                else:
                    best[start] = max(best.get(start, 0.0), weight)
            counted = sorted(best.keys() - spared)
            return sum(best[i] for i in counted) / math.sqrt(plain.count(" ")), counted, plain

        return match


def _by_term(rows: DataFrame, terms, least: float, z: float = 1.28) -> DataFrame:
    """Each term's documents by label, and the lower end of its log odds ratio, for those above ``least``."""
    schema = "term string, toxic long, clean long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Counter(), Counter()

        def emit() -> pa.RecordBatch:
            names = sorted(both[0].keys() | both[1].keys())
            columns = [names, [both[1][x] for x in names], [both[0][x] for x in names]]
            for c in both:
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["term", "toxic", "clean"])

        for batch in batches:
            for text, toxic in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                both[toxic].update(terms(text))
                if len(both[0]) + len(both[1]) > _HELD:
                    yield emit()
        yield emit()

    totals = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(x or 0) for x in totals)
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    weight = F.log(t / c) + math.log((clean + 1) / (toxic + 1)) - z * F.sqrt(1 / t + 1 / c)
    counted = rows.select("text", "toxic").mapInArrow(count, schema).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return counted.where("toxic > 1").withColumn("weight", weight).where(F.col("weight") >= least)


def learn_terms(rows: DataFrame, least: float = 2.0, most: int | None = None) -> Lexicon:
    """A lexicon from documents ``text`` with ``toxic`` 0 or 1.

    Terms are those whose log odds ratio is surely above ``least``, all of them
    unless ``most`` asks for the heaviest only; the given documents bound their
    number. A phrase of a term and a neighbouring word is an exception when clean
    documents hold it surely more often than toxic ones.
    """

    def heaviest(terms: DataFrame) -> list:
        return (terms if most is None else terms.orderBy(F.desc("weight"), "term").limit(most)).collect()

    weights = {r["term"]: r["weight"] for r in heaviest(_by_term(rows, lambda text: _terms(set(folded(text).split())), least))}
    lexicon = Lexicon(weights)
    held: list = []

    def phrases(text: str) -> set[str]:
        if not held:
            held.append(lexicon.matcher())
        _, places, plain = held[0](text)
        out = set()
        for i in places:
            ends = plain.find(" ", i + 1)
            after = plain.find(" ", ends + 1)
            before = plain.rfind(" ", 0, i) if i else -1
            out |= {plain[i : after + 1]} if after > 0 else set()
            out |= {plain[before : ends + 1]} if before >= 0 else set()
        return out

    swapped = rows.select("text", (1 - F.col("toxic")).alias("toxic"))
    lexicon.exceptions = tuple(r["term"] for r in heaviest(_by_term(swapped, phrases, 0.0))) if weights else ()
    return lexicon


def _fitted(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Offset and slope of the logistic curve through counts of toxic and clean documents by value."""
    x = np.array([[1.0, p[0]] for p in points])
    toxic, clean = (np.array([p[i] for p in points], float) for i in (1, 2))
    if not toxic.sum() or not clean.sum():
        return (-4.0, 0.0) if not toxic.sum() else (4.0, 0.0)
    at = np.zeros(2)
    ease = np.diag([1e-3, 1e-2])  # keeps the curve finite where the labels are parted without error
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (toxic - (toxic + clean) * p) - ease @ at
        step = np.linalg.solve((x.T * ((toxic + clean) * p * (1 - p) + 1e-9)) @ x + ease, slope)
        at = at + step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def _lesson(known: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labels of each kind, chosen by the hash of their ids."""
    kinds = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(most) for kind in (0, 1)]
    return kinds[0].unionByName(kinds[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lesson: int = 50_000, max_terms: int | None = None) -> DataFrame:
    """Each document's probability of being toxic, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    One third of all documents is held out: those whose id, as text, has a
    crc32 with remainder 1 modulo 3. Their labels are never read, so they
    measure the scores. Only texts are scored; ids, languages and sources play
    no part.

    Terms are learned from at most ``lesson`` toxic and ``lesson`` clean documents, so
    their labels are small enough to go to every task and no text is shuffled.
    ``max_terms`` can bound the lexicon; by default it has no limit of its own. The curve is fitted
    to all labels that are not held out.

    Returns ``doc_id``, ``text_hash`` (Spark's xxhash64 of the text), ``held_out``
    and ``score`` from 0 to 1, one row per input row. Missing and empty texts
    hold no term and get the lowest score. Documents without an id are scored
    but not learned from; if an id has several labels, toxic wins. Without any
    toxic label all scores are low.
    """
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
    known = labels.select(F.col("doc_id").alias("_id"), "toxic").where("toxic in (0, 1)").groupBy("_id").agg(F.max("toxic").cast("long").alias("toxic"))
    known = known.where(F.crc32(F.col("_id").cast("string")) % 3 != 1)
    rows = ready(docs).select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text"), held_out.alias("held_out"))
    chosen = F.broadcast(_lesson(known, lesson))  # 16 bytes a row
    lexicon = learn_terms(stored(rows.where("not held_out").join(chosen, "_id").select("text", "toxic"), "labelled-texts"), most=max_terms)

    @F.arrow_udf("double")
    def value(column: pa.Array) -> pa.Array:
        match = lexicon.matcher()
        return pa.array([match(x)[0] for x in column.to_pylist()], pa.float64())

    found = stored(rows.select("_id", F.xxhash64("text").alias("text_hash"), "held_out", value("text").alias("value")), "toxicity-values")
    bins = found.join(known, "_id").groupBy(F.round(F.least(F.col("value"), F.lit(50.0)), 1).alias("value"))
    points = bins.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()  # 501 rows at most
    offset, slope = _fitted([tuple(p) for p in points])
    score = 1 / (1 + F.exp(-F.least(F.greatest(offset + slope * F.col("value"), F.lit(-30.0)), F.lit(30.0))))
    return found.select(F.col("_id").alias("doc_id"), "text_hash", "held_out", score.alias("score"))
