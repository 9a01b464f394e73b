"""SentencePiece tokens, importance resampling and source comparison against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tvpulse.llm import resampling, sentence_pieces, source_divergence
from tvpulse.llm.resampling import resample
from tvpulse.llm.sentence_pieces import PieceModel, decode_pieces, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = ["a", "b", " ", "  ", "\n", "é", "▁", "日", "𠀀", "\x00", "\r\n", "é", "ＡＢ", "ﬁ", "the", "　", " ", "\t", "½", "<s>", "~"]
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR does not hold the model")


def _frame(spark, rows, schema="doc_id long, text string"):
    """The rows over several partitions, beside columns whose names clash with the operators' own."""
    return spark.createDataFrame(rows, schema).repartition(3).withColumns({c: F.lit("x") for c in ("ids", "rank", "score", "words", "term", "share", "_at")})


def _models():
    """The model as it is, and with the library's own character maps, with and without collapsed spaces."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    with open(MODEL, "rb") as file:
        content = file.read()
    yield content
    for rule in ("nmt_nfkc", "nfkc_cf"):
        for collapse in (True, False):
            proto = messages.ModelProto.FromString(content)
            proto.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
            proto.normalizer_spec.remove_extra_whitespaces = collapse
            yield proto.SerializeToString()


@needs_model
@pytest.mark.parametrize("part", [3, 1 << 20])
def test_pieces_and_their_places_equal_the_librarys(monkeypatch, part):
    import sentencepiece

    monkeypatch.setattr(sentence_pieces, "PART", part)
    rng = random.Random(1)
    for content in _models():
        ours, library = PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
        for _ in range(400):
            text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(14)))
            want = [(p.id, p.begin, p.end) for p in library.encode_as_proto(text).pieces]
            assert list(zip(*(x.tolist() for x in ours.encode(text.encode())), strict=True)) == want, text


@needs_model
def test_texts_come_back_from_their_pieces(spark):
    rng = random.Random(2)
    parts = [p for p in PARTS if p != sentence_pieces.SPACE]  # that sign comes back as a space
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(40)))) for i in range(60)]
    rows += [(None, "no id"), (3, "again"), (3, "again"), (70, None), (71, ""), (72, " " * 300_000 + "end"), (73, "long text. " * 200_000)]
    got = decode_pieces(encode_texts(_frame(spark, rows), MODEL), MODEL).collect()
    assert Counter((r["doc_id"], r["decoded"]) for r in got) == Counter((i, t or "") for i, t in rows)
    both = encode_texts(_frame(spark, rows), MODEL, decode=True).collect()
    assert Counter((r["doc_id"], r["decoded"], tuple(r["ids"])) for r in both) == Counter((r["doc_id"], r["decoded"], tuple(r["ids"])) for r in got)
    for r in got:
        assert len(r["ids"]) == len(r["begins"]) == len(r["ends"])
        assert r["begins"][1:] == r["ends"][:-1] and (not r["ids"] or (r["begins"][0], r["ends"][-1]) == (0, len(r["decoded"].encode())))
    assert encode_texts(_frame(spark, []), MODEL).count() == 0


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _features(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return words, [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize(("n", "span"), [(1, 1 << 20), (3, 5)])
def test_drawn_documents_equal_the_plain_formula(spark, monkeypatch, n, span):
    monkeypatch.setattr(resampling, "_SPAN", span)
    assert sorted(x for s in resampling.features("Ab, c-d é1 ab c".encode(), n) for x in s) == sorted(zlib.crc32(f.encode()) for f in _features("Ab, c-d é1 ab c", n)[1])
    rng = random.Random(4)
    vocabulary = ["river", "STONE", "straße", "日本", "x1", "and", "the", "éa"]
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.choice([0, 3, 12, 30])))) for i in range(90)]
    rows += [(200, None), (201, ""), (None, rows[5][1]), (7, rows[7][1]), (7, rows[7][1])]
    target = [(1, "the river the stone"), (2, None)]
    got = resample(_frame(spark, rows), _frame(spark, target), n=n, buckets=50, percent=40, min_words=5, seed=9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    s, t = (Counter(zlib.crc32(f.encode()) % 50 for _, x in part for f in _features(x, n)[1]) for part in (rows, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want, entering = [], []
    for doc, text in rows:
        words, found = _features(text, n)
        weight = sum(gain[zlib.crc32(f.encode()) % 50] for f in found)
        h = int(hashlib.sha256(f"9:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        row = (doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        (entering if len(words) >= 5 else want).append(row)
    entering.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    most = len(entering) * 40 // 100
    want = Counter([(*r, None) for r in want] + [(*r, i if i <= most else None) for i, r in enumerate(entering, 1)])
    assert Counter(map(tuple, got.collect())) == want and most > 10
    assert resample(_frame(spark, []), _frame(spark, target)).count() == 0
    assert resample(_frame(spark, rows), _frame(spark, [])).where("rank is not null").count() > 0


def _plain_divergence(rows, min_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)))
        docs[lang or ""].update(found.keys())
        counts[(lang or "", source or "")].update(found)
    out = Counter()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(held, kept=kept):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10**9 * (held[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        usual = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode(), "pair") for o, q in own.items() if o != s]
            terms = [(usual[t] - p[t], t.encode(), "term") for t in kept if counts[(lang, s)][t] and p[t] > usual[t]]
            for part in (sorted(pairs), sorted(terms)[:top]):
                out.update((lang, s, kind, item.decode(), -value, i) for i, (value, item, kind) in enumerate(part, 1))
    return out


@pytest.mark.parametrize("block", [3, 1 << 18])
def test_source_distances_equal_all_pairs(spark, block):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("river", "Stein", "été", "水", "x") for b in ("", "a", "é", "bb", "ccc")]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", "z", None]), " ".join(rng.choices(words, range(1, 26), k=rng.randrange(12)))) for _ in range(150)]
    rows += [("en", "alone", None), ("en", "digits", "1 2 - 3"), ("fr", "a", "rare"), ("fr", "b", ""), ("it", "a", "one")] + [("en", "b", "mostly river")] * 20
    docs = _frame(spark, rows, "lang string, source string, text string")
    got = source_divergence.source_divergence(docs, min_docs=8, top_terms=4, block=block)
    want = _plain_divergence(rows, 8, 4)
    assert Counter(map(tuple, got.collect())) == want and len(want) > 80
    assert any(k[0] == "fr" and k[4] == 0 for k in want)
    assert source_divergence.source_divergence(_frame(spark, [], "lang string, source string, text string")).count() == 0


def test_shares_do_not_overflow(spark):
    rows = [(0, 10**15, 7), (10**15, 10**15, 1), (3, 20, 4), (0, 0, 0)]
    got = spark.createDataFrame(rows, "a long, b long, c long").select(source_divergence.share(F.col("a"), F.col("b"), F.col("c")).alias("p")).collect()
    assert [r["p"] for r in got[:3]] == [1 + 10**9 * (a + 5) // (b + 5 * c) for a, b, c in rows[:3]]
    assert np.int64(got[3]["p"]) > 0
