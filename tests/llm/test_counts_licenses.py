"""Edit-aware token counts and license notices on small rows that the tests make up."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tvpulse.llm.license_scan import NOTICES, find_licenses
from tvpulse.llm.token_counts import TokenTree, count_after_edits, encoder, runs, with_token_runs

#: Merged tokens of a vocabulary made up for these tests, besides the single bytes.
MERGED = ["or", "wor", "word", " w", " word", "er", "  ", "it", "'s", "12", "..", "lo", "ng", "long", " x", "te", "ext", "xt", "é"]
PIECES = ["word", " ", "  ", "\n", "it's", "éà", "12", "...", " ", " x", "longerword", "\x1c"]


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> str:
    """A made-up rank file of single bytes and a few merged tokens."""
    tokens = [bytes([i]) for i in range(256)] + [t.encode() for t in MERGED]
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_tree_counts_equal_encoding_the_whole_text(monkeypatch, ranks):
    monkeypatch.setattr("tvpulse.llm.token_counts.RUN", 12)
    encode, rng = encoder(Path(ranks).read_bytes()).encode_ordinary, random.Random(6)
    for _ in range(150):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(60)))
        assert "".join(runs(text)) == text
        tree = TokenTree(text, lambda run: len(encode(run)))
        for _ in range(8):
            at, remove = rng.randrange(len(text) + 2), rng.choice([0, 1, 2, 15])
            insert = "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 2, 20])))
            at = min(at, len(text))
            text = text[:at] + insert + text[at + remove :]
            tree.edit(at, remove, insert)
            assert tree.text == text and tree.tokens == len(encode(text))


def test_counts_of_edited_rows(spark, ranks):
    text = "some words of a long text " * 400
    edits = [(100, 4, "other"), (None, 1, "x"), (10**6, 5, " end"), (3, None, None)]
    rows = [(1, text, edits), (2, None, edits[:1]), (3, "abc", None), (None, "", [])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at int, remove int, insert string>>").withColumn("tokens", F.lit(1))
    first = count_after_edits(with_token_runs(frame, ranks), ranks)
    got = {r["doc_id"]: r for r in first.collect()}
    encode = encoder(Path(ranks).read_bytes()).encode_ordinary
    new = text[:100] + "other" + text[104:] + " end"
    assert got[1]["tokens"] == len(encode(new)) and got[1]["tokens_before"] == len(encode(text))
    assert 0 < got[1]["encoded_chars"] < len(text) / 2 and got[1]["text"] == new
    assert got[2]["tokens"] == len(encode("other")) and got[3]["tokens"] == got[3]["tokens_before"] and got[None]["tokens"] == 0


def test_stored_trees_serve_later_edits(spark, ranks, scratch):
    text = "some words of a long text " * 400
    with_token_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks).write.parquet(f"{scratch}/0")
    for i in range(3):
        edit = F.expr(f"array(struct({500 * i} as at, 3 as remove, 'word word' as insert))")
        count_after_edits(spark.read.parquet(f"{scratch}/{i}").withColumn("edits", edit), ranks).write.parquet(f"{scratch}/{i + 1}")
        text = text[: 500 * i] + "word word" + text[500 * i + 3 :]
        got = spark.read.parquet(f"{scratch}/{i + 1}").first()
        assert got["text"] == text and got["tokens"] == len(encoder(Path(ranks).read_bytes()).encode_ordinary(text))
        assert 0 < got["encoded_chars"] < 4000


def test_millions_of_spaces_and_letters_are_counted(spark, ranks):
    rows = [(1, " " * 3_000_000), (2, "a" + "\n" * 2_000_000 + "b"), (3, "x" * 1_000_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["n"] for r in with_token_runs(frame, ranks).selectExpr("doc_id", "aggregate(token_runs, 0L, (n, r) -> n + r.tokens) as n").collect()}
    assert got == {1: 1_500_000, 2: 2_000_002, 3: 1_000_000}  # two spaces are a token of this vocabulary


def test_every_notice_is_found_where_it_stands(spark):
    rng = random.Random(8)
    rows, want = [], set()
    for i in range(400):
        before = [rng.choice(["under", "the", "tree", "license", "river"]) for _ in range(rng.randrange(70))]
        name = rng.choice([*NOTICES, ""])
        notice = NOTICES.get(name, "nothing here").upper().split()
        rows.append((i, "\n".join([*before, *notice, "and", "more"])))
        if name:
            want.add((i, name, len(before)))
    rows += [(1000, None), (1001, ""), (1002, "MIT")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("x"))).collect()
    for doc, name, at in want:
        assert any(r["doc_id"] == doc and r["license"] == name and r["first_word"] <= at < r["first_word"] + r["words"] and r["contained"] == 100 for r in got), (doc, name)
    assert all(r["doc_id"] < 1000 for r in got)


def test_a_repeated_notice_is_found_at_every_place(spark):
    texts = {1: ("GPL", "This work is licensed under the GNU General Public License, version 3.", 4), 2: ("MIT", "Released under the MIT License.", 9)}
    notices = {name: notice for name, notice, _ in texts.values()}
    rows = [(i, "before " + " ".join([notice] * n)) for i, (_, notice, n) in texts.items()]
    got = {tuple(r) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()}
    assert got == {(i, name, 1 + k * len(notice.split()), len(notice.split()), 100) for i, (name, notice, n) in texts.items() for k in range(n)}


def test_usual_wordings_name_their_license(spark):
    wordings = {
        "MIT": ["Licensed under the MIT License.", NOTICES["MIT (text)"]],
        "GPL-2.0": ["# under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or", NOTICES["GPL-2.0 (text)"]],
        "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
        "MPL-2.0": ["subject to the Mozilla Public License, v. 2.0", NOTICES["MPL-2.0 (text)"]],
        "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
        "CC-BY-SA-4.0": ["(CC BY-SA 4.0)", NOTICES["CC-BY-SA-4.0 (text)"]],
        "All rights reserved": ["All rights reserved."],
        "GPL-3.0": [NOTICES["GPL-3.0 (text)"]],
        "GPL-3.0 or AGPL-3.0": [NOTICES["GPL-3.0 (text)"][:1000] + "made-up words " * 200 + NOTICES["GPL-3.0 (text)"][4000:]],
    }
    rows = [(i, name, text) for i, (name, text) in enumerate((n, t) for n, texts in wordings.items() for t in texts)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect()
    assert sorted((r["doc_id"], r["license"].split(" (")[0]) for r in got) == [(i, name) for i, name, _ in rows]
