"""Stages of the corpus pipeline on small rows that the tests make up."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], DOCS)


def test_leaks_take_only_their_own_text(spark, scratch):
    item = "Which of the seven rivers in this made-up country flows into the northern sea?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, "a clean text without an id"), (5, "a clean text under a repeated id"), (6, "another"), (7, None)]
    docs = _docs(spark, [(None, f"Quiz: {item}"), (5, f"{item} The fourth."), *clean])
    got = {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_leaks(spark, docs, scratch).collect()}
    assert got == set(clean)


def _texts(frame):
    return {(r["doc_id"], r["text"]) for r in frame.collect()}


def test_common_lines_go_but_copies_stay_whole_for_the_next_stage(spark):
    menu = "home | about us | contact | imprint"
    pages = [(i, f"{menu}\r\n\r\nan article of its own, number {i}, with much more text than the menu has") for i in range(1, 5)]
    copies = [(i, "the first paragraph of a copy\n\nthe second paragraph of a copy\n") for i in range(5, 9)]
    docs = _docs(spark, [*pages, *copies, (9, " \n "), (None, None), (None, None)]).withColumns({"deduplicated": F.lit(1), "rest": F.lit("x")})
    out = corpus_pipeline.drop_lines(spark, docs, "")
    assert out.schema == docs.schema or out.columns == docs.columns
    got = _texts(out)
    assert got == {(i, t if i == 4 else t.split("\n", 1)[1]) for i, t in pages} | {*copies, (9, " \n "), (None, None)}
    assert {r["n_chars"] for r in out.where("text is not null").collect()} == {len(t) for _, t in got if t}
    assert out.count() == 11


def test_pages_of_mostly_common_lines_lose_them_before_the_next_stage(spark):
    menu = "home | about us | contact | imprint | terms of use | press and news"
    notes = [(i, f"note {i} on {word}") for i, word in enumerate(["rain", "bees", "salt", "iron"], 1)]
    pages = [*((i, f"{menu}\n{t}") for i, t in notes), (None, f"{menu}\nno id"), (2, f"{menu}\n{notes[1][1]}")]
    lines = [f"line {i} of a text that the test made up, with some words of its own" for i in range(12)]
    changed = ["\n".join(x.replace("some words of", "nothing on") if i == j else x for i, x in enumerate(lines)) for j in (1, 5)]
    copies = [*enumerate(changed, 10), (12, "\n".join(lines))]
    got = _texts(corpus_pipeline.drop_lines(spark, _docs(spark, [*pages, *copies]), ""))
    assert got == {*notes[:3], pages[3], (None, "no id"), *copies}


def test_of_near_copies_one_whole_document_stays(spark):
    lines = [f"line {i} of a page that the test made up, with some words of its own" for i in range(12)]
    copies = [(i, "\n".join(x.replace("some", "other") if j == i else x for j, x in enumerate(lines))) for i in range(1, 7)]
    others = [(None, "no id but a text"), (None, None), (20, ""), (20, ""), (21, "a text of three lines\n" * 3)]
    docs = _docs(spark, [*copies, copies[0], *others]).withColumn("_id", F.lit("a clashing name"))
    kept = corpus_pipeline.drop_copies(spark, corpus_pipeline.drop_lines(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert sorted(_texts(kept), key=str) == sorted({copies[0], *others}, key=str) and kept.count() == 5


def test_all_stages_pass_on_what_they_keep(spark, scratch):
    """The insult is invented for the test."""
    item = "Which of the seven rivers in this made-up country flows into the northern sea?"
    clean = [f"page {i} tells about {'harbours ' * (i % 5)}and the weather on day {i * i}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(clean)] + [(100 + i, f"you grubnose number {i} of the village") for i in range(60)]
    _docs(spark, [*rows, (300, f"Quiz: {item}"), (301, clean[7]), (302, None)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == {*range(60), 302}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line_dedup", "near_copies", "decontamination", "packing"]
