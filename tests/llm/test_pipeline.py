"""Stages of the corpus pipeline on made-up tables with null and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from wagespark.llm import jaccard_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(name: str, words: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def table(spark, rows: list):
    return spark.createDataFrame([(doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows],
                                 DOCS).repartition(3)


def test_mix_keeps_rows_without_or_with_shared_ids(spark):
    """One source is wanted exactly once, so every row stays once."""
    rows = [(None, prose("a"), "s"), (None, prose("b"), "s"), (7, prose("c"), "s"), (7, prose("d"), "s"),
            (8, prose("e"), "s"), (8, prose("e"), "s"), (None, None, "s")]
    found = corpus_pipeline.mix_sources(spark, table(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"], r["copies"]) for r in found) == Counter(
        (doc_id, text, 1) for doc_id, text, _ in rows)


def test_one_row_of_each_alike_group_stays(spark):
    near = prose("n", 80)
    rows = [(1, prose("a"), "s"), (1, prose("a"), "s"), (None, prose("b"), "s"), (None, prose("b"), "s"),
            (None, prose("c"), "s"), (4, prose("c"), "s"), (5, near + " z", "s"), (5, near + " y", "s"),
            (6, prose("d"), "s"), (6, prose("e"), "s"), (None, None, "s"), (9, " ", "s")]
    found = corpus_pipeline.remove_near_copies(spark, table(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter([
        (1, prose("a")), (None, prose("b")), (4, prose("c")), (5, near + " y"), (6, prose("d")), (6, prose("e")),
        (None, None), (9, " ")])


def test_links_of_rows_without_or_with_shared_ids(spark):
    """Near copies whose other text, under the same id or none, is unlike."""
    rows = [(2, prose("x"), "s"), (2, prose("p", 80) + " q", "s"), (3, prose("p", 80), "s"),
            (None, prose("r", 80), "s"), (4, prose("r", 80) + " q", "s")]
    found = jaccard_join.group_alike(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found) == [
        (0, 76, 4), (2, 36, 2), (2, 77, 2), (3, 76, 2), (4, 77, 4)]


def test_clearly_wrong_languages_are_corrected(spark):
    """Two invented languages; the last documents state the other one, or none."""
    rng = random.Random(3)
    sounds = {"aa": "ba ke lo mi", "bb": "schu tzen ung fer"}
    rows = [(i, " ".join("".join(rng.choices(sounds[name].split(), k=3)) for _ in range(40)), name)
            for i, name in enumerate(["aa", "bb"] * 400)]
    stated = {796: "bb", 797: "aa", 798: None, 799: None}
    docs = spark.createDataFrame([(i, text, stated.get(i, name), "s", len(text)) for i, text, name in rows], DOCS)
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {i: name for i, _, name in rows}


CLASHING = ["score", "lang_pred", "component", "row_key", "n_lines", "n_removed", "leaks", "_key", "_number", "_drop",
            "copies", "with.dot"]


def test_whole_run_keeps_clean_documents_and_their_columns(spark, tmp_path):
    """Made-up documents, each with a fault that one stage deals with, and columns named like the steps' own."""
    shared = [prose("shared", 30), prose("passage", 30)]
    item = prose("question", 30)
    texts = {i: prose(f"clean{i}x", 60) for i in range(12)}
    texts |= {20: "12 34 56", 21: None, 30: "\n".join([prose("first", 50), *shared]), 31: "\n".join([*shared, prose("last", 50)]),
              40: prose("near", 90), 41: prose("near", 90) + " end", 50: f"{prose('before', 20)} {item} {prose('after', 20)}"}
    rows = [(i, text, "en", "s", len(text or ""), *[f"{name} {i}" for name in CLASHING]) for i, text in texts.items()]
    schema = DOCS + ", " + ", ".join(f"`{name}` string" for name in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(12), 30, 31, 40}
    assert found[31]["text"] == prose("last", 50) and found[30]["text"] == texts[30]
    for doc_id, row in found.items():
        assert row["copies"] == 1
        assert all(row[name] == f"{name} {doc_id}" for name in CLASHING if name != "copies")
