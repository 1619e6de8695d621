"""Mixing, toxicity, token totals and address rules on small made-up tables."""

from __future__ import annotations

import os
import random
import uuid

import pytest

from wagespark.llm import source_mix, token_rollup, toxicity, url_templates
from wagespark.session import table_path


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 400)) for i in range(3000)]
    rows += [(5000, "tiny", 7), (5001, "none", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = source_mix.mix(sized).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, source_mix.mix(sized).collect()))
    source = {doc_id: name for doc_id, name, _ in rows}
    taken: dict = {}
    for row in found:
        assert 0 <= row["copies"] <= 3 and row["target"] <= 3 * row["source_size"] + 1e-6
        total, _ = taken.get(source[row["doc_id"]], (0, 0))
        taken[source[row["doc_id"]]] = (total + row["copies"] * row["size"], row["target"])
    assert sum(target for _, target in taken.values()) == pytest.approx(sum(size for *_, size in rows))
    assert taken["tiny"] == (21, 21.0)
    for total, target in taken.values():
        assert total == pytest.approx(target, rel=0.01)
    assert source_mix.mix(sized.limit(0)).count() == 0


def test_toxic_words_are_found_in_new_texts(spark):
    """The words and the "insult" are invented for this test."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]

    def text(toxic: int) -> str:
        words = rng.choices(vocabulary, k=rng.randint(10, 150))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "Zorgl" + rng.choice(["", "ish", "ed"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(labelled.drop("toxic"), labelled.drop("text"))
    fresh = [(i, text(i % 2), i % 2) for i in range(100)] + [(200, None, 0), (201, "", 0)]
    found = toxicity.score(spark.createDataFrame(fresh, "doc_id long, text string, toxic int"), model).collect()
    right = [(row["score"] >= 0.5) == bool(row["toxic"]) for row in found]
    assert sum(right) >= 98
    for row in found:
        for span in row["spans"] if row["toxic"] else []:
            assert "zorgl" in row["text"][span["start"]:span["start"] + span["length"]].lower()


def test_token_totals_follow_changes_and_ignore_repeats(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    root = table_path(spark, f"test-rollup-{uuid.uuid4().hex}")
    schema = "doc_id long, text string, lang string, source string, sign int"

    def send(batch: str, rows: list) -> bool:
        changes = token_rollup.with_tokens(spark.createDataFrame(rows, schema), ranks)
        return token_rollup.commit(changes, root, batch)

    assert token_rollup.totals(spark, root).count() == 0
    first = [(1, "a b c", "en", "x", 1), (2, "a", "en", "x", 1), (3, None, None, None, 1)]
    assert send("one", first)
    assert not send("one", first)
    assert send("two", [(1, "a b c", "en", "x", -1), (1, "a b", "en", "x", 1), (3, None, None, None, -1)])
    assert [(r["source"], r["lang"], r["docs"], r["tokens"]) for r in token_rollup.totals(spark, root).collect()] == [
        ("x", "en", 2, 3)]


def test_addresses_follow_rules_then_templates(spark):
    rules = (("allow", "org/"), ("block", "bad.org/x/"), ("block", "com/ads/"), ("allow", "com/news/"))
    urls = [(f"https://h.com/ads/{i}?q", "block", "com/ads/") for i in range(40)]
    urls += [(f"https://h.com/news/{i}", "allow", "com/news/") for i in range(40)]
    urls += [("http://A.BAD.org/x/1", "block", "bad.org/x/"), ("http://notbad.org/x/1", "allow", "org/"),
             ("http://bad.org", "allow", None), (None, "allow", None), ("no scheme", "allow", None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(urls)],
                                  "page_id long, url string, verdict_due string, rule_due string")
    found = url_templates.judge(pages, rules).collect()
    assert len(found) == len(urls)
    assert all((r["verdict"], r["rule"]) == (r["verdict_due"], r["rule_due"]) for r in found)
    assert {r["host"] for r in found if r["url"] in (None, "no scheme")} == {""}
    assert url_templates.judge(pages.limit(0), rules).count() == 0
