"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wagespark.llm import (decontamination, fingerprints, jaccard_join, language_id, line_chunks,
                           suffix_dedup)
from wagespark.llm.suffix_order import suffix_array
from wagespark.llm.words import shingles, split_words
from wagespark.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def made_up_texts() -> list[str | None]:
    """Random prose, copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(40)
    texts: list[str | None] = [None, "", " \n\t", "x", "X", "one two", prose(6000)]
    for _ in range(12):
        base = prose(rng.randint(20, 300))
        edited = base.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [base, base, " ".join(edited), prose(30) + "\n" + passage + "\n" + prose(rng.randint(5, 60))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, text, None, "s", None, "clash") for i, text in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_estimate_jaccard_similarity(docs, empty):
    found = {row["doc_id"]: row for row in fingerprints.compare_with_next(docs).collect()}
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for name, other in (("near_edited", edited), ("near_next", following)):
            a, b = shingle_set(text, 5), shingle_set(other, 5)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(row[name] - true) < 0.12
    by_text: dict[str, set] = {}
    for doc_id, text in texts.items():
        by_text.setdefault(text, set()).add(found[doc_id]["fingerprint"])
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprints.compare_with_next(empty).count() == 0


def test_fingerprint_column_equals_compared_one(docs):
    own = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs).collect()}
    compared = {r["doc_id"]: r["fingerprint"] for r in fingerprints.compare_with_next(docs).collect()}
    assert own == compared


def alike_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {doc_id: shingle_set(text, words) for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_alike_groups_equal_all_pairs(docs, empty, words, percent):
    found = jaccard_join.group_alike(docs, jaccard_join.Likeness(words, percent)).collect()
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == alike_groups(texts, words, percent)
    assert jaccard_join.group_alike(empty).count() == 0


def test_alike_groups_without_a_central_member(spark):
    """Texts in a chain and around a missing centre: links exist only between some."""
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        text = list(base)
        for k in range(3):
            text[(i * 7 + k * 40) % 120] = f"own{i}x{k}"
        texts.append((i, " ".join(text)))
    found = jaccard_join.group_alike(spark.createDataFrame(texts, "doc_id long, text string"),
                                     jaccard_join.Likeness(4, 80)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == alike_groups(dict(texts), 4, 80)


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes_equal_brute_force(docs, empty):
    found = {row["doc_id"]: row for row in suffix_dedup.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        raw = (row["text"] or "").encode()
        own = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for i, string in enumerate(own):
            if string in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        result = found[row["doc_id"]]
        assert tuple(result)[1:] == (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_steps_of_the_byte_search_do_not_pile_up_on_disk(spark, docs):
    """Only the two tables that the result is still read from stay."""
    steps = lambda: {name for name in os.listdir(shared_dir(spark)) if name.startswith("step-")}
    before = steps()
    found = suffix_dedup.remove_repeats(docs)
    assert len(steps() - before) == 2
    assert found.count() == docs.count()


def test_crowded_cores_give_the_same_result(docs, monkeypatch):
    usual = sorted(map(tuple, suffix_dedup.remove_repeats(docs).collect()), key=str)
    monkeypatch.setattr(suffix_dedup, "BLOCK_CUTOUTS", 1)
    assert sorted(map(tuple, suffix_dedup.remove_repeats(docs).collect()), key=str) == usual


def test_repeated_lines_go_but_for_their_first_place(spark, empty):
    shared = "\n".join(f"shared line {i}" for i in range(30))
    texts = [(1, f"a\n{shared}\nb"), (2, f"c\n{shared}\nd\n"), (3, "no repeat\nhere"), (4, None), (5, ""),
             (6, "\n\n"), (None, "no id\nat all")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_chunks.remove_repeats(rows).collect()}
    assert found[1]["text"] == f"a\n{shared}\nb" and found[1]["n_removed"] == 0
    assert found[2]["text"].startswith("c\n") and found[2]["text"].endswith("d\n")
    assert found[2]["n_removed"] >= 20 and found[2]["n_lines"] == 32
    assert [found[i]["text"] for i in (3, 4, 5, 6, None)] == [dict(texts)[i] for i in (3, 4, 5, 6, None)]
    assert line_chunks.remove_repeats(empty).count() == 0


def test_short_shared_blocks_go_as_a_whole(spark):
    """Blocks of 2 to 8 lines between lines of their own; single common lines stay."""
    rng = random.Random(8)
    blocks = [[f"block {b} line {i}" for i in range(2 + b % 7)] for b in range(40)]
    texts, due = [], []
    for doc_id in range(80):
        own = [[f"own {doc_id} {k}", "common line", *(f"own {doc_id} {k} {i}" for i in range(rng.randint(1, 4)))]
               for k in range(2)]
        texts.append((doc_id, "\n".join(own[0] + blocks[doc_id % 40] + own[1])))
        due.append(texts[-1][1] if doc_id < 40 else "\n".join(own[0] + own[1]))
    texts += [(90, "x\nx\nx\nx\ny"), (91, "p\n\n\nq"), (92, "r\n\n\ns\n"), (93, "a1\n\n\n\nb1"), (94, "a1\n\n\n\nb1\nc1\n")]
    due += ["x\nx\ny", "p\n\n\nq", "r\n\n\ns\n", "a1\n\n\n\nb1", "c1\n"]
    found = {r["doc_id"]: r for r in line_chunks.remove_repeats(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()}
    assert [found[doc_id]["text"] for doc_id, _ in texts] == due
    assert all(found[doc_id]["n_removed"] == len(blocks[doc_id % 40]) * (doc_id >= 40) for doc_id in range(80))


def test_leaks_are_found_at_any_place(spark, empty):
    rng = random.Random(9)
    vocabulary = [f"{c}{i}" for c in "abcdef" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(12, 70)))) for i in range(30)]
    docs, expected = [], set()
    for doc_id in range(60):
        noise = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) for _ in range(2)]
        inside = items[doc_id][1].upper() if doc_id < 30 else ""
        docs.append((doc_id, "  ".join([noise[0], inside, noise[1]])))
        if doc_id < 30:
            expected.add((doc_id, doc_id))
    odd = [(98, None), (99, ""), (100, "too short")]
    found = decontamination.find_leaks(spark.createDataFrame(docs + odd, "doc_id long, text string"),
                                       spark.createDataFrame(items + odd, "item_id long, text string"))
    leaks = {(r["doc_id"], leak["item_id"]) for r in found.collect() for leak in r["leaks"]}
    assert leaks == expected
    assert decontamination.find_leaks(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_changed_copies_above_the_limit_are_leaks():
    """Copies with changed, dropped and added words, at every place; short items word for word."""
    rng = random.Random(12)
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(5 + 3 * i)) for i in range(20)]
    index = decontamination.ItemIndex(list(range(len(items))), items)
    texts, due = [], []
    for item, text in enumerate(items):
        words = text.split()
        for at in range(0, len(words), 3):
            for changed in ([*words[:at], "other", *words[at + 1:]], [*words[:at], *words[at + 1:]],
                            [*words[:at], "other", *words[at:]], [f"x{i}" for i in range(at)] + words[at:], words):
                before, after = ([f"{side}{i}" for i in range(rng.randint(0, 9))] for side in "ab")
                whole = " ".join([*before, *changed, *after])
                hashes, _ = shingles(split_words(pa.array([whole])), 5)
                best = max(index.similarity(Counter(hashes[i:i + len(words) - 4].tolist()), item)
                           for i in range(len(hashes)))
                texts.append(whole)
                due.append(item if best >= decontamination.SIMILARITY else None)
    found = index.leaks(pa.array(texts))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[] if item is None else [item] for item in due]


def test_languages_of_made_up_prose(spark, empty):
    rng = random.Random(2)
    sounds = {"aa": "ba ke lo mi", "bb": "schu tzen ßer ung", "cc": "ção nha ém lh"}

    def prose(name: str) -> str:
        return " ".join("".join(rng.choices(sounds[name].split(), k=3)) for _ in range(40))

    rows = [(i, prose(name), name) for i in range(40) for name in sounds]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(prose(name).upper(), name) for name in sounds for _ in range(10)]
    fresh += [(None, "und"), ("", "und"), ("12 - 34", "und")]
    found = language_id.identify(spark.createDataFrame(fresh, "text string, truth string"), model).collect()
    assert all(r["lang_pred"] == r["truth"] and 0 <= r["score"] <= 1 for r in found)
    assert language_id.identify(empty, language_id.learn(empty)).count() == 0


def test_template_pages_are_not_all_compared(spark, monkeypatch):
    """Pages with 100 shared and 16 own words are alike but do not link; the copies with one changed word do."""
    written, settle = [], jaccard_join.settle
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    monkeypatch.setattr(jaccard_join, "LARGE_GROUP", 40)
    monkeypatch.setattr(jaccard_join, "settle", lambda df: written.append(settle(df)) or written[-1])
    compared = {}
    for pages in (300, 1200):
        written.clear()
        shared = " ".join(f"shared{i}" for i in range(100))
        texts = [(i, f"{shared} " + " ".join(f"own{i}x{k}" for k in range(16))) for i in range(pages)]
        texts += [(pages + i, f"{text}y") for i, text in texts[:20]]
        found = {r["doc_id"]: r["component_id"] for r in jaccard_join.group_alike(
            spark.createDataFrame(texts, "doc_id long, text string")).collect()}
        assert found == {i: i % pages for i in range(pages + 20)}
        compared[pages] = sum(df.count() for df in written if "meeting" in df.columns)
    assert compared[1200] <= 5 * max(compared[300], 100)


def _cut_by_pairs(texts: dict[int, str]) -> dict[int, str]:
    """Plain version for texts without blank lines: every pair of lines is looked up one by one."""
    split = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    first: dict[tuple[str, str], tuple[int, int]] = {}
    kept = {}
    for doc_id in sorted(split):
        lines = split[doc_id]
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            home, place = first.setdefault(pair, (doc_id, i))
            if home != doc_id or i - place > 1:
                gone |= {i, i + 1}
        kept[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept


def test_line_dedup_equals_a_look_at_every_pair(spark):
    """Few different lines, so that blocks of all lengths repeat within and between texts."""
    rng = random.Random(21)
    passages = [[f"passage {p} line {i}" for i in range(rng.randint(2, 40))] for p in range(12)]
    texts = {}
    for doc_id in range(120):
        lines = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            lines += passage[start:start + rng.randint(1, 40)] + [f"line {rng.randrange(400)}"] * rng.randint(0, 3)
        texts[doc_id] = "\n".join(lines or ["none"])
    found = line_chunks.remove_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == _cut_by_pairs(texts)


def test_repeated_units_know_their_first_document(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "a\nb"), (3, "c\nd")], "doc_id long, text string")
    found = line_chunks.repeated_units(docs)
    assert {(r["doc_id"], r["home"]) for r in found.collect()} == {(1, True), (2, False)}
    assert line_chunks.unequal_units(docs, found).count() == 0
