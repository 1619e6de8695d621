"""Find benchmark items inside documents.

1. Every document is covered with windows about as long as each item, and
   each window gets a 64-bit SimHash of its words. Windows start at every
   ``STRIDE``-th word and are up to a fifth shorter than the item; the item has
   one fingerprint for each way a window can lie inside it, so a copy is met
   exactly wherever it stands.
2. Fingerprints within ``RADIUS`` bits of each other must agree, but for one
   bit, in one of four 16-bit blocks; a table per block finds them all.
3. Runs of ``RUN_WORDS`` words that a document shares with an item, wherever
   they stand in either, give candidates too. A passage with 80% of an item's
   shingles has such a run, so changed words do not hide it.
4. Each candidate passage is compared with its item by the Jaccard similarity
   of their five-word shingles, repeats counted and shingles weighted by how
   few items have them. ``SIMILARITY`` or more is a leak.

Items go to the tasks in blocks of bounded size. Items of fewer than
``RUN_WORDS`` words are one run as a whole. Those too short for a shingle (null
ones too) say too little to be recognised and never match. Case does not matter, nor does the kind of white space.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import Shared
from wagespark.llm.words import Words, pieces, shingles, split_words

SIMILARITY = 0.8
SHINGLE_WORDS = 5
STRIDE = 4
SHORTEST = 7
RADIUS = 7
RUN_WORDS = 8
_RUN_BITS = np.uint64((1 << 20) - 1)
# Bounds of what is sent to every task at once.
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 20_000_000
LEAKS = "array<struct<item_id: long, similarity: double, start_word: int, words: int>>"


def window_length(words: int) -> int:
    """Longest window length on offer that fits an item at any alignment."""
    length = STRIDE
    while (longer := max(length + STRIDE, int(length * 1.2) // STRIDE * STRIDE)) <= words - STRIDE + 1:
        length = longer
    return length


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _packed(counts: np.ndarray, length: int) -> np.ndarray:
    """SimHash from how many of ``length`` words have each bit set."""
    return np.packbits(counts > length // 2, axis=1).view(np.uint64).ravel()


@dataclass
class ItemClass:
    """Fingerprints of the items that share a window length, and their block tables."""

    length: int
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    known: np.ndarray
    first: list[np.ndarray]
    entries: list[np.ndarray]


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of so many words, from those of the shingles at both ends."""
    apart = words - SHINGLE_WORDS
    return hashes[:max(len(hashes) - apart, 0)] + np.uint64(2) * hashes[apart:]


class RunTable:
    """Where runs of one length stand in the items."""

    def __init__(self, words: int, found: list[tuple[int, np.ndarray]]):
        runs = np.concatenate([own for _, own in found])
        order = np.argsort(runs, kind="stable")
        self.words, self.runs = words, runs[order]
        self.items = np.repeat([item for item, _ in found], [len(own) for _, own in found])[order]
        self.offsets = np.concatenate([np.arange(len(own)) for _, own in found])[order]
        self.known = np.zeros(int(_RUN_BITS) + 1, bool)
        self.known[runs & _RUN_BITS] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place among the shingles, item, and offset in the item of every shared run."""
        runs = _runs(hashes, self.words)
        at = np.flatnonzero(self.known[runs & _RUN_BITS])
        low = np.searchsorted(self.runs, runs[at])
        count = np.searchsorted(self.runs, runs[at], "right") - low
        slot = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return np.repeat(at, count), self.items[slot], self.offsets[slot]


class ItemIndex:
    """A block of items, ready to be looked up by window fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.large_string()))
        hashes, first = shingles(words, SHINGLE_WORDS)
        self.ids, self.sizes = ids, words.counts()
        self.shingles = [Counter(hashes[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        having = Counter(shingle for item in self.shingles for shingle in item)
        self.weights = {s: math.log1p(len(ids) / n) for s, n in having.items()}
        self.unseen = math.log1p(len(ids))
        by_length: dict[int, list[tuple[int, int, int]]] = {}
        for item, size in enumerate(self.sizes.tolist()):
            if size >= SHORTEST:
                length = window_length(size)
                for offset in range(STRIDE):
                    counts = _bits(words.hashes[words.first[item] + offset:][:length]).sum(axis=0)
                    fingerprint = int(_packed(counts[None, :], length)[0])
                    by_length.setdefault(length, []).append((fingerprint, item, offset))
        self.classes = [self._tables(length, rows) for length, rows in sorted(by_length.items())]
        by_words: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, size in enumerate(self.sizes.tolist()):
            if size >= SHINGLE_WORDS:
                width = min(size, RUN_WORDS)
                by_words.setdefault(width, []).append((item, _runs(hashes[first[item]:first[item + 1]], width)))
        self.run_tables = [RunTable(width, found) for width, found in sorted(by_words.items())]

    @staticmethod
    def _tables(length: int, rows: list[tuple[int, int, int]]) -> ItemClass:
        prints = np.array([row[0] for row in rows], np.uint64)
        near = np.array([0, *(1 << bit for bit in range(16))])
        first, entries = [], []
        known = np.zeros((4, 1 << 16), bool)
        for block in range(4):
            own = (prints >> np.uint64(16 * block)).astype(np.int64) & 0xFFFF
            values = (own[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            known[block, values] = True
            first.append(np.searchsorted(values[order], np.arange((1 << 16) + 1)))
            entries.append(order // len(near))
        return ItemClass(length, prints, np.array([row[1] for row in rows]),
                         np.array([row[2] for row in rows]), known, first, entries)

    def sharing(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, start word, item) of passages that share a run of words with the item."""
        found: set[tuple[int, int, int]] = set()
        for table in self.run_tables:
            at, items, offsets = table.places(hashes)
            text = np.searchsorted(first, at, "right") - 1
            place = at - first[text]
            start = words.first[text] + np.maximum(place - offsets, 0)
            found.update(zip(text.tolist(), start.tolist(), items.tolist()))
            # Where the text ends early, the passage may do better without changed words before the run.
            cut = at + self.sizes[items] - SHINGLE_WORDS + 1 > first[text + 1]
            start = words.first[text] + place
            found.update(zip(text[cut].tolist(), start[cut].tolist(), items[cut].tolist()))
        return found

    def candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """(text, start word, item) of passages whose window is near the item's."""
        found: set[tuple[int, int, int]] = set()
        total = len(words.hashes)
        padded = np.concatenate([words.hashes, np.zeros(-total % STRIDE, np.uint64)])
        steps = _bits(padded).reshape(-1, STRIDE, 64).sum(axis=1, dtype=np.uint8)
        sums = np.zeros((len(steps) + 1, 64), np.uint16)  # differences are right even after overflow
        np.cumsum(steps, axis=0, dtype=np.uint16, out=sums[1:])
        stops = np.repeat(words.first[1:], words.counts())[::STRIDE]
        for group in self.classes:
            wide = group.length // STRIDE
            if len(steps) < wide:
                continue
            prints = _packed(sums[wide:] - sums[:-wide], group.length)
            blocks = prints.view(np.uint16).reshape(-1, 4).astype(np.int64)
            at = np.arange(len(prints)) * STRIDE
            inside = at + group.length <= stops[:len(prints)]
            for block in range(4):
                window = np.flatnonzero(group.known[block, blocks[:, block]] & inside)
                value = blocks[window, block]
                count = group.first[block][value + 1] - group.first[block][value]
                slot = np.arange(count.sum()) + np.repeat(group.first[block][value] - (np.cumsum(count) - count), count)
                entry, window = group.entries[block][slot], np.repeat(window, count)
                near = np.bitwise_count(prints[window] ^ group.prints[entry]) <= RADIUS
                text = np.searchsorted(words.first, at[window[near]], "right") - 1
                start = np.maximum(at[window[near]] - group.offsets[entry[near]], words.first[text])
                found.update(zip(text.tolist(), start.tolist(), group.items[entry[near]].tolist()))
        return found

    def similarity(self, passage: Counter, item: int) -> float:
        own, both, either = self.shingles[item], 0.0, 0.0
        for shingle in own.keys() | passage.keys():
            weight = self.weights.get(shingle, self.unseen)
            both += weight * min(own[shingle], passage[shingle])
            either += weight * max(own[shingle], passage[shingle])
        return both / either

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Leaked items of each text, each at its most similar passage."""
        words = split_words(texts)
        hashes, first = shingles(words, SHINGLE_WORDS)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, start, item in sorted(self.candidates(words) | self.sharing(words, hashes, first)):
            begin = int(first[text]) + start - int(words.first[text])
            stop = min(begin + int(self.sizes[item]) - SHINGLE_WORDS + 1, int(first[text + 1]))
            alike = self.similarity(Counter(hashes[begin:stop].tolist()), item)
            if alike >= SIMILARITY and alike > best.get((text, item), (0.0,))[0]:
                best[text, item] = (alike, start - int(words.first[text]))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text, item), (alike, start) in sorted(best.items()):
            out[text].append({"item_id": self.ids[item], "similarity": alike, "start_word": start,
                              "words": int(self.sizes[item])})
        return out


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items that the text holds.

    ``items`` has item_id and text. Documents are read once per block of items
    and never shuffled.
    """
    spark = docs.sparkSession
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-size[0] // BLOCK_ITEMS), -(-size[1] // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    schema = found.schema
    for field in schema:
        field.nullable = True
    for number in range(blocks):
        rows = items.where((block == number) & F.col("text").isNotNull()).orderBy("item_id", "text").collect()
        index = ItemIndex([row["item_id"] for row in rows], [row["text"] for row in rows])
        held = Shared(spark, index)
        found = found.mapInArrow(_searcher(held), schema)
    return found


def _searcher(held):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.get()
        for batch in pieces(batches):
            at, text = (batch.schema.get_field_index(name) for name in ("leaks", "text"))
            before = batch.column(at)
            leaks = [(a or []) + b for a, b in zip(before.to_pylist(), index.leaks(batch.column(text)))]
            columns = list(batch.columns)
            columns[at] = pa.array(leaks, before.type)
            yield pa.record_batch(columns, names=batch.schema.names)

    return search
