"""Ranked lexical search over a length-stratified index.

A document with ``n`` terms has the length normaliser
``m = 75 + (25 * n * N) div L``, where ``N`` counts the documents with terms and
``L`` all their terms. A term that occurs ``tf`` times in it adds its weight
times ``(10**9 * tf) div (1000 * tf + 12 * m)``, so documents of equal ``m`` score
alike. The index therefore groups documents into strata of equal ``m`` and each
stratum's postings of a term by ``tf``: an impact is computed once per stratum
and ``tf``, and the highest ``tf`` of each term bounds what any document of the
stratum can score. A query visits strata by falling bound and stops below the
score of its last hit so far.

Documents stay where they are read: each task indexes its own, and only its best
hits are shuffled. A first search over a small sample gives every query a
score that its last hit reaches at least, so that tasks return few rows, however
many there are. Queries are handled in blocks of bounded size.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with ``A-Z`` lower-cased. A null or termless text is never found and finds nothing.
Every row of the queries is a query of its own, repeated ids included; documents
of equal score follow by id, a null id first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagespark.llm.tables import Shared, store
from wagespark.llm.words import pieces

# Query text in one block; its terms and hits so far are sent to every task.
BLOCK_CHARS = 4_000_000
# Documents of the sample that gives the first scores to beat.
SAMPLE_DOCS = 16_384
# Postings indexed at once inside a task.
CHUNK_POSTINGS = 4_000_000
_PART_BYTES = 1 << 20
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).min


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in a text; long texts are split in parts."""
    data, counts, start = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while start < len(data):
        stop = data.find(b" ", start + _PART_BYTES)
        stop = len(data) if stop < 0 else stop
        counts.update(data[start:stop].split())
        start = stop
    return counts


@dataclass
class Queries:
    """Per query its distinct terms and their weights, and the score its last hit reaches at least."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    least: np.ndarray
    docs: int
    words: int
    top: int


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, in a row."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return np.arange(len(shift)) + shift


class Strata:
    """Documents grouped by normaliser, and per stratum each term's postings by ``tf``."""

    def __init__(self, sizes: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, queries: Queries) -> None:
        distinct, which = np.unique(sizes, return_inverse=True)
        normaliser = np.array([75 + 25 * int(n) * queries.docs // queries.words for n in distinct], np.int64)
        normaliser, group = np.unique(normaliser, return_inverse=True)
        self.strata, self.docs = len(normaliser), len(sizes)
        stratum = group[which][doc]
        order = np.lexsort((tf, stratum, term))
        term, stratum, tf, self.doc = term[order], stratum[order], tf[order], doc[order]
        place = term.astype(np.int64) * self.strata + stratum
        first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(tf) != 0)])[:len(tf)])
        self.first, self.count = first, np.diff(np.append(first, len(tf)))
        self.stratum, self.term = stratum[first], term[first]
        self.highest = np.append(np.diff(place[first]) != 0, True)[:len(first)]
        times = tf[first].astype(np.int64)
        self.impact = 10**9 * times // (1000 * times + 12 * normaliser[self.stratum])

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int,
             ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``top`` hits with a score of ``least`` or more."""
        start, stop = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        runs = ranges(start, stop - start)
        gain = np.repeat(weights, stop - start) * self.impact[runs]
        bound = np.zeros(self.strata, np.int64)
        tops = self.highest[runs]
        np.add.at(bound, self.stratum[runs[tops]], gain[tops])
        order = np.argsort(-bound, kind="stable")
        place = np.empty(self.strata, np.int64)
        place[order] = np.arange(self.strata)
        place = place[self.stratum[runs]]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin, size = 0, 4
        while begin < self.strata and bound[order[begin]] >= least:
            now = (place >= begin) & (place < begin + size)
            chosen = runs[now]
            total = np.zeros(self.docs, np.int64)
            np.add.at(total, self.doc[ranges(self.first[chosen], self.count[chosen])],
                      np.repeat(gain[now], self.count[chosen]))
            found = np.flatnonzero(total >= least)
            docs, scores = np.append(docs, found), np.append(scores, total[found])
            keep = np.lexsort((ids[docs], -scores))[:top]
            docs, scores = docs[keep], scores[keep]
            if len(docs) == top:
                least = max(least, int(scores[-1]))
            begin, size = begin + size, size * 4
        return docs, scores


def build_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the numbered ones among them with their counts."""
    known = Shared(docs.sparkSession, numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.get()
        for batch in pieces(batches):
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                counts = count_terms(text.as_py())
                sizes.append(counts.total())
                found = sorted((number[term], counts[term]) for term in counts.keys() & number.keys())
                terms.append([term for term, _ in found])
                times.append([tf for _, tf in found])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<long>")


def _hits(index: DataFrame, queries: Queries) -> DataFrame:
    """The best documents that each task finds for each query."""
    held = Shared(index.sparkSession, queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = held.get()
        best: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.terms)
        for chunk in _chunks(batches):
            ids = chunk.column("doc_id").fill_null(_NO_ID).to_numpy()
            lists = chunk.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            strata = Strata(chunk.column("n").to_numpy(), lists.flatten().to_numpy(), doc,
                            chunk.column("times").combine_chunks().flatten().to_numpy(), asked)
            for i, (terms, weights) in enumerate(zip(asked.terms, asked.weights)):
                docs, scores = strata.best(terms, weights, int(asked.least[i]), asked.top, ids)
                docs, scores = np.append(best[i][0], ids[docs]), np.append(best[i][1], scores)
                keep = np.lexsort((docs, -scores))[:asked.top]
                best[i] = docs[keep], scores[keep]
                if len(keep) == asked.top:
                    asked.least[i] = max(asked.least[i], best[i][1][-1])
        number = np.repeat(np.arange(len(best)), [len(docs) for docs, _ in best])
        if len(number):
            docs, scores = (np.concatenate(part) for part in zip(*best))
            yield pa.record_batch([pa.array(number), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)],
                                  names=["query", "doc_id", "score"])

    return index.where("n > 0").mapInArrow(search, "query long, doc_id long, score long")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``CHUNK_POSTINGS`` postings."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= CHUNK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has a whole number ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    asked = items.select("item_id", "text")
    chars = asked.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(1))).first()[0]
    blocks = -(-chars // BLOCK_CHARS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, asked.where(block == number), top) for number in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()  # at most about BLOCK_CHARS characters
    counts = [count_terms(row["text"]) for row in rows]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    index = store(build_index(docs, numbers))
    queries = _weigh(index, counts, numbers, top)
    queries.least = _scores_to_beat(index, queries)
    ranked = _hits(index, queries).withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                  f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _weigh(index: DataFrame, counts: list[Counter], numbers: dict[bytes, int], top: int) -> Queries:
    """Weights from document frequencies over the whole index."""
    docs, words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {row["term"]: row["count"] for row in
            index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {term: math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(i, 0) + 1))) for term, i in numbers.items()}
    terms = [np.array(sorted(numbers[term] for term in count), np.int64) for count in counts]
    weights = [np.array([weight[term] * times for term, times in sorted(count.items())], np.int64) for count in counts]
    return Queries(terms, weights, np.ones(len(counts), np.int64), docs, words, top)


def _scores_to_beat(index: DataFrame, queries: Queries) -> np.ndarray:
    """Score of each query's last hit within a sample of documents: a full search finds no less."""
    sampled = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, queries.docs // SAMPLE_DOCS))) == 0)
    least = np.ones(len(queries.terms), np.int64)
    last = _hits(sampled.repartition(1), queries).groupBy("query").agg(F.count("*").alias("hits"), F.min("score").alias("score"))
    for row in last.where(F.col("hits") == queries.top).collect():
        least[row["query"]] = row["score"]
    return least
