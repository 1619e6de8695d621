"""Hard negatives for embedding training, from packed R-trees.

An anchor's positives are its nearest rows of the same label; its hard negatives
are rows of other labels that are nearly as near, so near that they are worth
learning from but not so near that they may be unlabelled positives. Nearness is
the inner product of whole-number codes.

The rows are dealt to tasks in slabs along their first coordinate. Each task sorts
its slab along further coordinates, tile by tile, into pages of close rows, and
pages into nodes. The least and greatest coordinates of a node give an interval
for the inner product of every row in it. A best-first queue opens the node with
the highest possible product next, passes over nodes whose interval lies outside
the wanted window, and ends when no node can reach the last hit so far.

Anchors are handled in blocks of bounded size, which every task gets. A first
search over a small sample gives each anchor a score that its last hit reaches at
least, so that tasks return few rows, however many there are.

Rows with a null id, label or vector, or with a null or non-finite component, take
no part. Shorter vectors count as ending in zeros. Rows with the anchor's own id are
never its positives or negatives. Products are exact up to 2**53. Of equal scores
the smaller id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagespark.llm.tables import Shared, store

SCALE = 256
BLOCK_ANCHORS = 20_000
SAMPLE_ROWS = 4_096
# Rows of one task's tree, of a page, and nodes of a node.
TREE_ROWS, PAGE_ROWS, FANOUT = 100_000, 128, 16
FOUND = "query long, window long, vec_id long, score long"


@dataclass
class Queries:
    """Anchors with their windows of wanted scores (queries x windows); ``top`` rows are due in each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    top: int


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``codes``, the components times 256 rounded down, of all usable rows."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                             & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("codes")))


class Tree:
    """Rows packed into pages, and pages into nodes, with their bounding boxes."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        spread = np.argsort(-vectors.std(axis=0), kind="stable")
        order = np.concatenate(_tiles(vectors, np.arange(len(vectors)), spread))
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        starts = np.arange(0, len(vectors), PAGE_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > FANOUT:
            starts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            self.levels.append((np.minimum.reduceat(self.levels[-1][0], starts),
                                np.maximum.reduceat(self.levels[-1][1], starts)))

    def search(self, queries: Queries, number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best rows in each of a query's windows."""
        vector, high = queries.vectors[number], queries.high[number]
        floor = queries.low[number].copy()
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(high)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        queue: list[tuple[float, int, int]] = []

        def look(level: int, first: int, last: int) -> None:
            lows, highs = (side[first:last] for side in self.levels[level])
            most, least = highs @ up + lows @ down, lows @ up + highs @ down
            wanted = ((most[:, None] >= floor) & (least[:, None] <= high) & (floor <= high)).any(axis=1)
            for node in np.flatnonzero(wanted).tolist():
                heappush(queue, (-most[node], level, first + node))

        look(len(self.levels) - 1, 0, FANOUT)
        while queue:
            most, level, node = heappop(queue)
            if -most < floor[floor <= high].min(initial=np.inf):
                break
            if level:
                look(level - 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            rows = slice(node * PAGE_ROWS, (node + 1) * PAGE_ROWS)
            scores = self.vectors[rows] @ vector
            fits = (self.labels[rows] == queries.labels[number]) == queries.same_label
            fits &= self.ids[rows] != queries.ids[number]
            for i in range(len(high)):
                hit = np.flatnonzero(fits & (scores >= floor[i]) & (scores <= high[i]))
                if not len(hit):
                    continue
                ids, values = np.append(best[i][0], self.ids[rows][hit]), np.append(best[i][1], scores[hit])
                keep = np.lexsort((ids, -values))[:queries.top]
                best[i] = ids[keep], values[keep]
                if len(keep) == queries.top:
                    floor[i] = max(floor[i], values[keep[-1]])
        return best


def _tiles(vectors: np.ndarray, rows: np.ndarray, dims: np.ndarray) -> list[np.ndarray]:
    """Sort along one coordinate, cut into slabs of whole pages, and go on with the next inside each."""
    pages = -(-len(rows) // PAGE_ROWS)
    if pages <= 1 or not len(dims):
        return [rows]
    rows = rows[np.argsort(vectors[rows, dims[0]], kind="stable")]
    slabs = int(np.ceil(pages ** (1 / min(len(dims), np.ceil(np.log2(pages))))))
    size = -(-pages // slabs) * PAGE_ROWS
    return [tile for start in range(0, len(rows), size) for tile in _tiles(vectors, rows[start:start + size], dims[1:])]


def _matrix(codes: pa.ListArray, dims: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(codes), dims))
    out[np.arange(dims) < sizes[:, None]] = codes.flatten().to_numpy()
    return out


def _search(rows: DataFrame, queries: Queries) -> DataFrame:
    """The best rows that each task finds for every query and window."""
    held = Shared(rows.sparkSession, queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, own = held.get(), list(batches)
        table = pa.Table.from_batches(own).combine_chunks() if own else []
        if not len(table) or not len(asked.ids):
            return
        codes = table.column("codes").combine_chunks()
        tree = Tree(_matrix(codes, asked.vectors.shape[1]), table.column("vec_id").to_numpy(),
                    table.column("label").to_numpy())
        found = [(number, window, ids, scores) for number in range(len(asked.ids))
                 for window, (ids, scores) in enumerate(tree.search(asked, number)) if len(ids)]
        if found:
            sizes = [len(ids) for _, _, ids, _ in found]
            number, window, ids, scores = zip(*found)
            yield pa.record_batch([pa.array(np.repeat(number, sizes)), pa.array(np.repeat(window, sizes)),
                                   pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores).astype(np.int64))],
                                  names=["query", "window", "vec_id", "score"])

    return rows.mapInArrow(search, FOUND)


def _best(rows: DataFrame, queries: Queries) -> DataFrame:
    """The ``top`` rows of every query and window, ranked from 1."""
    total = rows.count()
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // SAMPLE_ROWS))) == 0).repartition(1)
    seen = _search(sample, queries).groupBy("query", "window").agg(F.count("*").alias("hits"), F.min("score").alias("score"))
    for row in seen.where(F.col("hits") == queries.top).collect():
        queries.low[row["query"], row["window"]] = row["score"]
    place = Window.partitionBy("query", "window").orderBy(F.desc("score"), "vec_id")
    return _search(rows, queries).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= queries.top)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``embeddings`` has a whole number ``vec_id`` and ``label``, and ``embedding``;
    ``is_anchor`` is a condition on ``vec_id`` and ``label``. Each anchor has up to
    ``positives`` positives, and each of those up to ``negatives`` rows of other labels
    whose score is from ``percent[0]`` to ``percent[1]`` percent of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    spark = embeddings.sparkSession
    rows = store(usable(embeddings))
    total, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("codes")), F.lit(0))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TREE_ROWS))
    # The hash parts equal vectors, so that a frequent one does not fill a task.
    rows = store(rows.repartitionByRange(tasks, F.get("codes", F.lit(0)), F.xxhash64("vec_id")))
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_mine_block(rows, anchors.where(block == number), dims, positives, negatives, percent)
             for number in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _mine_block(rows: DataFrame, anchors: DataFrame, dims: int, positives: int, negatives: int,
                percent: tuple[int, int]) -> DataFrame:
    table = anchors.toArrow().combine_chunks()  # about BLOCK_ANCHORS rows
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = _matrix(pa.concat_arrays(table.column("codes").chunks), dims) if len(ids) else np.zeros((0, dims))
    whole = np.full((len(ids), 1), np.inf)
    near = _best(rows, Queries(ids, labels, vectors, True, -whole, whole, positives)).collect()
    # A window from 0 to -1 is empty.
    low, high = np.zeros((len(ids), positives)), np.full((len(ids), positives), -1.0)
    pairs = []
    for row in near:
        place = row["query"], row["rank"] - 1
        low[place], high[place] = -(-percent[0] * row["score"] // 100), percent[1] * row["score"] // 100
        pairs.append((*place, int(ids[row["query"]]), row["vec_id"], row["score"]))
    pairs = rows.sparkSession.createDataFrame(
        pairs, "query long, window long, anchor_id long, positive_id long, positive_score long")
    hard = _best(rows, Queries(ids, labels, vectors, False, low, high, negatives))
    return store(hard.join(F.broadcast(pairs), ["query", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))
