"""Mix sources to target weights by balanced sampling (the cube method).

Every document of a source is wanted ``target / source_size`` times: the whole
part is taken for sure, and the fraction is a chance of one more copy. The
cube method settles these chances to 0 or 1 without changing their totals of
words and documents: it takes three undecided documents at a time and moves
their chances along the one direction that keeps both totals, until one of
them is decided. The small remainder is decided by size, largest first.

Blocks of at most ``BLOCK_DOCS`` documents of one source run apart; what each
leaves undecided meets in the next round. The same input gives the same mix.
Null or wordless texts have size 0, a null source is a source of its own, and
rows that share an id are decided one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagespark.llm.tables import settle

BLOCK_DOCS = 50_000
# Small documents that each block leaves for the end, to even out the total.
RESERVE = 64
WORD = r"[^\x20\x09-\x0D]+"

_DECIDED = "doc_id long, rank int, size long, share double, copies long, place long"


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of the text."""
    return docs.withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: rank, source_size, docs and target words.

    Weights repeat over the sources in code-point order, null last. A target
    stops at ``most`` times its source's size and the excess goes to the other
    sources by weight, so all targets are ``min(most * size, level * weight)``
    for the one level at which they sum to the size of everything.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (totals.withColumn("rank", F.row_number().over(by_name))
              .withColumn("weight", listed[(F.col("rank") - 1) % len(weights)])
              .withColumn("room", most * F.col("source_size")))
    so_far = by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = ((F.sum("source_size").over(everything) - F.sum("room").over(so_far) + F.col("room"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(so_far) + F.col("weight")))
    # The level rises while full sources leave the sharing, and is right at its peak.
    levels = ranked.withColumn("own_level", level).withColumn(
        "level", F.max("own_level").over(everything))
    target = F.least("room", F.col("level") * F.col("weight"))
    return levels.select("source", "rank", "source_size", "docs", target.alias("target"))


def mix(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
        seed: int = 1) -> DataFrame:
    """doc_id, size, source_size, target and how many copies the mix takes.

    ``sized`` has doc_id, source and size. No document is taken more than
    ``most`` times, rounded up.
    """
    targets = settle(source_targets(sized, weights, most))
    wanted = F.when(F.col("source_size") > 0,
                    F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "rank", "size", (wanted - F.floor(wanted)).alias("share"),
                    F.floor(wanted).alias("copies"), F.xxhash64("doc_id", F.lit(seed)).alias("place")))
    open_rows = targets.agg(F.max("docs")).first()[0] or 0
    decided = None
    while True:
        blocks = -(-open_rows // BLOCK_DOCS)
        last = blocks <= 1
        block = F.pmod(F.col("place"), F.lit(max(blocks, 1)))
        moved = settle(rows.groupBy("rank", block.alias("block")).applyInPandas(
            _decider(last, seed), _DECIDED))
        done = moved.where("share in (0, 1)")
        decided = done if decided is None else decided.unionByName(done)
        if last:
            break
        rows = moved.where("share not in (0, 1)")
        open_rows = blocks * (RESERVE + 3)
    return decided.join(F.broadcast(targets.select("rank", "source_size", "target")), "rank").select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") + F.col("share").cast("long")).alias("copies"))


def _decider(last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "place", "doc_id"], ascending=[False, True, True],
                                  ignore_index=True)
        share = group["share"].to_numpy(copy=True)
        sizes = group["size"].to_numpy(float)
        undecided = np.flatnonzero((share > 0) & (share < 1))
        rng = np.random.default_rng([seed, int(group["rank"].iloc[0]), len(group)])
        flight(share, sizes, undecided[:-RESERVE], rng)
        if last:
            land(share, sizes)
        group["share"] = share
        return group[[part.split()[0] for part in _DECIDED.split(", ")]]

    return decide


def flight(share: np.ndarray, sizes: np.ndarray, order: np.ndarray,
           rng: np.random.Generator) -> None:
    """Move chances until at most two of ``order`` are undecided.

    The totals of ``share`` and of ``share * sizes`` stay, and so does each
    document's expected value.
    """
    live: list[int] = []
    for unit, draw in zip(order.tolist(), rng.random(len(order)).tolist()):
        live.append(unit)
        if len(live) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in live)
        direction = (b - c, c - a, a - b)
        if not any(direction):
            direction = (1.0, -1.0, 0.0)
        chances = [float(share[i]) for i in live]
        up = min(((1 - p) if d > 0 else p) / abs(d) for p, d in zip(chances, direction) if d)
        down = min((p if d > 0 else (1 - p)) / abs(d) for p, d in zip(chances, direction) if d)
        step = up if draw * (up + down) < down else -down
        moved = [min(1.0, max(0.0, p + step * d)) for p, d in zip(chances, direction)]
        moved = [round(p) if abs(p - round(p)) < 1e-9 else p for p in moved]
        share[live] = moved
        live = [i for i, p in zip(live, moved) if 0 < p < 1]


def land(share: np.ndarray, sizes: np.ndarray) -> None:
    """Decide the rest, largest first, so that the words taken come nearest those due.

    One way takes only what fits into the words still due, the other also what
    exceeds them by less than is missing without it.
    """
    rest = np.flatnonzero((share > 0) & (share < 1))
    rest = rest[np.argsort(-sizes[rest], kind="stable")]
    ways = []
    for slack in (1.0, 2.0):
        due, taken = float((share[rest] * sizes[rest]).sum()), []
        for size in sizes[rest].tolist():
            taken.append(float(size <= slack * due))
            due -= taken[-1] * size
        ways.append((abs(due), taken))
    share[rest] = min(ways)[1]
