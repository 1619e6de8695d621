"""Group documents whose shingle sets are alike: an exact Jaccard join.

A document's set holds its distinct runs of, say, four words. Two sets link
when ``100 * common >= percent * either``; documents connected by links form a
component. Equal sets are one node from the start, so copies cost nothing.

Candidates come from prefixes. At 85 percent, sets that link lack at most 15%
of each other's shingles, so among the first 15% (and one more) of a set's
shingles, in an order that all sets share, there is a common one. The order puts rare shingles
first: a set whose prefix has only shingles of its own links with nothing and
is done. Frequent shingles, such as those of a passage that many documents
quote, are not looked up singly. Where a prefix needs them it is extended, so
that two linking sets have several in common, and pairs of them are indexed;
the pairs are formed within hashed groups, few enough that two must meet.

The members of an index entry are first compared with its most typical member.
Small groups that this leaves in parts are then compared among themselves. Large ones,
such as pages from one template, are compared with their smallest member first. Two members that do not link with it can only link if
they also share something that it lacks, so they are indexed again by what it lacks; only what
meets there is compared, block by block. No link is lost.

Null and wordless texts have empty sets and link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagespark.llm.components import components
from wagespark.llm.tables import settle
from wagespark.llm.words import mix, pieces, shingles, split_words

WORD = r"[^\x20\x09-\x0D]"
# A shingle in more sets than this is looked up in pairs only.
FREQUENT = 10
# Sets in a block of a large group, and shingles compared at once.
BLOCK_SETS = 500
# Comparing a group's blocks reads each member once a block; indexing it again gives each
# member some twenty entries or more. From twenty blocks on, the index is cheaper.
LARGE_GROUP = 20 * BLOCK_SETS
TOKEN_COLUMNS = 4096


class Likeness(NamedTuple):
    """What makes two texts alike: shingle length and smallest similarity."""

    words: int = 5
    percent: int = 80

    @property
    def limit(self) -> np.uint64:
        """Hashes below this, twice as many as a prefix takes, are counted to find rare ones."""
        return np.uint64(2 * (100 - self.percent) * 2**64 // 100)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Shingles of a set that a linking set may lack, and one more."""
        return size - -(-self.percent * size // 100) + 1

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    def sized(self, a: Column, b: Column) -> Column:
        """Whether sets of these sizes can link."""
        return 100 * F.least(a, b) >= self.percent * F.greatest(a, b)


def _groups(size: np.ndarray) -> np.ndarray:
    """Number of hashed groups for sets of a size class (powers of two)."""
    return np.maximum(1, 2 ** np.floor(np.log2(np.maximum(size, 1))).astype(np.int64) // 32)


def _sets(texts: pa.Array, rule: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and where each text's begin."""
    hashes, first = shingles(split_words(texts), rule.words)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def _digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _counted(hashes: np.ndarray, first: np.ndarray, rule: Likeness) -> np.ndarray:
    """How many of each set's smallest hashes take part: all below the limit,
    and more where a prefix and its extension need them."""
    size = np.diff(first)
    below = np.concatenate([[0], np.cumsum(hashes < rule.limit)])
    need = rule.prefix(size) + _groups(rule.largest_partner(size))
    return np.minimum(size, np.maximum(below[first[1:]] - below[first[:-1]], need))


def _describe(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        hashes, first = _sets(batch.column(1), rule)
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(_digests(hashes, first)),
                               pa.array(np.diff(first)), pa.array(_counted(hashes, first, rule))],
                              names=["doc_id", "row_key", "node", "n", "counted"])


def _tokens(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        hashes, first = _sets(batch.column(0), rule)
        count, nodes = _counted(hashes, first, rule), _digests(hashes, first)
        _, once = np.unique(nodes, return_index=True)
        once = once[count[once] > 0]
        count = count[once]
        at = np.arange(count.sum()) + np.repeat(first[once] - (np.cumsum(count) - count), count)
        yield pa.record_batch([pa.array(hashes[at].view(np.int64)), pa.array(np.repeat(nodes[once], count))],
                              names=["token", "node"])


def _signatures(frames: Iterator[pd.DataFrame], rule: Likeness) -> Iterator[pd.DataFrame]:
    """Index entries of each set from its shared shingles and their frequencies."""
    for frame in frames:
        keys, counts = [], np.zeros(len(frame), np.int64)
        for row, (n, counted, tokens, copies) in enumerate(
                zip(frame["n"], frame["counted"], frame["tokens"], frame["copies"])):
            tokens = np.asarray(tokens, np.int64).view(np.uint64)
            copies = np.asarray(copies, np.int64)
            late = tokens >= rule.limit  # not counted everywhere, so ordered by hash, last
            order = np.lexsort((tokens, np.where(late, 0, copies), late))
            tokens, often = tokens[order], (late | (copies > FREQUENT))[order]
            size = np.int64(n)
            due = int(rule.prefix(size)) - (counted - len(tokens))  # own shingles come first
            if due <= 0:
                continue
            own = [tokens[~often][:due]]
            due -= len(own[0])
            if due > 0:
                for groups in {int(_groups(size)), int(_groups(rule.largest_partner(size)))}:
                    own.append(_pairs(tokens[often][:due + groups], groups))
            keys += own
            counts[row] = sum(map(len, own))
        rows = np.repeat(np.arange(len(frame)), counts)
        yield pd.DataFrame({"key": np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64),
                            "node": frame["node"].to_numpy()[rows], "n": frame["n"].to_numpy()[rows],
                            "own": (1000 * (frame["counted"] - frame["tokens"].map(len)) // frame["n"]
                                    ).to_numpy()[rows]})


def _pairs(tokens: np.ndarray, groups: int) -> np.ndarray:
    """Hashes of all pairs of shingles that fall into the same group."""
    group = mix(tokens) % np.uint64(groups)
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order], group[order]
    out = []
    for apart in range(1, len(tokens)):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        out.append(mix(tokens[:-apart][same] * np.uint64(3) + mix(tokens[apart:][same] + np.uint64(groups))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _common(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of texts that link."""
    for batch in pieces(batches, "text_b"):
        sets = [_sets(batch.column(batch.schema.get_field_index(name)), rule) for name in ("text_a", "text_b")]
        (left, left_first), (right, right_first) = sets
        keep = []
        for row in range(len(batch)):
            a = left[left_first[row]:left_first[row + 1]]
            b = right[right_first[row]:right_first[row + 1]]
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= rule.percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame, rule: Likeness) -> DataFrame:
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return settle(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(lambda batches: _common(batches, rule), "a long, b long"))


def _row_key() -> Column:
    """Tells rows apart unless both id and text are equal; ids may be null or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def group_alike(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of its component)."""
    described, named = _grouped(docs, rule)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (described.join(named.join(smallest, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_first(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one row of each component: the smallest by doc_id (null last), then by text.

    Rows without words are in no component and all stay.
    """
    described, named = _grouped(docs, rule)
    component = (described.where("n > 0").select("row_key", "node").distinct()
                 .join(named.select("node", "component"), "node").select("row_key", "component"))
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id", "text"))
    kept = (docs.withColumn("row_key", _row_key()).join(component, "row_key")
            .groupBy("component").agg(first.alias("row")).select("row.*"))
    return kept.union(docs.where(~F.coalesce(F.col("text").rlike(WORD), F.lit(False))))


def _grouped(docs: DataFrame, rule: Likeness) -> tuple[DataFrame, DataFrame]:
    """What is known of each row, and the component and smallest doc_id of each set."""
    rows = docs.select("doc_id", "text", _row_key().alias("row_key"))
    described = settle(rows.mapInArrow(
        lambda batches: _describe(batches, rule), "doc_id long, row_key long, node long, n long, counted long"))
    nodes = described.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
        F.first("n").alias("n"), F.first("counted").alias("counted"))
    entries = settle(_index(rows, nodes, rule))
    texts = _candidate_texts(rows, entries, nodes)
    typical = entries.groupBy("key").agg(F.min(F.struct("own", "node", "n")).alias("top"),
                                         F.count("*").alias("members")).where("members > 1")
    near = (entries.join(typical, "key").where((F.col("node") != F.col("top.node")) & rule.sized(F.col("n"), F.col("top.n")))
            .select(F.col("top.node").alias("a"), F.col("node").alias("b")).distinct())
    links = _verified(near, texts, rule)
    apart = _left_apart(entries, typical, components(links))
    links = links.union(_compared(apart.where(F.col("members") <= LARGE_GROUP), texts, rule))
    large = apart.where(F.col("members") > LARGE_GROUP).select("smallest", "node").where("smallest <> node").distinct()
    if not large.isEmpty():
        near = large.select(F.col("smallest").alias("a"), F.col("node").alias("b"))
        links = settle(links.union(_verified(near, texts, rule)))
        links = links.union(_compared(_indexed_again(large, components(links), texts, rule), texts, rule))
    labels = components(links)
    return described, (nodes.select("node", "first_id").join(labels, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")))


def _index(rows: DataFrame, nodes: DataFrame, rule: Likeness) -> DataFrame:
    """Index entries (key, node, n, own) of all sets that may link."""
    # Both uses below read one shuffle: with this filter in place the join adds none of its own.
    tokens = (rows.select("text").mapInArrow(lambda batches: _tokens(batches, rule), "token long, node long")
              .where("token is not null and node is not null").repartition("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("copies"), F.min("node").alias("low"),
                                         F.max("node").alias("high")).where("low <> high")
    lists = (tokens.join(shared.select("token", "copies"), "token").groupBy("node")
             .agg(F.collect_set(F.struct("token", "copies")).alias("shared")))
    return (nodes.join(lists, "node")
            .select("node", "n", "counted", F.col("shared.token").alias("tokens"),
                    F.col("shared.copies").alias("copies"))
            .mapInPandas(lambda frames: _signatures(frames, rule), "key long, node long, n long, own long"))


def _candidate_texts(rows: DataFrame, entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of one row per set that shares an index entry."""
    crowded = entries.groupBy("key").count().where("count > 1")
    wanted = entries.join(crowded, "key", "left_semi").select("node").distinct()
    chosen = nodes.join(wanted, "node", "left_semi").select("node", "row_key")
    return settle(rows.join(chosen, "row_key").select("node", "text").dropDuplicates(["node"]))


def _left_apart(entries: DataFrame, typical: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of groups that are still in several components, with the group's size and smallest member."""
    members = (entries.join(typical.select("key", F.col("top.node").alias("top")), "key")
               .where("node <> top").select("top", "node", "n").distinct()
               .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = (members.groupBy("top").agg(F.count("*").alias("members"), F.min(F.struct("n", "node")).alias("least"),
                                         F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low <> high"))
    return settle(members.join(groups, "top").select("top", "node", "component", "members",
                                                     F.col("least.node").alias("smallest")))


def _lacking(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    """For each text, the first shingles that the smallest member lacks, as many as a prefix takes."""
    for batch in pieces(batches, "text"):
        own, first = _sets(batch.column(batch.schema.get_field_index("text")), rule)
        other, other_first = _sets(batch.column(batch.schema.get_field_index("text_of_smallest")), rule)
        smallest = batch.column(batch.schema.get_field_index("smallest")).to_numpy().view(np.uint64)
        rest = []
        for row in range(len(batch)):
            tokens = np.setdiff1d(own[first[row]:first[row + 1]], other[other_first[row]:other_first[row + 1]], True)
            rest.append(mix(tokens[:int(rule.prefix(first[row + 1] - first[row]))] ^ mix(smallest[row:row + 1])))
        counts = [len(tokens) for tokens in rest]
        yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *rest]).view(np.int64)),
                               batch.column(batch.schema.get_field_index("node")).take(
                                   pa.array(np.repeat(np.arange(len(batch)), counts)))], names=["top", "node"])


def _indexed_again(large: DataFrame, labels: DataFrame, texts: DataFrame, rule: Likeness) -> DataFrame:
    """Members of large groups under each shingle that their smallest member lacks."""
    smallest = texts.select(F.col("node").alias("smallest"), F.col("text").alias("text_of_smallest"))
    again = settle(large.join(texts, "node").join(smallest, "smallest").mapInArrow(
        lambda batches: _lacking(batches, rule), "top long, node long"))
    return again.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _compared(members: DataFrame, texts: DataFrame, rule: Likeness) -> DataFrame:
    """Links between members (``top``, ``node``, ``component``) of a group that are in different components.

    Large groups are cut into blocks, and every two blocks are compared inside
    a task, so that no pair is ever a row.
    """
    groups = (members.groupBy("top").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                         F.max("component").alias("high"))
              .where("low <> high").select("top", F.ceil(F.col("size") / BLOCK_SETS).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = settle(members.join(groups, "top").withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                    .select("node", "component", F.xxhash64("top", F.least("own", "other"),
                                                            F.greatest("own", "other")).alias("meeting")))
    tasks = max(1, spread.count() // (4 * BLOCK_SETS))
    return settle(spread.join(texts, "node").groupBy(F.pmod("meeting", F.lit(tasks))).applyInPandas(
        _comparer(rule), "a long, b long"))


def _comparer(rule: Likeness) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["meeting", "node"], ignore_index=True)
        hashes, first = _sets(pa.array(frame["text"], pa.large_string()), rule)
        nodes, parts = frame["node"].to_numpy(), frame["component"].to_numpy()
        meeting = frame["meeting"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
        found = []
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if len(np.unique(parts[start:stop])) < 2:
                continue
            left, right = _linked(hashes[first[start]:first[stop]], np.diff(first[start:stop + 1]), rule)
            apart = parts[start + left] < parts[start + right]
            left, right = start + left[apart], start + right[apart]
            # One link joins two components.
            _, once = np.unique(np.stack([parts[left], parts[right]]), axis=1, return_index=True)
            found.append(np.stack([nodes[left[once]], nodes[right[once]]], axis=1))
        links = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return compare


def _linked(hashes: np.ndarray, sizes: np.ndarray, rule: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """All linking pairs of a few sets that lie one after another."""
    _, token, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = copies[token] > 1
    owner, token = owner[shared], (np.cumsum(copies > 1) - 1)[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)  # exact up to 16 million shingles
    total = int(token[-1]) + 1 if len(token) else 0
    for begin in range(0, total, TOKEN_COLUMNS):
        a, b = np.searchsorted(token, [begin, begin + TOKEN_COLUMNS])
        has = np.zeros((len(sizes), min(TOKEN_COLUMNS, total - begin)), np.float32)
        has[owner[a:b], token[a:b] - begin] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
    return np.nonzero(100 * common >= rule.percent * either)
