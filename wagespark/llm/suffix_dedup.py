"""Remove long byte strings that earlier documents already have.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller ``doc_id``; the input decides, not what is left of it.

1. Every ``LENGTH``-byte string has an anchor: its ``GRAM``-byte part with the
   smallest hash. Equal strings have equal anchors at the same place, so only
   anchors that several documents have need a closer look.
2. All strings with the same anchor lie side by side. Where an earlier document
   has the whole stretch, it goes. That settles the inside of repeats.
3. At the edges of repeats the stretches differ. They are cut out, and those
   with the same ``core`` meet in one block. A suffix array of the block brings
   equal strings together and gives the smallest document of each. The core is
   one symbol there, as every string holds it.
4. Cores that more than ``BLOCK_CUTOUTS`` places have are too much for a block;
   their strings are grouped across the cluster instead.

Null texts are empty. Rows without an id count as the smallest document; rows
that share an id are one document to each other and each is cut on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagespark.llm.suffix_order import suffix_array
from wagespark.llm.tables import discard, store
from wagespark.llm.words import byte_codes, mix, pieces, powers, text_bytes

LENGTH = 50
GRAM = 20
_WINDOW = LENGTH - GRAM + 1
_REACH = (LENGTH - GRAM) // 2
_CORE = GRAM + _REACH
BLOCK_CUTOUTS = 5_000
_CODES = byte_codes(fold_case=False)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 19  # text bytes hashed at once; their arrays fit a processor's cache
_STEP = 1 << 15
_UP = powers(_BASE, _STEP + GRAM)
_DOWN = powers(pow(_BASE, -1, 1 << 64), _STEP + GRAM)
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every ``GRAM`` bytes, from running sums."""
    out = np.empty(len(data) - GRAM + 1, np.uint64)
    for begin in range(0, len(out), _STEP):
        part = data[begin:begin + _STEP + GRAM - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _UP[:len(part)], out=sums[1:])
        out[begin:begin + _STEP] = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[:len(part) - GRAM + 1]
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes: start and hash, and the first
    and the last start of the strings they belong to."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 4
    hashes = _gram_hashes(data)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xC4CEB9FE1A85EC53)
    bits = np.uint64(max(len(data), 2).bit_length())
    # The first of equal hashes counts: the position fills the low bits.
    smallest = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < _WINDOW:
        step = min(width, _WINDOW - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), -1)
    starts = np.flatnonzero(np.cumsum(inside)[:strings] > 0)
    found = (smallest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Anchors never move back from one string to the next.
    edge = np.flatnonzero(np.diff(found, prepend=-1, append=-1)) if len(found) else np.zeros(1, np.int64)
    places = found[edge[:-1]]
    return places, hashes[places].view(np.int64), starts[edge[:-1]], starts[edge[1:] - 1]


def _owned(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for an anchor in a text of the batch."""
    return mix(hashes.view(np.uint64) + mix(owner.astype(np.uint64))).view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, limit=_PIECE):
        data, offsets = text_bytes(batch.column(1))
        places, hashes, _, _ = anchors(data, offsets)
        owner = np.searchsorted(offsets, places, "right") - 1
        once = np.flatnonzero(~pd.Series(_owned(owner, hashes)).duplicated())
        hashes, owner = hashes[once], owner[once]
        yield pa.record_batch([pa.array(hashes), batch.column(0).take(pa.array(owner))],
                              names=["anchor", "doc_id"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each anchor that other documents have too, as one stretch of bytes."""
    names = ["anchor", "at", "stretch", "doc_id", "version", "start"]
    for batch in pieces(batches, limit=_PIECE):
        data, offsets = text_bytes(batch.column(2))
        places, hashes, first, last = anchors(data, offsets)
        owner = np.searchsorted(offsets, places, "right") - 1
        wanted = batch.column(3)
        flat = wanted.flatten().to_numpy()
        lists = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths().fill_null(0)))
        keep = pd.Series(_owned(owner, hashes)).isin(_owned(lists, flat)).to_numpy()
        places, hashes, owner, first, last = (x[keep] for x in (places, hashes, owner, first, last))
        rows = pa.array(owner)
        yield pa.record_batch([
            pa.array(hashes), pa.array(places - first), _slices(data, first, last + LENGTH),
            batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first - offsets[owner]),
        ], names=names)


def _slices(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary())


def _cutouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches in two parts each.

    A string reaches ``_REACH`` bytes or more beyond its anchor either to the
    left or else to the right. All strings of a part share the bytes ``core``.
    """
    for batch in pieces(batches):
        data, offsets = text_bytes(batch.column(2))
        wanted = batch.column(3)
        owner = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths()))
        start, at, size = (np.asarray(wanted.flatten().field(name)) for name in ("start", "at", "size"))
        first = start + offsets[owner]
        anchor, last = first + at, first + size - LENGTH
        core = np.concatenate([anchor - _REACH, anchor])
        first = np.concatenate([first, np.maximum(first, anchor - _REACH + 1)])
        last = np.concatenate([np.minimum(last, anchor - _REACH), last])
        owner = np.concatenate([owner, owner])
        some = last >= first
        core, first, last, owner = core[some], first[some], last[some], owner[some]
        rows = pa.array(owner)
        yield pa.record_batch([
            _slices(data, core, core + _CORE), pa.array(core - first), _slices(data, first, last + LENGTH),
            batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first - offsets[owner]),
        ], names=["core", "at", "cutout", "doc_id", "version", "start"])


def _earlier(block: pd.DataFrame) -> pd.DataFrame:
    """Runs of bytes that a document with a smaller id has too."""
    block = block.sort_values(["core", "at", "cutout"], ignore_index=True)
    new = (block[["core", "at", "cutout"]] != block[["core", "at", "cutout"]].shift()).any(axis=1).to_numpy()
    text, doc = np.cumsum(new) - 1, block["doc_id"].to_numpy()
    runs = _first_documents(block[new], np.minimum.reduceat(doc, np.flatnonzero(new)))
    rows = pd.DataFrame({"text": text, "doc_id": doc, "version": block["version"],
                         "start": block["start"]}).merge(runs, on="text").query("least < doc_id")
    start = rows["start"] + rows["offset"]
    return pd.DataFrame({"doc_id": rows["doc_id"], "version": rows["version"], "start": start,
                         "stop": start + rows["strings"] + LENGTH - 1})


def _first_documents(cutouts: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
    """Runs of strings per cut-out, with the smallest document that has them."""
    at = cutouts["at"].to_numpy()
    texts = [text[:core] + b"\0" + text[core + _CORE:] + b"\0"
             for text, core in zip(cutouts["cutout"], at.tolist())]
    ends = np.cumsum([len(text) for text in texts])
    begins = np.concatenate([[0], ends[:-1]])
    joined = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    joined[ends - 1] = 0  # cut-outs end below every byte
    joined[begins + at] = 257 + pd.factorize(cutouts["core"])[0]
    length = LENGTH - _CORE + 1
    order = suffix_array(joined)
    owner = np.searchsorted(ends, order, "right")
    full = order + length < ends[owner]
    order, owner = order[full], owner[full]
    windows = np.lib.stride_tricks.sliding_window_view(joined, length)
    new = np.ones(len(order), bool)
    new[1:] = (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
    number = np.cumsum(new) - 1
    least = np.minimum.reduceat(first[owner], np.flatnonzero(new))[number]
    by_place = np.argsort(order)
    order, owner, least = order[by_place], owner[by_place], least[by_place]
    run = np.ones(len(order), bool)
    run[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])
    head = np.flatnonzero(run)
    return pd.DataFrame({"text": owner[head], "offset": order[head] - begins[owner[head]],
                         "strings": np.diff(np.append(head, len(order))), "least": least[head]})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        out = []
        for doc_id, text, runs in zip(*(column.to_pylist() for column in batch.columns)):
            raw = (text or "").encode()
            spans: list[list[int]] = []
            for run in sorted((r["start"], r["stop"]) for r in runs or []):
                if spans and run[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], run[1])
                else:
                    spans.append(list(run))
            edges = [0, *(edge for span in spans for edge in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc_id, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        names = [part.split()[0] for part in RESULT.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in
                               zip(zip(*out) if out else [[]] * 5, kinds)], names=names)


def _id(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column), F.lit(-(2**63))).alias("doc_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Bytes and spans that each document loses, and a digest of what it keeps."""
    rows = docs.select(_id(), F.xxhash64("text").alias("version"), "text")
    found = rows.select("doc_id", "text").mapInArrow(_anchor_rows, "anchor long, doc_id long")
    holders = Window.partitionBy("anchor")
    wanted = store(found.withColumns({"low": F.min("doc_id").over(holders), "high": F.max("doc_id").over(holders)})
                   .where("low <> high").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    places = store(rows.join(wanted, "doc_id").select("doc_id", "version", "text", "anchors").mapInArrow(
        _stretches, "anchor long, at long, stretch binary, doc_id long, version long, start long")
        .select("anchor", F.xxhash64("at", "stretch").alias("stretch"), "doc_id", "version",
                F.struct("start", "at", F.length("stretch").cast("long").alias("size")).alias("place")))
    discard(wanted)
    marked = store(_marked(places))
    discard(places)
    whole = marked.where("repeated").select(
        "doc_id", "version", "place.start", (F.col("place.start") + F.col("place.size")).alias("stop"))
    removed = (whole.union(_partly_repeated(rows, marked.where("not repeated")))
               .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("runs")))
    both = docs.select(F.col("doc_id").alias("id"), "text", _id(), F.xxhash64("text").alias("version"))
    return (both.join(removed, ["doc_id", "version"], "left").select("id", "text", "runs")
            .mapInArrow(_kept, RESULT))


def _marked(places: DataFrame) -> DataFrame:
    """Places whose whole stretch an earlier document has (``repeated``), and those
    where other documents have the anchor in a different stretch."""
    # One shuffle and one sort serve both windows.
    anchor = (Window.partitionBy("anchor").orderBy("stretch")
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    same = Window.partitionBy("anchor", "stretch")
    return (places.withColumn("varied", F.first("stretch").over(anchor) != F.last("stretch").over(anchor))
            .withColumn("repeated", F.min("doc_id").over(same) < F.col("doc_id")).where("repeated or varied")
            .select("doc_id", "version", "place", "repeated"))


def _partly_repeated(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Runs of bytes at these places that an earlier document has."""
    wanted = places.groupBy("doc_id", "version").agg(F.collect_list("place").alias("places"))
    cutouts = store(rows.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "places")
                    .mapInArrow(_cutouts, "core binary, at long, cutout binary, doc_id long, version long, start long")
                    .withColumn("core", F.xxhash64("core")))
    shared = (cutouts.groupBy("core").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.count("*").alias("places"))
              .where("low <> high").select("core", (F.col("places") > BLOCK_CUTOUTS).alias("crowded")))
    together = store(cutouts.join(shared, "core"))
    discard(cutouts)
    few = together.where("not crowded")
    blocks = max(1, few.count() // BLOCK_CUTOUTS)
    runs = few.groupBy(F.pmod(F.xxhash64("core"), F.lit(blocks))).applyInPandas(
        _earlier, "doc_id long, version long, start long, stop long")
    return runs.union(_crowded(together.where("crowded")))


def _crowded(cutouts: DataFrame) -> DataFrame:
    """The same for cores that too many places have: one row per string."""
    offset = F.explode(F.sequence(F.lit(0), F.length("cutout") - LENGTH)).alias("offset")
    strings = (cutouts.select("doc_id", "version", "start", "cutout", offset)
               .select("doc_id", "version", (F.col("start") + F.col("offset")).alias("start"),
                       F.sha2(F.substring("cutout", F.col("offset") + 1, F.lit(LENGTH)), 256).alias("string")))
    firsts = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
    return (strings.join(firsts, "string").where("first < doc_id")
            .select("doc_id", "version", "start", (F.col("start") + LENGTH).alias("stop")))
