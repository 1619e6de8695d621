"""Remove blocks of lines that other documents already have.

Texts are cut into chunks of two or more lines. A rolling hash over the hashes
of the last two lines chooses the boundaries, so equal passages are cut alike
wherever they stand. Chunks that occur again lose their lines everywhere but at
their first place: the smallest ``doc_id``, and there the first occurrence.
What copies of whole chunks leave over, short blocks and the ends of long ones,
is compared by pairs of adjacent lines in the same way. So a shared block goes as a
whole, from its first to its last line; a single line that others have stays.

Lines end at ``\\n``. Two lines without any word are no pair; such lines go with
the lines on both sides of them. Digests find the candidates; their bytes are
compared before anything is removed, and candidates whose bytes differ stay.
Null and empty texts have no lines and stay as they are; rows that share an id
count as one document; a null id sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import store
from wagespark.llm.words import mix, pieces, text_bytes

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# One boundary in so many lines, besides the shortest length of two.
_LINES_PER_BOUNDARY = 4
_NO_ID = -(2**63)


class Lines:
    """Lines of several texts as byte spans without the line end, their chunks and their pairs."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(data == 10)
        # A text's last line ends with the text; an empty last line is none.
        open_end = np.unique(offsets[1:][np.diff(offsets) > 0])
        open_end = open_end[data[open_end - 1] != 10]
        self.ends = np.sort(np.concatenate([breaks, open_end]))
        self.text = np.searchsorted(offsets, self.ends - np.isin(self.ends, open_end), "right") - 1
        first = np.ones(len(self.ends), bool)
        first[1:] = self.text[1:] != self.text[:-1]
        self.starts = np.where(first, offsets[self.text], np.concatenate([[0], self.ends[:-1] + 1]))
        written = np.concatenate([[0], np.cumsum(~_WHITE[data])])
        self.blank = written[self.starts] == written[self.ends]
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.raw = data.tobytes()
        codes = np.array([crc32(self.raw[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist())], np.uint64)
        rolling = mix(codes[1:] + (codes[:-1] << np.uint64(32)))
        self.boundaries = 2 + np.flatnonzero(rolling % np.uint64(_LINES_PER_BOUNDARY) == 0)

    def bytes(self, begin: int, end: int) -> bytes:
        return self.raw[self.starts[begin]:self.ends[end - 1]]

    def digest(self, begin: int, end: int) -> bytes:
        return blake2b(self.bytes(begin, end), digest_size=16).digest()

    def chunks(self, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """Spans of two or more lines that make up a text of two or more lines."""
        near = np.searchsorted(self.boundaries, [begin + 2, end - 1])
        for boundary in self.boundaries[slice(*near)].tolist():
            if boundary - begin > 1:
                yield begin, boundary
                begin = boundary
        if end - begin > 1:
            yield begin, end

    def pairs(self, begin: int, end: int) -> list[int]:
        """First line of each pair in a text."""
        return (begin + np.flatnonzero(~(self.blank[begin + 1:end] & self.blank[begin:end - 1]))).tolist()


def _units(lines: Lines, begin: int, end: int) -> Iterator[tuple[bytes | None, bool, list[tuple[bytes, bool]]]]:
    """Distinct chunks of a text with their pairs, then, without a digest, the pairs between chunks.

    Chunks and pairs are marked if the same text repeats them further down.
    """
    pairs = {line: lines.digest(line, line + 2) for line in lines.pairs(begin, end)}
    places: dict[bytes, int] = {}
    again = {digest for line, digest in pairs.items() if line - places.setdefault(digest, line) > 1}
    marked = lambda digests: [(digest, digest in again) for digest in digests]
    chunks: dict[bytes, set[bytes]] = {}
    repeated, between = set(), set()
    for start, stop in lines.chunks(begin, end):
        inside = {pairs[line] for line in range(start, stop - 1) if line in pairs}
        if stop - 1 in pairs:
            between.add(pairs[stop - 1])
        if inside:
            digest = lines.digest(start, stop)
            if digest in chunks:
                repeated.add(digest)
            chunks[digest] = inside
    for digest, inside in chunks.items():
        yield digest, digest in repeated, marked(inside)
    if between:
        yield None, False, marked(between)


def unit_rows(docs: DataFrame) -> DataFrame:
    """One row per text and distinct chunk of lines, and one for the pairs between its chunks."""
    pair = pa.struct([("digest", pa.binary()), ("again", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column(1))
            rows = [(text, *unit) for text in np.flatnonzero(lines.counts > 1).tolist()
                    for unit in _units(lines, *lines.first[text:text + 2].tolist())]
            texts, digests, again, pairs = zip(*rows) if rows else ((), (), (), ())
            ends = np.cumsum([0, *map(len, pairs)])
            flat = [p for inside in pairs for p in inside]
            structs = pa.StructArray.from_arrays([pa.array([d for d, _ in flat], pa.binary()),
                                                  pa.array([a for _, a in flat], pa.bool_())], fields=list(pair))
            yield pa.record_batch([
                batch.column(0).take(pa.array(texts, pa.int64())), pa.array(digests, pa.binary()),
                pa.array(again, pa.bool_()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
            ], names=["doc_id", "digest", "again", "pairs"])

    return _texts(docs).mapInArrow(
        find, "doc_id long, digest binary, again boolean, pairs array<struct<digest: binary, again: boolean>>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")


def _keepers(rows: DataFrame) -> DataFrame:
    """Digests that occur again, with the document that keeps them."""
    return (rows.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"),
                                       F.max("again").alias("again"))
            .where("keeper < last or again").select("digest", "keeper"))


def repeated_units(docs: DataFrame) -> DataFrame:
    """Chunks and pairs that occur again, per document: doc_id, digest, and whether it keeps their first place."""
    units = store(unit_rows(docs))
    chunks = units.where("digest is not null")
    marked = store(chunks.join(_keepers(chunks), "digest", "left"))
    # Copies of whole chunks need no look at their pairs.
    kept = marked.where("keeper is null or keeper = doc_id").select("doc_id", "pairs").unionByName(
        units.where("digest is null").select("doc_id", "pairs"))
    pairs = kept.select("doc_id", F.inline("pairs"))
    found = marked.where("keeper is not null").select("doc_id", "digest", "keeper").unionByName(
        pairs.join(_keepers(pairs), "digest").select("doc_id", "digest", "keeper"))
    return store(found.select("doc_id", "digest", (F.col("keeper") == F.col("doc_id")).alias("home")))


def _with_units(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with the digests to drop everywhere, and those to drop but for their first place."""
    per_text = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.when(~F.col("home"), F.col("digest"))).alias("_drop"),
        F.collect_set(F.when(F.col("home"), F.col("digest"))).alias("_once"))
    return docs.join(per_text, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_id"), how).drop("_id")


def unequal_units(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Digests in ``found`` that stand for different bytes in different places."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column(1))
            spelled = set()
            for text, known in enumerate(batch.column(2).to_pylist()):
                begin, end = lines.first[text:text + 2].tolist()
                known = set(known)
                spans = {*lines.chunks(begin, end), *((line, line + 2) for line in lines.pairs(begin, end))}
                spelled |= {(digest, lines.bytes(*span)) for span in spans if (digest := lines.digest(*span)) in known}
            digests, spans = zip(*spelled) if spelled else ((), ())
            yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(spans, pa.binary())],
                                  names=["digest", "bytes"])

    held = _with_units(_texts(docs), found, "inner").select("doc_id", "text", F.array_union("_drop", "_once"))
    return (held.mapInArrow(spell, "digest binary, bytes binary").distinct()
            .groupBy("digest").count().where("count > 1").select("digest"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks of lines cut from ``text``, plus n_lines and n_removed."""
    found = repeated_units(docs)
    equal = found.join(store(unequal_units(docs, found)), "digest", "left_anti")
    kept = docs.drop("n_lines", "n_removed")
    schema = kept.withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return _with_units(kept, equal, "left").mapInArrow(_cut, schema)


def _repeated(lines: Lines, begin: int, end: int, drop: set[bytes], once: set[bytes]) -> np.ndarray:
    """Which of a text's lines go: ``drop`` units everywhere, ``once`` units but for their first place."""
    gone = np.zeros(end - begin, bool)
    copied = set()
    seen = set()
    for start, stop in lines.chunks(begin, end):
        digest = lines.digest(start, stop)
        if digest in drop or (digest in once and digest in seen):
            copied.update(range(start, stop - 1))
        seen.add(digest)
    places: dict[bytes, int] = {}
    for line in lines.pairs(begin, end):
        if line not in copied:
            digest = lines.digest(line, line + 2)
            if digest not in drop and (digest not in once or line - places.setdefault(digest, line) < 2):
                continue
        gone[line - begin:line - begin + 2] = True
    # Blank lines follow their neighbours when both go.
    solid = np.flatnonzero(gone | ~lines.blank[begin:end])
    for a, b in zip(solid[:-1].tolist(), solid[1:].tolist()):
        if b - a > 1 and gone[a] and gone[b]:
            gone[a:b] = True
    return gone


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        names = batch.schema.names
        at = names.index("text")
        texts = batch.column(at)
        lines = Lines(texts)
        removed = np.zeros(len(batch), np.int64)
        drops, onces = (batch.column(names.index(name)) for name in ("_drop", "_once"))
        new = {}
        for row in np.flatnonzero(np.asarray(drops.is_valid())).tolist():
            begin, end = lines.first[row:row + 2].tolist()
            gone = _repeated(lines, begin, end, set(drops[row].as_py()), set(onces[row].as_py()))
            removed[row] = gone.sum()
            if removed[row]:
                parts = [lines.raw[lines.starts[i]:lines.ends[i]] for i in (begin + np.flatnonzero(~gone)).tolist()]
                ended = lines.raw[lines.ends[end - 1]:lines.ends[end - 1] + 1] == b"\n"
                new[row] = b"\n".join(parts).decode() + "\n" * (bool(parts) and ended)
        if new:
            values = texts.to_pylist()
            for row, text in new.items():
                values[row] = text
            texts = pa.array(values, texts.type)
        columns = [texts if i == at else c for i, c in enumerate(batch.columns)
                   if names[i] not in ("_drop", "_once")]
        yield pa.record_batch([*columns, pa.array(lines.counts), pa.array(removed)],
                              names=[n for n in names if n not in ("_drop", "_once")] + ["n_lines", "n_removed"])
