"""Fixed-size document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once; the high bits choose one of
``BINS`` bins, which keeps its smallest value. An empty bin copies another
bin, found by its own fixed random order of all bins (optimal densification),
so every bin of two texts agrees with a chance equal to their Jaccard
similarity. Only ``BITS`` low-order bits per bin are stored, as hex digits;
``likeness`` corrects for bins whose low bits agree by chance.

A null or wordless text has an all-zero fingerprint, alike only to another
such text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.words import PIECE_BYTES, mix, shingles, split_words

BINS = 1024
BITS = 2
SHINGLE_WORDS = 5
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_EMPTY = np.uint64(2**64 - 1)
_SMALLEST_ID = -(2**63)

COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")


def _probe_orders() -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    rng = np.random.Generator(np.random.PCG64(2017))
    return rng.permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


_ORDERS = _probe_orders()
_FACTORS = mix(np.arange(1, BINS + 1)) | np.uint64(1)


def low_bits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of each text's bins, and which texts have any word."""
    hashes, first = shingles(split_words(texts), SHINGLE_WORDS)
    count = np.diff(first)
    slots = np.full(len(texts) * BINS, _EMPTY)
    at = np.repeat(np.arange(len(texts)), count) * BINS + (hashes >> _BIN_SHIFT).astype(np.int64)
    np.minimum.at(slots, at, hashes << np.uint64(BINS.bit_length() - 1))
    slots = slots.reshape(-1, BINS)
    filled = slots != _EMPTY
    some = filled.any(axis=1)
    text, slot = np.nonzero(~filled & some[:, None])
    for step in range(BINS):
        if not len(text):
            break
        source = _ORDERS[slot, step]
        hit = filled[text, source]
        slots[text[hit], slot[hit]] = slots[text[hit], source[hit]]
        text, slot = text[~hit], slot[~hit]
    # Each bin hashes its value by its own factor: bins that hold copies of one
    # value would otherwise all agree by chance together.
    bits = (slots * _FACTORS >> np.uint64(64 - BITS)).astype(np.uint8)
    bits[~some] = 0
    return bits, some


def to_hex(bits: np.ndarray) -> list[str]:
    """Packed fingerprint of each row of bin values."""
    shifts = np.arange(0, 8, BITS, dtype=np.uint8)
    packed = (bits.reshape(len(bits), -1, 8 // BITS) << shifts).sum(axis=2, dtype=np.uint8)
    return [row.tobytes().hex() for row in packed]


def likeness(left: np.ndarray, left_some: np.ndarray,
             right: np.ndarray, right_some: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of texts, row by row, from 0 to 1."""
    chance = 2.0**-BITS
    equal = (left == right).mean(axis=1)
    found = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where(left_some & right_some, found, (left_some == right_some).astype(float))


def fingerprint(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; no shuffle."""
    @F.pandas_udf("string")
    def packed(texts: pd.Series) -> pd.Series:
        out, start = [], 0
        array = pa.array(texts, pa.large_string(), from_pandas=True)
        for stop in [*range(256, len(array), 256), len(array)]:
            out += to_hex(low_bits(array[start:stop])[0])
            start = stop
        return pd.Series(out, dtype=object)

    return docs.withColumn(name, packed(F.col(column)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited text and the next document's text.

    The next document has the next larger ``doc_id`` (after the last comes
    the first; rows that share an id follow one another by text, rows without
    one come first). The edited text has the later half of the characters
    replaced by as many from the start of the next text. One shuffle moves
    each text once: documents go to ranges of ``doc_id``, and the first
    document of a range is also sent to the range before it.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text",
                       F.coalesce("doc_id", F.lit(_SMALLEST_ID)).cast("long").alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(
        F.min("place").alias("least"),
        F.percentile_approx("place", [i / ranges for i in range(1, ranges)],
                            10 * ranges).alias("cuts")).first()
    if found["least"] is None:
        return spark.createDataFrame([], COMPARED)
    cuts = np.array(sorted(set(found["cuts"]) - {found["least"]}), np.int64)
    heads = np.concatenate([[found["least"]], cuts])

    @F.pandas_udf("array<int>")
    def ranges_of(places: pd.Series) -> pd.Series:
        """Range of each row; a range's first document also joins the one before."""
        own = np.searchsorted(cuts, places.to_numpy(), "right")
        first = heads[own] == places.to_numpy()
        return pd.Series([[r, (r - 1) % len(heads)] if f else [r]
                          for r, f in zip(own.tolist(), first.tolist())])

    spread = rows.select("*", F.posexplode(ranges_of("place")).alias("guest", "range"))
    ordered = spread.repartition("range").sortWithinPartitions("range", "guest", "place", "text")
    return ordered.select("range", "guest", "doc_id", "text").mapInArrow(_compared, COMPARED)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[1] and held and held[-1][1] and held[-1][0] == row[0]:
                continue  # only the first row of the next range counts
            held.append(row)
            size += 3 * len(row[3] or "")
            if len(held) > 512 or size > PIECE_BYTES:
                if len(held) > 1:
                    yield _compare_rows(held)
                held, size = held[-1:], 3 * len(row[3] or "")
    if len(held) > 1:
        yield _compare_rows(held)


def _compare_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Results for all rows but the last and those sent along from the next range."""
    texts = [row[3] or "" for row in rows]
    own = [i for i, row in enumerate(rows[:-1]) if not row[1]]
    edited = []
    for i in own:
        half = len(texts[i]) // 2
        edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
    bits, some = low_bits(pa.array(texts, pa.large_string()))
    new_bits, new_some = low_bits(pa.array(edited, pa.large_string()))
    own_at = np.array(own, np.int64)
    mine, mine_some = bits[own_at], some[own_at]
    return pa.record_batch([
        pa.array([rows[i][2] for i in own], pa.int64()),
        pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array(to_hex(mine), pa.string()),
        pa.array(to_hex(new_bits), pa.string()),
        pa.array(likeness(mine, mine_some, new_bits, new_some)),
        pa.array(likeness(mine, mine_some, bits[own_at + 1], some[own_at + 1])),
    ], names=[part.split()[0] for part in COMPARED.split(", ")])
