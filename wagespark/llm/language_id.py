"""Language identification by cross-parsing.

For every labelled language a suffix automaton of a bounded sample of its text
answers how far a text can be read on before the words leave that language:
the text is cut, left to right, into the longest phrases that occur in the
sample. A text in the sample's language needs the fewest phrases for its
length, which estimates its cross-entropy.

Whole texts are parsed, in blocks of ``BLOCK`` bytes, thousands of blocks at a
time. Letters are lower-cased; digits, punctuation and white space all count
as a gap. A null text, or one without a letter, is ``und`` with score 0. Ties
go to the language code that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import Shared
from wagespark.llm.words import pieces, text_bytes

UNDETERMINED = "und"
BLOCK = 512
_GAP = 32


@dataclass
class LanguageModel:
    """Per language, the automaton's moves: ``2 * (next row) + (a phrase ended)``."""

    names: list[str]
    symbols: np.ndarray
    moves: list[np.ndarray]


def _fold(data: np.ndarray) -> np.ndarray:
    """Map ASCII bytes other than letters to gaps; ``A-Z`` to ``a-z``."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = _GAP
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table[data]


def _single_gaps(folded: np.ndarray) -> np.ndarray:
    """Which bytes to keep so that gaps don't run on: long numbers tell nothing."""
    keep = folded != _GAP
    keep[1:] |= folded[:-1] != _GAP
    return keep


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Moves of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and moves[at].get(symbol) == target:
            moves[at][symbol] = copy
            at = link[at]
    return moves


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """Automata of one sample text per language."""
    folded = {name: _fold(np.frombuffer(text, np.uint8)) for name, text in sorted(samples.items())}
    folded = {name: text[_single_gaps(text)] for name, text in folded.items()}
    present = np.unique(np.concatenate([*folded.values(), np.array([_GAP], np.uint8)]))
    symbols = np.zeros(256, np.int64)  # 0: a byte that no sample has
    symbols[present] = np.arange(1, len(present) + 1)
    width = len(present) + 1
    tables = []
    for text in folded.values():
        moves = suffix_automaton(symbols[text].tolist())
        start = np.ones(width, np.int64)  # an unknown byte is a phrase of its own
        for symbol, target in moves[0].items():
            start[symbol] = 2 * target * width + 1
        table = np.tile(start, (len(moves), 1))
        for state, row in enumerate(moves):
            for symbol, target in row.items():
                table[state, symbol] = 2 * target * width
        tables.append(table.astype(np.int32).ravel())
    return LanguageModel(list(folded), symbols, tables)


def learn(labelled: DataFrame, sample_docs: int = 64, sample_bytes: int = 24_000) -> LanguageModel:
    """Fit on rows of (``doc_id``, ``text``, ``lang``).

    Each language gives at most ``sample_bytes`` bytes of text, from about
    ``sample_docs`` documents chosen by a hash of their id.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return build_model({})
    chance = F.lit(0.0)
    for name, total in totals.items():
        chance = F.when(F.col("lang") == name, F.lit(sample_docs / total)).otherwise(chance)
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1e6
    rows = (usable.where((F.col("lang").isin([n for n, t in totals.items() if t <= sample_docs]))
                         | (drawn < chance))
            .select("lang", drawn.alias("place"), F.xxhash64("text").alias("tie"),
                    F.lower(F.substring("text", 1, sample_bytes // 8)).alias("text"))
            .orderBy("lang", "place", "tie").collect())
    parts: dict[str, list[str]] = {}
    for row in rows:
        parts.setdefault(row["lang"], []).append(row["text"])
    return build_model({name: " ".join(texts).encode()[:sample_bytes]
                        for name, texts in parts.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, how clearly it won)."""
    held = Shared(docs.sparkSession, model)  # languages x sample size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.get()
        for batch in pieces(batches, "_lower"):
            at = batch.schema.get_field_index("_lower")
            names, scores = _predict(batch.column(at), known)
            columns = [*(c for i, c in enumerate(batch.columns) if i != at), names, scores]
            yield pa.record_batch(columns, names=[*(n for n in batch.schema.names if n != "_lower"),
                                                  "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return kept.withColumn("_lower", F.lower("text")).mapInArrow(predict, schema)


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    data, offsets = text_bytes(texts)
    letters = _has_letter(texts, data, offsets)
    if not model.names:
        return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    phrases = count_phrases(data, offsets, model)
    best = phrases.argmin(axis=1)
    weights = np.exp2(phrases.min(axis=1, keepdims=True) - phrases)
    score = np.where(letters, 1 / weights.sum(axis=1), 0.0)
    names = np.array([*model.names, UNDETERMINED], object)
    return (pa.array(names[np.where(letters, best, len(model.names))], pa.string()),
            pa.array(score))


def count_phrases(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language (texts x languages)."""
    folded = _fold(data)
    keep = _single_gaps(folded)
    folded, offsets = folded[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
    blocks = -(-np.diff(offsets) // BLOCK)
    owner = np.repeat(np.arange(len(blocks)), blocks)
    starts = offsets[owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    sizes = np.minimum(offsets[owner + 1] - starts, BLOCK)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, owner = starts[order], sizes[order], owner[order]
    running = np.searchsorted(-sizes, -np.arange(1, BLOCK + 1), "right")
    symbols = model.symbols[folded].astype(np.int32)
    state = [np.zeros(len(starts), np.int32) for _ in model.moves]
    count = [np.zeros(len(starts), np.int32) for _ in model.moves]
    for step, active in enumerate(running.tolist()):
        if not active:
            break
        symbol = symbols[starts[:active] + step]
        for table, rows, ended in zip(model.moves, state, count):
            move = table[rows[:active] + symbol]
            ended[:active] += move & 1
            rows[:active] = move >> 1
    return np.stack([np.bincount(owner, ended + 1, len(blocks)) for ended in count], axis=1)


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    def texts_with(flags: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(flags)])
        return seen[offsets[1:]] > seen[offsets[:-1]]

    letters = texts_with(_fold(data) - np.uint8(97) < 26)
    for i in np.flatnonzero(~letters & texts_with(data > 127)).tolist():
        letters[i] = any(c.isalpha() for c in texts[i].as_py())
    return letters
