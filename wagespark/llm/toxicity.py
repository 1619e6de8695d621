"""Toxic spans and scores from a linear-chain conditional random field.

Each word is tagged clean or toxic. Its features are the word itself and its
first four, five and six bytes, so that inflected forms share evidence; the
chain lets neighbours support each other. Training needs document labels only:
in a toxic document, the words tagged toxic are those with a feature that is
common in toxic documents and rare in clean ones. Forward and backward passes give every word its
probability of being toxic; a document's score is a logistic function of their
sum, and its spans are the runs of words that are toxic more likely than not.

Words are runs of letters, digits and non-ASCII characters, in any case. A
chain covers ``CHAIN`` words; longer texts have several, so each word counts.
A null or wordless text gets the score of a text without toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import Shared
from wagespark.llm.words import byte_codes, pieces, span_hashes, text_bytes, word_spans

CHAIN = 64
TABLE_BITS = 18
PREFIX_BYTES = (4, 5, 6)
_CODES = byte_codes(fold_case=True)
_GAPS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_TINY = 1e-4
# How fast the score leaves 0.5 as the evidence, a log count of words, passes the border.
SLOPE = 2.0
SPANS = "array<struct<start: int, length: int, probability: double>>"


@dataclass
class ToxicityModel:
    """Feature weights, the log weight of each pair of tags, and the score's line."""

    weights: np.ndarray
    pairs: np.ndarray
    line: np.ndarray


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots (features x words), each word's text, its span, and the bytes."""
    data, offsets = text_bytes(texts)
    data = data.copy()
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 0x20  # capital Latin letters with accents
    starts, ends = word_spans(data, offsets, _GAPS)
    slots = np.empty((1 + len(PREFIX_BYTES), len(starts)), np.int32)
    for i, size in enumerate((None, *PREFIX_BYTES)):
        stop = ends if size is None else np.minimum(starts + size, ends)
        hashes = span_hashes(data, starts, stop, _CODES) * np.uint64(2 * i + 1)
        slots[i] = hashes >> np.uint64(64 - TABLE_BITS)
    return slots, np.searchsorted(offsets, starts, "right") - 1, starts, ends, offsets


def chains(text: np.ndarray) -> np.ndarray:
    """Word numbers in chains (steps x chains), -1 where a chain has ended."""
    if not len(text):
        return np.zeros((0, 0), np.int64)
    new = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    size = np.diff(np.concatenate([new, [len(text)]]))
    count = -(-size // CHAIN)
    start = np.repeat(new, count) + CHAIN * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    stop = np.minimum(start + CHAIN, np.repeat(new + size, count))
    at = start + np.arange(CHAIN)[:, None]
    return np.where(at < stop, at, -1)


def passes(emission: np.ndarray, at: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every word; their sum is its marginal's."""
    stay = np.exp(pairs)
    score = np.where(at >= 0, emission[at], 0.0) if len(emission) else np.zeros(at.shape)
    ahead, back = np.zeros_like(score), np.zeros_like(score)
    for step in range(len(at)):
        ahead[step] = score[step]
        if step:
            odds = np.exp(np.clip(ahead[step - 1], -30, 30))
            ahead[step] += np.log((stay[0, 1] + stay[1, 1] * odds) / (stay[0, 0] + stay[1, 0] * odds))
    for step in range(len(at) - 2, -1, -1):
        odds = np.exp(np.clip(score[step + 1] + back[step + 1], -30, 30))
        odds = np.where(at[step + 1] >= 0, odds, np.nan)
        step_back = np.log((stay[1, 0] + stay[1, 1] * odds) / (stay[0, 0] + stay[0, 1] * odds))
        back[step] = np.where(np.isnan(odds), 0.0, step_back)
    return ahead, back


def _odds_to_share(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def marginals(slots: np.ndarray, text: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Probability that each word is toxic."""
    at = chains(text)
    ahead, back = passes(model.weights[slots].sum(axis=0), at, model.pairs)
    out = np.zeros(len(text))
    out[at[at >= 0]] = _odds_to_share(ahead + back)[at >= 0]
    return out


def text_evidence(share: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Log of the toxic words of each text; squares keep long clean texts low."""
    return np.log(np.bincount(text, share**2, texts) + _TINY)


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = 1000, sample_chars: int = 10_000) -> ToxicityModel:
    """Fit on texts of ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``sample_docs`` documents of each label are used, chosen by
    a hash of their id, with at most ``sample_chars`` characters each. They are
    chosen among the labels, so only the chosen texts are moved.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1e6
    limit = F.when(F.col("toxic") == 1, sample_docs / totals.get(1, 1)).otherwise(
        sample_docs / totals.get(0, 1))
    chosen = usable.where(drawn < limit).distinct()  # about two samples
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select(F.substring("text", 1, sample_chars).alias("text"), "toxic", drawn.alias("drawn"))
            .orderBy("drawn", F.xxhash64("text")).limit(4 * sample_docs).collect())
    once = {row["text"]: row["toxic"] for row in rows}  # copies are no further evidence
    return fit(pa.array(list(once), pa.string()), np.array(list(once.values()), bool),
               {label: totals.get(label, 0) for label in (0, 1)})


def fit(texts: pa.Array, toxic: np.ndarray, totals: dict[int, int], steps: int = 30) -> ToxicityModel:
    """Fit the field by gradient steps, then the line from evidence to score."""
    size = 1 << TABLE_BITS
    model = ToxicityModel(np.zeros(size), np.zeros((2, 2)), np.array([-3.0, 0.0]))
    if not toxic.any() or toxic.all():
        return model
    slots, text, *_ = word_features(texts)
    tags = _toxic_words(slots, text, toxic)
    at = chains(text)
    valid = at >= 0
    truth = np.where(valid, tags[at], False)
    both = valid[1:] & valid[:-1]
    model.weights[:] = -2.0
    moment, rate = np.zeros(size), 2.0
    for _ in range(steps):
        ahead, back = passes(model.weights[slots].sum(axis=0), at, model.pairs)
        wrong = np.zeros(len(text))
        wrong[at[valid]] = (truth - _odds_to_share(ahead + back))[valid]
        gradient = sum(np.bincount(row, wrong, size) for row in slots) - 0.01 * model.weights
        moment += gradient**2
        model.weights += rate * gradient / np.sqrt(moment + 1e-6)
        after = np.where(valid, model.weights[slots].sum(axis=0)[at], 0) + back
        joint = np.stack([np.zeros(both.shape) + model.pairs[0, 0], after[1:] + model.pairs[0, 1],
                          ahead[:-1] + model.pairs[1, 0], ahead[:-1] + after[1:] + model.pairs[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0))[:, both].sum(axis=1)
        seen = np.bincount((2 * truth[:-1] + truth[1:])[both], minlength=4)
        model.pairs += ((seen - expected) / max(both.sum(), 1)).reshape(2, 2)
    evidence = text_evidence(marginals(slots, text, model), text, len(toxic))
    weight = np.where(toxic, totals[1] / toxic.sum(), totals[0] / (~toxic).sum())
    model.line = _dividing_line(evidence, toxic, weight)
    return model


def _toxic_words(slots: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a feature that is common there and rare in clean texts.

    A feature must occur in at least three toxic texts and 2% of them: rarer
    ones are words that happen to stand beside the toxic ones.
    """
    found = np.zeros(slots.shape[1], bool)
    for row in slots:
        pairs = np.unique(text.astype(np.int64) << TABLE_BITS | row)
        slot, bad = pairs & ((1 << TABLE_BITS) - 1), toxic[pairs >> TABLE_BITS]
        in_toxic = np.bincount(slot[bad], minlength=1 << TABLE_BITS)
        in_clean = np.bincount(slot[~bad], minlength=1 << TABLE_BITS) / (~toxic).sum()
        common = in_toxic >= max(3, 0.02 * toxic.sum())
        found |= (common & (in_toxic / toxic.sum() > 20 * in_clean))[row]
    return toxic[text] & found


def _dividing_line(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Line through 0 where the fewest labels lie on the wrong side.

    Unlike a fitted regression it does not follow toxic labels that no word explains.
    """
    order = np.argsort(x, kind="stable")
    x, label, weight = x[order], label[order], weight[order]
    # Errors with the border after the first i texts: toxic below, clean above.
    below = np.concatenate([[0], np.cumsum(weight * label)])
    above = np.sum(weight * ~label) - np.concatenate([[0], np.cumsum(weight * ~label)])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    gaps = np.diff(edges)
    errors = np.where(gaps > 0, below + above, np.inf)
    best = np.lexsort((-gaps, errors))[0]
    return np.array([-SLOPE * (edges[best] + edges[best + 1]) / 2, SLOPE])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans`` (character start, length, probability)."""
    held = Shared(docs.sparkSession, model)  # a table of fixed size

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.get()
        for batch in pieces(batches):
            scores, spans = _score(batch.column(batch.schema.get_field_index("text")), known)
            yield pa.record_batch([*batch.columns, scores, spans],
                                  names=[*batch.schema.names, "score", "spans"])

    kept = docs.drop("score", "spans")
    schema = kept.withColumns({"score": F.lit(0.0), "spans": F.lit(None).cast(SPANS)}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(tag, schema)


def _score(texts: pa.Array, model: ToxicityModel) -> tuple[pa.Array, pa.Array]:
    slots, text, starts, ends, offsets = word_features(texts)
    share = marginals(slots, text, model)
    evidence = text_evidence(share, text, len(texts))
    hits = np.flatnonzero(share > 0.5)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    runs = np.split(hits, np.flatnonzero((np.diff(hits) > 1) | (np.diff(text[hits]) > 0)) + 1)
    data, _ = text_bytes(texts)
    for run in runs if len(hits) else []:
        owner = int(text[run[0]])
        before = data[offsets[owner]:starts[run[0]]]
        inside = data[starts[run[0]]:ends[run[-1]]]
        spans[owner].append({"start": int((before & 0xC0 != 0x80).sum()),
                             "length": int((inside & 0xC0 != 0x80).sum()),
                             "probability": float(share[run].max())})
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float64())]))
    return pa.array(_odds_to_share(model.line[0] + model.line[1] * evidence)), pa.array(spans, kind)
