"""A quality classifier learnt from heuristics that disagree.

Several labellers vote on each document: good, bad or nothing. Expectation
maximisation estimates from their agreement alone how reliable each one is,
and with that how likely each document is good. These probabilities then
train a linear scorer on hashed character triples, which reads whole texts in
one pass and generalises to texts on which no labeller votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.quality_rules import with_measures
from monthwise.llm.sampling import drawn
from monthwise.llm.words import chunks

#: Each labeller: a measure, the limit from which it votes good, and that for bad.
LABELLERS = (
    ("symbol_ratio", 0.005, 0.05),
    ("stop_word_ratio", 0.15, 0.05),
    ("repeated_word_ratio", 0.1, 0.25),
    ("duplicate_line_ratio", 0.1, 0.4),
    ("n_words", 30, 8),
    ("mean_word_length", 7, 11),
)
#: Number of hashed features.
FEATURES = 1 << 12


def votes() -> Column:
    """Every labeller's vote on a row with ``measures``: 2 good, 1 bad, 0 none; as one number."""
    total = F.lit(0)
    for measure, good, bad in LABELLERS:
        value = F.col("measures")[measure]
        is_good, is_bad = (value >= good, value <= bad) if good > bad else (value <= good, value >= bad)
        total = total * 3 + F.when(is_good, 2).when(is_bad, 1).otherwise(0)
    return total


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely documents with each vote pattern are good.

    ``patterns`` has one row for each pattern and a vote per labeller. Votes are
    taken as independent given the class. At first a labeller is believed to
    be right four times in five when it votes.
    """
    one = np.eye(3)[patterns]  # pattern, labeller, vote
    chance = np.tile([[0.3, 0.56, 0.14], [0.3, 0.14, 0.56]], (patterns.shape[1], 1, 1))
    prior = np.array([0.3, 0.7])
    for _ in range(rounds):
        log = np.einsum("plv,lcv->pc", one, np.log(chance)) + np.log(prior)
        share = np.exp(log - log.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        weight = share * counts[:, None]
        prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        chance = np.einsum("pc,plv->lcv", weight, one) + 0.5
        chance /= chance.sum(2, keepdims=True)
    return share[:, 1]


def _triples(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character triples of texts, one after another, and how many each has.

    A text counts with a space before and after it, so each has some triple.
    """
    data = ["  " + (t or "") + " " for t in texts.to_pylist()]
    data = [t.encode() for t in data]
    size = np.array([len(t) for t in data])
    code = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    triple = code[:-2] << 16 | code[1:-1] << 8 | code[2:]
    ends = np.cumsum(size)
    inside = np.ones(len(triple), bool)
    inside[np.concatenate([ends[:-1] - 2, ends[:-1] - 1])] = False
    return (triple[inside] * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1), size - 2


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, vote in zip(batch["text"], batch["votes"].to_pylist()):
            triple, size = _triples(pa.chunked_array([pa.array([text.as_py()], pa.string())]))
            share = np.bincount(triple, minlength=FEATURES) / size[0]
            yield pa.RecordBatch.from_arrays([pa.array([share.astype(np.float32).tobytes()]), pa.array([vote], pa.int32())], names=["share", "votes"])


def fit_linear(share: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.5) -> np.ndarray:
    """Logistic regression of the likelihoods ``good`` on feature shares; the last weight is the bias."""
    x = np.hstack([share * 100, np.ones((len(share), 1), np.float32)])
    weights, mean, spread = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    # Both classes count alike, however rare bad texts are.
    balance = np.where(good > 0.5, 0.5 / max(1e-3, (good > 0.5).mean()), 0.5 / max(1e-3, (good <= 0.5).mean()))
    for step in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-x @ weights)) - good) * balance
        gradient = x.T @ error / len(x) + 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights


def fit_scorer(docs: DataFrame, most_documents: int = 2000, seed: int = 0) -> np.ndarray:
    """Learn the scorer's weights from documents without labels.

    Vote patterns are counted over all documents. The linear scorer is fitted
    on about ``most_documents`` of them, drawn by a hash of their ids.
    """
    counted = with_measures(docs.select("text")).groupBy(votes().alias("votes")).count().collect()
    if not counted:
        return np.zeros(FEATURES + 1, np.float32)
    code = np.array([row["votes"] for row in counted])
    patterns = code[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    good = dict(zip(code.tolist(), label_model(patterns, np.array([row["count"] for row in counted]))))
    total = sum(row["count"] for row in counted)
    sample = with_measures(docs.select("doc_id", "text").where(drawn("doc_id", most_documents, total, seed))).select("text", votes().alias("votes"))
    rows = sorted(sample.mapInArrow(_features, "share binary, votes int").collect())
    if not rows:
        return np.zeros(FEATURES + 1, np.float32)
    share = np.frombuffer(b"".join(row["share"] for row in rows), np.float32).reshape(-1, FEATURES)
    return fit_linear(share, np.array([good.get(row["votes"], 0.5) for row in rows]))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score each whole text: ``doc_id`` and ``quality``, the likelihood that it is good.

    Null and empty texts are scored as a text of blanks; repeated rows alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", 4 << 20):
            triple, size = _triples(chunk["text"])
            total = np.add.reduceat(weights[triple], np.append(0, np.cumsum(size)[:-1]), dtype=np.float64)
            quality = 1 / (1 + np.exp(-(100 * total / size + weights[-1])))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"].combine_chunks(), pa.array(quality)], names=["doc_id", "quality"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, quality double")
