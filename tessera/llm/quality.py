"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import chunks, fold, training_sample
from tessera.session import read_table

FOLDS = 4
HELD_OUT_FOLD = 2
#: A document scored so high or higher counts as good.
GOOD_SCORE = 0.7
#: Labelled documents that the model learns from at most, and lines that each of them may have.
TRAINING_DOCUMENTS = 5_000
TRAINING_LINES = 300
STEPS = 250
STEP_SIZE = 0.05
RIDGE = 1e-3

#: Kinds of bytes whose share of a line is a feature.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))
#: Features of a line by itself: a constant, the shares above, and four of its words and length.
OWN_FEATURES = 1 + len(BYTE_KINDS) + 4


class Model(NamedTuple):
    """``weights``: of the features, for "good" against "bad"; ``links``: of good-good, good-bad, bad-good, bad-bad neighbours."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    links: np.ndarray


class Lines(NamedTuple):
    features: np.ndarray  # line x feature
    lengths: np.ndarray  # bytes of each line, its line break included
    counts: np.ndarray  # lines of each text


def lines_of(texts: list[str]) -> Lines:
    """Features of every line of the texts and of the lines before and after it; an empty text is one empty line."""
    split = [text.split("\n") for text in texts]
    counts = np.array([len(x) for x in split])
    raw = np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(raw == 10)[:-1] + 1])
    lengths = np.diff(starts, append=len(raw))
    own = np.ones((len(starts), OWN_FEATURES), np.float32)
    for i, kind in enumerate(BYTE_KINDS):
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        own[:, 1 + i] = np.add.reduceat(table[raw], starts, dtype=np.int64) / lengths
    at = 0
    words = np.empty((len(starts), 3), np.float32)
    for lines in split:
        seen: set[str] = set()
        for line in lines:
            parts = line.split()
            words[at] = len(parts), len(set(parts)), line in seen
            seen.add(line)
            at += 1
    own[:, -4] = np.log1p(words[:, 0])
    own[:, -3] = words[:, 1] / np.maximum(words[:, 0], 1)
    own[:, -2] = words[:, 2]
    own[:, -1] = np.log1p(lengths / np.maximum(words[:, 0], 1))
    first = np.zeros(len(starts), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return Lines(np.hstack([own, before, after]), lengths, counts)


def _log_mix(x: np.ndarray, up: float, upper: float, low: float, lower: float) -> np.ndarray:
    """log((e^up e^x + e^upper) / (e^low e^x + e^lower))"""
    return np.logaddexp(up + x, upper) - np.logaddexp(low + x, lower)


def forward_backward(own: np.ndarray, links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every line, the log-odds of "good" given the lines up to it, and given those after it.

    Step t handles line t of all texts that have one, longest text first.
    """
    gg, gb, bg, bb = links
    order = np.argsort(-counts, kind="stable")
    offsets, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0])), "left")
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, len(active)):
        at = offsets[: active[t]] + t
        forward[at] += _log_mix(forward[at - 1], gg, bg, gb, bb)
    for t in range(len(active) - 1, 0, -1):
        at = offsets[: active[t]] + t
        backward[at - 1] = _log_mix(own[at] + backward[at], gg, gb, bg, bb)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray) -> Model:
    """Maximise the likelihood of the texts' labels, given to all their lines, by Adam steps."""
    mean, spread = features.mean(0), features.std(0)
    mean[0], spread[spread < 1e-6] = 0.0, 1.0
    x = (features - mean) / spread
    labels = np.repeat(good, counts).astype(float)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(counts) - 1] = False
    here = np.flatnonzero(inner)  # lines with a next line in the same text
    both = labels[here].sum()
    observed = np.array([both, 0, 0, len(here) - both])
    weights = np.zeros(x.shape[1] + 4)
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        own, links = x @ weights[:-4], weights[-4:]
        forward, backward = forward_backward(own, links, counts)
        ahead = own[here + 1] + backward[here + 1]
        pairs = np.stack([forward[here] + ahead + links[0], forward[here] + links[1], ahead + links[2], np.full(len(here), links[3])])
        pairs = np.exp(pairs - pairs.max(0, initial=0))
        expected = (pairs / pairs.sum(0)).sum(1)
        gradient = np.concatenate([x.T @ (labels - _sigmoid(forward + backward)), observed - expected]) / len(x) - RIDGE * weights
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights += STEP_SIZE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(mean, spread, weights[:-4], weights[-4:])


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Learn from documents labelled good (1) or bad (0), outside the held-out fold.

    About ``max_documents`` documents of up to TRAINING_LINES lines are used at most.  None if
    there are no labels to learn from.
    """
    known = labels.where("quality in (0, 1)").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(training_sample(known, max_documents), "doc_id")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].str.count("\n") < TRAINING_LINES]
            if len(batch):
                lines = lines_of(batch["text"].tolist())
                parts = np.split(lines.features, np.cumsum(lines.counts)[:-1])
                yield pd.DataFrame({"good": batch["quality"].to_numpy(), "features": [x.tobytes() for x in parts]})

    rows = texts.select("text", "quality").mapInPandas(measured, "good int, features binary").collect()
    if not rows:
        return None
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, 3 * OWN_FEATURES) for r in rows]
    return fit(np.concatenate(parts).astype(float), np.array([len(p) for p in parts]), np.array([r.good for r in rows]))


def score_texts(texts: list[str], model: Model) -> np.ndarray:
    """The mean probability of the lines to be good, weighted by their lengths."""
    lines = lines_of(texts)
    forward, backward = forward_backward((lines.features - model.mean) / model.spread @ model.weights, model.links, lines.counts)
    starts = np.cumsum(lines.counts) - lines.counts
    return np.add.reduceat(_sigmoid(forward + backward) * lines.lengths, starts) / np.add.reduceat(lines.lengths, starts)


def quality(text: Column, model: Model | None) -> Column:
    """The quality of a text column, 0 (bad) to 1 (good); null and empty texts are one empty line.

    Without a model every text gets 0.5.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for group in chunks(texts):
                yield pd.Series(score_texts(group, model) if model else np.full(len(group), 0.5))

    return scored(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels and score every document, held out or not.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, a row per input row.
    """
    scored = documents.select("doc_id", quality(F.col("text"), train(documents, labels)).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents, to leave out spam, tables of fragments and broken text."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
