"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme values."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import chunks, fold, training_sample
from tessera.session import read_table

WORD = re.compile(r"\w+")
#: Beginnings of words are scored too, for inflected forms that no training text held.
PREFIXES = (6, 5, 4)
FOLDS = 5
HELD_OUT_FOLD = 0
#: Labelled documents that the model learns from at most, and words and beginnings it keeps at most.
TRAINING_DOCUMENTS = 10_000
MODEL_TERMS = 50_000
#: The Dirichlet prior: pseudo-counts of every term, and those shared out by overall frequency.
PRIOR_EACH = 0.5
PRIOR_SHARED = 1000.0
#: A term is scored if its log-odds lie so many standard errors beyond a margin around zero.
ODDS_MARGIN = 1.0
SIGNIFICANT_ERRORS = 3.0
#: What every word without a score takes from a passage.
DRIFT = 0.02
#: A passage is reported if fewer than so many as good are expected in a clean text of its length.
EXPECTED_BY_CHANCE = 0.05
REMEMBERED_WORDS = 200_000


class Passage(NamedTuple):
    start: int  # first word
    end: int  # one past the last word
    score: float


class Model(NamedTuple):
    """``terms``: log-odds of words, and of word beginnings with a trailing ``*``.

    ``decay``: how fast chance passages thin out with their score.  ``calibration``: intercept
    and weights of the decay-scaled best score and the log of the word count.
    """

    terms: dict[str, float]
    decay: float
    calibration: tuple[float, float, float]


def terms_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


class WordScores(dict):
    """Scores by word: that of the word itself, else of its longest scored beginning."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = score = next((self.terms[t] for t in terms_of(word) if t in self.terms), 0.0) - DRIFT
        return score


def best_segments(scores: np.ndarray) -> list[Passage]:
    """All maximal segments of a score sequence in linear time: none can gain by growing or shrinking.

    Works on positive scores only; what lies between two of them enters by the running sums.
    ``smaller`` leads from each segment to the nearest earlier one that starts from a lower sum.
    """
    places = np.flatnonzero(scores > 0)
    if not len(places):
        return []
    sums = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    smaller: list[int] = []
    for place, after, own in zip(places.tolist(), sums[places].tolist(), scores[places].tolist()):
        start, before = place, after - own
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = smaller[j]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:], smaller[j:]
        found.append((start, place + 1, before, after))
        smaller.append(j)
    return [Passage(start, end, after - before) for start, end, before, after in found]


def _segments(texts: Iterable[str | None], scores: WordScores) -> Iterator[tuple[int, list[Passage]]]:
    for text in texts:
        words = WORD.findall((text or "").lower())
        yield len(words), best_segments(np.fromiter(map(scores.__getitem__, words), float, len(words)))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """For each class, in how many different places a term was seen: after how many different words.

    A word that copies of one text repeat always follows the same word and so counts once.
    """

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                for group in chunks(texts):
                    words = [WORD.findall(text.lower()) for text in group]
                    found = set().union(*(zip(w, ["", *w]) for w in words))
                    yield pd.DataFrame(list(found), columns=["word", "before"]).assign(toxic=toxic)

    places = labelled.select("text", "toxic").mapInPandas(placed, "word string, before string, toxic int").distinct()
    words = places.groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    beginnings = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES]
    terms = words.select(F.explode(F.array_compact(F.array("word", *beginnings))).alias("term"), "clean", "toxic")
    return terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _log_odds(counts: DataFrame, clean_total: float, toxic_total: float) -> DataFrame:
    """Log-odds of each term between the classes, shrunk to its overall share by a Dirichlet prior."""
    prior = PRIOR_EACH + PRIOR_SHARED * (F.col("clean") + F.col("toxic")) / (clean_total + toxic_total)
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (toxic_total + PRIOR_SHARED)) - F.log(clean / (clean_total + PRIOR_SHARED))
    return counts.withColumn("odds", odds).withColumn("errors", (F.abs("odds") - ODDS_MARGIN) / F.sqrt(1 / toxic + 1 / clean))


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean texts."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return max(low, 1e-3)


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (labels - p) - 0.1 * weights)
    return weights


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from documents labelled toxic (1) or not (0), outside the held-out fold.

    At most about ``max_documents`` labelled documents are used, each in whole.  Without any,
    the model has no terms and finds every text clean.
    """
    known = labels.where("toxic in (0, 1)").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = training_sample(known, max_documents)
    labelled = documents.select("doc_id", "text").join(known, "doc_id")
    counts = _term_counts(labelled).checkpoint()
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return Model({}, 1.0, (-10.0, 0.0, 0.0))
    strong = _log_odds(counts, clean_total, toxic_total).where(F.col("errors") >= SIGNIFICANT_ERRORS)
    rows = strong.orderBy(F.desc("errors"), "term").limit(MODEL_TERMS).collect()
    terms = {r.term: r.odds for r in rows}
    shares = np.array([r.clean for r in rows], float) / clean_total
    decay = _decay(np.array([*terms.values(), 0.0]) - DRIFT, np.append(shares, max(0.0, 1 - shares.sum())))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(terms)
        for batch in batches:
            found = [(n, max((s.score for s in segments), default=0.0)) for n, segments in _segments(batch["text"], scores)]
            yield pd.DataFrame({"words": [n for n, _ in found], "best": [s for _, s in found], "toxic": batch["toxic"]})

    sample = np.array(labelled.select("text", "toxic").mapInPandas(measured, "words long, best double, toxic int").collect(), float)
    features = np.column_stack([np.ones(len(sample)), decay * sample[:, 1], np.log1p(sample[:, 0])])
    return Model(terms, decay, tuple(_logistic(features, sample[:, 2]).tolist()))


def toxicity(text: Column, model: Model) -> Column:
    """A struct of ``score`` (0 to 1, 0.5 and more is toxic) and the significant ``passages``.

    A passage has its first word, the word after its last, and its score.  Null and empty texts
    have no passages and the score of a text without any toxic word.
    """
    bias, weight, length = model.calibration

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.terms)
        for texts in batches:
            rows = []
            for n, segments in _segments(texts, scores):
                best = max((s.score for s in segments), default=0.0)
                logit = bias + weight * model.decay * best + length * math.log1p(n)
                bar = math.log(max(n, 1) / EXPECTED_BY_CHANCE) / model.decay
                rows.append((1 / (1 + math.exp(-max(-500.0, min(500.0, logit)))), [s._asdict() for s in segments if s.score > bar]))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return judged(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels and score every document, held out or not.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages``, a row per input row.
    """
    judged = documents.select("doc_id", toxicity(F.col("text"), train(documents, labels)).alias("judged"))
    score = F.col("judged.score")
    return judged.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "judged.passages")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below 0.5, with all their columns."""
    return documents.where(toxicity(F.col("text"), train(documents, labels))["score"] < 0.5)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all documents and where their toxic passages lie."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
