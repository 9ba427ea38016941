"""The language of each document, from spans of mixed-language text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import chunks, fold, training_sample
from tessera.session import read_table

#: First code point of each block of letters and the script it belongs to, in natural order.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"),
    (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "other"), (0xFF00, "Latin"), (0xFF66, "Kana"),
    (0x10000, "other"), (0x20000, "Han"), (0x30000, "other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
UNKNOWN = "und"
FOLDS = 4
HELD_OUT_FOLD = 2
#: Documents that the model learns from at most.
TRAINING_DOCUMENTS = 20_000
#: Slots that three-letter sequences are hashed to; each language has a weight for each.
SLOTS = 1 << 16
#: What a change of language between two words costs, in log-probability.
SWITCH = 8.0
#: What a word costs a language that is not written in its script.
FOREIGN_SCRIPT = 50.0


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slot x language: log-probability of letter sequences
    written: np.ndarray  # script x language: whether the language uses the script


class Words(NamedTuple):
    slots: np.ndarray  # of each letter with its neighbours
    starts: np.ndarray  # of each word among the letters
    scripts: np.ndarray  # of each word's first letter
    counts: np.ndarray  # words of each text


@cache
def _letter_scripts() -> np.ndarray:
    """For each code point: 0 if it is no letter, else its script's place in SCRIPTS plus one."""
    table = np.zeros(0x110000, np.uint8)
    for (start, name), (end, _) in zip(SCRIPT_RANGES, [*SCRIPT_RANGES[1:], (0x110000, "")]):
        table[start:end] = [chr(c).isalpha() and SCRIPTS.index(name) + 1 for c in range(start, end)]
    return table


def words_of(texts: list[str]) -> Words:
    """The words (runs of letters) of texts, each letter hashed with the one before and after it."""
    joined = "\n" + "\n".join(texts).lower() + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = _letter_scripts()[chars]
    letter = scripts > 0
    chars = np.where(letter, chars, 0)
    places = np.flatnonzero(letter)
    slots = ((chars[places - 1] * np.uint32(0x9E3779B1) + chars[places]) * np.uint32(0x85EBCA6B) + chars[places + 1]) * np.uint32(0xC2B2AE35) >> np.uint32(16)
    first = ~letter[places - 1]
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(places[starts], ends, "right"), prepend=0)
    return Words(slots.astype(np.int64), starts, scripts[places[starts]] - 1, counts)


def best_languages(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Viterbi: the language of every word when each change of language costs SWITCH.

    ``scores`` has a row per word, ``counts`` the words of each text.  Step t handles word t of
    all texts that have one, longest text first.
    """
    order = np.argsort(-counts, kind="stable")
    offsets = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with more than t words
    total = np.zeros((len(counts), scores.shape[1]), scores.dtype)
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(longest):
        n = active[t]
        before = total[:n]
        leader = before.argmax(1)
        other = before[np.arange(n), leader][:, None] - SWITCH
        at = offsets[:n] + t
        came[at] = np.where(before >= other, own, leader[:, None])
        total[:n] = np.maximum(before, other) + scores[at]
        total[:n] -= total[:n].max(1, keepdims=True)
    labels = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = offsets[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def identify(texts: list[str], model: Model) -> tuple[list[str], np.ndarray]:
    """The language that most letters of each text are written in, and the share of those letters."""
    words = words_of(texts)
    names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not len(words.starts) or not model.languages:
        return names, shares
    scores = np.add.reduceat(model.weights[words.slots], words.starts, axis=0)
    written = model.written[words.scripts]
    scores -= FOREIGN_SCRIPT * (~written & written.any(1, keepdims=True))
    labels = best_languages(scores, words.counts)
    letters = np.diff(words.starts, append=len(words.slots))
    size = len(model.languages)
    of_text = np.repeat(np.arange(len(texts)), words.counts)
    sums = np.bincount(of_text * size + labels, letters, len(texts) * size).reshape(-1, size)
    for i in np.flatnonzero(words.counts):
        names[i] = model.languages[sums[i].argmax()]
        shares[i] = sums[i].max() / sums[i].sum()
    return names, shares


def train(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn the letter sequences and scripts of every language in ``lang``, outside the held-out fold.

    About ``max_documents`` documents with a language are used at most, each in whole.
    """
    known = documents.where("lang is not null and text is not null").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    rows = training_sample(known.select("doc_id", "lang", "text"), max_documents)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Letter sequences by slot, then letters by script behind the last slot."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for group in chunks(texts):
                    words = words_of(group)
                    found = np.concatenate([np.bincount(words.slots, minlength=SLOTS), np.bincount(words.scripts, minlength=len(SCRIPTS))])
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            slots = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": found[slots]})

    counts = rows.select("lang", "text").mapInPandas(counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    table[counts["slot"].to_numpy(), [languages.index(x) for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    sequences, scripts = table[:SLOTS] + 0.1, table[SLOTS:]
    return Model(languages, np.log(sequences / sequences.sum(0)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def language(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score``; ``und`` and 0 for null and for texts without letters."""

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for group in chunks(texts):
                names, shares = identify(group, model)
                yield pd.DataFrame({"lang": names, "score": shares})

    return identified(text)


def identify_documents(documents: DataFrame) -> DataFrame:
    """Learn from the documents' own ``lang`` and predict the language of every one.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the share of letters in that
    language), a row per input row.
    """
    found = documents.select("doc_id", language(F.col("text"), train(documents)).alias("found"))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def with_clear_language(documents: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The documents with at least ``min_share`` of their letters in one language, with all their columns.

    Null texts and those without letters go.  Where no document teaches a language, none is judged and all stay.
    """
    model = train(documents)
    if not model.languages:
        return documents
    found = language(F.col("text"), model)
    return documents.where((found["lang"] != UNKNOWN) & (found["score"] >= min_share))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents."""
    return identify_documents(read_table(spark, tables_dir, "documents"))
