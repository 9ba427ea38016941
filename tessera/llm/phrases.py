"""Phrases of two to four words that occur together far more often than their parts do apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table, work_dir

LONGEST = 4
#: Occurrences that make a phrase a candidate, and phrases returned for each language.
LEAST, BEST = 30, 2000
#: A candidate goes if a longer one that holds it has this share of its occurrences, in percent.
COVERED = 80
SCALE = 2_000_000
UPPER, LOWER, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".,;:!?\n\x0b\x0c\r"
#: Lower case, every stop as a line break and every blank as a space.  UTF-8 keeps these bytes for ASCII.
PLAIN = bytes.maketrans(UPPER + STOPS + b"\t", LOWER + b"\n" * len(STOPS) + b" ")
BREAK, BLANK = 0, 1  # word numbers of a stop, and of nothing between two spaces
#: Bytes of text in a block, and phrase occurrences in a hash partition.  They bound what a task holds
#: and don't change results.
BLOCK_BYTES, PARTITION_MASS = 6_000_000, 4_000_000
MIX, SHORT_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint32(0x85EBCA6B)
#: Makes the hash that deals phrases to partitions independent of the one that tells them apart there.
DEALING = "phrase partition"
BLOCK_SCHEMA = "block long, lang string, n_words long, vocabulary binary, words binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then the next ones: high bytes are mostly zero and compress well side by side."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type[np.integer]) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a block that end at a stop, which no phrase crosses."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + BLOCK_BYTES) + 1 or len(text)
        yield text[start:end]
        start = end


def _numbered(text: bytes) -> tuple[bytes, np.ndarray]:
    """The distinct words of a text, and its words and stops as numbers of them."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[b"\n"], numbers[b""]
    tokens = text.replace(b"\n", b" \n ").split(b" ")
    words = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    return b"\n".join(list(numbers)[2:]), words[words != BLANK]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids = count(TaskContext.get().partitionId() << 40)
    texts: defaultdict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()

    def closed(langs: list[str]) -> pd.DataFrame:
        rows = []
        for lang in langs:
            vocabulary, words = _numbered(b"".join(texts.pop(lang)))
            rows.append((next(ids), lang, int((words != BREAK).sum()), vocabulary, _packed(words)))
            del sizes[lang]
        return pd.DataFrame(rows, columns=["block", "lang", "n_words", "vocabulary", "words"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for part in _slices(text.encode().translate(PLAIN) + b"\n"):
                texts[lang].append(part)
                sizes[lang] += len(part)
                if sizes.total() >= BLOCK_BYTES:
                    yield closed([max(sizes, key=sizes.__getitem__)])
    yield closed(list(texts))


def _phrases(lang: str, vocabulary: bytes, words: np.ndarray, partitions: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, where phrases start, their hash partitions and their keys there, the same in all blocks.

    Partition and key come from independent hashes of language and words.  Together they stand for the
    phrase: a partition holds some million phrases, far too few for two to share one of 2^64 keys.
    """
    names = np.array([lang.encode() + b"\n", b"", *vocabulary.split(b"\n")], object)
    hashes, dealing = (pd.util.hash_array(names, hash_key=key, categorize=False) for key in ("0123456789123456", DEALING))
    hashes = ((hashes ^ hashes[0]) * MIX)[words]
    dealing = (dealing ^ dealing[0]).astype(np.uint32)[words]
    inside, phrase, dealt = words != BREAK, hashes, dealing
    for length in range(1, LONGEST + 1):
        if length > 1:
            inside = inside[:-1] & (words[length - 1 :] != BREAK)
            phrase = (phrase[:-1] ^ phrase[:-1] >> np.uint64(31)) * MIX + hashes[length - 1 :]
            dealt = dealt[:-1] * SHORT_MIX + dealing[length - 1 :]
        starts = np.flatnonzero(inside)
        parts = dealt[starts].astype(np.uint64) * np.uint64(partitions) >> np.uint64(32)
        yield length, starts, parts.astype(np.min_scalar_type(partitions)), phrase[starts] ^ phrase[starts] >> np.uint64(29)


def _places(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``among``, which is sorted and not empty, and whether it does."""
    places = np.searchsorted(among, keys, "right") - 1
    return places, among[places] == keys


def _add_up(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(numbers[order], first) if len(keys) else numbers


class Summary:
    """A mergeable Misra-Gries summary: at most ``capacity`` counters, each too low by ``lost`` at most.

    A cut takes the same number from more than ``capacity`` counters, so all cuts together stay
    below the mass divided by ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.numbers = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: list[np.ndarray], numbers: list[np.ndarray]) -> None:
        self.keys, self.numbers = _add_up(np.concatenate([self.keys, *keys]), np.concatenate([self.numbers, *numbers]))
        spare = len(self.keys) - self.capacity
        if spare > 0:
            cut = int(np.partition(self.numbers, spare - 1)[spare - 1])
            left = self.numbers > cut
            self.keys, self.numbers, self.lost = self.keys[left], self.numbers[left] - cut, self.lost + cut

    def reaching(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        return self.keys[self.numbers + self.lost >= least]


def _partitions(blocks: DataFrame) -> int:
    return (blocks.agg(F.sum("n_words")).first()[0] or 0) * LONGEST // PARTITION_MASS + 1


def counted_phrases(blocks: DataFrame, least: int, partitions: int) -> DataFrame:
    """The phrases that occur ``least`` times in all blocks of their language, one row each, as hashes.

    Phrases are dealt to hash partitions of bounded mass.  A partition's summary has more counters
    than its mass divided by ``least``, so no phrase that frequent is lost; those that stay are then
    counted exactly.  Returns ``block`` (the first that holds the phrase), ``part``, ``key`` and ``f``.
    """

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, lang, vocabulary, words in zip(batch["block"], batch["lang"], batch["vocabulary"], batch["words"]):
                _, _, parts, keys = zip(*_phrases(lang, vocabulary, _unpacked(words, np.int32), partitions))
                parts, keys = np.concatenate(parts), np.concatenate(keys)
                order = np.argsort(keys)
                parts, keys = parts[order], keys[order]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1]))[: len(keys)])
                numbers = np.diff(first, append=len(keys)).astype(np.uint32)
                order = np.argsort(parts[first], kind="stable")
                parts, keys, numbers = parts[first][order], keys[first][order], numbers[order]
                starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)])
                steps = np.diff(keys, prepend=np.uint64(0))
                steps[starts] = keys[starts]
                rows = zip(parts[starts].tolist(), np.split(steps, starts[1:]), np.split(numbers, starts[1:]))
                yield pd.DataFrame([(p, block, _packed(k), _packed(n)) for p, k, n in rows], columns=["part", "block", "steps", "numbers"])

    def counted(part: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        steps = [_unpacked(s, np.uint64) for s in rows["steps"]]
        keys = np.concatenate([np.cumsum(s) for s in steps])
        numbers = np.concatenate([_unpacked(n, np.uint32) for n in rows["numbers"]]).astype(np.int64)
        summary = Summary(int(numbers.sum()) // least + 1)
        for start in range(0, len(keys), summary.capacity):
            end = start + summary.capacity
            summary.merge([keys[start:end]], [numbers[start:end]])
        kept = summary.reaching(least)
        f, first = np.zeros(len(kept), np.int64), np.full(len(kept), np.iinfo(np.int64).max)
        if len(kept):
            places, found = _places(keys, kept)
            np.add.at(f, places[found], numbers[found])
            np.minimum.at(first, places[found], np.repeat(rows["block"].to_numpy(), [len(s) for s in steps])[found])
        frequent = f >= least
        return pd.DataFrame({"block": first[frequent], "part": part[0], "key": kept[frequent].view(np.int64), "f": f[frequent]})

    hashed = blocks.select("block", "lang", "vocabulary", "words").mapInPandas(dealt, "part int, block long, steps binary, numbers binary")
    return hashed.groupBy("part").applyInPandas(counted, "block long, part int, key long, f long")


def frequent_phrases(blocks: DataFrame, least: int) -> DataFrame:
    """All phrases of one to LONGEST words that occur ``least`` times in a language: ``lang``, ``phrase``, ``f``.

    Each is spelled out once, by the first block that holds it.
    """
    partitions = _partitions(blocks)

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, vocabulary, held, parts, keys, f in batch.itertuples(index=False):
                words, names = _unpacked(held, np.int32), ["", "", *vocabulary.decode().split("\n")]
                order = np.argsort(keys.view(np.uint64))
                parts, keys, f = parts[order], keys.view(np.uint64)[order], f[order]
                for length, starts, dealt, hashes in _phrases(lang, vocabulary, words, partitions):
                    places, found = _places(hashes, keys)
                    found &= parts[places] == dealt
                    places, first = np.unique(places[found], return_index=True)
                    rows = words[starts[found][first][:, None] + np.arange(length)].tolist()
                    texts = [" ".join([names[w] for w in row]) for row in rows]
                    yield pd.DataFrame(list(zip(repeat(lang), texts, f[places].tolist())), columns=["lang", "phrase", "f"])

    found = counted_phrases(blocks, least, partitions).groupBy("block").agg(F.collect_list(F.struct("part", "key", "f")).alias("found"))
    holders = blocks.join(found, "block").select("lang", "vocabulary", "words", "found.part", "found.key", "found.f")
    return holders.mapInPandas(spelled, "lang string, phrase string, f long")


def _parts(words: str, start: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {start}, {length}), ' ')")


def mine_phrases(documents: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language among those that occur at least ``least`` times.

    Texts are lower-cased (A-Z) and split at stops and line breaks; phrases are neighbouring words
    of one piece, overlapping ones included.  Cutting a phrase in two gives its occurrences
    ``a``, those of both parts, ``l`` and ``r``, and a score of floor(SCALE * a / (l + r)); the
    cut with the lowest score counts, the first of equal ones.  Phrases that mostly occur inside a
    longer one are left out (see COVERED).

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language),
    ``score``.  A null ``lang`` is ``und``; null and empty texts hold no words, repeated rows
    count each time, and an empty table gives no rows.
    """
    folder = work_dir(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    texts.mapInPandas(_blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(folder)
    blocks = documents.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder)
    phrases = frequent_phrases(blocks, least).withColumn("words", F.split("phrase", " ")).checkpoint()
    known = phrases.select("lang", "phrase", "f")
    candidates = phrases.where("size(words) > 1")

    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _parts("words", "1", "k").alias("left"), _parts("words", "k + 1", "size(words)").alias("right"))
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr(f"cast(a as decimal(28, 0)) * {SCALE} div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("size(words) > 2").select("lang", "words", "f", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length"))
    inner = inner.select("lang", "words", "f", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start"))
    longer = inner.groupBy("lang", _parts("words", "start", "length").alias("phrase")).agg(F.max("f").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * cast(longer as decimal(28, 0)) < {COVERED} * cast(a as decimal(28, 0))")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language, to find boilerplate and to build word lists."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
