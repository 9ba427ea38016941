"""SentencePiece encoding and decoding of whole texts with a batched Viterbi search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import chunks
from tessera.llm.pieces import SPACE, Vocabulary, load_vocabulary, words_of
from tessera.session import read_table

REMEMBERED_WORDS = 500_000
#: Characters searched at once; a group of equal-length words beyond it is cut into several.
GROUP_CHARS = 50_000
BASE = np.uint64(0x9E3779B97F4A7C15)
PAIR_SLOTS = 1 << 20
PRESENT_SHIFT = np.uint64(44)


def _final_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The last two parts that merging joins into ``piece``; None if merging never makes it."""
    parts = list(piece)
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if parts[0] in ranks and parts[1] in ranks else None


class PieceTables:
    """Arrays over the pieces, numbered by merge rank; the number after the last is "no piece"."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.none = size = len(ranks)
        self.ids = np.array([vocabulary.ids[p] for p in ranks] + [-1], np.int32)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.longest = max(map(len, ranks))
        self.powers = BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        self.born = np.full(size + 1, -1)  # the rank a piece is merged at; single characters are there from the start
        usable = []
        for piece, rank in ranks.items():
            if len(piece) > 1:
                parts = _final_merge(piece, ranks)
                if parts is None:
                    continue
                self.left[rank], self.right[rank], self.born[rank] = ranks[parts[0]], ranks[parts[1]], rank
            usable.append(rank)
        names = list(ranks)
        keys = np.array([self._hash(names[rank]) for rank in usable], np.uint64)
        order = np.argsort(keys)
        self.keys, self.pieces = keys[order], np.array(usable)[order]
        self.present = np.zeros(1 << 20, bool)  # by a key's leading bits: whether any piece has them
        self.present[keys >> PRESENT_SHIFT] = True
        joined = [(ranks[p[:i]] * (size + 1) + ranks[p[i:]], rank) for p, rank in ranks.items() for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks]
        self.pairs, self.unions = np.array(sorted(joined)).T.copy()

    def _hash(self, piece: str) -> int:
        total = 0
        for c in piece:
            total = (total * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return total

    def adjacent(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each ``first`` and ``second`` side by side as they are.

        The merges that built both pieces are undone, latest first.  At every step the two parts
        that touch must not have a union that would have merged before the step undone.
        """
        good = np.ones(len(first), bool)
        at = np.arange(len(first))
        until = np.full(len(first), self.none)
        while len(at):
            key = first * (self.none + 1) + second
            place = np.searchsorted(self.pairs, key)
            place[place == len(self.pairs)] = 0
            crossed = (self.pairs[place] == key) & (self.unions[place] < until)
            good[at[crossed]] = False
            later = self.born[first] > self.born[second]
            # Of equal merges the left one comes first, so one across the border precedes one to its right.
            until = np.where(later, self.born[first], self.born[second] + 1)
            going = ~crossed & (until > 0)
            first, second = np.where(later, self.right[first], first), np.where(later, second, self.left[second])
            at, first, second, until = at[going], first[going], second[going], until[going]
        return good


class WordEncoder(dict):
    """Token ids by word, as the bytes of an int32 array."""

    def __init__(self, tables: PieceTables):
        super().__init__()
        self.tables = tables
        self.slots = np.full(PAIR_SLOTS, -1, np.int64)  # pairs judged before: twice the pair's key, plus the verdict

    def learn(self, words: set[str]) -> None:
        """Encode new words, those of equal length together."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        by_length = defaultdict(list)
        for word in words:
            if word not in self:
                by_length[len(word)].append(word)
        for length, group in by_length.items():
            step = max(1, GROUP_CHARS // length)
            for i in range(0, len(group), step):
                self._search(group[i : i + step], length)

    def _adjacent(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key = first * (self.tables.none + 1) + second
        slot = (key * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1)
        found = self.slots[slot]
        new = found >> 1 != key
        if new.any():
            pairs, back = np.unique(key[new], return_inverse=True)
            verdict = self.tables.adjacent(*np.divmod(pairs, self.tables.none + 1))[back]
            found[new] = key[new] * 2 + verdict
            self.slots[slot[new]] = found[new]
        return (found & 1).astype(bool)

    def _search(self, words: list[str], length: int) -> None:
        """Viterbi over end positions.

        The pieces that end at a position are found by hash.  A step from one piece to the next
        scores its length if merging leaves the two side by side, else it is forbidden; one
        step is open at most, and its start is the back-pointer.  A character without a piece is
        a step of its own.
        """
        t = self.tables
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.uint64) + np.uint64(1)
        sums = np.zeros((len(words), length + 1), np.uint64)
        for i in range(length):
            sums[:, i + 1] = sums[:, i] * BASE + chars[:, i]
        last = np.full((length + 1, len(words)), t.none)  # the piece that ends at each position
        step = np.zeros((length + 1, len(words)), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, t.longest) + 1)
            keys = sums[:, end, None] - sums[:, end - sizes] * t.powers[sizes]
            row, column = np.nonzero(t.present[keys >> PRESENT_SHIFT])
            wanted = keys[row, column]
            place = np.searchsorted(t.keys, wanted)
            place[place == len(t.keys)] = 0
            known = t.keys[place] == wanted
            row, column, piece = row[known], column[known], t.pieces[place[known]]
            start = end - sizes[column]
            allowed = start == 0
            inner = np.flatnonzero(~allowed)
            allowed[inner] = self._adjacent(last[start[inner], row[inner]], piece[inner])
            score = np.zeros(keys.shape, np.int64)
            score[row[allowed], column[allowed]] = sizes[column[allowed]]
            ended = np.full(keys.shape, t.none)
            ended[row, column] = piece
            best = score.argmax(1)
            every = np.arange(len(words))
            known = score[every, best] > 0
            step[end] = np.where(known, sizes[best], 1)
            last[end] = np.where(known, ended[every, best], t.none)
        self._trace(words, length, last, step)

    def _trace(self, words: list[str], length: int, last: np.ndarray, step: np.ndarray) -> None:
        """Follow the back-pointers of all words at once and store their ids."""
        t = self.tables
        every = np.arange(len(words))
        at = np.full(len(words), length)
        ids = np.full((len(words), length), -2, np.int32)  # -2: inside a piece
        while len(every):
            size = step[at, every]
            ids[every, at - size] = t.ids[last[at, every]]
            at = at - size
            every, at = every[at > 0], at[at > 0]
        spelt = (ids == -1).any(1)
        for i in np.flatnonzero(spelt):
            parts = [t.byte_ids[list(c.encode())] if token == -1 else [token] for c, token in zip(words[i], ids[i]) if token != -2]
            self[words[i]] = np.concatenate(parts).astype(np.int32).tobytes()
        plain = ids[~spelt]
        packed = plain[plain != -2].tobytes()
        ends = (4 * np.cumsum((plain != -2).sum(1))).tolist()
        for word, start, end in zip([words[i] for i in np.flatnonzero(~spelt)], [0, *ends], ends):
            self[word] = packed[start:end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; the new words of all texts are learnt together."""
        split = [words_of(text) for text in texts]
        self.learn(set().union(*split))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32) for words in split]


def decode_ids(ids: np.ndarray, surface: list[bytes]) -> str:
    """The text of token ids, without the space that encoding puts before it."""
    return b"".join(map(surface.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct of ``token_ids``, as the model's own library gives them, and ``restored``.

    ``restored`` tells whether decoding gives the text back.  Null and empty texts have no tokens.
    """
    tables = PieceTables(vocabulary)
    surface = vocabulary.surface

    @F.pandas_udf("token_ids array<int>, restored boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tables)
        for texts in batches:
            for group in chunks(texts):
                ids = encoder.encode(group)
                yield pd.DataFrame({"token_ids": ids, "restored": [decode_ids(i, surface) == text.replace(SPACE, " ") for i, text in zip(ids, group)]})

    return encoded(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of token ids; null for null.

    An encoded text comes back unchanged, save that the space mark of the pieces, U+2581, reads
    as a space.  Bytes that are not UTF-8 become U+FFFD.
    """
    surface = vocabulary.surface

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield lists.map(lambda x: None if x is None else decode_ids(x, surface))

    return decoded(ids)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored``: whether decoding gives the
    text back (null and empty texts have no tokens and count as restored), a row per input row.
    """
    encoded = documents.select("doc_id", encode(F.col("text"), vocabulary).alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.token_ids").alias("n_tokens"), "encoded.token_ids", "encoded.restored")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, ready to be packed into training sequences."""
    return encode_documents(read_table(spark, tables_dir, "documents"), load_vocabulary())
