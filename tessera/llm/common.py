"""What several text operators share: held-out folds, training samples, row keys, texts in bounded groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text that a task works on at a time, about; it bounds what its arrays take.
CHUNK_CHARS = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def row_key(rows: DataFrame) -> Column:
    """A key for each ``doc_id`` and text, never null: it tells rows apart whose id is missing or reused."""
    return F.struct(F.xxhash64(rows["doc_id"]).alias("id_hash"), F.xxhash64(rows["text"]).alias("text_hash"))


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about CHUNK_CHARS characters, each text whole; null becomes empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= CHUNK_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def sampled(doc_id: Column, share: float) -> Column:
    """Whether a document belongs to a sample of ``share`` of all, down to one in 10^12, by a hash of its id."""
    hashed, million = F.xxhash64(doc_id), F.lit(1_000_000)
    return F.pmod(hashed, million) * million + F.pmod(F.shiftright(hashed, 20), million) < int(share * 10**12)


def training_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows`` at most, chosen by a hash of ``doc_id``.

    The choice depends on the ids alone, so a repeated or retried job trains on the same rows.
    """
    return rows.where(sampled(F.col("doc_id"), min(1.0, max_rows / max(1, rows.count()))))
