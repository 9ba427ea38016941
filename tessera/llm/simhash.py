"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import row_key
from tessera.operators.components import connected_components
from tessera.session import checkpoint_root, read_table

BITS = 64
#: Words are runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Groups that the bits are dealt to for the search.
PARTS = 3
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints that may share the bits of a part before they are linked by way of shared neighbours.
CROWD = 256


def fingerprint_text(text: str, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it.  Repeated shingles count
    each time, and a text with fewer words than a shingle is one shingle.
    """
    words = WORD.findall(text.lower() if text.isascii() else text.translate(LOWER))
    if not words:
        return 0
    last = max(1, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, BLOCK):
        hashes = [xxh64_intdigest(" ".join(words[i : i + size]), HASH_SEED) for i in range(start, min(start + BLOCK, last))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, a signed 64-bit number; 0 for null and wordless texts."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_text(t, size) if t else 0 for t in texts], dtype="int64")

    return hashed(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                values = batch["fp"].to_numpy()[start : start + BLOCK]
                bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
                rows += len(values)
        if rows:
            yield pd.DataFrame({"pair": range(-1, BITS * BITS), "n": np.append(rows, total.ravel()).astype("int64")})

    sums = prints.select("fp").mapInPandas(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    found = dict(map(tuple, sums))
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def correlated_parts(rows: int, together: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Deal the bits to ``parts`` groups of near-equal size so that correlated bits lie together.

    Bits that vary together tell fingerprints apart no better than one of them, so gathering
    them in one group leaves the other groups selective.
    """
    share = together.diagonal() / max(rows, 1)
    covariance = together / max(rows, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    strength = np.abs(covariance / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [max(sorted(left), key=lambda b: strength[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: strength[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1: the part is not searched) that sum to ``total`` at the least summed cost.

    ``costs[i][t + 1]`` is the cost of threshold t in part i.  Dynamic programming over parts
    and the sum so far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, own in enumerate(part, -1):
                if so_far + t not in step or cost + own < step[so_far + t][0]:
                    step[so_far + t] = (cost + own, [*chosen, t])
        best = step
    return best[total][1]


def _mask(bits: Iterable[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits, none of them first."""
    return [_mask(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _search_plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The groups of bits and the threshold of each.

    Two fingerprints within ``distance`` differ by at most the threshold in some group whenever
    the thresholds sum to distance - groups + 1.  Their cost is the estimated number of
    candidates: the pairs equal in the group's bits, counted over all fingerprints, times what
    each allowed flip adds by the share of pairs that differ in that bit, plus the rows to probe.
    """
    rows, together = _bit_statistics(prints)
    groups = correlated_parts(rows, together)
    keys = [F.col("fp").bitwiseAND(F.lit(_mask(g))) for g in groups]
    buckets = prints.select(F.posexplode(F.array(*keys)).alias("part", "key")).groupBy("part", "key").count()
    equal = {r.part: r.pairs for r in buckets.groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs")).collect()}
    share = together.diagonal() / max(rows, 1)
    same = np.maximum(share**2 + (1 - share) ** 2, 1e-3)
    costs = []
    for part, bits in enumerate(groups):
        odds = (1 - same[bits]) / same[bits]
        cost, growth, probes = [0.0], 1.0, 1.0
        for t in range(distance + 1):
            cost.append(equal.get(part, 0.0) * growth + rows * probes)
            growth += odds.sum() ** (t + 1) / (t + 1)
            probes *= len(bits)
        costs.append(cost)
    return [(g, t) for g, t in zip(groups, allocate_thresholds(costs, distance - len(groups) + 1)) if t >= 0]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct fingerprints ``fp``.  Every fingerprint is filed under its bits in
    each group and looks up those bits, with flips up to the group's threshold; the whole
    distance of what it finds is then verified.  Where over CROWD fingerprints are filed under
    the same bits, comparing all of them would grow with the square of their number.  They are
    linked instead through the values that lie halfway between: two fingerprints are within the
    distance exactly if some value is within half of it of one and the other half of the other,
    and only so many fingerprints can surround a value.
    """
    plan = _search_plan(prints, distance)
    filed = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("key")) for i, (bits, _) in enumerate(plan)]
    looked = [
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(flip)).alias("key"))
        for i, (bits, most) in enumerate(plan)
        for flip in _flips(bits, most)
    ]
    index = prints.select(F.col("fp").alias("b"), F.inline(F.array(*filed)))
    probes = prints.select(F.col("fp").alias("a"), F.inline(F.array(*looked)))
    crowded = index.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key").checkpoint()
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    place = ["part", "key"]
    sparse = index.join(crowded, place, "left_anti").alias("i")
    found = probes.alias("p").join(sparse, (F.col("p.part") == F.col("i.part")) & (F.col("p.key") == F.col("i.key")) & (F.col("a") < F.col("b")) & near)
    members = probes.join(crowded, place, "left_semi").select("a").distinct()
    return found.select("a", "b").union(_shared_neighbours(members, distance))


def _shared_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Link each fingerprint to the least one that shares a value halfway with it.

    For an even distance, values within half of it; for an odd one, one side reaches a bit
    further and the link is made to the least fingerprint of the nearer side.
    """
    far = _flips(list(range(BITS)), (distance + 1) // 2)
    near = _flips(list(range(BITS)), distance // 2)
    value = lambda flips: F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("a").bitwiseXOR(flip))).alias("value")
    least = prints.select("a", value(near)).groupBy("value").agg(F.min("a").alias("b"))
    return prints.select("a", value(far)).join(least, "value").where("a != b").select("a", "b").distinct()


def _grouped(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """The ``doc_id``, ``row`` key, fingerprint ``fp``, ``component`` and ``component_id`` of every document."""
    checkpoint_root(documents.sparkSession)
    hashed = documents.select("doc_id", row_key(documents).alias("row"), fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    prints = hashed.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    reached = connected_components(fingerprint_links(prints.select("fp"), distance))
    groups = prints.join(reached, prints["fp"] == reached["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = groups.join(least, "component").select("fp", "component", "component_id").checkpoint()
    return hashed.join(labelled, "fp")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest
    ``doc_id`` of the group), a row per input row.  Null and wordless texts all have fingerprint
    zero and are linked like any other.  Documents of equal fingerprint are searched as one.
    """
    grouped = _grouped(documents, shingle_words, distance)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest ``doc_id``, with all its columns.

    Rows without a ``doc_id`` come last.  Rows that share one are told apart by their texts.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = _grouped(documents, shingle_words, distance).groupBy("component").agg(F.min(order).alias("least")).select(F.col("least.row").alias("kept_row"))
    return documents.join(kept, row_key(documents) == kept["kept_row"], "left_semi").dropDuplicates(["doc_id", "text"])


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
