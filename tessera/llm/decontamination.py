"""Benchmark passages inside documents, found by SimHash over item-sized windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import row_key
from tessera.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Windows at the least similarity differ from their item in about 10 bits; one in some thousands in more than 20.
RADIUS = 20
#: Benchmark shingles that are sent to all tasks at a time, about.
BROADCAST_SHINGLES = 200_000


def _shingles(text: Column) -> Column:
    """A hash for each run of five words (letters and digits, lower-cased), repeats included."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashed = lambda words: F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), lambda i: F.xxhash64(*(words[i + k] for k in range(SHINGLE_WORDS))))
    # The words are bound to a lambda's variable, so that they are split once and not for every shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, hashed(w)).otherwise(F.array().cast("array<bigint>"))))


def _simhash(shingles: Column) -> Column:
    """64 bits, each set if more than half of the shingles have it."""
    bit = lambda value, b: F.call_function("shiftright", value, b).bitwiseAND(F.lit(1))
    common = lambda b: F.size(F.filter(shingles, lambda s: bit(s, b) == 1)) * 2 > F.size(shingles)
    one = F.lit(1).cast("long")
    set_bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), one - 1, lambda bits, b: F.when(common(b), bits.bitwiseOR(F.call_function("shiftleft", one, b))).otherwise(bits))
    return F.coalesce(set_bits, one - 1)


def _blocks(simhash: str, radius: int) -> Column:
    """The fingerprint cut into radius + 1 blocks: any two within the radius agree in one of them."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.posexplode(F.array(*(F.col(simhash).bitwiseAND(F.lit(m)) for m in signed))).alias("block", "value")


def _similarity(left: str, right: str) -> Column:
    """Shingles in common over shingles in either, each weighted by how often it occurs."""
    times = lambda name, shingle: F.size(F.filter(name, lambda s: s == shingle))
    common = F.aggregate(F.array_distinct(left), F.lit(0), lambda n, s: n + F.least(times(left, s), times(right, s)))
    return common / (F.size(left) + F.size(right) - common)


def _candidate_starts(places: str, size: str, length: str, similarity: float) -> Column:
    """Starts of the windows that hold enough of the given places to be as similar as asked for.

    ``places`` are the sorted places of a document that hold a shingle of some item of ``size``
    shingles.  A window that starts at any other place is no more similar than the one that starts
    at the next of them, so only these starts count.  Windows that reach over the start of the
    document are cut there and end at one of the places, for the same reason.
    """
    # Common shingles over those in either reach the similarity only from this many common ones on.
    least = lambda held: F.ceil((held + F.col(size)) * (similarity / (1 + similarity)) - 1e-6).cast("int")
    held = lambda p: F.least(F.col(size), F.col(length) - p)
    inner = F.filter(places, lambda p, i: F.get(F.col(places), i + least(held(p)) - 1) < p + F.col(size))
    cut = F.filter(places, lambda p, i: (p + 1 < F.col(size)) & (i + 1 >= least(p + 1)))
    return F.concat(F.transform(cut, lambda p: p + 1 - F.col(size)), inner)


def _windows(documents: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Item-sized windows of documents that hold enough shingles of items, in whatever order.

    Windows that reach over an end of the document are cut there.  The shingles are first looked
    up alone, and only documents with such windows are then cut into them.
    """
    marks = items.select(F.explode("shingles").alias("shingle"), F.size("shingles").alias("size")).distinct()
    texts = documents.select("doc_id", "text", row_key(documents).alias("row"))
    shingles = _shingles(F.coalesce("text", F.lit(""))).alias("shingles")
    # The outer form keeps Spark from testing for empty texts first, which would hash every text twice.
    spread = texts.select("row", shingles).select("row", F.size("shingles").alias("length"), F.posexplode_outer("shingles").alias("place", "shingle"))
    marked = spread.join(F.broadcast(marks), "shingle").groupBy("row", "size", "length").agg(F.sort_array(F.collect_set("place")).alias("places"))
    starts = marked.select("row", "size", _candidate_starts("places", "size", "length", similarity).alias("starts")).where(F.size("starts") > 0)
    sized = starts.groupBy("row").agg(F.collect_list(F.struct("size", "starts")).alias("sized"))
    held = texts.join(sized, "row").select("row", "doc_id", "sized", shingles)
    each = held.select("row", "doc_id", "shingles", F.inline("sized")).select("row", "doc_id", "shingles", "size", F.explode("starts").alias("start"))
    first = F.greatest("start", F.lit(0))
    return each.select("row", "doc_id", "start", "size", F.slice("shingles", first + 1, F.col("size") + F.col("start") - first).alias("window"))


def _matches(documents: DataFrame, benchmark: DataFrame, similarity: float, radius: int) -> DataFrame:
    """Every window that repeats an item, with the ``row`` key of its document."""
    items = benchmark.select("item_id", _shingles(F.coalesce("text", F.lit(""))).alias("shingles")).where(F.size("shingles") > 0)
    items = items.withColumn("item_hash", F.xxhash64("item_id", "shingles"))
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    groups = 1 + total // BROADCAST_SHINGLES
    found = []
    for group in range(groups):
        part = items.where(F.pmod("item_hash", F.lit(groups)) == group)
        windows = _windows(documents, part, similarity).withColumn("window_bits", _simhash(F.col("window")))
        filed = part.withColumn("item_bits", _simhash(F.col("shingles"))).select("item_id", "item_hash", "shingles", "item_bits", F.size("shingles").alias("size"), _blocks("item_bits", radius))
        probes = windows.select("*", _blocks("window_bits", radius))
        bits = F.bit_count(F.col("window_bits").bitwiseXOR(F.col("item_bits")))
        near = probes.join(filed, ["size", "block", "value"]).where(bits <= radius)
        # Ids may be missing or reused, so texts are told apart by their hashes until they are compared.
        near = near.groupBy("row", "doc_id", "item_id", "item_hash", "start").agg(F.first("window").alias("window"), F.first("shingles").alias("shingles"), F.first(bits).alias("differing_bits"))
        found.append(near.withColumn("similarity", _similarity("window", "shingles")).where(F.col("similarity") >= similarity))
    return reduce(DataFrame.union, found)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Find the passages of documents that repeat a benchmark item, wholly or nearly.

    The benchmark is the stated query set.  It is searched in blocks of a bounded number of
    shingles, each against all documents.  Windows and items of one size are compared if their
    SimHashes agree in one of ``radius`` + 1 blocks and differ in ``radius`` bits at most; their
    exact similarity over five-word shingles then decides.

    Returns ``doc_id``, ``item_id``, ``first_word`` (place of the passage among the document's
    words), ``differing_bits`` and ``similarity``, one row for the best passage of each document
    and item.  Case and punctuation do not matter.  Null texts and those of fewer than five words
    hold nothing and match nothing; rows that repeat a document or item give one row.
    """
    best = F.max_by(F.struct("start", "differing_bits"), F.struct("similarity", -F.col("start"))).alias("best")
    passages = _matches(documents, benchmark, similarity, radius).groupBy("doc_id", "item_id").agg(best, F.max("similarity").alias("similarity"))
    return passages.select("doc_id", "item_id", F.greatest("best.start", F.lit(0)).alias("first_word"), "best.differing_bits", "similarity")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns; each row is judged by its own text."""
    held = _matches(documents, benchmark, SIMILARITY, RADIUS).select(F.col("row").alias("held_row")).distinct()
    return documents.join(held, row_key(documents) == held["held_row"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
