"""The trie of conversation prefixes: what conversations share, and what sharing saves below each node."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.ordered import lay_out, totals_before
from tessera.session import read_table

#: A block of this many conversations follows one of them in its first turns, at most MOST_SHARED of them.
BLOCK = 20
MOST_SHARED = 3
#: Arcs that one task ranks at the end, when the list has been shortened to so many.
SHORT_LIST = 20_000
#: Consecutive ids (as a power of two) that are written as one text before the texts are hashed.
IDS_PER_TEXT = 12


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns as two hashes of role and text, and the words of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit("a"), role, text).alias("a"),
        F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )


def rebuilt_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation with its first turns taken from the first conversation of its block.

    Conversation c gets the first h turns of conversation c - c % BLOCK, where h is CRC-32 of c
    modulo MOST_SHARED + 1, and goes on with its own turns after its first h.  Returns for each
    turn, and for the empty start (depth 0) of each conversation, ``conv_id``, ``depth``,
    ``words``, and hashes of the turns up to it (``a``, ``b``) and up to the one before
    (``parent_a``, ``parent_b``).
    """
    turns = _turns(conversations)
    block = F.col("conv_id") - F.col("conv_id") % BLOCK
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)
    # Only rows that can be among the first few leave a task, however long a conversation is.
    first = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b", "words")
    heads = turns.where(f"conv_id % {BLOCK} = 0").withColumn("nth", F.row_number().over(first)).where(f"nth <= {MOST_SHARED}")
    starts = turns.select("conv_id").distinct().withColumns({"block": block, "shared": shared})
    borrowed = starts.join(heads.withColumnRenamed("conv_id", "block"), "block").where("nth <= shared")
    none = F.lit(0).cast("long")
    rows = (
        starts.select("conv_id", F.lit(0).alias("kind"), none.alias("turn"), none.alias("a"), none.alias("b"), none.alias("words"))
        .union(borrowed.select("conv_id", F.lit(1), F.col("nth").cast("long"), "a", "b", "words"))
        .union(turns.select("conv_id", F.lit(2), F.col("turn").cast("long"), "a", "b", "words"))
    )
    order = ["kind", "turn", "a", "b", "words"]
    laid = lay_out(rows, "conv_id", *order)
    counted = totals_before(laid, "conv_id", order, {"taken": ("sum", (F.col("kind") == 1).cast("long")), "own": ("sum", (F.col("kind") == 2).cast("long"))})
    kept = counted.where((F.col("kind") < 2) | (F.col("own") >= shared)).withColumn(
        "depth", F.when(F.col("kind") == 0, 0).otherwise(F.col("taken") + 1 + F.when(F.col("kind") == 2, F.col("own") - shared).otherwise(0))
    )

    def step(name: str) -> Column:
        return F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64(F.lit(name), "depth", "a", "b"))

    hashed = totals_before(kept, "conv_id", order, {"parent_a": ("xor", step("a")), "parent_b": ("xor", step("b"))})
    return hashed.select(
        "conv_id", "depth", "words", F.col("parent_a").bitwiseXOR(step("a")).alias("a"), F.col("parent_b").bitwiseXOR(step("b")).alias("b"), "parent_a", "parent_b"
    )


def tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Euler tour of a tree as a linked list of arcs, and the place of each node in its family.

    A node v is entered by arc 2v and left by arc 2v + 1.  Entering leads to the first child, or
    out again; leaving leads to the next sibling, or out of the parent.  Every family (a node and
    its children) is laid out in order, so each row finds its neighbours without a join.

    Returns the arcs (``arc``, ``next``, and the sums from it up to the next: ``steps``, ``leaves``,
    ``saved``), and for each node ``node``, ``parent_conv_id`` and ``n_children``.
    """
    key = F.struct("a", "b")
    member = F.struct("conv_id", "node")
    own = nodes.select(key.alias("family"), F.lit(0).alias("child"), "node", "conv_id", "gain", "depth")
    below = nodes.where("depth > 0").select(F.struct(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")), F.lit(1), "node", "conv_id", "gain", "depth")
    laid = lay_out(own.union(below), "family", "child", "node")
    order = ["child", "node"]
    after = totals_before(laid, "family", order, {"following": ("min", F.col("node")), "n_children": ("sum", F.lit(1).cast("long"))}, backwards=True)
    placed = totals_before(after, "family", order, {"parent": ("min", F.when(F.col("child") == 0, member))}).checkpoint()
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    none = F.lit(0).cast("long")
    parents, children = placed.where("child = 0"), placed.where("child = 1")
    arcs = (
        parents.select(enter.alias("arc"), F.coalesce(F.col("following") * 2, leave).alias("next"), F.lit(1).cast("long").alias("steps"), (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("gain").alias("saved"))
        .union(children.select(leave, F.coalesce(F.col("following") * 2, F.col("parent.node") * 2 + 1), F.lit(1).cast("long"), none, none))
        .union(parents.where("depth = 0").select(leave, F.lit(None).cast("long"), F.lit(1).cast("long"), none, none))
    )
    family = parents.select("node", "n_children", F.lit(None).cast("long").alias("parent_conv_id")).union(children.select("node", none, F.col("parent.conv_id")))
    return arcs, family.groupBy("node").agg(F.sum("n_children").alias("n_children"), F.max("parent_conv_id").alias("parent_conv_id"))


SUMS = ["steps", "leaves", "saved"]


def _follow(arcs: pd.DataFrame) -> pd.DataFrame:
    """The sums before each arc of a short list, by walking along it."""
    held = {arc: (after, sums) for arc, after, *sums in arcs[["arc", "next", *SUMS]].astype(object).itertuples(index=False)}
    at = (set(held) - {after for after, _ in held.values()}).pop()
    before, rows = [0] * len(SUMS), []
    while at in held:
        after, sums = held[at]
        rows.append((at, *before))
        before = [b + s for b, s in zip(before, sums)]
        at = after
    return pd.DataFrame(rows, columns=["arc", *SUMS])


def rank(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Rank a linked list of arcs: the sums of ``steps``, ``leaves`` and ``saved`` over all arcs before each one.

    Each round tosses a coin for every arc, and an arc with heads takes over the next one if that
    has tails.  A quarter of the list goes each time, until a ``short`` list is left that one
    task follows.  Then the rounds are undone: an arc taken over comes after the one that took
    it.  All rounds together handle a few times the rows of the list.
    """
    arcs = arcs.checkpoint()
    rounds = []
    while arcs.count() > short:
        heads = F.xxhash64(F.lit(len(rounds)), "arc") % 2 == 0
        takes = heads & F.coalesce(F.xxhash64(F.lit(len(rounds)), "next") % 2 != 0, F.lit(False))
        takers = arcs.where(takes & F.col("next").isNotNull()).select(F.col("arc").alias("taker"), F.col("next").alias("arc"), *[F.col(c).alias(f"{c}_before") for c in SUMS])
        met = arcs.where(~takes | F.col("next").isNull()).join(takers, "arc", "left").checkpoint()
        rounds.append(met.where("taker is not null").select("arc", "taker", *[f"{c}_before" for c in SUMS]))
        arcs = met.select(F.coalesce("taker", "arc").alias("arc"), "next", *[(F.col(c) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in SUMS])
    ranked = arcs.groupBy().applyInPandas(_follow, "arc long, steps long, leaves long, saved long").checkpoint()
    for taken in reversed(rounds):
        met = taken.join(ranked.withColumnRenamed("arc", "taker"), "taker")
        ranked = ranked.union(met.select("arc", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in SUMS])).checkpoint()
    return ranked


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the texts of each node, which follow each other in order; only the current hash is held."""
    at, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == at:
                state.update(b",")
            else:
                if state:
                    done.append((*at, state.hexdigest()))
                at, state = (a, b), sha256()
            state.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if state:
        yield pd.DataFrame([(*at, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def ends(turns: DataFrame) -> DataFrame:
    """For each node at which conversations end, SHA-256 of their ids in order, joined by commas.

    Ids near each other are first written as one text, so that the task which must hash the ids
    of a node one after the other reads few rows, even where a third of all conversations end.
    """
    last = turns.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("last"))
    texts = last.groupBy("last.a", "last.b", F.shiftright("conv_id", IDS_PER_TEXT).alias("nth")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "nth").mapInPandas(_digests, "a long, b long, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all rebuilt conversations (see ``rebuilt_turns``), a row per distinct sequence of first turns.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (words of turns
    that further conversations need not process again), ``ends_sha256`` of the conversations that
    end here, and the places ``enters`` and ``leaves`` in the Euler tour, between which all places
    of the subtree lie.

    Null roles and texts count as empty, a null turn comes first, and turns with equal numbers
    are ordered by their content, repeated ones included.  Rows without ``conv_id`` belong to no
    conversation.  An empty table has no nodes, not even a root.
    """
    turns = rebuilt_turns(conversations).checkpoint()
    nodes = turns.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")]
    )
    nodes = nodes.withColumns({"node": F.monotonically_increasing_id(), "gain": (F.col("n_convs") - 1) * F.col("words")}).checkpoint()
    arcs, family = tour(nodes)
    leaving = F.col("arc") % 2 == 1
    within = rank(arcs).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.min("steps").alias("enters"),
        F.max("steps").alias("leaves"),
        F.sum(F.when(leaving, F.col("leaves")).otherwise(-F.col("leaves"))).alias("n_leaves"),
        F.sum(F.when(leaving, F.col("saved")).otherwise(-F.col("saved"))).alias("saved_tokens"),
    )
    return nodes.join(family, "node").join(within, "node").join(ends(turns), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "enters", "leaves",
    )


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, to see how much work shared prompts save."""
    return conversation_trie(read_table(spark, tables_dir, "conversations"))
