"""Allow and block rules over URLs by a sorted sweep along reversed host names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, read_table

#: Host, path and verdict of each rule.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: What happens to a URL that no rule fits.
OTHERWISE = "allow"
#: Sorts behind every key that starts with a host's key.
LAST = "\U0010ffff"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)\A.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot: ``a.b.net`` gives ``net.b.a.``

    A host and its subdomains have keys that start with the host's key.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Per host with rules: its key, and the stack of its own rules and those of the hosts around it."""
    entry = F.struct(
        F.length("host").alias("host_length"), F.length("path").alias("path_length"), "path", "verdict", F.concat("host", "path").alias("rule")
    )
    own = rules.select(host_key(F.col("host")).alias("key"), entry.alias("entry")).distinct().groupBy("key").agg(F.collect_list("entry").alias("own"))
    labels = F.split("key", r"\.")
    around = own.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("outer"))
    outer = own.select(F.col("key").alias("outer"), "own")
    return around.join(outer, "outer").groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))


def _sweep(hosts: DataFrame, stacks: DataFrame) -> DataFrame:
    """Give each host key the rules of all the intervals it lies in.

    A host with rules opens an interval of keys that start with its own and closes it behind the
    last of them.  In key order, the latest event before a host tells what is open: an opening
    has its own stack, a closing the stack of the next host around it.  The order is cut into
    ranges; each is swept apart, and then takes over what the ranges before it left open.
    """
    kind = stacks.schema["stack"].dataType
    none = F.array().cast(kind)
    outermost = F.array_min(F.transform("stack", lambda e: e["host_length"]))
    innermost = F.array_max(F.transform("stack", lambda e: e["host_length"]))
    closing = F.when(outermost < innermost, F.filter("stack", lambda e: e["host_length"] < innermost)).otherwise(none)
    events = (
        stacks.select("key", F.lit(0).alias("kind"), "stack")
        .union(stacks.select(F.concat("key", F.lit(LAST)), F.lit(2), closing))
        .union(hosts.select("key", F.lit(1), F.lit(None).cast(kind)))
    )
    # A host inside closes before the hosts around it, whose closing keys are shorter and sort behind.
    ordered = events.repartitionByRange("key", "kind").withColumn("range", F.spark_partition_id()).checkpoint()
    latest = F.last("stack", ignorenulls=True)
    within = Window.partitionBy("range").orderBy("key", "kind")
    swept = ordered.withColumn("open", latest.over(within)).where("kind = 1")
    ends = ordered.where("stack is not null").groupBy("range").agg(F.max_by("stack", F.struct("key", "kind")).alias("stack"))
    ranges = ordered.select("range").distinct().join(ends, "range", "left")
    before = ranges.select("range", latest.over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    return swept.join(before, "range").select("key", F.coalesce("open", "carried", none).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains if
    the path starts with the rule's; the longest host wins, then the longest path, then block
    before allow and the lesser text.  Each host is swept once, however many pages it has.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``otherwise`` where no rule
    fits), a row per input row.
    """
    checkpoint_root(pages.sparkSession)
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    stacks = _sweep(parts.select("key").distinct(), _stacks(rules)).where(F.size("stack") > 0)
    fitting = F.filter("stack", lambda e: F.startswith(F.col("path"), e["path"]))
    rank = lambda e: F.struct((-e["host_length"]).alias("host"), (-e["path_length"]).alias("path"), (e["verdict"] != "block").alias("allowed"), e["rule"].alias("rule"), e["verdict"].alias("verdict"))
    best = F.array_min(F.transform(fitting, rank))
    judged = parts.join(stacks, "key", "left").withColumn("best", best)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
