"""Properties checked on generated inputs: parsing against Python's decimal rules,
upserts against dictionary merges, and change feeds as exact round trips."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import parse
from tessera.operators import changes, upsert

SETTINGS = settings(max_examples=15, deadline=None)

decimal_texts = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{('.' + frac) if frac is not None else ''}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.text("0123456789", min_size=1, max_size=11),
    st.one_of(st.none(), st.text("0123456789", max_size=4)),
    st.sampled_from(["", " "]),
)


def _expected_decimal(text: str, precision: int, scale: int):
    try:
        value = Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


@SETTINGS
@given(st.lists(decimal_texts, min_size=1, max_size=40))
def test_decimal_text_rounds_half_up_and_rejects_overflow(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.decimal_text("t", 10, 2)).collect()]
    assert got == [_expected_decimal(t, 10, 2) for t in texts]


@SETTINGS
@given(st.lists(decimal_texts, min_size=1, max_size=40))
def test_integer_text_truncates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.integer_text("t")).collect()]

    def expected(t):
        whole = Decimal(t.strip().split(".")[0] or "0")
        return int(whole) if -2**31 <= whole < 2**31 else None

    assert got == [expected(t) for t in texts]


keyed_rows = st.dictionaries(st.sampled_from([f"K{i}" for i in range(12)]),
                             st.integers(0, 5), max_size=10)


@SETTINGS
@given(keyed_rows, keyed_rows)
def test_upsert_is_a_dictionary_merge_and_idempotent(spark, target, source):
    t = spark.createDataFrame(list(target.items()) or [("x", 0)], "k string, v int")
    if not target:
        t = t.limit(0)
    s = spark.createDataFrame(list(source.items()) or [("x", 0)], "k string, v int")
    if not source:
        s = s.limit(0)
    once = upsert.upsert(t, s, ["k"])
    twice = upsert.upsert(once, s, ["k"])
    merged = {**target, **source}
    assert dict(once.collect()) == merged
    assert sorted(twice.collect()) == sorted(once.collect())


@SETTINGS
@given(keyed_rows, keyed_rows)
def test_change_feed_round_trip(spark, old, new):
    def frame(d):
        df = spark.createDataFrame(list(d.items()) or [("x", 0)], "k string, v int")
        return df if d else df.limit(0)

    feed = changes.change_feed(frame(old), frame(new), "k", ["v"]).collect()
    rebuilt = dict(old)
    for row in feed:
        if row["_change_type"] == changes.DELETE:
            rebuilt.pop(row["k"])
        elif row["_change_type"] in changes.APPLY_TYPES:
            rebuilt[row["k"]] = row["v"]
    assert rebuilt == new
    kinds = [r["_change_type"] for r in feed]
    assert kinds.count(changes.UPDATE_PRE) == kinds.count(changes.UPDATE_POST)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\r\néx1')), min_size=1, max_size=8)


order_lines = st.lists(st.tuples(
    st.sampled_from(["O1", "O2", "", "O3 "]),          # order IDs, empty and padded ones included
    st.integers(0, 3),                                 # load batch
    st.one_of(st.none(), st.integers(1, 4)),           # row ID, sometimes missing
    st.integers(-5, 5),                                # profit
), min_size=1, max_size=12)


@SETTINGS
@given(order_lines)
def test_latest_order_line_matches_brute_force(spark, lines):
    from tessera.plans import sales

    rows = [(o, b, r, p, None, None, None, None) for o, b, r, p in lines]
    df = spark.createDataFrame(rows, "order_id string, batch_id bigint, row_id int, profit int, "
                                     "order_date timestamp, product_id string, customer_id string, "
                                     "file_path string")
    got = {r["order_id"]: (r["batch_id"], r["row_id"], r["profit"])
           for r in sales.latest_order_lines(df).collect()}

    def rank(line):
        _, b, r, p = line
        return (-b, r is None, r or 0, p)

    expected = {}
    for line in sorted(lines, key=rank):
        expected.setdefault(line[0], (line[1], line[2], line[3]))
    assert got == expected


versions = st.dictionaries(st.tuples(st.sampled_from(["K1", "K2"]), st.integers(0, 5)),
                           st.sampled_from(["a", "b", "c"]), max_size=6)
line_batches = st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3"]), st.integers(0, 5)),
                        min_size=1, max_size=8)


@SETTINGS
@given(versions, line_batches)
def test_as_of_join_matches_brute_force(spark, dims, lines):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.plans import sales

    dim_rows = [(k, b, v) for (k, b), v in dims.items()] or [("none", 0, "x")]
    d = spark.createDataFrame(dim_rows, "k string, valid_from bigint, v string")
    d = d.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("k").orderBy("valid_from")))
    if not dims:
        d = d.limit(0)
    ls = spark.createDataFrame([(i, k, b) for i, (k, b) in enumerate(lines)],
                               "i int, k string, batch_id bigint")
    got = {r["i"]: r["v"] for r in sales.join_as_of(ls, d, "k", ["v"]).collect()}

    def brute(k, b):
        seen = [(vb, v) for (vk, vb), v in dims.items() if vk == k and vb <= b]
        return max(seen)[1] if seen else None

    assert got == {i: brute(k, b) for i, (k, b) in enumerate(lines)}


keyed_months = st.dictionaries(st.sampled_from([f"O{i}" for i in range(8)]),
                               st.sampled_from(["2024-01", "2024-02", "2024-03"]), max_size=8)


@SETTINGS
@given(keyed_months, keyed_months)
def test_affected_partitions_match_brute_force(spark, target, source):
    def frame(d):
        df = spark.createDataFrame(list(d.items()) or [("x", "x")], "order_id string, year_month string")
        return df if d else df.limit(0)

    got = {r["year_month"]: (r["incoming"], r["leaving"])
           for r in upsert.affected_partitions(frame(target), frame(source), "order_id",
                                               "year_month").collect()}
    expected = {}
    for key, month in source.items():
        inc, leave = expected.get(month, (0, 0))
        expected[month] = (inc + 1, leave)
    for key, month in target.items():
        if key in source:
            inc, leave = expected.get(month, (0, 0))
            expected[month] = (inc, leave + (source[key] != month))
    assert got == expected
