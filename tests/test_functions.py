"""Value-level rules of cleaning, typing and quality flags, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import parse, text
from tessera.operators import cleanse, quality


def _one(spark, value, expr, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,name,first,last", [
    ("  nOra   vALE ", "Nora Vale", "nOra", "vALE"),
    ("N.o.ra 42 Vale7", "Nora Vale", "Nora", "Vale"),
    ("Nora Jean Vale", "Nora Jean", "Nora", "Jean"),
    ("Nora", "Nora", "Nora", ""),
    ("Zoë Núñez", "Zo Nez", "Zo", "Nez"),
    ("Nora D'Arcy", "Nora Darcy", "Nora", "DArcy"),
    ("nora\tvale\n", "Nora Vale", "nora", "vale"),
    (None, None, "", ""),
    ("", None, "", ""),
    ("   ", None, "", ""),
    ("?? 77", None, "", ""),
])
def test_clean_names(spark, raw, name, first, last):
    df = spark.createDataFrame([(raw,)], "customer_name string")
    row = cleanse.clean_names(df).first()
    assert (row["customer_name"], row["first_name"], row["last_name"]) == (name, first, last)


@pytest.mark.parametrize("raw,expected", [
    ("123456789", None),
    ("1234567890", "1234567890"),
    ("123456789012345", "123456789012345"),
    ("1234567890123456", None),
    ("001 (202) 555-0142", "0012025550142"),
    ("202-555-0142 x9", "20255501429"),
    (None, None), ("", None), ("none", None),
])
def test_phone_digits(spark, raw, expected):
    assert _one(spark, raw, text.phone_digits) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Desk\u00c2\u00a0Lamp", "DeskLamp"),
    ("\u00c2 Lamp", " Lamp"),
    ("Desk\u00a0 Lamp\u00c2", "Desk Lamp"),
    ('Lamp, 12" wide\n', 'Lamp, 12" wide\n'),
    (None, None),
])
def test_strip_encoding_debris(spark, raw, expected):
    assert _one(spark, raw, text.strip_encoding_debris) == expected


@pytest.mark.parametrize("raw,expected", [
    ("3/4/2023", dt.date(2023, 4, 3)),
    ("03/04/2023", dt.date(2023, 4, 3)),
    ("29/2/2024", dt.date(2024, 2, 29)),
    ("31/2/2024", None),
    ("2024-03-02", None),
    ("16/2/24", None),
    ("1/13/2024", None),
    ("n/a", None), ("", None), (None, None),
    (" 3/4/2023", None),
    ("3/4/2023\n", None),
])
def test_day_first_date(spark, raw, expected):
    assert _one(spark, raw, parse.day_first_date) == expected


def test_day_first_timestamp_is_utc_midnight_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("3/4/2023",)], "v string")
        row = df.select(
            F.unix_seconds(parse.day_first_timestamp("v")).alias("s"),
            F.date_format(parse.utc_day(parse.day_first_timestamp("v")), "yyyy-MM").alias("m"),
        ).first()
        assert row["s"] == int(dt.datetime(2023, 4, 3, tzinfo=dt.timezone.utc).timestamp())
        assert row["m"] == "2023-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("raw,expected", [
    ("12", 12), (" 11 ", 11), ("3.0", 3), ("3.7", 3), ("-3.7", -3), ("+5", 5), ("3.", 3),
    (".5", None), ("", None), (None, None), ("1e3", None), ("abc", None),
    ("2147483647", 2147483647), ("2147483648", None),
])
def test_integer_text(spark, raw, expected):
    assert _one(spark, raw, parse.integer_text) == expected


@pytest.mark.parametrize("raw,p,s,expected", [
    ("0.345", 5, 2, Decimal("0.35")),
    ("-7.50", 10, 2, Decimal("-7.50")),
    ("-0.005", 5, 2, Decimal("-0.01")),
    ("1.004", 5, 2, Decimal("1.00")),
    ("123456789", 10, 2, None),
    ("99999999.99", 10, 2, Decimal("99999999.99")),
    ("99999999.995", 10, 2, None),
    ("2,077.47", 10, 2, None),
    ("$656.82", 10, 2, None),
    ("(12.50)", 10, 2, None),
    ("1e5", 10, 2, None),
    ("N/A", 10, 2, None),
    ("", 10, 2, None),
    (" 12 ", 10, 2, Decimal("12.00")),
])
def test_decimal_text(spark, raw, p, s, expected):
    assert _one(spark, raw, lambda c: parse.decimal_text(c, p, s)) == expected


def _flag(spark, rows):
    schema = ("order_id string, product_id string, customer_id string, "
              "order_date string, ship_date string, discount string")
    df = spark.createDataFrame(rows, schema).select(
        "order_id", "product_id", "customer_id",
        parse.day_first_timestamp("order_date").alias("order_date"),
        parse.day_first_timestamp("ship_date").alias("ship_date"),
        parse.decimal_text("discount", 5, 2).alias("discount"),
    )
    return quality.quality_flags(df).collect()


def test_quality_flags(spark):
    rows = _flag(spark, [
        ("O1", "P1", "C1", "1/1/2025", "1/1/2025", "0"),      # clean
        ("O2", "P1", "C1", "1/1/2025", "2/1/2025", "1"),      # discount at the bound
        ("O3", "P1", "C1", "1/1/2025", "2/1/2025", "1.01"),   # warning only
        ("O4", "P1", "C1", "1/1/2025", "2/1/2025", "-0.10"),  # warning only
        ("O5", "P1", "C1", "1/1/2025", "2/1/2025", "1.004"),  # rounds to 1.00
        (None, "P1", "C1", "5/1/2025", "2/1/2025", "0"),      # two critical reasons
        ("", "P1", "C1", "1/1/2025", "2/1/2025", "0"),        # empty ID is present
        ("O8", "P1", "C1", "n/a", "2/1/2025", "0"),           # undecidable
        ("O9", None, None, "n/a", "2/1/2025", None),          # critical despite a NULL date
    ])
    got = [(r["is_critical"], r["is_warning"], r["quarantine_reason"]) for r in rows]
    assert got == [
        (False, False, ""),
        (False, False, ""),
        (False, True, ""),
        (False, True, ""),
        (False, False, ""),
        (True, False, "Missing Order ID, Invalid Dates"),
        (False, False, ""),
        (None, False, ""),
        (True, None, "Missing Product ID, Missing Customer ID"),
    ]


def test_quarantine_accounts_for_every_row(spark):
    rows = [
        ("O1", "P1", "C1", "1/1/2025", "1/1/2025", "0"),
        ("O2", "P1", "C1", "1/1/2025", "2/1/2025", "1.5"),
        (None, "P1", "C1", "5/1/2025", "2/1/2025", "0"),
        ("O8", "P1", "C1", "n/a", "2/1/2025", "0"),
    ]
    schema = ("order_id string, product_id string, customer_id string, "
              "order_date string, ship_date string, discount string")
    df = spark.createDataFrame(rows, schema).select(
        "order_id", "product_id", "customer_id",
        parse.day_first_timestamp("order_date").alias("order_date"),
        parse.day_first_timestamp("ship_date").alias("ship_date"),
        parse.decimal_text("discount", 5, 2).alias("discount"),
    )
    flagged = quality.quality_flags(df)
    q = {r["order_id"]: (r["severity_level"], r["quarantine_reason"])
         for r in quality.quarantine_rows(flagged).collect()}
    assert q == {"O2": ("WARNING", ""), None: ("CRITICAL", "Missing Order ID, Invalid Dates"),
                 "O8": ("CRITICAL", "Missing Dates")}
    valid = quality.valid_rows(flagged).count()
    critical = sum(1 for v in q.values() if v[0] == "CRITICAL")
    assert valid + critical == len(rows)


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.createDataFrame([("1", "2")], "`Row ID` string, `Sub-Category` string")
    assert cleanse.normalize_columns(df).columns == ["row_id", "sub_category"]
    clash = spark.createDataFrame([("1", "2")], "`Row ID` string, `row_id` string")
    with pytest.raises(ValueError):
        cleanse.normalize_columns(clash)
