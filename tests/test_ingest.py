"""Landing-file parsing and bronze loads, on small files made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from tessera.plans.warehouse import Warehouse

T0 = dt.datetime(2025, 1, 1, 6, 0)


def _listing(spark, files: list[tuple[str, bytes]], when=T0):
    rows = [(p, when, len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


# All order, product and customer values below are made up for the tests.
ARRAY_FILE = json.dumps([
    {"Row ID": "1", "Order ID": "SO-1", "Quantity": 3, "Discount": 0.2,
     "Price": {"amount": "2.50", "currency": "USD"}, "Gift Wrap": True},
    {"Order ID": None, "Row ID": "2", "Profit": "(12.50)"},
]).encode()
LINES_FILE = b'{"Row ID": "3", "Order ID": "SO-3"}\r\n{"Row ID": "4", "Order ID": "SO-4"}\n'
CUT_FILE = b'[{"Row ID": "5", "Order ID": "SO-5"}, {"Row ID": "6", "Ord'
EMPTY_ARRAY = b"[]\n"


def json_files_value(row, key):
    return row["fields"].get(key)


CSV_FILE = (
    b'Product ID,Category,Sub-Category,Product Name,State,Price per product\r\n'
    b'P-1,Home,Decor,"Lamp, 12"" wide",OR,10.00\r\n'
    b'P-2,,"",Desk\xc2\xa0Lamp,"CA",\r\n'
    b'P-3,Home,Decor,"Two\r\nlines",TX,1\r\n'
    b'"BAD-ROW, "unterminated,Home\r\n'
)
REORDERED = b'Price per product,Product ID,Supplier\nN/A,P-9,SUP-1\n'


def _workbook(sheets: dict[str, list[list]], shared: bool) -> bytes:
    """A minimal .xlsx with the given sheets; strings inline or in a shared table."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    strings: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_xml = []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            out = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, value in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if value is None:
                        continue
                    if isinstance(value, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{value}</v></c>')
                    elif shared:
                        strings.append(value)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                out.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<worksheet xmlns="{ns}"><sheetData>{"".join(out)}</sheetData></worksheet>')
            sheet_xml.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{ns}" xmlns:r="{rel_ns}"><sheets>{"".join(sheet_xml)}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="x" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{items}</sst>')
    return buf.getvalue()


def _bronze_seed(spark, root: str) -> str:
    """Bronze tables with one loaded order file, made up for the tests."""
    seed = os.path.join(root, "seed")
    lineage = "cast('2025-01-01 06:00:00' as timestamp)"
    spark.createDataFrame([("9", "SO-9")], "row_id string, order_id string").selectExpr(
        "row_id", "order_id", *[f"cast(null as string) as {c}" for c in (
            "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "quantity",
            "price", "discount", "profit", "sales_channel")],
        "'/l/orders/old.json' as file_path", f"{lineage} as file_modification_time",
        f"{lineage} as ingestion_timestamp", "cast(null as string) as rescued_data",
        "cast(3 as bigint) as batch_id",
    ).write.parquet(os.path.join(seed, "raw_orders.parquet"))
    return seed


def test_landing_stream_loads_each_file_once(spark):
    from tessera.streaming.landing import stream_landing_to_bronze

    root = tempfile.mkdtemp(prefix="landing-")
    seed = _bronze_seed(spark, root)
    folder = os.path.join(root, "landing", "orders")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "wb") as f:
        f.write(ARRAY_FILE)
    wh = Warehouse(spark, os.path.join(root, "wh"), seed_dir=seed)
    checkpoint = os.path.join(root, "checkpoint")
    stream_landing_to_bronze(spark, wh, "raw_orders", folder, checkpoint)
    assert wh.bronze("raw_orders").count() == 3
    # A restart with no new files appends nothing; a new file is loaded once.
    stream_landing_to_bronze(spark, wh, "raw_orders", folder, checkpoint)
    assert wh.bronze("raw_orders").count() == 3
    with open(os.path.join(folder, "b.json"), "wb") as f:
        f.write(LINES_FILE)
    stream_landing_to_bronze(spark, wh, "raw_orders", folder, checkpoint)
    ids = sorted(r["row_id"] for r in wh.bronze("raw_orders").collect())
    assert ids == ["1", "2", "3", "4", "9"]
