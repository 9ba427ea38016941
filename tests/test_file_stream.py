"""Files streamed into a growing table: options, new columns, restarts; all texts are made up."""

from __future__ import annotations

import pytest

from tessera.streaming.files import reader_options, stream_files, streamed_columns, streamed_rows


def _write(folder, name: str, text: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8", newline="")


def _rows(spark, table: str) -> list[tuple]:
    df = streamed_rows(spark, table)
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_the_callers_options_win():
    assert reader_options("csv")["quote"] == '"' and reader_options("csv")["escape"] == '"'
    ours = reader_options("csv", {"QUOTE": "'", "sep": ";"})
    assert (ours["QUOTE"], ours["escape"], ours["sep"], ours["header"]) == ("'", "'", ";", "true") and "quote" not in ours
    assert reader_options("json")["multiLine"] == "false" and reader_options("json", {"multiline": "true"})["multiline"] == "true"
    with pytest.raises(ValueError):
        reader_options("xml")


def test_csv_files_bind_by_name_and_add_columns(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "table")
    options = {"sep": ";", "quote": "'"}
    _write(folder, "1.csv", "b;a\n'two\nlines'; x \n'it''s';\n'';\"q\"\n")
    stream_files(spark, str(folder), "csv", table, f"{table}/checkpoint", options)
    first = [(" x ", "two\nlines"), ('"q"', ""), (None, "it's")]
    assert _rows(spark, table) == sorted(first, key=repr)
    stream_files(spark, str(folder), "csv", table, f"{table}/checkpoint", options)
    assert _rows(spark, table) == sorted(first, key=repr)
    _write(folder, "2.csv", "c;b\n3;é\n")
    _write(folder, "3.csv", "a;b\n1;2\n")
    stream_files(spark, str(folder), "csv", table, f"{table}/checkpoint", options, files_per_batch=1)
    expected = [(a, b, None) for a, b in first] + [(None, "é", "3"), ("1", "2", None)]
    assert _rows(spark, table) == sorted(expected, key=repr)
    assert streamed_columns(spark, table)[1].names == ["b", "a", "c"]


def test_json_and_parquet_files(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "table")
    _write(folder, "1.json", '{"a": 1.50, "b": null}\n{"a": "x"}\n')
    _write(folder, "2.json", '{"c": true}\n')
    stream_files(spark, str(folder), "json", table, f"{table}/checkpoint", name="json", files_per_batch=1)
    assert sorted(map(str, streamed_rows(spark, table).select("a", "c").collect())) == sorted(
        ["Row(a='1.50', c=None)", "Row(a='x', c=None)", "Row(a=None, c='true')"])
    spark.range(3).selectExpr("cast(id as string) d").write.parquet(str(tmp_path / "more"))
    stream_files(spark, str(tmp_path / "more"), "parquet", table, f"{table}/checkpoint2", name="parquet")
    assert streamed_rows(spark, table).where("d is not null").count() == 3
    assert streamed_rows(spark, table).count() == 6


def test_a_stream_needs_a_checkpoint(spark, tmp_path):
    for checkpoint in ("", "  ", None):
        with pytest.raises(ValueError, match="checkpoint"):
            stream_files(spark, str(tmp_path), "csv", str(tmp_path / "table"), checkpoint)
    assert _rows(spark, str(tmp_path / "table")) == []
