"""CSV export reads back exactly, including awkward names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from hallmark.plans.exports import export_csv
from hallmark.session import work_dir
from hallmark.sources import csv
from hallmark.sources.csv import control_totals, load_tables


def test_awkward_rows_round_trip(spark):
    # Made-up item names for the test: inch marks, commas, quotes, line
    # breaks, non-Latin text, an empty string, a NULL and a long name.
    names = ['Bangle 10.5"', 'Chain, 22" "Rope"', "Ring\nwith break", "मंगलसूत्र", "", None, "x" * 5000,
             '"starts and ends with quotes"', "trailing space ", "tab\there"]
    rows = [(i, f"SKU-{i}", n, Decimal("1234.50") if i % 2 else None, 0.1 + i / 3.0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "store_id long, item_id string, item_name string, revenue decimal(28,2), "
                                     "cumulative_pct double")
    path = f"{work_dir(spark, 'csv-test')}/export"
    back = export_csv(spark, df, path)
    assert sorted(back.collect()) == sorted(df.collect())
    again = export_csv(spark, df.limit(3), path)
    assert again.count() == 3



def test_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Made-up rows: the second one has a word where a number belongs.
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("name", T.StringType())])
    (tmp_path / "csv" / "t").mkdir(parents=True)
    (tmp_path / "csv" / "t" / "a.csv").write_text('n,name\n1,"10.5"" \\ chain, गोल्ड\nsecond line"\nmany,x\n3,""\n4,\n', encoding="utf-8")
    load_tables(spark, str(tmp_path / "csv"), str(tmp_path / "out"), {"t": schema})
    found = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "t.parquet")).collect())
    assert found == [(1, '10.5" \\ chain, गोल्ड\nsecond line'), (3, ""), (4, None)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected" / "t")).collect()
    assert [r["_line"] for r in rejected] == ["many,x"] and rejected[0]["reason"]
    totals = {r.column_name: (r.row_count, r.null_count, int(r.control_total)) for r in control_totals(
        spark, str(tmp_path / "out"), {"t": schema}).collect()}
    assert totals == {"n": (3, 0, 8), "name": (3, 1, len(found[0][1]))}


def test_large_tables_are_written_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id", "concat('line\n', id) as name").coalesce(1)
    csv.write_csv(rows, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("*.csv"))) == 4
    assert sorted(csv.read_csv(spark, str(tmp_path / "t"), rows.schema).collect()) == sorted(rows.collect())
