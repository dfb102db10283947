import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.catalog import (ImportDiffersError, copy_table, differing_rows, find_new_partitions, import_tables,
                                       register_folder)

WHEN = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)


def rows(spark, *values):
    return spark.createDataFrame([(i, name, WHEN, month) for i, name, month in values],
                                 "id long, name string, at timestamp, month int")


def test_partitions_that_arrive_later_are_found_and_copied(spark, tmp_path):
    folder = str(tmp_path / "export")
    rows(spark, (1, " é ", 1), (1, " é ", 1), (2, None, 1)).write.partitionBy("month").parquet(folder)
    register_folder(spark, "taken_in.orders", folder)
    assert spark.table("taken_in.orders").count() == 3
    rows(spark, (3, "late", 2)).write.mode("append").partitionBy("month").parquet(folder)
    find_new_partitions(spark, "taken_in.orders")
    assert spark.table("taken_in.orders").filter("month = 2").count() == 1
    for _ in range(2):
        copy_table(spark, "taken_in.orders", "own.orders", str(tmp_path / "own"))
        copy = spark.table("own.orders")
        assert copy.schema == spark.table("taken_in.orders").schema and copy.count() == 4
        assert {r["at"] for r in copy.collect()} == {WHEN}
        assert all("/own/" in f for f in copy.inputFiles())


def test_rows_that_differ_are_counted_with_repeats(spark):
    left = rows(spark, (1, "a", 1), (1, "a", 1), (2, None, 1), (None, "b", None))
    assert differing_rows(left, left.repartition(3)) == 0
    assert differing_rows(left, rows(spark, (1, "a", 1), (2, None, 1), (None, "b", None))) == 1
    assert differing_rows(left, rows(spark, (1, "a", 1), (1, "a", 1), (2, "", 1), (None, "b", None))) == 2
    assert differing_rows(left, left.withColumn("id", F.col("id").cast("int"))) == 8
    assert differing_rows(left.limit(0), left.limit(0)) == 0


def test_every_table_that_differs_is_named(spark, tmp_path, monkeypatch):
    for name in ("a", "b", "c"):
        rows(spark, (1, name, 1)).write.parquet(str(tmp_path / name))
        register_folder(spark, f"taken_in.{name}", str(tmp_path / name))
    names = {("own", name): f"taken_in.{name}" for name in ("a", "b", "c")}
    report = import_tables(spark, names, str(tmp_path / "copies")).collect()
    assert [tuple(r) for r in report] == [("own", name, 1, 0) for name in ("a", "b", "c")]
    from cartwheel.sources import catalog
    monkeypatch.setattr(catalog, "differing_rows", lambda left, right: int(left.first().name != "b"))
    with pytest.raises(ImportDiffersError, match="own.a: 1 rows; own.c: 1 rows"):
        import_tables(spark, names, str(tmp_path / "copies"))
