import pytest
from pyspark.sql import functions as F

from cartwheel.plans import customers, pipeline
from cartwheel.session import layer_path
from cartwheel.sources.versions import PART, NoSuchTableError, publish, read_table, table_exists


def test_a_reader_keeps_its_version_through_reruns(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not table_exists(spark, path)
    with pytest.raises(NoSuchTableError):
        read_table(spark, path)
    publish(spark.range(5), path)
    before = read_table(spark, path)
    publish(spark.range(7), path)
    assert (before.count(), read_table(spark, path).count()) == (5, 7)


def test_a_run_without_commit_is_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    publish(spark.range(5), path)
    spark.range(9).write.parquet(f"{path}/version=0000000002-stopped")
    assert read_table(spark, path).count() == 5


def test_partial_versions_replace_only_their_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    days = lambda rows: spark.createDataFrame(rows, "day string, n int").withColumn("day", F.to_date("day"))
    publish(days([("2025-01-01", 1), ("2025-01-02", 2)]), path, ["day"], PART)
    publish(days([("2025-01-02", 20), ("2025-01-03", 30)]), path, ["day"], PART)
    assert sorted((str(r.day), r.n) for r in read_table(spark, path).collect()) == [
        ("2025-01-01", 1), ("2025-01-02", 20), ("2025-01-03", 30)]
    publish(days([("2025-02-01", 9)]), path, ["day"])
    assert read_table(spark, path).count() == 1
    publish(days([]), path, ["day"], PART)
    assert read_table(spark, path).count() == 1


def test_silver_refresh_runs_beside_other_cleaning_jobs(spark, sf001):
    events = customers.clean_events(spark, sf001)
    first = events.count()
    report = pipeline.silver_refresh_report(spark, sf001)
    assert events.count() == first
    stored = read_table(spark, layer_path(spark, "monitoring", "silver_retention"))
    assert stored.exceptAll(report).isEmpty() and report.count() == stored.count() == 7
