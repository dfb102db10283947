"""Take over exported tables: register their Parquet folders by name, copy them and prove that nothing was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import versions

#: Two copies of a table are compared in so many parts; only parts that differ are looked at row by row.
COMPARED_PARTS = 1024


class ImportDiffersError(ValueError):
    """Copies don't hold the same rows as the exports that they were made from."""


def register_folder(spark: SparkSession, name: str, folder: str) -> None:
    """Make a Parquet folder readable as table ``name`` (database.table) where it lies; its files are never changed.

    A table of that name is replaced.  ``key=value`` subfolders are its partitions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of tables with a path of their own stay
    spark.catalog.createTable(name, path=folder, source="parquet")
    find_new_partitions(spark, name)


def find_new_partitions(spark: SparkSession, name: str) -> None:
    """Bring a registered table up to date with its folder: partitions and files that arrived since."""
    if partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def copy_table(spark: SparkSession, source: str, target: str, path: str) -> None:
    """Copy a registered table with its partitions to a new version under ``path``, readable as ``target``.

    The copy doesn't need the source any more.  Another run makes a new version, and whoever reads the old one may finish.
    """
    find_new_partitions(spark, source)
    register_folder(spark, target, versions.publish(spark.table(source), path, partition_columns(spark, source)))


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows that two tables of the same columns don't share, repeated rows counted.

    Rows are dealt to parts by their hash.  A part with the same number of rows and the same sums of two hashes on both
    sides is equal; the rows of all other parts are compared themselves.  Different column names or types make all rows
    differ.
    """
    shape = lambda table: [(f.name, f.dataType) for f in table.schema.fields]
    if shape(left) != shape(right):
        return left.count() + right.count()
    cells = [F.col(f"`{c}`") for c in left.columns]
    # A null field doesn't change a hash, so which fields are null is hashed as well.
    fingerprint = F.xxhash64(*cells, *[c.isNull() for c in cells])
    hashed = lambda table, side: (table.select(F.struct(*cells).alias("row"), fingerprint.alias("hash"), F.lit(side).alias("side"))
                                  .withColumn("part", F.pmod("hash", F.lit(COMPARED_PARTS))))
    both = hashed(left, 1).unionAll(hashed(right, -1))

    def totals(seed: int) -> list:
        """Sums of both halves of a hash, which long integers hold exactly."""
        h = F.xxhash64("hash", F.lit(seed))
        return [F.sum(F.col("side") * half) for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    sums = F.array(F.sum("side"), *totals(1), *totals(2))
    unequal = [r.part for r in both.groupBy("part").agg(sums.alias("sums")).filter("exists(sums, s -> s <> 0)").collect()]
    if not unequal:
        return 0
    return (both.filter(F.col("part").isin(unequal)).groupBy("row").agg(F.abs(F.sum("side")).alias("n"))
            .agg(F.sum("n")).first()[0])


def import_tables(spark: SparkSession, names: dict[tuple[str, str], str], root: str) -> DataFrame:
    """Copy registered exports and compare each with its copy: layer, table_name, row_count, differing_rows.

    ``names`` maps (layer, table name) to the name that the export is registered by.  Copies lie under ``root`` and are
    read as layer.table_name.  Raises after the last table if any differ, naming them all.
    """
    rows = []
    for (layer, table), source in names.items():
        copy = f"{layer}.{table}"
        copy_table(spark, source, copy, f"{root}/{layer}/{table}")
        rows.append((layer, table, spark.table(copy).count(), differing_rows(spark.table(source), spark.table(copy))))
    lost = [f"{layer}.{table}: {different} rows" for layer, table, _, different in rows if different]
    if lost:
        raise ImportDiffersError("; ".join(lost))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long, differing_rows long")
