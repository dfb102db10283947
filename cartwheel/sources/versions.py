"""Tables in versions: a run adds a new folder and then commits it, so nobody's files change under them.

A table is a folder with one subfolder for each version.  An empty file in ``_commits``, written last, makes a version
count; what a failed run left behind has none and is never read.  A version replaces either the whole table or only the
partitions that it holds.  Readers settle on files when they open the table, and those stay: whoever owns the storage
decides when versions that no reader uses any more are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS, WHOLE, PART = "_commits", "whole", "part"


class NoSuchTableError(FileNotFoundError):
    """No version of the table has been committed."""


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: str = WHOLE) -> str:
    """Write ``df`` as the newest version of the table at ``path`` and return the version's own folder.

    With ``replace=PART`` only partitions of the first ``partition_by`` column that ``df`` has rows for are replaced.
    Writes are rebalanced on the partition columns: each value goes to few writers, and an oversized one to several.
    """
    spark = df.sparkSession
    number = max([int(v.split("-")[0]) for v, _ in _committed(spark, path)], default=0) + 1
    version = f"{number:010d}-{uuid.uuid4().hex}"
    folder = f"{path}/version={version}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
    else:
        df.write.parquet(folder)
    files, commit = _store(spark, f"{path}/{COMMITS}/{version}.{replace}")
    files.create(commit, False).close()
    return folder


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as it is now; later runs leave what this DataFrame reads alone."""
    versions = _committed(spark, path)
    if not versions:
        raise NoSuchTableError(path)
    whole = next((i for i, (_, kind) in enumerate(versions) if kind == WHOLE), len(versions) - 1)
    newest = versions[:whole + 1]
    if len(newest) == 1:
        return spark.read.parquet(f"{path}/version={newest[0][0]}")
    parts: dict[str, str] = {}
    for version, _ in newest:
        for part in _names(spark, f"{path}/version={version}"):
            if "=" in part:
                parts.setdefault(part, f"{path}/version={version}/{part}")
    return spark.read.option("basePath", path).parquet(*parts.values()).drop("version")


def merge(updates: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Insert or replace rows by ``keys`` in the table at ``path``, which is partitioned by ``part``.

    Only partitions that ``updates`` has rows for are read and written again; all others keep their files.  A row must
    stay in its partition.  Updates with the same key count once, and the first ones start the table.
    """
    updates = updates.dropDuplicates(keys)
    if table_exists(updates.sparkSession, path):
        touched = [r[0] for r in updates.select(part).distinct().collect()]
        held = read_table(updates.sparkSession, path).filter(F.col(part).isin(touched))
        updates = held.join(updates.select(*keys), keys, "left_anti").select(*updates.columns).unionByName(updates)
    publish(updates, path, [part], PART)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_committed(spark, path))


def _committed(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(version, what it replaces) of all committed versions, newest first."""
    return sorted((tuple(name.split(".")) for name in _names(spark, f"{path}/{COMMITS}") if not name.startswith(".")),
                  reverse=True)


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, where = _store(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


def _store(spark: SparkSession, path: str) -> tuple:
    """The store that holds a path, whichever it is, and the path in its terms."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where
