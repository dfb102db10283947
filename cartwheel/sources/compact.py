"""Rewrite a table into fewer files clustered on a key (a Z-order stand-in).

Range-partitioning on the key gives every output file a contiguous,
non-overlapping key range, so Parquet min/max statistics let later scans that
filter on the key skip whole files.  Rows are unchanged, repeats and nulls kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def compact_clustered(df: DataFrame, path: str, cols: list[str], num_files: int) -> str:
    """Write ``df`` to a new ``path`` as ``num_files`` key-range clustered files.

    ``path`` must differ from the input's location: Parquet has no transaction
    log, so overwriting the input while reading it would lose data.
    """
    inputs = set(df.inputFiles())
    if any(f.startswith(path.rstrip("/") + "/") or f == path for f in inputs):
        raise ValueError("compact_clustered must write to a new path, not over its input")
    (df.repartitionByRange(num_files, *cols)
       .sortWithinPartitions(*cols)
       .write.mode("errorifexists").parquet(path))
    return path
