"""Key de-duplication.

Both helpers are aggregations, so Spark combines map-side before the shuffle:
a key repeated a million times (a shared store account, a hot product) costs
one partial row per map task, not a million rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per non-null key: the one with the greatest ``order_col``.

    Rows equal in key and ``order_col`` must be copies of each other (the tables
    promise this), so which of them is kept does not matter.  Each column is an
    aggregate of its own, so that columns nobody uses are pruned from the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in rest])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null key where repeats of a key are identical copies."""
    return df.filter(F.col(key).isNotNull()).dropDuplicates([key])
