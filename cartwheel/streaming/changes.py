"""Change tracking on the shopper table: type-2 history and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.keys import latest_per_key

TRACKED = ("segment", "account_status")
COMPARED = ("segment", "account_status", "avg_purchase_value", "email")


def segment_history(raw: DataFrame, cols=TRACKED) -> DataFrame:
    """Versions of (segment, status) per shopper with half-open validity intervals.

    A version starts at each revision whose tracked values differ (null-safe)
    from the previous revision; the window is partitioned by shopper, so each
    task orders one shopper's revisions only.
    """
    rows = raw.filter(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id", "updated_at"])
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("_first", F.lag("updated_at").over(w).isNull()).withColumn("_same", same)
    starts = starts.filter(F.col("_first") | ~F.col("_same"))
    out = starts.select("customer_id", *cols, F.col("updated_at").alias("valid_from"),
                        F.lead("updated_at").over(w).alias("valid_to"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def snapshot_changes(raw: DataFrame, cutoff, cols=COMPARED) -> DataFrame:
    """insert / update_postimage / delete rows between the snapshot before ``cutoff`` and the latest."""
    old = latest_per_key(raw.filter(F.col("updated_at") < F.lit(cutoff).cast("timestamp")), "customer_id",
                         "updated_at").select("customer_id", *cols)
    new = latest_per_key(raw, "customer_id", "updated_at").select("customer_id", *cols)
    o = old.select("customer_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select("customer_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = o.join(n, "customer_id", "full")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    kind = (F.when(F.col("_o").isNull(), "insert").when(F.col("_n").isNull(), "delete")
             .when(changed, "update_postimage"))
    j = j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
    return j.select("customer_id", "change_type",
                    *[F.when(F.col("change_type") == "delete", F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c)
                      for c in cols])
