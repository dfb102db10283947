"""Data-quality checks, expectations and quarantine.

Checks produce small report DataFrames (one row per table, column or rule)
computed in a single aggregate pass each; only those report rows reach the
driver, and ``quality_gate`` raises once listing every failed check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityGateError(RuntimeError):
    """One or more quality checks failed; the message lists all of them."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str  # 'warn' keeps rows, 'drop' removes them, 'fail' stops the job
    reason: str | None = None  # quarantine reason of rows violating a drop rule


# Expectations on raw purchase rows, in evaluation order.
PURCHASE_RULES = (
    Rule("valid_customer", "customer_id IS NOT NULL AND trim(customer_id) <> ''", "drop", "missing_customer_id"),
    Rule("valid_amount", "total_amount > 0 AND total_amount < 100000", "drop", None),
    Rule("valid_product", "product_id IS NOT NULL", "drop", "missing_product_id"),
    Rule("amount_range", "total_amount >= 1 AND total_amount <= 10000", "warn"),
    Rule("quantity_positive", "quantity >= 1", "warn"),
    Rule("key_present", "transaction_id IS NOT NULL", "fail"),
)

# Quarantine reasons in order, first match wins; together they cover exactly the
# rows that the drop rules above remove.
QUARANTINE_REASONS = (
    ("missing_customer_id", "customer_id IS NULL OR trim(customer_id) = ''"),
    ("invalid_amount_zero_negative", "total_amount <= 0"),
    ("invalid_amount_too_high", "total_amount >= 100000"),
    ("missing_product_id", "product_id IS NULL"),
)


def holds(predicate: str) -> F.Column:
    """A predicate counted as satisfied only when true (null is a violation)."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def expectation_metrics(df: DataFrame, rules=PURCHASE_RULES) -> DataFrame:
    """Rows passing, violating and dropped per rule, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(holds(r.predicate)).alias(f"_p{i}")
                                               for i, r in enumerate(rules)]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                              F.col(f"_p{i}").alias("passed"), (F.col("_n") - F.col(f"_p{i}")).alias("violated"),
                              (F.col("_n") - F.col(f"_p{i}") if r.action == "drop" else F.lit(0).cast("long"))
                              .alias("dropped"))
                     for i, r in enumerate(rules)])
    return one.select(F.inline(rows))


def apply_expectations(df: DataFrame, rules=PURCHASE_RULES, metrics: DataFrame | None = None) -> DataFrame:
    """Rows satisfying every drop rule.  Raises first if a fail rule is violated."""
    fails = [r for r in rules if r.action == "fail"]
    if fails:
        m = metrics if metrics is not None else expectation_metrics(df, fails)
        bad = m.filter((F.col("action") == "fail") & (F.col("violated") > 0)).collect()
        if bad:
            raise QualityGateError("; ".join(f"{r.rule}: {r.violated} rows violate" for r in bad))
    cond = F.lit(True)
    for r in rules:
        if r.action == "drop":
            cond = cond & holds(r.predicate)
    return df.filter(cond)


def quarantine(df: DataFrame, reasons=QUARANTINE_REASONS) -> DataFrame:
    """Invalid rows with the first reason they fail; valid rows are not returned."""
    reason = F.lit(None).cast("string")
    for name, pred in reversed(reasons):
        reason = F.when(holds(pred), F.lit(name)).otherwise(reason)
    return df.withColumn("quarantine_reason", reason).filter(F.col("quarantine_reason").isNotNull())


def row_quality_score(df: DataFrame) -> DataFrame:
    """100 when both keys are present and 0 < amount < 10000, else 0."""
    good = (F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
            & (F.col("total_amount") > 0) & (F.col("total_amount") < 10000))
    return df.withColumn("quality_score", F.when(F.coalesce(good, F.lit(False)), 100).otherwise(0))


def retention_report(spark: SparkSession, counts: list[tuple[str, int, int]],
                     bands: dict[str, tuple[float, float]], default_band=(0.99, 1.0)) -> DataFrame:
    """One row per table: rows in, rows out, retention and whether it lies in its band."""
    rows = []
    for name, rin, rout in counts:
        lo, hi = bands.get(name, default_band)
        ret = rout / rin if rin else 0.0
        rows.append((name, int(rin), int(rout), float(ret), bool(lo <= ret <= hi)))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
                           T.StructField("rows_out", T.LongType()), T.StructField("retention", T.DoubleType()),
                           T.StructField("passed", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def null_check(df: DataFrame, cols: list[str], table: str = "") -> DataFrame:
    """Null count per critical column (one scan); ``passed`` when it is 0."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(c).alias("nulls")) for c in cols])
    return one.select(F.inline(rows)).withColumn("passed", F.col("nulls") == 0)


def cardinality_check(base_rows: int, derived: dict[str, int]) -> list[str]:
    """Failures where a derived table's row count differs from the base's."""
    return [f"{name}: {n} rows, expected {base_rows}" for name, n in derived.items() if n != base_rows]


def quality_gate(failures: list[str]) -> None:
    """Raise once, listing every failed check."""
    if failures:
        raise QualityGateError("quality checks failed:\n  " + "\n  ".join(failures))


def class_distribution(df: DataFrame, col: str, count_name: str = "customers") -> DataFrame:
    """Count and percentage of rows per value of ``col``."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (g.crossJoin(F.broadcast(total))
             .select(col, count_name, (F.col(count_name) / F.col("_total") * 100).alias("pct")))
