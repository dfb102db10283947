"""Global order without a single-partition window.

A window with no ``partitionBy`` runs in one task: fine for a thousand rows,
fatal for a billion.  These helpers split the key space into ranges, number or
accumulate rows inside each range in parallel, and add each range's offset:

1. sample the ordering key (a bounded number of rows reaches the driver) and
   pick ``num_buckets - 1`` boundary keys;
2. bucket every row by counting the boundaries at or below its key (an
   expression over a literal array, so the bucketing is deterministic and can be
   recomputed after an executor loss);
3. window per bucket, ordered by the key;
4. per-bucket totals (``num_buckets`` rows, a proven bound) give exclusive
   offsets, joined back by broadcast.

Because the ordering key includes a unique tie-breaker where exact ranks are
needed, even a score shared by a third of all rows spreads over many buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.storage import materialize

DEFAULT_BUCKETS = 64
SAMPLE_PER_BUCKET = 64
#: Buckets grow with the table beyond so many rows each; their boundaries are literals in the plan, hence the bound.
ROWS_PER_BUCKET, MOST_BUCKETS = 2_000_000, 2048


def _key(cols: list[str]) -> F.Column:
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def range_buckets(df: DataFrame, order_cols: list[str], num_buckets: int = DEFAULT_BUCKETS,
                  bucket_col: str = "_bucket") -> DataFrame:
    """Add ``bucket_col``: buckets are contiguous, ascending ranges of ``order_cols``."""
    df = materialize(df)  # the count, the sample, the offsets and the result would each compute it again
    n = df.count()
    num_buckets = max(num_buckets, min(MOST_BUCKETS, n // ROWS_PER_BUCKET))
    if n == 0 or num_buckets <= 1:
        return df.withColumn(bucket_col, F.lit(0))
    want = num_buckets * SAMPLE_PER_BUCKET
    frac = min(1.0, want / n)
    sample = (df.select(*order_cols).sample(False, frac, seed=17) if frac < 1.0 else df.select(*order_cols))
    keys = sorted(tuple(r) for r in sample.collect() if all(v is not None for v in r))
    if not keys:
        return df.withColumn(bucket_col, F.lit(0))
    step = max(1, len(keys) // num_buckets)
    bounds = sorted(set(keys[i] for i in range(step, len(keys), step)))
    if not bounds:
        return df.withColumn(bucket_col, F.lit(0))
    key_type = df.select(_key(order_cols).alias("k")).schema["k"].dataType
    lits = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, key_type.fields)])
            for b in bounds]
    arr = F.array(*lits)
    key = _key(order_cols)
    return df.withColumn(bucket_col, F.size(F.filter(arr, lambda b: b <= key)))


def _offsets(bucketed: DataFrame, sums: dict[str, F.Column], bucket_col: str) -> DataFrame:
    per = bucketed.groupBy(bucket_col).agg(*[e.alias(name) for name, e in sums.items()])
    w = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(bucket_col, *[F.coalesce(F.sum(name).over(w), F.lit(0)).alias(f"_off_{name}")
                                    for name in sums])


def global_row_number(df: DataFrame, order_cols: list[str], out: str = "row_number",
                      num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """1-based row number in ascending order of ``order_cols`` (make them unique)."""
    b = range_buckets(df, order_cols, num_buckets)
    off = _offsets(b, {"n": F.count(F.lit(1))}, "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (b.withColumn("_rn_in", F.row_number().over(w))
             .join(F.broadcast(off), "_bucket")
             .withColumn(out, F.col("_rn_in") + F.col("_off_n")).drop("_rn_in", "_off_n", "_bucket"))


def running_sums(df: DataFrame, order_cols: list[str], sum_cols: list[str], prefix: str = "cum_",
                 num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending order of unique ``order_cols``."""
    b = range_buckets(df, order_cols, num_buckets)
    off = _offsets(b, {c: F.sum(c) for c in sum_cols}, "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(off), "_bucket")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(w) + F.col(f"_off_{c}"))
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, col: str, probs: list[float], num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles of ``col`` with linear interpolation (nulls ignored).

    Returns one row per probability: ``p``, ``value``.  Counts per distinct value
    are accumulated with ``running_sums``; each quantile's two neighbouring order
    statistics are found by a range join against the (tiny) list of target ranks.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = running_sums(counts, ["v"], ["c"], num_buckets=num_buckets)
    total = counts.agg(F.sum("c").alias("n"))
    targets = (total.select(F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "n")
               .select("p", (F.col("p") * (F.col("n") - 1)).alias("h"))
               .select("p", "h", F.floor("h").alias("lo"), F.ceil("h").alias("hi")))
    # A value covers 0-based ranks [cum_c - c, cum_c - 1].
    cov = cum.select("v", (F.col("cum_c") - F.col("c")).alias("r0"), (F.col("cum_c") - 1).alias("r1"))
    lo = (F.broadcast(targets).join(cov, (F.col("lo") >= F.col("r0")) & (F.col("lo") <= F.col("r1")))
          .select("p", "h", "lo", F.col("v").alias("v_lo")))
    hi = (F.broadcast(targets).join(cov, (F.col("hi") >= F.col("r0")) & (F.col("hi") <= F.col("r1")))
          .select("p", F.col("v").alias("v_hi")))
    return (lo.join(hi, "p")
              .select("p", (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
                      .alias("value")))


def quantile_row(df: DataFrame, col: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact quantiles as a single row with one column per name."""
    q = exact_quantiles(df, col, probs)
    return q.agg(*[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n) for p, n in zip(probs, names)])


#: Groups with fewer values are ordered whole; in larger ones, this share on both sides of a quantile is.
FEW, AROUND = 10_000, 0.001


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of each group's values, with linear interpolation: columns ``group``, p, value.

    For few groups of any size; nulls are ignored.  One pass finds bounds around every quantile, from approximate ones
    whose rank is off by a ten thousandth at most.  The second counts what lies below them, and the values in between,
    which are all that is ordered.
    """
    df = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter("v is not null")
    near = [x for p in probs for x in (max(0.0, p - AROUND), min(1.0, p + AROUND))]
    size = df.groupBy("g").agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
                               F.percentile_approx("v", near, 10_000).alias("near"))
    bounds = size.select("g", "n", F.explode(F.array(*[F.struct(
        F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("n") - 1)).alias("rank"),
        F.when(F.col("n") < FEW, F.col("least")).otherwise(F.col("near")[2 * i]).alias("low"),
        F.when(F.col("n") < FEW, F.col("most")).otherwise(F.col("near")[2 * i + 1]).alias("high"))
        for i, p in enumerate(probs)])).alias("b")).select("g", "b.*")
    counts = (df.join(F.broadcast(bounds), "g").filter("v <= high")
              .groupBy("g", "p", "rank", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count("*").alias("c")))
    end = F.sum("c").over(Window.partitionBy("g", "p").orderBy(F.asc_nulls_first("v")))
    placed = counts.withColumn("end", end)
    at = lambda rank: F.max(F.when((F.col("end") - F.col("c") <= rank) & (rank < F.col("end")), F.col("v")))
    found = placed.groupBy("g", "p", "rank").agg(at(F.floor("rank")).alias("low"), at(F.ceil("rank")).alias("high"))
    return found.select(F.col("g").alias(group), "p", (F.col("low") + (F.col("rank") - F.floor("rank"))
                                                       * (F.col("high") - F.col("low"))).alias("value"))
