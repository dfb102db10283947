"""Customer features and labels.

All per-customer features are single ``groupBy`` aggregates (map-side combined,
so a shared account holding a tenth of all rows is pre-aggregated on every map
task).  Distinct counts are computed in two levels, first per (customer, value)
and then per customer, rather than with several ``count(distinct)`` in one
aggregate, which Spark would plan as an ``Expand`` multiplying every row.
Reference dates ("the latest transaction date") are one-row aggregates joined by
broadcast: one row by construction, so the broadcast size is bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import event_value, utc_date

WINDOWS = (30, 60, 90)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast join)."""
    return df.crossJoin(F.broadcast(one_row))


def latest_day(df: DataFrame, day_col: str, alias: str = "as_of") -> DataFrame:
    return df.agg(F.max(day_col).alias(alias))


def rfm_features(purchases: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary features per buyer.

    ``purchases`` are completed purchases with ``transaction_day``
    (see ``clean.completed_purchases``).  ``as_of`` defaults to the latest
    transaction date in the table.
    """
    per = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary_total"),
        F.avg("total_amount").alias("monetary_avg"),
        F.max("total_amount").alias("monetary_max"),
        F.min("total_amount").alias("monetary_min"),
        F.min("transaction_day").alias("first_purchase_date"),
        F.max("transaction_day").alias("last_purchase_date"),
        F.countDistinct("product_id").alias("unique_products_purchased"),
        F.sum("quantity").alias("total_items_purchased"),
    )
    if as_of is None:
        per = with_scalars(per, latest_day(purchases, "transaction_day"))
    else:
        per = per.withColumn("as_of", F.lit(as_of).cast("date"))
    lifetime = F.datediff("last_purchase_date", "first_purchase_date")
    return per.select(
        "customer_id",
        F.datediff("as_of", "last_purchase_date").alias("recency_days"),
        "frequency", "monetary_total", "monetary_avg", "monetary_max", "monetary_min",
        "first_purchase_date", "last_purchase_date", "unique_products_purchased",
        "total_items_purchased",
        lifetime.alias("customer_lifetime_days"),
        F.when(lifetime == 0, F.lit(0.0)).otherwise(F.col("frequency") / lifetime)
         .alias("purchase_frequency_per_day"),
    )


def behavioral_features(events: DataFrame, windows=WINDOWS, as_of=None) -> DataFrame:
    """Web activity per shopper over windows ending at the latest event date.

    ``events`` are unique identified events (``clean.unique_events``).  Window N
    holds events dated on or after D - N days (N+1 dates).  Output has one row
    per shopper with an event in the widest window; suffix ``_{N}d`` per window.
    """
    ev = events.withColumn("_day", utc_date("event_date"))
    anchor = latest_day(ev, "_day", "_d") if as_of is None else None
    ev = with_scalars(ev, anchor) if anchor is not None else ev.withColumn("_d", F.lit(as_of).cast("date"))
    widest = max(windows)
    ev = ev.filter(F.col("_day") >= F.date_sub("_d", widest)).withColumn("_age", F.datediff("_d", "_day"))
    ev = ev.withColumn("_v", event_value("event_type"))

    # Level 1: per (customer, session) -- sessions are distinct within a customer.
    aggs = []
    for n in windows:
        inw = F.col("_age") <= n
        aggs += [
            F.count_if(inw).alias(f"event_count_{n}d"),
            F.sum(F.when(inw, F.col("_v")).otherwise(0)).cast("long").alias(f"engagement_score_{n}d"),
            F.count_if(inw & (F.col("event_type") == "page_view")).alias(f"page_views_{n}d"),
            F.count_if(inw & (F.col("event_type") == "product_view")).alias(f"product_views_{n}d"),
            F.count_if(inw & (F.col("event_type") == "add_to_cart")).alias(f"add_to_cart_{n}d"),
            F.count_if(inw & (F.col("device_type") == "Mobile")).alias(f"mobile_events_{n}d"),
        ]
    per_session = ev.groupBy("customer_id", "session_id").agg(F.min("_age").alias("_sage"), *aggs)
    sums = []
    for n in windows:
        sums.append(F.sum(f"event_count_{n}d").alias(f"event_count_{n}d"))
        sums.append(F.count_if(F.col("_sage") <= n).alias(f"session_count_{n}d"))
        for m in ("engagement_score", "page_views", "product_views", "add_to_cart", "mobile_events"):
            sums.append(F.sum(f"{m}_{n}d").cast("long").alias(f"{m}_{n}d"))
    per_customer = per_session.groupBy("customer_id").agg(*sums)

    # Distinct products viewed: level 1 per (customer, product), level 2 per customer.
    per_product = (ev.filter(F.col("product_id").isNotNull())
                     .groupBy("customer_id", "product_id").agg(F.min("_age").alias("_page"))
                     .groupBy("customer_id")
                     .agg(*[F.count_if(F.col("_page") <= n).alias(f"unique_products_viewed_{n}d")
                            for n in windows]))
    joined = per_customer.join(per_product, "customer_id", "left")
    cols = ["customer_id"]
    for n in windows:
        for m in ("event_count", "session_count", "engagement_score", "page_views", "product_views",
                  "add_to_cart", "mobile_events", "unique_products_viewed"):
            cols.append(F.coalesce(F.col(f"{m}_{n}d"), F.lit(0)).cast("long").alias(f"{m}_{n}d"))
    return joined.select(*cols)


def campaign_history(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """Exposure and response history per exposed shopper.

    ``exposures`` one per exposure_id, ``responses`` one per response_id.
    Responses are matched to shoppers by customer_id.
    """
    ex = exposures.filter(F.col("campaign_id").isNotNull() & F.col("customer_id").isNotNull())
    e = ex.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_campaigns_exposed"),
        F.count_if(~F.col("is_control_group")).alias("treatment_campaigns_count"),
        F.count_if(F.col("is_control_group")).alias("control_campaigns_count"),
        F.countDistinct("campaign_id").alias("unique_campaigns_exposed"),
    )
    r = (responses.filter(F.col("customer_id").isNotNull())
         .groupBy("customer_id").agg(
             F.count(F.lit(1)).alias("total_responses"),
             F.count_if(F.col("response_type") == "Purchase").alias("total_conversions"),
             F.sum("response_value").alias("total_response_value"),
             F.avg("response_value").alias("avg_response_value")))
    j = e.join(r, "customer_id", "left")
    return j.select(
        "customer_id", "total_campaigns_exposed", "treatment_campaigns_count", "control_campaigns_count",
        "unique_campaigns_exposed",
        F.coalesce("total_responses", F.lit(0)).alias("total_responses"),
        F.coalesce("total_conversions", F.lit(0)).alias("total_conversions"),
        F.coalesce("total_response_value", F.lit(0.0)).alias("total_response_value"),
        F.coalesce("avg_response_value", F.lit(0.0)).alias("avg_response_value"),
        (F.coalesce("total_responses", F.lit(0)) / F.col("total_campaigns_exposed")).alias("response_rate"),
        (F.coalesce("total_conversions", F.lit(0)) / F.col("total_campaigns_exposed")).alias("conversion_rate"),
    )


def churn_label(status: F.Column, recency: F.Column, frequency: F.Column) -> F.Column:
    return F.when((status == "Churned") | ((recency > 90) & (frequency > 0)), 1).otherwise(0)


def churn_risk_category(label: F.Column, recency: F.Column) -> F.Column:
    return (F.when(label == 1, "Churned").when(recency > 60, "High Risk")
             .when(recency > 30, "Medium Risk").otherwise("Low Risk"))


def shopper_rfm(shoppers: DataFrame, rfm: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every current shopper with recency, frequency and spend (0 for non-buyers)."""
    j = shoppers.select("customer_id", *extra).join(
        rfm.select("customer_id", "recency_days", "frequency", "monetary_total"), "customer_id", "left")
    return j.select(
        "customer_id", *extra,
        F.col("frequency").isNotNull().alias("has_purchased"),
        F.coalesce("recency_days", F.lit(0)).alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        F.coalesce("monetary_total", F.lit(0.0)).alias("monetary_total"),
    )


def churn_labels(shoppers: DataFrame, rfm: DataFrame) -> DataFrame:
    """Rule-based churn label and risk category for every current shopper."""
    base = shopper_rfm(shoppers, rfm, ("account_status",))
    lab = churn_label(F.col("account_status"), F.col("recency_days"), F.col("frequency"))
    return base.select("customer_id", "recency_days", "frequency",
                       lab.alias("churn_label"),
                       churn_risk_category(lab, F.col("recency_days")).alias("churn_risk_category"))


def value_history(purchases: DataFrame, days: int = 180) -> DataFrame:
    """What was known of each buyer at the latest purchase date and ``days`` before it, and what they spent in between.

    ``now`` and ``past`` hold the same features as of the two dates, ``past`` being null for buyers without a purchase
    by then; ``spent`` is 0 for buyers who bought nothing since.  One aggregation makes them all.
    """
    dated = with_scalars(purchases.select("customer_id", "transaction_day", "total_amount"),
                         latest_day(purchases, "transaction_day", "end"))
    dated = dated.withColumn("start", F.date_sub("end", days))
    early = F.col("transaction_day") <= F.col("start")

    def measures(rows: F.Column, name: str) -> list[F.Column]:
        day, amount = F.when(rows, F.col("transaction_day")), F.when(rows, F.col("total_amount"))
        return [F.count(day).alias(f"{name}_count"), F.sum(amount).alias(f"{name}_sum"),
                F.min(day).alias(f"{name}_first"), F.max(day).alias(f"{name}_last")]

    def features(name: str, as_of: str) -> F.Column:
        # Amounts are in cents at most; rounding removes what the order of summation adds.
        total = F.round(f"{name}_sum", 2)
        return F.when(F.col(f"{name}_count") > 0, F.struct(
            F.datediff(as_of, f"{name}_last").alias("recency_days"), F.col(f"{name}_count").alias("frequency"),
            total.alias("monetary_total"), (total / F.col(f"{name}_count")).alias("monetary_avg"),
            F.datediff(f"{name}_last", f"{name}_first").alias("customer_lifetime_days")))

    spent = F.sum(F.when(early, F.lit(0.0)).otherwise(F.col("total_amount"))).alias("spent")
    per = dated.groupBy("customer_id", "start", "end").agg(*measures(F.lit(True), "now"), *measures(early, "past"), spent)
    return per.select("customer_id", features("now", "end").alias("now"), features("past", "start").alias("past"), "spent")


def low_activity_label(rfm: DataFrame) -> DataFrame:
    return rfm.select("customer_id", "recency_days", "frequency",
                      F.when((F.col("recency_days") > 90) & (F.col("frequency") < 3), 1).otherwise(0)
                       .alias("low_activity"))


def purchase_label(shoppers: DataFrame, purchases: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """1 if the shopper bought on or after as_of - days (as_of = latest purchase date)."""
    anchor = latest_day(purchases, "transaction_day") if as_of is None else None
    p = with_scalars(purchases, anchor) if anchor is not None else purchases.withColumn("as_of", F.lit(as_of).cast("date"))
    recent = (p.filter(F.col("transaction_day") >= F.date_sub("as_of", days))
               .select("customer_id").distinct().withColumn("_hit", F.lit(1)))
    return (shoppers.select("customer_id").join(recent, "customer_id", "left")
            .select("customer_id", F.coalesce("_hit", F.lit(0)).alias(f"purchased_{days}d")))


def redemption_label(buyers: DataFrame, responses: DataFrame, days: int = 30) -> DataFrame:
    """1 if the buyer has a 'Purchase' response on or after R - days (R = latest response date)."""
    r = with_scalars(responses, latest_day(responses, "response_date", "_r"))
    hits = (r.filter((F.col("response_type") == "Purchase") & (F.col("response_date") >= F.date_sub("_r", days))
                     & F.col("customer_id").isNotNull())
             .select("customer_id").distinct().withColumn("_hit", F.lit(1)))
    return (buyers.select("customer_id").join(hits, "customer_id", "left")
            .select("customer_id", F.coalesce("_hit", F.lit(0)).alias(f"redeemed_{days}d")))


def preferred_channel(exposures: DataFrame) -> DataFrame:
    """Most frequent channel per shopper; ties go to the alphabetically first."""
    counts = (exposures.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "channel").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("channel"))).alias("b"))
    return best.select("customer_id", F.col("b.channel").alias("preferred_channel"),
                       (-F.col("b.neg")).alias("exposures"))


def dormant_balance(rfm: DataFrame, responses: DataFrame, exposures: DataFrame) -> DataFrame:
    """Unredeemed loyalty balance and days since last redemption per buyer."""
    r = with_scalars(responses, latest_day(responses, "response_date", "_r"))
    red = (r.filter((F.col("response_type") == "Purchase") & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(F.coalesce("response_value", F.lit(0.0))).alias("redeemed"),
                 F.max("response_date").alias("_last"), F.first("_r").alias("_r")))
    j = (rfm.select("customer_id", F.col("monetary_total").alias("earned"))
            .join(red, "customer_id", "left")
            .join(preferred_channel(exposures).select("customer_id", "preferred_channel"), "customer_id", "left"))
    redeemed = F.coalesce("redeemed", F.lit(0.0))
    return j.select(
        "customer_id", "earned", redeemed.alias("redeemed"),
        F.greatest(F.col("earned") - redeemed, F.lit(0.0)).alias("balance"),
        F.coalesce(F.datediff("_r", "_last"), F.lit(9999)).alias("days_since_redemption"),
        "preferred_channel",
    )


def month_end_snapshots(purchases: DataFrame, start=None, end=None) -> DataFrame:
    """Cumulative frequency and spend per buyer at each month-end.

    One row per buyer and month-end M (stamped M 23:59:59 UTC) from the buyer's
    first purchase month to the span's last month, counting completed purchases
    dated on or before M.  ``start``/``end`` (dates) restrict the month-ends
    emitted; the span defaults to the purchases' first and last months.
    """
    monthly = (purchases.withColumn("_m", F.trunc("transaction_day", "month"))
               .groupBy("customer_id", "_m")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt")))
    span = purchases.agg(F.trunc(F.max("transaction_day"), "month").alias("_span_end"))
    first = monthly.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    grid = with_scalars(first, span).select(
        "customer_id", F.explode(F.sequence("_first", "_span_end", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    w = Window.partitionBy("customer_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(monthly, ["customer_id", "_m"], "left")
           .select("customer_id", "_m",
                   F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("frequency"),
                   F.sum("_amt").over(w).alias("monetary_total")))
    out = cum.select(
        "customer_id",
        F.to_timestamp(F.concat(F.last_day("_m").cast("string"), F.lit(" 23:59:59"))).alias("update_timestamp"),
        F.col("frequency").cast("long").alias("frequency"),
        F.coalesce("monetary_total", F.lit(0.0)).alias("monetary_total"),
        F.last_day("_m").alias("_month_end"))
    if start is not None:
        out = out.filter(F.col("_month_end") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("_month_end") <= F.lit(end).cast("date"))
    return out.drop("_month_end")


def upsert_features(history: DataFrame, updates: DataFrame, keys=("customer_id", "update_timestamp")) -> DataFrame:
    """Insert or replace rows of a time-keyed history by key.

    Updates are first reduced to one row per key, so a batch repeated or applied
    twice gives the same result.  Parquet has no MERGE: write the result to a
    new location, never over ``history``.
    """
    keys = list(keys)
    upd = updates.dropDuplicates(keys)
    kept = history.join(upd.select(*keys), keys, "left_anti")
    return kept.unionByName(upd.select(*history.columns))


def point_in_time_join(labels: DataFrame, history: DataFrame, key: str = "customer_id",
                       label_ts: str = "event_timestamp", feature_ts: str = "update_timestamp") -> DataFrame:
    """Each label row gets the latest feature row at or before its time.

    Both sides are unioned and scanned once per key in time order, features
    before labels on equal times; no label sees a feature from its future.
    Unmatched label rows keep null features.  Linear in the input, unlike a
    range join.
    """
    feats = [c for c in history.columns if c not in (key, feature_ts)]
    fstruct = F.struct(F.col(feature_ts).alias("feature_timestamp"), *[F.col(c) for c in feats])
    lab_cols = [c for c in labels.columns if c != key]
    ftype = history.select(fstruct.alias("s")).schema["s"].dataType
    ltype = labels.select(F.struct(*lab_cols).alias("s")).schema["s"].dataType
    h = history.select(key, F.col(feature_ts).alias("_t"), F.lit(0).alias("_is_label"),
                       fstruct.alias("_f"), F.lit(None).cast(ltype).alias("_l"))
    lab = labels.select(key, F.col(label_ts).alias("_t"), F.lit(1).alias("_is_label"),
                        F.lit(None).cast(ftype).alias("_f"), F.struct(*lab_cols).alias("_l"))
    w = (Window.partitionBy(key).orderBy("_t", "_is_label")
         .rowsBetween(Window.unboundedPreceding, 0))
    u = h.unionByName(lab).withColumn("_m", F.last("_f", ignorenulls=True).over(w))
    out = u.filter(F.col("_is_label") == 1)
    return out.select(key, *[F.col("_l")[c].alias(c) for c in lab_cols],
                      F.col("_m.feature_timestamp").alias("feature_timestamp"),
                      *[F.col("_m")[c].alias(c) for c in feats])


def last_closed_month(ts: str) -> F.Column:
    """The latest month-end whose last second (UTC) is at or before a timestamp."""
    end = F.last_day(F.to_date(ts))
    closed = F.col(ts) >= F.to_timestamp(F.concat(end.cast("string"), F.lit(" 23:59:59")))
    return F.when(closed, end).otherwise(F.last_day(F.add_months(F.to_date(ts), -1)))


def purchases_before(observations: DataFrame, purchases: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Add recency, frequency and spend of each observation's shopper as known at its last closed month.

    Purchases are first reduced to one row per shopper and month, so a shopper's history is never joined purchase by
    purchase.  All four features are 0 for those who had not bought by then.
    """
    monthly = purchases.groupBy("customer_id", F.last_day("transaction_day").alias("_bought")).agg(
        F.count("*").alias("_n"), F.sum("total_amount").alias("_total"), F.max("transaction_day").alias("_last"))
    observed = observations.withColumn("_month", last_closed_month(ts))
    known = (observed.select("customer_id", "_month").distinct().join(monthly, "customer_id")
             .filter(F.col("_bought") <= F.col("_month"))
             .groupBy("customer_id", "_month").agg(
                 F.datediff("_month", F.max("_last")).alias("recency_days"), F.sum("_n").alias("frequency"),
                 F.sum("_total").alias("monetary_total"))
             .withColumn("monetary_avg", F.col("monetary_total") / F.col("frequency")))
    return (observed.join(known, ["customer_id", "_month"], "left").drop("_month")
            .fillna(0, subset=["recency_days", "frequency", "monetary_total", "monetary_avg"]))


def latest_features(history: DataFrame, key: str = "customer_id", ts: str = "update_timestamp") -> DataFrame:
    """The current row per key (greatest timestamp)."""
    rest = [c for c in history.columns if c != key]
    return (history.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(ts)).alias("_r"))
            .select(key, *[F.col("_r")[c].alias(c) for c in rest]))


def days_since_last_purchase(df: DataFrame, as_of, last_col: str = "last_purchase_date") -> DataFrame:
    """Days from the last purchase to ``as_of``; 9999 when there was none."""
    return df.withColumn("days_since_last_purchase",
                         F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col(last_col)), F.lit(9999)))


def customer_features(shoppers: DataFrame, rfm: DataFrame, behavior: DataFrame, history: DataFrame) -> DataFrame:
    """The wide one-row-per-shopper feature table (shopper attributes + RFM + web + campaigns).

    Numeric gaps become 0 in one projection; ``has_purchased`` tells non-buyers
    (recency 0 by convention) from recent buyers.
    """
    base = shoppers.select("customer_id", "age", "gender", "country", "city", "segment", "account_status",
                           "signup_date", "avg_purchase_value", "email")
    j = (base.join(rfm, "customer_id", "left")
             .join(behavior, "customer_id", "left")
             .join(history, "customer_id", "left"))
    numeric = [f.name for f in j.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double") and f.name not in ("age",)]
    cols = []
    for f in j.schema.fields:
        if f.name in numeric:
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return j.select(*cols, F.col("frequency").isNotNull().alias("has_purchased"),
                    F.current_timestamp().alias("feature_timestamp"))
