"""Follow shoppers and transactions over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import utc_date


def abandoned_carts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shoppers' products whose latest cart event is an add that no purchase followed: added_at and times_added.

    ``events`` may repeat rows.  ``purchases`` are completed ones; those before the last add don't matter.
    """
    cart = (events.filter(F.col("event_type").isin("add_to_cart", "remove_from_cart"))
            .filter("event_id is not null and customer_id is not null and product_id is not null"))
    # Repeats fall away within the partitions that the second aggregation needs anyway.
    single = (cart.select("customer_id", "product_id", "event_id", "event_type", "event_date")
              .repartition("customer_id", "product_id").dropDuplicates(["customer_id", "product_id", "event_id"]))
    added = F.col("event_type") == "add_to_cart"
    latest = single.groupBy("customer_id", "product_id").agg(
        F.max(F.struct("event_date", "event_id", added.alias("added"))).alias("last"), F.count_if(added).alias("times_added"))
    bought = purchases.groupBy("customer_id", "product_id").agg(F.max("transaction_date").alias("bought_at"))
    return (latest.filter("last.added").join(bought, ["customer_id", "product_id"], "left")
            .filter("bought_at is null or bought_at < last.event_date")
            .select("customer_id", "product_id", F.col("last.event_date").alias("added_at"), "times_added"))


def channel_attribution(exposures: DataFrame, responses: DataFrame, days: int = 30) -> DataFrame:
    """Credit each conversion's value to the channels of the contacts that its shopper had in the ``days`` before.

    One row per channel with contacts: conversions, first_touch_value, last_touch_value, shared_value; and one row
    ``unattributed`` for conversions without contacts, if any.  Both tables have one row per id.

    The join is on shopper and period of ``days`` + 1, so that a shopper with a long history meets only its own recent
    part; a conversion looks into two periods at most.
    """
    period = lambda date: F.floor(F.unix_date(date) / (days + 1))
    contacts = (exposures.filter("not is_control_group and campaign_id is not null and customer_id is not null")
                .select("customer_id", "channel", "exposure_date", period(F.col("exposure_date")).alias("period"),
                        F.struct("exposure_date", "created_at", "exposure_id").alias("contact")))
    start = F.date_sub("response_date", days)
    conversions = responses.filter(F.col("response_type") == "Purchase").select(
        "response_id", "customer_id", "response_date", F.coalesce("response_value", F.lit(0.0)).alias("value"),
        F.explode(F.array_distinct(F.array(period(start), period(F.col("response_date"))))).alias("period"))
    in_time = F.col("c.exposure_date").between(F.date_sub("v.response_date", days), F.col("v.response_date"))
    met = conversions.alias("v").join(
        contacts.alias("c"), (F.col("v.customer_id") == F.col("c.customer_id")) & (F.col("v.period") == F.col("c.period"))
        & in_time, "left")
    by_channel = met.groupBy("response_id", "value", "channel").agg(
        F.count("contact").alias("n"), F.min("contact").alias("first"), F.max("contact").alias("last"))
    every = Window.partitionBy("response_id")
    credited = by_channel.select(
        "channel", "value", "n", F.sum("n").over(every).alias("contacts"),
        (F.col("first") == F.min("first").over(every)).alias("is_first"),
        (F.col("last") == F.max("last").over(every)).alias("is_last")).filter("channel is not null or contacts = 0")
    whole = lambda chosen: F.sum(F.when(F.col("channel").isNull() | chosen, F.col("value")).otherwise(0.0))
    totals = credited.groupBy(F.coalesce("channel", F.lit("unattributed")).alias("channel")).agg(
        F.count("*").alias("conversions"), whole(F.col("is_first")).alias("first_touch_value"),
        whole(F.col("is_last")).alias("last_touch_value"),
        F.sum(F.when(F.col("channel").isNull(), F.col("value")).otherwise(F.col("value") * F.col("n") / F.col("contacts")))
        .alias("shared_value"))
    return contacts.select("channel").distinct().join(totals, "channel", "full").fillna(0).select(
        "channel", "conversions", "first_touch_value", "last_touch_value", "shared_value")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, in every month from then to the latest purchase.

    Columns: cohort_month, months_since, cohort_size, active_buyers, retention_pct, revenue, value_per_buyer (all that
    the cohort has spent so far, for each of its buyers).  Purchases shrink to one row a buyer and month first.
    """
    monthly = purchases.groupBy("customer_id", F.trunc("transaction_day", "month").alias("month")).agg(
        F.sum("total_amount").alias("revenue"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    sums = placed.groupBy("cohort_month", "month").agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
    # From here on there is one row for each pair of months.
    sizes = sums.filter("month = cohort_month").select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    last = sums.agg(F.max("month").alias("last_month"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.expr("sequence(cohort_month, last_month, interval 1 month)")).alias("month"))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month"))
    return grid.join(sums, ["cohort_month", "month"], "left").fillna(0, ["active_buyers", "revenue"]).select(
        "cohort_month", F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"), "cohort_size",
        "active_buyers", (F.col("active_buyers") / F.col("cohort_size") * 100).alias("retention_pct"), "revenue",
        (so_far / F.col("cohort_size")).alias("value_per_buyer"))


def revenue_restatement(purchases: DataFrame) -> DataFrame:
    """Compare the books after each day's deliveries with those of the day before.

    ``purchases`` are all delivered records.  A transaction is in the books if its latest record so far is completed and
    has a customer.  Columns: load_date, records, added, withdrawn, revenue_change, and restated_revenue, the change in
    transactions dated before the day.
    """
    rows = purchases.withColumn("load_date", utc_date("created_at"))
    booked = (F.col("status") == "Completed") & F.col("customer_id").isNotNull()
    states = rows.filter("transaction_id is not null").groupBy("transaction_id", "load_date").agg(F.max_by(F.struct(
        F.coalesce(booked, F.lit(False)).alias("booked"), F.col("total_amount").alias("amount"),
        utc_date("transaction_date").alias("day")), "created_at").alias("now"))
    steps = states.withColumn("old", F.lag("now").over(Window.partitionBy("transaction_id").orderBy("load_date")))

    def amount(state: str, only: Column | bool = True) -> Column:
        return F.when(F.col(f"{state}.booked") & only, F.col(f"{state}.amount")).otherwise(0.0)

    earlier = lambda state: F.col(f"{state}.day") < F.col("load_date")
    was = F.coalesce("old.booked", F.lit(False))
    changes = steps.groupBy("load_date").agg(
        F.count_if(F.col("now.booked") & ~was).alias("added"), F.count_if(was & ~F.col("now.booked")).alias("withdrawn"),
        F.round(F.sum(amount("now") - amount("old")), 2).alias("revenue_change"),
        F.round(F.sum(amount("now", earlier("now")) - amount("old", earlier("old"))), 2).alias("restated_revenue"))
    return rows.groupBy("load_date").agg(F.count("*").alias("records")).join(changes, "load_date", "left").fillna(0)
