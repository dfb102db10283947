"""cartwheel: customer analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators and Spark ML stages that turn raw
retail/loyalty tables (shoppers, products, purchases, campaigns, exposures,
responses, web events, a JSON transaction feed) into cleaned tables, customer
features, churn and propensity scores, segments, recommendations, forecasts,
experiment read-outs, monitoring tables and exports.  All data-sized work runs
on Spark executors; only model parameters, one-row results and failed checks
reach the driver.
"""

__version__ = "0.1.0"
