"""Journeys of shoppers and transactions against their DuckDB reference SQL."""

import os

import pytest

from cartwheel.plans import journeys as J
from tests.oracle import compare

CASES = [
    ("abandoned_carts", J.abandoned_carts, J.ABANDONED_CARTS_SQL),
    ("channel_attribution", J.channel_attribution, J.CHANNEL_ATTRIBUTION_SQL),
    ("cohort_retention", J.cohort_retention, J.COHORT_RETENTION_SQL),
    ("revenue_restatement", J.revenue_restatement, J.REVENUE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, data_dir), sql, data_dir)
