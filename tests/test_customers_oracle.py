"""Customer cleaning, feature and label jobs against their DuckDB reference SQL."""

import pytest

from cartwheel.plans import customers as C
from tests.oracle import compare

CASES = [
    ("clean_customers", C.clean_customers, C.CLEAN_CUSTOMERS_SQL),
    ("clean_products", C.clean_products, C.CLEAN_PRODUCTS_SQL),
    ("clean_transactions", C.clean_transactions, C.CLEAN_TRANSACTIONS_SQL),
    ("clean_campaigns", C.clean_campaigns, C.CLEAN_CAMPAIGNS_SQL),
    ("clean_exposures", C.clean_exposures, C.CLEAN_EXPOSURES_SQL),
    ("clean_responses", C.clean_responses, C.CLEAN_RESPONSES_SQL),
    ("clean_events", C.clean_events, C.CLEAN_EVENTS_SQL),
    ("rfm_features", C.rfm_features, C.RFM_FEATURES_SQL),
    ("behavioral_features", C.behavioral_features, C.BEHAVIORAL_FEATURES_SQL),
    ("campaign_history", C.campaign_history, C.CAMPAIGN_HISTORY_SQL),
    ("churn_labels", C.churn_labels, C.CHURN_LABELS_SQL),
    ("low_activity_label", C.low_activity_label, C.LOW_ACTIVITY_LABEL_SQL),
    ("purchase_label", C.purchase_label, C.PURCHASE_LABEL_SQL),
    ("redemption_label", C.redemption_label, C.REDEMPTION_LABEL_SQL),
    ("preferred_channel", C.preferred_channel, C.PREFERRED_CHANNEL_SQL),
    ("dormant_balance", C.dormant_balance, C.DORMANT_BALANCE_SQL),
    ("revenue_at_risk_by_segment", C.revenue_at_risk_by_segment, C.REVENUE_AT_RISK_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder, request):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, d), sql, d)
