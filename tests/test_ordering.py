"""Distributed ordering helpers against pandas on the same rows."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.functions import ordering


def test_row_number_with_heavy_ties(spark):
    # A third of the rows share one score; ids break the tie.
    rows = [(1.0 if i % 3 == 0 else float(i % 17), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "score double, id string").repartition(7)
    got = ordering.global_row_number(df, ["score", "id"], num_buckets=16).toPandas()
    exp = pd.DataFrame(rows, columns=["score", "id"]).sort_values(["score", "id"]).reset_index(drop=True)
    exp["row_number"] = np.arange(1, len(exp) + 1)
    m = got.merge(exp, on=["score", "id"], suffixes=("", "_e"))
    assert len(m) == 3000 and (m.row_number == m.row_number_e).all()


def test_running_sums(spark):
    rows = [(float(i), i % 4) for i in range(500)]
    df = spark.createDataFrame(rows, "k double, c long")
    got = ordering.running_sums(df, ["k"], ["c"], num_buckets=8).orderBy("k").toPandas()
    assert (got.cum_c.to_numpy() == np.cumsum([r[1] for r in rows])).all()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 1 / 3, 0.5, 2 / 3, 0.9, 1.0]
    got = {round(r.p, 9): r.value for r in ordering.exact_quantiles(df, "x", probs, num_buckets=4).collect()}
    for p in probs:
        assert got[round(p, 9)] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)
