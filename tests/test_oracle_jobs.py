"""Each job against its reference SQL on DuckDB, on the small table copy with odd rows.

The odd copy holds nulls, repeated rows and repeated keys, which exercise
the null, tie and duplicate rules of every job.
"""

import pytest
from pyspark.sql import functions as F

from featloom.plans import account_profiles as profiles
from featloom.plans import fraud_rings
from featloom.plans import graph_features as graph


def test_amount_quartiles_within_rank_error(spark, odd):
    out = {r.uid: r for r in profiles.approx_amount_quantiles(spark, odd).collect()}
    amounts = {}
    for r in spark.read.parquet(f"{odd}/transaction_log.parquet").select("uid", "trans_amt") \
            .where("trans_amt IS NOT NULL AND NOT isnan(trans_amt)").collect():
        amounts.setdefault(r.uid, []).append(r.trans_amt)
    for uid, values in amounts.items():
        values.sort()
        n = len(values)
        row = out[uid]
        assert row.n == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(r - p * n) for r in positions) <= 0.01 * n + 1


def test_approx_counts_within_bounds(spark, odd):
    exact = {(r.log, r.uid, r.attribute): r.n_distinct
             for r in profiles.user_attribute_nunique(spark, odd).collect()}
    for r in profiles.approx_user_nunique(spark, odd).collect():
        d = exact[(r.log, r.uid, r.attribute)]
        assert abs(r.n_distinct_approx - d) <= 0.05 * d + 1
        assert (d == 0) == (r.n_distinct_approx == 0)
    users = {(r.log, r.split, r.attribute, r.value): r.n_users
             for r in graph.value_popularity(spark, odd).collect()}
    approx = {(r.log, r.split, r.attribute, r.value): r.n_users_approx
              for r in graph.approx_value_popularity(spark, odd).collect()}
    assert set(users) == set(approx)
    assert all(abs(approx[k] - u) <= 0.05 * u + 1 for k, u in users.items())


@pytest.mark.parametrize("approximate, exact, keys, estimate, truth", [
    (profiles.approx_user_nunique, profiles.user_attribute_nunique, ["log", "uid", "attribute"], "n_distinct_approx", "n_distinct"),
    (graph.approx_value_popularity, graph.value_popularity, ["log", "split", "attribute", "value"], "n_users_approx", "n_users"),
])
def test_estimates_are_close_on_every_row(spark, sf001, approximate, exact, keys, estimate, truth):
    """Few values are told exactly, many within 5%, and no row is missing or invented."""
    both = approximate(spark, sf001).join(exact(spark, sf001), keys, "full")
    off = F.abs(F.col(estimate) - F.col(truth))
    allowed = F.when(F.col(truth) <= 100, 0).otherwise(0.05 * F.col(truth))
    assert both.where(F.coalesce(off > allowed, F.lit(True))).limit(5).collect() == []
