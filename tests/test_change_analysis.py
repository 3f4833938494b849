"""Price changes, profit bridge, survival, the always-valid monitor and the bootstrap against SQL, loops
and simulation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import experiments as X
from ledgerlens.operators import sales as S
from ledgerlens.operators.ordering import with_previous
from ledgerlens.operators.survival import survival_curves
from ledgerlens.plans import churn, experiments, job_sql, retail, sales
from tests.helpers import assert_same_rows

JOBS = [retail.price_change_effect, sales.profit_change_bridge, churn.subscriber_survival_curves,
        experiments.always_valid_experiment_monitor]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd, job, odd):
    got = job(spark, odd_dir if odd else sf_dir)
    want = (duck_odd if odd else duck).execute(job_sql(job.__name__))
    assert got.columns == [c[0] for c in want.description]
    assert_same_rows(got.collect(), want.fetchall(), rel=1e-8, abs_=1e-7)


def test_previous_value_crosses_ranges(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.col("id")).alias("g"),
                                  F.col("id").alias("t"), (F.col("id") * 7 % 11).alias("v"))
    last, want = {}, []
    for g, t, v in sorted(map(tuple, df.collect()), key=lambda r: r[1]):
        want.append((g, t, v, last.get(g)))
        last[g] = v
    assert_same_rows(with_previous(df, "g", ["t"], "v", "before").collect(), want)


def test_everyone_leaves(spark):
    df = spark.createDataFrame([("a", 1, True), ("a", 2, False), ("a", 3, True), ("b", 5, False)], "g string, t int, e boolean")
    got = {(r.g, r.t): (r.at_risk, r.churned, r.survival, r.std_error) for r in survival_curves(df, "g", "t", "e").collect()}
    assert got["a", 3] == (1, 1, 0.0, None) and got["b", 5] == (1, 0, 1.0, 0.0)
    assert got["a", 2][2] == pytest.approx(2 / 3) and got["a", 2][3] == pytest.approx(2 / 3 * (1 / 6) ** 0.5)


def test_bridge_adds_up_and_handles_new_groups(spark):
    day = lambda y: dt.date(y, 5, 1)
    df = spark.createDataFrame([(day(2022), "a", 100, 10), (day(2023), "a", 150, 30), (day(2023), "new", 50, 5), (day(2024), "b", 9, 9)],
                               "order_date date, sub_category string, sales int, profit int")
    rows = S.profit_change_bridge(df, (2022, 2023)).collect()
    assert all(r.growth_effect + r.mix_effect + r.margin_effect == pytest.approx(float(r.profit_1 - r.profit_0)) for r in rows)
    assert {r.sub_category: r.mix_effect for r in rows}["new"] == 5.0
    assert S.profit_change_bridge(df, (2021, 2022)).first().growth_effect is None


def test_monitor_rarely_raises_false_alarms(spark):
    """Made-up tests without an effect, each looked at on 20 days: a fixed test would alarm in about a quarter."""
    rng = np.random.default_rng(11)
    tests, days, users = 200, 20, 150
    arrived = np.cumsum(rng.binomial(users, 0.1, (tests, days, 2)), axis=1)
    n = users * np.arange(1, days + 1)
    rate = arrived / n[None, :, None]
    lift, v = rate[..., 1] - rate[..., 0], (rate * (1 - rate)).sum(2) / n
    w = X.LIFT_VARIANCE
    evidence = np.sqrt((v + w) / v) * np.exp(-w * lift**2 / (2 * v * (v + w)))
    assert (evidence.min(1) <= 0.05).mean() <= 0.05 < (np.abs(lift / np.sqrt(v)).max(1) > 1.96).mean()
    # the job gives the same p-value for the first of these tests
    rows, seen = [], np.zeros(2, int)
    for day in range(days):
        for arm, group in enumerate(("control", "treatment")):
            new = arrived[0, day, arm] - seen[arm]
            seen[arm] += new
            rows += [(f"{day}{group}{i}", dt.date(2024, 1, 1 + day), group, int(i < new)) for i in range(users)]
    got = X.always_valid_monitor(spark.createDataFrame(rows, "user_id string, date date, group string, converted int"))
    assert got.orderBy(F.desc("date")).first().p_value == pytest.approx(min(1, evidence[0].min()))


def test_bootstrap_agrees_with_plain_resampling(spark, sf_dir):
    sessions = spark.read.parquet(f"{sf_dir}/experiment_sessions.parquet")
    got = {r.metric: r for r in X.revenue_lift_bootstrap(sessions).collect()}
    again = {r.metric: r for r in X.revenue_lift_bootstrap(sessions.repartition(7)).collect()}
    assert got == again
    pdf = sessions.toPandas().drop_duplicates()
    pdf = pdf[pdf["group"].isin(["control", "treatment"]) & pdf["user_id"].notna()]
    pdf = pdf[pdf.groupby("user_id")["group"].transform("nunique") == 1].assign(revenue=lambda d: d["revenue"].astype(float))
    users = pdf.groupby(["user_id", "group"]).agg(revenue=("revenue", "sum"), sessions=("revenue", "size"),
                                                  conversions=("converted", "sum")).reset_index().assign(users=1)
    treated = (users["group"] == "treatment").to_numpy()
    times = np.random.default_rng(2).poisson(1.0, (3000, len(users)))
    for metric, per in X.REVENUE_PER.items():
        top, below = users["revenue"].to_numpy(), users[per].to_numpy()
        value = lambda t, arm: (t[..., arm] @ top[arm]) / (t[..., arm] @ below[arm])
        lifts = value(times, treated) / value(times, ~treated) - 1
        r, one = got[metric], np.ones(len(users))
        assert r.value_c == pytest.approx(value(one, ~treated)) and r.value_t == pytest.approx(value(one, treated))
        assert np.abs(np.quantile(lifts, [0.025, 0.975]) - [r.ci_low, r.ci_high]).max() < 0.2 * lifts.std()


def test_bootstrap_without_revenue_or_rows(spark):
    schema = "user_id string, date date, group string, device string, converted int, revenue decimal(18,2)"
    row = ("u", dt.date(2024, 1, 1), "control", "tablet", 0, Decimal(0))
    for rows in ([], [row], [row, ("v", *row[1:2], "treatment", None, 0, Decimal(0))]):
        found = X.revenue_lift_bootstrap(spark.createDataFrame(rows, schema)).collect()
        assert len(found) == 3 and all(r.rel_lift is None and r.ci_low is None for r in found)
