"""Experiment statistics against textbook values and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import stats
from ledgerlens.operators import experiments as X
from ledgerlens.plans import experiments as P
from ledgerlens.plans import job_sql
from ledgerlens.sources.snapshots import latest
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def published(spark):
    """40,000 sessions: control 2,134 of 20,000 convert, treatment 2,442 of 20,000."""
    ids = spark.range(40000)
    return ids.select(
        F.concat(F.lit("U"), F.col("id").cast("string")).alias("user_id"),
        F.lit(dt.date(2024, 3, 4)).alias("date"),
        F.when(F.col("id") < 20000, "control").otherwise("treatment").alias("group"),
        F.lit("mobile").alias("device"),
        F.when(F.col("id") < 2134, 1).when((F.col("id") >= 20000) & (F.col("id") < 22442), 1)
        .otherwise(0).cast("int").alias("converted"),
        F.lit(0).cast("decimal(18,2)").alias("revenue"))


@pytest.mark.parametrize("job", ["experiment_arm_summary", "conversion_lift", "wald_margins"])
def test_job_matches_sql(spark, sf_dir, duck, job):
    cur = duck.execute(job_sql(job))
    want = cur.fetchall()
    got = getattr(P, job)(spark, sf_dir)
    assert got.columns == [d[0] for d in cur.description]
    assert_same_rows(got.collect(), want)


def test_ztest_and_interval(published):
    z = X.conversion_ztest(published).first()
    assert z.z == pytest.approx(4.838257, abs=1e-6)
    assert z.p_value == pytest.approx(1.30983e-6, rel=1e-4)
    lift = X.conversion_lift(published).first()
    assert (lift.ci_low, lift.ci_high) == (pytest.approx(0.009163, abs=1e-6),
                                           pytest.approx(0.021637, abs=1e-6))


def test_wilson(published):
    got = {r.group: (r.ci_low, r.ci_high) for r in X.wilson_intervals(published).collect()}
    assert got["control"] == (pytest.approx(0.102497, abs=1e-6), pytest.approx(0.111055, abs=1e-6))
    assert got["treatment"] == (pytest.approx(0.117635, abs=1e-6), pytest.approx(0.126710, abs=1e-6))


def test_power_and_sample_size(published):
    p = X.achieved_power(published).first()
    assert p.effect_h == pytest.approx(0.048408, abs=1e-6)
    assert p.power == pytest.approx(0.998017, abs=1e-6)
    assert X.required_sample_size(published).first().n_per_arm == pytest.approx(6698.85, abs=0.01)


def test_student_t_p(spark):
    got = spark.range(1).select(stats.student_t_two_sided_p(F.lit(2.0), F.lit(10.0))).first()[0]
    assert got == pytest.approx(0.073388, abs=1e-6)


def test_swapping_arms_negates_z_keeps_p(published):
    swapped = published.withColumn(
        "group", F.when(F.col("group") == "control", "treatment").otherwise("control"))
    a, b = X.conversion_ztest(published).first(), X.conversion_ztest(swapped).first()
    assert a.z == pytest.approx(-b.z) and a.p_value == pytest.approx(b.p_value)


def test_missing_arm_gives_nulls_and_no_ship(published):
    only_c = published.where(F.col("group") == "control")
    assert X.conversion_ztest(only_c).first().z is None
    assert X.ship_decision(only_c).first().ship is False


def test_welch_matches_python(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/experiment_sessions.parquet")
    rows = [(r.group, float(r.revenue)) for r in df.select("group", "revenue").collect()]
    arms = {g: [v for gg, v in rows if gg == g] for g in ("control", "treatment")}
    m = {g: sum(v) / len(v) for g, v in arms.items()}
    var = {g: sum((x - m[g]) ** 2 for x in v) / (len(v) - 1) for g, v in arms.items()}
    se = math.sqrt(sum(var[g] / len(arms[g]) for g in arms))
    got = P.revenue_welch_test(spark, sf_dir).first()
    assert got.t == pytest.approx((m["treatment"] - m["control"]) / se, rel=1e-9)


def test_daily_cumulative_sizes_never_decrease(spark, sf_dir):
    rows = P.experiment_daily_cumulative(spark, sf_dir).orderBy("date").collect()
    assert all(a.n_c <= b.n_c and a.n_t <= b.n_t for a, b in zip(rows, rows[1:]))
    last = rows[-1]
    srm = P.sample_ratio_check(spark, sf_dir).first()
    assert (last.n_c, last.n_t) == (srm.n_c, srm.n_t)


def test_readout_row_agrees_with_single_tests(spark, sf_dir):
    r = P.experiment_readout(spark, sf_dir).first()
    assert r.z == pytest.approx(P.conversion_ztest(spark, sf_dir).first().z)
    assert r.ship == P.ship_decision(spark, sf_dir).first().ship


def test_by_columns_analyse_segments_in_one_pass(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/experiment_sessions.parquet")
    per_device = {r.device: r for r in X.conversion_ztest(df.where(F.col("device").isNotNull()),
                                                          by=["device"]).collect()}
    for dev, r in per_device.items():
        alone = X.conversion_ztest(df.where(F.col("device") == dev)).first()
        assert r.z == pytest.approx(alone.z) and r.p_value == pytest.approx(alone.p_value)
    ship = X.ship_decision(df, by=["device"]).collect()
    assert len(ship) == df.select("device").distinct().count()


def test_readout_writes_device_table(spark, sf_dir, tmp_path):
    P.experiment_readout(spark, sf_dir, out_dir=str(tmp_path))
    written = spark.read.parquet(f"{latest(spark, str(tmp_path))}/device_segments")
    assert_same_rows(written.collect(), P.device_segment_lift(spark, sf_dir).collect())
