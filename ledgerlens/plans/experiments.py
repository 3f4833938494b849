"""Experiment analysis jobs over ``experiment_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import experiments as X
from ledgerlens.session import run_folder
from ledgerlens.sources.snapshots import new_snapshot, publish
from ledgerlens.sources.tables import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_sessions")


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, conversions, conversion rate and revenue per user for each arm."""
    return X.experiment_arm_summary(_sessions(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of the arm sizes against an even split."""
    return X.sample_ratio_check(_sessions(spark, data_dir))


def conversion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of treatment against control."""
    return X.conversion_ztest(_sessions(spark, data_dir))


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and relative lift with an unpooled 95% interval."""
    return X.conversion_lift(_sessions(spark, data_dir))


def wilson_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilson 95% interval of each arm's conversion rate."""
    return X.wilson_intervals(_sessions(spark, data_dir))


def wald_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's rate with its normal-approximation error margin, for error bars."""
    return X.wald_margins(_sessions(spark, data_dir))


def revenue_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of revenue per session, zeros included."""
    return X.revenue_welch_test(_sessions(spark, data_dir))


def achieved_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power of the conversion test at the observed effect size."""
    return X.achieved_power(_sessions(spark, data_dir))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm sample size for 80% power at the observed effect size."""
    return X.required_sample_size(_sessions(spark, data_dir))


def device_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift and z-test p-value within each device (no multiple-testing correction)."""
    return X.segment_lift(_sessions(spark, data_dir), "device")


def ship_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship or hold, from significance, the lift interval and power."""
    return X.ship_decision(_sessions(spark, data_dir))


def experiment_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm sizes, rates, z and p using all sessions up to each day."""
    return X.daily_cumulative(_sessions(spark, data_dir))


def experiment_readout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole readout row; the per-device table is written beside it.

    The device table goes to ``device_segments`` in a new snapshot of ``out_dir``
    (default: a fresh folder under the session's shared checkpoint folder) as Parquet.
    """
    sessions = _sessions(spark, data_dir)
    out = new_snapshot(spark, out_dir or run_folder(spark, "experiment_readout"))
    X.segment_lift(sessions, "device").write.parquet(f"{out}/device_segments")
    publish(spark, out)
    return X.experiment_readout(sessions)


def experiment_srm_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio check per session day, to catch assignment drift."""
    return X.daily_sample_ratio(_sessions(spark, data_dir))


def user_level_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole readout with one observation per user: sessions of one user are not independent."""
    return X.user_level_readout(_sessions(spark, data_dir))


def always_valid_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readout that may be checked every day and stopped at any time."""
    return X.always_valid_monitor(_sessions(spark, data_dir))


def revenue_lift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative revenue lift with intervals from resampling whole users."""
    return X.revenue_lift_bootstrap(_sessions(spark, data_dir))
