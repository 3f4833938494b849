"""Two-arm conversion experiment analysis.

One distributed pass (a conditional aggregate, optionally grouped by
segment columns ``by``) yields each arm's sufficient statistics: row count,
non-null users, conversions, revenue sum and sum of squares.  Every test is
then Column arithmetic over that small result, so the session log is scanned
once however many tests are reported, and the same code analyses one
experiment or thousands of segments.

Arms are rows whose ``group`` is exactly ``control`` or ``treatment``.  ``n``
counts rows with a user id, while rates and revenue means are over all rows
of the arm.  A missing arm makes every statistic that needs it NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import (Z_975, chi2_1df_sf, normal_two_sided_p,
                                        power_root, power_two_sided, student_t_two_sided_p)

CONTROL, TREATMENT = "control", "treatment"
ARMS = {"c": CONTROL, "t": TREATMENT}
WALD_Z = 1.96
ALPHA = 0.05


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _sqrt(x: Column) -> Column:
    """Square root, NULL (not NaN) where the argument is negative."""
    return F.when(x >= 0, F.sqrt(x))


def arms_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("group").isin(CONTROL, TREATMENT))


def arm_statistics(df: DataFrame, by: Sequence[str] = (), arms_first: bool = True) -> DataFrame:
    """Per-arm sufficient statistics side by side, one row per ``by`` group.

    Columns per arm ``a`` in ``c``/``t``: ``k_a`` rows, ``n_a`` rows with a
    user id (NULL when the arm is absent), ``x_a`` conversions, ``rate_a``
    mean conversion over all rows, ``mean_a`` and ``var_a`` (sample variance)
    of revenue.
    """
    aggs = []
    for a, g in ARMS.items():
        inarm = F.col("group") == g
        rev = F.col("revenue").cast("double")
        aggs += [
            F.count(F.when(inarm, F.lit(1))).alias(f"k_{a}"),
            F.count(F.when(inarm, F.col("user_id"))).alias(f"_n_{a}"),
            F.sum(F.when(inarm, F.col("converted"))).cast("long").alias(f"x_{a}"),
            F.sum(F.when(inarm, F.col("revenue"))).alias(f"_rs_{a}"),
            F.var_samp(F.when(inarm, rev)).alias(f"var_{a}"),
        ]
    base = arms_only(df) if arms_first else df
    s = base.groupBy(*by).agg(*aggs) if by else base.agg(*aggs)
    cols = [F.col(b) for b in by]
    for a in ARMS:
        k = F.col(f"k_{a}")
        cols += [k, F.when(k > 0, F.col(f"_n_{a}")).alias(f"n_{a}"), F.col(f"x_{a}"),
                 _div(F.col(f"x_{a}"), k).alias(f"rate_{a}"),
                 _div(F.col(f"_rs_{a}"), k).alias(f"mean_{a}"), F.col(f"var_{a}")]
    return s.select(*cols)


def pooled_z(x_c: Column, n_c: Column, x_t: Column, n_t: Column) -> Column:
    """Pooled two-proportion z statistic of treatment against control."""
    q_c, q_t = _div(x_c, n_c), _div(x_t, n_t)
    q = _div(x_c + x_t, n_c + n_t)
    se = _sqrt(q * (1 - q) * (_div(F.lit(1), n_t) + _div(F.lit(1), n_c)))
    return F.try_divide(q_t - q_c, se)


def experiment_arm_summary(df: DataFrame) -> DataFrame:
    """Users (non-null ids), conversions, conversion rate, revenue per user, per arm."""
    return arms_only(df).groupBy("group").agg(
        F.count("user_id").alias("users"),
        F.sum("converted").cast("long").alias("conversions"),
        _div(F.sum("converted"), F.count(F.lit(1))).alias("conv_rate"),
        _div(F.sum("revenue"), F.count(F.lit(1))).alias("rev_per_user"))


def srm_columns() -> list[Column]:
    n_c, n_t = F.col("n_c"), F.col("n_t")
    gap = (n_t - n_c).cast("double")  # its square can exceed a long
    chi2 = _div(gap * gap, n_t + n_c)
    p = chi2_1df_sf(chi2)
    return [n_c, n_t, chi2.alias("chi2"), p.alias("p_value"), (p > 0.01).alias("srm_ok")]


def ztest_columns(alpha: float = ALPHA) -> list[Column]:
    z = pooled_z(F.col("x_c"), F.col("n_c"), F.col("x_t"), F.col("n_t"))
    p = normal_two_sided_p(z)
    return [z.alias("z"), p.alias("p_value"), (p < alpha).alias("significant")]


def lift_columns() -> list[Column]:
    rc, rt = F.col("rate_c"), F.col("rate_t")
    abs_lift = rt - rc
    se = _sqrt(_div(rc * (1 - rc), F.col("n_c")) + _div(rt * (1 - rt), F.col("n_t")))
    return [abs_lift.alias("abs_lift"), F.try_divide(abs_lift, rc).alias("rel_lift"),
            se.alias("se"), (abs_lift - WALD_Z * se).alias("ci_low"),
            (abs_lift + WALD_Z * se).alias("ci_high")]


def welch_columns(alpha: float = ALPHA) -> list[Column]:
    v_c = _div(F.col("var_c"), F.col("k_c"))
    v_t = _div(F.col("var_t"), F.col("k_t"))
    lift = F.col("mean_t") - F.col("mean_c")
    t = F.try_divide(lift, F.sqrt(v_t + v_c))
    dof = F.try_divide((v_t + v_c) * (v_t + v_c),
                       _div(v_t * v_t, F.col("k_t") - 1) + _div(v_c * v_c, F.col("k_c") - 1))
    p = student_t_two_sided_p(t, dof)
    return [F.col("mean_c"), F.col("mean_t"), lift.alias("lift"), t.alias("t"),
            dof.alias("dof"), p.alias("p_value"), (p < alpha).alias("significant")]


def effect_h() -> Column:
    """Cohen's h between the arms' conversion rates."""
    return F.abs(2 * F.asin(F.sqrt(F.col("rate_t"))) - 2 * F.asin(F.sqrt(F.col("rate_c"))))


def power_columns(z: float = Z_975) -> list[Column]:
    h = effect_h()
    n_c, n_t = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    d = h * F.sqrt(F.try_divide(n_c * n_t, n_c + n_t))
    power = power_two_sided(d, z)
    return [h.alias("effect_h"), power.alias("power"), (power >= 0.8).alias("well_powered")]


def sample_size_columns(power: float = 0.8, z: float = Z_975) -> list[Column]:
    h = effect_h()
    d_star = power_root(power, z)
    return [h.alias("effect_h"),
            F.when(h != 0, 2 * F.pow(F.lit(d_star) / h, 2)).alias("n_per_arm")]


def _by_cols(by: Sequence[str]) -> list[Column]:
    return [F.col(b) for b in by]


def sample_ratio_check(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *srm_columns())


def conversion_ztest(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *ztest_columns())


def conversion_lift(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *lift_columns())


def revenue_welch_test(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *welch_columns())


def achieved_power(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *power_columns())


def required_sample_size(df: DataFrame, power: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    return arm_statistics(df, by).select(*_by_cols(by), *sample_size_columns(power))


def _per_arm(df: DataFrame) -> DataFrame:
    """Per-arm rows: group, n (non-null ids), conversions, rate."""
    return arms_only(df).groupBy("group").agg(
        F.count("user_id").alias("n"), F.sum("converted").alias("x"),
        _div(F.sum("converted"), F.count(F.lit(1))).alias("rate"))


def wilson_intervals(df: DataFrame, z: float = Z_975) -> DataFrame:
    """Wilson score interval of each arm's conversions / users."""
    a = _per_arm(df)
    n = F.col("n").cast("double")
    p = _div(F.col("x"), F.col("n"))
    z2 = z * z
    center = p + F.try_divide(F.lit(z2), 2 * n)
    half = z * _sqrt(F.try_divide(p * (1 - p), n) + F.try_divide(F.lit(z2), 4 * n * n))
    den = 1 + F.try_divide(F.lit(z2), n)
    return a.select("group", F.col("rate"), ((center - half) / den).alias("ci_low"),
                    ((center + half) / den).alias("ci_high"))


def wald_margins(df: DataFrame) -> DataFrame:
    """Each arm's rate with its normal-approximation 95% error margin."""
    a = _per_arm(df)
    r = F.col("rate")
    return a.select("group", r, (WALD_Z * _sqrt(_div(r * (1 - r), F.col("n")))).alias("margin"))


def segment_lift(df: DataFrame, segment: str = "device") -> DataFrame:
    """Per segment: arm conversion rates, lift and pooled z-test p (uncorrected).

    Within a segment ``n`` is the arm's row count.
    """
    s = arm_statistics(df.where(F.col(segment).isNotNull()), by=[segment])
    z = pooled_z(F.col("x_c"), F.col("k_c"), F.col("x_t"), F.col("k_t"))
    return s.select(segment, F.col("rate_c").alias("control"), F.col("rate_t").alias("treatment"),
                    (F.col("rate_t") - F.col("rate_c")).alias("abs_lift"),
                    normal_two_sided_p(z).alias("p_value"))


def _decision(p_value: Column, ci_low: Column, power: Column, alpha: float = ALPHA) -> Column:
    return F.coalesce((p_value < alpha) & (ci_low > 0) & (power >= 0.8), F.lit(False))


def _readout_row(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every test over one statistics row, under unambiguous names."""
    srm, zt, lift = srm_columns(), ztest_columns(), lift_columns()
    welch, power, size = welch_columns(), power_columns(), sample_size_columns()
    return stats.select(
        *_by_cols(by), "n_c", "n_t", srm[3].alias("srm_p"), srm[4].alias("srm_ok"), "rate_c", "rate_t",
        lift[0], lift[3], lift[4], zt[0], zt[1].alias("p_value"),
        welch[5].alias("revenue_p"), power[1], size[1])


def user_level_readout(df: DataFrame) -> DataFrame:
    """The whole readout with one observation per user, in one row.

    Repeated rows count once.  Users seen in both arms are counted in
    ``mixed_users`` and enter no test; an arm without users has size 0.
    """
    users = arms_only(df.dropDuplicates()).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("group").alias("group"), (F.min("group") != F.max("group")).alias("mixed"),
        F.max((F.col("converted") == 1).cast("int")).alias("converted"), F.sum("revenue").alias("revenue"))
    mixed = users.agg(F.count_if("mixed")).scalar()
    stats = arm_statistics(users.where("NOT mixed")).fillna(0, ["n_c", "n_t"])
    srm, zt, lift, welch, power = srm_columns(), ztest_columns(), lift_columns(), welch_columns(), power_columns()
    row = stats.select("n_c", "n_t", mixed.alias("mixed_users"), srm[3].alias("srm_p"), "rate_c", "rate_t", lift[0],
                       lift[3], lift[4], zt[0], zt[1], welch[2].alias("revenue_lift"), welch[5].alias("revenue_p"), power[1])
    return row.withColumn("ship", _decision(F.col("p_value"), F.col("ci_low"), F.col("power")))


def ship_decision(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ship when significant, the lift interval is above 0 and power >= 0.8.

    The revenue test and the sample-ratio check are reported alongside but do
    not enter the rule.
    """
    r = _readout_row(arm_statistics(df, by), by)
    return r.select(*_by_cols(by), "p_value", "ci_low", "power", "revenue_p", "srm_ok",
                    _decision(F.col("p_value"), F.col("ci_low"), F.col("power")).alias("ship"))


def experiment_readout(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The whole readout in one row (per ``by`` group), from one statistics row."""
    r = _readout_row(arm_statistics(df, by), by)
    return r.select(*_by_cols(by), "n_c", "n_t", "srm_p", "rate_c", "rate_t", "abs_lift", "ci_low",
                    "ci_high", "z", "p_value", "revenue_p", "power", "n_per_arm",
                    _decision(F.col("p_value"), F.col("ci_low"), F.col("power")).alias("ship"))


def daily_cumulative(df: DataFrame) -> DataFrame:
    """Arm sizes, rates, z and p using all sessions up to each date.

    Sessions are aggregated per date first; the running sums are a window
    over one row per date.
    """
    daily = arm_statistics(df.where(F.col("date").isNotNull()), by=["date"], arms_first=False)
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = daily.select(
        "date",
        *[F.sum(F.coalesce(F.col(f"{m}_{a}"), F.lit(0))).over(w).alias(f"{m}_{a}")
          for a in ARMS for m in ("k", "x")],
        *[F.sum(F.coalesce(F.col(f"n_{a}"), F.lit(0))).over(w).alias(f"n_{a}") for a in ARMS])
    z = pooled_z(F.col("x_c"), F.col("n_c"), F.col("x_t"), F.col("n_t"))
    return c.select("date", "n_c", "n_t", _div(F.col("x_c"), F.col("k_c")).alias("rate_c"),
                    _div(F.col("x_t"), F.col("k_t")).alias("rate_t"), z.alias("z"),
                    normal_two_sided_p(z).alias("p_value"))


def daily_sample_ratio(df: DataFrame) -> DataFrame:
    """Sample-ratio check per session day, to catch assignment drift early."""
    s = arm_statistics(df.where(F.col("date").isNotNull()), by=["date"])
    return s.select("date", *srm_columns())


#: Prior variance of the lift: how large effects are looked for.  It sets where the
#: always-valid interval is tightest, not whether it holds.
LIFT_VARIANCE = 0.0001


def first_day_users(df: DataFrame) -> DataFrame:
    """One row per user (``date``, ``group``, ``converted``), from the user's first day only.

    Later sessions never change it, so each user is one observation, made
    once.  Users seen in both arms on their first day are left out.
    """
    days = arms_only(df).where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.min("group").alias("group"), F.max("group").alias("_last"), F.max("converted").alias("converted"))
    first = days.groupBy("user_id").agg(F.min_by(F.struct("date", "group", "_last", "converted"), "date").alias("d"))
    return first.select("d.*").where(F.col("group") == F.col("_last")).drop("_last")


def always_valid_monitor(df: DataFrame, alpha: float = ALPHA, lift_variance: float = LIFT_VARIANCE) -> DataFrame:
    """Daily lift with an interval and p-value that hold at every look together.

    A fixed-sample test read every day raises false alarms far more often than
    ``alpha``.  Here the likelihood ratio is mixed over normally distributed
    lifts (variance ``lift_variance``); it exceeds ``1 / alpha`` on any day with
    probability ``alpha`` at most if there is no effect.  So the test may be
    checked daily and stopped at will.  One row per date with sessions.
    """
    kept = arms_only(df).where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    users = first_day_users(df).groupBy("date").agg(*[
        f(F.when(F.col("group") == g, c)).alias(f"{name}_{a}") for a, g in ARMS.items()
        for name, f, c in (("n", F.count, F.lit(1)), ("x", F.sum, F.col("converted")))])
    daily = kept.select("date").distinct().join(users, "date", "left")
    # one row per day from here on
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = daily.select("date", *[F.coalesce(F.sum(f"{m}_{a}").over(so_far), F.lit(0)).cast("long").alias(f"{m}_{a}")
                                  for m in "nx" for a in ARMS])
    rates = sums.select("date", "n_c", "n_t", *[_div(F.col(f"x_{a}"), F.col(f"n_{a}")).alias(f"rate_{a}") for a in ARMS])
    lift = F.col("rate_t") - F.col("rate_c")
    variance = sum(_div(F.col(f"rate_{a}") * (1 - F.col(f"rate_{a}")), F.col(f"n_{a}")) for a in ARMS)
    rates = rates.select("*", lift.alias("lift"), F.when(variance > 0, variance).alias("_v"))
    v, w = F.col("_v"), F.lit(lift_variance)
    reach = F.sqrt(v * (v + w) / w * F.log((v + w) / (alpha**2 * v)))
    evidence = F.sqrt((v + w) / v) * F.exp(-w * F.col("lift") ** 2 / (2 * v * (v + w)))
    return rates.select("date", "n_c", "n_t", "rate_c", "rate_t", "lift", (F.col("lift") - reach).alias("ci_low"),
                        (F.col("lift") + reach).alias("ci_high"),
                        F.least(F.lit(1.0), F.min(evidence).over(so_far)).alias("p_value"))


#: Revenue metrics: what a group's revenue is divided by.
REVENUE_PER = {"revenue_per_user": "users", "revenue_per_session": "sessions", "revenue_per_conversion": "conversions"}
#: Chance of entering a resample at most 0, 1, 2, ... times: Poisson with mean 1.
POISSON_1 = np.cumsum(np.exp(-1) / np.cumprod(np.maximum(np.arange(20.0), 1)))
_USERS_AT_ONCE = 2_000


def user_revenue(df: DataFrame) -> DataFrame:
    """Revenue in cents, sessions and conversions of each user seen in one arm only; repeated rows count once."""
    sessions = arms_only(df).where(F.col("user_id").isNotNull()).dropDuplicates()
    return sessions.groupBy("user_id").agg(
        F.min("group").alias("group"), F.max("group").alias("_last"),
        F.coalesce(F.sum((F.col("revenue") * 100).cast("long")), F.lit(0)).alias("cents"), F.lit(1).cast("long").alias("users"),
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted") == 1).alias("conversions")
    ).where(F.col("group") == F.col("_last")).drop("_last")


def resampled_sums(users: DataFrame, measures: Sequence[str], resamples: int, seed: int) -> np.ndarray:
    """Sums of whole-number ``measures`` per arm: of all users first, then of each resample.

    How often a user enters a resample is drawn from a hash of the user's id,
    so all resamples are made in one pass and come out the same on every run.
    Every task adds up its own users.
    """
    shape = (resamples + 1, len(ARMS), len(measures))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        turn = np.arange(resamples, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS_AT_ONCE):
                part = batch.slice(start, _USERS_AT_ONCE)
                bits = part["hash"].to_numpy().view(np.uint64)[:, None] + turn
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                    bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
                chance = ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
                times = np.searchsorted(POISSON_1, chance, "right")
                arm = part["arm"].to_numpy()
                values = np.stack([part[m].to_numpy() for m in measures], 1)
                for a in range(len(ARMS)):
                    total[0, a] += values[arm == a].sum(0)
                    total[1:, a] += times[arm == a].T @ values[arm == a]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    arm = F.when(F.col("group") == CONTROL, 0).otherwise(1)
    rows = users.select(F.xxhash64(F.lit(seed), "user_id").alias("hash"), arm.alias("arm"), *measures)
    found = np.zeros(shape, np.int64)
    for at, value in rows.mapInArrow(add_up, "at int, value long").groupBy("at").agg(F.sum("value")).collect():
        found.flat[at] = value
    return found


def revenue_lift_bootstrap(df: DataFrame, resamples: int = 2000, alpha: float = ALPHA, seed: int = 1) -> DataFrame:
    """Relative revenue lift per user, session and conversion, with intervals from resampling whole users.

    Sessions of one user are not independent, so a user enters a resample with
    all sessions or none.  A metric whose divisor is zero is NULL; resamples
    without a defined lift don't count.
    """
    sums = resampled_sums(user_revenue(df), ["cents", *REVENUE_PER.values()], resamples, seed)
    rows = []
    for i, metric in enumerate(REVENUE_PER, 1):
        with np.errstate(divide="ignore", invalid="ignore"):
            value = sums[..., 0] / 100 / sums[..., i]
            lift = value[:, 1] / value[:, 0] - 1
        known = lift[1:][np.isfinite(lift[1:])]
        bounds = np.quantile(known, [alpha / 2, 1 - alpha / 2]).tolist() if len(known) else [None, None]
        rows.append((metric, *[float(x) if np.isfinite(x) else None for x in (*value[0], lift[0])], *bounds))
    return df.sparkSession.createDataFrame(
        rows, "metric string, value_c double, value_t double, rel_lift double, ci_low double, ci_high double")
