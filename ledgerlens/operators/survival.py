"""How long subscribers stay, counting those who are still there correctly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.newton import minimise

#: Tied events are worked through in blocks of this size.
TIES_AT_ONCE = 1 << 20


def survival_curves(df: DataFrame, by: str, duration: str, ended: str) -> DataFrame:
    """Kaplan-Meier curve of each ``by`` group, one row per duration that occurs.

    ``duration`` is in whole months, or other steps of which there are few:
    rows are summed per step first, so that running sums see one row per step.
    ``ended`` is true where the end was observed, false where it is still to
    come.  The standard error is Greenwood's, NULL once nobody is left.
    """
    steps = df.groupBy(by, duration).agg(F.count(F.lit(1)).alias("_n"), F.count_if(ended).alias("churned"))
    later = Window.partitionBy(by).orderBy(F.desc(duration))
    so_far = Window.partitionBy(by).orderBy(duration)
    risk = steps.withColumn("at_risk", F.sum("_n").over(later))
    gone, left = F.col("churned"), F.col("at_risk") - F.col("churned")
    # logarithms turn the running product into a sum; a step that everyone leaves at ends the curve
    curve = risk.select(by, duration, "at_risk", "churned", F.max(left == 0).over(so_far).alias("_over"),
                        F.sum(F.when(left > 0, F.log(left / F.col("at_risk")))).over(so_far).alias("_log"),
                        F.sum(F.when(left > 0, gone / (F.col("at_risk") * left))).over(so_far).alias("_spread"))
    survival = F.when(F.col("_over"), 0.0).otherwise(F.exp("_log"))
    return curve.select(by, duration, "at_risk", "churned", survival.alias("survival"),
                        F.when(~F.col("_over"), survival * F.sqrt("_spread")).alias("std_error"))


def _risk_sums(rows: DataFrame, point: np.ndarray) -> dict[tuple[int, bool], np.ndarray]:
    """For each duration, with and without an observed end: rows, and sums of risk, risk * x, risk * x * x and x.

    Risk is ``exp(point . x)``.  Every task adds up its own rows.
    """
    size = len(point)
    width = 2 + 2 * size + size * size

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, bool], np.ndarray] = {}
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, size)
            risk = np.exp(x @ point)
            steps = batch["step"].to_numpy() * 2 + batch["ended"].to_numpy(zero_copy_only=False)
            for step in np.unique(steps):
                x_in, risk_in = x[steps == step], risk[steps == step]
                weighted = x_in * risk_in[:, None]
                found = np.concatenate([[len(x_in), risk_in.sum()], weighted.sum(0), (weighted.T @ x_in).ravel(), x_in.sum(0)])
                key = (int(step) // 2, bool(step % 2))
                sums[key] = sums.get(key, 0) + found
        for (step, ended), found in sums.items():
            yield pa.RecordBatch.from_pydict({"step": np.full(width, step), "ended": np.full(width, ended),
                                              "at": np.arange(width, dtype=np.int32), "value": found})

    out: dict[tuple[int, bool], np.ndarray] = {}
    added = rows.mapInArrow(add_up, "step long, ended boolean, at int, value double")
    for step, ended, at, value in added.groupBy("step", "ended", "at").agg(F.sum("value")).collect():
        out.setdefault((step, ended), np.zeros(width))[at] = value
    return out


def _partial_likelihood(sums: dict[tuple[int, bool], np.ndarray], point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log partial likelihood with its slope and curvature; ties by Efron's method."""
    size = len(point)
    split = lambda s: (s[1], s[2:2 + size], s[2 + size:2 + size + size * size].reshape(size, size))
    loss, slope, curve = 0.0, np.zeros(size), np.zeros((size, size))
    at_risk = np.zeros(2 + 2 * size + size * size)
    for step in sorted({step for step, _ in sums}, reverse=True):
        at_risk = at_risk + sums.get((step, True), 0) + sums.get((step, False), 0)
        if (step, True) not in sums:
            continue
        ended = sums[step, True]
        (r0, r1, r2), (e0, e1, e2), events = split(at_risk), split(ended), int(ended[0])
        loss -= ended[-size:] @ point
        slope -= ended[-size:]
        # the k-th of the tied events leaves a share of k / events of them out of those at risk
        for start in range(0, events, TIES_AT_ONCE):
            out = np.arange(start, min(events, start + TIES_AT_ONCE)) / events
            left = r0 - out * e0
            loss += np.log(left).sum()
            slope += r1 * (1 / left).sum() - e1 * (out / left).sum()
            mixed = np.outer(r1, e1) * (out / left**2).sum()
            curve += (r2 * (1 / left).sum() - e2 * (out / left).sum() - np.outer(r1, r1) * (1 / left**2).sum()
                      + mixed + mixed.T - np.outer(e1, e1) * (out**2 / left**2).sum())
    return loss, slope, curve


def hazard_ratios(df: DataFrame, features: dict[str, Column], duration: str, ended: str, penalty: float = 1.0) -> DataFrame:
    """Cox model: how much each feature raises the chance to leave next, among all who are still there.

    One row per feature with its coefficient, hazard ratio and standard error.
    The penalty is ``0.5 * penalty * |b|^2``.  ``duration`` is in whole months,
    or other steps of which there are few, since sums per step reach the
    driver; features are numbers without NULLs.
    """
    rows = df.select(F.col(duration).cast("long").alias("step"), F.col(ended).alias("ended"),
                     F.array(*[c.cast("double") for c in features.values()]).alias("x"))

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _partial_likelihood(_risk_sums(rows, point), point)
        return loss + 0.5 * penalty * point @ point, slope + penalty * point, curve + penalty * np.eye(len(point))

    found, curve = minimise(evaluate, len(features))
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    return df.sparkSession.createDataFrame(
        [(name, float(b), float(np.exp(b)), float(e)) for name, b, e in zip(features, found, errors)],
        "feature string, coef double, hazard_ratio double, std_error double")
