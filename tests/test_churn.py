"""Churn jobs: DuckDB for the split and summaries, brute force for the model and ROC."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import churn as M
from ledgerlens.plans import churn as P
from ledgerlens.sources.snapshots import latest


def test_split_sizes_largest_remainder():
    assert M.split_sizes({0: 5, 1: 2}) == {0: 1, 1: 1}
    sizes = M.split_sizes({0: 70, 1: 30})
    assert sum(sizes.values()) == 25 and sizes == {0: 18, 1: 7}


def test_split_matches_window(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/subscribers.parquet")
    for rows in (df, df.union(df.limit(1)), df.limit(1), df.limit(0), df.where("churn = 'Yes'")):
        a = M.stratified_split(rows.repartition(20)).select("customer_id", "split").collect()
        labelled = M.with_label(rows)
        tests = M.split_sizes({r[0]: r[1] for r in labelled.groupBy("churn_flag").count().collect()}) if rows.count() else {}
        place = F.row_number().over(Window.partitionBy("churn_flag").orderBy(M.split_hash(F.col("customer_id")), "customer_id"))
        b = [(r.customer_id, "test" if r.place <= tests[r.churn_flag] else "train")
             for r in labelled.withColumn("place", place).collect()]
        assert sorted(a) == sorted(b)


def test_model_matches_newton_solve(spark, small_dir):
    split = P._split(spark, small_dir)
    train = P._train(split)
    model = M.fit_churn_model(train)
    names = model.encoding.feature_names()
    rows = train.select("churn_flag", *model.encoding.feature_columns()).collect()
    y = np.array([r[0] for r in rows], float)
    X = np.hstack([np.ones((len(y), 1)), np.array([list(r[1:]) for r in rows], float)])
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (w * (p - y))
        g[1:] += b[1:]
        H = (X * (w * p * (1 - p))[:, None]).T @ X
        H[1:, 1:] += np.eye(len(b) - 1)
        step = np.linalg.solve(H, g)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    got = np.array([model.intercept] + [model.coefficients[n] for n in names])
    assert np.all((np.abs(got - b) <= 1e-6) | (np.abs(got - b) <= 1e-4 * np.abs(b)))


def test_unseen_and_dropped_levels_encode_as_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    enc = M.Encoding({}, {}, {"v": [r.level for r in M.one_hot_levels(train, ["v"]).collect()]})
    test = spark.createDataFrame([(0, "a"), (1, "b"), (2, "z")], "i int, v string")
    got = [tuple(r[1:]) for r in test.select("i", *enc.feature_columns()).orderBy("i").collect()]
    assert got == [(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]


def _scored(spark, labels, scores):
    return spark.createDataFrame([(str(i), int(y), float(s), int(s >= 0.5))
                                  for i, (y, s) in enumerate(zip(labels, scores))],
                                 "customer_id string, churn_flag int, probability double, prediction int")


def test_auc_ties_count_half(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert M.roc_auc(s).first().roc_auc == pytest.approx(0.875)
    assert M.roc_auc(s, ranges=5).first().roc_auc == pytest.approx(0.875)


def test_threshold_half_predicts_churn(spark):
    enc = M.Encoding({}, {}, {})
    model = M.ChurnModel(enc, 0.0, {})
    df = spark.createDataFrame([("c1", "No")], "customer_id string, churn string")
    assert M.score(model, df).first().prediction == 1


def _brute_roc(labels, scores):
    P_, N_ = sum(labels), len(labels) - sum(labels)
    pts = []
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for y, x in zip(labels, scores) if x >= s and y == 1)
        fp = sum(1 for y, x in zip(labels, scores) if x >= s and y == 0)
        pts.append((s, tp, fp))
    keep = [0] + [i for i in range(1, len(pts) - 1)
                  if pts[i + 1][1] - 2 * pts[i][1] + pts[i - 1][1] != 0
                  or pts[i + 1][2] - 2 * pts[i][2] + pts[i - 1][2] != 0] + [len(pts) - 1]
    return [(1, float("inf"), 0.0, 0.0)] + [
        (k + 2, pts[i][0], pts[i][2] / N_, pts[i][1] / P_) for k, i in enumerate(keep)]


def test_roc_curve_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    labels = list(rng.integers(0, 2, 300))
    scores = [round(float(x), 2) for x in rng.random(300)]
    s = _scored(spark, labels, scores)
    want = _brute_roc(labels, scores)
    for kw in ({}, {"ranges": 7}, {"ranges": 1}):
        got = [tuple(r) for r in M.roc_curve(s, **kw).orderBy("point").collect()]
        assert got == want


def test_training_job_summary(spark, sf_dir, tmp_path):
    r = P.churn_model_training(spark, sf_dir, str(tmp_path / "run")).first()
    assert r.rows == r.train_rows + r.test_rows
    assert r.roc_auc > 0.70
    drivers = spark.read.parquet(f"{latest(spark, str(tmp_path / 'run'))}/drivers")
    assert drivers.where(F.col("feature") == "intercept").count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_histogram_matches_numpy(spark, request, folder):
    import pandas as pd
    d = request.getfixturevalue(folder)
    pdf = pd.read_parquet(f"{d}/subscribers.parquet")
    pdf["flag"] = (pdf["churn"] == "Yes").astype(int)
    got = {(r.churn_flag, r.bin): r for r in P.tenure_histogram_by_class(spark, d).collect()}
    for flag, part in pdf.groupby("flag"):
        vals = part["tenure_months"].dropna().to_numpy(float)
        lo, hi = vals.min(), vals.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(vals, bins=24, range=(lo, hi))
        for b in range(24):
            r = got[(flag, b + 1)]
            assert r["count"] == counts[b]
            assert r.bin_low == pytest.approx(edges[b], abs=1e-9)
            assert r.bin_high == pytest.approx(edges[b + 1], abs=1e-9)


def test_report_and_matrix_match_brute_force(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 200)
    p = rng.random(200)
    s = _scored(spark, list(y), list(p))
    cm = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(s).collect()}
    pred = (p >= 0.5).astype(int)
    for a in (0, 1):
        for b in (0, 1):
            assert cm[(a, b)] == int(((y == a) & (pred == b)).sum())
    rep = {r.class_label: r for r in M.classification_report(M.confusion_matrix(s)).collect()}
    for k, label in ((0, "Retained"), (1, "Churned")):
        tp = ((y == k) & (pred == k)).sum()
        prec, rec = tp / (pred == k).sum(), tp / (y == k).sum()
        assert rep[label].precision == pytest.approx(prec)
        assert rep[label].recall == pytest.approx(rec)
        assert rep[label].f1 == pytest.approx(2 * prec * rec / (prec + rec))
    assert rep["accuracy"].f1 == pytest.approx((y == pred).mean())
    assert rep["macro avg"].recall == pytest.approx((rep["Retained"].recall + rep["Churned"].recall) / 2)


def test_driver_tables_by_position(spark):
    coefs = spark.createDataFrame([("intercept", 9.0)] + [(f"f{i}", float(c)) for i, c in
                                                          enumerate([3, -1, 0.5, -2, 2, 0, 1])],
                                  "feature string, coef double")
    ratios = M.odds_ratios(coefs)
    top = {(r.direction, r.rank): r.feature for r in M.top_drivers(ratios, 5).collect()}
    assert [top[("increases", i)] for i in range(1, 6)] == ["f0", "f4", "f6", "f2", "f5"]
    assert [top[("decreases", i)] for i in range(1, 6)] == ["f3", "f1", "f5", "f2", "f6"]
    ext = [r.feature for r in M.extreme_drivers(ratios, 6).collect()]
    assert sorted(ext) == sorted(["f3", "f1", "f5", "f2", "f6", "f4"] + ["f1", "f5", "f2", "f6", "f4", "f0"])


def test_saved_model_scores_subscribers_without_refitting(spark, small_dir, tmp_path):
    summary = P.churn_model_training(spark, small_dir, str(tmp_path)).first()
    got = {r.customer_id: r for r in P.score_subscribers(spark, small_dir, str(tmp_path)).collect()}
    held_out = P.churn_scoring(spark, small_dir).collect()
    assert len(held_out) == summary.test_rows
    for r in held_out:
        assert got[r.customer_id].probability == pytest.approx(r.probability, abs=1e-6)
    assert spark.read.parquet(f"{latest(spark, str(tmp_path))}/summary").count() == 1


def test_saved_model_scores_active_subscribers(spark, small_dir, tmp_path):
    rows = P.saved_churn_model_scoring(spark, small_dir, str(tmp_path)).collect()
    table = spark.read.parquet(f"{small_dir}/subscribers.parquet")
    active = {r.customer_id for r in table.collect() if r.churn != "Yes"}
    assert {r.customer_id for r in rows} == active and len(rows) == len(active)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)
    held_out = {r.customer_id: r.probability for r in P.churn_scoring(spark, small_dir).collect()}
    assert all(r.probability == pytest.approx(held_out[r.customer_id], rel=1e-3) for r in rows if r.customer_id in held_out)


def test_histogram_keeps_edges_in_their_bin(spark):
    df = spark.createDataFrame([("Yes", 1 + i) for i in range(57)], "churn string, tenure_months int")
    bins = {r.bin: r["count"] for r in M.histogram_by_class(df).collect()}
    assert [bins[b] for b in range(1, 25)] == [sum(b - 1 == min(23, i * 24 // 56) for i in range(57)) for b in range(1, 25)]
