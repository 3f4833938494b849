"""Experiment statistics recomputed row by row in pandas, on clean and odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from ledgerlens.plans import experiments as P


def _phi(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def _arms(df):
    a = df[df["group"].isin(["control", "treatment"])]
    out = {}
    for g, k in (("control", "c"), ("treatment", "t")):
        r = a[a["group"] == g]
        rev = r["revenue"].astype(float)
        out[k] = dict(k=len(r), n=int(r["user_id"].notna().sum()), x=int(r["converted"].sum()),
                      rate=r["converted"].mean(), mean=rev.mean(), var=rev.var(ddof=1))
    return out


def _z(xc, nc, xt, nt):
    q = (xc + xt) / (nc + nt)
    return (xt / nt - xc / nc) / math.sqrt(q * (1 - q) * (1 / nt + 1 / nc))


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_readout_matches_pandas(spark, folder):
    pdf = pd.read_parquet(f"{folder}/experiment_sessions.parquet")
    s = _arms(pdf)
    c, t = s["c"], s["t"]
    z = _z(c["x"], c["n"], t["x"], t["n"])
    se = math.sqrt(c["rate"] * (1 - c["rate"]) / c["n"] + t["rate"] * (1 - t["rate"]) / t["n"])
    h = abs(2 * math.asin(math.sqrt(t["rate"])) - 2 * math.asin(math.sqrt(c["rate"])))
    d = h * math.sqrt(c["n"] * t["n"] / (c["n"] + t["n"]))
    power = _phi(d - 1.959963984540054) + _phi(-d - 1.959963984540054)
    vt, vc = t["var"] / t["k"], c["var"] / c["k"]
    tt = (t["mean"] - c["mean"]) / math.sqrt(vt + vc)
    r = P.experiment_readout(spark, folder).first()
    assert (r.n_c, r.n_t) == (c["n"], t["n"])
    assert r.z == pytest.approx(z, rel=1e-9)
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6)
    assert r.ci_low == pytest.approx(t["rate"] - c["rate"] - 1.96 * se, rel=1e-9)
    assert r.power == pytest.approx(power, rel=1e-6)
    w = P.revenue_welch_test(spark, folder).first()
    assert w.t == pytest.approx(tt, rel=1e-9)
    chi2 = (t["n"] - c["n"]) ** 2 / (t["n"] + c["n"])
    assert P.sample_ratio_check(spark, folder).first().chi2 == pytest.approx(chi2, rel=1e-12)


def test_segments_match_pandas(spark, folder):
    pdf = pd.read_parquet(f"{folder}/experiment_sessions.parquet")
    pdf = pdf[pdf["device"].notna() & pdf["group"].isin(["control", "treatment"])]
    got = {r.device: r for r in P.device_segment_lift(spark, folder).collect()}
    assert set(got) == set(pdf["device"].unique())
    for dev, part in pdf.groupby("device"):
        c, t = part[part.group == "control"], part[part.group == "treatment"]
        z = _z(c.converted.sum(), len(c), t.converted.sum(), len(t))
        assert got[dev].abs_lift == pytest.approx(t.converted.mean() - c.converted.mean(), rel=1e-9)
        assert got[dev].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6)


def test_daily_cumulative_matches_pandas(spark, folder):
    pdf = pd.read_parquet(f"{folder}/experiment_sessions.parquet")
    got = {r.date: r for r in P.experiment_daily_cumulative(spark, folder).collect()}
    assert set(got) == set(pdf["date"].dropna().unique())
    for day in sorted(got)[::5]:
        s = _arms(pdf[pdf["date"] <= day])
        assert (got[day].n_c, got[day].n_t) == (s["c"]["n"], s["t"]["n"])
        assert got[day].rate_t == pytest.approx(s["t"]["rate"], rel=1e-12)


def test_daily_srm_matches_pandas(spark, folder):
    pdf = pd.read_parquet(f"{folder}/experiment_sessions.parquet")
    got = {r.date: r for r in P.experiment_srm_by_day(spark, folder).collect()}
    for day, part in pdf[pdf["date"].notna()].groupby("date"):
        s = _arms(part)
        nc, nt = s["c"]["n"], s["t"]["n"]
        if nc + nt == 0:
            continue
        chi2 = (nt - nc) ** 2 / (nt + nc)
        assert got[day].chi2 == pytest.approx(chi2, rel=1e-12)
        assert got[day].p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_user_level_readout(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = pd.read_parquet(f"{d}/experiment_sessions.parquet").drop_duplicates()
    rows = rows[rows["group"].isin(["control", "treatment"]) & rows["user_id"].notna()]
    rows["revenue"] = rows["revenue"].astype(float)
    users = rows.groupby("user_id").agg(arms=("group", "nunique"), group=("group", "first"), revenue=("revenue", "sum"),
                                        converted=("converted", lambda x: int((x == 1).any()))).reset_index()
    arms = _arms(users[users["arms"] == 1])
    c, t = arms["c"], arms["t"]
    got = P.user_level_experiment_readout(spark, d).first()
    assert (got.n_c, got.n_t, got.mixed_users) == (c["n"], t["n"], (users["arms"] > 1).sum())
    assert got.srm_p == pytest.approx(2 * _phi(-math.sqrt((t["n"] - c["n"]) ** 2 / (t["n"] + c["n"]))))
    assert got.z == pytest.approx(_z(c["x"], c["n"], t["x"], t["n"]))
    assert (got.rate_c, got.rate_t) == pytest.approx((c["rate"], t["rate"]))
    assert got.revenue_lift == pytest.approx(t["mean"] - c["mean"])
    assert got.ship == (got.p_value < 0.05 and got.ci_low > 0 and got.power >= 0.8)
