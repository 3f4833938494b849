"""Forecasts against what came and plain loops; hazard model and retention offers against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecasts as P
from ledgerlens.operators.churn import ChurnModel, Encoding, retention_scenarios
from ledgerlens.operators.newton import minimise
from ledgerlens.operators.survival import hazard_ratios
from ledgerlens.plans import churn, retail

ORDERS = "order_id long, customer_id long, order_date date, channel string, status string"
LINES = "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(18,2)"


@pytest.fixture(params=["sf0.01", "sf0.001", "odd"])
def folder(request, sf_dir, small_dir, odd_dir):
    return {"sf0.01": sf_dir, "sf0.001": small_dir, "odd": odd_dir}[request.param]


def test_customer_forecast_beats_the_mean(spark, folder):
    rows = retail.customer_lifetime_value(spark, folder).toPandas()
    assert rows["customer_id"].is_unique and (rows["past_orders"] > 0).all()
    for what in ("orders", "revenue"):
        came, expected = rows[f"actual_{what}"].astype(float), rows[f"expected_{what}"]
        assert expected.min() >= 0 and expected.notna().all()
        assert ((came - expected) ** 2).sum() < 0.6 * ((came - came.mean()) ** 2).sum()


def test_later_orders_do_not_change_forecasts(spark, small_dir):
    orders, lines = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("retail_orders", "order_lines"))
    cutoff, end = dt.date(2024, 6, 30), dt.date(2024, 12, 31)
    until = lambda day: orders.where(F.col("order_date") <= F.lit(day))
    expected = lambda o: {r[0]: pytest.approx(r[1:], rel=1e-6) for r in P.customer_forecast(o, lines, cutoff, end).select(
        "customer_id", "expected_orders", "expected_revenue").collect()}
    assert expected(orders) == {k: tuple(v.expected) for k, v in expected(until(cutoff)).items()}
    units = lambda o: {r[:2]: r[2] for r in P.product_forecast(o, lines, "2024-09", 3).select(
        "product_id", "month", "forecast_units").collect()}
    assert units(orders) == pytest.approx(units(until(dt.date(2024, 9, 30))))


def test_later_last_order_means_more_orders(spark):
    """Customers 1 to 8 order three times and differ in the last date only."""
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    dates = [(c, day(d)) for c in range(1, 9) for d in (0, 10, 15 * c + 5)] + [(100 + c, day(c)) for c in range(150)]
    orders = spark.createDataFrame([(i, c, d, "web", "completed") for i, (c, d) in enumerate(dates)], ORDERS)
    lines = spark.createDataFrame([(i, i, 1, 1, Decimal(10)) for i in range(0, len(dates), 2)], LINES)
    got = P.customer_forecast(orders, lines, day(160), day(200)).where("customer_id < 9").orderBy("customer_id").collect()
    expected = [r.expected_orders for r in got]
    assert expected == sorted(expected) and expected[0] < expected[-1]


def test_purchase_model_finds_planted_rates(spark):
    """Made-up customers with known parameters; each stops after an order with their own chance."""
    rng, rows = np.random.default_rng(5), []
    for _ in range(6000):
        rate, stop, at, repeats = rng.gamma(2.0, 1 / 20), rng.beta(1.5, 4.0), 0.0, 0
        while rng.random() > stop and at + (gap := rng.exponential(1 / rate)) <= 80:
            at, repeats = at + gap, repeats + 1
        rows.append((repeats, at, 80.0, 1))
    r, alpha, a, b = P.fit_purchases(spark.createDataFrame(rows, "repeats long, active double, known double, customers long"))
    assert r / alpha == pytest.approx(2 / 20, rel=0.1) and a / (a + b) == pytest.approx(1.5 / 5.5, rel=0.1)


def test_product_forecast_beats_last_year(spark, folder):
    rows = retail.product_sales_forecast(spark, folder).toPandas()
    assert (rows.groupby("product_id")["month"].agg(list).map(sorted).map(tuple) == ("2024-10", "2024-11", "2024-12")).all()
    sold = P.completed_lines(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("retail_orders", "order_lines")))
    year_ago = sold.groupBy("product_id", F.date_format(F.add_months("order_date", 12), "yyyy-MM").alias("month")).agg(
        F.sum("quantity").alias("naive")).toPandas()
    both = rows.merge(year_ago, how="left", on=["product_id", "month"]).fillna({"naive": 0})
    assert both["forecast_units"].min() >= 0
    assert ((both["forecast_units"] - both["actual_units"]) ** 2).sum() < ((both["naive"] - both["actual_units"]) ** 2).sum()


def test_totals_repeat_the_season_and_the_gain():
    totals = {m: 100.0 + 10 * (m % 12) + (60 if m >= 12 else 0) for m in range(21)}
    assert P.forecast_totals(totals, 20, 4) == [250, 260, 270, 220]
    assert P.forecast_totals({5: 8.0, 6: 4.0}, 6, 2) == [6, 6]
    assert P.forecast_totals({}, 6, 2) == [0, 0]


def test_forecasts_of_an_empty_shop(spark):
    orders, lines = spark.createDataFrame([], ORDERS), spark.createDataFrame([], LINES)
    assert P.product_forecast(orders, lines, "2024-09", 3).count() == 0
    assert P.customer_forecast(orders, lines, dt.date(2024, 6, 30), dt.date(2024, 12, 31)).count() == 0


def _efron(x, time, ended, b):
    risk, out = np.exp(x @ b), -0.5 * b @ b
    for t in np.unique(time[ended]):
        gone, there = ended & (time == t), time >= t
        out += (x[gone] @ b).sum() - sum(np.log(risk[there].sum() - k / gone.sum() * risk[gone].sum()) for k in range(gone.sum()))
    return out


def test_hazard_ratios_match_a_plain_likelihood(spark):
    rng = np.random.default_rng(3)
    x, time, ended = rng.normal(size=(60, 2)), rng.integers(1, 9, 60), rng.random(60) < 0.6
    df = spark.createDataFrame([(*map(float, row), int(t), bool(e)) for row, t, e in zip(x, time, ended)],
                               "a double, b double, t int, e boolean").repartition(5)
    rows = hazard_ratios(df, {"a": F.col("a"), "b": F.col("b")}, "t", "e").collect()
    found, h = np.array([r.coef for r in rows]), 1e-4
    at = lambda *move: _efron(x, time, ended, found + h * np.array(move))
    assert [r.feature for r in rows] == ["a", "b"]
    assert abs(at(1, 0) - at(-1, 0)) / (2 * h) < 1e-5 and abs(at(0, 1) - at(0, -1)) / (2 * h) < 1e-5
    mixed = (at(1, 1) - at(1, -1) - at(-1, 1) + at(-1, -1)) / 4
    curve = -np.array([[at(1, 0) + at(-1, 0) - 2 * at(0, 0), mixed], [mixed, at(0, 1) + at(0, -1) - 2 * at(0, 0)]]) / h**2
    assert [r.std_error for r in rows] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curve))), rel=1e-3)


def test_hazard_job_counts_copies_once(spark, small_dir):
    rows = {r.feature: r for r in churn.churn_hazard_model(spark, small_dir).collect()}
    assert {"monthly_charges", "senior_citizen", "contract_Two year"} <= set(rows)
    assert rows["contract_Two year"].hazard_ratio < 1


def test_offers_change_whom_they_fit(spark):
    """Made-up subscribers under a model that knows contract and support only."""
    levels = {"contract": ["Month-to-month"], "tech_support": ["Yes"]}
    model = ChurnModel(Encoding({}, {}, levels), 0.0, {"contract_Month-to-month": 1.0, "tech_support_Yes": -2.0})
    df = spark.createDataFrame([("a", "Month-to-month", "Fiber optic", "No", None, "Mailed check", Decimal(10)),
                                ("b", "One year", "Fiber optic", "Yes", "Yes", None, Decimal(20)),
                                ("c", "Month-to-month", None, "No", "No", "Mailed check", Decimal(40))],
                               "customer_id string, contract string, internet_service string, tech_support string, "
                               "online_security string, payment_method string, monthly_charges decimal(18,2)")
    p = lambda z: 1 / (1 + np.exp(-z))
    got = {r[0]: r[1:] for r in retention_scenarios(model, df).collect()}
    assert got["annual_contract"] == pytest.approx((2, p(1), p(0), 50 * p(1), 50 * p(0)))
    assert got["support_bundle"] == pytest.approx((1, p(1), p(-1), 10 * p(1), 10 * p(-1)))
    assert got["automatic_payment"] == (0, None, None, None, None)
    assert got["all_offers"] == pytest.approx((2, p(1), (p(-2) + p(0)) / 2, 50 * p(1), 10 * p(-2) + 40 * p(0)))


def test_minimise_leaves_a_ridge_and_reports_failure():
    wave = lambda x: (np.cos(x[0]) + 0.01 * x @ x, np.array([-np.sin(x[0] + 0.0) + 0.02 * x[0]]), np.array([[-np.cos(x[0]) + 0.02]]))
    shifted = lambda x: wave(x + 0.5)
    found, _ = minimise(shifted, 1)
    assert abs(wave(found + 0.5)[1][0]) < 1e-8 and np.cos(found[0] + 0.5) < 0
    with pytest.raises(RuntimeError):
        minimise(lambda x: (-x[0], np.array([-1.0]), np.array([[1e-3]])), 1, max_steps=5)
