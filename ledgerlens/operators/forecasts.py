"""Forecasts for purchasing and marketing: units per product and month, orders and revenue per customer.

Both follow the shop's total volume, which is known well, and estimate only
what part of it a product or a customer has.  What reaches the driver is
bounded by the calendar or is a handful of model parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.newton import minimise
from ledgerlens.operators.retail import MONEY_SUM, completed_lines, completed_orders, with_line_total
from ledgerlens.session import ensure_checkpoint_dir

#: Candidates for how much of its weight a month keeps from one month to the next.
MEMORY = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
#: Months that the memory is tested on, and that the yearly gain is taken from.
RECENT = 3


def _month_number(text: str) -> int:
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def forecast_totals(totals: dict[int, float], last: int, horizon: int) -> list[float]:
    """Totals of the months after ``last``: the same month a year earlier plus the latest gain over a year.

    The gain is an amount, not a factor, since a young shop's growth rate
    falls.  Without a year of history it is the mean of the latest months.
    """
    known = {m: v for m, v in totals.items() if m <= last}
    first = min(known, default=last)
    months = range(max(first, last - RECENT + 1), last + 1)
    level = sum(known.get(m, 0) for m in months) / len(months)
    gain = level - sum(known.get(m - 12, 0) for m in months) / len(months)
    for month in range(last + 1, last + horizon + 1):
        known[month] = max(0.0, known.get(month - 12, 0) + gain) if months[0] - 12 >= first else level
    return [known[m] for m in range(last + 1, last + horizon + 1)]


def product_forecast(orders: DataFrame, lines: DataFrame, last_month: str, horizon: int) -> DataFrame:
    """Forecast and actual units of every product sold by ``last_month`` (``YYYY-MM``), for each of the next months.

    A product gets its share of the forecast total.  The share is taken over
    all its months, older ones weighing less; how much less is chosen by the
    squared error it would have had in the latest known months.  So that a bulk
    order isn't expected again, a month counts at most twice the product's second best.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    last = _month_number(last_month)
    date = F.col("order_date")
    month = (F.year(date) * 12 + F.month(date) - 1).alias("month")
    sold = completed_lines(orders, lines).groupBy("product_id", month).agg(F.sum("quantity").alias("units"))
    sold = sold.where(F.col("month") <= last + horizon).checkpoint()
    first = min(last, sold.agg(F.min("month")).first()[0] or last)
    # one row per product, with its units of every month of the calendar
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "units")))
    units = F.transform(F.sequence(F.lit(first), F.lit(last + horizon)), lambda m: F.coalesce(F.col("by_month")[m], F.lit(0)))
    series = (sold.groupBy("product_id").agg(by_month.alias("by_month"), F.min("month").alias("since"))
              .where(F.col("since") <= last).select("product_id", units.alias("units")))
    known = F.slice("units", 1, last - first + 1)
    second = F.get(F.sort_array(known, asc=False), F.lit(1))
    series = series.select("*", F.transform(known, lambda u: F.when(second > 0, F.least(u, 2 * second)).otherwise(u)).alias("usual"))
    totals = {first + i: float(n) for i, n in series.select(F.posexplode("usual")).groupBy("pos").agg(F.sum("col")).collect()}

    def share(memory: float, until: int) -> Column:
        """The product's share of all units up to a month."""
        weights = [memory ** (until - m) for m in range(first, until + 1)]
        total = sum(w * totals.get(m, 0) for w, m in zip(weights, range(first, until + 1)))
        weighted = F.zip_with(F.slice("usual", 1, len(weights)), F.array(*map(F.lit, weights)), lambda u, w: u * w)
        return F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b) / F.lit(total or 1.0)

    tested = range(max(first, last - RECENT) + 1, last + 1)
    errors = series.agg(*[sum((F.sum((share(memory, m - 1) * totals.get(m, 0.0) - F.col("usual")[m - first]) ** 2) for m in tested),
                              F.lit(0.0)).alias(str(i)) for i, memory in enumerate(MEMORY)]).first()
    memory = min(zip([e or 0.0 for e in errors], MEMORY))[1]
    ahead = [F.struct(F.lit(f"{m // 12:04d}-{m % 12 + 1:02d}").alias("month"), (F.col("share") * total).alias("forecast_units"),
                      F.col("units")[m - first].cast("long").alias("actual_units"))
             for m, total in enumerate(forecast_totals(totals, last, horizon), last + 1)]
    return series.withColumn("share", share(memory, last)).select("product_id", F.inline(F.array(*ahead)))


# ---------------------------------------------------------------- customers

def fit_purchases(histories: DataFrame) -> tuple[float, float, float, float]:
    """Fit how often customers order and how soon they stop, from counts of equal histories.

    ``histories`` has ``repeats`` (orders after the first), ``active`` (time
    from the first to the last order), ``known`` (time since the first) and
    ``customers``.  Rates follow a gamma distribution (shape, rate), and after
    each order a customer stops with a chance that follows a beta
    distribution; returned are these four parameters.  Each step is one pass.
    """
    size, h = 4, 1e-3
    moves = [np.zeros(size), *(h * np.eye(size)), *(-h * np.eye(size))]
    pairs = [(i, j) for i in range(size) for j in range(i)]
    moves += [h * (np.eye(size)[i] + np.eye(size)[j]) for i, j in pairs]

    # inside, so that it travels with the job and tasks need not import this module
    def history_loss(point: np.ndarray, repeats: np.ndarray, active: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Negative log-likelihood of purchase histories under the model."""
        r, alpha, a, b = np.exp(point)
        counts, at = np.unique(repeats, return_inverse=True)
        gammas = np.array([lgamma(r + x) - lgamma(r) + lgamma(b + x + 1) - lgamma(b) + lgamma(a + b) - lgamma(a + b + x + 1)
                           for x in counts.tolist()])[at]
        gone = np.log(a / (b + repeats)) + (r + repeats) * np.log((alpha + known) / (alpha + active))
        return -(gammas + r * np.log(alpha) - (r + repeats) * np.log(alpha + known) + np.logaddexp(0, gone))

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(moves))
            for batch in batches:
                *history, customers = (batch[c].to_numpy().astype(float) for c in ("repeats", "active", "known", "customers"))
                total += [customers @ history_loss(point + move, *history) for move in moves]
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(moves), dtype=np.int32), "value": total})

        # a weak pull towards 1 keeps parameters finite that the histories say nothing about
        value = np.array([0.05 * (point + move) @ (point + move) for move in moves])
        for at, found in histories.mapInArrow(add_up, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
            value[at] += found
        up, down = value[1:size + 1], value[size + 1:2 * size + 1]
        curve = np.diag((up + down - 2 * value[0]) / h**2)
        for (i, j), both in zip(pairs, value[2 * size + 1:]):
            curve[i, j] = curve[j, i] = (both - up[i] - up[j] + value[0]) / h**2
        return value[0], (up - down) / (2 * h), curve

    return tuple(np.exp(minimise(evaluate, size)[0]).tolist())


def _expected_orders(model: tuple[float, float, float, float], ahead: float) -> Column:
    """Orders expected in the next ``ahead`` units of time."""
    r, alpha, a, b = model
    x, active, known = F.col("past_orders") - 1, F.col("active"), F.col("known")
    stays = 1 / (1 + a / (b + x) * F.exp((r + x) * F.log((alpha + known) / (alpha + active))))
    rate, stop = (r + x) / (alpha + known), a / (a + b + x + 1)
    return stays * (1 - F.exp(-rate * stop * ahead)) / stop


def customer_forecast(orders: DataFrame, lines: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Orders and revenue of each customer up to ``cutoff``, forecast from then to ``end``, and what came.

    Time runs with the shop's orders, in percent of those so far: a busy month
    counts for more than a quiet one, for everybody.  The span ahead is as long
    as the last one of equal days plus its gain over the one before.  An order
    is expected to bring the customer's mean value, drawn towards that of all
    customers as far as their own values vary.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    value = with_line_total(lines).groupBy("order_id").agg(F.sum("line_total").alias("value"))
    placed = (completed_orders(orders).where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(end)))
              .select("order_id", "customer_id", "order_date").join(value, "order_id", "left").fillna(0, ["value"]))
    past = F.col("order_date") <= F.lit(cutoff)
    money = lambda part: F.coalesce(F.sum(F.when(part, F.col("value"))), F.lit(0)).cast(MONEY_SUM)
    customers = placed.groupBy("customer_id").agg(
        F.count_if(past).alias("past_orders"), money(past).alias("past_revenue"),
        F.count_if(~past).alias("actual_orders"), money(~past).alias("actual_revenue"),
        F.min("order_date").alias("first"), F.max(F.when(past, F.col("order_date"))).alias("last"),
        F.sum(F.when(past, F.col("value").cast("double") ** 2)).alias("squares")).where("past_orders > 0")

    days = completed_orders(orders).where(F.col("customer_id").isNotNull() & past).groupBy("order_date").count()
    span = (end - cutoff).days
    age = F.datediff(F.lit(cutoff), F.col("order_date"))
    total, latest, before, oldest = days.agg(F.sum("count"), F.sum(F.when(age < span, F.col("count"))),
                                             F.sum(F.when((age >= span) & (age < 2 * span), F.col("count"))), F.max(age)).first()
    total, latest, before = total or 1, latest or 0, before or 0
    gain = latest - before if (oldest or 0) >= 2 * span - 1 else 0
    ahead = 100 * max(0, latest + gain) / total
    # one row per day of the calendar
    clock = days.select(F.col("order_date").alias("day"), (F.sum("count").over(Window.orderBy("order_date")) * 100 / total).alias("time"))
    at = lambda name: F.broadcast(clock.select(F.col("day").alias(name), F.col("time").alias(f"{name}_time")))
    timed = customers.join(at("first"), "first").join(at("last"), "last").select(
        "*", (F.col("last_time") - F.col("first_time")).alias("active"), (100 - F.col("first_time")).alias("known")).checkpoint()

    histories = timed.groupBy((F.col("past_orders") - 1).alias("repeats"), F.round("active").alias("active"),
                              F.round("known").alias("known")).agg(F.count(F.lit(1)).alias("customers"))
    expected = _expected_orders(fit_purchases(histories.checkpoint()), ahead)
    mean, pull = _order_value(timed)
    order_value = (F.col("past_revenue").cast("double") + pull * mean) / (F.col("past_orders") + pull)
    return timed.select("customer_id", "past_orders", "past_revenue", expected.alias("expected_orders"),
                        F.greatest(expected * order_value, F.lit(0.0)).alias("expected_revenue"), "actual_orders", "actual_revenue")


def _order_value(customers: DataFrame) -> tuple[float, float]:
    """Mean order value, and how many orders of that value to add to a customer's own before taking their mean."""
    n, revenue = F.col("past_orders").cast("double"), F.col("past_revenue").cast("double")
    count, orders, squares, total, own, sizes = customers.agg(
        F.count(F.lit(1)), F.sum(n), F.sum("squares"), F.sum(revenue), F.sum(revenue**2 / n), F.sum(n**2)).first()
    if not count:
        return 0.0, 1.0
    mean = total / orders
    if orders <= count or count == 1:
        return mean, 1.0
    within = max(0.0, squares - own) / (orders - count)
    usual_size = (orders - sizes / orders) / (count - 1)
    between = ((own - orders * mean**2) / (count - 1) - within) / usual_size
    return mean, min(within / between, 1e6) if between > 0 else 1e6
