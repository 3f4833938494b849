"""Retail reporting jobs over ``retail_orders``, ``order_lines``,
``product_catalog`` and ``shoppers``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import forecasts
from ledgerlens.operators import retail as R
from ledgerlens.sources.tables import read_table


def _orders_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "retail_orders"), read_table(spark, data_dir, "order_lines")


def completed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a completed order with its customer, date and line total; the base of the
    retail reports."""
    return R.completed_lines(*_orders_lines(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total completed revenue, completed orders with lines and average order value, in one row."""
    return R.headline_kpis(R.order_totals(*_orders_lines(spark, data_dir)))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct completed orders per month that has sales."""
    return R.monthly_revenue(R.order_totals(*_orders_lines(spark, data_dir)))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the previous month present and the month-over-month growth in percent."""
    return R.monthly_growth(monthly_revenue(spark, data_dir))


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed lines with the catalogue's product name and category (unknown products drop out)."""
    o, l = _orders_lines(spark, data_dir)
    return R.product_lines(o, l, read_table(spark, data_dir, "product_catalog"))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and revenue rank (ties share a rank) for every sold, catalogued product."""
    o, l = _orders_lines(spark, data_dir)
    return R.product_ranking(o, l, read_table(spark, data_dir, "product_catalog"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest completed revenue."""
    return R.top_products(product_ranking(spark, data_dir), k=10)


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, share and cumulative share per category, for a Pareto chart."""
    o, l = _orders_lines(spark, data_dir)
    return R.category_pareto(o, l, read_table(spark, data_dir, "product_catalog"))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with completed lines."""
    return R.rfm_metrics(*_orders_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics with quintile scores 1-5 over all customers (5 is best)."""
    return R.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers labelled with their RFM segment."""
    return R.rfm_segments(rfm_scores(spark, data_dir))


def top_rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 customers with the highest monetary value, with scores and segment."""
    return R.top_rfm_customers(rfm_segments(spark, data_dir), k=25)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, share and mean recency per RFM segment."""
    return R.rfm_segment_summary(rfm_segments(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months since the customer's first completed order, for every completed order."""
    return R.cohort_activity(read_table(spark, data_dir, "retail_orders"))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per monthly acquisition cohort."""
    return R.cohort_sizes(read_table(spark, data_dir, "retail_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and retention for month offsets 0-6 of each cohort, in long format."""
    return R.cohort_retention(read_table(spark, data_dir, "retail_orders"), max_offset=6)


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered shopper: sign-up data, cohort and RFM segment."""
    o = read_table(spark, data_dir, "retail_orders")
    return R.customer_value_profile(read_table(spark, data_dir, "shoppers"), o,
                                    rfm_segments(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers with a completed order per month."""
    return R.approx_monthly_active_customers(read_table(spark, data_dir, "retail_orders"))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value."""
    return R.order_value_quantiles(R.order_totals(*_orders_lines(spark, data_dir)))


def channel_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue and orders per month and sales channel, with the channel's share."""
    return R.channel_revenue_mix(R.order_totals(*_orders_lines(spark, data_dir)))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: customers and the share with a second order within 30, 60 and 90 days."""
    return R.repeat_purchase_rates(read_table(spark, data_dir, "retail_orders"))


def rfm_segment_migration(spark: SparkSession, data_dir: str, until: str = "2023-12-31") -> DataFrame:
    """How customers moved between RFM segments since the day ``until``, to find good ones who went quiet."""
    return R.segment_migration(*_orders_lines(spark, data_dir), dt.date.fromisoformat(until))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share orders and how much more often than by chance, for bundles and recommendations."""
    return R.bought_together(*_orders_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def market_acquisition_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each market and acquisition channel brings: sign-ups, buyers, completed orders and revenue."""
    return R.acquisition_value(read_table(spark, data_dir, "shoppers"), *_orders_lines(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What price rises and cuts did to each product's units and revenue."""
    return R.price_change_effect(*_orders_lines(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str, cutoff: str = "2024-06-30", end: str = "2024-12-31") -> DataFrame:
    """Orders and revenue forecast for each customer from ``cutoff`` to ``end``, beside what came."""
    return forecasts.customer_forecast(*_orders_lines(spark, data_dir), dt.date.fromisoformat(cutoff), dt.date.fromisoformat(end))


def product_sales_forecast(spark: SparkSession, data_dir: str, last_month: str = "2024-09", horizon: int = 3) -> DataFrame:
    """Units forecast for every product in each month after ``last_month``, beside what was sold."""
    return forecasts.product_forecast(*_orders_lines(spark, data_dir), last_month, horizon)
