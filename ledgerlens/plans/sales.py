"""Sales dashboard and workbook jobs over ``sales_ledger``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sales as S
from ledgerlens.sources.tables import read_table

# The dashboard selection of the filtered jobs where the caller names none:
# calendar 2023, two regions, every segment, two categories.
DEFAULT_FILTERS = {
    "date_range": (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    "regions": ("Northeast", "Pacific"),
    "segments": (),
    "categories": ("Furniture", "Electronics"),
}

# Selections that the team looks at regularly.
SAVED_VIEWS = {
    "everything": {},
    "pacific_2024": {"date_range": (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), "regions": ("Pacific",)},
    "trade_supplies": {"segments": ("Wholesale", "Public Sector"), "categories": ("Supplies",)},
}


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_ledger")


def sales_filter(spark: SparkSession, data_dir: str, filters: Mapping | None = None) -> DataFrame:
    """Ledger rows of a dashboard selection.

    ``filters`` may hold ``date_range`` (first and last day), ``regions``,
    ``segments`` and ``categories``; what it leaves out is not filtered.
    """
    return S.filter_sales(_ledger(spark, data_dir), **(DEFAULT_FILTERS if filters is None else filters))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date bounds and distinct values offered by the dashboard filters."""
    return S.filter_options(_ledger(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPI row over the whole ledger."""
    return S.sales_kpis(_ledger(spark, data_dir))


def filtered_sales_kpis(spark: SparkSession, data_dir: str, filters: Mapping | None = None) -> DataFrame:
    """Dashboard KPI row over a selection, given as for ``sales_filter``."""
    return S.sales_kpis(sales_filter(spark, data_dir, filters))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per month, for the trend chart."""
    return S.monthly_trend(_ledger(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category."""
    return S.sales_by_category(_ledger(spark, data_dir))


def profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per region text."""
    return S.profit_by_region(_ledger(spark, data_dir))


def margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and margin per sub-category; sorting by margin exposes loss-makers."""
    return S.margin_by_subcategory(_ledger(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and mean profit per discount level."""
    return S.discount_impact(_ledger(spark, data_dir))


def latest_mom_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales change from the second-last to the last month present, in percent."""
    return S.latest_mom_delta(_ledger(spark, data_dir))


def kpi_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts of the dashboard's KPI cards."""
    return S.kpi_display_labels(_ledger(spark, data_dir))


def workbook_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook's KPI cards (orders counted per order row)."""
    return S.workbook_kpis(_ledger(spark, data_dir))


def monthly_sales_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales for every calendar month in the ledger's date span, empty months as 0."""
    return S.monthly_sales_filled(_ledger(spark, data_dir))


def sum_if_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive conditional sums: sales per category, profit per region."""
    return S.sum_if_by_key(_ledger(spark, data_dir))


def sales_dashboard_refresh(spark: SparkSession, data_dir: str, filters: Mapping | None = None) -> DataFrame:
    """Every dashboard panel for a selection (as for ``sales_filter``), as (panel, item, metric, value)."""
    return S.dashboard_refresh(_ledger(spark, data_dir), **(DEFAULT_FILTERS if filters is None else filters))


def workbook_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook cell (KPIs, monthly sales, conditional sums) as (sheet, item, metric,
    value)."""
    return S.workbook_report(_ledger(spark, data_dir))


def dashboard_saved_views(spark: SparkSession, data_dir: str, views: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Every dashboard panel for each saved selection; ``views`` maps names to filters as for ``sales_filter``."""
    return S.saved_views(_ledger(spark, data_dir), SAVED_VIEWS if views is None else views)


def discount_margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and margin per customer segment and discount level, to see where discounts stop paying."""
    return S.margin_by_discount(_ledger(spark, data_dir))


def profit_change_bridge(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Why each sub-category's profit changed between two years: overall growth, mix or margin."""
    return S.profit_change_bridge(_ledger(spark, data_dir), (int(years[0]), int(years[1])))
