"""Sales dashboard and workbook figures over an invoice-line ledger.

The dashboard re-evaluates a filter and a set of small aggregates on each
user action; in Spark that is one lazy plan per panel over the same scan, so
filters reach the Parquet reader and each panel is one partial/final
aggregate.  Ordered windows only ever run over per-month or per-key results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.formatting import delta_label, money_label, percent_label

MONEY_SUM = "decimal(38,2)"
DIMENSIONS = ("region", "segment", "category")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``month``, the first day of the row's month."""
    return df.withColumn("month", F.trunc(F.col(date_col), "month"))


def selection(date_range: tuple | None = None, regions: Sequence[str] = (),
              segments: Sequence[str] = (), categories: Sequence[str] = (),
              date_col: str = "order_date") -> Column:
    """Condition of a dashboard filter. An empty choice list means "all"; matching is exact.

    A date range applies only when both ends are given (inclusive).
    """
    cond = F.lit(True)
    if date_range and date_range[0] is not None and date_range[1] is not None:
        lo, hi = (F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
                  for d in date_range)
        cond = cond & F.col(date_col).between(lo, hi)
    for name, values in (("region", regions), ("segment", segments), ("category", categories)):
        if values:
            cond = cond & F.col(name).isin(list(values))
    return cond


def filter_sales(df: DataFrame, **filters) -> DataFrame:
    """Rows that pass a dashboard filter, given as for ``selection``."""
    return df.where(selection(**filters))


def filter_options(df: DataFrame, dims: Sequence[str] = DIMENSIONS,
                   date_col: str = "order_date") -> DataFrame:
    """Date bounds and every distinct non-null value of each dimension."""
    bounds = df.agg(F.min(date_col), F.max(date_col))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dims])).alias("kv")).select("kv.*")
    return (stacked.where(F.col("value").isNotNull()).distinct()
            .select("dimension", "value",
                    bounds.select(F.col(bounds.columns[0])).scalar().alias("min_date"),
                    bounds.select(F.col(bounds.columns[1])).scalar().alias("max_date")))


def sales_kpis(df: DataFrame) -> DataFrame:
    """Lines, totals, margin (0 on zero sales) and AOV over distinct orders.

    An empty input gives no row.
    """
    a = df.agg(F.count(F.lit(1)).alias("lines"),
               F.sum("sales").cast(MONEY_SUM).alias("total_sales"),
               F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
               F.count_distinct("order_id").alias("_orders"))
    return a.where(F.col("lines") > 0).select(
        "lines", "total_sales", "total_profit",
        F.when(F.col("total_sales") == 0, F.lit(0.0))
        .otherwise(_ratio(F.col("total_profit"), F.col("total_sales"))).alias("margin"),
        _ratio(F.col("total_sales"), F.col("_orders")).alias("avg_order_value"))


def monthly_trend(df: DataFrame) -> DataFrame:
    """Sales and profit per month (first day of month) that has rows."""
    return (with_month(df).groupBy("month")
            .agg(F.sum("sales").cast(MONEY_SUM).alias("sales"),
                 F.sum("profit").cast(MONEY_SUM).alias("profit")))


def total_by(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Sum of ``measure`` per exact non-null ``key`` (largest first when sorted)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum(measure).cast(MONEY_SUM).alias(measure)))


def sales_by_category(df: DataFrame) -> DataFrame:
    return total_by(df, "category", "sales")


def profit_by_region(df: DataFrame) -> DataFrame:
    return total_by(df, "region", "profit")


def margin_by_subcategory(df: DataFrame) -> DataFrame:
    """Sales, profit and margin as a ratio of sums; NULL margin on zero sales."""
    g = (df.where(F.col("sub_category").isNotNull()).groupBy("sub_category")
         .agg(F.sum("sales").cast(MONEY_SUM).alias("sales"),
              F.sum("profit").cast(MONEY_SUM).alias("profit")))
    return g.withColumn("margin", F.when(F.col("sales") != 0,
                                         _ratio(F.col("profit"), F.col("sales"))))


def discount_label(d: Column) -> Column:
    """``0.15`` -> ``15%``."""
    return F.concat(F.round(d * 100, 0).cast("long").cast("string"), F.lit("%"))


def discount_impact(df: DataFrame) -> DataFrame:
    """Line count (lines with an order id) and mean profit per exact discount."""
    return (df.groupBy("discount")
            .agg(F.count("order_id").alias("orders"), _ratio(F.sum("profit"), F.count("profit")).alias("avg_profit"))
            .select("discount", discount_label(F.col("discount")).alias("label"), "orders",
                    "avg_profit"))


def latest_mom_delta(df: DataFrame) -> DataFrame:
    """Sales change from the second-last to the last month present, in percent."""
    m = monthly_trend(df).select("month", "sales")
    top2 = m.withColumn("_r", F.row_number().over(Window.orderBy(F.col("month").desc()))) \
            .where(F.col("_r") <= 2)
    a = top2.agg(F.max(F.when(F.col("_r") == 1, F.col("month"))).alias("last_month"),
                 F.max(F.when(F.col("_r") == 2, F.col("month"))).alias("previous_month"),
                 F.max(F.when(F.col("_r") == 1, F.col("sales"))).alias("_last"),
                 F.max(F.when(F.col("_r") == 2, F.col("sales"))).alias("_prev"))
    delta = F.when(F.col("_prev") != 0,
                   (F.col("_last").cast("double") / F.col("_prev").cast("double") - 1) * 100)
    return a.select("last_month", "previous_month", delta.alias("mom_delta_pct"))


def kpi_display_labels(df: DataFrame) -> DataFrame:
    """Texts of the KPI cards: money, margin and month-over-month delta."""
    k = sales_kpis(df)
    d = latest_mom_delta(df).select("mom_delta_pct").scalar()
    return k.select(money_label(F.col("total_sales")).alias("sales_label"),
                    money_label(F.col("total_profit")).alias("profit_label"),
                    percent_label(F.col("margin")).alias("margin_label"),
                    money_label(F.col("avg_order_value")).alias("aov_label"),
                    delta_label(d).alias("delta_label"))


def workbook_kpis(df: DataFrame) -> DataFrame:
    """KPI cards where orders are counted per order row, not distinct."""
    a = df.agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales"),
               F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
               F.count("order_id").alias("total_orders"))
    return a.select("total_sales", "total_profit",
                    F.when(F.col("total_sales") != 0,
                           _ratio(F.col("total_profit"), F.col("total_sales"))).alias("margin"),
                    "total_orders",
                    F.when(F.col("total_orders") != 0,
                           _ratio(F.col("total_sales"), F.col("total_orders")))
                    .alias("avg_order_value"))


def monthly_sales_filled(df: DataFrame, date_col: str = "order_date",
                         value_col: str = "sales") -> DataFrame:
    """Sales for every calendar month between the first and last date, gaps as 0.

    The month spine is generated from the table's own date bounds by
    ``sequence``; the sums are a grouped aggregate; both are one row per month.
    """
    sums = (df.groupBy(F.trunc(F.col(date_col), "month").alias("m"))
            .agg(F.sum(value_col).alias("s")))
    spine = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return spine.join(sums, "m", "left").select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias(value_col))


def fold_case(c: Column) -> Column:
    """Case-insensitive key: 'ß', 'ẞ' and 'SS' agree, as do all forms of a letter; a dotless 'ı' is no 'i'."""
    apart = F.replace(c, F.lit("ı"), F.lit("\ue131"))  # a private character without case
    return F.lower(F.replace(F.upper(apart), F.lit("ẞ"), F.lit("SS")))


def sum_if(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Spreadsheet ``SUMIF``: per exact key, the total over keys equal ignoring case.

    Keys are literal text (no wildcards).  The case-insensitive total is a
    window over the per-key sums, one row per distinct key.
    """
    per_key = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.sum(measure).alias("_s")))
    total = F.sum("_s").over(Window.partitionBy(fold_case(F.col(key))))
    return per_key.select(F.col(key).alias("key_value"), total.cast(MONEY_SUM).alias("total"))


def sum_if_by_key(df: DataFrame) -> DataFrame:
    """Sales per category and profit per region, keys matched without case."""
    return (sum_if(df, "category", "sales").select(F.lit("category").alias("dimension"), "*")
            .unionByName(sum_if(df, "region", "profit")
                         .select(F.lit("region").alias("dimension"), "*")))


def _long(panel: str, df: DataFrame, item: Column, metrics: Sequence[str]) -> DataFrame:
    return df.select(F.lit(panel).alias("panel"), item.cast("string").alias("item"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                  F.col(m).cast("double").alias("value"))
                                         for m in metrics])).alias("mv")).select(
        "panel", "item", "mv.metric", "mv.value")


def dashboard_panels(df: DataFrame, **filters) -> dict[str, DataFrame]:
    """Every panel of the sales dashboard for one filter selection."""
    f = filter_sales(df, **filters)
    return {"kpis": sales_kpis(f), "trend": monthly_trend(f), "by_category": sales_by_category(f),
            "by_region": profit_by_region(f), "margins": margin_by_subcategory(f),
            "discounts": discount_impact(f), "delta": latest_mom_delta(f)}


def dashboard_refresh(df: DataFrame, **filters) -> DataFrame:
    """All dashboard panels for one filter selection as (panel, item, metric, value)."""
    p = dashboard_panels(df, **filters)
    parts = [
        _long("kpis", p["kpis"], F.lit("all"),
              ["lines", "total_sales", "total_profit", "margin", "avg_order_value"]),
        _long("trend", p["trend"], F.date_format("month", "yyyy-MM"), ["sales", "profit"]),
        _long("sales_by_category", p["by_category"], F.col("category"), ["sales"]),
        _long("profit_by_region", p["by_region"], F.col("region"), ["profit"]),
        _long("margin_by_subcategory", p["margins"], F.col("sub_category"),
              ["sales", "profit", "margin"]),
        _long("discount_impact", p["discounts"], F.col("label"), ["orders", "avg_profit"]),
        _long("latest_mom_delta", p["delta"], F.date_format("last_month", "yyyy-MM"),
              ["mom_delta_pct"]),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def workbook_report(df: DataFrame) -> DataFrame:
    """The workbook's cells as (sheet, item, metric, value): KPI cards,
    gap-filled monthly sales and the case-insensitive conditional sums."""
    k = _long("kpis", workbook_kpis(df), F.lit("all"),
              ["total_sales", "total_profit", "margin", "total_orders", "avg_order_value"])
    m = _long("monthly_sales", monthly_sales_filled(df), F.col("month"), ["sales"])
    s = sum_if_by_key(df)
    s = s.select(F.concat(F.lit("sum_if_"), F.col("dimension")).alias("panel"),
                 F.col("key_value").alias("item"), F.lit("total").alias("metric"),
                 F.col("total").cast("double").alias("value"))
    return k.unionByName(m).unionByName(s).withColumnRenamed("panel", "sheet")


def margin_by_discount(df: DataFrame, by: str = "segment") -> DataFrame:
    """Sales, profit and margin (ratio of the sums) per ``by`` and discount; NULL margin on zero sales."""
    g = df.groupBy(by, "discount").agg(F.sum("sales").cast(MONEY_SUM).alias("sales"),
                                       F.sum("profit").cast(MONEY_SUM).alias("profit"))
    return g.withColumn("margin", _ratio(F.col("profit"), F.col("sales")))


def saved_views(df: DataFrame, views: Mapping[str, Mapping]) -> DataFrame:
    """Every dashboard panel for each of many filters, as (view, panel, item, measure, value).

    ``views`` maps names to filters as for ``selection``.  The ledger is summed
    once over all dimensions of the panels, and every panel is summed from
    those few rows; only distinct orders take a pass of their own.
    """
    passed = F.array_compact(F.array(*[F.when(selection(**f), F.lit(name)) for name, f in views.items()]))
    rows = with_month(df).withColumn("view", F.explode(passed))
    cells = rows.groupBy("view", "month", "region", "category", "sub_category", "discount").agg(
        F.count(F.lit(1)).alias("lines"), F.count("order_id").alias("orders"), F.count("profit").alias("profits"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    keys = {"sales_kpis": F.lit("total"), "monthly_sales_trend": F.col("month"), "sales_by_category": F.col("category"),
            "profit_by_region": F.col("region"), "margin_by_subcategory": F.col("sub_category"),
            "discount_impact": F.col("discount")}
    places = F.array(*[F.struct(F.lit(p).alias("panel"), k.cast("string").alias("item")) for p, k in keys.items()])
    sums = (cells.withColumn("at", F.explode(places)).where("at.item IS NOT NULL")
            .groupBy("view", "at.panel", "at.item")
            .agg(*[F.sum(c).alias(c) for c in ("lines", "orders", "profits", "sales", "profit")]))
    # one row for each view
    buyers = F.broadcast(rows.groupBy("view").agg(F.count_distinct("order_id").alias("distinct_orders")))
    sales, profit = F.col("sales"), F.col("profit")
    margin = _ratio(profit, sales)
    measures = {
        "sales_kpis": {"lines": F.col("lines"), "total_sales": sales, "total_profit": profit,
                       "margin": F.when(sales == 0, 0.0).otherwise(margin),
                       "avg_order_value": _ratio(sales, F.col("distinct_orders"))},
        "monthly_sales_trend": {"sales": sales, "profit": profit}, "sales_by_category": {"sales": sales},
        "profit_by_region": {"profit": profit},
        "margin_by_subcategory": {"sales": sales, "profit": profit, "margin": margin},
        "discount_impact": {"orders": F.col("orders"), "avg_profit": _ratio(profit, F.col("profits"))}}
    cases = [F.when(F.col("panel") == panel, F.array(*[
        F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in named.items()]))
        for panel, named in measures.items()]
    panels = sums.join(buyers, "view").select("view", "panel", "item", F.inline(F.coalesce(*cases)))
    latest = Window.partitionBy("view").orderBy(F.col("item").desc())
    trend = sums.where("panel = 'monthly_sales_trend'").select(
        "view", "sales", F.lead("sales").over(latest).alias("before"), F.row_number().over(latest).alias("back"))
    delta = trend.where("back = 1").select(
        "view", F.lit("latest_mom_delta").alias("panel"), F.lit("total").alias("item"),
        F.lit("mom_delta_pct").alias("measure"), ((_ratio(sales, F.col("before")) - 1) * 100).alias("value"))
    return panels.unionByName(delta)


def profit_change_bridge(df: DataFrame, years: tuple[int, int], by: str = "sub_category") -> DataFrame:
    """Split each group's profit change between two years into growth, mix and margin.

    Growth is what the group would have won by growing like the whole, mix what
    it won by growing faster, and margin what it won by earning more per euro of
    sales.  A NULL group counts as one.  A group without sales in the first year
    is all mix; without any sales in that year nothing can be split.
    """
    year = F.year("order_date")
    money = lambda c, y: F.coalesce(F.sum(F.when(year == y, F.col(c))), F.lit(0)).cast(MONEY_SUM)
    groups = df.where(year.isin(*years)).groupBy(by).agg(*[
        money(c, y).alias(f"{c}_{i}") for c in ("profit", "sales") for i, y in enumerate(years)])
    total = groups.agg(F.sum("sales_0").alias("_t0"), F.sum("sales_1").alias("_t1"))
    p0, p1, s0, s1 = (F.col(c).cast("double") for c in ("profit_0", "profit_1", "sales_0", "sales_1"))
    growth = F.try_divide(F.col("_t1").cast("double"), F.col("_t0").cast("double"))
    fresh, known = F.col("sales_0") == 0, F.col("_t0") != 0
    effect = lambda c, first: F.when(known, F.when(fresh, first).otherwise(c))
    return groups.crossJoin(F.broadcast(total)).select(
        by, "profit_0", "profit_1", effect(p0 * (growth - 1), F.lit(0.0)).alias("growth_effect"),
        effect(F.try_divide((s1 - growth * s0) * p0, s0), p1 - p0).alias("mix_effect"),
        effect(p1 - F.try_divide(s1 * p0, s0), F.lit(0.0)).alias("margin_effect"))
