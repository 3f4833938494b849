"""Retail reporting over an online shop's orders and order lines.

Every report starts from *completed* orders (status exactly ``completed``) and
the price actually charged on each line.  Lines are summed per order before
they meet the orders table: the aggregate is hash-partitioned on
``order_id`` already, so the join only shuffles the orders side, and the
partial aggregation shrinks the line table before anything crosses the
network.  Per-customer work aggregates first and joins second, so the few
customers that place a large share of all orders never land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import rounded_ratio
from ledgerlens.operators.ordering import asc, desc, with_previous, with_rank
from ledgerlens.operators.selection import with_ntiles

MONEY_SUM = "decimal(38,2)"

#: Order lines whose product pairs one task counts.
LINES_PER_TASK = 100_000

# RFM segment rules, first match wins: (label, condition on r, f, m scores)
RFM_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal", lambda r, f, m: (r >= 4) & (f >= 3)),
    ("New / Promising", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At Risk (high value)", lambda r, f, m: (r <= 2) & (f >= 4)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f <= 2)),
)
RFM_DEFAULT = "Needs Attention"


def month_text(c: Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(c, "yyyy-MM")


def completed_orders(orders: DataFrame, status: str = "completed") -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces matter)."""
    return orders.where(F.col("status") == F.lit(status))


def with_line_total(lines: DataFrame) -> DataFrame:
    """``line_total = quantity * unit_price`` of the line, exact decimal."""
    return lines.withColumn("line_total", F.col("quantity") * F.col("unit_price"))


def completed_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line row of a completed order, with the order's customer and date."""
    o = completed_orders(orders).select("order_id", "customer_id", "order_date")
    return (with_line_total(lines).join(o, "order_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "product_id",
                    "quantity", "unit_price", "line_total"))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per completed order that has lines: its total, line count and units.

    ``order_total`` is NULL when every line price of the order is NULL.
    """
    per_order = (with_line_total(lines).groupBy("order_id")
                 .agg(F.sum("line_total").alias("order_total"),
                      F.count(F.lit(1)).alias("line_count"),
                      F.sum("quantity").alias("units")))
    o = completed_orders(orders).select("order_id", "customer_id", "order_date", "channel")
    return per_order.join(o, "order_id")


def headline_kpis(totals: DataFrame) -> DataFrame:
    """Total revenue, completed orders with lines and average order value."""
    agg = totals.agg(F.sum("order_total").alias("rev"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.round("rev", 2).cast(MONEY_SUM).alias("total_revenue"),
        F.col("n").alias("completed_orders"),
        rounded_ratio(F.col("rev"), F.col("n"), 2).cast(MONEY_SUM).alias("avg_order_value"))


def monthly_revenue(totals: DataFrame) -> DataFrame:
    """Revenue and distinct orders per ``YYYY-MM`` month that has lines."""
    return (totals.groupBy(month_text(F.col("order_date")).alias("month"))
            .agg(F.round(F.sum("order_total"), 2).cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Each month against the previous month present (not the calendar month).

    The input has one row per month, so the ordered window runs over a
    table whose size is bounded by the calendar, not by the data.
    """
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    m = monthly.withColumn("prev_month_revenue", prev)
    growth = rounded_ratio((F.col("revenue") - F.col("prev_month_revenue")) * 100,
                           F.col("prev_month_revenue"), 1)
    return m.withColumn(
        "mom_growth_pct",
        F.when(F.col("prev_month_revenue") != 0, growth).cast("double"))


def product_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per product over completed lines (before the catalogue)."""
    o = completed_orders(orders).select("order_id")
    return (with_line_total(lines).join(o, "order_id")
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units_sold"), F.sum("line_total").alias("revenue")))


def product_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines with the catalogue's product name and category."""
    cat = products.select("product_id", "product_name", "category")
    return (completed_lines(orders, lines).join(cat, "product_id")
            .select("order_item_id", "order_id", "product_id", "quantity", "line_total",
                    "product_name", "category"))


def product_ranking(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    **kw) -> DataFrame:
    """Every sold, catalogued product with units, revenue and ``RANK`` by revenue."""
    cat = products.select("product_id", "product_name", "category")
    sales = product_sales(orders, lines).join(cat, "product_id").select(
        "product_id", "product_name", "category", "units_sold",
        F.round("revenue", 2).cast(MONEY_SUM).alias("revenue"))
    return with_rank(sales, desc("revenue", nulls_first=False), [asc("product_id")],
                     "revenue_rank", **kw)


def top_products(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` products by revenue, ties broken by product id."""
    return ranking.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")).limit(k)


def category_pareto(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue share and cumulative share per category, largest first.

    The cumulative window uses a RANGE frame, so tied categories share a
    value.  It runs over one row per category.
    """
    cat = products.select("product_id", "category")
    by_cat = (product_sales(orders, lines).join(cat, "product_id")
              .groupBy("category").agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    cum = F.sum("revenue").over(Window.orderBy(F.col("revenue").desc_nulls_last()))
    return by_cat.select(
        "category",
        F.round("revenue", 2).cast(MONEY_SUM).alias("revenue"),
        rounded_ratio(F.col("revenue") * 100, total, 1).cast("double").alias("pct_of_total"),
        rounded_ratio(cum * 100, total, 1).cast("double").alias("cumulative_pct"))


def rfm_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with completed lines.

    Recency counts back from the latest completed order date in ``orders``
    (even an order without lines); that as-of date is a scalar subquery.
    """
    ref = completed_orders(orders).agg(F.max("order_date")).scalar()
    per_customer = (order_totals(orders, lines).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("order_total").alias("monetary")))
    return per_customer.select(
        "customer_id",
        F.datediff(ref, F.col("last_order")).cast("int").alias("recency_days"),
        "frequency",
        F.round("monetary", 2).cast(MONEY_SUM).alias("monetary"))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Quintile scores, 5 best; ties split by customer id like ``NTILE``."""
    return with_ntiles(metrics, {
        "r_score": [desc("recency_days"), asc("customer_id")],
        "f_score": [asc("frequency"), asc("customer_id")],
        "m_score": [asc("monetary", nulls_first=True), asc("customer_id")],
    }, tiles)


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label from the three scores; the first matching rule wins."""
    out = None
    for label, rule in RFM_RULES:
        cond = rule(r, f, m)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(RFM_DEFAULT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def top_rfm_customers(segments: DataFrame, k: int = 25) -> DataFrame:
    return segments.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id")).limit(k)


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue, share and mean recency per segment."""
    g = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(MONEY_SUM).alias("monetary"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"))
    total = F.sum("customers").over(Window.partitionBy())
    return g.select("segment", "customers", "monetary",
                    F.round(F.col("customers") * 100.0 / total, 1).alias("share_pct"),
                    "avg_recency_days")


def _cohort_orders(orders: DataFrame) -> DataFrame:
    return completed_orders(orders).where(F.col("customer_id").isNotNull())


def first_order_months(orders: DataFrame) -> DataFrame:
    """Each customer's cohort: the month of the first completed order."""
    return (_cohort_orders(orders).groupBy("customer_id")
            .agg(F.min("order_date").alias("first_date"))
            .select("customer_id", month_text(F.col("first_date")).alias("cohort_month"),
                    F.trunc("first_date", "month").alias("_cohort_start")))


def _month_offset(d: Column, start: Column) -> Column:
    return ((F.year(d) - F.year(start)) * 12 + F.month(d) - F.month(start)).cast("int")


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Months since the customer's cohort month, for every completed order.

    Each order needs its customer's first month, a join back to a
    per-customer table; adaptive execution splits customers with very many
    orders over several tasks.
    """
    o = _cohort_orders(orders).select("order_id", "customer_id", "order_date")
    return (o.join(first_order_months(orders), "customer_id")
            .select("order_id", "customer_id", "cohort_month",
                    _month_offset(F.col("order_date"), F.col("_cohort_start"))
                    .alias("month_offset")))


def cohort_sizes(orders: DataFrame) -> DataFrame:
    return first_order_months(orders).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))


def cohort_retention(orders: DataFrame, max_offset: int = 6) -> DataFrame:
    """Active customers and retention per cohort and month offset 0..max_offset.

    Orders collapse to distinct (customer, month) pairs first, so a
    customer's window holds at most one row per month however many orders
    they place; offsets come from the minimum over that small window.
    """
    active = (_cohort_orders(orders)
              .select("customer_id", F.trunc("order_date", "month").alias("m"))
              .distinct())
    first = F.min("m").over(Window.partitionBy("customer_id"))
    rel = active.select("customer_id", first.alias("c"), "m").select(
        month_text(F.col("c")).alias("cohort_month"),
        _month_offset(F.col("m"), F.col("c")).alias("month_offset"))
    counts = (rel.where(F.col("month_offset").between(0, max_offset))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # every customer is active in their own cohort month, so the offset-0
    # count is the cohort size; a window over this small result replaces a
    # second pass and a join
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", size.alias("cohort_size"), "month_offset",
                         "active_customers").select(
        "cohort_month", "cohort_size", "month_offset", "active_customers",
        F.round(F.col("active_customers") * 100.0 / F.col("cohort_size"), 1)
        .alias("retention_pct"))


def customer_value_profile(shoppers: DataFrame, orders: DataFrame,
                           segments: DataFrame) -> DataFrame:
    """One row per registered shopper: sign-up data, cohort and RFM segment."""
    cohorts = first_order_months(orders).select("customer_id", "cohort_month")
    return (shoppers.select("customer_id", "signup_date", "country", "acquisition_channel")
            .join(cohorts, "customer_id", "left")
            .join(segments, "customer_id", "left")
            .select("customer_id", "signup_date", "country", "acquisition_channel",
                    "cohort_month", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "segment"))


def approx_monthly_active_customers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers with a completed order per month, from HLL sketches.

    The DataSketches HLL sketch is exact for small months and about 0.8%
    relative error at ``lg_k=14``; sketches are mergeable, so monthly
    sketches can be rolled up without rescanning orders.
    """
    return (_cohort_orders(orders)
            .groupBy(month_text(F.col("order_date")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                 .alias("active_customers")))


def order_value_quantiles(totals: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of completed order value (rank error ~1/accuracy)."""
    q = totals.where(F.col("order_total").isNotNull()).agg(
        F.percentile_approx("order_total", list(quantiles), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1)
        .alias("quantile"),
        F.col("order_value").cast(MONEY_SUM).alias("order_value"))


def channel_revenue_mix(totals: DataFrame) -> DataFrame:
    """Completed revenue and orders per month and sales channel, with the
    channel's share of the month's revenue (NULL channel is its own group)."""
    g = (totals.groupBy(month_text(F.col("order_date")).alias("month"), "channel")
         .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return g.select("month", "channel", F.round("revenue", 2).cast(MONEY_SUM).alias("revenue"),
                    "orders",
                    F.round(F.try_divide(F.col("revenue") * 100, month_total), 1).cast("double")
                    .alias("share_pct"))


def repeat_purchase_rates(orders: DataFrame, windows=(30, 60, 90)) -> DataFrame:
    """Per cohort month: customers and the share whose second completed order
    came within each window (days) of their first.

    Orders collapse to per-customer, per-day counts first, so the ordered
    window per customer holds at most one row per day however many orders a
    customer places; two orders on the first day count as a repeat after 0
    days.
    """
    per_day = (_cohort_orders(orders).groupBy("customer_id", "order_date")
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    runs = per_day.select("customer_id", "order_date", F.sum("n").over(w).alias("upto"))
    per_customer = runs.groupBy("customer_id").agg(
        F.min("order_date").alias("first"),
        F.min(F.when(F.col("upto") >= 2, F.col("order_date"))).alias("second"))
    gap = F.datediff(F.col("second"), F.col("first"))
    return per_customer.groupBy(month_text(F.col("first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.round(F.avg(F.coalesce(gap <= d, F.lit(False)).cast("double")) * 100, 1)
          .alias(f"within_{d}_pct") for d in windows])


def segment_migration(orders: DataFrame, lines: DataFrame, until: dt.date) -> DataFrame:
    """Customers and revenue per pair of RFM segments: as of ``until``, and with all orders.

    ``segment_before`` is NULL for customers without completed lines by then.
    """
    def segments(o: DataFrame, suffix: str) -> DataFrame:
        return rfm_segments(rfm_scores(rfm_metrics(o, lines))).select(
            "customer_id", F.col("segment").alias(f"segment_{suffix}"), F.col("monetary").alias(f"monetary_{suffix}"))
    before, after = segments(orders.where(F.col("order_date") <= F.lit(until)), "before"), segments(orders, "after")
    return after.join(before, "customer_id", "left").groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(f"monetary_{s}").cast(MONEY_SUM).alias(f"monetary_{s}") for s in ("before", "after")])


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share a completed order, with how often they do and the lift over chance."""
    # a task's pairs take far more memory than its lines, so lines are dealt out by their number, not their size,
    # by order from the start: one shuffle serves the joins, the distinct products and the pairs
    parts = 1 + lines.count() // LINES_PER_TASK
    orders, lines = orders.repartition(parts, "order_id"), lines.repartition(parts, "order_id")
    baskets = product_lines(orders, lines, products).select("order_id", "product_id").distinct().repartition(parts, "order_id")
    pairs = baskets.select("order_id", F.col("product_id").alias("product_a")).join(
        baskets.select("order_id", F.col("product_id").alias("product_b")), "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n = baskets.agg(F.count_distinct("order_id")).scalar()
    counted = (together.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
               .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                          (F.col("orders_together").cast("double") * n / F.col("orders_a") / F.col("orders_b")).alias("lift"))


def acquisition_value(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sign-ups, buyers, completed orders and revenue per country and acquisition channel.

    Orders without a registered shopper count where both are NULL.
    """
    spent = order_totals(orders, lines).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
    known = shoppers.select("customer_id", "country", "acquisition_channel", F.lit(1).alias("signup"))
    return known.join(spent, "customer_id", "full").groupBy("country", "acquisition_channel").agg(
        F.count("signup").alias("signups"),
        F.count_if(F.col("signup").isNotNull() & F.col("orders").isNotNull()).alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def price_change_effect(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue and price effect of each product's lines after a price rise, a cut or no change.

    Each priced line is compared with the product's line before it, by order
    date and line id.  The effect is what the change won or lost at the
    quantity sold.  Repeated lines count once.
    """
    priced = completed_lines(orders, lines.dropDuplicates(["order_item_id"])).where(F.col("unit_price").isNotNull())
    compared = with_previous(priced, "product_id", ["order_date", "order_item_id"], "unit_price", "earlier")
    change = F.col("unit_price") - F.col("earlier")
    direction = (F.when(change > 0, "rise").when(change < 0, "cut").when(change == 0, "same").otherwise("first"))
    return compared.groupBy("product_id", direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.sum(F.col("quantity") * change).cast(MONEY_SUM).alias("price_effect"))
