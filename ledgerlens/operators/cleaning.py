"""Audited cleaning of a raw, all-text CRM order extract.

Order of work: missing-value tokens become NULL in every column, exact
duplicate rows are dropped (before any other tidying, so only true repeats
collapse), then one projection parses and tidies every column and carries
boolean audit flags alongside.  Revenue is derived *before* prices are
imputed, so an imputed price never feeds revenue.  Prices are imputed with
the exact median of the row's category, found from counts and joined back --
rows with a NULL category are never filled.

Every audit count is a flag in the cleaning projection, so the whole audit
is one aggregate instead of one job per step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import coerce_number, parse_date, parse_money
from ledgerlens.functions.text import (canonicalize, email_is_valid, normalize_email,
                                       normalize_name, null_if_missing)
from ledgerlens.operators.selection import values_at

RAW_COLUMNS = ("order_id", "order_date", "customer_name", "email", "country", "category",
               "quantity", "unit_price", "customer_age")
CLEAN_COLUMNS = ("order_id", "order_date", "customer_name", "email", "country", "category",
                 "quantity", "unit_price", "customer_age", "revenue")
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Ranges:
    """Valid ranges; values outside become NULL while the row stays."""

    min_quantity_exclusive: float = 0.0
    min_age: float = 18.0
    max_age: float = 100.0


def normalize_missing(df: DataFrame, columns=None) -> DataFrame:
    """NULL for missing-value spellings in every (given) text column."""
    cols = columns or df.columns
    return df.select(*[null_if_missing(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all columns with NULL equal to NULL."""
    return df.dropDuplicates()


def valid_quantity(q: Column, r: Ranges = Ranges()) -> Column:
    return q > r.min_quantity_exclusive


def valid_age(a: Column, r: Ranges = Ranges()) -> Column:
    return a.between(r.min_age, r.max_age)


def enforce_range(value: Column, valid: Column) -> Column:
    """Keep ``value`` only where ``valid`` holds (NULL stays NULL)."""
    return F.when(valid, value)


def derive_revenue(quantity: Column, unit_price: Column) -> Column:
    """``quantity * unit_price`` rounded half away from zero to cents."""
    exact = F.try_multiply(quantity.try_cast("decimal(38,10)"), unit_price)
    return F.round(exact, 2).try_cast(MONEY)


def tidy(deduped: DataFrame, ranges: Ranges = Ranges()) -> DataFrame:
    """Parse and tidy every column of deduplicated rows, with audit flags.

    Output: the ten clean columns (``unit_price`` not yet imputed) plus
    ``_country_null``, ``_date_null``, ``_qty_nulled``, ``_age_nulled``,
    ``_bad_email`` and ``_price_missing``.
    """
    q = coerce_number(F.col("quantity"))
    a = coerce_number(F.col("customer_age"))
    email = normalize_email(F.col("email"))
    t = deduped.select(
        F.col("order_id"),
        parse_date(F.col("order_date")).alias("order_date"),
        normalize_name(F.col("customer_name")).alias("customer_name"),
        email.alias("email"),
        canonicalize(F.col("country")).alias("country"),
        F.col("category"),
        q.alias("_q"), a.alias("_a"),
        parse_money(F.col("unit_price")).alias("unit_price"),
        (~email_is_valid(email)).alias("_bad_email"))
    quantity = enforce_range(F.col("_q"), valid_quantity(F.col("_q"), ranges))
    age = enforce_range(F.col("_a"), valid_age(F.col("_a"), ranges))
    return t.select(
        "order_id", "order_date", "customer_name", "email", "country", "category",
        quantity.alias("quantity"), "unit_price", age.alias("customer_age"),
        derive_revenue(quantity, F.col("unit_price")).alias("revenue"),
        F.col("country").isNull().alias("_country_null"),
        F.col("order_date").isNull().alias("_date_null"),
        F.coalesce(F.col("_q") <= ranges.min_quantity_exclusive, F.lit(False)).alias("_qty_nulled"),
        F.coalesce(~valid_age(F.col("_a"), ranges), F.lit(False)).alias("_age_nulled"),
        "_bad_email",
        F.col("unit_price").isNull().alias("_price_missing"))


def group_medians(df: DataFrame, value: str, by: str) -> DataFrame:
    """Exact median of ``value`` per non-null ``by`` (half-to-even cents).

    The middle one or two values are found among integer cents from counts,
    so a large group is spread over many tasks and the mean is exact before
    the final rounding.
    """
    cents = df.select(by, (F.col(value) * 100).cast("long").alias("_cents"))
    middle = values_at(cents, [by], "_cents", lambda n: F.array_distinct(F.array(
        F.floor((n + 1) / 2), F.floor(n / 2) + 1)))
    mean = F.sum(F.col("_cents").cast("decimal(20,0)")) / F.count(F.lit(1))
    return middle.groupBy(by).agg(F.bround(mean / 100, 2).cast(MONEY).alias("_median"))


def impute_group_median(df: DataFrame, value: str = "unit_price", by: str = "category",
                        keep_before: str | None = None) -> DataFrame:
    """Fill NULL ``value`` with the exact median of the same ``by`` group.

    Rows whose group key is NULL, or whose group has no value at all, keep
    NULL.  With ``keep_before`` the original value is kept under that name.
    """
    # null-safe, as another join would filter the rows behind the medians, and Spark would prepare df twice
    medians = group_medians(df, value, by).withColumnRenamed(by, "_group")
    j = df.join(medians, F.col(by).eqNullSafe(F.col("_group")), "left")
    cols = []
    for c in df.columns:
        if c == value:
            if keep_before:
                cols.append(F.col(value).alias(keep_before))
            cols.append(F.coalesce(F.col(value), F.col("_median")).alias(value))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


@dataclass
class CleaningRun:
    """Every stage of one cleaning run, as lazy DataFrames."""

    normalized: DataFrame      # raw rows with missing tokens as NULL
    deduplicated: DataFrame    # distinct normalised rows
    flagged: DataFrame         # tidied rows with audit flags, prices not imputed
    clean: DataFrame           # the ten clean columns, prices imputed


def clean_extract(raw: DataFrame, ranges: Ranges = Ranges()) -> CleaningRun:
    normalized = normalize_missing(raw.select(*RAW_COLUMNS))
    deduped = drop_exact_duplicates(normalized)
    flagged = impute_group_median(tidy(deduped, ranges), keep_before="_price_before")
    clean = flagged.select(*CLEAN_COLUMNS)
    return CleaningRun(normalized, deduped, flagged, clean)


def clean_record_stream(normalized: DataFrame, ranges: Ranges = Ranges()) -> DataFrame:
    """Row-by-row cleaning for records arriving as a stream: no imputation."""
    return tidy(normalized, ranges).select(*CLEAN_COLUMNS)


def cleaning_audit(run: CleaningRun) -> DataFrame:
    """What each step found or changed, as (metric, value) rows."""
    rows_in = run.normalized.agg(F.count(F.lit(1)).alias("v"))
    f = run.flagged
    a = f.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if("_country_null").alias("countries_null"),
        F.count_if("_date_null").alias("dates_null"),
        F.count_if("_qty_nulled").alias("quantities_nulled"),
        F.count_if("_age_nulled").alias("ages_nulled"),
        F.count_if("_bad_email").alias("bad_emails"),
        F.count_if("_price_missing").alias("prices_missing"),
        F.count_if(F.col("_price_missing") & F.col("unit_price").isNotNull()).alias("prices_filled"))
    a = a.select("*", rows_in.scalar().alias("rows_in"))
    metrics = ["rows_in", "rows_out", "duplicates_dropped", "countries_null", "dates_null",
               "quantities_nulled", "ages_nulled", "bad_emails", "prices_missing",
               "prices_filled", "prices_still_missing"]
    a = a.select("*", (F.col("rows_in") - F.col("rows_out")).alias("duplicates_dropped"),
                 (F.col("prices_missing") - F.col("prices_filled")).alias("prices_still_missing"))
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
        for m in metrics])).alias("mv")).select("mv.metric", "mv.value")


# Column-level views used by the per-column jobs: one row per distinct text.

def distinct_texts(raw: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-missing texts of one raw column."""
    c = null_if_missing(F.col(column))
    return raw.select(c.alias(alias)).where(F.col(alias).isNotNull()).distinct()


def numeric_texts(raw: DataFrame, columns=("quantity", "customer_age")) -> DataFrame:
    """(column_name, raw_value) for each distinct non-missing text of numeric columns."""
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), null_if_missing(F.col(c)).alias("raw_value"))
        for c in columns])).alias("kv")).select("kv.*")
    return stacked.where(F.col("raw_value").isNotNull()).distinct()


def range_rule(column_name: Column, value: Column, ranges: Ranges = Ranges()) -> Column:
    return (F.when(column_name == "quantity", valid_quantity(value, ranges))
            .when(column_name == "customer_age", valid_age(value, ranges)))


def rejected_values(deduped: DataFrame) -> DataFrame:
    """(order_id, column_name, raw_value, reason) of each cell that ``tidy`` nulls or flags.

    A number outside its range is ``out of range``, all else ``invalid``.
    Missing values are not rejected.
    """
    def cell(name: str, accepted: Column, reason: Column | str = "invalid") -> Column:
        rejected = F.col(name).isNotNull() & ~F.coalesce(accepted, F.lit(False))
        reason = F.lit(reason) if isinstance(reason, str) else reason
        return F.when(rejected, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                                         reason.alias("reason")))

    def number(name: str) -> Column:
        value = coerce_number(F.col(name))
        return cell(name, range_rule(F.lit(name), value),
                    F.when(value.isNotNull(), "out of range").otherwise("invalid"))
    cells = [cell("country", canonicalize(F.col("country")).isNotNull()),
             cell("order_date", parse_date(F.col("order_date")).isNotNull()),
             cell("unit_price", parse_money(F.col("unit_price")).isNotNull()),
             cell("email", email_is_valid(normalize_email(F.col("email")))),
             number("quantity"), number("customer_age")]
    return deduped.select("order_id", F.inline(F.array_compact(F.array(*cells))))
