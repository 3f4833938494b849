"""Data profiles, quality gates and completeness, each a single aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import CANONICAL_COUNTRIES


def profile_table(df: DataFrame, stage: str) -> DataFrame:
    """Rows, columns and exact duplicate rows (NULL equal to NULL).

    Duplicates are counted through a grouped count over all columns, which
    combines map-side, so heavily repeated rows never meet in one task.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                      .alias("duplicate_rows")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns"),
        "duplicate_rows")


def profile_missing(df: DataFrame, stage: str) -> DataFrame:
    """NULL count and share per column, only for columns that have any."""
    a = df.agg(F.count(F.lit(1)).alias("_rows"),
               *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = a.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns]))
        .alias("m")).select("_rows", "m.*")
    return long.where(F.col("missing") > 0).select(
        F.lit(stage).alias("stage"), "column_name", "missing",
        (F.col("missing") / F.col("_rows")).alias("missing_share"))


GATES = ("no_duplicate_rows", "countries_canonical", "quantity_positive", "age_in_range",
         "dates_parsed")


def quality_gates(clean: DataFrame, min_date_share: float = 0.95,
                  countries: Sequence[str] = CANONICAL_COUNTRIES) -> DataFrame:
    """The five gates as (gate, passed); all are evaluated, none short-circuits."""
    dups = profile_table(clean, "x").select("duplicate_rows")
    a = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("country").isNotNull() & ~F.col("country").isin(list(countries)))
        .alias("bad_country"),
        F.count_if(F.col("quantity") <= 0).alias("bad_qty"),
        F.count_if(~F.col("customer_age").between(18, 100)).alias("bad_age"),
        F.count_if(F.col("order_date").isNotNull()).alias("dated"))
    dated_share = F.try_divide(F.col("dated").cast("double"), F.col("rows"))
    checks = [
        ("no_duplicate_rows", dups.scalar() == 0),
        ("countries_canonical", F.col("bad_country") == 0),
        ("quantity_positive", F.col("bad_qty") == 0),
        ("age_in_range", F.col("bad_age") == 0),
        ("dates_parsed", F.coalesce(dated_share > min_date_share, F.lit(False))),
    ]
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("gate"), c.alias("passed")) for n, c in checks])).alias("g")
    ).select("g.gate", "g.passed")


def completeness(df: DataFrame) -> DataFrame:
    """Share of non-NULL cells over all columns."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    a = df.agg(nulls.alias("_nulls"), F.count(F.lit(1)).alias("_rows"))
    return a.select((1 - F.try_divide(F.col("_nulls").cast("double"),
                                      F.col("_rows") * len(df.columns))).alias("completeness"))
