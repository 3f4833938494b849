"""Cleaning jobs over the raw ``crm_extract`` table.

``sales_extract_cleaning`` is the production job: it cleans, profiles,
evaluates the gates and writes the clean table and its quality report only
when every gate passes.  The other jobs expose one step or one report each,
as lazy DataFrames, for inspection and testing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parse import coerce_number, parse_date, parse_money
from ledgerlens.functions.text import canonicalize, email_is_valid, normalize_email, normalize_name
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import quality as Q
from ledgerlens.session import run_folder
from ledgerlens.sources.csv import read_csv_text, write_csv
from ledgerlens.sources.reports import read_quality_report, write_quality_report
from ledgerlens.sources.snapshots import new_snapshot, publish
from ledgerlens.sources.tables import read_table


class QualityGateError(RuntimeError):
    """Raised when at least one quality gate fails; nothing has been written."""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_extract")


def _run(spark: SparkSession, data_dir: str) -> C.CleaningRun:
    return C.clean_extract(_raw(spark, data_dir))


def missing_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract rows with missing-value spellings turned into NULL."""
    return _run(spark, data_dir).normalized


def exact_duplicate_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised rows of the raw extract."""
    return _run(spark, data_dir).deduplicated


def country_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct country text and its canonical country (NULL when unknown)."""
    t = C.distinct_texts(_raw(spark, data_dir), "country", "raw_country")
    return t.select("raw_country", canonicalize(F.col("raw_country")).alias("country"))


def multi_format_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text and the date it parses to (first matching format)."""
    t = C.distinct_texts(_raw(spark, data_dir), "order_date", "raw_date")
    return t.select("raw_date", parse_date(F.col("raw_date")).alias("order_date"))


def money_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price text and its amount in cents precision."""
    t = C.distinct_texts(_raw(spark, data_dir), "unit_price", "raw_price")
    return t.select("raw_price", parse_money(F.col("raw_price")).alias("unit_price"))


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct quantity and age text and the number it denotes."""
    t = C.numeric_texts(_raw(spark, data_dir))
    return t.select("column_name", "raw_value", coerce_number(F.col("raw_value")).alias("value"))


def range_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced quantities and ages with impossible values nulled."""
    t = numeric_coerce(spark, data_dir)
    return t.select("column_name", "raw_value",
                    C.enforce_range(F.col("value"), C.range_rule(F.col("column_name"), F.col("value")))
                    .alias("value"))


def person_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct name text and its tidied, title-cased form."""
    t = C.distinct_texts(_raw(spark, data_dir), "customer_name", "raw_name")
    return t.select("raw_name", normalize_name(F.col("raw_name")).alias("customer_name"))


def email_normalize_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct email text, normalised, with its shape check."""
    t = C.distinct_texts(_raw(spark, data_dir), "email", "raw_email")
    e = normalize_email(F.col("raw_email"))
    return t.select("raw_email", e.alias("email"), email_is_valid(e).alias("valid"))


def revenue_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, parsed price and derived revenue per deduplicated row (before imputation)."""
    f = _run(spark, data_dir).flagged
    return f.select("order_id", "quantity", F.col("_price_before").alias("unit_price"), "revenue")


def group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed price and the price after filling gaps with the category median."""
    f = _run(spark, data_dir).flagged
    return f.select("order_id", "category", F.col("_price_before").alias("price_before"),
                    "unit_price")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and duplicate rows before and after cleaning."""
    run = _run(spark, data_dir)
    return Q.profile_table(run.normalized, "before").unionByName(
        Q.profile_table(run.clean, "after"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after cleaning."""
    run = _run(spark, data_dir)
    return Q.profile_missing(run.normalized, "before").unionByName(
        Q.profile_missing(run.clean, "after"))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality gates of the clean table, all evaluated."""
    return Q.quality_gates(_run(spark, data_dir).clean)


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-null cells in the clean table."""
    return Q.completeness(_run(spark, data_dir).clean)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step found or changed, as (metric, value)."""
    return C.cleaning_audit(_run(spark, data_dir))


def extract_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that cleaning rejects, with the reason, to be corrected at its source."""
    return C.rejected_values(_run(spark, data_dir).deduplicated)


def quality_report(run: C.CleaningRun, gates: DataFrame | None = None) -> DataFrame:
    """Profiles, missing counts, gates, completeness and audit as (section, metric, value)."""
    prof = Q.profile_table(run.normalized, "before").unionByName(
        Q.profile_table(run.clean, "after"))
    prof = prof.select(F.explode(F.array(*[
        F.struct(F.concat(F.col("stage"), F.lit("." + m)).alias("metric"),
                 F.col(m).cast("string").alias("value")) for m in ("rows", "columns", "duplicate_rows")]))
        .alias("p")).select(F.lit("profile").alias("section"), "p.*")
    miss = Q.profile_missing(run.normalized, "before").unionByName(
        Q.profile_missing(run.clean, "after")).select(
        F.lit("missing").alias("section"),
        F.concat_ws(".", "stage", "column_name").alias("metric"), F.col("missing").cast("string").alias("value"))
    g = (gates if gates is not None else Q.quality_gates(run.clean)).select(
        F.lit("gates").alias("section"), F.col("gate").alias("metric"),
        F.when(F.col("passed"), "true").otherwise("false").alias("value"))
    comp = Q.completeness(run.clean).select(
        F.lit("completeness").alias("section"), F.lit("completeness").alias("metric"),
        F.format_string("%.6f", F.col("completeness")).alias("value"))
    audit = C.cleaning_audit(run).select(F.lit("audit").alias("section"), "metric",
                                         F.col("value").cast("string").alias("value"))
    return prof.unionByName(miss).unionByName(g).unionByName(comp).unionByName(audit)


@dataclass
class CleaningOutput:
    clean_path: str
    report_path: str
    clean: DataFrame
    report: DataFrame


def run_cleaning_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> CleaningOutput:
    """Clean ``raw``, evaluate every gate, and write only if all pass.

    The tidied rows are persisted once so that the gates, the audit, the
    report and the write all read the same rows without recomputing the
    pipeline.  Writes
    go to ``clean`` (headered CSV) and ``quality_report`` (JSON lines) in a new
    snapshot of ``out_dir``, which replaces the one before once both are written.
    """
    run = C.clean_extract(raw)
    # the flagged rows feed the clean table, the gates, the audit and the write
    flagged = run.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    clean = flagged.select(*C.CLEAN_COLUMNS)
    run = C.CleaningRun(run.normalized, run.deduplicated, flagged, clean)
    try:
        gates = Q.quality_gates(clean).collect()
        failed = [g.gate for g in gates if not g.passed]
        if failed:
            raise QualityGateError(f"quality gates failed: {', '.join(failed)}")
        gate_df = spark.createDataFrame([(g.gate, g.passed) for g in gates], "gate string, passed boolean")
        snapshot = new_snapshot(spark, out_dir)
        clean_path, report_path = f"{snapshot}/clean", f"{snapshot}/quality_report"
        write_csv(clean, clean_path)
        write_quality_report(quality_report(run, gate_df), report_path)
        publish(spark, snapshot)
    finally:
        flagged.unpersist()
    return CleaningOutput(clean_path, report_path,
                          read_written_clean(spark, clean_path), read_quality_report(spark, report_path))


def read_written_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table as written, typed again."""
    t = read_csv_text(spark, path)
    return t.select(
        "order_id", F.to_date("order_date").alias("order_date"), "customer_name", "email",
        "country", "category", F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.col("customer_age").cast("double").alias("customer_age"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"))


def sales_extract_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The production cleaning job: the clean table, written with its report
    only when every gate passes (raises :class:`QualityGateError` otherwise)."""
    out = out_dir or run_folder(spark, "sales_extract_cleaning")
    return run_cleaning_job(spark, _raw(spark, data_dir), out).clean


def clean_extract_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written clean CSV read back with every column as text."""
    out = out_dir or run_folder(spark, "clean_extract_export")
    return read_csv_text(spark, run_cleaning_job(spark, _raw(spark, data_dir), out).clean_path)


def quality_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written quality report, one row per figure."""
    out = out_dir or run_folder(spark, "quality_report_export")
    return run_cleaning_job(spark, _raw(spark, data_dir), out).report
