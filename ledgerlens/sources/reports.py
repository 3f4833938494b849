"""The cleaning run's quality report as one JSON-lines file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = "section string, metric string, value string"


def write_quality_report(report: DataFrame, path: str) -> None:
    """Write (section, metric, value) rows as one JSON-lines file in the new folder ``path``."""
    report.select("section", "metric", "value").coalesce(1).write.json(path)


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path)
