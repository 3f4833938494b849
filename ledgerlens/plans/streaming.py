"""Streaming jobs run over a data folder until every table file is processed.

Checkpoints and output tables go to a fresh folder under the session's shared
checkpoint folder unless ``out_dir`` is given; pass the same ``out_dir`` again
to resume a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_folder
from ledgerlens.sources.tables import stream_source
from ledgerlens.streaming import jobs as J


def streaming_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "streaming_daily_revenue")
    folder, glob = stream_source(spark, data_dir, "order_lines")
    return J.run_daily_revenue(spark, folder, J.orders_table(spark, data_dir),
                               f"{out}/daily_revenue", f"{out}/checkpoint", source_glob=glob)


def streaming_experiment_monitor(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "streaming_experiment_monitor")
    folder, glob = stream_source(spark, data_dir, "experiment_sessions")
    return J.run_experiment_monitor(spark, folder, f"{out}/daily_arms", f"{out}/late_sessions",
                                    f"{out}/checkpoint", source_glob=glob)


def streaming_extract_cleaning(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "streaming_extract_cleaning")
    folder, glob = stream_source(spark, data_dir, "crm_extract")
    return J.run_extract_cleaning(spark, folder, f"{out}/clean", f"{out}/checkpoint",
                                  source_glob=glob)
