"""The streaming jobs.

All three take a source folder of Parquet files (``source_glob`` picks the
files of one table inside it), a checkpoint folder and an output folder, and
run until every file present has been processed (``availableNow``).  Run
them again after new files arrive, or after a stop: the checkpoint resumes
exactly where the last committed batch ended.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import cleaning as C
from ledgerlens.operators import retail as R
from ledgerlens.operators.experiments import CONTROL, TREATMENT
from ledgerlens.sources.tables import SCHEMAS, read_table
from ledgerlens.streaming.tables import read_latest, upsert

LATE_AFTER_HOURS = 48
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema: StructType, source_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if source_glob:
        r = r.option("pathGlobFilter", source_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


@contextmanager
def _large_state(spark: SparkSession):
    """Start queries with the RocksDB state store unless a provider is configured.

    The provider is recorded in the checkpoint when a query first starts, so
    restarts keep it; the session setting is restored afterwards.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER_KEY)


def daily_revenue_stream(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Running per-day completed line count and revenue (stream-static join)."""
    o = R.completed_orders(orders).select("order_id", "order_date")
    return (R.with_line_total(lines).join(o, "order_id")
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("line_total").cast("decimal(38,2)").alias("revenue")))


def run_daily_revenue(spark: SparkSession, lines_folder: str, orders: DataFrame, table: str,
                      checkpoint: str, source_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the day totals of each micro-batch into ``table`` by order_date.

    The aggregation state lives in the checkpoint; each batch emits the new
    totals of the days it touched (update mode) and writes them as its own
    batch of the upsert table.
    """
    lines = read_stream(spark, lines_folder, SCHEMAS["order_lines"], source_glob,
                        max_files_per_trigger)
    agg = daily_revenue_stream(lines, orders)
    w = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: upsert(df, table, batch_id, ["order_date"]))
    _run(w, checkpoint)
    return read_daily_revenue(spark, table)


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["order_date"],
                       "order_date date, lines bigint, revenue decimal(38,2)").select(
        "order_date", "lines", "revenue")


def is_late(hours: int = LATE_AFTER_HOURS):
    return F.col("logged_at") > F.col("session_start") + F.expr(f"INTERVAL {hours} HOURS")


def run_experiment_monitor(spark: SparkSession, sessions_folder: str, table: str, late_table: str,
                           checkpoint: str, source_glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Daily per-arm sessions, conversions and revenue from on-time sessions.

    Sessions logged more than ``late_after_hours`` after they started never
    enter the totals; they are appended to ``late_table`` by a second query
    with its own checkpoint (the file sink's log makes it exactly-once).
    """
    s = read_stream(spark, sessions_folder, SCHEMAS["experiment_sessions"], source_glob,
                    max_files_per_trigger)
    late = is_late(late_after_hours)
    _run(s.where(late).writeStream.format("parquet").option("path", late_table),
         f"{checkpoint}/late")
    agg = (s.where(~late & F.col("group").isin(CONTROL, TREATMENT))
           .groupBy("date", "group")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.sum("converted").cast("long").alias("conversions"),
                F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    w = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: upsert(df, table, batch_id, ["date", "group"]))
    _run(w, f"{checkpoint}/totals")
    return read_monitor(spark, table)


def read_monitor(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["date", "group"],
                       "date date, group string, sessions bigint, conversions bigint, "
                       "revenue decimal(38,2)").select(
        "date", "group", "sessions", "conversions", "revenue")


def run_extract_cleaning(spark: SparkSession, raw_folder: str, table: str, checkpoint: str,
                         source_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean raw records as they arrive and append each distinct record once.

    Records equal after missing-token normalisation to any earlier record
    are dropped by streaming deduplication (its keys live in the state
    store, kept in RocksDB), then cleaned row by row -- no price imputation, which would need
    the whole table -- and appended through the exactly-once file sink.
    """
    raw = read_stream(spark, raw_folder, SCHEMAS["crm_extract"], source_glob,
                      max_files_per_trigger)
    normalized = C.normalize_missing(raw.select(*C.RAW_COLUMNS))
    cleaned = C.clean_record_stream(normalized.dropDuplicates(list(C.RAW_COLUMNS)))
    # every distinct record key stays in the state store: keep it in RocksDB
    with _large_state(spark):
        _run(cleaned.writeStream.format("parquet").option("path", table).outputMode("append"),
             checkpoint)
    return spark.read.schema(cleaned.schema).parquet(table)


def orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders")
