"""Headered CSV files in and out.

Readers keep white space inside values (Spark's CSV reader would not trim by
default, and we say so explicitly) and writers turn trimming off too, so a
value such as ``'PACIFIC '`` survives a round trip.  Large files are read by
many tasks, also where quoted values hold line breaks; the latter needs
``spark.checkpoint.dir``.  Of files with line breaks in values, one task still
reads a whole one if quotes stand inside unquoted values, if the header isn't
the column names, or to infer types.  NULL is written as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ordering import asc, with_running_totals

# Field texts that count as missing when an extract is read as raw text: the
# empty field and the usual spreadsheet / dataframe spellings of "not
# available".  Matching is exact (case and spaces matter).
RAW_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null")

#: Keeps written files small enough for one task each.
ROWS_PER_FILE = 1_000_000

#: Up to this size one task reads a whole file if values hold line breaks.
WHOLE_FILE_BYTES = 128 * 2**20

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_FORMAT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', **_KEEP_SPACES}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files, with their place and whether they hold an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", (quotes % 2).alias("odd"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))


def _outside_quotes(text: Column) -> Column:
    """``text`` with one quote in place of each quoted stretch."""
    return F.regexp_replace(text, '"[^"]*"', '"')


def _stray_quotes(text: Column) -> Column:
    """Whether quotes stand elsewhere than around values or doubled inside them."""
    return _outside_quotes(text).rlike('[^,"]"|"[^,"]')


def _read(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    reader = spark.read.options(**_FORMAT, **options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    # Blank lines and carriage returns get their meaning from the lines around them.
    # With quotes inside unquoted values, a value may go on after an even number of quotes.
    opens = _stray_quotes(F.col("value")) & F.replace("value", F.lit('""'), F.lit("")).rlike('(^|,)"[^"]*$')
    tied = (F.col("odd") == 1) | F.col("value").contains("\r") | (F.trim("value") == "") | opens
    any_tied, largest = _lines(spark, path).agg(F.bool_or(tied), F.max("bytes")).first()
    if not any_tied:
        return reader.option("lineSep", "\n").csv(path)
    whole = reader.option("multiLine", "true").csv(path)
    if largest <= WHOLE_FILE_BYTES or options.get("inferSchema") == "true":
        return whole
    records = _rejoined_records(spark, path, whole.columns)
    if records is None:
        return whole
    parsed = F.from_csv("record", whole.schema.toDDL(), {**_FORMAT, **options, "header": "false", "multiLine": "true"})
    return records.select(parsed.alias("row")).select("row.*")


def _rejoined_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """One row a record, without headers; lines that a quoted value spans are joined again.

    A line lies inside such a value if an odd number of lines with an odd
    number of quotes come before it.  That holds only where all quotes enclose
    values or are doubled inside them, and each file starts with the header
    ``columns``; otherwise the result is None.
    """
    place = ["file", "block", "line"]
    lines = with_running_totals(_lines(spark, path), [asc(c) for c in place], {"odds": F.col("odd")})
    heads = lines.groupBy("file").agg(F.min(F.struct("block", "line", "value", "odds")).alias("head"))
    lines = lines.join(F.broadcast(heads), "file")
    crlf = F.col("head.value").endswith("\r")
    starts_inside, ends_inside = (F.col("odds") - F.col("odd")) % 2 == 1, F.col("odds") % 2 == 1
    text = F.when(crlf, F.regexp_replace("value", "\r$", "")).otherwise(F.col("value"))
    closed = F.concat(F.when(starts_inside, '"').otherwise(""), text, F.when(ends_inside, '"').otherwise(""))
    is_head = (F.col("block") == F.col("head.block")) & (F.col("line") == F.col("head.line"))
    names = F.from_csv(text, ", ".join(f"c{i} string" for i in range(len(columns) + 1)), _FORMAT | {"header": "false"})
    other_head = is_head & (starts_inside | ends_inside | ~names.eqNullSafe(
        F.struct(*[F.lit(c).alias(f"c{i}") for i, c in enumerate([*columns, None])])))
    if not lines.where(_stray_quotes(closed) | _outside_quotes(closed).contains("\r") | other_head).isEmpty():
        return None
    lines = lines.where(~is_head).select(
        *place, "odds", text.alias("value"), (starts_inside | ends_inside).alias("part"))
    joined = (lines.where("part").groupBy(F.ceil(F.col("odds") / 2))
              .agg(F.array_sort(F.collect_list(F.struct(*place, "value"))).alias("parts"))
              .select(F.array_join("parts.value", "\n").alias("record")))
    return lines.where(~F.col("part") & (F.col("value") != "")).select(F.col("value").alias("record")).unionAll(joined)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_cols: Sequence[str] = (), date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a headered CSV with a declared schema (or inferred types).

    Columns in ``date_cols`` are parsed as dates when the schema does not
    already type them.  A missing path is an error, not an empty result.
    """
    infer = {"inferSchema": "true"} if schema is None else {}
    df = _read(spark, path, schema, dateFormat=date_format, **infer)
    for c in date_cols:
        if not isinstance(df.schema[c].dataType, T.DateType):
            df = df.withColumn(c, F.to_date(F.col(c), date_format))
    return df


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text exactly as written; only empty fields are NULL."""
    return _read(spark, path)


def read_csv_raw(spark: SparkSession, path: str,
                 null_tokens: Sequence[str] = RAW_NULL_TOKENS) -> DataFrame:
    """Every column as untrimmed text, NULL for the standard missing tokens only."""
    df = read_csv_text(spark, path)
    return df.select(*[F.when(~F.col(c).isin(list(null_tokens)), F.col(c)).alias(c)
                       for c in df.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV in the new folder ``path``; NULL as empty.

    ``single_file`` coalesces to one part file, only for small outputs.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.option("header", "true").option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("dateFormat", "yyyy-MM-dd")
     .option("maxRecordsPerFile", ROWS_PER_FILE).options(**_KEEP_SPACES).csv(path))
