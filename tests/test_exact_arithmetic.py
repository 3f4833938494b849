"""Values at the edge of a number type or of a rounding step."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.stats import rounded_ratio
from ledgerlens.operators.cleaning import clean_extract
from ledgerlens.operators.experiments import srm_columns
from ledgerlens.operators.sales import sum_if
from ledgerlens.sources.csv import read_csv_text, write_csv


def test_ratio_is_rounded_once(spark):
    rows = [("5000.00", "1000001", 2, "0.00"), ("4.999998", "100", 1, "0.1"), ("3999.98", "99999.99", 1, "0.0"),
            ("-1.00", "8.00", 2, "-0.13"), ("1.00", "8.00", 2, "0.13"), ("1.00", "0.00", 2, None)]
    for part, whole, places, want in rows:
        part, whole = (F.lit(Decimal(x)).cast("decimal(38,2)") for x in (part, whole))
        got = spark.range(1).select(rounded_ratio(part, whole, places)).first()[0]
        assert got == (None if want is None else Decimal(want))


def test_arms_that_differ_by_billions(spark):
    row = spark.sql("SELECT 500000000000L AS n_c, 504000000000L AS n_t").select(*srm_columns()).first()
    assert abs(row.chi2 / (16e18 / 1004e9) - 1) < 1e-12 and row.srm_ok is False


def test_keys_that_fold_to_several_letters(spark):
    df = spark.createDataFrame([("STRASSE", 1), ("straße", 2), ("STRAẞE", 4)], "k string, v int")
    assert {r.total for r in sum_if(df, "k", "v").collect()} == {Decimal(7)}


def test_huge_numbers_and_line_breaks_survive_cleaning(spark, tmp_path):
    # made-up records: a product that overflows, an infinite number, a line break in a value
    names = ["order_id", "order_date", "customer_name", "email", "country", "category", "quantity", "unit_price",
             "customer_age"]
    rows = [("1", "2024-01-01", "A", "a@b.cd", "DE", "Toys", "1e20", "99999999999999", "30"),
            ("2", "2024-01-01", "B", "a@b.cd", "DE", "To\nys", "1e400", "5.00", "30")]
    clean = clean_extract(spark.createDataFrame(rows, names)).clean
    got = {r.order_id: r for r in clean.collect()}
    assert got["1"].revenue is None and got["2"].quantity is None and got["2"].category == "To\nys"
    write_csv(clean, str(tmp_path / "out"))
    assert {r.category for r in read_csv_text(spark, str(tmp_path / "out")).collect()} == {"Toys", "To\nys"}
