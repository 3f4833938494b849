"""Cleaning steps: edge cases worked out by hand, DuckDB for the simple steps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parse, text
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import quality as Q
from ledgerlens.plans import cleaning as P
from ledgerlens.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


def _apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, s {typ}")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_missing_tokens(spark):
    got = _apply(spark, text.null_if_missing, [" N/A ", "None", "-", "\t", " x ", " null "])
    assert got == [None, None, None, None, " x ", None]


def test_countries(spark):
    assert _apply(spark, text.canonicalize, ["GERMANY ", "U.K.", "España", "Italy", "ESPAÑA "]) == \
        ["Germany", "UK", "Spain", None, "Spain"]


def test_dates(spark):
    got = _apply(spark, parse.parse_date, ["04/01/2024", "4/1/2024", "03/23/2024", "07.04.2024",
                                            "March 23 2024", "31/02/2024", "soon", "03/04/24",
                                            "sep 3 2024", "May 17, 2024", "2024/05/17"])
    d = dt.date
    assert got == [d(2024, 1, 4), d(2024, 1, 4), d(2024, 3, 23), d(2024, 4, 7), d(2024, 3, 23),
                   None, None, None, d(2024, 9, 3), d(2024, 5, 17), d(2024, 5, 17)]


def test_money(spark):
    got = _apply(spark, parse.parse_money, ["€1,041.54", "$ 20", "12,50", "1.041,54", "-5",
                                             "(5.00)", "1,041.54 €"])
    assert got == [Decimal("1041.54"), Decimal("20.00"), Decimal("1250.00"), Decimal("1.04"),
                   Decimal("-5.00"), None, Decimal("1041.54")]


def test_numbers(spark):
    assert _apply(spark, parse.coerce_number, ["3", "3.0", "2.5", "1d", " 1e2 "]) == \
        [3.0, 3.0, 2.5, None, 100.0]


def test_names(spark):
    assert _apply(spark, text.normalize_name, ["  o'NEIL  anne-marie MÜLLER ", "a\tb c"]) == \
        ["O'Neil Anne-Marie Müller", "A B C"]


def test_emails(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(" A@B.COM ",), ("a@b",), (None,)], "e string")
    e = text.normalize_email(F.col("e"))
    got = [(r.x, r.ok) for r in df.select(e.alias("x"), text.email_is_valid(e).alias("ok")).collect()]
    assert got == [("a@b.com", True), ("a@b", False), (None, False)]


def test_ranges(spark):
    df = spark.createDataFrame([(0.0, 17.0), (1.0, 18.0), (None, 100.0), (2.0, 101.0)], "q double, a double")
    got = df.select(C.enforce_range(F.col("q"), C.valid_quantity(F.col("q"))).alias("q"),
                    C.enforce_range(F.col("a"), C.valid_age(F.col("a"))).alias("a")).collect()
    assert [(r.q, r.a) for r in got] == [(None, None), (1.0, 18.0), (None, 100.0), (2.0, None)]


def test_median_impute_and_revenue_before_imputation(spark):
    # made-up extract rows for the test
    raw = spark.createDataFrame([
        ("1", "2024-01-01", "a", "a@b.co", "de", "Tools", "2", "10", "30"),
        ("2", "2024-01-01", "a", "a@b.co", "de", "Tools", "2", "20", "30"),
        ("3", "2024-01-01", "a", "a@b.co", "de", "Tools", "2", "N/A", "30"),
        ("4", "2024-01-01", "a", "a@b.co", "de", None, "2", "10", "30"),
        ("5", "2024-01-01", "a", "a@b.co", "de", "null", "2", "", "30")], SCHEMAS["crm_extract"])
    got = {r.order_id: (r.unit_price, r.revenue) for r in C.clean_extract(raw).clean.collect()}
    assert got["3"] == (Decimal("15.00"), None)
    assert got["5"] == (None, None)
    assert got["1"] == (Decimal("10.00"), Decimal("20.00"))


def files_read(df) -> int:
    """How often the executed plan reads files; shuffles that Spark reuses count once."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString().count("FileScan")


def test_medians_count_prices_once(spark, small_dir):
    prices = spark.read.parquet(f"{small_dir}/crm_extract.parquet").select(
        "category", F.col("unit_price").try_cast("decimal(18,2)").alias("price"))
    assert files_read(C.values_at(prices.select("category", (F.col("price") * 100).cast("long").alias("cents")),
                                  ["category"], "cents", lambda n: F.array(n))) == 1


def test_clean_table_reads_the_extract_once(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/crm_extract.parquet")
    assert files_read(C.clean_extract(raw).clean) == 1


def test_medians_leave_out_rows_without_category_or_price(spark):
    rows = [("a", 1), ("a", 1), ("a", 4), ("a", None), (None, 2), (None, None), ("b", None), ("", 7)]
    df = spark.createDataFrame(rows, "category string, price int").withColumn("price", F.col("price").cast("decimal(18,2)"))
    assert sorted(map(tuple, C.group_medians(df, "price", "category").collect())) == [("", Decimal(7)), ("a", Decimal(1))]
    assert_same_rows(C.impute_group_median(df, "price", "category").collect(),
                     [("a", 1), ("a", 1), ("a", 4), ("a", 1), (None, 2), (None, None), ("b", None), ("", 7)])


def test_dedup_after_token_normalisation(spark):
    # made-up extract rows for the test
    raw = spark.createDataFrame([("1", "N/A", "a", "x", "de", "T", "1", "1", "30"),
                                 ("1", "null", "a", "x", "de", "T", "1", "1", "30")],
                                SCHEMAS["crm_extract"])
    assert C.clean_extract(raw).deduplicated.count() == 1


def test_dates_gate_is_strict(spark):
    # made-up clean rows for the test: 95 of 100 dated
    rows = [(str(i), dt.date(2024, 1, 1) if i < 95 else None, "A", "a@b.co", "UK", "T", 1.0,
             Decimal("1.00"), 30.0, Decimal("1.00")) for i in range(100)]
    clean = spark.createDataFrame(rows, "order_id string, order_date date, customer_name string, "
                                  "email string, country string, category string, quantity double, "
                                  "unit_price decimal(18,2), customer_age double, revenue decimal(18,2)")
    gates = {r.gate: r.passed for r in Q.quality_gates(clean).collect()}
    assert gates["dates_parsed"] is False and gates["no_duplicate_rows"] is True


def test_completeness(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    assert Q.completeness(df).first().completeness == pytest.approx(0.25)


def test_failed_gate_writes_nothing(spark, tmp_path):
    # a made-up extract whose only date cannot be parsed
    raw = spark.createDataFrame([("1", "soon", "a", "x", "de", "T", "1", "1", "30")],
                                SCHEMAS["crm_extract"])
    out = tmp_path / "run"
    with pytest.raises(P.QualityGateError):
        P.run_cleaning_job(spark, raw, str(out))
    assert not out.exists()


def test_audit_is_consistent(spark, sf_dir):
    audit = {r.metric: r.value for r in P.cleaning_audit(spark, sf_dir).collect()}
    assert audit["rows_in"] - audit["rows_out"] == audit["duplicates_dropped"]
    assert audit["prices_missing"] - audit["prices_filled"] == audit["prices_still_missing"]
    prof = {r.stage: r for r in P.table_profile(spark, sf_dir).collect()}
    assert prof["before"].rows == audit["rows_in"] and prof["after"].rows == audit["rows_out"]


def test_cleaning_job_round_trip(spark, sf_dir, tmp_path):
    out = P.run_cleaning_job(spark, spark.read.parquet(f"{sf_dir}/crm_extract.parquet"),
                             str(tmp_path / "run"))
    written = out.clean.collect()
    direct = P._run(spark, sf_dir).clean.collect()
    assert_same_rows(written, direct)
    report = {(r.section, r.metric): r.value for r in out.report.collect()}
    assert report[("gates", "dates_parsed")] == "true"
    assert report[("profile", "after.columns")] == "10"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_rejected_values_agree_with_each_step(spark, request, folder):
    d = request.getfixturevalue(folder)
    steps = {"country": (P.country_canonicalize, "raw_country", "country"),
             "order_date": (P.multi_format_date_parse, "raw_date", "order_date"),
             "unit_price": (P.money_text_parse, "raw_price", "unit_price")}
    bad = {(c, r[raw]): "invalid" for c, (job, raw, out) in steps.items() for r in job(spark, d).collect() if r[out] is None}
    bad |= {("email", r.raw_email): "invalid" for r in P.email_normalize_validate(spark, d).collect() if not r.valid}
    numbers = {(r.column_name, r.raw_value): r.value for r in P.numeric_coerce(spark, d).collect()}
    bad |= {(r.column_name, r.raw_value): "invalid" if numbers[r.column_name, r.raw_value] is None else "out of range"
            for r in P.range_enforce(spark, d).collect() if r.value is None}
    want = [(r.order_id, c, r[c], bad[c, r[c]]) for r in P.exact_duplicate_drop(spark, d).collect()
            for c in C.RAW_COLUMNS if (c, r[c]) in bad]
    got = P.extract_rejected_values(spark, d)
    assert want and got.columns == ["order_id", "column_name", "raw_value", "reason"]
    assert_same_rows(got.collect(), want)
    audit = {r.metric: r.value for r in P.cleaning_audit(spark, d).collect()}
    assert sum(w[1] == "quantity" and w[3] == "out of range" for w in want) == audit["quantities_nulled"]
