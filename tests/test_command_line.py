"""Jobs run from the command line, with parameters of their own."""

from __future__ import annotations

import argparse
import datetime as dt

import pytest

from ledgerlens import __main__ as cli
from ledgerlens.plans import sales
from ledgerlens.sources.snapshots import latest


def test_options():
    assert cli.option('filters={"regions": ["Pacific"]}') == ("filters", {"regions": ["Pacific"]})
    assert cli.option("prefix=03") == ("prefix", "03")
    with pytest.raises(argparse.ArgumentTypeError):
        cli.option("prefix")
    assert {"score_subscribers", "retail_report_run", "streaming_daily_revenue"} <= set(cli.jobs())


def test_dashboard_takes_filters(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["run", "sales_filter", small_dir, "--out", out, "--option",
              'filters={"date_range": ["2023-02-01", "2023-03-31"], "regions": ["Pacific"]}'])
    got = spark.read.parquet(latest(spark, out))
    want = sales.sales_filter(spark, small_dir, {}).where(
        "region = 'Pacific' AND order_date BETWEEN DATE'2023-02-01' AND DATE'2023-03-31'")
    assert got.count() == want.count() > 0
    days = [r.order_date for r in got.select("order_date").distinct().collect()]
    assert min(days) >= dt.date(2023, 2, 1) and max(days) <= dt.date(2023, 3, 31)
