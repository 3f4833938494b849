"""Language identification: accuracy on whole pages, and evidence beside the text."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.language_id import HIDDEN, identify_languages
from ledgerlens.llm.queries import page_languages


def test_declared_pages(spark, sf_dir):
    rows = page_languages(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/pages.parquet").count()
    sure = [r for r in rows if r.declared in ("en", "de", "fr", "es")]
    assert len(sure) > 100 and sum(r.lang == r.declared for r in sure) > 0.9 * len(sure)
    assert all(0 < r.probability <= 1 for r in rows)


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame([("en", "the house and the garden " * 9), ("de", "das haus und der garten " * 9),
                                  (None, "x"), ("fr", None)], "lang string, text string")


def test_other_evidence_decides_short_pages(spark, samples):
    # made-up pages: two hosts with clear habits, and pages without text
    rows = [(i, f"http://a.example.de/{i}", "<html lang='de'><p>das haus und der garten") for i in range(30)]
    rows += [(100 + i, f"http://b.example.uk/{i}", "<html lang=\"en\"><p>the house and the garden") for i in range(30)]
    rows += [(200, "http://a.example.de/x", ""), (201, "http://b.example.uk/x", None), (202, None, None),
             (203, "no address", "<script>der garten</script><!-- das --> the garden"), (204, "http://c.example.de", "<p>" * 90000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host")
    got = {r.page_id: r for r in identify_languages(pages, samples).collect()}
    assert len(got) == len(rows)
    assert (got[0].lang, got[100].lang, got[200].lang, got[201].lang, got[203].lang) == ("de", "en", "de", "en", "en")


def test_empty_tables(spark, samples):
    pages = spark.createDataFrame([(1, "http://x.y", "z")], "page_id long, url string, html string")
    assert identify_languages(pages.limit(0), samples).count() == 0
    assert identify_languages(pages, samples.limit(0)).first().lang is None


def test_open_markup_is_dropped_in_one_pass(spark):
    """Made-up pages that open comments, scripts and tags without closing them."""
    pages = [("a <b class='x'>bold</b> 1 < 2 <!-- gone --> end <script>x<y</script>.", "a  bold  1 < 2   end  ."),
             ("seen <!-- never closed <p>", "seen  "), ("seen <SCRIPT>x", "seen  "), ("<" * 3, "<<<")]
    for html, text in pages:
        shown = spark.createDataFrame([(html,)], "html string").select(F.regexp_replace("html", HIDDEN, " ")).first()[0]
        assert shown == text
    for part in ("<!-- open ", "<script>", "<a ", "<style x "):
        page = spark.range(1).select(F.repeat(F.lit(part), 10_000_000 // len(part)).alias("html"))
        start = time.monotonic()
        page.select(F.length(F.regexp_replace("html", HIDDEN, " "))).collect()
        assert time.monotonic() - start < 20
