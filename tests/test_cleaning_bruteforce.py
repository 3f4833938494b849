"""The whole cleaning pipeline recomputed in plain Python, row by row."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from ledgerlens.plans import cleaning as P
from tests.helpers import assert_same_rows

TOKENS = {"", "n/a", "na", "null", "none", "-", "nan"}
COUNTRIES = {"germany": "Germany", "de": "Germany", "deutschland": "Germany", "france": "France",
             "fr": "France", "uk": "UK", "united kingdom": "UK", "u.k.": "UK", "england": "UK",
             "netherlands": "Netherlands", "nl": "Netherlands", "the netherlands": "Netherlands",
             "spain": "Spain", "es": "Spain", "españa": "Spain"}
DATES = [(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
         (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", "%d.%m.%Y"),
         (r"[A-Za-z]+ [0-9]{1,2} [0-9]{4}", "%B %d %Y"), (r"[A-Za-z]+ [0-9]{1,2} [0-9]{4}", "%b %d %Y"),
         (r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"), (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d")]


def missing(v):
    return v is None or v.strip().lower() in TOKENS


def date_of(v):
    if v is None:
        return None
    s = v.strip()
    for shape, fmt in DATES:
        if re.fullmatch(shape, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                pass
    return None


def money(v):
    if v is None:
        return None
    s = re.sub(r"[€$£,\s]", "", v)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    d = Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return d if abs(d) < Decimal("1e16") else None


def number(v):
    if v is None:
        return None
    s = v.strip()
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) else None


def name(v):
    if v is None:
        return None
    s = re.sub(r"\s+", " ", v.strip())
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.upper() if not prev_letter else ch.lower()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def clean(df: pd.DataFrame):
    rows = [tuple(None if missing(v) else v for v in r)
            for r in df.itertuples(index=False, name=None)]
    rows = list(dict.fromkeys(rows))
    out = []
    for oid, od, nm, em, co, cat, q, p, a in rows:
        qn, an = number(q), number(a)
        qn = qn if qn is not None and qn > 0 else None
        an = an if an is not None and 18 <= an <= 100 else None
        e = em.strip().lower() if em is not None else None
        price = money(p)
        rev = None
        if qn is not None and price is not None:
            rev = (Decimal(repr(qn)) * price).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out.append([oid, date_of(od), name(nm), e,
                    COUNTRIES.get(co.strip().lower()) if co is not None else None,
                    cat, qn, price, an, rev])
    by_cat = {}
    for r in out:
        if r[5] is not None and r[7] is not None:
            by_cat.setdefault(r[5], []).append(int(r[7] * 100))
    med = {k: (Decimal(str(statistics.median(v))) / 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
           for k, v in by_cat.items()}
    for r in out:
        if r[7] is None and r[5] is not None:
            r[7] = med.get(r[5])
    return [tuple(r) for r in out]


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_table_matches_python(spark, folder):
    raw = pd.read_parquet(f"{folder}/crm_extract.parquet")
    want = clean(raw)
    got = P._run(spark, folder).clean.collect()
    assert_same_rows(got, want)


def _distinct(raw, col):
    return {v for v in raw[col] if not missing(v)}


def test_column_jobs_match_python(spark, folder):
    raw = pd.read_parquet(f"{folder}/crm_extract.parquet")
    got = {r.raw_date: r.order_date for r in P.multi_format_date_parse(spark, folder).collect()}
    assert got == {v: date_of(v) for v in _distinct(raw, "order_date")}
    got = {r.raw_price: r.unit_price for r in P.money_text_parse(spark, folder).collect()}
    assert got == {v: money(v) for v in _distinct(raw, "unit_price")}
    got = {r.raw_name: r.customer_name for r in P.person_name_normalize(spark, folder).collect()}
    assert got == {v: name(v) for v in _distinct(raw, "customer_name")}
    got = {r.raw_country: r.country for r in P.country_canonicalize(spark, folder).collect()}
    assert got == {v: COUNTRIES.get(v.strip().lower()) for v in _distinct(raw, "country")}
    got = {r.raw_email: (r.email, r.valid) for r in P.email_normalize_validate(spark, folder).collect()}
    want = {}
    for v in _distinct(raw, "email"):
        e = v.strip().lower()
        want[v] = (e, re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", e) is not None)
    assert got == want
    got = {(r.column_name, r.raw_value): r.value for r in P.range_enforce(spark, folder).collect()}
    want = {}
    for col, ok in (("quantity", lambda x: x > 0), ("customer_age", lambda x: 18 <= x <= 100)):
        for v in _distinct(raw, col):
            x = number(v)
            want[(col, v)] = x if x is not None and ok(x) else None
    assert got == want


def test_profiles_gates_and_audit_match_python(spark, folder):
    raw = pd.read_parquet(f"{folder}/crm_extract.parquet")
    norm = [tuple(None if missing(v) else v for v in r) for r in raw.itertuples(index=False, name=None)]
    table = clean(raw)
    prof = {r.stage: r for r in P.table_profile(spark, folder).collect()}
    assert (prof["before"].rows, prof["before"].duplicate_rows) == (len(norm), len(norm) - len(set(norm)))
    assert (prof["after"].rows, prof["after"].columns) == (len(table), 10)
    miss = {(r.stage, r.column_name): r.missing for r in P.missing_profile(spark, folder).collect()}
    cols = ["order_id", "order_date", "customer_name", "email", "country", "category", "quantity",
            "unit_price", "customer_age", "revenue"]
    for i, c in enumerate(cols):
        n = sum(1 for r in table if r[i] is None)
        assert miss.get(("after", c), 0) == n
    nulls = sum(1 for r in table for v in r if v is None)
    assert P.completeness_score(spark, folder).first().completeness == \
        pytest.approx(1 - nulls / (len(table) * 10))
    gates = {r.gate: r.passed for r in P.quality_gates(spark, folder).collect()}
    assert gates["dates_parsed"] == (sum(1 for r in table if r[1] is not None) / len(table) > 0.95)
    audit = {r.metric: r.value for r in P.cleaning_audit(spark, folder).collect()}
    assert audit["rows_in"] == len(norm) and audit["rows_out"] == len(table)
    assert audit["countries_null"] == sum(1 for r in table if r[4] is None)
    assert audit["dates_null"] == sum(1 for r in table if r[1] is None)
    assert audit["prices_still_missing"] == sum(1 for r in table if r[7] is None)
