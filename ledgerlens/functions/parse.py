"""Parsing free text into dates and numbers, NULL when the text does not parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import WS, strip

# Date layouts tried in order; the first one that gives a valid calendar date
# wins.  Each is (shape the whole text must have, Spark datetime pattern).
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),              # 2024-05-17
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),              # 17/05/2024
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),              # 5/17/2024
    (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),            # 17.05.2024
    (r"^[A-Za-z]+ \d{1,2} \d{4}$", "MMMM d yyyy"),         # May 17 2024
    (r"^[A-Za-z]+ \d{1,2} \d{4}$", "MMM d yyyy"),          # Sep 17 2024
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),       # May 17, 2024
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),              # 2024/05/17
)

PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def parse_date(c: Column, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """First layout that yields a valid date wins; otherwise NULL.

    Month names are matched regardless of case (the text is capitalised
    before the name patterns are tried).
    """
    s = strip(c)
    named = F.initcap(F.lower(s))
    tries = []
    for shape, pattern in formats:
        text = named if "MMM" in pattern else s
        tries.append(F.when(s.rlike(shape), F.try_to_date(text, pattern)))
    return F.coalesce(*tries)


def parse_money(c: Column) -> Column:
    """Drop currency signs, white space and every comma, then read a plain decimal.

    Rounded half away from zero to cents; NULL when the rest is not a plain
    number.  No decimal comma: ``12,50`` reads as 1250.00.
    """
    s = F.regexp_replace(c, f"(?U)[€$£,]|{WS}", "")
    exact = F.when(s.rlike(PLAIN_DECIMAL), s).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def coerce_number(c: Column) -> Column:
    """Text to a finite double when it is a plain number (exponent allowed), else NULL."""
    s = strip(c)
    number = F.when(s.rlike(PLAIN_NUMBER), s).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)
