"""Text cleaning as Spark Column expressions (no Python UDFs).

White space means any Unicode white space, the same set Python's
``str.strip`` removes: Java's ``(?U)\\s`` plus the four ASCII separator
controls U+001C-U+001F.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{1C}-\x{1F}]"

# Texts that mean "no value" once stripped and lower-cased (the empty text too).
MISSING_TOKENS = ("", "n/a", "na", "null", "none", "-", "nan")

# Country spellings accepted by the cleaning job, keyed on stripped lower-case
# text, and the canonical name each maps to.  Anything else becomes NULL.
COUNTRY_ALIASES = {
    "germany": "Germany", "de": "Germany", "deutschland": "Germany",
    "france": "France", "fr": "France",
    "uk": "UK", "united kingdom": "UK", "u.k.": "UK", "england": "UK",
    "netherlands": "Netherlands", "nl": "Netherlands", "the netherlands": "Netherlands",
    "spain": "Spain", "es": "Spain", "españa": "Spain",
}
CANONICAL_COUNTRIES = ("Germany", "France", "UK", "Netherlands", "Spain")

EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"(?U)^{WS}+|{WS}+$", "")


def collapse_spaces(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), f"(?U){WS}+", " ")


def _missing_pattern(tokens: Sequence[str]) -> str:
    words = "|".join(re.escape(t) for t in tokens if t)
    return f"(?U)(?i)^{WS}*(?:{words})?{WS}*$"


def is_missing(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True for NULL and for texts that, stripped and lower-cased, are a missing token.

    One anchored, case-insensitive match: optional white space, an optional
    token, optional white space.
    """
    return c.isNull() | c.rlike(_missing_pattern(tokens))


def null_if_missing(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL for missing texts; every other text is kept exactly (untrimmed)."""
    return F.when(~is_missing(c, tokens), c)


def canonicalize(c: Column, mapping: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Look up stripped, lower-cased text in ``mapping``; unknown values become NULL."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, F.lower(strip(c)))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter,
    lower-case every other letter (``o'NEIL anne-marie`` -> ``O'Neil Anne-Marie``).

    The text is split in front of every letter that follows a non-letter;
    each piece then starts with the letter to capitalise.
    """
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    cap = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                 F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cap, ""))


def normalize_name(c: Column) -> Column:
    """Trim, collapse white space and title-case a person's name."""
    return title_case(collapse_spaces(c))


def normalize_email(c: Column) -> Column:
    """Trimmed, lower-cased address."""
    return F.lower(strip(c))


def email_is_valid(email: Column) -> Column:
    """Basic shape check of a normalised address; NULL is not valid."""
    return F.coalesce(email, F.lit("")).rlike(EMAIL_SHAPE)
