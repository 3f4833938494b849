"""Display texts for KPI cards, built from JVM-side ``format_number``.

``format_number`` rounds half to even and inserts thousands separators, the
same conventions as Python's format mini-language for ``,.0f``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def money_label(c: Column, symbol: str = "€") -> Column:
    """``€1,234,568``; negatives read ``€-1,234``."""
    return F.concat(F.lit(symbol), F.format_number(c.cast("double"), 0))


def percent_label(ratio: Column, decimals: int = 1) -> Column:
    """A ratio as a percentage, ``0.0921`` -> ``9.2%``."""
    return F.concat(F.regexp_replace(F.format_number(ratio.cast("double") * 100, decimals), ",", ""),
                    F.lit("%"))


def delta_label(pct: Column, decimals: int = 1, suffix: str = "% MoM") -> Column:
    """A percentage change, ``-3.14`` -> ``-3.1% MoM``; NULL stays NULL."""
    return F.when(pct.isNotNull(), F.concat(
        F.regexp_replace(F.format_number(pct.cast("double"), decimals), ",", ""), F.lit(suffix)))


def format_metrics(df: DataFrame, money: Sequence[str] = (), percent: Sequence[str] = (),
                   delta: Sequence[str] = ()) -> DataFrame:
    """Replace the named columns by their display texts (money, percent, delta)."""
    kinds = {**{c: money_label for c in money}, **{c: percent_label for c in percent},
             **{c: delta_label for c in delta}}
    return df.select(*[kinds[c](F.col(c)).alias(c) if c in kinds else F.col(c)
                       for c in df.columns])
