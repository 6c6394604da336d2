"""Counts typed by hand, the net-allocation brackets and bale packing.

Household sizes arrive as text ("7 ", "3.0", "4.5", "NA", "five"). They are
parsed by one rule everywhere: strip Unicode white space; a decimal number
with an integral value gives that integer; NA-like tokens are missing;
anything else is not a count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netwise.functions.text import strip

# Tokens that mean "no value" once the text is stripped.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]

# Allocation brackets: (largest household size, nets). Sizes <= 0 get no net;
# sizes above the last bracket get MAX_NETS.
NET_BRACKETS = [(0, 0), (2, 1), (4, 2), (6, 3)]
MAX_NETS = 4

# Nets per bale.
BALE_SIZE = 50

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INTEGRAL = r"^([+-]?)([0-9]*)(\.0*)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text: Column | str) -> Column:
    """Integer value of a typed count, or null when it is not one.

    "3.0" gives 3, "-1" gives -1 and " 7" gives 7; "4.5", "NA", "five" and
    null give null.
    """
    t = strip(text)
    sign = F.regexp_extract(t, _INTEGRAL, 1)
    digits = F.regexp_extract(t, _INTEGRAL, 2)
    integral = t.rlike(_DECIMAL) & t.rlike(_INTEGRAL)
    value = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("bigint")
    return F.when(integral, F.when(sign == "-", -value).otherwise(value))


def count_issue(text: Column | str) -> Column:
    """Why a typed count has no value: "missing", "fraction", "unparsable", or null."""
    t = strip(text)
    return (
        F.when(t.isNull() | t.isin(NA_TOKENS), F.lit("missing"))
        .when(parse_count(text).isNotNull(), F.lit(None).cast("string"))
        .when(t.rlike(_DECIMAL), F.lit("fraction"))
        .otherwise(F.lit("unparsable"))
    )


def is_na_like(text: Column | str) -> Column:
    """True when the text is null or, once stripped, an NA-like token."""
    t = strip(text)
    return t.isNull() | t.isin(NA_TOKENS)


def members_or_zero(text: Column | str) -> Column:
    """Household size as the plans use it: parsed count, anything else 0."""
    return F.coalesce(parse_count(text), F.lit(0).cast("bigint"))


def nets_required(members: Column | str) -> Column:
    """Nets a household of ``members`` people gets, by the allocation brackets."""
    m = _c(members)
    expr = None
    for upper, nets in NET_BRACKETS:
        cond = m <= F.lit(upper)
        expr = F.when(cond, F.lit(nets)) if expr is None else expr.when(cond, F.lit(nets))
    return expr.otherwise(F.lit(MAX_NETS)).cast("bigint")


def bales(total: Column | str, size: int = BALE_SIZE) -> Column:
    """Whole bales in ``total`` nets (floor division; loose nets are not rounded up)."""
    t = _c(total).cast("decimal(38,0)")
    return F.floor(t / F.lit(size)).cast("bigint")


def loose(total: Column | str, size: int = BALE_SIZE) -> Column:
    """Nets left after packing whole bales."""
    return F.pmod(_c(total), F.lit(size)).cast("bigint")
