"""Column expressions shared by the analyses.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Characters treated as white space when list tokens are trimmed: the ASCII
# white space set plus the no-break space (U+00A0) that exported text often carries.
WHITE_SPACE = " \t\n\r\f\x0b\u00a0"

# Exact decimal type used for money sums, so totals do not depend on row order.
MONEY_SUM_TYPE = DecimalType(28, 8)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the scaled double.

    ``round(x * 10^d) / 10^d`` rounds the binary value the way analysts' SQL
    engines do (1.005 becomes 1.0 because 1.005 is stored as 1.00499...), where
    Spark's ``round(x, d)`` would round the decimal text instead.  Adding 0.0
    turns a negative zero into a plain zero.
    """
    scale = float(10 ** digits)
    scaled = col_of(c).cast(DoubleType()) * F.lit(scale)
    return F.round(scaled) / F.lit(scale) + F.lit(0.0)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves to even, as NumPy and pandas do."""
    scale = float(10 ** digits)
    return F.rint(col_of(c).cast(DoubleType()) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column | str) -> Column:
    """Sum a money column as a decimal and return a double.

    Double sums depend on the order rows arrive in; decimal sums do not, so the
    total is the same on any partitioning.
    """
    return F.sum(col_of(c).cast(MONEY_SUM_TYPE)).cast(DoubleType())


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 × numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(numerator).cast(DoubleType()) * F.lit(100.0),
                        col_of(denominator).cast(DoubleType()))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL on a zero or NULL divisor."""
    return F.try_divide(col_of(numerator).cast(DoubleType()),
                        col_of(denominator).cast(DoubleType()))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both sides are present.

    NULL, never an error, when fewer than two rows qualify or either side has
    zero variance.
    """
    xd = col_of(x).cast(DoubleType())
    yd = col_of(y).cast(DoubleType())
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def top_level_category(tree: Column | str) -> Column:
    """First segment of a category path such as ``["Toys >> Cars >> Die-cast"]``.

    The characters ``[``, ``"`` and ``]`` are stripped from both ends, the text
    is cut before the first ``>>`` and the segment is trimmed of spaces.
    """
    stripped = F.btrim(col_of(tree), F.lit('["]'))
    return F.trim(F.split_part(stripped, F.lit(">>"), F.lit(1)))


def list_tokens(text: Column | str) -> Column:
    """Split a comma list into white-space-trimmed tokens, keeping empty and repeated ones."""
    return F.transform(F.split(col_of(text), ","), lambda t: F.btrim(t, F.lit(WHITE_SPACE)))


def discount_pct(retail: Column | str, discounted: Column | str) -> Column:
    """(retail − discounted) / retail × 100, NULL unless retail is above 0."""
    r = col_of(retail).cast(DoubleType())
    d = col_of(discounted).cast(DoubleType())
    return F.when(r > 0, (r - d) / r * F.lit(100.0))


# Retail price tiers, with exclusive upper bounds: (label, lower bound).
PRICE_TIERS = (
    ("1. Budget (<500)", None),
    ("2. Mid (500-2000)", 500.0),
    ("3. Premium (2000-10000)", 2000.0),
    ("4. Luxury (10000+)", 10000.0),
)


def price_tier(retail: Column | str) -> Column:
    """Label of the retail price tier; NULL for a NULL price."""
    r = col_of(retail).cast(DoubleType())
    expr = F.when(r < 500, PRICE_TIERS[0][0])
    expr = expr.when(r < 2000, PRICE_TIERS[1][0])
    expr = expr.when(r < 10000, PRICE_TIERS[2][0])
    return expr.when(r >= 10000, PRICE_TIERS[3][0])


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def month_index(later_month: Column | str, earlier_month: Column | str) -> Column:
    """Whole calendar months from ``earlier_month`` to ``later_month`` as a bigint."""
    a = col_of(later_month)
    b = col_of(earlier_month)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("bigint")


def finite_number(text: Column | str) -> Column:
    """The text parsed as a double after trimming white space, or NULL.

    Only plain decimal numbers count, with an optional sign, fraction and
    exponent (``4``, ``4.2``, ``-1e3``).  Words such as ``NaN`` or
    ``Infinity``, type suffixes such as ``4d`` and empty text give NULL.
    """
    t = F.btrim(col_of(text), F.lit(WHITE_SPACE))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(DoubleType()))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


# A plain decimal number: sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def day_gap(later: Column | str, earlier: Column | str) -> Column:
    """Calendar-date difference in days, so 23:00 to 01:00 the next day is 1."""
    return F.datediff(F.to_date(col_of(later)), F.to_date(col_of(earlier))).cast("bigint")
