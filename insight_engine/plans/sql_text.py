"""Small text helpers for the reference SQL (DuckDB dialect) kept beside each analysis."""

# White space trimmed from list tokens: space, tab, line feed, carriage
# return, form feed, vertical tab and no-break space.
WHITE_SPACE_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))"


def r(expr: str, digits: int) -> str:
    """Rounded to ``digits`` places, with a negative zero made plain."""
    return f"(round(({expr}), {digits}) + 0.0)"


def pct(numerator: str, denominator: str) -> str:
    """100 × numerator / denominator in double precision, NULL on a zero divisor."""
    return f"(CAST(({numerator}) AS DOUBLE) * 100.0::DOUBLE / nullif(CAST(({denominator}) AS DOUBLE), 0))"


def corr(x: str, y: str) -> str:
    """Pearson r over rows with both values, NULL for fewer than two rows or zero variance."""
    xd, yd = f"CAST(({x}) AS DOUBLE)", f"CAST(({y}) AS DOUBLE)"
    return (f"(regr_sxy({yd}, {xd}) / nullif(sqrt(regr_sxx({yd}, {xd}) * regr_syy({yd}, {xd})), 0))")


def money(expr: str) -> str:
    """Exact decimal form of a money value, for order-independent sums."""
    return f"CAST(({expr}) AS DECIMAL(28, 8))"
