"""SQL expressions for expected counts, correlation, regression and confidence intervals."""

# Below this count, 200 * count * count does not overflow a bigint.
_BIGINT_SAFE_COUNT = 200_000_000


def prediction(count_a: str, count_b: str, total: str) -> str:
    """Compute ``count_a * count_b / total``, rounded half up to two decimal places.

    Rounding uses integer arithmetic to avoid floating-point error on quotients such as 201/200.
    The slower decimal arithmetic is only used for very large counts.
    """
    bigint_expr = f"(200 * {count_a} * {count_b} div {total} + 1) div 2"
    decimal_expr = (
        f"(200 * cast({count_a} AS decimal(19)) * {count_b} div {total} + 1) div 2"
    )
    return f"(if(greatest({count_a}, {count_b}) < {_BIGINT_SAFE_COUNT}, {bigint_expr}, {decimal_expr}) / 100d)"


def expected_meetings_sql(
    count_a: str, count_b: str, total: str, is_mirror: str
) -> str:
    """Compute the expected number of matches between two decks under random pairing, halved for mirror matches."""
    return f"(double({count_a}) * {count_b} / {total} / if({is_mirror}, 2, 1))"


def is_non_constant(value: str) -> str:
    """Aggregate: check whether any values differ. Unlike a variance check, this has no rounding error."""
    return f"min({value}) < max({value})"


def correlation(y: str, x: str) -> str:
    """Aggregate: compute the Pearson correlation, or null if either variable is constant."""
    pearson_r = f"try_divide(covar_pop({y}, {x}), sqrt(var_pop({y}) * var_pop({x})))"
    return f"if({is_non_constant(y)} AND {is_non_constant(x)}, {pearson_r}, NULL)"


def slope(y: str, x: str) -> str:
    """Aggregate: compute the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return f"if({is_non_constant(x)}, if({is_non_constant(y)}, try_divide(covar_pop({y}, {x}), var_pop({x})), 0d), NULL)"


def intercept(y: str, x: str) -> str:
    """Aggregate: compute the least-squares intercept of ``y`` on ``x``, or null if ``x`` is constant."""
    return f"(avg({y}) - {slope(y, x)} * avg({x}))"


def wilson_interval(wins: str, trials: str, z: float) -> tuple[str, str]:
    """Return the lower and upper bounds of the Wilson score interval, without continuity correction."""
    centre = f"({wins} + {z * z / 2}d)"
    margin = (
        f"{z}d * sqrt(double({wins}) * ({trials} - {wins}) / {trials} + {z * z / 4}d)"
    )
    denominator = f"({trials} + {z * z}d)"
    return (
        f"if({wins} = 0, 0d, ({centre} - {margin}) / {denominator})",
        f"if({wins} = {trials}, 1d, ({centre} + {margin}) / {denominator})",
    )
