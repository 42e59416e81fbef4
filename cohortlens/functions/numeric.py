"""Rounding and ratio expressions. Decimal means and ratios use scaled integers, so rounding ties are exact."""


def _unscale(scaled: str, digits: int) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return f"(rint({scaled}) / {10**digits} + 0)"


def round_half_even(value: str, digits: int) -> str:
    return _unscale(f"({value}) * {10**digits}D", digits)


def to_scaled_integer(value: str, digits: int) -> str:
    """Scale a value with at most ``digits`` decimal places to an integer value, so that sums are exact."""
    return f"rint(({value}) * {10**digits}D)"


def mean_from_scaled_sum(scaled_sum: str, count: str, digits: int) -> str:
    """Compute the mean from a sum of :func:`to_scaled_integer` values, rounded half-even. Null if ``count`` is zero."""
    return _unscale(f"try_divide({scaled_sum}, {count})", digits)


def decimal_mean(column: str, digits: int) -> str:
    """Aggregate values with ``digits`` decimal places to their exact mean, rounded half-even to the same scale."""
    return mean_from_scaled_sum(
        f"sum({to_scaled_integer(column, digits)})", f"count({column})", digits
    )


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Compute a ratio of counts, rounded half-even. Null if the denominator is zero."""
    return mean_from_scaled_sum(f"({numerator}) * {10**digits}D", denominator, digits)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clamp(value: str, low: float | str, high: float | str) -> str:
    """Clamp ``value`` to a range, preserving nulls, which ``least`` and ``greatest`` would otherwise skip."""
    return f"IF(({value}) IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def logistic(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def seeded_uniform(seed: int, key: str) -> str:
    """Return a pseudo-random number between 0 and 1 that, unlike ``rand``, depends only on the seed and the key."""
    return f"(xxhash64({seed}, {key}) / pow(2, 64) + 0.5D)"
