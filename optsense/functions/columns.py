"""Column expressions shared by the operators. All are JVM built-ins, so they stay in codegen."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: optional sign, then ASCII digits (range is checked by the cast).
_INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def present(column: str, is_float: bool) -> Column:
    """True when the value is neither NULL nor, for floating columns, NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) if is_float else c.isNotNull()


def as_double(column: str) -> Column:
    return F.col(column).cast("double")


def integer_token(token: Column) -> Column:
    """A trimmed size token as a 64-bit integer, NULL unless it is a plain integer in range."""
    t = F.trim(token)
    return F.when(t.rlike(_INTEGER_TOKEN), t.try_cast("bigint"))


def parsed_size(column: str) -> Column:
    """Trade size from a ``bid x ask`` string.

    The text splits at each lower-case ``x``. Exactly two tokens give their product (NULL on a
    bad token or a 64-bit overflow); any other count gives the first token. An upper-case ``X``
    does not split.
    """
    parts = F.split(F.col(column), "x")
    first = integer_token(F.get(parts, 0))
    second = integer_token(F.get(parts, 1))
    return F.when(F.size(parts) == 2, F.try_multiply(first, second)).otherwise(first)


def mid_price(bid: str = "C_BID", ask: str = "C_ASK") -> Column:
    return (as_double(ask) + as_double(bid)) / 2


def relative_spread(bid: str = "C_BID", ask: str = "C_ASK") -> Column:
    """(ask - bid) / mid in double; NULL when the mid price is 0."""
    return F.try_divide(as_double(ask) - as_double(bid), mid_price(bid, ask))


def rank_fraction(p: float) -> tuple[int, int]:
    """``p`` as an exact fraction num/den, so quantile ranks compare in integer arithmetic."""
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"quantile level must lie in [0, 1], got {p}")
    f = Fraction(p).limit_denominator(1_000_000)
    return f.numerator, f.denominator
