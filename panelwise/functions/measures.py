"""Interestingness measures for an association rule ``X => Y``.

The expressions read ``freq_union``, ``freq_antecedent`` and ``freq_consequent`` (the number of baskets
containing both sides, X and Y, respectively) and ``n_baskets``. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when


def _count_as_double(col_name: str) -> Column:
    """Cast a count column to double, since products of large counts overflow a long."""
    return col(col_name).cast("double")


def support() -> Column:
    """Return the fraction of baskets that contain both X and Y."""
    return try_divide(_count_as_double("freq_union"), _count_as_double("n_baskets"))


def confidence() -> Column:
    """Return the fraction of baskets containing X that also contain Y."""
    return try_divide(
        _count_as_double("freq_union"), _count_as_double("freq_antecedent")
    )


def lift() -> Column:
    """Return the ratio of observed support to the support expected if X and Y were independent."""
    return try_divide(
        _count_as_double("n_baskets") * _count_as_double("freq_union"),
        _count_as_double("freq_antecedent") * _count_as_double("freq_consequent"),
    )


def lift_unscaled() -> Column:
    """Return lift divided by the basket count, which gives the same ranking without requiring that count."""
    return try_divide(
        _count_as_double("freq_union"),
        _count_as_double("freq_antecedent") * _count_as_double("freq_consequent"),
    )


def conviction() -> Column:
    """Return the conviction variant used in rule reports, based on the whole rule's support; -1 if confidence is 1."""
    return when(confidence() == 1, -1.0).otherwise(
        try_divide(1 - support(), 1 - confidence())
    )


def conviction_standard() -> Column:
    """Return standard conviction (Brin et al., 1997), based on the support of Y; null if confidence is 1."""
    return try_divide(
        1
        - try_divide(
            _count_as_double("freq_consequent"), _count_as_double("n_baskets")
        ),
        1 - confidence(),
    )


def leverage() -> Column:
    """Return observed support minus the support expected under independence (Piatetsky-Shapiro, 1991)."""
    return support() - try_divide(
        _count_as_double("freq_antecedent") * _count_as_double("freq_consequent"),
        F.pow("n_baskets", 2),
    )


def wilson_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return a Wilson score interval bound (Wilson, 1927): upper for positive ``z``, lower for negative ``z``."""
    margin = z * sqrt(successes * (1 - try_divide(successes, trials)) + z**2 / 4)
    return (successes + z**2 / 2 + margin) / (trials + z**2)


def confidence_floor(z: float = 1.96) -> Column:
    """Return the Wilson lower bound on the rule's confidence for the z-score ``z``."""
    return wilson_bound(
        _count_as_double("freq_union"), _count_as_double("freq_antecedent"), -z
    )
