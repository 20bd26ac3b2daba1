"""Statistical expressions that return null instead of raising when the result is undefined.

Counts are passed as column names or SQL expressions. They are multiplied as decimals because
64-bit integer products overflow at about three billion rows and doubles lose small differences.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] so that log loss is always finite.
PROBABILITY_EPSILON = 1e-7


def exact_product(left: str, right: str) -> Column:
    """Multiply two counts without overflow or rounding."""
    return F.expr(f"CAST({left} AS DECIMAL(18)) * CAST({right} AS DECIMAL(18))")


def determinant(a: str, b: str, c: str, d: str) -> Column:
    """Compute `a*d - b*c` for counts, casting to double only after the subtraction."""
    return (exact_product(a, d) - exact_product(b, c)).cast("double")


def pearson(
    n: str, sum_x: str, sum_y: str, sum_xx: str, sum_yy: str, sum_xy: str
) -> Column:
    """Compute Pearson correlation from a row count and integer sums; null if x or y is constant."""
    denominator = F.sqrt(
        determinant(n, sum_x, sum_x, sum_xx) * determinant(n, sum_y, sum_y, sum_yy)
    )
    return F.try_divide(determinant(n, sum_x, sum_y, sum_xy), denominator)


def chi_square(a: str, b: str, c: str, d: str) -> Column:
    """Compute the chi-square statistic of a 2x2 contingency table with rows (a, b) and (c, d)."""
    total = F.expr(f"{a} + {b} + {c} + {d}")
    marginal_product = F.expr(
        f"double({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d})"
    )
    return F.try_divide(total * F.pow(determinant(a, b, c, d), 2), marginal_product)


def log_loss(label: Column, probability: Column) -> Column:
    """Compute the log loss of a single prediction, using the natural logarithm."""
    lower_bound = F.lit(PROBABILITY_EPSILON)
    upper_bound = F.lit(1 - PROBABILITY_EPSILON)
    clipped = F.least(F.greatest(probability, lower_bound), upper_bound)
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. False for NaN, which Spark orders above every number."""
    return value.between(0.0, 1.0)
