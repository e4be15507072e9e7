"""Statistical column expressions with no Spark built-in."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, formula 7.1.26: erfc(x) ~ t * poly(t) * exp(-x^2)
# with t = 1 / (1 + P x); largest absolute error 1.5e-7.
AS_P = 0.3275911
AS_COEFFS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value 2 * (1 - Phi(|z|)) of a standard normal statistic."""
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    poly = F.lit(0.0)
    for coeff in reversed(AS_COEFFS):
        poly = (poly + F.lit(coeff)) * t
    return poly * F.exp(-(x * x))
