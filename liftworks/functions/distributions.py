"""Tail probabilities as column expressions. Null inputs return null.

Spark SQL has no error function, so these call Apache Commons Math, which ships with Spark. They
keep about 13 significant digits all the way down to the smallest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"
# The tail probability underflows to 0 well below this, and the library's iteration fails near infinity.
_MAX_STATISTIC = 1e15


def chi_square_p_value(statistic: Column, dof: Column | int = 1) -> Column:
    """Return the upper-tail p-value of a chi-square `statistic` with `dof` degrees of freedom."""
    p_value = F.java_method(
        F.lit(_GAMMA_CLASS),
        F.lit("regularizedGammaQ"),
        F.lit(dof) * 0.5,
        statistic * 0.5,
    )
    return F.when(statistic > _MAX_STATISTIC, 0.0).when(
        statistic >= 0, p_value.cast("double")
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return chi_square_p_value(z * z)
