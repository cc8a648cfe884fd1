"""Deterministic random sampling and tail probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slatecraft.functions.fragments import uniform

# Apache Commons Math ships with Spark, so the special functions run in the JVM.
_SPECIAL = "org.apache.commons.math3.special"


def weighted_sampling_key(weight: str, *keys: str) -> Column:
    """Return an exponentially distributed sampling key with rate `weight`.

    Taking the smallest key selects a row with probability proportional to its weight (Efraimidis
    and Spirakis, 2006), so weighted sampling becomes a `min_by` with map-side aggregation.
    """
    return expr(f"try_divide(-ln({uniform(*keys)}), {weight})")


def two_sided_normal_p(z: str) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    p_value = f"reflect('{_SPECIAL}.Erf', 'erfc', abs({z}) / sqrt(2))"
    return expr(f"if({z} IS NULL, NULL, double({p_value}))")


def two_sided_t_p(t: str, dof: str) -> Column:
    """Return the two-sided p-value of `t` under Student's t with `dof` degrees of freedom."""
    x = f"({dof}) / ({dof} + pow({t}, 2))"
    p_value = f"reflect('{_SPECIAL}.Beta', 'regularizedBeta', {x}, ({dof}) / 2D, 0.5D)"
    return expr(f"if({t} IS NULL, NULL, double({p_value}))")
