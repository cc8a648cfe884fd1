"""Column expressions.

Each function takes column names or SQL expression strings and returns a `Column`, except for those
in `fragments`, which return SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, for `agg` and mixed `select` lists."""
    return [expr(expression) for expression in expressions]
