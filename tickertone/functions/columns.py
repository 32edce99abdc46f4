"""Helpers that prevent Spark from re-evaluating expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap `columns` in a generator for `select`, so each is evaluated only once per row.

    Predicate pushdown inlines a derived column's full expression into the filter, which repeats
    expensive work such as parsing or scoring. Spark never inlines a generator's output.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
