"""Helpers for evaluating an expensive expression only once.

Catalyst inlines an expression wherever it is referenced, including in filters, so a page that is
parsed once in the code can be parsed many times in the query plan.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown on them."""
    struct_args = [
        arg for name, value in columns.items() for arg in (F.lit(name), value)
    ]
    return df.select("*", F.inline(F.array(F.named_struct(*struct_args))))
