"""Column transformations that use only built-in expressions, so they run in the JVM."""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col


def apply_column_rule(
    rule: Callable[..., Column], name: str, *settings: float
) -> Column:
    """Apply `rule` to the column `name`.

    The expression is cached per SparkContext, since building a complex rule takes hundreds of
    Py4J calls. It is safe to reuse because it holds no data and is not bound to a DataFrame.
    """
    return _cached_expression(SparkContext.getOrCreate(), rule, name, settings)


@lru_cache(maxsize=256)
def _cached_expression(
    _: SparkContext, rule: Callable[..., Column], name: str, settings: tuple
) -> Column:
    return rule(col(name), *settings)
