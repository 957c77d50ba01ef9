"""Small helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded`` (given in lowercase). Column names are case-insensitive, as in Spark."""
    return [column(name) for name in df.columns if name.lower() not in excluded]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
