"""Column expressions. All of them run in the JVM and are independent of the session time zone."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str

P = ParamSpec("P")
T = TypeVar("T")


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expensive expression builder per SparkContext. Its arguments must be hashable.

    Building each operator takes several JVM calls, and a streaming job rebuilds its plans for every micro-batch.
    """

    @lru_cache
    def build_cached(_context: object, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return build_cached(get_active_spark_context(), *args, **kwargs)

    return wrapper
