"""Building blocks for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), func)[0]
