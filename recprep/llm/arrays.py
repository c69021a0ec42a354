"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by recursive doubling, avoiding quadratic array appends."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(numbers.cast("array<long>"), scan)
