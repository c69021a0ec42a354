"""Column expression helpers shared across operators."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def select_by_label(label_col: str, choices: Mapping[Any, Any]) -> Column:
    """Return the constant or Column in ``choices`` whose key matches the value of ``label_col``."""
    label = F.col(label_col)
    return coalesce(*(when(label == key, choice) for key, choice in choices.items()))


def explode_labeled_rows(
    label_col: str, rows_by_label: Mapping[Any, Mapping[str, Column | str]]
) -> Column:
    """Explode each row into one row per ``rows_by_label`` entry, with its key in ``label_col``."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(_to_column(v).alias(k) for k, v in fields.items())
        )
        for label, fields in rows_by_label.items()
    ]
    return inline(array(*structs))


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collect_sorted_list(col: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted in ascending order."""
    return sort_array(collect_list(col))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(col), lit(0))


def jaccard(
    intersection_size: Column | str, size_a: Column | str, size_b: Column | str
) -> Column:
    """Compute Jaccard similarity from the sizes of two sets and their intersection."""
    overlap = _to_column(intersection_size)
    return overlap / (_to_column(size_a) + _to_column(size_b) - overlap)
