"""Represent itemsets as sorted, deduplicated arrays, so that equal sets match as grouping and join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    explode_outer,
    flatten,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

# Delimiter between items in a formatted set.
SEPARATOR = "::"


def to_sorted_set(items: Column | str) -> Column:
    """Deduplicate and sort an array."""
    return sort_array(array_distinct(items))


def collect_sorted_set(item: Column | str) -> Column:
    """Aggregate a group's distinct items into a sorted array."""
    return sort_array(collect_set(item))


def collect_set_union(items: Column | str) -> Column:
    """Aggregate a group's sets into their union. Holds all of them in memory, so use only for small groups."""
    return to_sorted_set(flatten(collect_list(items)))


def explode_items(items: Column | str) -> Column:
    """Explode a set into one row per item, or a single null row if the set is empty.

    With a plain ``explode``, Spark adds a filter on empty arrays, which evaluates the set expression twice.
    """
    return explode_outer(items)


def format_set(items: Column | str) -> Column:
    """Format a set of any element type as a delimited string, such as ``a::b``."""
    items = col(items) if isinstance(items, str) else items
    return array_join(items.cast("array<string>"), SEPARATOR)


def power_set(items: Column | str) -> Column:
    """Return all ``2 ** size`` subsets, from the empty set to the full set."""
    n_subsets = F.pow(2, size(items)).cast("long")
    return transform(
        sequence(lit(0), n_subsets - 1),
        lambda mask: F.filter(items, lambda _, index: getbit(mask, index) == 1),
    )
