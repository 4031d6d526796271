"""Column expressions for parsing and tokenizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return translate(_extract_url_component(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_component(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, prefixed with their URL component, e.g. ``host:shop``."""

    def tokenize(component: str, group_index: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_component(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _extract_url_component(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
