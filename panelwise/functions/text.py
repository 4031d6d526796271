"""Column expressions for matching, normalizing and tokenizing free text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
)

# A word is a sequence of Unicode letters, digits and underscores. Word boundaries are defined explicitly
# because the behavior of \b differs between JDK versions.
WORD_START_PATTERN = r"(?:\A|[^\p{L}\p{Nd}_])"
WORD_END_PATTERN = r"(?:[^\p{L}\p{Nd}_]|\z)"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = r"\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s]"


def contains_any(text: Column, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings. Useful as a prefilter for a much slower regex."""
    return reduce(or_, map(text.contains, substrings))


def shape(text: Column) -> Column:
    """Normalize ASCII case, digit sequences and whitespace: ``' Ward  12B'`` becomes ``'ward 9b'``."""
    lowercased = translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return trim(regexp_replace(regexp_replace(lowercased, "[0-9]+", "9"), r"\s+", " "))


def remove_spaces(name: Column) -> Column:
    """Remove spaces from a name for use in report labels."""
    return replace(name, lit(" "), lit(""))


def tokens(text: Column) -> Column:
    """Tokenize text into words, numbers and punctuation marks, preserving order."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def token_bigrams(text: Column) -> Column:
    """Extract bigrams consisting of each word or number and the token that follows it."""
    return regexp_extract_all(
        text,
        lit(rf"(?=([\p{{L}}\p{{Nd}}]++\s*+(?:{_TOKEN_PATTERN})))[\p{{L}}\p{{Nd}}]++"),
        1,
    )


def char_trigrams(text: Column) -> Column:
    """Extract overlapping character trigrams, which make a model robust to typos."""
    return regexp_extract_all(
        concat(lit(" "), text, lit(" ")), lit("(?s)(?=(...))."), 1
    )


def prefix_terms(prefix: str, terms: Column) -> Column:
    """Prefix each term with its source, so that identical terms from different sources remain distinct features."""
    return transform(terms, lambda term: concat(lit(f"{prefix}:"), term))
