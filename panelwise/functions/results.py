"""Split free-text results into a value and a comment, and classify the value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    split,
    try_element_at,
    when,
)

from panelwise.functions.text import WORD_START_PATTERN, contains_any

# The line break escape sequence in laboratory messages. Parsing accepts any character in place of the dot.
LINE_BREAK_TEXT = "\\.br\\"
LINE_BREAK_PATTERN = r"\\.br\\"

# The value categories in order of precedence, the two comment groups, and the classification patterns.
CATEGORIES = ("numeric", "posneg", "range", "unit", "other")
UNCLASSIFIED = "other"
RESULT_ONLY = "resultOnly"
RESULT_WITH_COMMENT = "resultWithComment"
DIGITS_PATTERN = r"\A\p{Nd}*\z"
POSNEG_PATTERN = WORD_START_PATTERN + "(?i:pos|neg)"
RANGE_SIGNS = ("<", ">", "=")
UNIT_PATTERN = r"[0-9]\s?[a-zA-Z]+/[a-zA-Z]+"

# Match strings that the JVM parses as a double or a long. A SQL cast differs: it also accepts 'inf' and 'nan'.
_DECIMAL_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]+(?:\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
)
_DOUBLE_PATTERN = rf"[\x00-\x20]*[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[fFdD]?|NaN|Infinity)[\x00-\x20]*"
_LONG_PATTERN = r"[+-]?\p{Nd}{1,18}"
NUMERIC_PATTERN = rf"\A(?:{_DOUBLE_PATTERN}|{_LONG_PATTERN})\z"

# Fast path: most results are plain numbers like '4.2', which this simpler pattern matches at a third of the cost.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]++\.?+[0-9]*+\z"


def _may_have_line_break(result: Column) -> Column:
    """Prefilter with a substring check so that most rows skip regex evaluation."""
    return result.contains("br\\")


def extract_value(result: Column) -> Column:
    """Return the untrimmed text before the first line break."""
    return when(
        _may_have_line_break(result),
        regexp_replace(result, LINE_BREAK_PATTERN + "(?s:.*)", ""),
    ).otherwise(result)


def extract_comment_lines(result: Column) -> Column:
    """Return the lines after the first line break, including empty ones; null or empty if there is no line break."""
    comment_lines = F.slice(split(result, LINE_BREAK_PATTERN, -1), 2, length(result))
    return when(_may_have_line_break(result), comment_lines)


def join_comment_lines(lines: Column) -> Column:
    """Join comment lines into one string, dropping trailing empty lines; null if none remain."""
    last_non_empty = try_element_at(array_remove(lines, ""), lit(-1))
    trimmed_size = (
        size(lines) + 1 - array_position(reverse(lines), last_non_empty).cast("int")
    )
    return array_join(F.slice(lines, 1, trimmed_size), LINE_BREAK_TEXT)


def has_comment(result: Column) -> Column:
    """Check whether anything other than line breaks follows the first line break; false for a null result."""
    comment_pattern = (
        rf"\A(?>(?s:.*?){LINE_BREAK_PATTERN})(?:{LINE_BREAK_PATTERN})*+(?!\z)"
    )
    return when(_may_have_line_break(result), result.rlike(comment_pattern)).otherwise(
        False
    )


def has_only_line_breaks(result: Column) -> Column:
    """Check whether the result consists solely of one or more line breaks."""
    return result.startswith("\\") & result.rlike(rf"\A(?:{LINE_BREAK_PATTERN})++\z")


def result_group(is_commented: Column) -> Column:
    """Return the group label for a result with or without a comment."""
    return when(is_commented, RESULT_WITH_COMMENT).otherwise(RESULT_ONLY)


def is_numeric(value: Column) -> Column:
    """Check whether the JVM can parse the value as a number: ``98.6F`` and ``NaN`` match, but ``1,000`` does not."""
    return value.rlike(_PLAIN_NUMBER_PATTERN) | value.rlike(NUMERIC_PATTERN)


def is_digits(value: Column) -> Column:
    """Check whether the value contains only Unicode digits; true for an empty string."""
    return value.rlike(DIGITS_PATTERN)


def is_posneg(value: Column) -> Column:
    """Check whether any word starts with ``pos`` or ``neg`` (case-insensitive)."""
    return contains_any(lower(value), "pos", "neg") & value.rlike(POSNEG_PATTERN)


def is_range(value: Column) -> Column:
    """Check whether the value contains a comparison operator."""
    return contains_any(value, *RANGE_SIGNS)


def is_unit(value: Column) -> Column:
    """Check whether the value contains a digit followed by a unit such as ``mmol/L``."""
    return value.contains("/") & value.rlike(UNIT_PATTERN)


def classify_value(value: Column) -> Column:
    """Return the first matching category in ``CATEGORIES``; null for a null value."""
    return (
        when(is_numeric(value), "numeric")
        .when(is_posneg(value), "posneg")
        .when(is_range(value), "range")
        .when(is_unit(value), "unit")
        .when(value.isNotNull(), UNCLASSIFIED)
    )
