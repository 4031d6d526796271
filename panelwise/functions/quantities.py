"""Parse numeric measurements from results.

These patterns are stricter than the ``numeric`` category: statistics need plain decimal numbers, not
``NaN``, hexadecimal or a temperature such as ``98.6F``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index, when

from panelwise.functions.results import LINE_BREAK_PATTERN, is_range

_COMPARATOR_PATTERN = "<=|>=|[<>=]"
_NUMBER_PATTERN = r"[+-]?[0-9]{1,15}(?:\.[0-9]+)?"
_UNIT_PATTERN = "[A-Za-z]+/[A-Za-z]+"


def has_number(result: Column) -> Column:
    """Check whether the result's value is a plain decimal number, ignoring leading and trailing spaces."""
    return result.rlike(rf"\A *+{_NUMBER_PATTERN} *+(?:\z|{LINE_BREAK_PATTERN})")


def parse_number(result: Column) -> Column:
    """Parse the result's value as a double. The result must satisfy ``has_number``."""
    return substring_index(result, "\\", 1).try_cast("double")


def is_quantity(value: Column) -> Column:
    """Check whether the entire value is a number with an optional comparator and unit, as in ``<= 5 mg/L``."""
    return value.rlike(
        rf"\A *+(?:{_COMPARATOR_PATTERN})? *+{_NUMBER_PATTERN} *+(?:{_UNIT_PATTERN})? *+\z"
    )


def parse_quantity(value: Column) -> dict[str, Column]:
    """Extract the comparator, quantity and unit from a value that satisfies ``is_quantity``."""
    has_comparator = is_range(value)
    has_unit = value.contains("/")
    number_text = when(
        has_comparator | has_unit, regexp_extract(value, _NUMBER_PATTERN, 0)
    ).otherwise(value)
    return {
        "comparator": when(
            has_comparator, regexp_extract(value, _COMPARATOR_PATTERN, 0)
        ).otherwise("="),
        "quantity": number_text.try_cast("double"),
        "unit": when(has_unit, regexp_extract(value, _UNIT_PATTERN, 0)),
    }
