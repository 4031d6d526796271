"""Match mentions of presence, detection, negation and polarity. All functions expect lowercase text."""

from pyspark.sql import Column
from pyspark.sql.functions import exists, split

from panelwise.functions.results import LINE_BREAK_PATTERN
from panelwise.functions.text import WORD_END_PATTERN, WORD_START_PATTERN, contains_any

# Keywords and patterns that indicate a finding, its negation and its polarity.
PRESENT = "present"
DETECT = "detect"
NEGATION_PATTERN = (
    rf"{WORD_START_PATTERN}(?:no{WORD_END_PATTERN}|not{WORD_END_PATTERN}|non|undetect)"
)
POSITIVE_PATTERN = WORD_START_PATTERN + "pos"
NEGATIVE_PATTERN = WORD_START_PATTERN + "neg"

_CLAUSE_END_PATTERN = rf"{LINE_BREAK_PATTERN}|[.,;]\s|\sbut\s"


def has_present(text: Column) -> Column:
    """Check whether the text contains the substring ``present``."""
    return text.contains(PRESENT)


def has_detect(text: Column) -> Column:
    """Check whether the text contains the substring ``detect``."""
    return text.contains(DETECT)


def has_finding(text: Column) -> Column:
    """Check whether the text mentions presence or detection."""
    return has_present(text) | has_detect(text)


def is_negated(text: Column) -> Column:
    """Check for a negation term anywhere in the text: ``none`` matches, but ``note`` and ``cannot`` do not."""
    return contains_any(text, "no", "undetect") & text.rlike(NEGATION_PATTERN)


def has_pos(text: Column) -> Column:
    """Check whether any word starts with ``pos``."""
    return text.contains("pos") & text.rlike(POSITIVE_PATTERN)


def has_neg(text: Column) -> Column:
    """Check whether any word starts with ``neg``."""
    return text.contains("neg") & text.rlike(NEGATIVE_PATTERN)


def affirms(text: Column) -> Column:
    """Check whether the text mentions a finding and contains no negation term."""
    return has_finding(text) & ~is_negated(text)


def has_affirmative_clause(text: Column) -> Column:
    """Check whether any individual clause affirms a finding, as in ``cells present, no organisms seen``."""
    return exists(split(text, _CLAUSE_END_PATTERN), affirms)
