"""Map each result row to an order basket item: either its battery (panel) or its individual test."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Batteries that the default mapping splits into individual tests.
EXCLUDED_BATTERIES = ("Electrolytes",)

# The only batteries that the allowlist mapping treats as single items.
ALLOWED_BATTERIES = (
    "CBC & Differential",
    "Complete Blood Count",
    "Arterial Gas Plus O2HB",
    "Susceptibility",
    "BLD CULT C&S Routine",
    "Urine C&S",
    "Calcium,Ionized Syringe",
    "Creatinine,Blood",
    "MRSA CULT Screen",
)


def battery_or_test(
    excluded: Collection[str] = EXCLUDED_BATTERIES,
    battery: str = "battery_name",
    test: str = "test_name",
) -> Column:
    """Return the battery name, or the test name if the battery is null, empty or excluded (exact match)."""
    return when(~col(battery).isin("", *excluded), col(battery)).otherwise(col(test))


def allowed_battery_or_test(
    allowed: Collection[str] = ALLOWED_BATTERIES,
    battery: str = "battery_name",
    test: str = "test_name",
) -> Column:
    """Return the battery name if it is in ``allowed`` (exact match), otherwise the test name."""
    return when(col(battery).isin(list(allowed)), col(battery)).otherwise(col(test))
