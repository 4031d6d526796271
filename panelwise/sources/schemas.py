"""Schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# An order is identified by patient and exact timestamp; order numbers are reused, so they are not unique.
ORDER_KEY = ("patient_mrn", "ordered_datetime")

# Identifies the result that a feed message applies to.
RESULT_KEY = ("order_number", "ordered_datetime", "test_code_ordered")

# Placeholder MRNs assigned to unregistered patients. Each one is shared by many people.
PLACEHOLDER_PATIENTS = ("9999999999",)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LAB_RESULTS_SCHEMA = _build_schema(
    result=StringType(),
    test_name=StringType(),
    resulting_lab_location=StringType(),
    resulting_lab_code=StringType(),
    battery_code_ordered=StringType(),
    test_code_ordered=StringType(),
    ordered_datetime=TimestampNTZType(),
    order_number=StringType(),
    patient_mrn=StringType(),
    battery_name=StringType(),
)

_MESSAGE_HEADER_SCHEMA = _build_schema(
    message_id=LongType(), sent_at=TimestampNTZType(), message_type=StringType()
)
LAB_FEED_SCHEMA = StructType([*_MESSAGE_HEADER_SCHEMA, *LAB_RESULTS_SCHEMA])

TABLE_SCHEMAS = {
    "lab_results": LAB_RESULTS_SCHEMA,
    "lab_feed": LAB_FEED_SCHEMA,
    "result_reviews": _build_schema(
        review_id=LongType(),
        result=StringType(),
        test_name=StringType(),
        finding=StringType(),
    ),
    "peer_datasets": _build_schema(
        dataset_id=LongType(), peer_name=StringType(), order_count=LongType()
    ),
    "peer_itemsets": _build_schema(
        dataset_id=LongType(), itemset=ArrayType(StringType()), freq=LongType()
    ),
    "test_catalog": _build_schema(
        test_code=StringType(),
        test_name=StringType(),
        discipline=StringType(),
        unit=StringType(),
        ref_low=DoubleType(),
        ref_high=DoubleType(),
        min_repeat_hours=IntegerType(),
    ),
    "battery_members": _build_schema(
        battery_code=StringType(), test_code=StringType(), battery_name=StringType()
    ),
    "lineitem": _build_schema(l_orderkey=LongType(), l_partkey=LongType()),
}


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Fail fast on missing or mistyped columns, which Spark would otherwise read as nulls or fail on mid-job."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` and select the schema's columns, normalizing column name case to match the schema."""
    validate_schema(df.schema, schema)
    return df.select(*schema.names)


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL string (``name type, name type``) that can be extended with more columns."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
