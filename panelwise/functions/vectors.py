"""Vector operations on arrays of doubles, for scoring rows with a small fitted model on the executors."""

import json

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, zip_with


def array_literal(values: ArrayLike) -> Column:
    """Convert a vector or matrix to a single literal. Serializing it as JSON avoids one JVM call per element."""
    array = np.asarray(values, dtype=float)
    return from_json(
        lit(json.dumps(array.tolist())),
        "array<" * array.ndim + "double" + ">" * array.ndim,
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
