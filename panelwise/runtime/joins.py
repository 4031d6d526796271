"""Null-safe joins that tolerate heavily skewed keys. Null keys match each other, as they do in ``groupBy``."""

import copy
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from panelwise.runtime.parallel import get_shuffle_partitions
from panelwise.runtime.scratch import materialize, materialize_with_metrics
from panelwise.runtime.settings import BROADCAST_LIMIT

_HOT_KEY_FRACTION = 0.001
_BRANCHES = 1024
_FIELD_BYTES = 16
_KEYS_PER_WORD = 4
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Spark picks the strategy by size and handles skew."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


class Lookup:
    """A materialized lookup table with few rows per key, whose estimated size determines the join strategy.

    It is broadcast if it fits within ``BROADCAST_LIMIT``. Otherwise both sides are shuffled, with the hot
    keys of the large side spread over many tasks. Additional ``aggregates`` are computed in the same pass
    that materializes the table and are stored in ``measures``.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], **aggregates: Column):
        self.on = list(on)
        sizes = [
            F.sum(lit(_estimate_size_bytes(col(field.name), field.dataType)))
            for field in df.schema
        ]
        self.rows, self.measures = materialize_with_metrics(
            df, _sizes=array(*sizes), **aggregates
        )
        self._column_bytes = {
            name: size or 0
            for name, size in zip(df.columns, self.measures.pop("_sizes"))
        }

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not any(self._column_bytes.values())

    def share_within_limit(self, how: str) -> float:
        """Return the fraction of rows that fits in a broadcast. Semi and anti joins need only the join key."""
        keys_only = how in ("semi", "anti") and self._column_bytes.keys() >= set(
            self.on
        )
        n_bytes = sum(
            self._column_bytes[name]
            for name in (self.on if keys_only else self._column_bytes)
        )
        return (
            min(1.0, BROADCAST_LIMIT.get(self.rows.sparkSession) / n_bytes)
            if n_bytes
            else 1.0
        )

    def is_broadcast(self, how: str) -> bool:
        """Return whether the table can be broadcast for this join type, avoiding a shuffle."""
        return self.share_within_limit(how) == 1

    def rekeyed(
        self, on: Sequence[str], derived_columns: Mapping[str, Column]
    ) -> "Lookup":
        """Reuse the stored rows with a new join key. ``derived_columns`` must be no larger than their sources."""
        lookup = copy.copy(self)
        lookup.on, lookup.rows = list(on), self.rows.withColumns(dict(derived_columns))
        return lookup

    def narrowed(self, condition: Column) -> "Lookup":
        """Prefilter the keys by ``condition`` if there are too many to broadcast. For semi and anti joins only."""
        return (
            self
            if self.is_broadcast("semi")
            else Lookup(self.rows.filter(condition).select(*self.on), self.on)
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` (on the left) to this table; ``how`` is inner, left, semi or anti."""
        if facts.select(*self.on).dtypes != self.rows.select(*self.on).dtypes:
            raise TypeError(
                f"{self.on} must have the same types on both sides, or equal keys hash differently"
            )
        if self.is_broadcast(how):
            return equi_join(facts, broadcast(self.rows), self.on, how)
        return _shuffle_join(facts, self.rows, self.on, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` through a single-use ``Lookup``."""
    return Lookup(lookup, on).join(facts, how)


class BloomFilter:
    """A Bloom filter over materialized keys that rules out most non-matching rows without a shuffle.

    It is a table of 64-bit words that fits within ``BROADCAST_LIMIT``, and each key sets four bits of one word.
    There are no false negatives. The false positive rate is about 1%, or higher if ``is_crowded`` is true.
    The key columns must have the same types on both sides.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        target_words = keys.count() // _KEYS_PER_WORD
        max_words = BROADCAST_LIMIT.get(keys.sparkSession) // (2 * _FIELD_BYTES)
        self.is_crowded = target_words > 2 * max_words
        self._key_hash = xxhash64(*on).alias("_key_hash")
        one = lit(1).cast("long")
        offsets = (
            shiftright("_key_hash", shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12, 18)
        )
        self._bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", one, bit) for bit in offsets),
        )
        self._word_no = pmod(
            shiftright("_key_hash", 24), lit(max(1, min(target_words, max_words)))
        )
        hashes_by_word = keys.select(self._key_hash).groupBy(
            self._word_no.alias("_word_no")
        )
        self._words = hashes_by_word.agg(bit_or(self._bits).alias("_word"))

    def passing(self, facts: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sifted(facts, True)

    def rejected(self, facts: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(facts, False)

    def _sifted(self, facts: DataFrame, keep_matches: bool) -> DataFrame:
        hashed = facts.select("*", self._key_hash)
        joined = hashed.join(
            broadcast(self._words), self._word_no == col("_word_no"), "left"
        )
        might_contain = self._bits.bitwiseAND(bitwise_not(zeroifnull("_word"))) == 0
        return joined.filter(might_contain == keep_matches).drop(
            "_key_hash", "_word_no", "_word"
        )


def is_hot_key_candidate(
    df: DataFrame, key_columns: Sequence[str], min_fraction: float
) -> Column:
    """Build a predicate that matches every key with more than ``min_fraction`` of the rows.

    It may match other keys too, up to ``2 / min_fraction`` in total. Candidates are found in one pass without
    shuffling rows: each task keeps a fixed-size sketch (Misra and Gries, 1982), and the sketches are merged in
    two levels. The predicate is built as a SQL string so that it reaches the JVM in a single call.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key_columns)})"
    n_keys = int(2 / min_fraction)
    counters = expr(f"approx_top_k_accumulate({key_hash}, {4 * n_keys}) AS counters")
    sketches = (
        df.withColumn("_branch", spark_partition_id() % _BRANCHES)
        .groupBy("_branch")
        .agg(counters)
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(counters, {4 * n_keys}), {n_keys}).item"
    top_k_rows = sketches.groupBy(lit(True)).agg(expr(top_k_sql)).collect()
    hot_hashes = [value for _, values in top_k_rows for value in values]
    return (
        expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else lit(False)
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join that spreads the left side's hot keys without computing that side twice.

    The key hash is the first join column, because Spark sorts numbers much faster than arrays or structs. No later
    step can reuse that partitioning, so adaptive query execution (AQE) is always free to split skewed partitions.
    If AQE skew handling is disabled, as in some streams, the left side is materialized and its hot keys are salted.
    """
    spark = left.sparkSession
    left_salt = lit(0)
    right_salt = lit(0)
    if any(spark.conf.get(setting).lower() != "true" for setting in _SKEW_SETTINGS):
        left = materialize(left)
        n_salts = min(get_shuffle_partitions(spark), int(1 / _HOT_KEY_FRACTION))
        is_hot = is_hot_key_candidate(left, on, _HOT_KEY_FRACTION)
        left_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
        right_salt = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_salt", salt).withColumn(
            "_salt", xxhash64(*on).bitwiseXOR(col("_salt"))
        )

    salted_right = add_salt(right, right_salt).hint("merge")
    return equi_join(add_salt(left, left_salt), salted_right, ["_salt", *on], how).drop(
        "_salt"
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes in a broadcast table, erring on the high side."""
    if isinstance(data_type, StructType):
        return _FIELD_BYTES + sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        element_type = data_type.elementType
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
    elif isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    else:
        return _FIELD_BYTES
    return zeroifnull(payload_bytes) + _FIELD_BYTES
