"""Tests that tasks receive all rows in size-bounded Arrow batches and that a session's configured limit is respected."""

import pyarrow as pa
from pyspark.sql.functions import col, lpad

from panelwise.llm.batches import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    map_in_arrow_bounded,
)
from tests.helpers import create_session

MEGABYTE = 1 << 20


def collect_batch_sizes(spark, n_rows, row_bytes):
    """For each batch a task receives, return its row count, its byte size and the byte size of the batch Spark sent."""

    def measure_batches(batches):
        for batch in batches:
            sizes = {
                "n_rows": batch.num_rows,
                "seen": batch.nbytes,
                "sent": batch.get_total_buffer_size(),
            }
            yield pa.RecordBatch.from_pylist([sizes])

    texts_df = spark.range(n_rows, numPartitions=1).select(
        lpad(col("id").cast("string"), row_bytes, "x")
    )
    return map_in_arrow_bounded(
        texts_df, measure_batches, "n_rows long, seen long, sent long"
    ).collect()


def test_delivers_all_rows_in_size_bounded_batches(spark):
    sizes = collect_batch_sizes(create_session(spark, {}), 2000, 10_000)
    assert sum(size.n_rows for size in sizes) == 2000
    assert all(
        size.seen <= 2 * MEGABYTE and size.sent <= 4 * MEGABYTE for size in sizes
    )


def test_delivers_oversized_row_in_its_own_batch(spark):
    sizes = collect_batch_sizes(create_session(spark, {}), 2, 5 * MEGABYTE)
    assert [(size.n_rows, size.seen // MEGABYTE) for size in sizes] == [(1, 5), (1, 5)]


def test_preserves_configured_batch_size_limit(spark):
    session = create_session(spark, {BATCH_BYTES_SETTING: 12345})
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "12345"
