"""A content-addressed archive of WARC records with deduplicated payloads.

An archive is a directory, written through ``publishing``, that contains two tables:

    payloads/       Parquet, bucketed by address: the SHA-256 ``address``, the ``payload``, its ``n_records``
    heads/          Parquet: each record's exact ``head`` and ``tail``, and the address of its payload

Writing shuffles each distinct payload once. Reading uses a bucketed join, so only the heads are shuffled.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from panelwise.llm.publishing import published, publishing
from panelwise.llm.warc import BLANK_LINE, build_capture_head, sha1_base32, split_record
from panelwise.runtime import files
from panelwise.runtime.joins import Lookup
from panelwise.runtime.parallel import get_shuffle_partitions
from panelwise.runtime.scratch import materialize

# Payloads with more records than this would skew the bucketed join, so they use a separate lookup join.
_HOT_KEY_THRESHOLD = 1000


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive the ``record`` column so that ``read_archive`` restores it byte for byte, including duplicates.

    Null records are dropped and malformed records are stored unchanged. A completed archive is never
    overwritten, but an interrupted write can be retried.
    """
    parts = (
        records.filter(col("record").isNotNull())
        .select("record")
        .withColumns(split_record("record"))
    )
    heads = parts.select(
        "head",
        "tail",
        _content_address().alias("address"),
        lit(True).alias("holds_payload"),
    )
    _write_archive(heads, parts.select("payload"), folder)


def archive_pages(pages: DataFrame, folder: str, captured_at: datetime) -> None:
    """Archive one record per row of ``page_id``, ``url`` and ``html``, using the UTF-8 html as the payload.

    Among rows with the same payload, the one with the smallest page_id becomes the response record. The rest,
    including duplicates of that row, become revisit records. Null page_ids sort last. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and payloads are never truncated. Other columns are ignored, and
    empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select(col("page_id").cast("long"), "url", payload)
    row_id = monotonically_increasing_id().alias("serial")
    capture = struct(
        isnull("page_id").alias("is_unnamed"), "page_id", "url", row_id
    ).alias("capture")
    payload_metadata = [
        _content_address().alias("address"),
        length("payload").alias("n_bytes"),
        sha1_base32("payload").alias("sha1"),
    ]
    captures = materialize(rows.select(capture, *payload_metadata))
    originals = materialize(
        captures.groupBy("address").agg(F.min("capture").alias("original"))
    )

    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    heads = captures.join(originals, "address").select(
        build_capture_head(
            col("capture"), col("original"), col("n_bytes"), col("sha1"), warc_date
        ).alias("head"),
        lit(BLANK_LINE.encode()).alias("tail"),
        "address",
        (col("capture.serial") == col("original.serial")).alias("holds_payload"),
    )
    _write_archive(heads, rows.select("payload"), folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived ``record`` with its ``payload`` (for a page revisit, the payload it refers to).

    Evaluating the result fails if a payload is missing or no longer matches its content address.
    """
    data_dir, metadata = published(spark, folder)
    with _temporary_table_name(spark) as table:
        location = (
            files.join(data_dir, "payloads").replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table} (address binary, payload binary, n_records long) USING parquet "
            f"CLUSTERED BY (address) INTO {metadata['n_buckets']:d} BUCKETS LOCATION '{location}'"
        )
        stored_payloads = spark.table(table)
    payloads = stored_payloads.withColumn(
        "payload", when(_content_address() == col("address"), col("payload"))
    )
    heads = spark.read.parquet(files.join(data_dir, "heads"))

    hot_payloads = Lookup(
        payloads.filter(col("n_records") > _HOT_KEY_THRESHOLD), ["address"]
    )
    if hot_payloads.is_empty:
        joined = heads.join(payloads, "address", "left")
    else:
        joined = (
            hot_payloads.join(heads, "anti")
            .join(payloads, "address", "left")
            .unionByName(hot_payloads.join(heads))
        )
    payload = coalesce("payload", _raise_payload_error("is missing or damaged"))
    record = concat(
        "head", when(col("holds_payload"), payload).otherwise(lit(b"")), "tail"
    )
    return joined.select(record.alias("record"), payload.alias("payload"))


def _write_archive(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write the heads and one payload per address, using an independent checksum to detect hash collisions."""
    spark = heads.sparkSession
    checksum = xxhash64("payload")
    verified_payload = when(
        F.min(checksum) == F.max(checksum), any_value("payload")
    ).otherwise(_raise_payload_error("is ambiguous"))
    by_address = payloads.withColumn("address", _content_address()).groupBy("address")
    deduplicated = by_address.agg(
        verified_payload.alias("payload"), count("*").alias("n_records")
    )
    # The groupBy partitioning already matches the bucketing, so each bucket is written as one file.
    n_buckets = get_shuffle_partitions(spark)
    with publishing(
        spark, folder, n_buckets=n_buckets
    ) as data_dir, _temporary_table_name(spark) as table:
        writer = deduplicated.write.bucketBy(n_buckets, "address").sortBy("address")
        writer.saveAsTable(
            table, "parquet", path=files.join(data_dir, "payloads"), compression="zstd"
        )
        heads.write.parquet(files.join(data_dir, "heads"), compression="zstd")


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _raise_payload_error(reason: str) -> Column:
    return raise_error(
        concat(lit("the payload at "), F.hex("address"), lit(f" {reason}"))
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit without deleting its files.

    A table is needed because Spark only supports bucketing through its catalog.
    """
    name = f"archive_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
