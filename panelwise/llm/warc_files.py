"""Read and write standard ``.warc`` and ``.warc.gz`` files, compatible with crawlers and other WARC tools.

Files are addressed by URIs that ``pyarrow.fs`` can open. They are streamed, so there is no size limit.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelwise.llm.tables import resolve_folder_uri
from panelwise.runtime import files

_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw bytes of each ``record`` in the folder's files. Truncated or non-WARC files raise an error."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(uri)
            with io.BufferedReader(file_system.open_input_stream(path)) as stream:
                while records := _read_record_batch(stream, uri):
                    yield pa.record_batch({"record": records})

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return listing.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, "record binary"
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write non-null ``record`` values to a new folder, with one file per partition and one gzip member per record."""
    spark = records.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = resolve_folder_uri(spark, folder, create=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_system, path = FileSystem.from_uri(
                f"{uri}/records-{TaskContext.get().partitionId():08d}.warc.gz"
            )
            temp_path = f"{path}.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for record in chain.from_iterable(
                    batch["record"] for batch in chain([first_batch], batches)
                ):
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )
            file_system.move(temp_path, path)
            yield pa.record_batch({"path": [path]})

    paths = (
        records.select("record")
        .filter(col("record").isNotNull())
        .mapInArrow(write_partition, "path string")
    )
    paths.write.format("noop").mode("append").save()


def _read_record_batch(stream: BinaryIO, uri: str) -> list[bytes]:
    records, n_bytes = [], 0
    while n_bytes < _BATCH_BYTES and (header := stream.readline()):
        while (
            header.startswith(b"WARC/")
            and not header.endswith(b"\r\n\r\n")
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        body = stream.read(int(length_match[1]) + 4) if length_match else b""
        if not length_match or body[int(length_match[1]) :] != b"\r\n\r\n":
            raise ValueError(f"{uri} has a broken record that begins {header[:200]!r}")
        records.append(header + body)
        n_bytes += len(records[-1])
    return records
