"""Serialization of parsed pages, compressed individually for a shuffle or written in parts to shared storage.

Each part is written by the task that read its pages. Only its file location is joined or shuffled, so the text
is stored on disk once regardless of how many stages read it.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from panelwise.llm.batches import map_in_arrow_bounded
from panelwise.llm.html_blocks import Block, page_blocks
from panelwise.llm.tables import resolve_folder_uri
from panelwise.runtime.scratch import materialize, new_scratch_path

# Start a new part after this many uncompressed bytes, to bound task memory when pages are unusually long.
PART_BYTES = 12 << 20

LOCATION_COLUMNS = ("file", "start", "length")

_PART_SCHEMA = (
    "host string, n_pages long, n_bytes long, file string, start long, length long"
)


class ParsedPages(NamedTuple):
    """A batch of parsed pages from one host, as parallel lists with one entry per page."""

    page_ids: list[int | None]
    urls: list[str | None]
    blocks: list[list[Block]]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each row into its ``host`` and a compressed ``page`` holding ``page_id``, ``url`` and ``html`` blocks."""
    return map_in_arrow_bounded(pages, _parse_batches, "host string, page binary")


def store_parts(parsed: DataFrame, part_pages: int) -> DataFrame:
    """Write parts without a shuffle, returning each ``part`` id, ``host``, ``n_pages``, ``n_bytes`` and location."""
    folder = resolve_folder_uri(
        parsed.sparkSession, new_scratch_path(parsed.sparkSession, "parts"), create=True
    )
    parts = map_in_arrow_bounded(
        parsed.sortWithinPartitions("host"),
        partial(_write_parts, folder, part_pages),
        _PART_SCHEMA,
    )
    return materialize(parts.withColumn("part", monotonically_increasing_id()))


def read_part(row: dict) -> ParsedPages:
    """Read the pages at the file location given by ``row``."""
    file_system, path = FileSystem.from_uri(row["file"])
    with file_system.open_input_file(path) as file:
        return deserialize_pages(
            zstandard.decompress(file.read_at(row["length"], row["start"])).split(b"\n")
        )


def deserialize_pages(lines: Iterable[bytes]) -> ParsedPages:
    """Deserialize pages from JSON lines."""
    page_ids, urls, pages = zip(*map(json.loads, lines))
    return ParsedPages(
        list(page_ids),
        list(urls),
        [[Block(*fields) for fields in page] for page in pages],
    )


def iter_lines_by_host(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each host with one JSON line per page. The input must be sorted by host."""
    decompressor = zstandard.ZstdDecompressor()
    for host, rows in groupby(iter_rows(batches), lambda row: row["host"]):
        yield host, (decompressor.decompress(row["page"]) for row in rows)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of all batches in order."""
    return (row for batch in batches for row in batch.to_pylist())


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        pages = (
            [row["page_id"], row["url"], page_blocks(row["html"])]
            for row in batch.to_pylist()
        )
        compressed = [
            compressor.compress(json.dumps(page, ensure_ascii=False).encode())
            for page in pages
        ]
        yield pa.record_batch(
            {"host": batch["host"], "page": pa.array(compressed, pa.binary())}
        )


def _write_parts(
    folder: str, part_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write parts to a unique file per task attempt, so retries and speculative execution are safe."""
    uri = f"{folder}/{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(level=6)
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_output_stream(path, compression=None) as stream:
        for host, lines in iter_lines_by_host(batches):
            for part in _split_into_parts(lines, part_pages):
                content, start = b"\n".join(part), stream.tell()
                length = stream.write(compressor.compress(content))
                metadata = {
                    "host": [host],
                    "n_pages": [len(part)],
                    "n_bytes": [len(content)],
                }
                yield pa.record_batch(
                    metadata | {"file": [uri], "start": [start], "length": [length]}
                )


def _split_into_parts(lines: Iterable[bytes], part_pages: int) -> Iterator[list[bytes]]:
    part, n_bytes = [], 0
    for line in lines:
        if len(part) == part_pages or n_bytes > PART_BYTES:
            yield part
            part, n_bytes = [], 0
        part.append(line)
        n_bytes += len(line)
    yield part
