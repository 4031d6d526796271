"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Pages are parsed map-side. For small hosts, the visible blocks are compressed, shuffled by host and indexed with a
suffix array. For large hosts, they are written in parts without a shuffle and repeats are counted across all parts,
so the output does not depend on the partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, octet_length

from panelwise.llm.batches import map_in_arrow_bounded
from panelwise.llm.boilerplate import TokenStream, remove_boilerplate
from panelwise.llm.host_repeats import compute_host_repeats, unpack_numbers
from panelwise.llm.page_parts import (
    PART_BYTES,
    ParsedPages,
    iter_rows,
    iter_lines_by_host,
    parse_pages,
    read_part,
    store_parts,
    deserialize_pages,
)
from panelwise.llm.tables import sanitize_text
from panelwise.llm.urls import url_host
from panelwise.runtime.joins import Lookup

_TEXT_SCHEMA = "page_id long, url string, text string"


def extract_main_text(
    pages: DataFrame, min_repeat: int = 6, part_pages: int = 256
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url`` and ``text`` with one line per block.

    Removes substrings of at least ``min_repeat`` tokens repeated by the host's template. Content marked up as
    boilerplate or outside the article is also removed, since repeat detection misses single-page hosts and rotating
    ads. Repeats are counted across the whole host; ``part_pages`` only sets the approximate batch size in pages.

    Null or empty html yields empty text, and html is never truncated. Pages without a host are grouped as one
    host. Duplicate rows and rows with a null id are preserved, and duplicate pages retain their text.
    Other columns are ignored, and empty input produces empty output.
    """
    if min(min_repeat, part_pages) < 2:
        raise ValueError(
            f"min_repeat and part_pages must be at least 2, got {min_repeat} and {part_pages}"
        )

    def extract_from_small_hosts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, lines in iter_lines_by_host(batches):
            host_pages = deserialize_pages(lines)
            yield _build_text_batch(
                host_pages, remove_boilerplate(host_pages.blocks, min_repeat)
            )

    def extract_from_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            part = read_part(row)
            repeat_counts = unpack_numbers(row["spread"]).astype(np.int64)
            stream = TokenStream(part.blocks, min_repeat)
            yield _build_text_batch(
                part,
                stream.texts(
                    repeat_counts, row["template_slots"] or [], row["host_pages"]
                ),
            )

    url = make_valid_utf8("url").alias("url")
    rows = pages.select(
        col("page_id").cast("long"), url, sanitize_text("html").alias("html")
    )
    rows = rows.withColumn("host", url_host("url"))
    is_large = (count("*") > part_pages) | (F.sum(octet_length("html")) > PART_BYTES)
    large_hosts = Lookup(
        rows.groupBy("host").agg(is_large.alias("is_large")).filter("is_large"),
        ["host"],
    )

    small_host_pages = (
        parse_pages(large_hosts.join(rows, "anti"))
        .repartition("host")
        .sortWithinPartitions("host")
    )
    texts = map_in_arrow_bounded(
        small_host_pages, extract_from_small_hosts, _TEXT_SCHEMA
    )
    if large_hosts.is_empty:
        return texts
    parts = store_parts(parse_pages(large_hosts.join(rows, "semi")), part_pages)
    return texts.union(
        map_in_arrow_bounded(
            compute_host_repeats(parts, min_repeat), extract_from_parts, _TEXT_SCHEMA
        )
    )


def _build_text_batch(pages: ParsedPages, texts: list[str]) -> pa.RecordBatch:
    page_ids = pa.array(pages.page_ids, pa.int64())
    urls = pa.array(pages.urls, pa.string())
    return pa.record_batch({"page_id": page_ids, "url": urls, "text": texts})
