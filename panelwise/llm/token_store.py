"""Storage for a corpus as a single stream of token ids, split into compressed shards that support random access.

A store is a folder committed through ``publishing``. It contains ``token_shards`` files and a Parquet
``manifest`` table that lists each shard and its offset in the stream.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from panelwise.llm.batches import to_binary_array, map_in_arrow_bounded
from panelwise.llm.publishing import published, publishing
from panelwise.llm.tables import select_document_texts, resolve_folder_uri
from panelwise.llm.token_shards import EncodedBatch, TokenShard, write_shard
from panelwise.llm.tokenizing import TokenizerModel
from panelwise.runtime import files
from panelwise.runtime.ranking import with_running_total
from panelwise.runtime.scratch import materialize

_MANIFEST = "manifest"
_IDS_PER_READ = 1 << 19


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: TokenizerModel,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each task writes a range of doc_ids and starts a new shard after about ``shard_tokens`` tokens. Each block's
    bit width fits ``percentile`` percent of its token ids. A committed store is never overwritten, and an
    interrupted write can be retried.

    A null or empty text produces only ``end_id``, and texts are never truncated. Rows with a null doc_id sort
    first. Rows with the same doc_id are all written, ordered by text hash. Other columns are ignored, and empty
    input produces a store with no shards.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )

    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        token_ids, offsets = tokenizer.encode(batch["text"])
        return (
            batch["doc_id"],
            np.insert(token_ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def write_partition(
        uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            file_name = (
                f"ids-{TaskContext.get().partitionId():08d}-{shard_index:06d}.pfor"
            )
            counts = write_shard(
                f"{uri}/{file_name}",
                chain([first_batch], encoded_batches),
                shard_tokens,
                percentile,
            )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_documents": [counts[0]],
                    "n_tokens": [counts[1]],
                }
            )

    texts = select_document_texts(documents).withColumn("tie", xxhash64("text"))
    sorted_df = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    with publishing(
        documents.sparkSession, folder, tokenizer=tokenizer.version, end_id=end_id
    ) as data_dir:
        write_fn = partial(
            write_partition,
            resolve_folder_uri(documents.sparkSession, data_dir, create=True),
        )
        shards = materialize(
            map_in_arrow_bounded(
                sorted_df, write_fn, "file string, n_documents long, n_tokens long"
            )
        )
        shards_with_offsets = with_running_total(
            shards, "stop", col("n_tokens"), ["file"]
        )
        manifest = shards_with_offsets.select(
            *shards.columns, (col("stop") - col("n_tokens")).alias("start")
        )
        manifest.write.parquet(files.join(data_dir, _MANIFEST))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``token_ids`` (32-bit little-endian)."""
    data_dir, _ = published(spark, folder)
    uri = resolve_folder_uri(spark, data_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{uri}/{entry['file']}") as shard:
                yield from _iter_document_batches(shard, entry["start"])

    manifest = spark.read.parquet(files.join(data_dir, _MANIFEST))
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


def _iter_document_batches(
    shard: TokenShard, shard_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.searchsorted(
        shard.offsets, np.arange(0, shard.offsets[-1], _IDS_PER_READ)
    )
    for start, stop in pairwise(np.unique([*batch_starts, len(shard.doc_ids)])):
        offsets = shard.offsets[start : stop + 1]
        token_ids = to_binary_array(
            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "token_ids": token_ids,
            }
        )
