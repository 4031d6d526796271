"""Token counting with a persistent cache: a text is tokenized only if no earlier run has counted it.

The cache folder has one subfolder per tokenizer version. Each run with cache misses adds its own Parquet
table of (tokenizer, digest, n_tokens) there, so concurrent and interrupted runs are safe.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from panelwise.llm.batches import map_in_arrow_bounded
from panelwise.llm.tables import select_document_texts, sanitize_text
from panelwise.llm.tokenizing import TokenizerModel
from panelwise.runtime import files
from panelwise.runtime.joins import equi_join
from panelwise.runtime.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)

_CACHE_KEY_COLUMNS = ["tokenizer", "digest"]
_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerModel,
    cache: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8 size of ``text``) and ``n_tokens`` (excluding special tokens).

    Tokens are counted on the normalised text, and its SHA-256 is the cache key. By default, normalisation only
    replaces null with an empty string and repairs invalid UTF-8, since any other change can affect the count. Pass
    ``normalise`` if training does more preprocessing, such as trimming; texts that become equal share a cache entry.

    Texts are never truncated. Duplicate rows and rows with a null doc_id are kept, and other columns are ignored.
    Empty input returns an empty DataFrame and leaves the cache unchanged.
    """
    spark = documents.sparkSession
    cache_dir = files.join(cache, tokenizer.version)
    normalised = sanitize_text(normalise(col("text"))) if normalise else col("text")
    texts = select_document_texts(documents).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        normalised.alias("text"),
    )
    texts = texts.withColumn("checksum", xxhash64("text"))
    doc_digests = materialize(
        texts.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    )

    distinct_digests = doc_digests.groupBy("digest", "checksum").agg(
        F.min("doc_id").alias("doc_id")
    )
    keys = distinct_digests.withColumn("tokenizer", lit(tokenizer.version))
    cached_counts = (
        _read_cache(spark, cache_dir)
        .groupBy(*_CACHE_KEY_COLUMNS)
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    is_miss = col("n_tokens").isNull()
    lookups, metrics = materialize_with_metrics(
        keys.join(cached_counts, _CACHE_KEY_COLUMNS, "left"), n_misses=count_if(is_miss)
    )

    counts = lookups.filter(~is_miss).select(*_CACHE_KEY_COLUMNS, "n_tokens")
    if metrics["n_misses"]:
        # Use one representative row per uncached text. Joining on its id avoids skew from heavily duplicated texts.
        join_keys = ["doc_id", "checksum"]
        misses = equi_join(
            texts, lookups.filter(is_miss).select(*join_keys, "digest"), join_keys
        )
        new_entries_path = files.join(cache_dir, uuid.uuid4().hex)
        _count_uncached_tokens(
            misses.select("digest", "text"), tokenizer
        ).write.parquet(new_entries_path)
        counts = materialize(
            counts.unionByName(_read_cache(spark, new_entries_path).distinct())
        )
    return doc_digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    if not files.exists(spark, cache_dir):
        return create_literal_df(spark, [], _CACHE_SCHEMA)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(cache_dir)
    )


def _count_uncached_tokens(misses: DataFrame, tokenizer: TokenizerModel) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Deduplicate by digest. A digest repeats here only when input rows have the same id and text.
            batch = batch.take(
                np.unique(
                    batch["digest"].dictionary_encode().indices, return_index=True
                )[1]
            )
            _, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    counts = map_in_arrow_bounded(
        misses, count_partition_tokens, "digest binary, n_tokens long"
    )
    return counts.select(
        lit(tokenizer.version).alias("tokenizer"), "digest", "n_tokens"
    )
