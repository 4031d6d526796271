"""Exact top-k inner product search over a sharded impact-ordered index.

Queries are partitioned into blocks. Each group searches one (query block, shard) pair, so neither side
is broadcast and both can be arbitrarily large. The per-shard results are then merged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from panelwise.llm.batches import flatten_lists
from panelwise.llm.impact_index import ImpactShard, Segments, build_segments
from panelwise.llm.publishing import published, publishing
from panelwise.runtime import files
from panelwise.runtime.parallel import spread
from panelwise.runtime.ranking import top_k_per_group
from panelwise.runtime.scratch import materialize, materialize_with_metrics


class ImpactIndex(NamedTuple):
    """Stored ``vectors`` (shard, vec_id, vector) and ``segments`` (shard, dimension, impact, postings, max_error).

    A posting is a vector's row index within its shard, sorted by vec_id.
    """

    vectors: DataFrame
    segments: DataFrame
    n_shards: int

    def save(self, path: str) -> None:
        """Write the index to ``path``. Fails if a completed index already exists there."""
        with publishing(
            self.vectors.sparkSession, path, n_shards=self.n_shards
        ) as data_dir:
            self.vectors.write.parquet(files.join(data_dir, "vectors"))
            self.segments.write.parquet(files.join(data_dir, "segments"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImpactIndex":
        """Load an index written by ``save``."""
        data_dir, metadata = published(spark, path)
        return cls(
            *(
                spark.read.parquet(files.join(data_dir, table))
                for table in ("vectors", "segments")
            ),
            **metadata,
        )


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``. Null, infinite and NaN components become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x.cast("double"))),
    )


def build_index(
    vectors: DataFrame, levels: int = 32, shard_components: int = 1 << 20
) -> ImpactIndex:
    """Build an index from ``vec_id`` and integer ``vector`` columns, with up to ``levels`` impacts per sign.

    Rows with a null id, vector or component are dropped, as are vectors with an L2 norm of 2^31 or more,
    whose scores could overflow. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid, stats = materialize_with_metrics(
        _clean_vectors(vectors), n=count("*"), width=F.max(size("vector"))
    )
    n_shards = _estimate_partition_count(stats, shard_components)
    sharded = valid.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)))

    def index_shard(rows: pa.Table) -> pa.Table:
        (dimensions, impacts, postings), max_error = build_segments(
            _to_matrix(rows.sort_by("vec_id")), levels
        )
        return pa.table(
            {
                "shard": pa.repeat(rows["shard"][0], len(impacts)),
                "dimension": dimensions,
                "impact": impacts,
                "postings": pa.array(postings, pa.list_(pa.int64())).cast(
                    pa.list_(pa.int32())
                ),
                "max_error": np.full(len(impacts), max_error),
            }
        )

    schema = (
        "shard long, dimension long, impact long, postings array<int>, max_error long"
    )
    return ImpactIndex(
        sharded,
        materialize(sharded.groupBy("shard").applyInArrow(index_shard, schema)),
        n_shards,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and validation rules as ``build_index``. Ties are broken by lowest vec_id.
    ``skip_own`` excludes matches with the query's own id. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    valid, stats = materialize_with_metrics(
        _clean_vectors(queries), n=count("*"), width=F.max(size("vector"))
    )
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = index.n_shards
    n_blocks = max(
        _estimate_partition_count(stats, block_components),
        -(-n_cores // index.n_shards),
    )
    n_cells = n_shards * n_blocks
    shard_cells = explode(sequence("shard", lit(n_cells - 1), lit(n_shards)))
    block_start = pmod(xxhash64("vec_id"), lit(n_blocks)) * n_shards
    block_cells = explode(sequence(block_start, block_start + n_shards - 1))

    def search_cell(segment_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        query_rows = vector_rows.filter(pc.field("is_query"))
        indexed_rows = vector_rows.filter(~pc.field("is_query")).sort_by("vec_id")
        vec_ids = indexed_rows["vec_id"].to_numpy()
        matrix = _to_matrix(indexed_rows)
        matches = []
        shard = _load_shard(matrix, segment_rows)
        for query_id, query in zip(
            query_rows["vec_id"].to_pylist(), _to_matrix(query_rows, matrix.shape[1])
        ):
            rows, scores, _ = shard.search(query, k + skip_own)
            matches += [
                (query_id, vec_id, score)
                for vec_id, score in zip(vec_ids[rows], scores)
            ]
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )

    candidates = index.vectors.select(
        "vec_id", "vector", lit(False).alias("is_query"), shard_cells.alias("cell")
    )
    query_vectors = valid.select(
        "vec_id", "vector", lit(True).alias("is_query"), block_cells.alias("cell")
    )
    segments = spread(index.segments.withColumn("cell", shard_cells), "cell").groupBy(
        "cell"
    )
    cells = segments.cogroup(
        spread(candidates.unionByName(query_vectors), "cell").groupBy("cell")
    )
    hits = cells.applyInArrow(search_cell, "query_id long, vec_id long, score long")
    if skip_own:
        hits = hits.filter(col("query_id") != col("vec_id"))
    top_k = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = rows.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _estimate_partition_count(stats: dict, components_per_partition: int) -> int:
    return max(1, -(-stats["n"] * (stats["width"] or 1) // components_per_partition))


def _to_matrix(rows: pa.Table, width: int | None = None) -> np.ndarray:
    """Convert the vectors to a matrix, zero-padding or truncating them to a common width."""
    values, offsets = flatten_lists(rows["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _load_shard(matrix: np.ndarray, segment_rows: pa.Table) -> ImpactShard:
    row_indices, offsets = flatten_lists(segment_rows["postings"])
    postings = np.split(row_indices.astype(np.intp), offsets[:-1])[1:]
    segments = Segments(
        segment_rows["dimension"].to_numpy(),
        segment_rows["impact"].to_numpy(),
        postings,
    )
    return ImpactShard(
        matrix, segments, int(segment_rows["max_error"].to_numpy().max(initial=0))
    )
