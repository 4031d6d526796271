"""Near-duplicate clustering, using bottom-k sketches to find candidates and full shingle sets to verify them.

1. Sketch each document and keep one representative per distinct shingle set.
2. Build an inverted index of sketch values to find overlapping sketches. Prefix filtering indexes only
   enough of a document's rarest values to find all its near duplicates, so common lines add no candidates.
3. Reindex documents in long posting lists by their full shingle sets, where prefix filtering is exact and
   far more selective. This separates true duplicates from documents that only share a long passage.
4. Compare candidates in bounded blocks: filter on the estimate from the union's sketch, then verify with
   exact Jaccard similarity. Each task emits only a spanning forest of the matching edges.
5. For lists split across blocks, compare the few members outside the largest component against the other
   blocks too. No posting list is truncated, and cost grows linearly with the size of a duplicate cluster.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelwise.llm.batches import map_in_arrow_bounded
from panelwise.llm.shingles import (
    SimilarityConfig,
    compute_shingle_sets,
    find_spanning_edges,
)
from panelwise.llm.tables import select_document_texts
from panelwise.operators.components import connected_components
from panelwise.runtime.joins import Lookup, lookup_join
from panelwise.runtime.scratch import materialize, materialize_with_metrics

# Documents in posting lists longer than this are reindexed by their full shingle sets.
_SHORT_POSTING_LIST_SIZE = 64

# Target shingles per block. Each document counts as at least 1 / block_members of a block.
_BLOCK_SHINGLES = 1 << 19

_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` flags that document.
    Texts are tokenized on ASCII whitespace and never truncated. Null or blank texts match nothing. Rows with
    a null doc_id also match nothing; they get a null component and are kept. Rows sharing a doc_id are all
    returned, and their components are merged. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(documents)
    sketches = materialize(_compute_shingles(texts, similarity.words, similarity.k))
    valid = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    sketch_aggs = [any_value(name).alias(name) for name in ("n_shingles", "shingles")]
    distinct = materialize(
        valid.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )

    components = _find_duplicate_components(
        texts,
        distinct,
        _build_shared_id_edges(valid, distinct),
        similarity,
        block_members,
    )
    clusters = distinct.select("digest", "doc_id").join(components, "doc_id", "left")
    clusters = clusters.select("digest", coalesce("label", "doc_id").alias("label"))
    component_id = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
    rows = sketches.join(clusters, "digest", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates`` with all columns, deduplicated by non-null doc_id."""
    by_doc_id = (
        cluster_near_duplicates(documents, similarity)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    doc_stats = by_doc_id.agg(every("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = doc_stats.filter(~col("kept") | (col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicate_lookup = Lookup(duplicate_ids, ["doc_id"], n_repeated=count_if("kept"))
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = duplicate_lookup.join(rows, "anti")
    if duplicate_lookup.measures["n_repeated"]:
        repeated = duplicate_lookup.join(rows).filter("kept").groupBy("doc_id")
        deduplicated = deduplicated.unionByName(
            repeated.agg(min_by("row", xxhash64("row.text")).alias("row"))
        )
    return deduplicated.select("row.*")


def _compute_shingles(
    texts: DataFrame, shingle_size: int, k: int | None = None
) -> DataFrame:
    """Compute each text's ``shingles`` (all, or the ``k`` smallest) and the full set's size and 128-bit digest."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "shingles": pa.array(
                        [values[:k] for values in shingle_sets], pa.list_(pa.int64())
                    ),
                }
            )

    return map_in_arrow_bounded(
        texts,
        shingle_batches,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _build_shared_id_edges(sketches: DataFrame, distinct: DataFrame) -> DataFrame:
    """Build edges from each doc_id with multiple distinct texts to the representatives of those texts."""
    has_multiple_texts = (F.min(xxhash64("digest")) != F.max(xxhash64("digest"))).alias(
        "has_several"
    )
    ambiguous_ids = Lookup(
        sketches.groupBy("doc_id").agg(has_multiple_texts).filter("has_several"),
        ["doc_id"],
    )
    representatives = distinct.select("digest", col("doc_id").alias("other_id"))
    edges = (
        ambiguous_ids.join(sketches, "semi")
        .join(representatives, "digest")
        .select("doc_id", "other_id")
    )
    return edges.limit(0) if ambiguous_ids.is_empty else materialize(edges)


def _find_duplicate_components(
    texts: DataFrame,
    sketches: DataFrame,
    known_edges: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
) -> DataFrame:
    """Return each doc_id that has an edge, with the smallest doc_id in its component as ``label``."""
    min_overlap = least(lit(similarity.least_overlap), _min_shingle_overlap(similarity))
    postings = materialize(
        _build_inverted_index(sketches, min_overlap).select("doc_id", "first", "length")
    )
    candidates = lookup_join(
        texts, postings.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    shingle_sets = materialize(
        _compute_shingles(candidates, similarity.words)
        .dropDuplicates(["doc_id", "digest"])
        .drop("digest")
    )

    # Posting lists with the same first document mostly share their members, so compare them as one group.
    is_short = col("length") <= _SHORT_POSTING_LIST_SIZE
    members = postings.filter(is_short).select(col("first").alias("pivot"), "doc_id")
    long_list_docs = Lookup(
        postings.filter(~is_short).select("doc_id").distinct(), ["doc_id"]
    )
    if not long_list_docs.is_empty:
        members = members.union(
            _regroup_by_full_sets(long_list_docs.join(shingle_sets, "semi"), similarity)
        )
    members = _with_block_counts(members.distinct(), shingle_sets, block_members)

    edges = known_edges.union(
        _verify_candidates(_assign_primary_blocks(members), shingle_sets, similarity)
    )
    components = _label_components(edges)
    multi_block_members = members.filter(col("n_blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    probe_edges = _verify_candidates(
        _assign_probe_blocks(multi_block_members, components), shingle_sets, similarity
    )
    return (
        components
        if probe_edges.isEmpty()
        else _label_components(edges.union(probe_edges))
    )


def _min_shingle_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of shingles a document must share with a near duplicate."""
    return ceil(col("n_shingles") * similarity.percent / 100)


def _build_inverted_index(shingle_sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Build (value, doc_id) postings so that documents with ``min_overlap`` common values share a posting list.

    With values sorted rarest first, the first match between two documents precedes all their other matches. Prefix
    filtering therefore indexes only values with ``remaining >= min_overlap`` (Chaudhuri et al., 2006). Each posting
    also carries its value's document frequency as ``length`` and the smallest doc_id containing it as ``first``.
    """
    postings = shingle_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("value")
    )
    doc_frequencies = postings.groupBy("value").agg(
        count("*").alias("length"), F.min("doc_id").alias("first")
    )
    # Materialize first, because Spark's skew join optimization only applies between two plain shuffles.
    shared_values = materialize(doc_frequencies.filter(col("length") > 1))
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("length"), "value")
    ranked = postings.join(shared_values, "value").withColumn(
        "remaining", row_number().over(by_frequency_desc)
    )
    return ranked.filter(col("remaining") >= min_overlap)


def _regroup_by_full_sets(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build (pivot, doc_id) candidate groups from full shingle sets, pruning members that cannot match.

    Positional filtering uses a document's remaining shingles to bound the size of a match first seen in a list
    (Xiao et al., 2008). The member with the highest bound is the most likely to match the others, so it is the pivot.
    """
    percent = similarity.percent
    max_match_size = expr(
        f"bigint(remaining) * {100 + percent} div {percent} - n_shingles"
    )
    postings = materialize(
        _build_inverted_index(
            shingle_sets, _min_shingle_overlap(similarity)
        ).withColumn("reach", max_match_size)
    )
    bounds = postings.groupBy("value").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
        max_by("doc_id", struct("reach", "doc_id")).alias("pivot"),
    )
    can_match = (col("reach") >= col("smallest")) & (col("n_shingles") <= col("widest"))
    return (
        postings.join(materialize(bounds), "value")
        .filter(can_match)
        .select("pivot", "doc_id")
    )


def _with_block_counts(
    members: DataFrame, shingle_sets: DataFrame, block_members: int
) -> DataFrame:
    """Add each member's ``load`` (fraction of a block) and its group's ``n_blocks``, dropping singleton groups."""
    load = least(
        greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / block_members)), lit(1.0)
    )
    member_loads = materialize(
        members.join(shingle_sets.select("doc_id", load.alias("load")), "doc_id")
    )
    groups = member_loads.groupBy("pivot").agg(
        ceil(F.sum("load")).alias("n_blocks"), count("*").alias("n")
    )
    return member_loads.join(
        materialize(groups.filter(col("n") > 1).drop("n")), "pivot"
    )


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), col(n_blocks_col))


def _explode_block_ids(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _assign_primary_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, and replicate the pivot to every block to connect them."""
    hashed = members.select("pivot", "doc_id", _block_id("n_blocks").alias("block"))
    is_pivot = (col("doc_id") == col("pivot")) & (col("n_blocks") > 1)
    assignments = hashed.union(
        members.filter(is_pivot).select(
            "pivot", "doc_id", _explode_block_ids("n_blocks")
        )
    )
    return assignments.withColumns(
        {"label": col("doc_id"), "is_probe": lit(True), "is_target": lit(True)}
    )


def _assign_probe_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign members outside their group's largest component as probes against every block of the group."""
    label = coalesce("label", "doc_id")
    labelled = materialize(
        members.join(components, "doc_id", "left").withColumn("label", label)
    )
    component_loads = labelled.groupBy("pivot", "label").agg(
        F.sum("load").alias("load")
    )
    groups = component_loads.groupBy("pivot").agg(
        max_by("label", struct("load", "label")).alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("n_stray_blocks"),
    )
    targets = labelled.join(
        materialize(groups.filter(col("n_stray_blocks") > 0)), "pivot"
    )

    def assign_blocks(
        rows: DataFrame, probe_block: Column, target_block: Column, is_probe: bool
    ) -> DataFrame:
        assigned = rows.withColumn("stray_block", probe_block).withColumn(
            "block", target_block
        )
        roles = [lit(is_probe).alias("is_probe"), lit(not is_probe).alias("is_target")]
        return assigned.select(
            "pivot",
            "doc_id",
            expr("stray_block * n_blocks + block AS block"),
            "label",
            *roles,
        )

    probe_members = targets.filter(col("label") != col("main"))
    probes = assign_blocks(
        probe_members, _block_id("n_stray_blocks"), _explode_block_ids("n_blocks"), True
    )
    return probes.union(
        assign_blocks(
            targets, _explode_block_ids("n_stray_blocks"), _block_id("n_blocks"), False
        )
    )


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run ``find_spanning_edges`` on each block and materialize the resulting edges."""
    min_overlap = similarity.least_overlap

    def find_block_edges(block: pa.Table) -> pa.Table:
        edges = list(find_spanning_edges(block, similarity, min_overlap))
        return (
            pa.table(list(zip(*edges)), schema=_EDGE_SCHEMA)
            if edges
            else _EDGE_SCHEMA.empty_table()
        )

    blocks = assignments.join(
        shingle_sets.select("doc_id", "shingles"), "doc_id"
    ).groupBy("pivot", "block")
    return materialize(
        blocks.applyInArrow(find_block_edges, "doc_id long, other_id long")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(explode(array(*edges.columns))).distinct(), edges
    )
    return materialize(
        components.select(col("node").alias("doc_id"), col("component").alias("label"))
    )
