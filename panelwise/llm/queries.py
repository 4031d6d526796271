"""Queries that run each corpus operator on the full tables of a dataset folder with production parameters."""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    length,
    regexp_extract,
    substring,
    transform,
)

from panelwise.llm import (
    archive,
    decontamination,
    impact_search,
    packing,
    quality,
    token_store,
    url_rules,
    warc,
)
from panelwise.llm.main_text import extract_main_text
from panelwise.llm.near_duplicates import cluster_near_duplicates
from panelwise.llm.tables import read_corpus_table
from panelwise.llm.token_counts import count_tokens
from panelwise.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerModel
from panelwise.llm.urls import url_path
from panelwise.runtime.scratch import create_literal_df, new_scratch_path

# Site allow/block rules as (host, path prefix, verdict).
SITE_RULES = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str = "", tokenizer_dir: str = ""
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer = _load_tokenizer(spark, tokenizer_dir, "word_bpe_49k.json")
    token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2
    )
    n_tokens = (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    tokens_df = token_store.read_token_store(spark, folder)
    return tokens_df.select(
        "doc_id",
        "start",
        n_tokens.alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each one whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", impact_search.to_fixed_point("embedding", 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return impact_search.search(
        impact_search.build_index(vectors), queries, k, skip_own=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``SITE_RULES``, falling back to rules mined from labelled URLs.

    A URL is labelled as blocked if a site rule blocks it, or if the document whose id appears in its path is marked
    as toxic or low quality. It is labelled as allowed if at least one source covers it and neither blocks it.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    site_rules = create_literal_df(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    is_blocked = ((col("quality") == 0) | (col("toxic") == 1)).alias("blocked")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", is_blocked)
    doc_id = (
        regexp_extract(url_path("url"), r"/(\d+)", 1).try_cast("long").alias("doc_id")
    )
    doc_labels = (
        pages.select("url", doc_id).join(labels, "doc_id").select("url", "blocked")
    )
    matched_pages = url_rules.classify_urls(pages, site_rules).filter(
        col("rule").isNotNull()
    )
    rule_labels = matched_pages.select("url", col("verdict") == url_rules.BLOCK)
    return url_rules.classify_urls(
        pages, site_rules, url_rules.mine_rules(doc_labels.union(rule_labels))
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out third of the corpus."""
    features_df = quality.extract_document_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    score = train_quality_model(features_df, data_dir).score("features")
    scores_df = features_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Archive each page as a WARC record, then read back its payload size, digest, record type and referenced page."""
    folder = folder or new_scratch_path(spark, "archive")
    archive.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), folder, datetime.now(timezone.utc)
    )
    records = archive.read_archive(spark, folder).withColumn(
        "header", warc.extract_header("record")
    )
    return records.select(
        warc.extract_header_field("header", "WARC-Page-ID")
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32("payload").alias("payload_digest"),
        warc.extract_header_field("header", "WARC-Type").alias("record_type"),
        warc.extract_header_field("header", "WARC-Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each chunk."""
    return pack_document_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    cache: str = "",
    tokenizer_dir: str = "",
) -> DataFrame:
    """Count tokens per document and flag documents over ``limit``. ``cache`` defaults to a new scratch folder."""
    tokenizer = _load_tokenizer(spark, tokenizer_dir, "byte_bpe_50k.json")
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, tokenizer, cache or new_scratch_path(spark, "counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and by how much, each document overlaps the benchmark."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(documents, benchmark)


def train_quality_model(features_df: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the training split, using documents labelled as high quality as positives."""
    trusted_df = read_corpus_table(features_df.sparkSession, data_dir, "labels").filter(
        col("quality") == 1
    )
    return quality.fit_quality_model(features_df.filter(~_is_held_out()), trusted_df)


def pack_document_chunks(documents: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack documents without loss masking and return one row per chunk, with a checksum of its token ids."""
    tokenizer = _load_tokenizer(
        documents.sparkSession, tokenizer_dir, "byte_bpe_50k.json"
    )
    examples = documents.select("doc_id", array(packing.part("text")).alias("parts"))

    def with_checksum(chunk: Column) -> Column:
        byte_offset, n_bytes = (
            (chunk[field] * TOKEN_ID_DTYPE.itemsize).cast("int")
            for field in ("offset", "length")
        )
        return chunk.withField(
            "ids_crc32", crc32(substring("token_ids", byte_offset + 1, n_bytes))
        )

    sequences = packing.pack_examples(examples, tokenizer, end_id=1)
    chunks = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _load_tokenizer(
    spark: SparkSession, tokenizer_dir: str, file_name: str
) -> TokenizerModel:
    return TokenizerModel(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )
