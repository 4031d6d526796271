"""Turn raw documents into training sequences: quality filtering, deduplication, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing the ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. Filtering stages return the
retained rows unchanged, including any extra columns. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from panelwise.llm.decontamination import drop_contaminated
from panelwise.llm.near_duplicates import drop_near_duplicates
from panelwise.llm.quality import filter_by_quality, extract_document_features
from panelwise.llm.queries import train_quality_model, pack_document_chunks
from panelwise.llm.tables import read_corpus_table
from panelwise.runtime.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep null and empty texts, and all rows if no label is good."""
    return filter_by_quality(
        docs, train_quality_model(extract_document_features(docs), sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per chunk. Null or empty text yields only the EOS token."""
    return pack_document_chunks(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
