"""Test that each corpus pipeline stage removes its target documents and retains clean ones."""

import pytest

import corpus_pipeline
from panelwise.runtime.scratch import materialize
from tests.helpers import create_df
from tests.llm.corpus import (
    create_documents_df,
    make_clean_edge_case_documents,
    generate_text,
    replace_words,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_TEXT = generate_text("item", 20)


def write_dataset(spark, data_dir, documents, positive_ids):
    tables = {
        "documents": create_documents_df(spark, documents),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(doc_id, 1) for doc_id in positive_ids] + [(None, None)],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(0, BENCHMARK_TEXT)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [(100 + i, generate_text(i, 80)) for i in range(200)]
    # Synthetic low-quality documents.
    low_quality = [(50 + i, generate_text(-i, 80).upper()) for i in range(40)]
    duplicates = [
        (400, clean[1][1]),
        (401, replace_words(clean[2][1], {40})),
        (4, "one"),
        (4, "one"),
        (4, "another"),
    ]
    contaminated = [
        (
            500,
            f"{generate_text('before', 40)} {replace_words(BENCHMARK_TEXT, {9})} {generate_text('after', 40)}",
        )
    ]
    retained = clean + make_clean_edge_case_documents()
    docs_df = write_dataset(
        spark,
        tmp_path,
        retained + low_quality + duplicates + contaminated,
        range(100, 300, 2),
    )
    columns = docs_df.columns
    for (_, stage), remaining in zip(
        corpus_pipeline.STAGES, [duplicates + contaminated, contaminated, []]
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        assert sorted(
            (tuple(row[:2]) for row in docs_df.collect()), key=repr
        ) == sorted(retained + remaining, key=repr)
    segments = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect()
    assert {segment.doc_id for segment in segments} == {
        doc_id for doc_id, _ in retained
    }


def test_pipeline_runs_end_to_end_on_sample_corpus(spark, small_dir):
    n_packed = corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    assert (
        0.6
        < n_packed / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.9
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_dataset(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
