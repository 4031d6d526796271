"""A quality classifier trained only on trusted high-quality texts and the unlabelled corpus.

Features are extracted in a single pass. The class prior is estimated over all texts, and the model is
fitted on bounded samples. Scoring is a column expression, so filtering a corpus requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    xxhash64,
    zip_with,
)

from panelwise.llm.batches import (
    to_list_array,
    slice_batches,
    flatten_lists,
    limit_arrow_batch_size,
)
from panelwise.llm.pu_learning import (
    LinearModel,
    estimate_prior,
    fit_non_negative_pu,
    fit_ranker,
)
from panelwise.llm.tables import select_document_texts, sanitize_text
from panelwise.llm.text_signals import SIGNALS, compute_text_signals
from panelwise.runtime.scratch import materialize, materialize_with_metrics

ACCEPTANCE_THRESHOLD = 0.5

_SCORE_BINS = 1000


class QualityModel(NamedTuple):
    """A fitted classifier and its class prior, the estimated fraction of high-quality texts."""

    linear: LinearModel
    prior: float

    def score(self, features: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means the text is more likely to be high quality."""
        return _predict_probability(self.linear, features)


def quality_features(text: Column | str) -> Column:
    """Compute the model's feature vector: the square root of each of the ``SIGNALS`` over the full text."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        signals = [
            compute_text_signals(batch["text"]).ravel()
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return to_list_array(
            np.sqrt(np.concatenate([[], *signals]), dtype="f4"),
            np.arange(len(texts) + 1) * len(SIGNALS),
        )

    return extract_features(sanitize_text(text))


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with the ``doc_id``, text ``checksum`` and ``features`` of each input row.

    Null or empty texts trigger no low-quality signals, so they score like clean prose. Texts are never truncated.
    Duplicate rows and rows with a null id are kept, and other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    columns = [
        xxhash64("text").alias("checksum"),
        quality_features("text").alias("features"),
    ]
    return materialize(select_document_texts(documents).select("doc_id", *columns))


def fit_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, sample_size: int = 50_000
) -> QualityModel:
    """Fit a model on ``extract_document_features`` output, using rows whose ``doc_id`` is in ``trusted_df`` as positives.

    All rows, including trusted ones, form the unlabelled set. Texts are deduplicated so that repeated copies do not
    bias the model. Training uses at most ``sample_size`` texts from each set, sampled by checksum. If there are no
    trusted texts, the model scores every text 0.5 and rejects nothing.
    """
    trusted_ids = (
        trusted_df.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    by_text = features_df.join(trusted_ids, "doc_id", "left").groupBy(
        "checksum", "features"
    )
    distinct_texts, counts = materialize_with_metrics(
        by_text.agg((count("is_trusted") > 0).alias("is_trusted")),
        n=count("*"),
        n_trusted=count_if("is_trusted"),
    )
    if not counts["n_trusted"]:
        return QualityModel(LinearModel(np.zeros(len(SIGNALS)), 0.0), 1.0)
    positive = _sample_features(
        distinct_texts.filter("is_trusted"), counts["n_trusted"], sample_size
    )
    unlabelled = _sample_features(distinct_texts, counts["n"], sample_size)

    score_bin = floor(
        _predict_probability(fit_ranker(positive, unlabelled), "features") * _SCORE_BINS
    )
    histogram = (
        distinct_texts.groupBy(score_bin)
        .agg(count_if("is_trusted"), count("*"))
        .collect()
    )
    _, positive_counts, unlabelled_counts = np.array(sorted(histogram, reverse=True)).T
    prior = estimate_prior(positive_counts, unlabelled_counts)
    return QualityModel(fit_non_negative_pu(positive, unlabelled, prior), prior)


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows whose text scores at or above the acceptance threshold, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(
        model.score(quality_features("text")) >= ACCEPTANCE_THRESHOLD
    )


def _predict_probability(model: LinearModel, features: Column | str) -> Column:
    terms = zip_with(
        features, lit(model.weights.tolist()), lambda feature, weight: feature * weight
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.bias), lambda acc, term: acc + term))
    )


def _sample_features(texts: DataFrame, n_texts: int, sample_size: int) -> np.ndarray:
    """Collect the features of the texts with the smallest checksums, pre-filtering to avoid sorting most rows."""
    candidates = texts.filter(
        col("checksum") / 2.0**64 + 0.5 <= (2 * sample_size + 100) / n_texts
    )
    sample = (
        candidates.orderBy("checksum").limit(sample_size).select("features").toArrow()
    )
    return flatten_lists(sample["features"])[0].reshape(-1, len(SIGNALS)).astype(float)
