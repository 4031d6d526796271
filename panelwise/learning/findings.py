"""Classify free-text results as positive, negative or indeterminate, using a model trained on human labels."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from panelwise.functions.results import extract_comment_lines, extract_value
from panelwise.functions.text import (
    shape,
    prefix_terms,
    token_bigrams,
    tokens,
    char_trigrams,
)
from panelwise.operators.mentions import FINDINGS
from panelwise.runtime.joins import Lookup
from panelwise.runtime.parallel import map_concurrently, spread
from panelwise.runtime.scratch import materialize
from panelwise.sources.reports import ReportStore

_N_FEATURES = 2**14
_BLANK_WEIGHT = 0.1


def with_features(results: DataFrame) -> DataFrame:
    """Add hashed ``features`` of the lower-cased result and test name.

    The value and the comment produce separate terms, because a "no" in a comment rarely negates the finding.
    """
    value = col("_value")
    comment = col("_comment")
    terms = concat(
        array(
            concat(lit("value:"), value),
            concat_ws(":", lit("test"), lower("test_name"), value),
        ),
        tokens(value),
        token_bigrams(value),
        prefix_terms("spelling", char_trigrams(extract_value(col("_text")))),
        prefix_terms(
            "comment", array_distinct(concat(tokens(comment), token_bigrams(comment)))
        ),
    )
    tokenized = (
        results.withColumn("_text", lower("result"))
        .withColumn("_value", shape(extract_value(col("_text"))))
        .withColumn(
            "_comment", shape(concat_ws(" ", extract_comment_lines(col("_text"))))
        )
        .withColumn("_terms", terms)
    )
    return _hashed(tokenized).drop("_text", "_value", "_comment", "_terms")


def _hashed(tokenized: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    ).transform(tokenized)


def train(texts: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on ``features``, weighted by ``votes``: the label count for each of the ``FINDINGS``.

    A blank example with a small weight for every finding ensures all three classes exist, even with few labels.
    """
    blank_example = texts.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>").alias("_terms"),
        lit([_BLANK_WEIGHT] * len(FINDINGS)).alias("votes"),
    )
    examples = (
        texts.select("features", "votes")
        .union(_hashed(blank_example).select("features", "votes"))
        .select("features", posexplode("votes").alias("label", "weight"))
        .filter(col("weight") > 0)
    )
    return LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.02, maxIter=15
    ).fit(examples)


def predict(model: LogisticRegressionModel, texts: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``predicted`` finding and its probability as ``score``."""
    return model.transform(texts).select(
        *texts.drop("features").columns,
        get(lit(list(FINDINGS)), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("score"),
    )


def predict_findings(
    reviews: DataFrame, reports: ReportStore, n_folds: int = 3
) -> DataFrame:
    """Predict each review's finding with a model that was not trained on its label.

    Labelled rows get out-of-fold predictions, and their error rate is written to the ``finding_errors`` report.
    A model trained on all labelled rows is saved as ``finding_model``, then reloaded to score the unlabelled
    rows. Duplicate texts are common, so they are deduplicated within each fold before training and scoring.
    """
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, got {n_folds}")
    is_labelled = col("finding").isin(*FINDINGS)
    unlabelled_fold = n_folds
    fold = when(is_labelled, pmod(xxhash64("review_id"), lit(n_folds))).otherwise(
        unlabelled_fold
    )
    key_columns = {
        "result": lower("result"),
        "test_name": lower("test_name"),
        "fold": fold,
    }
    keyed_reviews = reviews.filter(col("result").isNotNull()).withColumns(key_columns)
    votes = array(*(count_if(col("finding") == finding) for finding in FINDINGS))
    texts = materialize(
        with_features(
            spread(keyed_reviews.groupBy(*key_columns).agg(votes.alias("votes")))
        )
    )

    def train_fold(held_out_fold: int) -> LogisticRegressionModel:
        model = train(texts.filter(col("fold") != held_out_fold))
        if held_out_fold != unlabelled_fold:
            return model
        model.write().overwrite().save(reports.path("finding_model"))
        return LogisticRegressionModel.load(reports.path("finding_model"))

    models = map_concurrently(reports.spark, train_fold, range(n_folds + 1))
    fold_predictions = [
        predict(model, texts.filter(col("fold") == fold_id))
        for fold_id, model in enumerate(models)
    ]
    predictions = Lookup(reduce(DataFrame.union, fold_predictions), list(key_columns))
    reports.write_table("finding_errors", _compute_error_rates(predictions.rows))
    return predictions.join(keyed_reviews).select(
        "review_id", "finding", "predicted", "score"
    )


def _compute_error_rates(predictions: DataFrame) -> DataFrame:
    """Return the error rates of the model and of a majority-class baseline on the labelled rows."""
    votes = {finding: col("votes")[index] for index, finding in enumerate(FINDINGS)}
    n_labelled = F.sum(sum(votes.values()))
    n_correct = F.sum(
        coalesce(
            *(when(col("predicted") == finding, n) for finding, n in votes.items())
        )
    )
    n_majority = greatest(*map(F.sum, votes.values()))
    return predictions.agg(
        n_labelled.alias("n_labelled"),
        (1 - try_divide(n_correct, n_labelled)).alias("error_rate"),
        (1 - try_divide(n_majority, n_labelled)).alias("baseline_error_rate"),
    )
