"""Tests for ML models: holdout accuracy and recovery of known patterns. All rows created here are synthetic."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, collect_set

from panelwise.learning.anomalies import fit_dependencies, score_baskets
from panelwise.learning.clustering import with_clusters
from panelwise.learning.embeddings import embed_items
from panelwise.learning.findings import predict_findings
from panelwise.learning.order_types import cluster_baskets
from panelwise.learning.recommender import Recommender
from panelwise.learning.redundancy import predict_from_co_ordered_tests
from panelwise.learning.value_clusters import cluster_unclassified_values
from panelwise.operators.patterns import Patterns
from panelwise.plans import common_sql, models
from panelwise.sources.datasets import dataset_name
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import LAB_RESULTS_SCHEMA, TABLE_SCHEMAS
from tests import scores
from tests.helpers import (
    create_baskets_df,
    create_df,
    create_reports,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.side_by_side


def run_and_score_query(name, spark, data_dir, output_dir):
    """Run a query and return independently computed metrics and the query's report store."""
    output_table = getattr(models, name)(spark, data_dir, str(output_dir)).toArrow()
    metrics = getattr(scores, name)(data_dir, output_table)
    assert metrics["n_faulty"] == 0
    return metrics, ReportStore(spark, str(output_dir), dataset_name(data_dir))


def test_classifier_halves_baseline_error_and_reports_error_rates(
    spark, medium_dir, tmp_path
):
    metrics, reports = run_and_score_query(
        "finding_classifier", spark, medium_dir, tmp_path
    )
    assert metrics["error"] <= metrics["baseline"] / 2
    reported = reports.read_table("finding_errors").first()
    assert (reported.error_rate, reported.baseline_error_rate) == pytest.approx(
        (metrics["error"], metrics["baseline"])
    )


def test_order_type_clusters_meet_explained_variance_threshold(
    spark, medium_dir, tmp_path
):
    metrics, reports = run_and_score_query(
        "order_type_clusters", spark, medium_dir, tmp_path
    )
    assert metrics["unexplained"] <= 0.62
    assert {
        cluster_no
        for (cluster_no,) in collect_sorted_rows(
            reports.read_table("order_types"), "cluster_no"
        )
    } == set(range(8))


def test_recommender_outperforms_popularity_baseline(spark, medium_dir, tmp_path):
    metrics, _ = run_and_score_query(
        "missing_item_recommender", spark, medium_dir, tmp_path
    )
    assert metrics["hit_rate"] >= metrics["baseline"] + 0.1


def test_regression_outperforms_median_baseline_for_every_target(
    spark, medium_dir, tmp_path
):
    metrics, reports = run_and_score_query(
        "redundant_test_regression", spark, medium_dir, tmp_path
    )
    assert (
        len(metrics["relative_errors"]) == 4 and max(metrics["relative_errors"]) <= 0.85
    )
    assert (
        reports.read_table("regression_errors")
        .filter("median_error < baseline_median_error")
        .count()
        == 4
    )


@pytest.mark.parametrize(
    "name",
    [
        "finding_classifier",
        "order_type_clusters",
        "missing_item_recommender",
        "redundant_test_regression",
    ],
)
def test_models_return_valid_output_for_edge_cases(spark, odd_dir, name):
    output_table = getattr(models, name)(spark, odd_dir).toArrow()
    assert (
        output_table.num_rows > 0
        and getattr(scores, name)(odd_dir, output_table)["n_faulty"] == 0
    )


def test_classifier_has_no_label_leakage(spark, tmp_path):
    """Texts are unique and labels are random, so accuracy well above chance indicates label leakage."""
    reports = create_reports(spark, tmp_path)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)
    ]
    rows = [
        (row_id, word, "Test", rng.choice(["positive", "negative"]))
        for row_id, word in enumerate(words)
    ]
    predictions_df = predict_findings(
        create_df(spark, TABLE_SCHEMAS["result_reviews"], rows), reports
    )
    assert predictions_df.filter("predicted = finding").count() < 0.65 * len(rows)


def test_regression_has_no_target_leakage_and_tolerates_feature_outliers(spark):
    def make_order(patient_id, year, **test_values):
        key = {"patient_mrn": str(patient_id), "ordered_datetime": datetime(year, 1, 1)}
        return [
            key | {"test_name": name, "result": str(value)}
            for name, value in test_values.items()
        ]

    rows = [
        row
        for n in range(200)
        for row in make_order(n, 2023, Hb=100 + n % 50, Hct=300 + n % 50 * 3)
    ]
    rows += [
        *make_order(1, 2024, Hb=140, Hct=420),
        *make_order(2, 2024, Hb=140, Hct=-5),
        *make_order(3, 2024, Hb=10**14, Hct=400),
    ]
    predictions_df = predict_from_co_ordered_tests(
        create_df(spark, LAB_RESULTS_SCHEMA, rows), ["Hct"], datetime(2024, 1, 1)
    )
    predicted_by_mrn = dict(
        collect_sorted_rows(predictions_df, "patient_mrn", "predicted")
    )
    assert predicted_by_mrn["1"] == predicted_by_mrn["2"] == pytest.approx(420, abs=5)
    assert 300 < predicted_by_mrn["3"] < 450


def test_forecast_captures_seasonality_and_level_shift(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    weekly_sql = "SELECT item, date_trunc('week', ordered_datetime)::DATE, count(*) FROM members GROUP BY ALL"
    _, weekly_rows = run_sql(data_dir, f"WITH {common_sql.baskets()} {weekly_sql}")
    counts = Counter({(item, week): n for item, week, n in weekly_rows})
    rows = models.order_volume_forecast(spark, data_dir).collect()
    assert all(row.n_orders == counts[row[:2]] and row.forecast >= 0 for row in rows)
    assert len(rows) == 26 * len(
        {item for item, week in counts if week < date(2024, 7, 1)}
    )
    seasonal_naive_error = sum(
        abs(counts[row.item, row.week_start - timedelta(weeks=52)] - row.n_orders)
        for row in rows
    )
    assert (
        sum(abs(row.forecast - row.n_orders) for row in rows)
        <= 0.9 * seasonal_naive_error
    )
    for item in ("Airway Virus Panel", "Urea"):
        historical_mean = (
            sum(
                counts[item, date(2024, 7, 1) - timedelta(weeks=offset + 1)]
                for offset in range(52)
            )
            / 52
        )
        observed, forecast = np.array([row[2:] for row in rows if row.item == item]).T
        assert (
            np.abs(forecast - observed).sum()
            <= 0.6 * np.abs(historical_mean - observed).sum()
        )


def test_regression_uses_sparse_perfectly_correlated_feature(spark):
    def make_order(patient_id, year, value, is_paired):
        base_row = {
            "patient_mrn": str(patient_id),
            "ordered_datetime": datetime(year, 1, 1),
            "result": str(value),
        }
        return [
            base_row | {"test_name": name}
            for name in ["Target", "Twin"][: 1 + is_paired]
        ]

    rows = [
        row
        for n in range(1000)
        for row in make_order(n, 2023, 100 + n % 101, n % 20 == 0)
    ] + make_order(0, 2024, 190, True)
    predictions_df = predict_from_co_ordered_tests(
        create_df(spark, LAB_RESULTS_SCHEMA, rows), ["Target"], datetime(2024, 1, 1)
    )
    assert predictions_df.first().predicted == pytest.approx(190, abs=8)


def test_recommender_does_not_truncate_wide_baskets(spark):
    wide_basket = [f"Test {i:03d}" for i in range(600)]
    model = Recommender.train(create_baskets_df(spark, [wide_basket, *[["z"]] * 9]))
    assert model.suggest(
        create_baskets_df(spark, [wide_basket[:-2]])
    ).first().suggestions == [*wide_basket[-2:], "z"]


def test_rare_item_baskets_form_separate_clusters(spark):
    clustered_df = cluster_baskets(
        create_baskets_df(spark, ["a"] * 3000 + ["pqr", "xyz"]), k=3
    ).baskets
    assert clustered_df.select("cluster_no").distinct().count() == 3


def test_embeddings_identify_substitutes_for_rare_items(spark):
    rare_baskets = [
        [assay, "Rare screen"] for assay in ("Assay A", "Assay B") for _ in range(6)
    ]
    embeddings_df = embed_items(
        create_baskets_df(spark, [["Glucose", "Sodium"]] * 4000 + rare_baskets)
    )
    substitutes = dict(collect_sorted_rows(embeddings_df, "item", "stand_in"))
    assert (substitutes["Assay A"], substitutes["Assay B"]) == ("Assay B", "Assay A")


def test_embeddings_identify_battery_as_substitute_for_wide_panel_tests(spark):
    panel = [f"Count {i}" for i in range(7)]
    ward_baskets = [
        [*ordered_items, "Sodium", "Urea"]
        for ordered_items in (panel, ["Blood count"])
        for _ in range(60)
    ]
    substitutes = dict(
        collect_sorted_rows(
            embed_items(
                create_baskets_df(spark, ward_baskets + [["Culture", "Stain"]] * 200)
            ),
            "item",
            "stand_in",
        )
    )
    assert [substitutes[test_name] for test_name in panel] == ["Blood count"] * 7


def test_recommender_falls_back_to_popular_items_and_excludes_input_items(spark):
    model = Recommender.train(
        create_baskets_df(spark, ["abc"] * 2 + ["ad"] * 9 + ["z"] * 50)
    )
    suggestions_df = model.suggest(create_baskets_df(spark, ["ab", "?", "abcd"]))
    assert {
        "".join(items): "".join(suggestions)
        for items, suggestions in collect_sorted_rows(suggestions_df)
    } == {
        "ab": "cdz",
        "?": "zad",
        "abcd": "z",
    }


def test_clustering_prioritizes_high_weight_points_over_distant_low_weight_points(
    spark,
):
    points_df = create_df(
        spark, "x double, weight int", [(0.0, 1000), (2.0, 900), (10.0, 1), (13.0, 2)]
    )
    clustered_df = with_clusters(
        points_df.withColumn("features", array_to_vector(array("x"))), k=3
    )
    assert dict(collect_sorted_rows(clustered_df, "x", "cluster_no")) == {
        0: 0,
        2: 1,
        10: 2,
        13: 2,
    }


@pytest.mark.parametrize("baskets", [["ab"], ["ab"] * 5 + ["xy"] * 3])
def test_clustering_handles_fewer_distinct_baskets_than_clusters(spark, baskets):
    clustered_df = cluster_baskets(create_baskets_df(spark, baskets)).baskets
    assert collect_sorted_rows(clustered_df) == [
        (tuple(basket), int(basket == "xy")) for basket in baskets
    ]


def test_embeddings_identify_substitute_items(spark):
    rng = random.Random(2)
    ward_baskets = [
        [
            rng.choice(["Count A", "Count B"]),
            *rng.sample(["Sodium", "Urea", "Glucose"], 2),
        ]
        for _ in range(300)
    ]
    swab_baskets = [rng.sample(["Culture", "Stain", "Toxin"], 3) for _ in range(200)]
    embeddings = {
        row.item: row
        for row in embed_items(
            create_baskets_df(spark, [*ward_baskets, *swab_baskets, ["Lonely"]])
        ).collect()
    }
    assert (embeddings["Count A"].stand_in, embeddings["Count B"].stand_in) == (
        "Count B",
        "Count A",
    )
    assert (
        embeddings["Count A"].stand_in_score > 0.7
        and embeddings["Lonely"].stand_in is None
    )
    assert np.dot(
        embeddings["Count A"].vector, embeddings["Culture"].vector
    ) == pytest.approx(0, abs=1e-9)
    assert all(
        np.linalg.norm(row.vector) == pytest.approx(1) for row in embeddings.values()
    )


def test_anomaly_score_is_basket_negative_log_likelihood(spark):
    baskets_df = create_baskets_df(
        spark, ["abc"] * 200 + ["ab"] * 100 + ["xy"] * 150 + ["ac", "abxy", "q"]
    )
    scores_by_basket = {
        "".join(row["items"]): row for row in score_baskets(baskets_df).collect()
    }
    assert {
        basket for basket, row in scores_by_basket.items() if row.tail_share < 0.01
    } == {"ac", "abxy", "q"}

    model = fit_dependencies(Patterns.of(baskets_df)).collect()
    for basket, row in scores_by_basket.items():
        probabilities = [
            (term.item, term.p_with if term.parent in list(basket) else term.p_without)
            for term in model
        ]
        neg_log_likelihood = -sum(
            math.log2(prob if item in basket else 1 - prob)
            for item, prob in probabilities
        )
        assert row.surprise == pytest.approx(neg_log_likelihood, abs=1e-5)


def test_values_cluster_by_text_similarity_despite_typos(spark):
    # The typos are intentional and were invented for this test.
    values_by_test = {
        "Culture": [
            "No growth after 24 hours",
            "NO GROWTH after 48 hours",
            "No growh after 5 days",
            "no growth",
        ],
        "Potassium": [
            "Specimen hemolyzed",
            "Specimen hemolysed",
            "specimen grossly hemolyzed",
        ],
        "Casts": ["0-2", "10-20", "3 - 5"],
    }
    rows = [
        (value, test_name)
        for test_name, values in values_by_test.items()
        for value in values
    ] + [("4.2", "Potassium")]
    clustered_df = cluster_unclassified_values(
        create_df(spark, "result string, test_name string", rows), k=3
    )
    cluster_values = collect_sorted_rows(
        clustered_df.groupBy("cluster_no").agg(collect_set("value").alias("values")),
        "values",
    )
    assert {frozenset(values) for (values,) in cluster_values} == set(
        map(frozenset, values_by_test.values())
    )


@pytest.mark.parametrize(
    ("name", "key", "answer"),
    [
        ("item_embeddings", ["item"], "vector"),
        ("unusual_orders", ["patient_mrn", "ordered_datetime"], "surprise"),
        ("unclassified_text_clusters", ["value"], "cluster_no"),
    ],
)
def test_unsupervised_models_return_one_result_per_key_for_edge_cases(
    spark, odd_dir, name, key, answer
):
    output_df = getattr(models, name)(spark, odd_dir).filter(col(answer).isNotNull())
    assert collect_sorted_rows(output_df, *key) == scores.distinct_subjects(
        odd_dir, key
    )
