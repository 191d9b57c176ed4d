"""Tests for boosted tree training, early stopping and persistence, using synthetic data with known effects."""

import logging
import math
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from doorstep.model import boosting
from doorstep.model.boosting import fit_model
from doorstep.model.bundle import ModelBundle
from doorstep.model.categories import FeatureEncoder, category_codes
from doorstep.model.importance import permutation_importance
from doorstep.model.intervals import predict_with_intervals
from doorstep.model.journal import TrainingJournal
from doorstep.model.selection import tune_tree_size
from doorstep.model.stopping import find_stopping_point, find_stopping_points
from doorstep.operators.training_set import TrainingSet
from doorstep.settings import BoostingConfig, TrainingDataRules
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import create_small_df
from tests.building import labelled, values

UNTRIMMED_RULES = TrainingDataRules(quartiles_kept=("Q1", "Q2", "Q3", "Q4"))
AREA_MINUTES = {"": 3, "a": 6, "b": 9, "￮": 5, "\U0001f69a": 12}
FAST_BOOSTING_CONFIG = BoostingConfig(max_rounds=6, learning_rate=0.5, max_depth=3)
INPUT_SCHEMA = "area string, weekday int, hour int"


def generate_synthetic_rows(count):
    rng = Random(0)
    for _ in range(count):
        area = rng.choice(list(AREA_MINUTES))
        weekday = rng.randrange(7)
        hour = rng.choice([2, 16, 17])
        yield area, weekday, hour, AREA_MINUTES[area] + 3 * (
            weekday >= 5
        ) + rng.randrange(3)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.from_extract(
        labelled(spark, [*generate_synthetic_rows(3000), ("late", 0, 3, 8)]),
        UNTRIMMED_RULES,
    )


@pytest.fixture(scope="module")
def fit(training):
    return fit_model(training, FAST_BOOSTING_CONFIG)


def rmse_by_split(metrics):
    return dict(values(metrics, "split", "rmse"))


def test_model_beats_baseline_by_learning_weekend_effect(fit, training):
    model_rmse = rmse_by_split(fit.metrics())
    baseline_rmse = rmse_by_split(training.baseline_metrics())
    assert model_rmse["test"] < 0.65 * baseline_rmse["test"]
    assert model_rmse["valid"] == pytest.approx(min(fit.valid_rmse))


def test_tree_fitted_on_weighted_aggregates_matches_tree_fitted_on_rows(training):
    single_tree_config = replace(
        FAST_BOOSTING_CONFIG,
        max_rounds=1,
        learning_rate=1,
        feature_share=1,
        l1_penalty=0,
        l2_penalty=0,
    )
    bundle = fit_model(training, single_tree_config).bundle
    train_df = bundle.encoder.transform(training.rows().filter("split = 'train'"))
    tree = DecisionTreeRegressor(
        labelCol="service_minutes", maxDepth=3, minInstancesPerNode=30
    ).fit(train_df)
    difference = F.abs(col("prediction") - col("predicted_minutes"))
    predictions_df = bundle.predict(
        tree.transform(train_df).select("area", "weekday", "hour", "prediction")
    )
    assert predictions_df.agg(F.max(difference)).first()[0] < 1e-6


def test_each_tree_is_fitted_to_residuals_of_previous_trees(fit, training):
    rows = fit.bundle.encoder.transform(training.rows().filter("split = 'train'"))
    rows = rows.select(
        fit.bundle.encoder.inputs.alias("inputs"), "service_minutes"
    ).collect()
    residuals = (
        np.array([row.service_minutes for row in rows])
        - fit.bundle.trees[0][1].leaf_minutes
    )

    def find_leaf(tree, inputs, node_id=1):
        node = tree[node_id]
        if node.feature is None:
            return node_id
        value = inputs[node.feature]
        goes_left = (
            value in node.left_codes if node.left_codes else value <= node.threshold
        )
        return find_leaf(tree, inputs, 2 * node_id + (not goes_left))

    for tree, train_rmse, _ in fit.rounds:
        leaves = np.array([find_leaf(tree, row.inputs) for row in rows])
        for leaf in set(leaves):
            total = residuals[leaves == leaf].sum()
            count = (leaves == leaf).sum()
            assert tree[leaf].train_rows == count
            assert tree[leaf].leaf_minutes == pytest.approx(
                0.5 * (total - np.clip(total, -0.5, 0.5)) / (count + 0.5)
            )
            residuals[leaves == leaf] -= tree[leaf].leaf_minutes
        assert train_rmse == pytest.approx(math.sqrt(np.mean(residuals**2)))


def test_model_learns_rare_area_effect_in_large_dataset(spark):
    def hash_to_bucket(salt, num_buckets):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets)).cast("int")

    is_rare_area = hash_to_bucket("small", 200) == 0
    band = hash_to_bucket("band", 10)
    minutes = (
        when(is_rare_area, 3)
        .when(band < 3, 1)
        .when(band >= 8, 18)
        .otherwise(9 + hash_to_bucket("pace", 2))
    )
    extract = spark.range(200_000).select(
        col("id").alias("item_id"),
        when(is_rare_area, "small")
        .otherwise(hash_to_bucket("area", 10).cast("string"))
        .alias("area"),
        lit(1).alias("route_id"),
        timestamp_seconds("id").cast("timestamp_ntz").alias("completed_at"),
        hash_to_bucket("weekday", 7).alias("weekday"),
        (16 + hash_to_bucket("hour", 8)).alias("hour"),
        minutes.alias("service_minutes"),
    )
    fit = fit_model(TrainingSet.from_extract(extract))
    model_rmse = rmse_by_split(fit.metrics())
    baseline_rmse = rmse_by_split(fit.training.baseline_metrics())
    assert all(
        model_rmse[split] <= 1.02 * baseline_rmse[split] for split in baseline_rmse
    )
    rare_area_row = fit.bundle.predict(
        create_small_df(spark, [("small", 0, 16)], INPUT_SCHEMA)
    ).first()
    assert rare_area_row.predicted_minutes == pytest.approx(3, abs=0.5)
    assert fit.tree_sizes().agg(F.max("leaves")).first()[0] == 31
    assert len(fit.rounds) == fit.bundle.best_iteration + 100


def test_tuning_applies_reported_min_leaf_sizes(spark):
    rows = [
        ("rare", 0, 16, 15) if index % 100 == 0 else ("usual", 0, 16, 5)
        for index in range(8000)
    ]
    training = TrainingSet.from_extract(labelled(spark, rows), UNTRIMMED_RULES)
    rmse_by_leaf_size = dict(
        values(
            tune_tree_size(training, depths=[8], settings=FAST_BOOSTING_CONFIG),
            "min_leaf_rows",
            "valid_rmse",
        )
    )
    assert rmse_by_leaf_size[30] < 0.1 and rmse_by_leaf_size[100] == pytest.approx(
        1, abs=0.01
    )


def test_weekend_effect_applies_to_unseen_area(spark, fit):
    inputs = create_small_df(spark, [("new", 1, 16), ("new", 6, 16)], INPUT_SCHEMA)
    tuesday, sunday = (row[-1] for row in values(fit.bundle.predict(inputs)))
    assert sunday - tuesday == pytest.approx(3, abs=0.5)


def test_interval_bounds_shift_smoothly_from_pooled_to_per_band_errors(spark, fit):
    def compute_interval_width(band_row_count):
        calibration_rows = [("b", 0, 16, minutes, 10_000) for minutes in (8, 12)]
        calibration_rows += [
            ("", 0, 16, minutes, band_row_count // 2) for minutes in (1, 7)
        ]
        holdout_df = create_small_df(
            spark,
            calibration_rows,
            f"{INPUT_SCHEMA}, service_minutes int, row_count bigint",
        )
        bounds = predict_with_intervals(
            fit.bundle, create_small_df(spark, [("", 0, 16)], INPUT_SCHEMA), holdout_df
        ).first()
        return bounds.upper_minutes - bounds.lower_minutes

    assert [
        compute_interval_width(row_count) for row_count in (2, 198, 202, 2000)
    ] == pytest.approx([4.03, 5.6, 5.6, 5.95], abs=0.02)


def test_training_resumes_from_journal_unless_config_changed(
    spark, training, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(boosting, "PROGRESS_ROUNDS", 2)
    start_rounds = []
    original_search_splits = boosting.search_splits

    def fail_on_second_search(*args):
        start_rounds.append(args[-1].start)
        if start_rounds == [1, 3]:
            raise RuntimeError("stopped on purpose")
        return original_search_splits(*args)

    config = replace(FAST_BOOSTING_CONFIG, max_rounds=5)
    journal = TrainingJournal(HadoopPath(spark, str(tmp_path)))
    uninterrupted_fit = fit_model(training, config)
    monkeypatch.setattr(boosting, "search_splits", fail_on_second_search)
    with pytest.raises(RuntimeError, match="on purpose"), caplog.at_level(
        logging.INFO, "doorstep"
    ):
        fit_model(training, config, journal)
    assert (
        "Round 2 (progress): train RMSE {:.4f}, valid RMSE {:.4f}".format(
            *uninterrupted_fit.rounds[1][1:]
        )
        in caplog.text
    )

    for _ in range(2):
        assert fit_model(training, config, journal).valid_rmse == pytest.approx(
            uninterrupted_fit.valid_rmse
        )
    assert start_rounds == [1, 3, 3, 5]
    expected_entries = [
        ("best", 5, 2),
        ("progress", 2, 1),
        ("progress", 4, 2),
        ("stop", 5, 2),
    ]
    assert values(journal.entries(), "event", "round_no", "attempt") == expected_entries

    fit_model(training, replace(config, max_rounds=1), journal)
    assert values(journal.entries(), "event", "round_no", "attempt") == [
        ("best", 1, 4),
        ("stop", 1, 4),
    ]


def test_no_label_leakage_from_test_split(spark, fit, training):
    first_test_row = 3001 - training.split_sizes["test"]
    altered_labels = when(col("item_id") >= first_test_row, 20).otherwise(
        col("service_minutes")
    )
    altered_training = TrainingSet.from_extract(
        training.cleaned.valid.withColumn("service_minutes", altered_labels),
        UNTRIMMED_RULES,
    )
    inputs = fit.bundle.known_inputs()
    assert values(
        fit_model(altered_training, FAST_BOOSTING_CONFIG).bundle.predict_each(inputs)
    ) == values(fit.bundle.predict_each(inputs))


def test_unseen_and_null_inputs_get_near_average_predictions(spark, fit):
    inputs = [
        (None, None, None),
        (None, 1, 16),
        ("a", 7, 24),
        ("new", 1, 16),
        ("new", 1, 16),
    ]
    predicted = [
        row[-1]
        for row in values(
            fit.bundle.predict(create_small_df(spark, inputs, INPUT_SCHEMA))
        )
    ]
    assert predicted[1] == predicted[3] == predicted[4]
    assert predicted[:3] == pytest.approx([8.9, 8, 7.9], abs=1.5)


def test_integer_features_cast_to_double_give_same_predictions(spark, fit):
    int_df = create_small_df(spark, [("a", 6, 16)], INPUT_SCHEMA)
    double_df = int_df.withColumns(
        {name: col(name).cast("double") for name in ("weekday", "hour")}
    )
    assert values(fit.bundle.predict(double_df)) == values(fit.bundle.predict(int_df))


def test_every_feature_has_its_own_code_for_unseen_values(spark, fit):
    unseen_df = create_small_df(
        spark, [("new", 9, 9, 1.0)], f"{INPUT_SCHEMA}, mean_minutes double"
    )
    assert list(fit.bundle.encoder.transform(unseen_df).first().features) == [
        5,
        7,
        3,
        1,
    ]


def test_encoder_uses_reported_category_codes(fit, training):
    reported_codes = values(
        category_codes(training.tally).dropna(), "feature", "code", "category"
    )
    categories = fit.bundle.encoder.categories
    assert reported_codes == sorted(
        (feature, *entry)
        for feature in categories
        for entry in enumerate(categories[feature])
    )
    assert categories["area"] == list(AREA_MINUTES)


def test_encodes_and_predicts_high_cardinality_areas(spark):
    rows = [
        (f"area-{index % 10_050}", 0, 16, 4 + index % 2 * 6) for index in range(15_000)
    ]
    training_set = TrainingSet.from_extract(labelled(spark, rows), UNTRIMMED_RULES)
    fit = fit_model(
        training_set,
        replace(FAST_BOOSTING_CONFIG, max_rounds=1, learning_rate=1, feature_share=1),
    )
    assert FeatureEncoder.learn(training_set.tally).code_counts == [10_051, 2, 2]
    assert max(rmse_by_split(fit.metrics()).values()) < 0.01


def test_early_stopping_matches_stopping_point_of_full_learning_curve(
    spark, training, tmp_path
):
    config = replace(
        FAST_BOOSTING_CONFIG, max_rounds=24, learning_rate=1.0, max_depth=2
    )
    full_curve = fit_model(training, config).valid_rmse
    best_round, stop_round = find_stopping_point(full_curve, patience=2)
    stopped_fit = fit_model(training, replace(config, patience=2))
    assert 4 < stop_round < 24
    assert stopped_fit.valid_rmse == pytest.approx(full_curve[:stop_round])
    assert values(stopped_fit.learning_curve(), "round_no", "is_best") == [
        (n, n == best_round) for n in range(1, stop_round + 1)
    ]
    assert rmse_by_split(stopped_fit.metrics())["valid"] == pytest.approx(
        full_curve[best_round - 1]
    )

    bundle_dir = HadoopPath(spark, str(tmp_path / "bundle"))
    stopped_fit.bundle.save(bundle_dir)
    reloaded = ModelBundle.load(bundle_dir)
    inputs = stopped_fit.bundle.known_inputs()
    assert reloaded.best_iteration == best_round
    assert values(reloaded.predict_each(inputs)) == values(
        stopped_fit.bundle.predict_each(inputs)
    )


def test_predicts_mean_when_too_few_rows_to_split(spark):
    training_set = TrainingSet.from_extract(
        labelled(spark, [(str(n), n, 16, n + 1) for n in range(5)]), UNTRIMMED_RULES
    )
    bundle = fit_model(training_set, replace(FAST_BOOSTING_CONFIG, max_rounds=2)).bundle
    assert [
        row.predicted_minutes
        for row in bundle.predict_each(training_set.tally).collect()
    ] == pytest.approx(5 * [2])


def test_permutation_importance_averages_over_all_row_pairs(spark, fit, training):
    rows = values(
        training.rows().filter("split = 'test'"),
        "area",
        "weekday",
        "hour",
        "service_minutes",
    )
    grid = list(product((*AREA_MINUTES, "late"), range(7), (2, 3, 16, 17)))
    predicted = {
        row[:3]: row[-1]
        for row in values(
            fit.bundle.predict_each(create_small_df(spark, grid, INPUT_SCHEMA))
        )
    }

    def compute_permuted_rmse(index):
        pairs = product(rows, repeat=2)
        errors = [
            row[3] - predicted[(*row[:index], other_row[index], *row[index + 1 : 3])]
            for row, other_row in pairs
        ]
        return pytest.approx(math.sqrt(np.mean(np.square(errors))))

    importance = permutation_importance(fit.bundle, training.tally_of("test"))
    assert values(importance, "importance_rank", "feature", "shuffled_rmse") == [
        (index + 1, feature, compute_permuted_rmse(index))
        for index, feature in enumerate(("area", "weekday", "hour"))
    ]


@pytest.mark.parametrize(("patience", "expected"), [(2, (2, 4)), (3, (5, None))])
def test_equal_loss_does_not_count_as_improvement(spark, patience, expected):
    losses = [5, 4, 4, 4.5, 3]
    log_rows = [(1, round_no, loss) for round_no, loss in enumerate(losses, start=1)]
    stopping_points_df = find_stopping_points(
        create_small_df(spark, log_rows, "fit_id int, round_no int, valid_loss double"),
        patience,
    )
    assert find_stopping_point(losses, patience) == expected
    assert values(stopping_points_df, "best_round", "stop_round") == [expected]
