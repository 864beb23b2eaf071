"""The delivery time and customer satisfaction prediction problems, and their candidate model families."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlens.ml.boosting import BoostedClassifier, BoostedRegressor
from cartlens.ml.leaderboard import Family
from cartlens.ml.linear import LinearRegressor, LogisticClassifier
from cartlens.ml.neural import NeuralClassifier
from cartlens.ml.splits import SEED
from cartlens.ml.svm import SupportVectorClassifier
from cartlens.ml.training import Problem
from cartlens.ml.trees import (
    ForestClassifier,
    ForestRegressor,
    TreeClassifier,
    TreeRegressor,
)
from cartlens.plans.features import PURCHASE_FEATURES

DELIVERY_FORECAST = Problem(
    "order_id", "delivery_time", PURCHASE_FEATURES, is_classification=False
)
"""Regression problem: predict delivery time in days from the features available at purchase time."""

CALIBRATION_FOLDS = 5

# Hyperparameter search grids. A max_depth of None means unlimited depth.
DELIVERY_GRIDS = {
    "LinearRegression": {},
    "DecisionTree": {"max_depth": [None, 5, 10], "min_samples_split": [2, 5, 10]},
    "RandomForest": {
        "n_estimators": [100],
        "max_depth": [None, 10],
        "min_samples_split": [2, 5],
    },
    "GradientBoosting": {
        "n_estimators": [100, 200],
        "learning_rate": [0.01, 0.1],
        "max_depth": [3, 5],
    },
}
SATISFACTION_GRIDS = {
    "LogisticRegression": {"C": [0.1, 1.0, 10.0]},
    "DecisionTree": {"max_depth": [None, 5, 10], "min_samples_split": [2, 5]},
    "RandomForest": {"n_estimators": [100], "max_depth": [None, 10]},
    "GradientBoosting": {"n_estimators": [100, 200], "learning_rate": [0.05, 0.1]},
    "SVM": {"C": [0.1, 1.0], "kernel": ["linear", "rbf"]},
}
NETWORK_GRID = {
    "hidden_layer_sizes": [(50,), (100,), (50, 50)],
    "alpha": [0.0001, 0.001],
    "learning_rate_init": [0.001, 0.01],
}


def satisfaction_problem(labelled_features: DataFrame) -> Problem:
    """Define the classification problem of predicting ``satisfied`` from the remaining feature columns."""
    return Problem.over(
        labelled_features, "order_id", "satisfied", is_classification=True
    )


def delivered_orders(features: DataFrame) -> DataFrame:
    """Filter the features to rows with a non-null ``delivery_time`` label."""
    return features.filter(col("delivery_time").isNotNull())


def regressor_families(seed: int = SEED) -> list[Family]:
    """Return the four untuned regressors."""
    return [
        Family("LinearRegression", LinearRegressor()),
        Family("DecisionTree", TreeRegressor(seed=seed)),
        Family("RandomForest", ForestRegressor(seed=seed)),
        Family("GradientBoosting", BoostedRegressor()),
    ]


def baseline_families(seed: int = SEED) -> list[Family]:
    """Return the four untuned baseline classifiers."""
    return [
        Family("LogisticRegression", LogisticClassifier()),
        Family("DecisionTree", TreeClassifier(seed=seed)),
        Family("RandomForest", ForestClassifier(seed=seed)),
        Family("GradientBoosting", BoostedClassifier()),
    ]


def classifier_families(seed: int = SEED) -> list[Family]:
    """Return the baseline classifiers plus an SVM, calibrated so that it also outputs probabilities."""
    svm = SupportVectorClassifier(calibration_folds=CALIBRATION_FOLDS, seed=seed)
    return [*baseline_families(seed), Family("SVM", svm)]


def network_family(seed: int = SEED) -> Family:
    """Return the untuned neural network classifier."""
    return Family("NeuralNetwork", NeuralClassifier(seed=seed))
