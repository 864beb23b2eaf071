"""Resumable pipeline from raw tables to delivery forecasts, using only features available at purchase time."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlens.concurrency import map_concurrently
from cartlens.jobs.features import read_feature_inputs
from cartlens.ml.boosting import BoostedRegressor
from cartlens.ml.metrics import regression_metrics
from cartlens.ml.persistence import save_model
from cartlens.ml.splits import SEED, TEST_SHARE, holdout_split
from cartlens.ml.training import Learner, train_model
from cartlens.plans.cleaning import clean_tables
from cartlens.plans.features import FEATURE_INPUTS, features_from_totals, order_totals
from cartlens.plans.models import DELIVERY_FORECAST, delivered_orders
from cartlens.sources import storage
from cartlens.sources.catalog import CsvOptions, locate_tables, read_tables
from cartlens.sources.csv_files import write_csv

log = logging.getLogger(__name__)


@storage.releasing_intermediates()
def run_delivery_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = BoostedRegressor(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Clean the tables, build features, train a delivery model and forecast every order.

    Writes ``cleaned``, ``features.parquet``, ``model``, ``forecasts.parquet`` and ``errors.csv`` to ``output_dir``.
    A rerun on the same directory resumes after the last completed stage, or restarts if the input or a setting changed.

    Returns:
        Every order with its ``role``, ``delivery_time`` and ``predicted_days``. The role is 'train' or 'test',
        or 'open' for an order without a delivery time.
    """
    output_dir = storage.resolve_output_folder(
        spark, output_dir, "forecast", apart_from=input_dir
    )
    return _ForecastRun(
        spark, input_dir, output_dir, learner, test_share, seed, csv
    ).resume()


@dataclass(frozen=True)
class _ForecastRun:
    """Pipeline stages that share state only via the output directory, so each can run in a new Spark application."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    learner: Learner
    test_share: float
    seed: int
    csv: CsvOptions

    def resume(self) -> DataFrame:
        """Run the stages not yet checkpointed for the current input and settings."""
        stages = (
            self.clean,
            self.build_features,
            self.train,
            self.forecast,
            self.report_errors,
        )
        signature = self._signature()
        checkpoints = [
            f"{signature}\nfinished stages: {count}\n"
            for count in range(len(stages) + 1)
        ]
        progress_path = self._path("_progress")
        progress = storage.read_text(self.spark, progress_path)
        num_completed = checkpoints.index(progress) if progress in checkpoints else 0
        if num_completed == 0:
            # Invalidate any previous run's checkpoint before overwriting its output.
            storage.write_text(self.spark, progress_path, checkpoints[0])
        for stage, checkpoint in zip(
            stages[num_completed:], checkpoints[num_completed + 1 :]
        ):
            log.info("running stage %s", stage.__name__)
            stage()
            storage.write_text(self.spark, progress_path, checkpoint)
        return self._read("forecasts")

    def clean(self) -> None:
        cleaned = clean_tables(
            read_feature_inputs(self.spark, self.input_dir, self.csv)
        )
        map_concurrently(
            self.spark,
            lambda name: self._write(cleaned[name], f"cleaned/{name}"),
            cleaned,
        )

    def build_features(self) -> None:
        cleaned = read_tables(self.spark, self._path("cleaned"), list(FEATURE_INPUTS))
        self._write(
            features_from_totals(order_totals(cleaned), fan_out=False), "features"
        )

    def train(self) -> None:
        train_df = self._orders_with_roles().filter(col("role") == "train")
        save_model(
            train_model(self.learner, train_df, DELIVERY_FORECAST), self._path("model")
        )

    def forecast(self) -> None:
        scored = PipelineModel.load(self._path("model")).transform(
            self._orders_with_roles()
        )
        forecasts = scored.select(
            "order_id",
            "role",
            "delivery_time",
            col("prediction").alias("predicted_days"),
        )
        self._write(forecasts, "forecasts")

    def report_errors(self) -> None:
        test_df = self._read("forecasts").filter(col("role") == "test")
        write_csv(
            regression_metrics(test_df, "delivery_time", "predicted_days"),
            self._path("errors.csv"),
        )

    def _orders_with_roles(self) -> DataFrame:
        features = self._read("features")
        delivered = holdout_split(
            delivered_orders(features), "order_id", self.test_share, self.seed
        )
        undelivered = features.filter(col("delivery_time").isNull()).withColumn(
            "split", lit("open")
        )
        return delivered.unionByName(undelivered).withColumnRenamed("split", "role")

    def _signature(self) -> str:
        paths = locate_tables(self.spark, self.input_dir, self.csv)
        fingerprints = [
            storage.fingerprint(self.spark, paths[name])
            for name in FEATURE_INPUTS
            if name in paths
        ]
        return "\n".join(
            [*fingerprints, repr((self.learner, self.test_share, self.seed, self.csv))]
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(f"{name}.parquet"))

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.parquet(self._path(f"{name}.parquet"), mode="overwrite")

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"
