"""Risk job: train a satisfaction classifier on actual reviews and rank unreviewed orders by dissatisfaction risk."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit

from cartlens.jobs.features import read_feature_inputs
from cartlens.ml.boosting import BoostedClassifier
from cartlens.ml.metrics import binary_metrics, roc_auc
from cartlens.ml.persistence import save_model
from cartlens.ml.splits import SEED, TEST_SHARE, stratified_split
from cartlens.ml.training import Learner, Problem, train_model
from cartlens.operators.ranking import number_rows
from cartlens.plans.features import REVIEW_FEATURES, cleaned_order_features
from cartlens.plans.satisfaction import SATISFIED_SCORE, satisfied
from cartlens.sources.catalog import CsvOptions
from cartlens.sources.csv_files import write_csv
from cartlens.sources.storage import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)


@releasing_intermediates()
def rank_unreviewed_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = BoostedClassifier(),
    threshold: float = SATISFIED_SCORE,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Train a satisfaction model on reviewed orders and rank all others by their risk of dissatisfaction.

    Writes ``model``, ``held_out_scores.csv``, ``ranked_orders.csv`` and ``risks.parquet`` (which covers all orders).

    Returns:
        Every order with its ``role`` ('train', 'test' or 'open'), ``satisfied``, the ``risk`` predicted by the saved
        model and, for open orders, a 1-based ``risk_rank``. Empty if there are no training rows.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "order-risk", apart_from=input_dir
    )
    features = cleaned_order_features(read_feature_inputs(spark, input_dir, csv))
    labelled = materialize(
        features.select("*", satisfied(threshold)).drop(*REVIEW_FEATURES)
    )
    problem = Problem.over(labelled, "order_id", "satisfied", is_classification=True)
    reviewed = stratified_split(
        labelled.filter(isnotnull("satisfied")),
        "order_id",
        "satisfied",
        test_share,
        seed,
    )
    unreviewed = labelled.filter(isnull("satisfied")).withColumn("split", lit("open"))
    orders = reviewed.unionByName(unreviewed).withColumnRenamed("split", "role")

    train_df = orders.filter(col("role") == "train")
    save_model(train_model(learner, train_df, problem), f"{output_dir}/model")
    scored = PipelineModel.load(f"{output_dir}/model").transform(
        orders.limit(0) if train_df.isEmpty() else orders
    )
    scored = materialize(
        scored.select("order_id", "role", "satisfied", "probability", "prediction")
    )
    write_csv(
        _compute_holdout_metrics(scored.filter(col("role") == "test")),
        f"{output_dir}/held_out_scores.csv",
    )

    risks = _rank_open_orders(
        scored.select(
            "order_id", "role", "satisfied", (1 - col("probability")).alias("risk")
        )
    )
    risks.write.parquet(f"{output_dir}/risks.parquet", mode="overwrite")
    saved_risks = spark.read.schema(risks.schema).parquet(f"{output_dir}/risks.parquet")
    ranking = (
        saved_risks.filter(col("role") == "open")
        .select("risk_rank", "order_id", "risk")
        .orderBy("risk_rank")
    )
    write_csv(ranking, f"{output_dir}/ranked_orders.csv")
    return saved_risks


def _compute_holdout_metrics(test_df: DataFrame) -> DataFrame:
    auc = lit(roc_auc(test_df, "satisfied", "probability").first().roc_auc).cast(
        "double"
    )
    return binary_metrics(test_df, "satisfied").select(
        "accuracy", "precision", "recall", "f1", auc.alias("roc_auc")
    )


def _rank_open_orders(risks: DataFrame) -> DataFrame:
    is_open = col("role") == "open"
    numbered = number_rows(
        risks.filter(is_open), "role", [desc("risk"), "order_id"], "risk_rank"
    )
    ranked = numbered.withColumn("risk_rank", col("risk_rank") + 1)
    return risks.filter(~is_open).unionByName(ranked, allowMissingColumns=True)
