"""An order feature store that incrementally merges late-arriving reviews."""

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, to_json, xxhash64

from cartlens.jobs.features import read_feature_inputs
from cartlens.operators.cleaning import fill_values
from cartlens.operators.order_statistics import column_medians
from cartlens.plans.features import (
    REVIEW_FEATURES,
    REVIEW_TOTALS,
    features_from_totals,
    order_totals,
    with_review_totals,
)
from cartlens.sources import storage
from cartlens.sources.batch_table import BatchTable, schema_ddl
from cartlens.sources.catalog import Tables, locate_tables

log = logging.getLogger(__name__)

REVIEW_CUTOFF = datetime(2022, 10, 1)

_LOADED_COLUMN_NAMES = {name: f"loaded_{name}" for name in REVIEW_TOTALS}


class FeatureStore:
    """Stores the sums and counts underlying each order's features, so review batches can be merged incrementally.

    A full load creates a totals table, and each merge adds a version that upserts the changed orders. The baseline
    totals are stored separately so that merged batches can be replaced. A version becomes visible once its commit
    record, which contains the recomputed medians, is written. Until then readers see the previous version, and a retry
    overwrites any partial output. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def is_loaded(self, source: str = "") -> bool:
        """Check whether the last committed load came from ``source``."""
        return (self._last_commit() or {}).get("source") == source

    def load(self, tables: Tables, source: str = "") -> None:
        """Run a full load from orders, items, products and the available reviews, replacing any other source's data.

        Args:
            source: a fingerprint that identifies the state of the input tables.
        """
        if self.is_loaded(source):
            raise FileExistsError(f"{self._folder} holds a feature store already")
        totals_df = order_totals(tables).withColumns(
            {alias: col(name) for name, alias in _LOADED_COLUMN_NAMES.items()}
        )
        version = (self._last_commit() or {"version": -1})["version"] + 1
        commit = {
            "version": version,
            "loaded_as": version,
            "source": source,
            "columns": schema_ddl(totals_df),
            "merged": [],
        }
        self._commit(totals_df, commit)

    def merge_reviews(
        self,
        reviews_df: DataFrame,
        batch_id: str | None = None,
        *,
        replace: bool = False,
    ) -> bool:
        """Merge a review batch into the order totals and recompute the medians. Return False if already merged.

        Args:
            batch_id: the idempotency key for the batch; defaults to an order-independent checksum of its rows.
            replace: whether the batch contains all reviews since the full load and replaces previous batches.
        """
        last_commit = self._required_commit()
        batch_id = batch_id or _compute_checksum(reviews_df)
        if last_commit["merged"] == [batch_id] or (
            batch_id in last_commit["merged"] and not replace
        ):
            log.info("batch %s was merged already", batch_id)
            return False
        previous_columns = {name: f"earlier_{name}" for name in REVIEW_TOTALS}
        existing_df = self._totals(last_commit).withColumnsRenamed(previous_columns)
        base_columns, join_type, retained_batch_ids = (
            (_LOADED_COLUMN_NAMES, "left", [])
            if replace
            else (previous_columns, "inner", last_commit["merged"])
        )
        totals_df = with_review_totals(existing_df, reviews_df, join_type).withColumns(
            {name: col(name) + col(base_columns[name]) for name in REVIEW_TOTALS}
        )
        changed_df = totals_df.filter(
            array(*REVIEW_TOTALS) != array(*previous_columns.values())
        )
        self._commit(
            changed_df,
            last_commit
            | {
                "version": last_commit["version"] + 1,
                "merged": [*retained_batch_ids, batch_id],
            },
        )
        return True

    def features(self) -> DataFrame:
        """Return the current features, with ``revised`` flagging the orders updated by a merge."""
        last_commit = self._required_commit()
        is_revised = (
            col("review_rows") > col(_LOADED_COLUMN_NAMES["review_rows"])
        ).alias("revised")
        return fill_values(
            features_from_totals(self._totals(last_commit), is_revised),
            last_commit["medians"],
        )

    def _commit(self, changed_df: DataFrame, commit: dict) -> None:
        self._table(commit).upsert(
            changed_df, "order_id", commit["version"] - commit["loaded_as"]
        )
        medians = column_medians(
            features_from_totals(self._totals(commit)), REVIEW_FEATURES
        )
        commit_json = json.dumps(commit | {"medians": medians})
        storage.publish_text(
            self._spark,
            f"{self._folder}/commits/{commit['version']:010d}.json",
            commit_json,
        )

    def _totals(self, commit: dict) -> DataFrame:
        return self._table(commit).upserted(
            "order_id", before=commit["version"] - commit["loaded_as"] + 1
        )

    def _table(self, commit: dict) -> BatchTable:
        return BatchTable(
            self._spark,
            f"{self._folder}/totals/{commit['loaded_as']:010d}",
            commit["columns"],
        )

    def _last_commit(self) -> dict | None:
        commit_paths = storage.glob(self._spark, f"{self._folder}/commits/*.json")
        return (
            json.loads(storage.read_text(self._spark, commit_paths[-1]))
            if commit_paths
            else None
        )

    def _required_commit(self) -> dict:
        last_commit = self._last_commit()
        if last_commit is None:
            raise FileNotFoundError(f"{self._folder} holds no feature store")
        return last_commit


@storage.releasing_intermediates()
def refresh_order_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = REVIEW_CUTOFF,
) -> DataFrame:
    """Load a feature store with the reviews answered before ``cutoff``, then merge all others as one late batch.

    A rerun on the same output directory only repeats incomplete or stale steps. If the late reviews have changed, they
    replace the previous late batch. A change to the cutoff or to any input of the initial load triggers a full reload.

    Returns:
        The features for the full dataset, with ``revised`` flagging the orders updated by the late batch.
    """
    store = FeatureStore(
        spark,
        storage.resolve_output_folder(
            spark, output_dir, "feature-store", apart_from=input_dir
        ),
    )
    tables = read_feature_inputs(spark, input_dir)
    reviews_df = tables["order_reviews"]
    is_before_cutoff = col("review_answer_timestamp") < lit(
        cutoff.isoformat(sep=" ")
    ).cast("timestamp_ntz")
    initial_reviews_df = reviews_df.filter(is_before_cutoff)
    paths = locate_tables(spark, input_dir)
    fingerprints = [
        storage.fingerprint(spark, paths[name])
        for name in tables
        if name != "order_reviews"
    ]
    source = "\n".join(
        [cutoff.isoformat(), *fingerprints, _compute_checksum(initial_reviews_df)]
    )
    if not store.is_loaded(source):
        store.load(tables | {"order_reviews": initial_reviews_df}, source)
    store.merge_reviews(
        reviews_df.filter(~is_before_cutoff.eqNullSafe(True)), replace=True
    )
    return store.features()


def _compute_checksum(df: DataFrame) -> str:
    """Return the row count and sum of row hashes. Hashing JSON distinguishes rows that differ only in null position."""
    row_hash = xxhash64(to_json(struct(*sorted(df.columns))))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{hash_sum or 0}"
