"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, every document gets an
exponentially distributed sampling key divided by its quality weight, and documents are selected in key order until the
budget is met. Keys are derived from document hashes, so sampling is deterministic across reruns and task retries.

Each source's running sum is range-partitioned by key, so even a very large source or group of duplicate rows is spread
over many tasks. Sources stay in a DataFrame throughout, so they can have high cardinality, such as one per host.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    nanvl,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from cartlens.llm.documents import (
    document_key,
    to_keyed_rows,
    let,
    text_or_empty,
    split_words,
)
from cartlens.operators.running import with_preceding_sums
from cartlens.sources.storage import Workspace, materialize

_UNIFORM_BITS = 52


def lexical_diversity(found: Column) -> Column:
    """Compute Herdan's C for an array of words: near 1 for prose of any length, near 0 for one repeated word."""
    return try_divide(log1p(F.size(array_distinct(found))), log1p(F.size(found)))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are measured in words.

    Attributes:
        weights: a mapping of source to weight, where unlisted sources get zero; or a sequence of weights, assigned
            round-robin to the sources in code point order with null last.
        budget_share: the output size as a fraction of the corpus size.
        max_epochs: caps each target at this multiple of its source's size. The excess goes to the other sources.
        quality: computes a document's sampling weight from its words; it may also reference the document's columns.
            Documents whose weight is not a positive number are sampled last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5.0, 2.0, 1.0)
    budget_share: float = 1.0
    max_epochs: int = 3
    quality: Callable[[Column], Column] = lexical_diversity
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget_share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor its budget and epochs may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, with one row per document.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    Documents are never split, so a source's sampled word count differs from its target by at most half a document.
    Null is treated as a separate source. Null or blank text has size 0 and is never sampled. Rows with the same id,
    text and source share a random number, and as many of them are sampled as the budget allows. Ids may be null.
    Other columns are ignored. Empty input produces empty output.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _sample_copy_counts(docs, config).select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus: each document with all its columns, repeated according to :func:`plan_mix`.

    Copies are distributed as evenly as possible among rows with the same id, text and source.
    """
    totals = (
        _sample_copy_counts(docs, config)
        .groupBy("key")
        .agg(count("*").alias("rows"), F.sum("copies").alias("copies"))
    )
    copy_counts = materialize(totals.filter(col("copies") > 0))
    keyed_docs = to_keyed_rows(docs, "source")
    remainder = col("copies") % col("rows")
    sampled = keyed_docs.join(copy_counts.filter(remainder == 0), "key").withColumn(
        "number", lit(0)
    )
    if not (uneven_counts := copy_counts.filter(remainder > 0)).isEmpty():
        duplicates = materialize(
            keyed_docs.join(uneven_counts, "key").withColumn(
                "tie", monotonically_increasing_id()
            )
        )
        numbered = with_preceding_sums(
            duplicates, ["key", xxhash64(to_json("row")), "tie"], number=lit(1)
        )
        sampled = sampled.unionByName(numbered.drop("tie"))
    # Row numbers are consecutive within a key, so each value of number % rows occurs exactly once per key.
    copies = floor(col("copies") / col("rows")) + (
        col("number") % col("rows") < remainder
    ).cast("long")
    return sampled.select(inline(array_repeat("row", copies.cast("int"))))


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix."""

    def compute_metrics(found: Column) -> Column:
        return struct(
            F.size(found).cast("long").alias("size"),
            config.quality(found).cast("double").alias("quality"),
        )

    doc_metrics = docs.select(
        document_key("source").alias("key"),
        "source",
        inline(array(let(split_words(text_or_empty()), compute_metrics))),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "key"), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    sampling_key = when(nanvl("quality", lit(0.0)) > 0, -log(uniform) / col("quality"))
    size = col("size")
    source_order = asc_nulls_last("source")
    with Workspace() as workspace:
        # Lets range partitioning split duplicates. It only orders identical rows, so it cannot affect the result.
        tiebreaker = monotonically_increasing_id().alias("tie")
        candidates = workspace.store(
            doc_metrics.select(
                "key", "source", size, sampling_key.alias("draw"), tiebreaker
            )
        )
        source_sizes = workspace.store(
            candidates.groupBy("source").agg(F.sum(size).alias("source_size"))
        )
        sources = with_preceding_sums(
            source_sizes, [source_order], rank=lit(1), source_start=col("source_size")
        )
        targets = _allocate_targets(
            materialize(sources.withColumn("weight", _source_weight(config))), config
        )
        doc_offsets = with_preceding_sums(
            candidates, [source_order, asc_nulls_last("draw"), "key", "tie"], start=size
        )

    full_epochs = floor(try_divide("target", "source_size"))
    midpoint = col("start") - col("source_start") + size / 2
    in_partial_epoch = midpoint < col("target") - full_epochs * col("source_size")
    copies = when(
        col("size") > 0, full_epochs + in_partial_epoch.cast("long")
    ).otherwise(0)
    targets = targets.withColumnRenamed("source", "targeted")
    return doc_offsets.join(
        targets, col("source").eqNullSafe(col("targeted"))
    ).withColumn("copies", copies)


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in config.weights])[
        col("rank") % len(config.weights)
    ]


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    cap = col("source_size") * config.max_epochs
    budget_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * budget_per_weight > cap
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * config.budget_share
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,12)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(col("weight") * budget_per_weight, cap.cast("double"))
            )
        budget_per_weight = max(
            budget_per_weight, stats.left / float(stats.open_weight)
        )
        n_capped = stats.n_full
