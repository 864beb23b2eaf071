"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Fixed base rules reject documents that are too short or too repetitive. The other rules share a single strictness
level. For each stratum and level, an exact binomial test on labelled holdouts tests the null hypothesis that the false
rejection rate exceeds the allowed rate (Angelopoulos et al., 2021, "Learn then Test"). Levels are nested, so
fixed-sequence testing needs no correction; strata get a Bonferroni correction. A level is safe if its null hypothesis
is rejected, and the safe level that best separates good from bad holdouts is selected.

Texts are read once and never shuffled for scoring. Calibration uses counts aggregated by stratum and level.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartlens.llm.documents import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    let,
    text_or_empty,
    split_words,
)
from cartlens.sources.storage import Workspace, materialize

_STRICTNESS_LEVELS = 100
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document if the ratio of two signals crosses a cutoff between ``lenient`` and ``strict``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff for a strictness level from 0 to 100."""
        return self.lenient + (self.strict - self.lenient) * level / _STRICTNESS_LEVELS

    def first_rejecting_level(self) -> Column:
        """Return the lowest level at which the rule rejects the document, or 101 if there is none."""
        scaled_ratio = (try_divide(self.numerator, self.denominator) - self.lenient) / (
            self.strict - self.lenient
        )
        return greatest(
            least(
                floor(scaled_ratio * _STRICTNESS_LEVELS) + 1,
                lit(_STRICTNESS_LEVELS + 1),
            ),
            lit(0),
        )


DEFAULT_RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.25),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=10.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.0, strict=3.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for the quality rules and their false rejection guarantee.

    With probability ``confidence`` over the choice of holdouts, the calibrated rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, in every stratum. This assumes that a
    stratum's good holdouts are an independent sample of its good documents.

    Attributes:
        stratum: the document column to stratify by. The guarantee holds for each of its values.
        min_words, max_repeat_percent: thresholds for the base rules.
    """

    rules: tuple[Rule, ...] = DEFAULT_RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.03
    confidence: float = 0.95
    min_words: int = 10
    max_repeat_percent: int = 20

    def __post_init__(self) -> None:
        if not (
            self.rules
            and 0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "a policy needs a rule, a share between 0 and 1, and a confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate each document against the quality policy.

    Returns one row per document with ``doc_id``, the signals from :func:`compute_text_signals`, ``base_failed``,
    ``kept`` and, if rejected, the ``reason``.

    Null and empty texts have no words and fail the base rules. Null is a separate stratum. A stratum with too few
    good holdouts to establish a safe level uses only the base rules. Duplicate rows each get a result but count as one
    holdout, and rows with a null id are evaluated but never used as holdouts. Other columns are ignored, and empty
    input returns an empty result.

    Args:
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Nulls are skipped, and conflicts resolve to good.
    """
    return (
        _apply_quality_policy(docs, labels, policy)
        .select("key.doc_id", "*")
        .drop("key", "stratum", "fails_at")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns."""
    rejected_keys = (
        _apply_quality_policy(docs, labels, policy).filter(~col("kept")).select("key")
    )
    return (
        to_keyed_rows(docs, policy.stratum)
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def calibrate_quality_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the calibration used by :func:`evaluate_quality`, with one row per stratum that has a safe level.

    Each row has the ``stratum``, its selected ``level``, the number of ``good`` holdouts, how many of them may be
    rejected (``allowed``), the ``good_rejected`` and ``bad_rejected`` counts at that level, and one cutoff column
    named after each rule.
    """
    with Workspace() as workspace:
        levels = _calibrate(
            workspace.store(_score_documents(docs, policy)), labels, policy
        )
    return levels.select(
        "*", *(rule.cutoff(col("level")).alias(rule.name) for rule in policy.rules)
    )


def compute_text_signals(text: Column) -> Column:
    """Compute a struct of quality signal counts over the full text.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; ``n_repeat_words``, the words inside five-word windows that occur more than
    once; ``n_lines``, the non-blank lines; and ``n_capitals``.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def _window_starts(words: Column) -> Column:
    return sequence(lit(0), size(words) - _WINDOW_WORDS)


def _window_words(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(_WINDOW_WORDS)]


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash. Most texts have no duplicates and can skip sorting their windows."""
    hashes = transform(
        _window_starts(words), lambda start: xxhash64(*_window_words(words, start))
    )
    return when(
        size(words) > _WINDOW_WORDS,
        size(array_distinct(hashes)) <= size(words) - _WINDOW_WORDS,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the windows and comparing adjacent ones."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window_words(words, start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(windows, index - 1)["words"], get(windows, index + 1)["words"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda total, increment: total + increment)

    return let(
        let(
            sort_array(transform(_window_starts(words), build_window)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _score_documents(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute each document's signals, base rule result, and first failing level and rule (``fails_at``)."""
    signals = docs.select(
        document_key(policy.stratum).alias("key"),
        col(policy.stratum).alias("stratum"),
        inline(array(compute_text_signals(text_or_empty()))),
    )
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    failures = [
        struct(
            rule.first_rejecting_level().alias("level"), lit(rule.name).alias("rule")
        )
        for rule in policy.rules
    ]
    return signals.withColumns(
        {
            "base_failed": (col("n_words") < policy.min_words) | is_repetitive,
            "fails_at": array_min(array(*failures)),
        }
    )


def _apply_quality_policy(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    scored = materialize(_score_documents(docs, policy))
    levels = _calibrate(scored, labels, policy).select(
        col("stratum").alias("calibrated"), "level"
    )
    fails_cutoff = col("fails_at.level") <= col("level")
    reason = when(col("base_failed"), "base").when(fails_cutoff, col("fails_at.rule"))
    return (
        scored.join(levels, col("stratum").eqNullSafe(col("calibrated")), "left")
        .withColumns({"kept": reason.isNull(), "reason": reason})
        .drop("calibrated", "level")
    )


def _calibrate(
    scored: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    deduped_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    holdouts = (
        scored.filter(~col("base_failed"))
        .select("key.*", "stratum", "fails_at.level")
        .distinct()
    )
    with Workspace() as workspace:
        counts = workspace.store(
            holdouts.join(deduped_labels, "doc_id")
            .groupBy("stratum", "level")
            .agg(
                count_if("is_good").alias("good"),
                count_if(~col("is_good")).alias("bad"),
            )
            .groupBy("stratum")
            .agg(
                F.sum("good").alias("good"),
                collect_list(struct("level", "good", "bad")).alias("failures"),
            )
        )
        significance = (1 - policy.confidence) / max(counts.count(), 1)
        allowed = max_allowed_failures(
            col("good"), policy.max_false_rejection, significance
        )
        return materialize(
            _select_best_safe_levels(
                workspace.store(counts.withColumn("allowed", allowed))
            )
        )


def max_allowed_failures(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= significance``, or -1 if there is none.

    ``significance`` must be below 0.5. Observing at most ``k`` failures puts the exact (Clopper-Pearson) upper bound of
    the failure rate at or below ``rate``. The CDF is accumulated in log space, deriving each term from the previous one.
    """

    def add_term(state: Column, failures: Column) -> Column:
        log_pmf = state["term"] + log(
            (trials - failures) / (failures + 1) * (rate / (1 - rate))
        )
        log_cdf = greatest(state["tail"], log_pmf) + log1p(
            exp(-F.abs(state["tail"] - log_pmf))
        )
        next_state = struct(
            log_pmf.alias("term"), log_cdf.alias("tail"), failures.alias("allowed")
        )
        return when(state["tail"] <= math.log(significance), next_state).otherwise(
            state
        )

    log_pmf_zero = trials * math.log1p(-rate)
    initial_state = struct(
        log_pmf_zero.alias("term"),
        log_pmf_zero.alias("tail"),
        lit(-1).cast("long").alias("allowed"),
    )
    return aggregate(sequence(lit(0), floor(trials * rate)), initial_state, add_term)[
        "allowed"
    ]


def _select_best_safe_levels(counts: DataFrame) -> DataFrame:
    """Select the safe level per stratum that maximizes bad minus good holdouts rejected.

    Levels with identical rejection counts are represented by their midpoint.
    """

    def count_rejected(label: str) -> Column:
        failed = F.filter("failures", lambda failure: failure["level"] <= col("level"))
        return aggregate(
            failed[label], lit(0).cast("long"), lambda total, count: total + count
        )

    rank_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") - col("bad_rejected"), "level"
    )
    return (
        counts.withColumn("level", explode(sequence(lit(0), lit(_STRICTNESS_LEVELS))))
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "bad_rejected": count_rejected("bad"),
            }
        )
        .filter(col("good_rejected") <= col("allowed"))
        .groupBy("stratum", "good", "allowed", "good_rejected", "bad_rejected")
        .agg(floor(avg("level")).alias("level"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .select("stratum", "level", "good", "allowed", "good_rejected", "bad_rejected")
    )
