"""Test quality signals against reference SQL, and calibration against exact arithmetic and held-out documents."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import duckdb
from pyspark.sql.functions import col, explode, lit

from cartlens.llm.quality_rules import (
    QualityPolicy,
    max_allowed_failures,
    evaluate_quality,
    filter_by_quality,
    calibrate_quality_cutoffs,
    compute_text_signals,
)
from cartlens.llm.queries import quality_verdicts, read_table
from cartlens.llm.queries_sql import QUALITY_SIGNALS
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    assert_runs_no_python,
    make_documents,
    edge_case_rows,
    generate_text,
)

COLUMNS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def assert_signals_match_sql(actual, docs):
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    expected = connection.sql(QUALITY_SIGNALS)
    assert_same_rows(actual.select(*expected.columns).collect(), expected.fetchall())


def generate_text_with_symbols(seed, num_symbols):
    """Generate 100 words of synthetic text followed by ``num_symbols`` hash signs."""
    return generate_text(seed, 100) + "#" * num_symbols


def test_sample_corpus_signals_match_sql(spark, small_dir):
    assert_signals_match_sql(
        quality_verdicts(spark, small_dir), read_table(spark, small_dir, "documents")
    )


def test_signals_match_hand_computed_values(spark):
    text = "a b c d e f\nx <Y> É\n \na b c d e f\n \nx <Y> É \na b c d"
    signals = spark.range(1).select(compute_text_signals(lit(text)))
    assert_runs_no_python(signals)
    assert tuple(signals.first()[0]) == (22, 26, 4, 1, 22, 5, 4)


def test_edge_case_rows_without_usable_labels_fall_back_to_base_rules(spark):
    rows = [
        *edge_case_rows(),
        (1, "go " * 5),
        (2, "go " * 6),
        (3, generate_text(3, 80) + " a b c d e f g h i j" * 2),
    ]
    docs = make_documents(spark, [(*row, None) for row in rows], COLUMNS)
    labels = make_documents(spark, [(None, 1), (900, None), (77, 0)], LABELS)
    reindexed_docs = make_documents(
        spark, [(index, text, "en") for index, (_, text) in enumerate(rows)], COLUMNS
    )
    assert_signals_match_sql(evaluate_quality(reindexed_docs, labels), reindexed_docs)
    expected = [
        (*row, None, *CLASHING_NAMES)
        for row in rows
        if row[0] not in (-5, -4, -3, -2, 1, 2)
    ]
    assert_same_rows(filter_by_quality(docs, labels).collect(), expected)
    assert evaluate_quality(docs.limit(0), labels.limit(0)).isEmpty()


def test_max_allowed_failures_matches_exact_binomial(spark):
    rate = Fraction(1, 20)
    alpha = Fraction(1, 100)
    sizes = [0, 1, 89, 90, 500, 3000]

    def exact_max_failures(trials):
        pmf = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(tail <= alpha for tail in accumulate(pmf)) - 1

    trials_df = spark.range(1).select(
        explode(lit([*sizes, 100_000]).cast("array<long>")).alias("n")
    )
    actual = [
        row[0]
        for row in trials_df.select(
            max_allowed_failures(col("n"), 0.05, 0.01)
        ).collect()
    ]
    assert actual[:-1] == [exact_max_failures(size) for size in sizes] and actual[
        2:4
    ] == [-1, 0]
    assert abs(actual[-1] - (5000 - 2.326 * math.sqrt(4750))) < 3


def test_each_stratum_meets_false_rejection_bound_on_held_out_documents(spark):
    rng, rows, labels, is_good = random.Random(1), [], [], {}
    # The classes overlap in the null stratum, so its cutoff is limited by the false rejection bound, not the labels.
    for lang, size, good_max, bad_min in (
        ("en", 1200, 5, 50),
        (None, 1200, 80, 20),
        ("rare", 60, 5, 50),
    ):
        for doc_id in range(len(rows), len(rows) + size):
            is_good[doc_id] = good = rng.random() < 0.4
            num_symbols = rng.randint(0, good_max) if good else rng.randint(bad_min, 90)
            rows.append((doc_id, generate_text_with_symbols(doc_id, num_symbols), lang))
            labels += [(doc_id, int(good))] * (doc_id % 2) * 2
    docs, labels = make_documents(spark, rows, COLUMNS), make_documents(
        spark, labels, LABELS
    )
    policy = QualityPolicy(max_false_rejection=0.1)
    is_kept = dict(
        evaluate_quality(docs, labels, policy).select("doc_id", "kept").collect()
    )

    def rejection_rate(lang, good):
        rejected = [
            not is_kept[doc_id]
            for doc_id, _, doc_lang in rows[::2]
            if doc_lang == lang and is_good[doc_id] == good
        ]
        return sum(rejected) / len(rejected)

    assert (rejection_rate("en", True), rejection_rate("en", False)) == (0, 1)
    assert 0 < rejection_rate(None, True) <= 0.1 < rejection_rate(None, False)
    assert rejection_rate("rare", False) == 0
    cutoffs = {
        row.stratum: row
        for row in calibrate_quality_cutoffs(docs, labels, policy).collect()
    }
    assert (
        set(cutoffs) == {"en", None}
        and 0.05 < cutoffs["en"].symbols < 0.5 < cutoffs[None].symbols
    )
    assert cutoffs[None].good == sum(is_good[doc_id] for doc_id in range(1201, 2400, 2))
    assert (
        cutoffs[None].good_rejected <= cutoffs[None].allowed < 0.1 * cutoffs[None].good
    )
