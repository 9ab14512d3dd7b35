"""Test both quality models on held-out labels, their solvers, and the rule statistics against a Python reference."""

import zlib

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.labelled import SampleLimits, is_held_out, sigmoid
from cohortlab.llm.quality_classifier import (
    QualityClassifier,
    dual_coordinate_descent,
    log_count_ratios,
)
from cohortlab.llm.quality_rules import (
    STATISTICS,
    QualityModel,
    apply_rules,
    platt_scaling,
)
from tests.llm.support import (
    create_df,
    generate_text,
    find_repeated_positions,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows
from tests.work import recorded


def held_out(spark, result, data_dir):
    return (
        result.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .where(is_held_out())
        .toPandas()
    )


def expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated = len(find_repeated_positions([tuple(words)], 3)[0])
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_classifier_has_high_recall_on_both_held_out_classes(spark, medium_dir):
    rows = held_out(spark, queries.quality_scores(spark, medium_dir), medium_dir)
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.9


def test_rules_model_is_accurate_and_calibrated(spark, medium_dir):
    rows = held_out(spark, queries.quality_verdicts(spark, medium_dir), medium_dir)
    assert ((rows.probability >= 0.5) == rows.quality).groupby(
        rows.quality
    ).mean().min() >= 0.9
    assert abs(rows.probability.mean() - rows.quality.mean()) < 0.03
    assert (rows.kept == (~rows.base_failed & (rows.probability >= 0.5))).all()


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_labels = [
        (doc_id, 1 - quality if zlib.crc32(b"%d" % doc_id) % 3 == 1 else quality)
        for doc_id, quality in read_rows(small_dir, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=read_rows(small_dir)[::-1], labels=flipped_labels
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir).collect()
            for data_dir in (flipped_dir, small_dir)
        )
    )


def test_scores_all_edge_case_rows(spark, odd_corpus):
    rows = queries.quality_scores(spark, odd_corpus).collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in read_rows(odd_corpus)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(
        row.held_out
        == (row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in rows
    )


@pytest.mark.parametrize(
    "labels, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs, labels = create_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(2, 70))]
    ), create_df(spark, labels, "labels")
    assert {
        row.predicted
        for row in QualityClassifier.fit(docs, labels).score(docs).collect()
    } == {predicted}
    assert {
        row.kept for row in apply_rules(docs, QualityModel.fit(docs, labels)).collect()
    } == {predicted}


def test_sampling_respects_limits_and_resolves_label_conflicts(spark):
    docs = create_df(spark, [(n, f"text {n}") for n in range(10)] + [(0, "text 0")])
    labels = create_df(
        spark,
        [(0, 1), (0, 1), (0, 0), (1, 0), (1, 1), (2, None), (3, 0), (4, 7), (99, 1)],
        "labels",
    )
    assert_same_rows(
        SampleLimits().draw(docs, labels, "quality").collect(),
        [(1, "text 0"), (0, "text 3")],
    )
    assert SampleLimits(rows=1).draw(docs, labels, "quality").count() == 1
    assert SampleLimits(text_bytes=11).draw(docs, labels, "quality").count() == 1


def test_sampling_does_not_collect_texts_beyond_byte_limit(spark):
    docs = create_df(spark, [(n, f"{n:0>1000}") for n in range(200)])
    labels = create_df(spark, [(n, n % 2) for n in range(200)], "labels")
    with recorded(spark) as metrics:
        sampled_rows = (
            SampleLimits(text_bytes=5500).draw(docs, labels, "quality").collect()
        )
    assert sampled_rows == SampleLimits().draw(docs, labels, "quality").collect()[:5]
    assert not metrics.nodes_like("TakeOrderedAndProject", "text#")


@pytest.mark.parametrize("corpus", ["odd_corpus", "small_dir"])
def test_counts_match_python_reference(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    counts = queries.quality_verdicts(spark, data_dir).select(
        "doc_id", *STATISTICS, "base_failed"
    )
    assert_same_rows(
        counts.collect(), [expected_counts(*row) for row in read_rows(data_dir)]
    )


def test_log_count_ratios_match_hand_computed_values():
    features = [np.array([0, 1]), np.array([0, 2]), np.array([2, 3])]
    ratios = log_count_ratios(features, np.array([1, 1, -1]))
    assert ratios[:5] == pytest.approx(np.log([2, 1.5, 0.75, 0.5, 1]))


def test_coordinate_descent_maximizes_margin_and_respects_cost():
    features = [np.array([0]), np.array([1])]
    scales = np.array([2.0, -3.0])
    signs = np.array([1.0, -1.0])
    for cost, expected_weight in ((10, 1), (0.25, 0.25)):
        weights, bias = dual_coordinate_descent(features, scales, signs, cost)
        assert [*weights, bias] == pytest.approx(
            [expected_weight, expected_weight, 0], abs=0.05
        )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    targets = (rng.random(len(margins)) < sigmoid(2 * margins - 1)).astype(int)
    assert platt_scaling(margins, targets) == pytest.approx((2, -1), abs=0.05)
