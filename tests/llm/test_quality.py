import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm import quality
from chalkline.llm.corpus import read_corpus
from chalkline.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    quality_scores,
    score_quality,
)
from chalkline.session import local_table
from tests.llm.made_up import make_documents, random_text, with_clashing_columns


def make_labels(spark, rows):
    return with_clashing_columns(local_table(spark, rows, "doc_id long, quality int"))


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = quality_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    rows = (
        scored_df.filter("held_out").select("score", "predicted", "quality").collect()
    )
    score, predicted, label = np.array(rows).T
    assert np.mean(predicted[label == 1]) > 0.98
    assert np.mean(predicted[label == 0]) < 0.05
    assert np.mean((score - label) ** 2) < 0.02


def test_distributed_fit_matches_global_ridge_solution(spark):
    rng = np.random.default_rng(1)
    values = rng.standard_normal((300, len(quality.STATISTICS)))
    targets = (values[:, 0] * values[:, 1] > 0).astype(int)
    schema = "doc_id long, statistics array<double>"
    stats_df = local_table(spark, enumerate(values.tolist()), schema)
    labels = make_labels(spark, enumerate(targets.tolist()))
    model = fit_quality_model(stats_df.repartition(5), labels, ridge=0.1)
    features = model.features(stats_df.toArrow()["statistics"].combine_chunks())
    gradient = (
        features.T @ (model.prior + features @ model.weights - targets)
        + 0.1 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-8)
    assert (np.diff(model.knots) > 0).all() and (np.diff(model.probabilities) > 0).all()


def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(spark):
    rng = random.Random(5)
    # Odd-numbered IDs contain deliberately corrupted synthetic text.
    texts = [
        random_text(rng, 60).replace(" ", "### " if n % 2 else " ") for n in range(100)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, texts[0]),
        (0, texts[0]),
        (102, random_text(rng, 200_000)),
    ]
    docs = make_documents(spark, [*enumerate(texts), *edge_cases])
    held_out = {n for n in range(103) if zlib.crc32(str(n).encode()) % 5 == 0} | {None}
    train_labels = [(n, 1 - n % 2) for n in range(100) if n not in held_out]
    noisy_labels = [(n, n % 2) for n in held_out - {None}] * 50 + [
        (None, 1),
        (1, None),
        (2, 7),
        train_labels[0],
    ]

    baseline, with_noise = (
        score_quality(docs, make_labels(spark, labels)).orderBy("doc_id").collect()
        for labels in (train_labels, train_labels + noisy_labels)
    )
    assert [row.score for row in with_noise] == pytest.approx(
        [row.score for row in baseline]
    )
    assert len(baseline) == 105 and all(0 <= row.score <= 1 for row in baseline)
    assert {row.doc_id for row in baseline if row.held_out} == held_out
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in baseline
        if row.doc_id in range(100)
    )
    filtered_df = filter_by_quality(
        docs, make_labels(spark, train_labels + noisy_labels)
    )
    assert filtered_df.columns == docs.columns
    expected_ids = [row.doc_id for row in baseline if row.predicted]
    assert [
        row.doc_id for row in filtered_df.orderBy("doc_id").collect()
    ] == expected_ids


def test_handles_empty_labels_and_empty_documents(spark):
    empty_labels = make_labels(spark, [])
    assert (
        score_quality(make_documents(spark, [(1, "a")]), empty_labels).first().score
        == 0.5
    )
    assert score_quality(make_documents(spark, []), empty_labels).collect() == []


def test_text_statistics_on_short_text(spark):
    (stats,) = (
        spark.range(1)
        .select(quality.text_statistics(F.lit("Ab ab, ab\nab é1#!")))
        .first()
    )
    assert dict(zip(quality.STATISTICS[3:], stats[3:])) == pytest.approx(
        {"short_word_share": 0.8, "distinct_word_share": 0.6, "stutter_share": 0.2}
        | {"distinct_trigram_share": 1, "upper_share": 1 / 18, "digit_share": 1 / 18}
        | {"punctuation_share": 1 / 18, "symbol_share": 2 / 18, "space_share": 4 / 18}
        | {"non_ascii_share": 2 / 18}
    )
