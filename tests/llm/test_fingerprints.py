import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chalkline.llm import fingerprints as module
from chalkline.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.made_up import (
    assert_native_plan,
    make_documents,
    random_text,
    random_words,
)


def similarity_to_first(spark, texts, **options):
    fingerprints = compute_fingerprints(
        make_documents(spark, enumerate(texts)), **options
    )
    first_fingerprint = F.lit(fingerprints.filter("doc_id = 0").first().fingerprint)
    similarities = fingerprints.select(
        "doc_id", fingerprint_similarity("fingerprint", first_fingerprint)
    )
    return [similarity for _, similarity in sorted(similarities.collect())]


def test_similarity_approximates_weighted_jaccard(spark):
    rng = random.Random(6)
    base = random_words(rng, 300) + ["the"] * 100
    bags = [
        base,
        base * 2,
        base * 5,
        base[:300],
        base[150:] + random_words(rng, 150),
        ["else"],
        ["the"],
    ]
    similarities = similarity_to_first(spark, map(" ".join, bags), samples=4096)
    for bag, similarity in zip(bags, similarities, strict=True):
        base_counts, counts = Counter(base), Counter(bag)
        assert similarity == pytest.approx(
            (base_counts & counts).total() / (base_counts | counts).total(), abs=0.03
        )


def test_candidate_pruning_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(7)
    docs = make_documents(
        spark,
        [(length, random_text(rng, length)) for length in (1, 9, 80, 700, 20_000)],
    )
    pruned = dict(compute_fingerprints(docs).collect())
    monkeypatch.setattr(module, "HIGHEST_WINNING_BID", 1e30)
    assert dict(compute_fingerprints(docs).collect()) == pruned


def test_handles_edge_case_rows(spark):
    prefix = "same start " * 100_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "b  A"), (4, "b  A"), (None, "a\tb")]
    fingerprints = compute_fingerprints(
        make_documents(spark, [*rows, (5, prefix), (6, prefix + "end " * 100_000)])
    )
    assert_native_plan(fingerprints)
    actual = dict(fingerprints.collect())
    assert actual[1] == actual[2] == actual[3] != actual[4] == actual[None]
    assert actual[5] != actual[6]
    assert {len(value) for value in actual.values()} == {
        module.SAMPLES * module.SAMPLE_DIGITS
    }
    assert compute_fingerprints(make_documents(spark, [])).collect() == []
