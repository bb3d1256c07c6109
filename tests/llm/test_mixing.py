import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chalkline.llm.mixing import apportion, cycled_weights, mix_corpus, plan_mix
from chalkline.session import local_table
from tests.llm.made_up import assert_native_plan, split_words, with_clashing_columns


def reference_apportionment(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))
        ] += 1
    return seats


def reference_capped_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_apportion_matches_sainte_lague_reference(spark):
    rng = random.Random(4)
    elections = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([3, 1], 2),
        ([0, 0], 3),
        ([5, 0], 0),
    ]
    for _ in range(60):
        votes = [
            rng.choice([0, 1, 3, rng.randrange(10_000)])
            for _ in range(rng.randint(1, 12))
        ]
        elections.append((votes, rng.choice([1, 5, 40, 1000])))
    rows = [
        (i, total_seats, *party)
        for i, (v, total_seats) in enumerate(elections)
        for party in enumerate(v)
    ]
    parties = local_table(
        spark, rows, "election int, house long, party int, votes long"
    )
    apportioned = apportion(parties, "party", "votes", F.col("house"), ["election"])
    actual = [row.seats for row in apportioned.orderBy("election", "party").collect()]
    assert actual == [
        seats for election in elections for seats in reference_apportionment(*election)
    ]


def test_mix_plan_approximates_source_targets_and_is_deterministic(spark, many_tasks):
    rng = random.Random(2)
    doc_counts = {
        "hot": 6000,
        "a": 3,
        "B": 900,
        "é": 700,
        "😀": 40,
        "～": 500,
        "": 800,
        None: 600,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.choice([0, 5, 80, 900]))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[1],
        (None, "B", 70),
        (-1, "B", None),
        (-2, "wordless", 0),
        (-3, "one", 700_000),
    ]
    docs = with_clashing_columns(
        local_table(spark, rows, "doc_id long, source string, n long")
    )
    docs = docs.withColumn("size", F.col("n"))
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    targets = reference_capped_targets(source_sizes)

    weights = cycled_weights(docs)
    mix_plan = plan_mix(docs, weights)
    assert_native_plan(mix_plan)
    assert mix_plan.columns == [*docs.columns, "source_size", "target", "taken"]
    actual = mix_plan.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * (row.n or 0)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert Counter(plan_mix(docs.repartition(7), weights).collect()) == Counter(actual)
    assert Counter(plan_mix(docs, weights, seed=1).collect()) != Counter(actual)


def test_mix_corpus_repeats_and_truncates_documents(spark):
    rows = [
        (1, "a b\nc d e", "x"),
        (2, "w " * 12, "y"),
        (3, None, "y"),
        (4, "unweighted", "z"),
    ]
    docs = with_clashing_columns(
        local_table(spark, rows, "doc_id long, text string, source string")
    )
    weights = local_table(
        spark, [("x", 13), ("y", 5), ("z", 0)], "source string, weight int"
    )
    mixed = mix_corpus(docs, weights)
    assert mixed.columns == docs.columns
    actual = sorted(row[:2] for row in mixed.collect())
    assert actual[:3] == [(1, "a b\nc"), (1, "a b\nc d e"), (1, "a b\nc d e")]
    assert [(doc_id, len(split_words(text))) for doc_id, text in actual[3:]] == [(2, 5)]
    for empty_docs in (docs.limit(0), docs.filter("text IS NULL")):
        assert mix_corpus(empty_docs, cycled_weights(empty_docs)).collect() == []
