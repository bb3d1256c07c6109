import random
from itertools import combinations

import numpy as np
import pytest

from chalkline.llm import jaccard_join
from chalkline.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)
from tests.comparing import assert_matches_definition
from tests.llm.made_up import (
    make_documents,
    reference_components,
    random_text,
    split_words,
    random_words,
)


def brute_force(rows, settings):
    def get_shingles(text):
        words = split_words(text)
        starts = range(max(len(words) - settings.width + 1, bool(words)))
        return {tuple(words[start : start + settings.width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_ids = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets_with_ids, 2)
        if a and 100 * len(a & b) >= settings.percent * len(a | b)
    ]
    roots = reference_components(dict(sets_with_ids), edges)
    return [
        (doc_id, len(shingles), roots.get(doc_id)) for doc_id, shingles in shingle_sets
    ]


def make_corpus():
    """Build clusters of edited copies above and below the threshold, a chain and edge-case rows."""
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(40)]
    for length, num_variants in [(120, 150), (60, 40), (300, 5), (14, 12), (33, 60)]:
        base = random_words(rng, length)
        for _ in range(num_variants):
            variant = base[rng.choice([0, 0, 2, 9]) :]
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
            texts.append(" ".join(variant))
    chain_words = random_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += ["one text that fills a block with its copies " * 30] * 100
    long_text = random_text(rng, 60_000)
    texts += [
        long_text,
        long_text + " and more",
        None,
        "",
        " \n\t",
        "a B",
        "A\r\nb ",
        "a b c",
        "É",
        "é",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "w " * 5,
        "w " * 50,
        "a b",
        "a\x00",
        "a",
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 300, text) for i, text in enumerate(texts)]
    return (
        rows + rows[:3] + [(None, "a b"), (None, None), (rows[5][0], "a b c d e f g")]
    )


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(2, 85, 1, 3)])
def test_components_match_brute_force(spark, settings):
    rows = make_corpus()
    actual = jaccard_components(make_documents(spark, rows), settings).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        brute_force(rows, settings), key=str
    )


@pytest.mark.parametrize("combination", [1, 2, 3])
@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_share_prefix_signature_after_overlap_filter(combination, percent):
    rng = np.random.default_rng(5)
    settings = JoinSettings(5, percent, 3, combination)
    universe = np.sort(rng.integers(0, 2**63, 400).astype(np.uint64))
    for _ in range(400):
        frequency = rng.integers(rng.integers(2, 5), 9, len(universe))
        union = rng.permutation(len(universe))[: rng.integers(1, rng.choice([8, 300]))]
        overlap = -(-percent * len(union) // 100)
        split_index = rng.integers(overlap, len(union) + 1)
        signature_sets = []
        for indices in (
            union[:split_index],
            np.concatenate([union[:overlap], union[split_index:]]),
        ):
            indices = np.sort(indices)
            signatures, max_overlap = jaccard_join._prefix_signatures(
                universe[indices], frequency[indices], settings
            )
            signature_sets.append(set(signatures[max_overlap >= overlap]))
        assert signature_sets[0] & signature_sets[1]


def test_keeps_one_unmodified_document_per_cluster(spark):
    text = random_text(random.Random(1), 80)
    rows = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (2, "else"),
        (5, None),
        (6, ""),
        (None, "z"),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        [rows[0], *rows[3:]], key=str
    )


def test_clusters_match_sql_definition_on_sample_data(spark, data_root):
    actual = jaccard_join.near_duplicate_documents(spark, f"{data_root}/sf0.01")
    assert_matches_definition(actual, "near_duplicate_documents", f"{data_root}/sf0.01")


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []
