import math

import numpy as np
import pytest

from chalkline.llm import embedding_dedup
from chalkline.llm.embedding_dedup import find_embedding_duplicates
from chalkline.session import local_table
from tests.llm.made_up import reference_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows):
    def is_valid(vec_id, vector, label):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        return vec_id is not None and label is not None and is_finite and any(vector)

    valid_rows = [(i, row) for i, row in enumerate(rows) if is_valid(*row)]
    unit_vectors = {i: np.array(row[1]) / math.hypot(*row[1]) for i, row in valid_rows}
    edges = [
        (i, j)
        for i, (_, a, label_a) in valid_rows
        for j, (_, b, label_b) in valid_rows
        if i != j
        and (label_a, len(a)) == (label_b, len(b))
        and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    roots = reference_components(
        {row[0] for row in rows}, ((rows[i][0], rows[j][0]) for i, j in edges)
    )
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows))
    return [
        (vec_id, int(degrees[i]), roots[vec_id], roots[vec_id] == vec_id)
        for i, (vec_id, _, _) in enumerate(rows)
    ]


@pytest.fixture
def rows():
    """Build singletons, near-threshold pairs, dense clusters, a chain, duplicates and bad rows."""
    rng = np.random.default_rng(8)
    vectors = [(v, i % 3) for i, v in enumerate(rng.standard_normal((150, 32)))]
    vectors += [
        (v + 0.19 * rng.standard_normal(32), label) for v, label in vectors[:80]
    ]
    vectors += [(vectors[0][0] + 0.15 * rng.standard_normal(32), 0) for _ in range(200)]
    for centre_index, noise in [(3, 0.001), (6, 0.07)]:
        vectors += [
            (vectors[centre_index][0] + noise * rng.standard_normal(32), 0)
            for _ in range(150)
        ]
    vectors += [
        (np.array([math.cos(angle), math.sin(angle)]), 1)
        for angle in np.arange(0, 3, 0.19)
    ]
    vectors += [vectors[1]] * 40 + [(vectors[1][0], 2), (1e200 * vectors[2][0], 2)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    records = [(v.tolist(), label) for v, label in vectors] + 2 * [
        (v, 1) for v in invalid_vectors
    ]
    records += 2 * [([1.0, 2.0], None)]
    rows_with_ids = [
        (int(vec_id), *records[i])
        for vec_id, i in enumerate(rng.permutation(len(records)))
    ]
    return [*rows_with_ids, rows_with_ids[3], (None, [1.0, 0.0], 1)]


def test_degrees_and_components_match_brute_force(spark, rows, monkeypatch, hot_above):
    monkeypatch.setattr(embedding_dedup, "_TILE_ROWS", 64)
    hot_above(200)
    embeddings = with_clashing_columns(local_table(spark, rows, SCHEMA).repartition(3))
    actual = find_embedding_duplicates(embeddings, neighbours=2).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(brute_force(rows), key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(local_table(spark, [], SCHEMA)).collect() == []
