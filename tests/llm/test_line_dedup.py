import random
from itertools import pairwise

import pytest

from chalkline.llm.line_dedup import drop_repeated_runs
from tests.llm.made_up import (
    assert_native_plan,
    make_documents,
    random_text,
    split_words,
)


def brute_force(texts, min_lines, min_words):
    """Remove every previously seen run of at least ``min_lines`` lines or ``min_words`` words."""
    seen, deduplicated = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if split_words(line)
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    if run in seen:
                        removed.update(i for i, _ in non_blank[start:end])
                    seen.add(run)
        for (prev_index, _), (next_index, _) in pairwise(non_blank):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        retained = [line for i, line in enumerate(lines) if i not in removed]
        deduplicated.append(("\n".join(retained), len(removed)))
    return deduplicated


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (1, 50), (5, 12)])
def test_removed_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(9)
    line_pool = [
        random_text(rng, length) for length in (1, 2, 3, 4, 9, 24, 26, 49, 50)
    ] + ["", " \t"]
    line_pool += [f" {line_pool[0]}\r"]

    def generate_line():
        return rng.choice(line_pool) if rng.random() < 0.8 else random_text(rng, 6)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 25)))
        for _ in range(120)
    ]
    docs = make_documents(spark, enumerate(texts))
    actual = drop_repeated_runs(docs, min_lines=min_lines, min_words=min_words).orderBy(
        "doc_id"
    )
    assert actual.select("text", "n_removed").collect() == brute_force(
        texts, min_lines, min_words
    )


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (1, run),
        (1, run),
        (2, f"{run}\nnew"),
        (3, None),
        (4, ""),
        (None, run),
        (5, run),
    ]
    docs = make_documents(
        spark,
        [*rows, (6, long_text), (7, f"start\n{long_text}\nend"), (8, "x\n" * 50_000)],
    )
    deduplicated = drop_repeated_runs(docs)
    assert_native_plan(deduplicated)
    assert deduplicated.columns == [*docs.columns, "n_lines", "n_removed"]
    assert deduplicated.orderBy("doc_id").select(
        "doc_id", "text", "n_lines", "n_removed"
    ).collect() == [
        (None, run, 3, 0),
        (1, run, 3, 0),
        (1, run, 3, 0),
        (2, "new", 4, 3),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, "", 3, 3),
        (6, long_text, 60_000, 0),
        (7, "start\nend", 60_002, 60_000),
        (8, "x\n", 50_001, 49_999),
    ]
    assert drop_repeated_runs(make_documents(spark, [])).collect() == []
