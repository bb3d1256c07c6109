"""URL filter tests. All hosts are fictional."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from chalkline.llm.url_filter import (
    RULE_SCHEMA,
    SITE_RULES,
    classify_urls,
    segment,
    word_counts,
)
from chalkline.session import local_table
from tests.llm.made_up import make_documents, with_clashing_columns


def run_url_filter(spark, urls, rules, corpus_text=""):
    pages = with_clashing_columns(
        local_table(spark, enumerate(urls), "page_id long, url string")
    )
    vocabulary = word_counts(make_documents(spark, [(1, corpus_text), (2, None)]))
    classified_df = classify_urls(
        pages, local_table(spark, rules, RULE_SCHEMA), vocabulary
    )
    return classified_df.orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 30_000 + "b" * 10_000 + ".org"
    cases = {
        "https://M.Example.ORG/es/1?q=/#x": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "://com/de/\nx://y": ("com", "/de/\nx://y", "com/de/", "block"),
        "ftp://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://org.net/de": ("org.net", "/de", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = run_url_filter(spark, [*cases] * 2, SITE_RULES)
    for row, expected in zip(results, [*cases.values()] * 2, strict=True):
        assert row[1 : len(expected) + 1] == expected
        assert row.verdict in ("allow", "block")


def test_unmatched_hosts_are_classified_by_hostname_tokens(spark):
    rules = [
        ("block", "bad", ""),
        ("allow", "good", None),
        ("allow", "bad", ""),
        (None,) * 3,
    ]
    training = {
        "block": [
            "lucky casino bad /win",
            "casino bonus bad /win",
            "poker bonus bad /play",
        ],
        "allow": [
            "garden news good /read",
            "city library good /read",
            "city garden good /play",
        ],
    }
    urls = [
        "http://pokercasino.new/win",
        "http://librarynews.new/read",
        "http://zzz.new/",
    ]
    for examples in training.values():
        urls += ["http://{}{}.{}{}".format(*example.split()) for example in examples]
    results = run_url_filter(
        spark, urls, rules, "Lucky casino bonus poker garden news city library " * 9
    )
    assert [row.verdict for row in results[:3]] == ["block", "allow", "allow"]
    block_counts, allow_counts = (
        Counter(" ".join(examples).split()) for examples in training.values()
    )
    odds = math.prod(
        (block_counts[word] + 1) / (allow_counts[word] + 1)
        for word in ("poker", "casino", "/win")
    )
    assert results[0].block_log_odds == pytest.approx(math.log(odds))


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    counts = {word: rng.randint(1, 99) for word in vocabulary}

    def likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1001 for word in words)

    for _ in range(50):
        name = "".join(rng.choices("abcd", k=9))
        splits = [
            offsets
            for count in range(9)
            for offsets in combinations(range(1, 9), count)
        ]
        max_likelihood = max(
            likelihood(name[a:b] for a, b in pairwise([0, *offsets, 9]))
            for offsets in splits
        )
        segments = segment(name, counts, 1000)
        assert "".join(segments) == name and likelihood(segments) == pytest.approx(
            max_likelihood, rel=1e-9, abs=0
        )


def test_handles_empty_rules_and_empty_input(spark):
    assert [
        row.verdict for row in run_url_filter(spark, ["http://a.b/c", None], [])
    ] == ["allow"] * 2
    assert run_url_filter(spark, [], SITE_RULES) == []
