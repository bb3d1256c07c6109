import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm import lm_scoring
from chalkline.llm.lm_scoring import DEPTH, language_model_scores, score_documents
from tests.llm.made_up import make_documents, random_text, split_words


def bit_contexts(text):
    """Yield ``(tree key, preceding bytes in reverse order, bit)`` for each bit of the text."""
    data = (
        b"\xff" * DEPTH
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\xff"
    )
    for offset in range(DEPTH, len(data)):
        bits = f"{data[offset]:08b}"
        for position in range(8):
            yield bits[:position], data[offset - DEPTH : offset][::-1], int(
                bits[position]
            )


class SequentialTree:
    """Reference implementation of standard context-tree weighting, updated after every bit."""

    def __init__(self):
        self.nodes = defaultdict(
            lambda: {0: 0, 1: 0, "estimate": 0.0, "split": 0.0, "mixed": 0.0}
        )

    def log_chance(self, tree_key, context, bit, learn):
        log_prob = 0.0
        for depth in range(DEPTH, -1, -1):
            node = self.nodes[tree_key, context[:depth]]
            estimate = node["estimate"] + math.log(
                (node[bit] + 0.5) / (node[0] + node[1] + 1)
            )
            split = node["split"] + log_prob
            mixed = (
                estimate
                if depth == DEPTH
                else np.logaddexp(estimate, split) - math.log(2)
            )
            log_prob = mixed - node["mixed"]
            if learn:
                node.update(
                    {bit: node[bit] + 1}, estimate=estimate, split=split, mixed=mixed
                )
        return log_prob


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.mark.parametrize("counts_held", [50, 1_000_000])
def test_scores_match_reference_context_tree_and_unigram(
    spark, monkeypatch, counts_held
):
    monkeypatch.setattr(lm_scoring, "_MERGE_AT", counts_held)
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(45)]
    texts += [None, "", " \n", "  BA\tco \r\n Di ", "É é \x00 😀", "a b", "z" * 70]
    rows = [*enumerate(texts), (3, texts[3]), (None, "ba unseen")]
    tree, train_counts = SequentialTree(), Counter()
    for doc_id, text in rows:
        if not is_held_out(doc_id):
            train_counts.update([*split_words(text), None])
            for bit_context in bit_contexts(text):
                tree.log_chance(*bit_context, learn=True)

    actual = score_documents(make_documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        token_counts = [train_counts[token] for token in [*split_words(text), None]]
        unigram_score = sum(
            math.log10((c + 1) / (train_counts.total() + len(train_counts) + 1))
            for c in token_counts
        )
        log_probs = [
            tree.log_chance(*bit_context, learn=False)
            for bit_context in bit_contexts(text)
        ]
        assert row.held_out == is_held_out(row.doc_id)
        assert row[2:5] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(unigram_score)
        assert row.score == pytest.approx(sum(log_probs) / math.log(10))
        assert row.bits_per_byte == pytest.approx(-8 * np.mean(log_probs) / math.log(2))


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    docs = make_documents(spark, [(1, "word " * 400_000)])
    (row,) = score_documents(docs, held_out=F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        400_001,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(-2_000_001 * math.log10(256))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents(spark, [])).collect() == []


def test_context_tree_outperforms_unigram_on_held_out_documents(spark, data_root):
    held_out = language_model_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain_per_token).first()[0] > 0.1
