import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from chalkline.llm import bpe
from chalkline.session import local_table
from tests.llm.made_up import make_documents, random_text

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def reference_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("rank_file", RANK_FILES)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, monkeypatch, rank_file):
    monkeypatch.setattr(bpe, "WORDS_PER_BATCH", 2_000)
    ranks = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{rank_file}")
    rng = random.Random(4)
    alphabet = "ab  'stdl\n\t\r\x00\x1c\x85\xa0 ﻿19²٣.!éß中文😀́"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "I'll say it's   fine\n\n",
        "a" * 20_001,
        "=" * 999,
    ]
    texts += ["".join(rng.choices(alphabet, k=80)) for _ in range(200)]
    texts += ["".join(rng.choices("acgt", k=5_000)), random_text(rng, 100_000)]
    texts += [
        "".join(
            token.decode(errors="ignore") for token in rng.sample(list(ranks), 30_000)
        )
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    encoded = bpe.encode(make_documents(spark, rows), ranks)
    actual = encoded.withColumn("decoded", bpe.decode("token_ids", ranks)).collect()
    reference_encode = reference_encoder(ranks)
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id] or ""
        assert row.token_ids == reference_encode(text)
        assert row.decoded == text.encode()


def test_token_digests_match_reference_on_sample_data(spark, data_root):
    reference_encode = reference_encoder(bpe.read_ranks(spark))
    actual = {
        row[0]: row[1:]
        for row in bpe.token_digests(spark, f"{data_root}/sf0.001").collect()
    }
    for doc in pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist():
        token_ids = reference_encode(doc["text"])
        hash_inputs = (" ".join(map(str, token_ids)), doc["text"])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert actual.pop(doc["doc_id"]) == (len(token_ids), *digests)
    assert not actual


SMALL_RANKS = {bytes([value]): value for value in range(256)} | {b"ab": 256}


def test_encode_handles_empty_input_and_null_text(spark):
    assert bpe.encode(make_documents(spark, []), SMALL_RANKS).collect() == []
    assert bpe.encode(make_documents(spark, [(1, None)]), SMALL_RANKS).collect() == [
        (1, [])
    ]


def test_row_size_does_not_grow_with_document_count(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    intermediate_dfs = []
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(*args):
        intermediate_dfs.append(map_in_arrow(*args))
        return intermediate_dfs[-1]

    def measure_max_row_size(num_docs):
        intermediate_dfs.clear()
        text = F.repeat(F.format_string("ab %04d ", "id"), 20)
        bpe.encode(
            spark.range(num_docs, numPartitions=1).withColumn("text", text),
            SMALL_RANKS,
            ["id"],
        )
        return max(
            df.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0]
            for df in intermediate_dfs
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    assert measure_max_row_size(1_000) < 2 * measure_max_row_size(10)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_encoding_is_independent_of_batch_boundaries(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(bpe, "WORDS_PER_BATCH", 12)
    monkeypatch.setattr(bpe, "_PIECE_SIZE", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(5)
    lengths = rng.choices([0, 5, 60], k=60)
    texts = [None, *("".join(rng.choices("ab é", k=length)) for length in lengths), ""]
    rows = [(n, text, [str(n)], {"n": n}) for n, text in enumerate(texts)]
    schema = (
        "doc_id long not null, text string, words array<string>, kept map<string, int>"
    )
    docs = local_table(session, rows, schema).coalesce(1)
    reference_encode = reference_encoder(SMALL_RANKS)
    actual = bpe.encode(docs, SMALL_RANKS, docs.columns).collect()
    assert actual == [(*row, reference_encode(row[1] or "")) for row in rows]


def test_unknown_ids_decode_to_replacement_character(spark):
    ids_df = local_table(spark, [([256, 999, None, -1],), (None,)], "ids array<int>")
    decoded = [
        row[0] for row in ids_df.select(bpe.decode("ids", SMALL_RANKS)).collect()
    ]
    assert decoded == [("ab" + 3 * "�").encode(), None]


def test_rejects_token_unreachable_by_merges(spark):
    with pytest.raises(ValueError, match="no merge"):
        bpe.encode(make_documents(spark, []), SMALL_RANKS | {b"xyz": 257})
