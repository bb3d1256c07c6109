import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chalkline.llm import bpe
from chalkline.session import local_table, materialize_sized
from tests.llm.made_up import random_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = {
        n: "\n".join(random_text(rng, rng.randint(15, 45)) for _ in range(5))
        for n in range(60)
    }
    # Deliberately corrupted synthetic text.
    texts |= {
        n: random_text(rng, 150).upper().replace(" ", "!!! ") for n in range(60, 80)
    }
    rewrapped = texts[2].replace("\n", " ").replace(" ba", "\nba")
    return texts | {
        80: texts[0],
        81: f"{random_text(rng, 40)}\n{texts[1]}",
        82: rewrapped,
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, texts):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (n, text, "en", ["a", "b", None][n % 3], len(text)) for n, text in texts.items()
    ]
    with_clashing_columns(local_table(spark, rows, SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = local_table(
        spark, [(n, int(n < 60)) for n in range(80)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(spark, data_dir, texts, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize_sized(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_sized", materialize_spy)
    encoded = corpus_pipeline.run(spark, data_dir)
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    assert [df.columns for df in stage_outputs[:4]] == [columns] * 4
    assert all(
        df.filter("n_chars != length(text)").isEmpty() for df in stage_outputs[:4]
    )
    filtered, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in df.collect()] for df in stage_outputs[:4]
    )

    assert dict(filtered) == {
        n: text for n, text in texts.items() if n not in range(60, 80)
    }
    assert dict(exact_deduped) | {80: texts[80]} == dict(filtered) | {
        81: texts[81].split("\n")[0]
    }
    assert sorted(dict(near_deduped)) == [*range(60), 81] and 80 not in dict(
        exact_deduped
    )
    word_counts = [
        sum(len(text.split()) for n, text in mixed if n % 3 == source)
        for source in range(3)
    ]
    assert [8 * count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5, 2, 1], rel=0.01
    )
    decoded = bpe.decode("token_ids", bpe.read_ranks(spark)).cast("string")
    assert sorted(encoded.select("doc_id", decoded).collect()) == sorted(mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, texts, name, stage
):
    rows = [(0, texts[0], None, None, None)] * 2 + [(None, texts[1], "en", "a", 1)]
    rows += [(None,) * 5, (90, None, "en", "a", 0), (91, "", "en", "a", 0)]
    docs = with_clashing_columns(local_table(spark, rows, SCHEMA))
    doc_ids = {row.doc_id for row in stage(spark, docs, data_dir).collect()}
    assert doc_ids == ({0, None} if name == "source_mix" else {0, None, 90, 91})
    assert stage(spark, docs.filter(F.lit(False)), data_dir).collect() == []
