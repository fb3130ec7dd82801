"""The corpus pipeline from end to end, on ordinary, odd and empty tables. All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, stats string, kept_id int"


def write(spark, folder, docs, benchmark, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def ordinary():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(500)]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    passage = prose(12)
    texts = [prose(rnd.randint(60, 120)) for _ in range(120)]
    junk = ["#$% 123 &&& | <> " * 20 for _ in range(60)]
    texts[7] = texts[3]
    texts[8] = f"{prose(40)} {passage} {prose(40)}"
    texts[9] = texts[9] + " password = hunter2hunter2"
    rows = [(i, text, "en", f"s{i % 2}", len(text), 1, "k", "x", 2) for i, text in enumerate(texts + junk)]
    labels = [(i, int(i < 120), 0) for i in range(180)]
    return rows, [("b", passage), (None, None)], labels


def test_every_stage_takes_effect(spark, tmp_path, ordinary):
    write(spark, tmp_path, *ordinary)
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {row.doc_id for row in mixed}
    assert ids <= set(range(120)) - {7, 8} and len(ids) > 60
    assert not any("hunter2hunter2" in row.text for row in mixed)


def test_stages_but_the_last_keep_the_columns(spark, tmp_path, ordinary):
    write(spark, tmp_path, *ordinary)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_odd_rows_and_empty_tables(spark, tmp_path):
    odd = [(1, None, None, None, None, None, None, None, None), (None, "", "en", "s", 0, 1, "k", "x", 2),
           (1, "word", "en", "s", 4, 1, "k", "x", 2), (1, "word", "en", "s", 4, 1, "k", "x", 2), (3, "w " * 30_000, "de", None, 1, 1, "k", "x", 2)]
    write(spark, tmp_path / "odd", odd, [("b", "word " * 9)], [(1, None, None), (None, 1, 1)])
    write(spark, tmp_path / "empty", [], [], [])
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()} <= {None, 1, 3}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
