import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import unpack_ids

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, n_words string"
ITEMS_SCHEMA = "item_id bigint, text string"


def random_text(seed, num_words):
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = "ka mi to ra ne su lo vi da pe".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def write_corpus(spark, corpus_dir, texts, items):
    rows = [
        (doc_id, text, "ka", len(text or ""), "mine", None) for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path, tokenize):
    passage = random_text("passage", 60)
    question = random_text("question", 15)
    texts = {
        1: random_text(1, 3000),
        2: f"{random_text(2, 100)}\n{passage}",
        3: f"{passage}\n{random_text(3, 100)}",
        4: random_text(1, 3000),
        5: random_text(1, 2900),
        6: f"{random_text(6, 100)} {question}",
        7: "zxq jjw fgh",
        8: None,
        9: "",
        10: passage,
    }
    invalid_id_rows = [(2, texts[2]), (None, random_text(11, 50))]
    write_corpus(spark, tmp_path, [*texts.items(), *invalid_id_rows], [(1, question)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs = docs.withColumn("lang", F.when(docs.doc_id != 7, docs.lang))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert ids_by_stage == [
        {1, 2, 3, 4, 5, 6, 10, None},
        {1, 2, 3, 6, 10},
        {1, 2, 3, 6},
        {1, 2, 3},
    ]
    expected = {1: texts[1], 2: texts[2], 3: random_text(3, 100)}
    assert sorted(docs.collect()) == [
        (n, t, "ka", len(t), "mine", None) for n, t in expected.items()
    ]

    segments = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    )
    for doc_id, text in expected.items():
        ids = [
            n for row in segments if row.doc_id == doc_id for n in unpack_ids(row.ids)
        ]
        assert ids == [*tokenize(text), 0]


def test_run_deduplicates_before_packing(spark, tmp_path):
    write_corpus(
        spark, tmp_path, [(8, random_text(0, 50)), (7, random_text(0, 50))], []
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [7]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
