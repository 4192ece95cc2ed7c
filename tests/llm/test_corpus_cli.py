from courtlake.llm.cli import END_OF_TEXT_ID, main
from tests.llm.corpora import documents, unpack_ids


def test_pack_reads_decontaminate_output(spark, tmp_path, tokenize):
    raw_dir = tmp_path / "raw"
    clean_dir = tmp_path / "clean"
    documents(spark, ["keep this", "a leak"]).write.parquet(
        f"{raw_dir}/documents.parquet"
    )
    spark.sql("SELECT 1 AS item_id, 'leak' AS text").write.parquet(
        f"{raw_dir}/benchmark.parquet"
    )
    main(["decontaminate", str(raw_dir), f"{clean_dir}/documents.parquet"])
    main(["pack", str(clean_dir), f"{tmp_path}/sequences"])
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert unpack_ids(sequence.ids) == [*tokenize("keep this"), END_OF_TEXT_ID]
