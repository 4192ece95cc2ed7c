"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and `sf_dir`, the corpus directory containing
`documents.parquet` and `benchmark.parquet`. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.corpus import read_table, workspace
from courtlake.llm.decontamination import drop_contaminated
from courtlake.llm.jaccard_join import drop_near_duplicates
from courtlake.llm.language_id import drop_unknown_languages, train_filters
from courtlake.llm.packing import split_into_pieces, pack
from courtlake.llm.queries import BYTE_VOCABULARY, PACKED_END_ID
from courtlake.llm.substring_dedup import drop_repeated_passages
from courtlake.llm.tokens import BpeEncoder, get_vocabulary_path
from courtlake.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match none."""
    return drop_unknown_languages(docs, train_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents left empty."""
    return drop_repeated_passages(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = split_into_pieces(
        docs, BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY)), PACKED_END_ID
    )
    packed = pack(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    The final output is written to a new directory under `spark.checkpoint.dir`. Intermediate
    outputs are deleted.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "packed")
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
