"""Queries that run each operator on a corpus folder and report per-document metrics and checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.corpus import in_fold, read_table
from courtlake.llm.decontamination import find_contamination
from courtlake.llm.fertility import evaluate_quality
from courtlake.llm.jaccard_join import near_duplicate_components
from courtlake.llm.language_id import identify_language, train_filters
from courtlake.llm.license_templates import LICENSES
from courtlake.llm.licenses import scan_licenses
from courtlake.llm.lm_scoring import score_documents
from courtlake.llm.packing import split_into_pieces, pack
from courtlake.llm.substring_dedup import remove_repeated_passages
from courtlake.llm.token_store import read_token_store, write_token_store
from courtlake.llm.tokens import BpeEncoder, PieceEncoder, get_vocabulary_path
from courtlake.runtime import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKED_END_ID = 0
STORED_END_ID = 2
# The license report counts occurrences of these three names separately from other matches.
BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions = identify_language(docs, train_filters(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    encoder = BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY))
    pieces = split_into_pieces(
        read_table(spark, corpus_dir, "documents"), encoder, PACKED_END_ID
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read them back and checksum their ids."""
    store_path = new_scratch_path(spark, "tokens")
    encoder = BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY))
    write_token_store(
        read_table(spark, corpus_dir, "documents"), store_path, encoder, STORED_END_ID
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log-probability, holding out a fifth of the documents from training."""
    return score_documents(
        read_table(spark, corpus_dir, "documents"), held_out=in_fold(1, 5)
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_components(read_table(spark, corpus_dir, "documents"))


def license_mentions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license matches. `score` is the highest similarity, or 0 if none."""
    base_templates = [
        i for i, template in enumerate(LICENSES) if template.text in BASE_LICENSE_NAMES
    ]
    matches = F.col("licenses")
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(base_templates)
    )
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels(matches["label"]).alias("labels"),
        F.zeroifnull(F.array_max(matches["similarity"])).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a hash of the matched item ids."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, then the underlying metrics."""
    quality_df = evaluate_quality(
        read_table(spark, corpus_dir, "documents"),
        PieceEncoder(get_vocabulary_path(PIECE_VOCABULARY)),
        BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY)),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
