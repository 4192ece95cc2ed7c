"""Score documents with a log-bilinear language model trained on the corpus itself.

The model predicts symbols. Each broadcast token has its own symbol, while rare tokens share one
symbol per suffix bucket. Within a symbol, a token's probability is proportional to its smoothed
count in the training set. The vocabulary is therefore unbounded and stays in a Spark table, and
the model grows with it only up to the broadcast limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from courtlake.llm.batches import (
    BYTES_PER_BATCH,
    to_list_array,
    map_batches,
    map_tasks,
    broadcast_model,
    text_bytes,
)
from courtlake.llm.corpus import deduplicate_documents, workspace
from courtlake.llm.log_bilinear import (
    CONTEXT,
    START,
    SYMBOLS,
    LogBilinear,
    network_size,
)
from courtlake.llm.words import Words
from courtlake.operators.lookup import estimate_total_bytes
from courtlake.runtime import checkpoint, session_settings

SMOOTHING = 0.5
# Each task trains on its own partition. Weights are averaged this many times in the single epoch.
AVERAGING_ROUNDS = 4
# Broadcast short tokens with at least this frequency: at most 500,000 tokens of up to 32 bytes,
# each with 256 bytes of model state. Counts for the remaining tokens come from a join, where they
# are too rare to cause key skew.
MIN_BROADCAST_FREQUENCY = 2e-6
MAX_BROADCAST_TOKEN_BYTES = 32

_SUFFIX_BUCKETS = 1021
_END_OF_TEXT = b" "
_MODELS_PER_TASK = 16
_VOCABULARY_BYTES_PER_TASK = 8 * 2**20
_VECTORS_PER_ROW = 64
_DELTA_SCHEMA = "tokens bigint, places binary, changes binary"
# Default batches hold thousands of full texts, and the reader, Arrow and Python each keep a copy.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Parquet writers buffer a whole row group. Tokens rarely repeat here, so skip dictionary encoding.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class _Lexicon:
    """Frequent tokens with their counts and suffix buckets, ordered by symbol id."""

    tokens: pa.Array
    counts: np.ndarray
    endings: np.ndarray

    def read(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return tokens, symbol ids, counts (0 if not in the lexicon) and tokens per text."""
        tokens, suffix_buckets, lengths = _tokenize(texts)
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        symbols = np.where(
            indices < len(self.tokens), _SUFFIX_BUCKETS + indices, suffix_buckets
        )
        return tokens, symbols, np.append(self.counts, 0)[indices], lengths


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. A null
    text yields only the end token. Returns one row per document with:

    - `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`;
    - `base_score`, the log10 probability under a unigram model with add-half smoothing;
    - `score`, the log10 probability under the log-bilinear model, and its per-token `perplexity`.

    With no training rows, the model stays untrained. Its weights, and therefore `score`, vary
    slightly with partitioning. Input goes through `deduplicate_documents`; extra columns are
    ignored.
    """
    texts = deduplicate_documents(docs).select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_bytes(),
    )
    train_df = texts.filter("NOT held_out")
    with workspace(docs.sparkSession, **_SMALL_ROW_GROUP_OPTIONS) as stage:
        counts_df = map_batches(
            train_df.select("text"), _count_tokens, "token binary, n bigint"
        )
        with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
            vocabulary = stage(counts_df.groupBy("token").agg(F.expr("sum(n) AS n")))
        total_tokens, vocab_size = vocabulary.selectExpr(
            "zeroifnull(sum(n))", "count(*)"
        ).first()
        lexicon = _build_lexicon(vocabulary, total_tokens)
        model = _train(train_df, lexicon, _init_model(vocabulary, lexicon))
        with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
            scored = checkpoint(
                _add_rare_tokens(stage(_score(texts, lexicon, model)), vocabulary)
            )
    log_denominator = log10(total_tokens + SMOOTHING * (vocab_size + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (F.col("of_counts") - F.col("n_tokens") * log_denominator).alias("base_score"),
        F.expr("of_counts + of_symbols AS score"),
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return tokens, their suffix buckets (from the last two bytes) and tokens per text."""
    words = Words(texts, lower=True)
    data = np.frombuffer(words.data, np.uint8)
    second_last = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0)
    suffixes = np.append(
        second_last.astype(np.int64) << 8 | data[words.ends - 1], ord(_END_OF_TEXT)
    )
    tokens = pa.concat_arrays(
        [words.strings(), pa.array([_END_OF_TEXT], pa.large_binary())]
    )
    order = np.insert(np.arange(len(words)), words.offsets[1:], len(words))
    return tokens.take(order), suffixes[order] % _SUFFIX_BUCKETS, words.counts + 1


def _count_tokens(batch: pa.RecordBatch) -> list:
    return _tokenize(batch["text"])[0].value_counts().flatten()


def _build_contexts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = concat_ranges(0, lengths)
    lagged = [
        np.where(positions < n, START, np.roll(symbols, n))
        for n in range(1, CONTEXT + 1)
    ]
    return np.stack(lagged, axis=1)


def _build_lexicon(vocabulary: DataFrame, total_tokens: int) -> _Lexicon:
    is_frequent = F.col("n") >= total_tokens * MIN_BROADCAST_FREQUENCY
    frequent_df = vocabulary.filter(
        is_frequent & (F.length("token") <= MAX_BROADCAST_TOKEN_BYTES)
    )
    ranked = frequent_df.toArrow().sort_by(
        [("n", "descending"), ("token", "ascending")]
    )
    tokens = ranked["token"].cast(pa.large_binary()).combine_chunks()
    suffix_buckets = np.array(
        [int.from_bytes(token[-2:]) % _SUFFIX_BUCKETS for token in tokens.to_pylist()],
        int,
    )
    # Adjacent symbols share a class, so sort the top tokens by count and the rest by suffix bucket.
    is_top_token = np.arange(len(tokens)) < SYMBOLS - _SUFFIX_BUCKETS
    order = np.argsort(np.where(is_top_token, -1, suffix_buckets), kind="stable")
    return _Lexicon(
        tokens.take(order), ranked["n"].to_numpy()[order], suffix_buckets[order]
    )


def _init_model(vocabulary: DataFrame, lexicon: _Lexicon) -> LogBilinear:
    """Create an untrained model with one symbol family per suffix bucket.

    The most frequent tokens don't need shared suffix embeddings, so they form a separate family.
    """
    masses = _smoothed_symbol_counts(vocabulary, lexicon)
    families = np.resize(
        np.append(np.arange(_SUFFIX_BUCKETS), lexicon.endings), len(masses)
    )
    families[_SUFFIX_BUCKETS:SYMBOLS] = _SUFFIX_BUCKETS
    return LogBilinear(masses, families=families)


def _smoothed_symbol_counts(vocabulary: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Sum smoothed token counts per symbol, including one unseen token per suffix bucket."""
    suffix_bucket = F.expr(
        f"bigint(conv(hex(substring(token, -2)), 16, 10)) % {_SUFFIX_BUCKETS}"
    )
    masses = np.zeros(network_size(_SUFFIX_BUCKETS + len(lexicon.tokens)))
    masses[:_SUFFIX_BUCKETS] = SMOOTHING
    for symbol, mass in (
        vocabulary.groupBy(suffix_bucket).agg(F.sum(F.col("n") + SMOOTHING)).collect()
    ):
        masses[symbol] += mass
    lexicon_masses = lexicon.counts + SMOOTHING
    masses[_SUFFIX_BUCKETS : _SUFFIX_BUCKETS + len(lexicon_masses)] = lexicon_masses
    np.subtract.at(masses, lexicon.endings, lexicon_masses)
    return masses


def _train(texts: DataFrame, lexicon: _Lexicon, model: LogBilinear) -> LogBilinear:
    """Train for one epoch, split into shards, averaging weights across tasks after each shard."""
    num_partitions = texts.rdd.getNumPartitions()
    for shard_id in range(AVERAGING_ROUNDS):
        shard_df = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(AVERAGING_ROUNDS)) == shard_id
        )
        model_bc = broadcast_model(texts.sparkSession, (lexicon, model))
        num_tokens, deltas = _tree_aggregate_deltas(
            _train_replicas(shard_df, model_bc), num_partitions, model.state.shape
        )
        model_bc.destroy()
        if num_tokens:
            model.state += deltas / num_tokens
    return model


def _train_replicas(texts: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Train one replica per partition and return its token count and count-weighted state delta."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        lexicon, model = model_bc.value
        replica = LogBilinear(model.masses, model.state, model.families)
        num_tokens = 0
        for batch in batches:
            _, symbols, _, lengths = lexicon.read(batch["text"])
            rng = np.random.default_rng(abs(batch["doc_id"][0].as_py()))
            replica.train(_build_contexts(symbols, lengths), symbols, rng)
            num_tokens += len(symbols)
        yield from _serialize_deltas(
            num_tokens, (replica.state - model.state) * num_tokens
        )

    return map_tasks(texts, train_partition, _DELTA_SCHEMA)


def _tree_aggregate_deltas(
    deltas_df: DataFrame, count: int, shape: tuple
) -> tuple[int, np.ndarray]:
    """Sum the deltas of about `count` replicas, using tree aggregation to bound per-task fan-in."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return _serialize_deltas(*_sum_deltas(batches, shape))

    while count > 1:
        count = ceil(count / _MODELS_PER_TASK)
        deltas_df = map_tasks(
            deltas_df.repartition(count), sum_partition, _DELTA_SCHEMA
        )
    return _sum_deltas(deltas_df.toArrow().to_batches(), shape)


def _serialize_deltas(num_tokens: int, changes: np.ndarray) -> Iterator[tuple]:
    """Serialize the nonzero delta vectors into small rows, with the token count in the first."""
    changed_indices = np.flatnonzero(changes.any(axis=(0, 2)))
    chunks = np.split(
        changed_indices, range(_VECTORS_PER_ROW, len(changed_indices), _VECTORS_PER_ROW)
    )
    yield (
        [num_tokens] + [0] * (len(chunks) - 1),
        [indices.tobytes() for indices in chunks],
        [changes.take(indices, 1).tobytes() for indices in chunks],
    )


def _sum_deltas(
    batches: Iterator[pa.RecordBatch], shape: tuple
) -> tuple[int, np.ndarray]:
    num_tokens = 0
    deltas = np.zeros(shape, np.float32)
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        indices = np.frombuffer(chunk["places"], np.int64)
        values = np.frombuffer(chunk["changes"], np.float32)
        deltas[:, indices] += values.reshape(shape[0], len(indices), shape[2])
        num_tokens += chunk["tokens"]
    return num_tokens, deltas


def _score(texts: DataFrame, lexicon: _Lexicon, model: LogBilinear) -> DataFrame:
    """Sum the log10 score terms for each text, treating its `rare` tokens as unseen."""
    model_bc = broadcast_model(texts.sparkSession, (lexicon, model))

    def score_batch(batch: pa.RecordBatch) -> tuple:
        local_lexicon, local_model = model_bc.value
        tokens, symbols, counts, lengths = local_lexicon.read(batch["text"])
        log_probs = local_model.log_probabilities(
            _build_contexts(symbols, lengths), symbols
        ) / log(10)
        doc_indices = segment_ids(lengths)
        n_known = segment_sums(counts > 0, lengths_to_offsets(lengths))
        symbol_scores = np.bincount(
            doc_indices, log_probs - np.log10(local_model.masses[symbols])
        )
        count_scores = np.bincount(doc_indices, np.log10(counts + SMOOTHING))
        rare_tokens = to_list_array(tokens.filter(counts == 0), lengths - n_known)
        return (
            batch["doc_id"],
            batch["held_out"],
            lengths,
            n_known,
            symbol_scores,
            count_scores,
            rare_tokens,
        )

    schema = """
        doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        of_symbols double, of_counts double, rare array<binary>"""
    return map_batches(texts, score_batch, schema)


def _add_rare_tokens(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join rare tokens to the vocabulary and update the scores with their training counts.

    Vocabulary partitions are bounded in size, so a shuffle hash join can avoid sorting the tokens.
    """
    (vocab_bytes,) = vocabulary.agg(estimate_total_bytes(vocabulary.schema)).first()
    shuffle_partitions = int(
        scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, ceil(vocab_bytes / _VOCABULARY_BYTES_PER_TASK)
    )
    adjustments_df = (
        scored.selectExpr("explode(rare) AS token", "doc_id")
        .repartition(num_partitions, "token")
        .join(
            vocabulary.repartition(num_partitions, "token").hint("shuffle_hash"),
            "token",
        )
        # A document has about one token per partition, so partial sums would only widen the rows.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
    )
    return (
        scored.drop("rare")
        .join(adjustments_df, "doc_id", "left")
        .withColumn("n_known", F.expr("n_known + zeroifnull(known)"))
        .withColumn("of_counts", F.expr("of_counts + zeroifnull(gain)"))
        .drop("known", "gain")
    )
