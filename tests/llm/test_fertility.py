import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtlake.llm import queries
from courtlake.llm.corpus import read_table
from courtlake.llm.fertility import evaluate_quality
from courtlake.llm.tokens import PieceEncoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words_of,
)

ENGLISH = """the of and to in is that for with house water people small river morning garden walked
    green under letter window quietly because friend station evening brought children""".split()
RUSSIAN = "дом вода люди река утро сад окно друг вечер дети письмо тихо потому зелёный под".split()


@pytest.fixture
def judge(encoder):
    piece_encoder = PieceEncoder(get_vocabulary_path(queries.PIECE_VOCABULARY))
    return lambda docs: evaluate_quality(docs, piece_encoder, encoder)


def sentences(words, seed):
    return " ".join(random.Random(seed).choices(words, k=150))


def test_counts_match_their_definitions(spark, judge):
    repeated_phrase = random_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 10 * n, vocabulary=2) for n in range(12)),
    ]
    texts += ["a\n \na\n \na\r\n\n#*$%&|<>@\na"]
    texts += [
        f"{repeated_phrase} {random_text(2, n)} {repeated_phrase}" for n in (37, 38)
    ]
    texts += [random_text(3, 19), random_text(3, 20), random_text(3, 20)]
    results = collect_by_id(
        judge(documents(spark, texts).withColumn("kept", F.lit("x")))
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(8)
        }
        row = results[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (
            len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        )
        assert row.kept in (True, False) and not (row.kept and row.base_failed)


def test_metrics_match_reference_tokenizers(spark, judge, tokenize):
    text = " Plain words, plain words and ᚠᚢᚦ"
    processor = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(queries.PIECE_VOCABULARY))
    )
    ids = processor.encode(text[1:])
    probabilities = [count / len(ids) for count in Counter(ids).values()]
    row = judge(documents(spark, [text])).first()
    assert row.peers == row.script == "LATIN"
    assert row.chars_per_piece == len(text) / len(ids)
    assert row.chars_per_token == len(text) / len(tokenize(text))
    assert row.byte_fallback_share == 9 / len(ids)
    assert row.token_entropy == pytest.approx(-sum(p * log2(p) for p in probabilities))


def test_per_language_bands_reject_outliers(spark, judge):
    rng = random.Random(0)
    # Synthetic outliers: hex dump, private-use character, three-word vocabulary, horizontal rules.
    outliers = {
        "short_tokens": " ".join(rng.randbytes(4).hex() for _ in range(150)),
        "byte_fallback": sentences([f"{word}\U000f0000" for word in ENGLISH], 0),
        "low_entropy": sentences(["house", "water", "river"], 0),
        "long_tokens": sentences(["-" * 64 * length for length in range(4, 12)], 0),
    }
    rows = [(n, sentences(ENGLISH, n), "en") for n in range(20)]
    rows += [(n, sentences(RUSSIAN, n), None) for n in range(20, 25)]
    rows += [(-1 - n, text, "en") for n, text in enumerate(outliers.values())]
    results = collect_by_id(
        judge(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    )
    assert all(results[n].kept for n in range(25)) and results[20].peers == "CYRILLIC"
    for n, reason in enumerate(outliers):
        assert reason in results[-1 - n].outside_bands
        assert not results[-1 - n].base_failed and not results[-1 - n].kept


def test_rejects_low_entropy_document_without_peers(spark, judge):
    horizontal_rules = sentences(["-" * 64 * length for length in range(4, 12)], 0)
    assert judge(documents(spark, [horizontal_rules])).first().outside_bands == [
        "low_entropy"
    ]


def test_returns_one_verdict_per_input_row(spark, judge):
    docs = spark.createDataFrame([(None, None)] * 2, "doc_id int, text string")
    verdicts = judge(docs).select("doc_id", "script", "chars_per_token", "kept")
    assert verdicts.collect() == [(None, "NONE", 0.0, False)] * 2
    assert judge(documents(spark, [])).collect() == []


def test_bands_keep_documents_labelled_high_quality(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    high_quality = read_table(spark, corpus_dir, "labels").filter("quality = 1")
    verdicts = (
        queries.quality_verdicts(spark, corpus_dir)
        .filter("NOT base_failed")
        .join(high_quality, "doc_id")
    )
    assert verdicts.selectExpr("avg(int(kept))").first()[0] >= 0.99
