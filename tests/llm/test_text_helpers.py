import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtlake.llm.batches import add_batch_columns
from courtlake.llm.corpus import deduplicate_documents, workspace
from courtlake.llm.memo import MAX_CHUNK_BYTES, ChunkCache
from courtlake.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from courtlake.llm.spans import Spans
from courtlake.llm.tokens import BpeEncoder, PieceEncoder, get_vocabulary_path
from courtlake.llm.words import ALPHANUMERIC, NON_BLANK, Words
from courtlake.runtime import path_exists
from tests.llm import corpora

FRAGMENTS = [
    *"aAbé1_-.,' \t\n\r\v\x00\x1c\x85  　東😀",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


def to_binary_array(strings):
    return pa.array([text.encode() for text in strings], pa.binary())


def encode_strings(encoder, strings):
    ids, lengths = encoder.encode(to_binary_array(strings))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]


@given(texts, st.booleans(), st.booleans())
def test_word_splitting_matches_reference_regex(strings, alphanumeric, lower):
    pattern = corpora.ALPHANUMERIC if alphanumeric else corpora.NON_BLANK
    expected = [corpora.words_of(text, pattern, lower) for text in strings]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    words = Words(
        to_binary_array(strings), ALPHANUMERIC if alphanumeric else NON_BLANK, lower
    )
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == flat_words
    for codes in (words.hashes(), words.symbols()):
        assert (
            len(set(zip(flat_words, codes))) == len(set(flat_words)) == len(set(codes))
        )


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*Spans.merged(rows, starts, starts + lengths)))
    covered = {
        (row, pos) for row, start, size in spans for pos in range(start, start + size)
    }
    assert [(row, pos) for row, *span in merged for pos in range(*span)] == sorted(
        covered
    )
    assert not any((row, end) in covered for row, _, end in merged)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_cached_bpe_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("courtlake.llm.tokens.MEMO_ENTRIES", 100)
    encoder = BpeEncoder(get_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))

    @settings(max_examples=400, deadline=None)
    @given(texts)
    def assert_encodings_match(strings):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in strings
        ]
        assert encode_strings(encoder, strings) == expected

    assert_encodings_match()


def test_special_tokens_can_be_encoded_as_plain_text():
    path = get_vocabulary_path(BYTE_VOCABULARY)
    assert encode_strings(BpeEncoder(path), ["<|endoftext|>"]) == [[50256]]
    assert (
        50256
        not in encode_strings(
            BpeEncoder(path, special_as_text=True), ["<|endoftext|>"]
        )[0]
    )


def test_cached_piece_encoder_matches_sentencepiece():
    encoder = PieceEncoder(get_vocabulary_path(PIECE_VOCABULARY))
    processor = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(PIECE_VOCABULARY))
    )

    @settings(max_examples=300, deadline=None)
    @given(texts)
    def assert_encodings_match(strings):
        prefixed = [text and f" {text}" for text in strings]
        assert encode_strings(encoder, prefixed) == [
            processor.encode(text) for text in strings
        ]

    assert_encodings_match()


def test_deduplicate_documents_keeps_max_text_per_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    docs = spark.createDataFrame(
        [*rows, (3, "d", 6)], "doc_id bigint, text string, count int"
    )
    assert sorted(deduplicate_documents(docs).collect()) == [
        (1, "b", 2),
        (2, None, 4),
        (3, "d", 6),
    ]


def test_add_batch_columns_replaces_only_colliding_columns(spark):
    docs = spark.sql(
        "SELECT 'ab' AS text, 1 AS Size, 2 AS size, map(1, 2) AS `a.b`, NULL AS void"
    )
    result = add_batch_columns(
        docs, lambda batch: [pc.binary_length(batch["text"])], "size int"
    )
    assert result.first().asDict() == {
        "text": "ab",
        "a.b": {1: 2},
        "void": None,
        "size": 2,
    }


def test_workspace_removes_staged_tables_and_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with workspace(spark) as stage:
        files = stage(spark.range(3)).inputFiles()
        assert path_exists(spark, files[0])
    assert not path_exists(spark, files[0])
    assert spark.conf.getAll == original_conf


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "courtlake.llm.memo.hash_pairs", lambda left, _: np.zeros_like(left)
    )
    max_size_chunk = b"x" * MAX_CHUNK_BYTES
    cache = ChunkCache(10)
    ids = np.arange(5, dtype="<u4")
    cache.add(
        pa.array([b"a", max_size_chunk + b"y", max_size_chunk], pa.large_binary()),
        ids,
        np.array([1, 2, 2]),
    )
    lookup_keys = pa.array(
        [max_size_chunk, b"a\x00", b"b", max_size_chunk + b"y", b"a"], pa.large_binary()
    )
    assert [part.tolist() for part in cache.get(lookup_keys)] == [
        [3, 4, 0],
        [2, 0, 0, 0, 1],
    ]
