"""Wrappers for public tokenizers that encode once per distinct word instead of per occurrence.

In common vocabularies, no token spans a word and the whitespace, comma or period after it. Texts
can therefore be split at those boundaries and the chunks looked up in a bounded cache.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtlake.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from courtlake.llm.memo import ChunkCache

# A full cache uses about 70 MB per worker.
MEMO_ENTRIES = 700_000

_CHUNKS_PER_CALL = 512
_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_ASCII_SPACES = [space[0] for space in _SPACES if len(space) == 1]
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Encodes texts as token ids. It holds its vocabulary, so executors don't need the file."""

    def __init__(self, by_word: bool):
        self._by_word = by_word

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text lengths, appending any `eos_id` to each text."""
        chunks, chunk_offsets = _cut(texts, self._by_word)
        dict_encoded = chunks.dictionary_encode()
        distinct_ids, starts, sizes = self._look_up(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy().astype(np.int64)
        counts = sizes[indices]
        ids = distinct_ids[concat_ranges(starts[indices], counts)]
        lengths = segment_sums(counts, chunk_offsets)
        if eos_id is None:
            return ids, lengths
        return np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1

    @abstractmethod
    def _tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and the count per chunk."""

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(MEMO_ENTRIES)

    def _look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, offsets and lengths for distinct `chunks`, tokenizing cache misses."""
        ids, sizes = self._memo.get(chunks)
        starts = lengths_to_offsets(sizes)[:-1]
        misses = np.flatnonzero(sizes == 0)
        if not len(misses):
            return ids, starts, sizes
        uncached = chunks.take(misses)
        encoded = [
            self._tokenize([chunk.decode(errors="replace") for chunk in batch])
            for batch in batched(
                uncached.to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL
            )
        ]
        new_ids, new_sizes = map(np.concatenate, zip(*encoded))
        self._memo.add(uncached, new_ids, new_sizes)
        starts[misses], sizes[misses] = (
            len(ids) + lengths_to_offsets(new_sizes)[:-1],
            new_sizes,
        )
        return np.concatenate([ids, new_ids]), starts, sizes


class BpeEncoder(Encoder):
    """Encoder for a Hugging Face `tokenizers` JSON file. It does not add special tokens.

    A special token that appears literally in a text gets its id, unless `special_as_text` is set.
    Only plain byte-level vocabularies are applied word by word; others encode whole texts.
    """

    def __init__(self, path: Path | str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        super().__init__(by_word=_is_plain_byte_level(json.loads(self._definition)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        sizes = {id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()}
        for id_, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[id_] = len(added_token.content.encode())
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = [self._ids(chunk) for chunk in chunks]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        # The library is twice as fast on continuous text, so join chunks at safe token boundaries.
        groups = [[]]
        for chunk in chunks:
            if chunk[0] not in " \n":
                groups.append([])
            groups[-1].append(chunk)
            if chunk[-1].isspace():
                groups.append([])
        ids = np.concatenate([self._ids("".join(group)) for group in groups if group])
        chunk_starts = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_starts)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


class PieceEncoder(Encoder):
    """Encoder for a whitespace-preserving SentencePiece model, applied without a dummy prefix."""

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._definition)
        pieces = map(model.id_to_piece, range(len(model)))
        super().__init__(
            by_word=not any(re.search("[^▁]▁|[a-z][,.]", piece) for piece in pieces)
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask of byte-fallback tokens, indexed by id. Tab, LF and CR are excluded."""
        is_byte = np.array(
            [self._processor.is_byte(id_) for id_ in range(len(self._processor))]
        )
        is_byte[self._processor.encode("\t\n\r")] = False
        return is_byte

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Prepend a newline to absorb the dummy prefix, then strip the tokens of both.
        prefix_length = len(self._processor.encode("\n"))
        encoded = self._processor.encode(
            [f"\n{chunk}" for chunk in chunks], num_threads=1
        )
        token_ids = np.array(
            [id_ for ids in encoded for id_ in ids[prefix_length:]], "<u4"
        )
        return token_ids, np.array([len(ids) - prefix_length for ids in encoded])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_boundary = (
        token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(crosses_boundary)
    )


def _cut(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into chunks, and return the chunks and each text's offset into them."""
    data = b"".join(texts.to_pylist())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if by_word:
        is_boundary[_word_ends(np.frombuffer(data, np.uint8))] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, text_offsets)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and newlines after non-whitespace, and commas and periods after a-z."""
    tail = data[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    prev_two_bytes = data[spaces - 2].astype(np.uint16) << 8 | prev_byte
    follows_space = np.isin(prev_byte, _ASCII_SPACES) | np.isin(
        prev_two_bytes, _WIDE_SPACE_ENDINGS
    )
    punctuation = np.flatnonzero((tail == ord(",")) | (tail == ord("."))) + 2
    follows_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return np.concatenate([spaces[~follows_space], punctuation[follows_letter]])
