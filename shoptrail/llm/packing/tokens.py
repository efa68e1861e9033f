"""Batch tokenization, with token ids stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import string
from collections.abc import Iterable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.batches import lengths_to_offsets, release_memory, split_words

ID_BYTES = 4

_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXTS = [
    "One  Word, another\tWORD?!\nIt's 12,5% (naïve)... Größe; <|endoftext|> x",
    " a ",
    "",
]
# Latin, Greek, Cyrillic and Armenian letters, none of which combines with adjacent characters.
_LETTERS = [char for char in map(chr, range(0x590)) if char.isalpha()]
_PIECE_BATCH_SIZE = 512
_NUM_GROUPS = 8


class Encoder:
    """Tokenizer wrapper that encodes each distinct word only once when it is safe to do so.

    This requires a tokenizer that drops whitespace, ignores case and splits trailing punctuation
    from words. Compatibility is checked on a few probe texts; other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._plain_letters()
        expected_ids = [self._ids(probe).tobytes() for probe in _PROBE_TEXTS]
        self._by_word = self._from_words([pa.array(_PROBE_TEXTS)]) == expected_ids

    def encode(self, chunks: Iterable[pa.Array]) -> list[bytes]:
        """Return the token ids for each text in `chunks`, without adding special tokens."""
        if self._by_word:
            return self._from_words(chunks)
        return [
            self._ids(text).tobytes() for texts in chunks for text in texts.to_pylist()
        ]

    def _ids(self, text: str) -> np.ndarray:
        # A single-text batch skips offset tracking and stays on the task's own core.
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _plain_letters(self) -> dict[int, str]:
        """Map each letter that the normalizer leaves unchanged to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        unchanged = (
            char for char in _LETTERS if normalizer.normalize_str(char) == char
        )
        pre_tokenized = {
            ord(char): pre_tokenizer.pre_tokenize_str(char) for char in unchanged
        }
        return {
            code_point: splits[0][0]
            for code_point, splits in pre_tokenized.items()
            if len(splits) == 1
        }

    def _from_words(self, chunks: Iterable[pa.Array]) -> list[bytes]:
        word_chunks = [split_words(texts) for texts in chunks]
        if not word_chunks:
            return []
        ids_by_word = self._from_vocabulary(
            pa.concat_arrays([words.vocabulary for words in word_chunks])
        )
        release_memory()

        encoded, offset = [], 0
        for words in word_chunks:
            chunk_token_ids = ids_by_word.slice(offset, len(words.vocabulary))
            encoded += _concat_binary_ranges(
                chunk_token_ids.take(words.codes), words.bounds
            ).to_pylist()
            offset += len(words.vocabulary)
        return encoded

    def _from_vocabulary(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are grouped by length to keep hash tables small."""
        group_ids = (
            pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
            % _NUM_GROUPS
        )
        parts = []
        for group_id in np.unique(group_ids):
            pieces = _split_trailing_punctuation(
                words.filter(group_ids == group_id)
            ).dictionary_encode()
            ids_by_piece = self._from_pieces(pieces.dictionary).take(pieces.indices)
            parts.append(
                _concat_binary_ranges(ids_by_piece, np.arange(0, len(pieces) + 1, 2))
            )
            release_memory()
        return _restore_order(parts, group_ids.astype(np.uint8))

    def _from_pieces(self, pieces: pa.Array) -> pa.Array:
        letters = "".join(map(chr, self._spelling))
        is_letter_run = pc.equal(pc.utf8_ltrim(pieces, letters), "")
        letter_runs = pieces.filter(is_letter_run)
        other_pieces = pieces.filter(pc.invert(is_letter_run))
        parts = [
            pa.array(
                (self._ids(piece.as_py()).tobytes() for piece in other_pieces),
                pa.binary(),
            )
        ]
        for start in range(0, len(letter_runs), _PIECE_BATCH_SIZE):
            parts.append(
                self._from_letter_runs(letter_runs.slice(start, _PIECE_BATCH_SIZE))
            )
        return _restore_order(parts, is_letter_run.to_numpy(zero_copy_only=False))

    def _from_letter_runs(self, letter_runs: pa.Array) -> pa.Array:
        """Call the model directly on letter runs that need no normalization or splitting."""
        pre_tokenized = " ".join(letter_runs.to_numpy(zero_copy_only=False)).translate(
            self._spelling
        )
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokenized.split(" ")))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), "<u4")
        return _array_from_buffer(
            ids, ID_BYTES * lengths_to_offsets(list(map(len, tokens))), pa.binary()
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its ASCII-lowercased letters and its trailing punctuation.

    A word of any other form is returned unchanged, followed by an empty string.
    """
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    # The dotted capital I is the only letter whose lowercase form ends in a combining mark.
    is_splittable = pc.and_not(pc.utf8_is_alpha(stripped), pc.ends_with(stripped, "İ"))
    word_lengths = pc.binary_length(words).to_numpy()
    prefix_lengths = pc.binary_length(
        pc.if_else(is_splittable, stripped, words)
    ).to_numpy()
    offsets = lengths_to_offsets(
        np.column_stack([prefix_lengths, word_lengths - prefix_lengths]).ravel()
    )
    return _array_from_buffer(
        pc.if_else(is_splittable, pc.ascii_lower(words), words).buffers()[2],
        offsets,
        pa.string(),
    )


def _restore_order(parts: list[pa.Array], group_ids: np.ndarray) -> pa.Array:
    """Merge per-group binary arrays back into the original row order given by `group_ids`."""
    indices = np.empty(len(group_ids), np.int32)
    indices[np.argsort(group_ids, kind="stable")] = np.arange(
        len(group_ids), dtype=np.int32
    )
    return pa.chunked_array(parts, pa.binary()).combine_chunks().take(indices)


def _concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate binary values between consecutive `bounds`. Requires a fresh, unsliced array."""
    _, offsets, data = values.buffers()
    return _array_from_buffer(
        data, np.frombuffer(offsets, np.int32)[bounds], pa.binary()
    )


def _array_from_buffer(
    data: pa.Buffer | np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build an Arrow array from a data buffer and value offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)
