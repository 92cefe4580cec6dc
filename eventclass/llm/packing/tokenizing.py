"""Byte-level BPE tokenisation with a word cache, so the tokenizer only runs on cache misses."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 64
_SPACE = 0x20


@functools.cache
def encoder_for(path: str) -> "WordEncoder":
    """Return the encoder for a tokenizer file, cached for the lifetime of the worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(Tokenizer.from_file(path))


class WordEncoder:
    """Produces the same token ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across a space that follows a non-whitespace character, so texts can safely be split
    into words there. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                t.content.isascii()
                and " " not in t.content
                and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )
        # The vocabulary represents each byte as one character.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian uint32."""
        if not self._by_word:
            return self._encode_each(texts).to_pylist()
        words, text_offsets = _split_into_words(texts)
        # Cached words get the lowest dictionary codes, so the remaining entries are cache misses.
        num_cached = len(self._known_words)
        encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        codes = encoded.indices[num_cached:]
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(encoded.dictionary[num_cached:])]
        )
        if num_cached < _WORD_CACHE_SIZE:
            is_repeated = (
                np.bincount(encoded.indices.to_numpy(), minlength=len(ids)) > 1
            )
            is_repeated[:num_cached] = True
            should_cache = is_repeated & (
                pc.binary_length(encoded.dictionary).to_numpy()
                <= _MAX_CACHED_WORD_LENGTH
            )
            self._known_words, self._known_ids = encoded.dictionary.filter(
                should_cache
            ), ids.filter(should_cache)
        return pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, ids.take(codes)), b""
        ).to_pylist()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those that are safe to concatenate and splitting the result by byte length."""
        data, offsets = _to_buffers(words)
        batchable = (data[offsets[:-1]] == _SPACE) & _ends_non_whitespace_char(data)[
            offsets[1:] - 1
        ]
        data, offsets = _to_buffers(words.filter(batchable))
        batches = _from_buffers(
            pa.string(), data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        ids, _ = _to_buffers(self._encode_each(batches))
        id_offsets = np.searchsorted(
            self._token_bytes[ids.view(ID_TYPE)].cumsum(), offsets, "right"
        )
        parts = [
            _from_buffers(pa.binary(), ids, id_offsets * ID_TYPE.itemsize),
            self._encode_each(words.filter(~batchable)),
        ]
        return pa.concat_arrays(parts).take(
            np.where(
                batchable, batchable.cumsum(), batchable.sum() + (~batchable).cumsum()
            )
            - 1
        )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of an Arrow string or binary array and its 0-based offsets, including the end offset."""
    _, offsets_buffer, data_buffer = values.buffers()
    if not len(values) or not data_buffer:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int32)
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    dtype: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Flag bytes that end a known non-whitespace character: printable ASCII, or a two-byte character from U+00C0 up."""
    mask = (data > _SPACE) & (data < 0x7F)
    mask[1:] |= data[:-1] >= 0xC3
    return mask


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of ``texts``, with leading spaces, and the list offsets that delimit each text's words."""
    data, offsets = _to_buffers(texts.cast(pa.string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ends_non_whitespace_char(data)[:-1] & (data[1:] == _SPACE)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _from_buffers(pa.string(), data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )
