"""Batch tokenization of texts into token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.words import counts_to_offsets, utf8_bytes

# When the cache exceeds either limit, evict its newer half, since frequent words tend to be cached early.
_MAX_KNOWN_FRAGMENTS = 400_000
_MAX_KNOWN_BYTES = 16 * 2**20

_FRAGMENTS_PER_CALL = 256


class BatchTokenizer:
    """Caching tokenizer that produces the same ids as ``tokenizers``, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each fragment's token ids
    are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_at_word_boundaries(self._tokenizer)
            else None
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = utf8_bytes(texts)
        is_boundary = _is_word_end(data)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = _to_string_array(data, fragment_offsets).dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)],
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each fragment, encoding and caching any misses.

        The hash table is built on the batch side, as one over all cached fragments would take many times their size.
        """
        cache_size = len(self._known)
        while (
            cache_size > _MAX_KNOWN_FRAGMENTS
            or self._known[:cache_size].nbytes > _MAX_KNOWN_BYTES
        ):
            cache_size //= 2
        batch_indices = (
            pc.index_in(self._known[:cache_size], distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = cache_size + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known[:cache_size], misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:cache_size], self._encode_fragments(misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        """Encode fragments that join at a word boundary in one call, then split the ids using token byte lengths."""
        data, offsets = utf8_bytes(fragments)
        is_chunk_boundary = ~_is_word_end(data)[offsets]
        is_chunk_boundary[::_FRAGMENTS_PER_CALL] = True
        ids, _ = self._encode_whole(_to_string_array(data, offsets[is_chunk_boundary]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text.as_py()], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), counts_to_offsets(
            np.array([*map(len, ids)], np.int64)
        )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses GPT-2 pre-tokenization and its tokens cover each input byte exactly once."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    return (
        pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or model.dropout)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character guaranteed not to be whitespace.

    In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    """
    separator_indices = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    third_last_byte = data[separator_indices - 3]
    mask = np.zeros(len(data) + 1, bool)
    mask[separator_indices] = (
        (data[separator_indices - 1] > 0x20)
        & (data[separator_indices - 2] != 0xC2)
        & ((third_last_byte < 0xE1) | (third_last_byte > 0xE3))
    )
    return mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
