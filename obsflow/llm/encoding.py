"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each distinct piece of text.

A byte-level BPE never merges across pre-tokenizer boundaries. Splitting texts at guaranteed boundaries therefore
gives the same ids as encoding them whole, and most of the resulting pieces are words that are already cached. All
other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CACHE_BYTES = 40 * 2**20
_PIECES_PER_TEXT = 256
_TEXT_BATCH_SIZE = 256
# UTF-8 lead bytes of non-ASCII characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Per-task tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, tokenizer_json: str, id_dtype: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_dtype)
        self._end_id = end_id
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level_bpe(config) else None
        )
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            _WHITESPACE_LEAD_BYTES
            + [t["content"].encode()[0] for t in config["added_tokens"]]
        ] = False
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null UTF-8 texts, appending ``end_id`` to each. Return the concatenated ids and per-text counts."""
        ids, end_offsets = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_by_piece(texts)
        )
        return (
            np.insert(ids, end_offsets, self._end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        ids, counts = [np.empty(0, self._id_type)], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = (
                texts.slice(start, _TEXT_BATCH_SIZE).cast(pa.large_string()).to_pylist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), self._id_type))
            counts += map(len, encoded)
        return np.concatenate(ids), np.cumsum(counts, dtype=np.int64)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = _flatten_strings(texts)
        is_split = self._word_starts(text_bytes)
        before, after = text_bytes[:-1], text_bytes[1:]
        is_split[1:-1] |= (
            (before >= ord("a"))
            & (before <= ord("z"))
            & ((after == ord(".")) | (after == ord(",")))
        )
        is_split[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split)
        pieces = _unflatten_strings(text_bytes, piece_offsets).dictionary_encode()
        encoded, encoded_offsets = _flatten_strings(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            encoded.view(self._id_type),
            encoded_offsets[np.searchsorted(piece_offsets, text_offsets[1:])]
            // self._id_type.itemsize,
        )

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of spaces not followed by whitespace or an added token. These never merge with earlier text."""
        return np.append(
            (text_bytes[:-1] == ord(" ")) & self._begins_word[text_bytes[1:]],
            [False] * min(len(text_bytes) + 1, 2),
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, encoding and caching any misses. ``pieces`` must be distinct."""
        if self._pieces.nbytes + self._piece_ids.nbytes > _CACHE_BYTES:
            self._pieces = self._piece_ids = pa.array([], pa.large_binary())
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(cache_misses)]
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        return self._piece_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating them at word starts to reduce per-text overhead, then split the ids by piece."""
        text_bytes, offsets = _flatten_strings(pieces)
        can_concat = self._word_starts(text_bytes)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        can_concat[::_PIECES_PER_TEXT] = False
        ids, _ = self._encode_whole(
            _unflatten_strings(text_bytes, offsets[~can_concat])
        )
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return _unflatten_strings(ids, token_offsets * self._id_type.itemsize)


def smallest_id_dtype(tokenizer_json: str, end_id: int) -> str:
    """Return the smaller of the little-endian NumPy dtypes uint16 and uint32 that fits every token id."""
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return "<u2" if max_id < 2**16 else "<u4"


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE that splits into words and preserves the text byte for byte."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    crosses_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search("[ .,]", token["content"])
        for token in config["added_tokens"]
    )
    return model["vocab"].keys() >= set(ByteLevel.alphabet()) and not (
        alters_text or alters_tokens or crosses_boundaries
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = (
        strings := strings.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and byte offsets. Inverse of ``_flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
