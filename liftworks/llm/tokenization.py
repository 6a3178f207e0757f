"""Batch tokenization with a `tokenizers` file, encoding each distinct word in a batch only once."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from liftworks.llm.frames import bounded_slices

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 4_000
_MAX_CACHE_BYTES = 32_000_000


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    In byte-level BPE, a token never spans a word and the whitespace after it, or a letter and a
    following period or comma. Texts are split at those boundaries, the distinct pieces are encoded, and
    their ids are reassembled. Pieces from early batches are cached for later ones, up to a fixed
    size. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer.to_str()))
        self._remembered = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)
        # A byte-level vocabulary represents each byte as one character; added tokens are stored verbatim.
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = texts.cast(pa.string())
        if not self._can_cut or not pc.sum(pc.binary_length(texts)).as_py():
            return self._encode_each(texts)

        pieces, piece_offsets = _pre_tokenize(texts)
        dict_array = pieces.dictionary_encode()
        ids = self._recall_or_encode(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _recall_or_encode(self, pieces: pa.Array) -> pa.ListArray:
        cached_pieces, cached_ids = self._remembered
        # Dictionary entries are ordered by first occurrence, so the cached pieces come first.
        dict_array = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                cached_ids,
                self._encode_pieces(dict_array.dictionary[len(cached_pieces) :]),
            ]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = dict_array.dictionary, ids
        return ids.take(dict_array.indices[len(cached_pieces) :])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = bounded_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL)
        encoded = [
            pa.array(self._ids(texts[chunk].to_pylist()), _ID_LIST_TYPE)
            for chunk in chunks
        ]
        return pa.chunked_array(encoded, _ID_LIST_TYPE).combine_chunks()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating those that re-split at the same boundaries, which halves their cost."""
        is_joinable = pc.match_substring_regex(
            pieces, r"(?s)^[ \n].*[!-~\x{c0}-\x{7ff}]$"
        )
        words = pieces.filter(is_joinable)
        others = pieces.filter(pc.invert(is_joinable))
        sizes = pc.binary_length(words).to_numpy()
        joined_texts = (
            "".join(words[chunk].to_pylist())
            for chunk in bounded_slices(sizes, _BYTES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids([text])[0] for text in joined_texts),
            np.uint32,
        )
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        encoded = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)
        order = np.argsort(~is_joinable.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([encoded, self._encode_each(others)]).take(
            np.argsort(order)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _pre_tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into zero-copy pieces. Also return each text's first piece index, plus a final end offset."""
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    buffer = buffer[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(buffer, np.uint8)

    prev, curr = data[:-1], data[1:]
    # Bytes 0x21-0x7E and two-byte characters from U+00C0 onward are never whitespace.
    after_word = (prev > 0x20) & (prev < 0x7F)
    after_word[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = after_word & ((curr == ord(" ")) | (curr == ord("\n")))
    is_split[1:-1] |= after_letter & ((curr == ord(".")) | (curr == ord(",")))
    is_split[bounds] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    ), np.searchsorted(splits, bounds)
