"""Tokenization with a ``tokenizers`` file, cached so that each worker encodes each distinct word once.

A byte-level BPE tokenizer never merges across the start of whitespace, or from a letter or digit into
punctuation. Texts are split at these boundaries, and only uncached chunks are sent to the tokenizer. This gives the
same ids as encoding each text whole, at a fraction of the cost. Other tokenizer types receive unsplit texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from phreatic.llm.resources import WorkerSingleton
from phreatic.llm.words import to_list_array, find_run_starts
from phreatic.session import configure

ID_TYPE = np.dtype("<i4")

_CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})
_REMEMBERED_BYTES = 32 * 2**20
_CHARACTERS_PER_CALL = 50_000
_WORDS_PER_TEXT = 64

# A word's only whitespace is one leading space or line feed, which byte-level tokens represent with these markers.
_WORD_PATTERN = r"^[ \n][^\p{Z}\p{C}]+$"
_WORD_START_MARKERS = ("Ġ", "Ċ")

# Byte class lookup tables for splitting. The second-to-last UTF-8 byte of every non-ASCII space is a space prefix.
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_SPACE_PREFIX = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Encoder:
    """Encodes batches of texts without adding the tokenizer's special tokens, and appends ``end_id`` to each."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # A task has one core. By default, the library starts one thread per machine core, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_WORD_START_MARKERS)
            ]
        ] = True
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        texts = texts.cast(pa.large_string())
        text_offsets = _get_offsets(texts)
        data = texts.buffers()[2]
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[
                text_offsets[0]
                + _find_split_points(
                    np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
                )
            ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        ).dictionary_encode()
        packed_ids = self._look_up(chunks.dictionary).take(chunks.indices)
        id_offsets = (
            _get_offsets(packed_ids)[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(packed_ids.buffers()[2], ID_TYPE, id_offsets[-1])
        return to_list_array(
            np.insert(ids, id_offsets[1:], self._end_id),
            id_offsets[:-1] + np.arange(len(texts)),
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks. The cache is an Arrow table, which is a fifth of a dict's size."""
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since frequent chunks tend to be cached early.
            self._known = self._known.slice(0, len(self._known) // 2)
        positions = pc.index_in(self._known["chunk"], chunks)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        is_word = (
            np.asarray(pc.match_substring_regex(chunks.take(misses), _WORD_PATTERN))
            & self._may_cut
        )
        words = misses[is_word]
        non_words = misses[~is_word]

        non_word_ids = pa.array(
            self._encode_each(chunks.take(non_words).to_pylist()), pa.large_binary()
        )
        new_indices = np.append(words, non_words)
        new_ids = pa.concat_arrays(
            [self._encode_words(chunks.take(words)), non_word_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([chunks.take(new_indices), new_ids], _CACHE_SCHEMA)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, new_indices))
        )

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        batch_ids = (
            np.cumsum(np.fromiter(map(len, texts), np.int64)) // _CHARACTERS_PER_CALL
        )
        for start, end in pairwise([*find_run_starts(batch_ids), len(texts)]):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start:end], add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words by concatenating them into longer texts, which reduces tokenizer time by a third."""
        offsets = _get_offsets(words)
        offsets = np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        texts = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), words.buffers()[2]
        )
        ids = b"".join(self._encode_each(texts.to_pylist()))
        word_starts = (
            np.flatnonzero(self._opens_word[np.frombuffer(ids, ID_TYPE)])
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(np.append(word_starts, len(ids))),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def create_worker_encoder(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> WorkerSingleton[Encoder]:
    """Create a per-worker :class:`Encoder` from a ``tokenizers`` JSON file on the driver."""
    return WorkerSingleton(
        configure(spark),
        Encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
    )


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 offsets where whitespace follows non-whitespace, or punctuation follows an ASCII letter or digit."""
    candidates = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION)[data[2:]]) + 2
    prev_bytes = data[candidates - 1]
    may_follow_space = _IS_SPACE[prev_bytes] | (
        (prev_bytes >= 0x80) & _IS_SPACE_PREFIX[data[candidates - 2]]
    )
    return candidates[
        np.where(
            _IS_SPACE[data[candidates]], ~may_follow_space, _IS_ALPHANUMERIC[prev_bytes]
        )
    ]


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer uses GPT-2 pre-tokenization and has no added token that splitting could affect."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (model.get("dropout") or model.get("unk_token"))
        and all(marker in model["vocab"] for marker in _WORD_START_MARKERS)
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
