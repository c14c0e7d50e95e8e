"""Corpus tokenization using a vocabulary file from the `tokenizers` library."""

import os
import re
import struct
from collections.abc import Sequence
from copy import copy
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firstlight.llm.words import unflatten_bytes, flatten_bytes

END_ID = 2
REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 40
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Covers every type of boundary at which texts are split.
PROBE_TEXT = "It's 2024,  café.\nÉtude:\n\n  next\tline?! x_y (end) \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the TOKENIZER_DIR env var)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching tokenizer wrapper that returns the same ids but encodes each distinct word once.

    Texts are split into pieces at word, punctuation and line boundaries. Standard byte-level and
    word-level BPE tokenizers also split there, so concatenating the ids of the pieces gives the ids
    of the full text. Tokenizers that merge across these boundaries are rejected. Special token
    strings are encoded as ordinary text, so documents cannot inject special tokens.

    Only the vocabulary file is broadcast. Each worker stores its cache in the broadcast value, so
    the cache is reused across tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": definition, "known": {}}
        )
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        if copy(self).encode(pa.array([PROBE_TEXT]))[0].tolist() != self._encode_whole(
            PROBE_TEXT
        ):
            raise ValueError(
                f"the tokenizer in {path} merges across words or line breaks"
            )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `eos_id` to each text if given."""
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        piece_offsets = _find_piece_bounds(data, text_offsets)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        encoded_pieces = self._recall(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_offsets = flatten_bytes(
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
        )
        ids = id_bytes.view(self.dtype)
        offsets = (
            id_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _recall(self, pieces: Sequence[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED_PIECES:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            oldest_entries = dict(islice(self._known.items(), REMEMBERED_PIECES // 2))
            self._known = self._per_worker.value["known"] = oldest_entries
        cached_ids = map(self._known.get, pieces)
        return [
            self._learn(piece) if ids is None else ids
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _learn(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if LATIN_WORD_PATTERN.fullmatch(text):
            # A single word can skip pre-tokenization, which takes twice as long as the BPE merges.
            ids = [token.id for token in self._merge(text.translate(self._spelling))]
        else:
            ids = self._encode_whole(text)
        packed = struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            self._known[piece] = packed
        return packed

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._per_worker.value
        if "tokenizer" not in state:
            tokenizer = state["tokenizer"] = Tokenizer.from_str(state["definition"])
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return state["tokenizer"]

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return self._per_worker.value["known"]

    @cached_property
    def _merge(self):
        return self._tokenizer.model.tokenize

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from a leading space or Latin letter to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            parts = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            return "".join(part for part, _ in parts)

        return [pre_tokenize(f"{chr(code)}a").removesuffix("a") for code in range(256)]


def _find_piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits before a space that directly precedes a word, on both sides of a newline that does, and
    between a word and a trailing period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    separators = separators[
        _build_byte_mask(rb"[^\x00-\x20\xC2\xE1\xE2\xE3]")[data[separators + 1]]
    ]
    separators = separators[~is_boundary[separators + 1]]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True

    punctuation = np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2
    last_byte = data[punctuation - 1]
    second_last_byte = data[punctuation - 2]
    is_accented = (second_last_byte == 0xC3) & _build_byte_mask(rb"[^\x97\xB7]")[
        last_byte
    ]
    is_boundary[
        punctuation[_build_byte_mask(rb"[A-Za-z]")[last_byte] | is_accented]
    ] = True
    return np.flatnonzero(is_boundary)


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(b"".join(re.findall(pattern, bytes(range(256)))))] = True
    return mask
