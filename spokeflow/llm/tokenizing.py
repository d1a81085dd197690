"""Tokenize texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spokeflow.llm.batches import pack_bytes, pack_lists
from spokeflow.llm.frames import cache_per_worker, as_utf8_text, with_computed_columns
from spokeflow.llm.words import TRAILING_PUNCTUATION, WordCache, split_pieces
from spokeflow.storage.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SLICE_BYTES = 4 << 20
# Cannot occur inside a piece, because texts are always split between a letter and a following full stop.
SEPARATOR = b"\0a.\0"
PIECES_PER_TEXT = 32


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file as text. A path without a URI scheme is local to the machine that submits the job."""
    return Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_text()


class TextEncoder:
    """Caching tokenizer wrapper that returns the same ids but encodes each distinct word only once.

    Falls back to encoding whole texts if piecewise encoding of a probe text gives different ids.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.by_piece = self._agrees_on_pieces()
        if self.by_piece:
            self._tokenizer.add_special_tokens([SEPARATOR.decode()])
        self._memo = (
            WordCache(self._packed_together)
            if self.by_piece
            else WordCache(self._packed_ids, capacity=0)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending the end id to each text if set."""
        data, offsets = self._memo(
            *(split_pieces(texts) if self.by_piece else _as_single_pieces(texts))
        )
        ids, offsets = data.view(np.int32), offsets // 4
        if self._end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(pieces), 1024):
            texts = [piece.decode() for piece in pieces[start : start + 1024]]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            packed += [array("i", encoding.ids).tobytes() for encoding in encodings]
        return packed

    def _packed_together(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in groups joined by a special token, since per-text overhead exceeds the cost of a word."""
        groups = (
            pieces[start : start + PIECES_PER_TEXT]
            for start in range(0, len(pieces), PIECES_PER_TEXT)
        )
        packed = (
            self._packed_ids([SEPARATOR.join(group) + SEPARATOR])[0] for group in groups
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        sep_positions = np.flatnonzero(
            ids == self._tokenizer.token_to_id(SEPARATOR.decode())
        )
        # If the vocabulary has gaps in its ids, the separator's id can collide with a regular token's.
        if len(sep_positions) != len(pieces):
            return self._packed_ids(pieces)
        ids_per_piece = pack_bytes(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(sep_positions))),
        )
        return ids_per_piece.to_numpy(zero_copy_only=False).tolist()

    def _agrees_on_pieces(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        word_endings = [
            letter + chr(mark)
            for letter in string.ascii_letters
            for mark in TRAILING_PUNCTUATION
        ]
        probe = " ".join(
            [
                "It's  one of the 12 cafés.\nNew line\n\nend",
                *added_tokens,
                *word_endings,
            ]
        ).encode()
        pieces, _ = split_pieces(pa.array([probe]))
        return (
            b"".join(self._packed_ids(pieces.to_pylist()))
            == self._packed_ids([probe])[0]
        )


def make_encoder_factory(
    spark: SparkSession, path: str, end_id: int | None
) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to get the worker's cached encoder for the vocabulary file at ``path``."""
    return cache_per_worker(spark, TextEncoder, read_vocabulary(spark, path), end_id)


def with_token_ids(
    docs: DataFrame, vocab_path: str, end_id: int | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, ending in ``end_id`` if one is given. Null texts are treated as empty."""
    get_encoder = make_encoder_factory(docs.sparkSession, vocab_path, end_id)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [pack_lists(*get_encoder().encode(texts))]

    return with_computed_columns(
        docs, as_utf8_text(text_col), "token_ids array<int>", encode, SLICE_BYTES
    )


def with_token_counts(
    docs: DataFrame, vocab_path: str, end_id: int | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the length of the array that :func:`with_token_ids` would add."""
    get_encoder = make_encoder_factory(docs.sparkSession, vocab_path, end_id)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(get_encoder().encode(texts)[1])]

    return with_computed_columns(
        docs, as_utf8_text(text_col), "n_tokens bigint", count_tokens, SLICE_BYTES
    )


def _as_single_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)
