"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter vectors:
rotating each by its distance from the end and multiplying them element-wise. A text's profile is the
sum (bundle) of its n-gram vectors, and a language's prototype is the sum of its training profiles.
Texts are assigned to the prototype with the highest cosine similarity. Prototype size is fixed,
regardless of the corpus and its scripts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from spokeflow.llm.batches import (
    GOLDEN,
    mix_hash64,
    sizes_to_offsets,
    iter_text_slices,
    unpack_bytes,
)
from spokeflow.llm.frames import (
    column,
    map_batches,
    as_utf8_text,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SLICE_ROWS, _SLICE_BYTES = 64, 1 << 18
_CHARACTERS_AT_ONCE, _GRAMS_AT_ONCE = 1 << 18, 256
_CODE_BITS = 21


@dataclass(frozen=True)
class TextProfiler:
    """Encodes texts as profile vectors, ignoring case and collapsing each run of non-letters to one space."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or not 1 <= self.gram <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64, and gram between 1 and 3"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return a +1/-1 vector per code point, derived from the seed so it is identical across tasks."""
        letter_seeds = mix_hash64(
            (code_points.astype(np.uint64) << np.uint64(32)) + np.uint64(self.seed)
        )
        random_bits = mix_hash64(
            letter_seeds[:, None]
            + np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64) * GOLDEN
        )
        return 1 - 2 * np.unpackbits(
            random_bits.astype("<u8").view(np.uint8), axis=1
        ).view(np.int8)

    def bundle(
        self, texts: pa.Array, profile_indices: np.ndarray, num_profiles: int
    ) -> np.ndarray:
        """Sum n-gram vectors into ``num_profiles`` profiles, adding text ``i`` to profile ``profile_indices[i]``."""
        letters, text_indices = _extract_letter_code_points(texts)
        profiles = np.zeros((num_profiles, self.dimensions))
        for start in range(0, len(letters) - self.gram + 1, _CHARACTERS_AT_ONCE):
            chunk = slice(start, start + _CHARACTERS_AT_ONCE + self.gram - 1)
            ngrams, counts = self._count(
                letters[chunk], text_indices[chunk], profile_indices, num_profiles
            )
            for ngram_slice, vectors in self._bind(ngrams):
                profiles += counts[ngram_slice].T @ vectors
        return profiles

    def _count(
        self,
        letters: np.ndarray,
        text_indices: np.ndarray,
        profile_indices: np.ndarray,
        num_profiles: int,
    ) -> tuple:
        """Return the distinct n-grams as packed code points, along with their counts per profile."""
        num_ngrams = len(letters) - self.gram + 1
        packed = letters[:num_ngrams].astype(np.int64)
        for offset in range(1, self.gram):
            packed = packed << _CODE_BITS | letters[offset : offset + num_ngrams]
        in_same_text = text_indices[:num_ngrams] == text_indices[self.gram - 1 :]
        encoded = pa.array(packed[in_same_text]).dictionary_encode()
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * num_profiles
            + profile_indices[text_indices[:num_ngrams][in_same_text]]
        )
        counts = np.bincount(
            flat_indices, minlength=len(encoded.dictionary) * num_profiles
        )
        return encoded.dictionary.to_numpy(), counts.astype(np.float32).reshape(
            -1, num_profiles
        )

    def _bind(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield n-gram vectors in chunks, each with its slice into ``ngrams``."""
        code_points = ngrams >> (_CODE_BITS * np.arange(self.gram)[:, None]) & (
            (1 << _CODE_BITS) - 1
        )
        alphabet, letter_indices = np.unique(code_points, return_inverse=True)
        rotated = [
            np.roll(self.letter_vectors(alphabet), shift, axis=1)
            for shift in range(self.gram)
        ]
        for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
            ngram_slice = slice(start, start + _GRAMS_AT_ONCE)
            vectors = rotated[0][letter_indices[0, ngram_slice]]
            for shift in range(1, self.gram):
                vectors *= rotated[shift][letter_indices[shift, ngram_slice]]
            yield ngram_slice, vectors.astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-prototype classifier with one unit-norm prototype per language, sorted by language."""

    profiler: TextProfiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        profiler: TextProfiler = TextProfiler(),
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageIdentifier:
        """Train on all rows with a language label and at least one letter, including duplicate rows.

        Each task emits one partial sum per language, so a dominant language causes no skew. The sums
        are integers, which makes the model independent of partitioning.
        """

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[str, np.ndarray] = {}
            for batch in batches:
                offset = 0
                for texts in iter_text_slices(batch["text"], max_rows=4 * _SLICE_ROWS):
                    langs = batch["lang"][
                        offset : offset + len(texts)
                    ].dictionary_encode()
                    profiles = profiler.bundle(
                        texts, langs.indices.to_numpy(), len(langs.dictionary)
                    )
                    for lang, profile in zip(
                        langs.dictionary.to_pylist(), profiles.astype(np.int64)
                    ):
                        sums[lang] = sums.get(lang, 0) + profile
                    offset += len(texts)
            for lang, profile in sums.items():
                yield pa.record_batch({"lang": [lang], "profile": [profile]})

        training_df = docs.select(
            column(lang_col).cast("string").alias("lang"),
            as_utf8_text(text_col).alias("text"),
        ).dropna()
        totals = (
            map_batches(
                training_df, compute_partial_sums, "lang string, profile array<bigint>"
            )
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("dimension", "value")))["value"])
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"column {lang_col} holds more than {MAX_LANGUAGES} languages"
            )
        profiles_by_lang = {lang: profile for lang, profile in totals if any(profile)}
        prototypes = np.array(list(profiles_by_lang.values()), float).reshape(
            -1, profiler.dimensions
        )
        return cls(
            profiler,
            tuple(profiles_by_lang),
            prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the full text's cosine similarity to that language, clipped to [0, 1].

        Text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
        languages. Ties go to the language that sorts first. Duplicate rows get the same prediction,
        and empty input gives empty output. Existing columns with the same names are overwritten.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        profiler = self.profiler
        prototypes = self.prototypes

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            if not len(prototypes):
                return [labels.repeat(len(texts)), np.zeros(len(texts))]
            profiles = profiler.bundle(texts, np.arange(len(texts)), len(texts))
            norms = np.linalg.norm(profiles, axis=1)
            similarities = (
                profiles @ prototypes.T / np.maximum(norms, 1)[:, None]
            ).round(12)
            return [
                labels[np.where(norms > 0, similarities.argmax(axis=1), -1)],
                similarities.max(axis=1).clip(0, 1),
            ]

        schema_ddl = "lang_pred string, score double"
        return with_computed_columns(
            docs,
            as_utf8_text(text_col),
            schema_ddl,
            predict_batch,
            _SLICE_BYTES,
            _SLICE_ROWS,
        )


def _extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and the index of the text each came from.

    Words are surrounded by single spaces. Texts without letters are skipped.
    """
    padded_texts = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        unpack_bytes(padded_texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    sizes = pc.utf8_length(padded_texts).to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]

    counts = np.bincount(code_points)
    normalization_table = np.full(len(counts), ord(" "), np.int32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            normalization_table[code_point] = ord(chr(code_point).lower()[0])

    letters = normalization_table.take(code_points)
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    keep_mask &= np.logical_or.reduceat(is_letter.take(code_points), starts).repeat(
        sizes
    )
    return (
        letters[keep_mask],
        np.arange(len(texts), dtype=np.int32).repeat(sizes)[keep_mask],
    )
