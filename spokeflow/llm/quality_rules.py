"""Text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spokeflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    unpack_bytes,
)
from spokeflow.llm.frames import as_utf8_text, with_computed_columns
from spokeflow.llm.words import is_space, split_words

SYMBOLS = b"#*$%&|<>"
SENTENCE_PUNCTUATION = b".,;:!?"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)


def with_rule_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the STATISTICS counts over each full text (all 0 if it is null or empty) and ``base_failed``.

    Words are delimited by ASCII whitespace; ``word_chars`` counts their code points and ``n_short_words``
    counts words of up to three code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words in any trigram that occurs
    more than once in the text. ``n_symbols``, ``n_marks``, ``n_capitals`` and ``n_digits`` count the
    characters in SYMBOLS, SENTENCE_PUNCTUATION, A-Z and 0-9 respectively. A text fails the base rules
    if it has fewer than 50 words, or if more than half of them are in repeated trigrams.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_computed_columns(
        docs, as_utf8_text(text_col), schema, _statistics
    ).withColumn("base_failed", _fails_base_rules())


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = unpack_bytes(texts)
    words, word_offsets = split_words(texts)
    byte_counts = np.bincount(
        offsets_to_parent_indices(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    byte_values = np.arange(256, dtype=np.uint8)

    def count_chars(selector: np.ndarray | list[int] | range) -> np.ndarray:
        return byte_counts[:, selector].sum(axis=1)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[word_offsets])

    n_lines, n_distinct_lines = _count_lines(texts)
    return [
        np.diff(word_offsets),
        count_chars(~is_space(byte_values) & (byte_values & 0xC0 != 0x80)),
        count_chars(list(SYMBOLS)),
        n_lines - n_distinct_lines,
        count_words(
            _in_repeated_window(words, offsets_to_parent_indices(word_offsets))
        ),
        n_lines,
        count_words(pc.utf8_length(words.view(pa.string())).to_numpy() <= 3),
        count_chars(range(ord("A"), ord("Z") + 1)),
        count_chars(range(ord("0"), ord("9") + 1)),
        count_chars(list(SENTENCE_PUNCTUATION)),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    distinct_keys = np.unique(text_indices << 32 | _factorize(lines)[non_blank])
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text.

    N-grams are extended one word at a time, pruning those that no longer repeat.
    """
    word_ids = _factorize(words)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = None
    for offset in range(3):
        ngram_ids = _factorize(
            pa.array(
                (text_indices[starts] if ngram_ids is None else ngram_ids) << 32
                | word_ids[starts + offset]
            )
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
