"""Group rare spelling variants under frequent words at edit distance 1.

A single edit leaves one half of a word unchanged, so two search schemes over a bidirectional
FM-index find every neighbour: match one half exactly, then reverse direction and extend across the
other half, allowing one edit.

The vocabulary is sharded, so no machine holds all of it. A query can only match words that are
identical outside its edit span (the range where the edit is allowed), so the characters outside the
span form the shard key. Oversized groups are split by halving the span again, which loses no pairs.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from spokeflow.llm.batches import release_memory
from spokeflow.llm.fm_index import COUNT, DELIMITER, LEFT, RIGHT, WordIndex
from spokeflow.llm.frames import get_shuffle_partitions, as_utf8_text
from spokeflow.storage.scratch import settle, stage

LATIN_LETTERS = "[A-Za-zÀ-ÿ]"
WORDS_PER_GROUP = 4096
LETTERS_PER_SHARD = 1 << 18

_STEP = {LEFT: -1, RIGHT: 1}
_PAIR_FIELDS = "word string, n bigint, other string, other_n bigint"


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, text_col: str = "text"
) -> DataFrame:
    """Explode texts into one ``word`` row per maximal run of ``letters`` (a regex class), lowercasing A-Z.

    The text column is dropped, any existing ``word`` column is replaced, and other columns are kept.
    Texts are never truncated. Null or empty texts produce no rows.
    """
    matches = regexp_extract_all(as_utf8_text(text_col), lit(f"{letters}+"), 0)
    words = docs.withColumn("word", explode(matches)).drop(*{text_col} - {"word"})
    is_ascii = octet_length("word") == F.length("word")
    ascii_lowered = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(is_ascii, lower("word")).otherwise(ascii_lowered)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    group_words: int = WORDS_PER_GROUP,
    word_col: str = "word",
) -> DataFrame:
    """Group spelling variants of words with at least ``min_length`` code points and ``min_count`` occurrences.

    Takes one row per occurrence and returns one row per word. ``n`` is the word's count and ``n_near``
    is its number of neighbours: words that differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbour, with ties going to the first in code point order, provided
    its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the
    last word in the chain of ``form`` links, or the word itself if it has no form.

    Null and empty words are ignored, words are never truncated, and duplicate rows count as separate
    occurrences. Empty input produces no rows. Other columns are neither read nor kept.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError(
            "min_length must be positive, and min_ratio above 1 so that forms cannot run in a circle"
        )
    words = occurrences.select(as_utf8_text(word_col).alias("word")).filter(
        F.length("word") >= min_length
    )
    vocabulary = settle(
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )

    pairs = find_one_edit_pairs(vocabulary, group_words)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    most_frequent = F.min(struct(-col("form_n"), "form", "form_n"))
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    )
    dominant = when(col("best.form_n") >= min_ratio * col("n"), col("best"))
    form_columns = {
        "form": dominant["form"],
        "form_n": dominant["form_n"],
        "n_near": zeroifnull("n_near"),
    }
    with_forms = settle(
        vocabulary.join(neighbour_stats, "word", "left")
        .withColumns(form_columns)
        .drop("best")
    )

    with_roots = with_forms.join(
        _find_roots(with_forms.select("word", "form").dropna()), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, group_words: int = WORDS_PER_GROUP
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``.

    ``vocabulary`` must have one row per non-empty ``word``, with its count ``n``. A word has at most one
    neighbour per position and letter, so the number of pairs grows linearly, not quadratically. At most
    ``group_words`` words need to be co-located in one shard, unless they differ at only one position.
    """
    total_chars = vocabulary.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    n_shards = max(
        4 * total_chars // LETTERS_PER_SHARD + 1,
        get_shuffle_partitions(vocabulary.sparkSession),
    )
    sharded = _assign_search_groups(vocabulary, group_words).withColumn(
        "shard", pmod("group", lit(n_shards))
    )
    return (
        sharded.drop("group").groupBy("shard").applyInArrow(_search_shard, _PAIR_FIELDS)
    )


def search(
    index: WordIndex, word_ids: np.ndarray, edit_spans: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one search scheme, pairing each query word with indexed words that differ by one edit in its ``side`` half.

    The edit must fall within the word's half-open edit span. Only deletions and substitutions with a
    smaller letter are tried. All other edits are their inverses, so each pair is found in one direction only.
    """
    step = _STEP[side]
    starts = index.starts[word_ids]
    lengths = index.lengths[word_ids]
    span_starts, span_ends = starts + edit_spans
    positions = starts + lengths // 2 - (side == LEFT)
    # Prune patterns that occur only in the query word, since they cannot match another word.
    active, patterns = _match_to_delimiter(
        index, index.empty_patterns(len(word_ids)), positions - step, 1 - side, 2
    )
    positions, edited_states = positions[active], [
        (active[:0], positions[:0], patterns[:, :0])
    ]

    while len(active):
        symbols = index.text[positions]
        in_span = np.flatnonzero(
            (span_starts[active] <= positions) & (positions < span_ends[active])
        )
        # Deleting any letter in a run of repeats gives the same word, so only delete the first.
        deletions = in_span[symbols[in_span] != index.text[positions[in_span] - 1]]
        edited_states.append(
            (active[deletions], positions[deletions], patterns[:, deletions])
        )
        branch, letters = index.neighbours(patterns[:, in_span], side)
        is_allowed = (letters != DELIMITER) & (letters < symbols[in_span[branch]])
        substitutions = in_span[branch[is_allowed]]
        edited_states.append(
            (
                active[substitutions],
                positions[substitutions],
                index.extend(patterns[:, substitutions], side, letters[is_allowed]),
            )
        )

        patterns = index.extend(patterns, side, symbols)
        positions = positions + step
        can_extend = (patterns[COUNT] > 1) & (
            positions < span_ends[active]
            if side == RIGHT
            else positions >= span_starts[active]
        )
        active = active[can_extend]
        positions = positions[can_extend]
        patterns = patterns[:, can_extend]

    query_indices, positions, patterns = (
        np.concatenate(parts, axis=-1) for parts in zip(*edited_states)
    )
    matched, patterns = _match_to_delimiter(index, patterns, positions + step, side, 1)
    return word_ids[query_indices[matched]], index.words_of(patterns)


def _match_to_delimiter(
    index: WordIndex,
    patterns: np.ndarray,
    positions: np.ndarray,
    side: int,
    min_occurrences: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each pattern from its text position to a delimiter, returning the matching indices and extended patterns."""
    active = np.arange(len(positions))
    finished = [(active[:0], patterns[:, :0])]
    while len(active):
        symbols = index.text[positions]
        patterns = index.extend(patterns, side, symbols)
        is_match = patterns[COUNT] >= min_occurrences
        at_delimiter = symbols == DELIMITER
        finished.append(
            (active[is_match & at_delimiter], patterns[:, is_match & at_delimiter])
        )
        can_extend = is_match & ~at_delimiter
        active = active[can_extend]
        positions = positions[can_extend] + _STEP[side]
        patterns = patterns[:, can_extend]
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*finished))


def _search_shard(entries: pa.Table) -> pa.Table:
    release_memory()
    encoded = entries["word"].combine_chunks().dictionary_encode()
    index = WordIndex(encoded.dictionary.to_pylist())
    word_ids = encoded.indices.to_numpy()
    length, *edit_spans = (
        entries[name].to_numpy() for name in ("length", "first", "beyond")
    )
    edit_spans, counts = np.stack(edit_spans), np.zeros(len(index.lengths), np.int64)
    counts[word_ids] = entries["n"].to_numpy()

    sides = np.where(edit_spans[0] < length // 2, LEFT, RIGHT)
    query_masks = {
        side: (length == index.lengths[word_ids]) & (sides == side)
        for side in (LEFT, RIGHT)
    }
    query_ids, match_ids = np.hstack(
        [
            search(index, word_ids[mask], edit_spans[:, mask], side)
            for side, mask in query_masks.items()
        ]
    )
    columns = [
        encoded.dictionary.take(query_ids),
        counts[query_ids],
        encoded.dictionary.take(match_ids),
        counts[match_ids],
    ]
    return pa.table(columns, names=["word", "n", "other", "other_n"])


def _assign_search_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Assign each word to every search ``group`` in which it is a query or a potential match.

    A group covers query words of one ``length`` with the edit span [``first``, ``beyond``). Matches
    have the same length or are one character shorter.
    """
    entries = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS length"
    )
    entries = entries.selectExpr("*", "0 AS first", "length AS beyond")
    finalized = []
    while True:
        entries = _split_search_groups(entries)
        group_sizes = entries.filter("beyond - first > 1").groupBy("group").count()
        oversized_groups = stage(
            group_sizes.filter(col("count") > group_words).select("group")
        )
        if oversized_groups.isEmpty():
            return reduce(DataFrame.union, finalized, entries)
        finalized.append(entries.join(oversized_groups, "group", "left_anti"))
        entries = stage(entries.join(oversized_groups, "group", "left_semi"))


def _split_search_groups(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(first + beyond, 1)"
    spans_expr = f"stack(2, first, {midpoint}, {midpoint}, beyond) AS (first, beyond)"
    halves = entries.selectExpr("word", "n", "length", spans_expr).filter(
        "first < beyond"
    )
    return halves.selectExpr(
        "xxhash64(length, first, left(word, first), right(word, length - beyond)) AS group",
        "*",
    )


def _find_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Counts grow geometrically along a chain of forms, so few iterations are needed."""
    pointers = forms.toDF("word", "root")
    while True:
        joined = settle(pointers.join(pointers.toDF("root", "above"), "root", "left"))
        pointers = joined.select("word", coalesce("above", "root").alias("root"))
        if joined.filter(isnotnull("above")).isEmpty():
            return pointers
