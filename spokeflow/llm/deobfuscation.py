"""Decode leetspeak, inserted spaces and repeated characters with a noisy-channel model.

The model assumes that plain words are drawn from a character language model and obfuscated letter
by letter at a known cost. Each observed word is expanded into a lattice of the candidate decodings
of its characters, and the Viterbi algorithm finds the minimum-cost path.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    regexp_extract_all,
    substring,
)

from spokeflow.llm.batches import pack_bytes, release_memory, unpack_bytes
from spokeflow.llm.frames import (
    BATCH_BYTES,
    map_batches,
    cache_per_worker,
    as_utf8_text,
    with_computed_columns,
)
from spokeflow.llm.words import WordCache, find_word_bounds
from spokeflow.storage.scratch import settle

# Maps each symbol to the letters it can substitute for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "<": "c",
    "€": "e",
    "£": "l",
    "*": "aeiou",
}

# Channel costs, as negative log probabilities (natural log).
SUBSTITUTION_COST = 3.0
REPEAT, REPEAT_AGAIN = 5.0, 0.5
INSERT_SIGN, INSERT_SPACE = 2.0, 0.5
SYMBOL_SEPARATOR_COST = 1.0
# Penalty for skipping a lookalike inside a word, where it is rarely accidental.
UNMATCHED_LOOKALIKE_COST = 6.0

# By default, prune paths that exceed the best cost by more than this. An infinite beam is exact,
# but slow on long runs of digits and symbols, which have thousands of hypotheses at each step.
BEAM_THRESHOLD = 10.0
# Every worker holds the whole character model in memory, at about 200 bytes per n-gram.
MAX_NGRAMS = 2_000_000

_PLAIN_PUNCTUATION = ".,;:?\"'()[]{}#%&*"
_LETTER = re.compile(r"[^\W\d_]")
_REPEATED = re.compile(r"(.)(?=\1)")
_SEGMENT_PATTERN = re.compile(r"(?:([^\W\d_])(?!\1))*[^\W\d_]|.", re.DOTALL)
_WORD_BATCH_SIZE = 1 << 19
_COST_CACHE_SIZE = 1 << 17
PIECE_CACHE_SIZE = 300_000

Arcs = list[tuple[str, float]]


@dataclass(frozen=True)
class CharacterNgramCounts:
    """Counts of character n-grams up to length ``order`` in lowercased, space-padded words."""

    order: int
    counts: dict[str, int]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        order: int = 5,
        max_grams: int = MAX_NGRAMS,
        text_col: str = "text",
    ) -> CharacterNgramCounts:
        """Count n-grams over the alphabetic words of all texts.

        N-grams are never pruned: raises ValueError if there are more than ``max_grams``.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        word_counts = map_batches(
            docs.select(as_utf8_text(text_col)),
            _count_words,
            "word string, uses bigint",
        )
        word_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        padded_words = word_counts.select(
            concat(lit(" " * (order - 1)), "word", lit(" ")).alias("framed"), "uses"
        )
        word_ngrams = regexp_extract_all("framed", lit(f"(?=(.{{{order}}}))."))
        ngrams = (
            padded_words.select(explode(word_ngrams).alias("gram"), "uses")
            .groupBy("gram")
            .agg(F.sum("uses").alias("uses"))
        )
        suffixes = array(
            *[substring("gram", start, order) for start in range(1, order + 1)]
        )
        ngrams = (
            ngrams.withColumn("gram", explode(suffixes))
            .groupBy("gram")
            .agg(F.sum("uses").alias("uses"))
        )
        ngrams = settle(ngrams)
        if ngrams.count() > max_grams:
            raise ValueError(
                f"the texts have more than {max_grams} runs of characters; allow more or lower the order"
            )
        ngram_table = ngrams.toArrow()
        return cls(
            order,
            dict(zip(ngram_table["gram"].to_pylist(), ngram_table["uses"].to_pylist())),
        )


class CharacterModel:
    """Character n-gram language model with Witten-Bell smoothing over all shorter contexts."""

    def __init__(self, order: int, counts: dict[str, int]):
        self.start = " " * (order - 1)
        self._counts = counts
        self._listed = Counter()
        self._followers = Counter()
        for ngram, count in counts.items():
            context = ngram[:-1]
            self._listed[context] += count
            self._followers[context] += 1
        self._costs: dict[str, float] = {}

    def advance(self, context: str, letters: str) -> tuple[str, float]:
        """Return the next context and the cost of consuming ``letters``. A single space ends the word."""
        if letters == " " and context == self.start:
            return context, 0.0
        total = 0.0
        for letter in letters:
            ngram = context + letter
            total += self._costs.get(ngram) or self._cost(ngram)
            context = ngram[1:]
        return self.start if letters == " " else context, total

    def _cost(self, ngram: str) -> float:
        probability = 1 / 256
        for start in reversed(range(len(ngram))):
            context = ngram[start:-1]
            if num_successors := self._followers.get(context):
                # An all-space context starts a word, so its count equals the count of word-ending spaces.
                observed_count = self._listed[context]
                total = (
                    max(self._counts.get(context.rstrip() or " ", 0), observed_count)
                    + num_successors
                )
                probability = (
                    self._counts.get(ngram[start:], 0)
                    + (total - observed_count) * probability
                ) / total
        if len(self._costs) >= _COST_CACHE_SIZE:
            self._costs.clear()
        self._costs[ngram] = -math.log(probability)
        return self._costs[ngram]


class Deobfuscator:
    """Decodes obfuscated words into plain lowercase words."""

    def __init__(
        self, order: int, counts: dict[str, int], beam: float = BEAM_THRESHOLD
    ):
        self._model = CharacterModel(order, counts)
        self._beam = beam

    def restore(self, piece: str) -> list[str]:
        """Return the most likely words for a piece from :func:`split_raw_pieces`, or ``[]`` if it has no letters."""
        piece = normalize_piece(piece)
        if piece.isalpha() and not _REPEATED.search(piece):
            return [piece]
        return (
            self._cheapest_path(build_lattice(piece)).split()
            if _LETTER.search(piece)
            else []
        )

    def _cheapest_path(self, lattice: Iterable[Arcs]) -> str:
        """Run Viterbi decoding over the model's contexts. Paths are linked lists of (backpointer, letters) pairs."""
        start = self._model.start
        advance = self._model.advance
        paths: dict[str, tuple[float, tuple | None]] = {start: (0.0, None)}
        for arcs in lattice:
            if len(paths) == 1 == len(arcs):
                # With one path and one arc, the cost cannot affect the result, so skip scoring.
                ((context, (_, path)),), ((letters, _),) = paths.items(), arcs
                paths = {(context + letters)[-len(start) :]: (0.0, (path, letters))}
                continue
            next_paths, best_cost = {}, math.inf
            for context, (cost, path) in paths.items():
                for letters, channel_cost in arcs:
                    next_context, model_cost = advance(context, letters)
                    total = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context], best_cost = (
                            total,
                            (path, letters),
                        ), min(best_cost, total)
            paths = {
                context: entry
                for context, entry in next_paths.items()
                if entry[0] <= best_cost + self._beam
            }

        ((_, path),) = paths.values()
        steps = []
        while path:
            path, letters = path
            steps.append(letters)
        return "".join(reversed(steps))


def normalize_piece(piece: str) -> str:
    """Prepare a piece for decoding: apply NFKC normalization, lowercase, and strip surrounding punctuation."""
    return unicodedata.normalize("NFKC", piece).lower().strip(_PLAIN_PUNCTUATION)


def outline(letters: str) -> str:
    """Collapse consecutive repeated letters. All decodings of a piece without symbols give the same result."""
    return _REPEATED.sub("", letters)


def split_raw_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and per-text offsets. Three or more consecutive one-character words form one piece."""
    data, offsets = unpack_bytes(texts)
    starts, ends, word_offsets = find_word_bounds(data, offsets)
    lead_bytes = data[starts]
    is_single_char = ends - starts == 1 + (lead_bytes >= 0xC0).astype(np.int8) + (
        lead_bytes >= 0xE0
    ) + (lead_bytes >= 0xF0)
    is_continuation = np.zeros(len(starts) + 1, bool)
    is_continuation[1:-1] = is_single_char[1:] & is_single_char[:-1]
    is_continuation[word_offsets] = False
    is_continuation &= np.roll(is_continuation, 1) | np.roll(is_continuation, -1)
    starts = starts[~is_continuation[:-1]]
    ends = ends[~is_continuation[1:]]
    pieces_and_gaps = pack_bytes(
        data, np.append(np.column_stack((starts, ends)), len(data))
    )
    return pieces_and_gaps.take(np.arange(0, len(pieces_and_gaps), 2)), np.searchsorted(
        starts, offsets
    )


def deobfuscate_texts(
    docs: DataFrame,
    ngram_counts: CharacterNgramCounts,
    text_col: str = "text",
    beam: float = BEAM_THRESHOLD,
) -> DataFrame:
    """Add a ``restored`` column of the most likely words, lowercased and single-spaced. Null becomes an empty string."""

    def build_cache(order: int, counts: dict[str, int]) -> WordCache:
        restore = Deobfuscator(order, counts, beam).restore

        def restore_pieces(pieces: list[bytes]) -> list[bytes]:
            return [
                " ".join([*restore(piece.decode()), ""]).encode() for piece in pieces
            ]

        return WordCache(restore_pieces, PIECE_CACHE_SIZE)

    get_cache = cache_per_worker(
        docs.sparkSession, build_cache, ngram_counts.order, ngram_counts.counts
    )

    def restore_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            pc.ascii_rtrim(
                pack_bytes(*get_cache()(*split_raw_pieces(texts))).cast(pa.string()),
                " ",
            )
        ]

    return with_computed_columns(
        docs, as_utf8_text(text_col), "restored string", restore_texts, BATCH_BYTES
    )


def build_lattice(piece: str) -> Iterator[Arcs]:
    """Yield (decoding, cost) arcs for each run of letters without adjacent repeats and for each other character."""
    word_end = len(piece.rstrip(string.punctuation))
    for match in _SEGMENT_PATTERN.finditer(piece):
        segment, first_char = match[0], match[0][0]
        if (
            first_char.isalpha()
            or len(segment) > 1
            or unicodedata.category(first_char)[0] == "M"
        ):
            arcs = {segment: 0.0}
        elif first_char.isspace():
            arcs = {" ": 0.0, "": INSERT_SPACE}
        else:
            arcs = dict.fromkeys(LOOKALIKES.get(first_char, ""), SUBSTITUTION_COST)
            skip_penalty = (
                UNMATCHED_LOOKALIKE_COST if arcs and match.start() < word_end else 0.0
            )
            arcs |= {
                " ": SYMBOL_SEPARATOR_COST + skip_penalty,
                "": INSERT_SIGN + skip_penalty,
            }
        if piece.endswith(first_char, 0, match.start()):
            repeat_cost = (
                REPEAT_AGAIN
                if piece.endswith(first_char * 2, 0, match.start())
                else REPEAT
            )
            arcs[segment[1:]] = min(repeat_cost, arcs.get(segment[1:], repeat_cost))
        yield list(arcs.items())
    yield [(" ", 0.0)]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words that are alphabetic after trimming punctuation, pre-aggregating across batches."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return totals.rename_columns({"uses_sum": "uses"}).to_batches(1 << 16)

    buffer = []
    for batch in batches:
        raw_words, counts = (
            pc.ascii_split_whitespace(batch[0].cast(pa.string()))
            .flatten()
            .value_counts()
            .flatten()
        )
        words = pc.utf8_lower(pc.utf8_trim(raw_words, _PLAIN_PUNCTUATION + "!"))
        buffer.append(
            pa.table({"word": words, "uses": counts}).filter(pc.utf8_is_alpha(words))
        )
        if sum(map(len, buffer)) >= _WORD_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
            release_memory()
    if buffer:
        yield from merge_counts(buffer)
