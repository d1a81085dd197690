"""Toxicity scoring for deobfuscated text.

Text is deobfuscated by :mod:`spokeflow.llm.deobfuscation`. The score is a noisy-OR over *cues*: word
and prefix features learned from labelled documents. Each distinct word that matches a cue independently
makes the text toxic with that cue's probability, so an insult's weight does not depend on text length.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    left,
    lit,
    size,
    split,
    xxhash64,
)

from spokeflow.functions.runs import find_run_starts
from spokeflow.llm.batches import offsets_to_parent_indices
from spokeflow.llm.deobfuscation import (
    BEAM_THRESHOLD,
    PIECE_CACHE_SIZE,
    CharacterNgramCounts,
    Deobfuscator,
    outline,
    normalize_piece,
    deobfuscate_texts,
    split_raw_pieces,
)
from spokeflow.llm.frames import (
    BATCH_BYTES,
    column,
    cache_per_worker,
    as_utf8_text,
    with_computed_columns,
    with_label,
)
from spokeflow.llm.words import WordCache
from spokeflow.storage.scratch import settle

# A cue is either a prefix with one of these lengths or a whole word followed by a space.
STEM_LENGTHS = range(3, 9)
MIN_TOXIC_DOCUMENTS = 3
MIN_PRECISION = 0.5
# With so many candidate cues, log-likelihood ratios up to this threshold occur by chance. Those cues are smoothed
# with extra clean pseudo-counts, which suppresses them unless no other cue explains their documents' labels.
SIGNIFICANCE_THRESHOLD = 12.0
PRIOR_IF_DOUBTFUL, PRIOR_IF_EVIDENT = 4.0, 0.25
# Stop early to avoid overfitting rare words to label noise.
EM_ITERATIONS = 6
MIN_PROBABILITY = 0.02
NEAR_COPY_SIMILARITY = 0.8

_HIT_DTYPE = np.dtype([("word", "<u8"), ("weight", "<f8")])


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier with a character n-gram model. Cue and base weights are -log(1 - probability).

    ``beam`` is the Viterbi pruning threshold; use ``math.inf`` for an exact search.
    """

    characters: CharacterNgramCounts
    cues: dict[str, float]
    base_weight: float
    beam: float = BEAM_THRESHOLD

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 6000,
        char_ngrams: CharacterNgramCounts | None = None,
        beam: float = BEAM_THRESHOLD,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Count character n-grams in all documents and learn cues from up to ``rows_per_class`` ids per label.

        Null labels, null ids and labels without a document are ignored. If an id has several labels, the
        highest is used. Exact duplicates and verified near-duplicates count once. No cues are learned unless
        both classes are present. Pass ``char_ngrams`` to use a different n-gram order or corpus.
        """
        char_ngrams = char_ngrams or CharacterNgramCounts.of(docs, text_col=text_col)
        texts = docs.select(
            column(id_col).alias("id"), as_utf8_text(text_col).alias("text")
        )
        labels = labels.select(
            column(id_col).alias("id"), column(label_col).alias("label")
        )
        labelled_ids = settle(
            with_label(texts.select("id").distinct(), labels, "id", "label", "toxic")
        )
        label_counts = dict(labelled_ids.groupBy("toxic").count().collect())
        if len(label_counts) < 2:
            return cls(
                char_ngrams, {}, float(np.log1p(label_counts.get(True, 0))), beam
            )

        clean_ids, toxic_ids = (
            labelled_ids.filter(col("toxic") == label)
            .orderBy(xxhash64("id"))
            .limit(rows_per_class)
            for label in (False, True)
        )
        sample = texts.join(broadcast(clean_ids.union(toxic_ids)), "id")
        examples = deduplicate_examples(
            deobfuscate_texts(sample, char_ngrams, beam=beam)
        )
        sample_counts = dict(examples.groupBy("toxic").count().collect())
        # Reweight clean examples to restore the original class ratio.
        clean_weight = (
            label_counts[False]
            / label_counts[True]
            * sample_counts[True]
            / sample_counts[False]
        )

        def fit_weights(features: pa.Table) -> pa.Table:
            features = features.sort_by(
                [("cue", "ascending"), ("example", "ascending")]
            )
            cues, base_weight = _fit_noisy_or(
                features, sample_counts[True], sample_counts[False], clean_weight
            )
            return pa.table(
                {"cue": ["", *cues], "weight": [base_weight, *cues.values()]}
            )

        occurrences = _count_feature_occurrences(examples)
        features = occurrences.join(
            settle(_select_toxic_features(occurrences, clean_weight)),
            "cue",
            "left_semi",
        )
        # Fit in a single task, using only the sample's selected cues. The empty cue holds the base weight.
        weights = dict(
            features.groupBy()
            .applyInArrow(fit_weights, "cue string, weight double")
            .collect()
        )
        base_weight = weights.pop(
            "", math.log1p(label_counts[True] / label_counts[False])
        )
        return cls(char_ngrams, weights, base_weight, beam)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

        Each row is scored independently, without truncation. Null and empty texts get the base score.
        Duplicate rows get the same score and empty input gives empty output. Existing columns with
        these names are overwritten.
        """
        char_ngrams = self.characters
        base_weight = self.base_weight
        get_cache = cache_per_worker(
            docs.sparkSession,
            _build_feature_cache,
            char_ngrams.order,
            char_ngrams.counts,
            self.cues,
            self.beam,
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            data, offsets = get_cache()(*split_raw_pieces(texts))
            hits = data.view(_HIT_DTYPE)
            doc_indices = offsets_to_parent_indices(offsets // _HIT_DTYPE.itemsize)
            order = np.lexsort((hits["word"], doc_indices))
            distinct = order[find_run_starts(doc_indices[order], hits["word"][order])]
            scores = -np.expm1(
                -base_weight
                - np.bincount(
                    doc_indices[distinct], hits["weight"][distinct], len(texts)
                )
            )
            return [scores, (scores >= 0.5).astype(np.int32)]

        return with_computed_columns(
            docs,
            as_utf8_text(text_col),
            "score double, predicted int",
            score_batch,
            BATCH_BYTES,
        )


def _build_feature_cache(
    order: int, counts: dict[str, int], cues: dict[str, float], beam: float
) -> WordCache:
    """Build a cache mapping a raw piece to a (hash, weight) pair per deobfuscated word that matches a cue.

    The lattice search is skipped when the piece's outline rules out every cue. This does not affect scores.
    """
    deobfuscate = Deobfuscator(order, counts, beam).restore
    cue_prefixes = {cue[: STEM_LENGTHS[0]].rstrip() for cue in cues}
    cues_by_initial = itertools.groupby(sorted(cues), lambda cue: cue[0])
    outlines = {
        initial: tuple(map(outline, group)) for initial, group in cues_by_initial
    }

    def may_have_cue(piece: str) -> bool:
        return not piece.isalpha() or (
            piece[0] in outlines and f"{outline(piece)} ".startswith(outlines[piece[0]])
        )

    def encode_hits(piece: bytes) -> bytes:
        raw_text, hits = piece.decode(), []
        if not may_have_cue(normalize_piece(raw_text)):
            return b""
        for word in deobfuscate(raw_text):
            if word[: STEM_LENGTHS[0]] in cue_prefixes:
                stems = [
                    word[:length] for length in STEM_LENGTHS if length <= len(word)
                ]
                if weight := sum(cues.get(cue, 0.0) for cue in [*stems, word + " "]):
                    hits.append(
                        hashlib.blake2b(word.encode(), digest_size=8).digest()
                        + struct.pack("<d", weight)
                    )
        return b"".join(hits)

    return WordCache(lambda pieces: list(map(encode_hits, pieces)), PIECE_CACHE_SIZE)


def deduplicate_examples(deobfuscated_df: DataFrame) -> DataFrame:
    """Drop exact and near-duplicate ``restored`` texts per label; return ``example``, ``toxic`` and distinct ``words``.

    Counting every near-duplicate would make their ordinary words look like cues. Near-duplicates usually
    share a MinHash (minimum shingle hash), but so do texts with common boilerplate. A text is therefore
    dropped only after checking its Jaccard similarity to the first text in its MinHash bucket.
    """
    shingle_hash_sql = (
        "(word, place) -> xxhash64(slice(words, greatest(place - 3, 1), 5))"
    )

    def with_shingles(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("words", split("restored", " "))
        return tokenized.withColumn(
            "shingles", expr(f"transform(words, {shingle_hash_sql})")
        ).drop("words")

    texts = deobfuscated_df.select(
        xxhash64("restored", "toxic").alias("example"), "toxic", "restored"
    )
    texts = (
        with_shingles(texts)
        .withColumn("family", array_min("shingles"))
        .drop("shingles")
    )
    texts = settle(texts.dropDuplicates(["example"]))
    representatives = texts.groupBy("toxic", "family").agg(
        F.min("example").alias("first")
    )
    pairs = settle(
        texts.join(representatives, ["toxic", "family"])
        .filter("example != first")
        .select("example", "first")
    )

    def get_shingle_sets(id_col: str) -> DataFrame:
        candidates = texts.withColumnRenamed("example", id_col).join(
            pairs, id_col, "left_semi"
        )
        return (
            with_shingles(candidates)
            .select(id_col, array_distinct("shingles").alias(f"of_{id_col}"))
            .hint("merge")
        )

    pair_shingles = pairs.join(get_shingle_sets("first"), "first").join(
        get_shingle_sets("example"), "example"
    )
    overlap = size(array_intersect("of_first", "of_example"))
    total_size = size("of_first") + size("of_example")
    duplicates = settle(
        pair_shingles.filter(
            overlap * (1 + 1 / NEAR_COPY_SIMILARITY) >= total_size
        ).select("example")
    )
    words = array_distinct(array_remove(split("restored", " "), ""))
    return texts.join(duplicates, "example", "left_anti").select(
        "example", "toxic", words.alias("words")
    )


def _count_feature_occurrences(examples: DataFrame) -> DataFrame:
    """Count the distinct ``words`` in each example that match each candidate cue."""
    stems = [
        f"IF(length(word) >= {length}, left(word, {length}), NULL)"
        for length in STEM_LENGTHS
    ]
    words = examples.repartition("example").select(
        "example", "toxic", explode("words").alias("word")
    )
    cues = words.selectExpr(
        "example", "toxic", f"explode(array({', '.join(stems)}, word || ' ')) AS cue"
    ).dropna()
    return cues.groupBy("cue", "example", "toxic").agg(count("*").alias("words"))


def _select_toxic_features(occurrences: DataFrame, clean_weight: float) -> DataFrame:
    """Select the cues that meet the minimum support and precision for the toxic class.

    Among cues that always co-occur, such as prefixes of the same word, only the longest is kept.
    """
    n_toxic = count_if("toxic").alias("toxic")
    n_clean = (count_if(~col("toxic")) * clean_weight).alias("clean")
    fingerprint = bit_xor(xxhash64("example", "words", left("cue", lit(2)))).alias(
        "pattern"
    )
    counts = occurrences.groupBy("cue").agg(n_toxic, n_clean, fingerprint)
    selected = counts.filter(
        f"toxic >= {MIN_TOXIC_DOCUMENTS} AND toxic >= {MIN_PRECISION} * (toxic + clean)"
    )
    return (
        selected.groupBy("pattern", "toxic", "clean")
        .agg(F.max("cue").alias("cue"))
        .select("cue")
    )


def _fit_noisy_or(
    features: pa.Table, n_toxic: int, n_clean: int, clean_weight: float
) -> tuple[dict[str, float], float]:
    """Fit cue and base weights by expectation maximization, splitting responsibility for toxic labels among cues."""
    cues = features["cue"].combine_chunks().dictionary_encode()
    cue_ids = cues.indices.to_numpy()
    word_counts = features["words"].to_numpy()
    is_toxic = features["toxic"].to_numpy()
    n_cues = len(cues.dictionary)
    n_documents = n_toxic + n_clean * clean_weight
    observed = np.stack(
        [
            np.bincount(cue_ids, is_toxic, n_cues),
            np.bincount(cue_ids, ~is_toxic, n_cues),
        ]
    )
    expected = np.outer([n_toxic, n_clean], observed.sum(axis=0)) / (n_toxic + n_clean)
    is_significant = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    ) > SIGNIFICANCE_THRESHOLD
    exposure = np.bincount(
        cue_ids, word_counts * np.where(is_toxic, 1, clean_weight), n_cues
    )
    exposure = exposure + np.where(is_significant, PRIOR_IF_EVIDENT, PRIOR_IF_DOUBTFUL)
    matched_docs, doc_indices = np.unique(
        features["example"].to_numpy()[is_toxic], return_inverse=True
    )
    cue_ids = cue_ids[is_toxic]
    word_counts = word_counts[is_toxic]

    cue_probs, base_prob = np.full(n_cues, 0.1), n_toxic / (n_documents + 1)
    for _ in range(EM_ITERATIONS):
        doc_probs = -np.expm1(
            np.log1p(-base_prob)
            + np.bincount(doc_indices, word_counts * np.log1p(-cue_probs[cue_ids]))
        )
        cue_probs = (
            cue_probs
            * np.bincount(cue_ids, word_counts / doc_probs[doc_indices], n_cues)
            / exposure
        )
        base_prob = (
            n_toxic - len(matched_docs) + (base_prob / doc_probs).sum() + 0.5
        ) / (n_documents + 1)
    selected = {
        cue: prob
        for cue, prob in zip(cues.dictionary.to_pylist(), cue_probs)
        if prob >= MIN_PROBABILITY
    }
    return {cue: -math.log1p(-prob) for cue, prob in selected.items()}, -math.log1p(
        -base_prob
    )
