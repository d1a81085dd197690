"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from spokeflow.llm import deobfuscation, queries
from spokeflow.llm.deobfuscation import (
    CharacterNgramCounts,
    CharacterModel,
    Deobfuscator,
    deobfuscate_texts,
)
from spokeflow.llm.toxicity import ToxicityModel, deduplicate_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)

INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R!!": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "st*pid": "stupid",
    "w 0 r 7 h l 3 s s": "worthless",
    "worthlessssss": "worthless",
    "ｌｏｓｅｒ": "loser",
    "id​iot": "idiot",
    "l000ser": "loser",
    "stupid,loser": "stupid loser",
}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    toxic = [int(doc_id % 5 == 0) for doc_id in range(400)]
    texts = [
        " ".join([generate_text(seed, 60), *rng.sample(INSULTS, flag)])
        for seed, flag in enumerate(toxic)
    ]
    labels = [*enumerate(toxic), (0, 0), (1, None), (None, 1), (9999, 1), (400, 0)]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(
        with_conflicting_columns(training[0], "toxic", "id"),
        with_conflicting_columns(training[1], "text"),
    )


def test_character_counts_cover_all_words(spark):
    counts = CharacterNgramCounts.of(
        documents(spark, ["Ab, ab!", "a 4u 𝐀", None]), order=2
    ).counts
    assert counts == {
        " a": 3,
        "ab": 2,
        "b ": 2,
        "a ": 1,
        " 𝐀": 1,
        "𝐀 ": 1,
        "a": 3,
        "b": 2,
        "𝐀": 1,
        " ": 4,
    }


@pytest.mark.parametrize("listed", [40, 400, None])
def test_probabilities_sum_to_one_with_truncated_ngram_counts(model, listed):
    counts = dict(Counter(model.characters.counts).most_common(listed))
    char_model = CharacterModel(model.characters.order, counts)
    for context in ("   t", " the", "ring", "qqqq"):
        assert sum(
            np.exp(-char_model.advance(context, chr(code))[1]) for code in range(256)
        ) == pytest.approx(1)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = generate_text(1000, 300)
    texts = [
        *(f"The {obfuscated} they" for obfuscated in OBFUSCATIONS),
        plain,
        None,
        "2024 ...",
    ]
    restored = [
        row.restored
        for row in deobfuscate_texts(
            documents(spark, texts), model.characters
        ).collect()
    ]
    assert restored == [
        *(f"the {word} they" for word in OBFUSCATIONS.values()),
        plain,
        "",
        "",
    ]


def test_lookalikes_decode_to_letters_even_if_deletion_gives_more_frequent_word(spark):
    ngrams = CharacterNgramCounts.of(
        documents(spark, ["dot ser " * 100 + "idiot loser"])
    )
    restore = Deobfuscator(ngrams.order, ngrams.counts).restore
    assert list(map(restore, ["1d10t", "!d!ot", "10ser", "ser!!"])) == [
        ["idiot"],
        ["idiot"],
        ["loser"],
        ["ser"],
    ]


@pytest.mark.parametrize(
    "beam, random_words", [(deobfuscation.BEAM_THRESHOLD, 0), (math.inf, 300)]
)
def test_viterbi_finds_minimum_cost_path(model, beam, random_words):
    char_model = CharacterModel(model.characters.order, model.characters.counts)

    def compute_path_cost(path):
        context, total = char_model.start, 0.0
        for letters, channel_cost in path:
            context, model_cost = char_model.advance(context, letters)
            total += channel_cost + model_cost
        return total

    rng = random.Random(0)
    restore = Deobfuscator(
        model.characters.order, model.characters.counts, beam
    ).restore
    random_tokens = [
        f"t{''.join(rng.choices('hen103$*', k=4))}e" for _ in range(random_words)
    ]
    for obfuscated in [
        "1d10t",
        "the$$",
        "sh33r",
        "a.n.l.y",
        "looo5er",
        "w h o",
        *random_tokens,
    ]:
        costs = {
            path: compute_path_cost(path)
            for path in itertools.product(*deobfuscation.build_lattice(obfuscated))
        }
        min_cost = min(costs.values())
        best_paths = [path for path, total in costs.items() if total <= min_cost + 1e-9]
        assert restore(obfuscated) in [
            "".join(letters for letters, _ in path).split() for path in best_paths
        ]


def test_flags_obfuscated_insults_at_any_position_without_false_positives(spark, model):
    toxic = [
        f"{generate_text(2000, 30)} {obfuscated} {generate_text(2001, 30)}"
        for obfuscated in OBFUSCATIONS
    ]
    toxic += [generate_text(2002, 200_000) + " 1d10t", "idiot", "idiot"]
    clean = [*EDGE_CASE_TEXTS, generate_text(2003, 200_000)]
    docs = documents(spark, toxic + clean, [None] * len(toxic + clean))
    rows = model.score(with_conflicting_columns(docs, "score", "predicted")).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert model.score(docs.limit(0)).collect() == []


def test_scores_match_fully_deobfuscated_reference(spark, model):
    cues = {
        "los": 0.1,
        "loos": 0.2,
        "sso": 0.4,
        "ooo": 0.8,
        "lo ": 1.6,
        "soll ": 3.2,
        "e ": 6.4,
    }
    spellings = [
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("loSe0.", repeat=length)
    ]
    scored_df = ToxicityModel(model.characters, cues, 0.0).score(
        documents(spark, spellings)
    )
    rows = deobfuscate_texts(scored_df, model.characters).collect()

    def sum_cue_weights(restored):
        return sum(
            cues[cue]
            for word in set(restored.split())
            for cue in cues
            if f"{word} ".startswith(cue)
        )

    assert [row.score for row in rows] == pytest.approx(
        [-np.expm1(-sum_cue_weights(row.restored)) for row in rows]
    )
    assert 0 < sum(row.score > 0 for row in rows) < len(rows)


def test_deduplication_removes_copies_but_keeps_examples_sharing_boilerplate(
    spark, training
):
    footer = " " + generate_text(5000, 60)
    docs = training[0].dropna().withColumn("text", concat("text", lit(footer)))
    flagged_df = (
        ToxicityModel.fit(docs, training[1]).score(docs).filter("predicted = 1")
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(0, 400, 5))

    original = " ".join(f"word{i}" for i in range(300))
    duplicates_df = documents(
        spark, [original, original, f"{original} more", generate_text(1, 60) + footer]
    )
    assert (
        deduplicate_examples(
            docs.union(duplicates_df).selectExpr("false AS toxic", "text AS restored")
        ).count()
        == 401
    )


def test_exceeding_max_grams_raises_instead_of_truncating(training):
    with pytest.raises(ValueError, match="more than 100 runs"):
        CharacterNgramCounts.of(training[0], max_grams=100)


def test_scores_are_zero_without_toxic_training_examples(training):
    docs, labels = training
    for model in (
        ToxicityModel.fit(docs, labels.filter("toxic = 0")),
        ToxicityModel.fit(docs.limit(0), labels),
    ):
        assert {row.score for row in model.score(docs).collect()} == {0}


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_tables):
    toxic = read_sample_column(sample_tables, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_tables).collect()
    pairs = np.array(
        [
            (toxic[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in toxic
        ]
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() >= 0.7
        and pairs[pairs[:, 0] == 0, 1].mean() <= 0.02
    )
