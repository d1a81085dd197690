"""Tests for rule statistics against a reference implementation, and the isolation forest on held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import queries
from spokeflow.llm.quality import (
    RATIO_FEATURES,
    IsolationForest,
    QualityFilter,
    expected_path_length,
)
from spokeflow.llm.quality_rules import with_rule_statistics
from spokeflow.storage.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
    read_sample_texts,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_rule_statistics_match_brute_force_on_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n \n \nx\r\nx",
        "<é> | 5%",
        generate_text(0, 300_000),
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:25],
            unique_words + unique_words[:26],
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_words", "base_failed"
    )
    assert with_rule_statistics(docs).select(*BASE).collect() == list(
        map(brute_force, texts)
    )


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    inlier_score, borderline_score, outlier_score = IsolationForest.grow(
        points, 100, 256, 0
    ).scores(np.outer([0, 1.5, 9], np.ones(3)))
    assert (
        inlier_score < 0.45
        and inlier_score < borderline_score < outlier_score
        and outlier_score > 0.65
    )
    assert IsolationForest.grow(np.ones((300, 2)), 5, 256, 0).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
    assert [expected_path_length(n) for n in (0, 1, 2, 256)] == pytest.approx(
        [0, 0, 1, 10.2448], abs=1e-4
    )


def test_threshold_is_calibrated_from_labels(spark):
    # Corrupt every tenth text by uppercasing it or inserting symbols.
    corruptions = {0: str.upper, 10: lambda text: text.replace(" ", "### ")}
    texts = [
        corruptions.get(seed % 20, str)(generate_text(seed, 150)) for seed in range(300)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[1], None], [*range(300), 1, None]),
        "good",
        "kept",
        "step",
    )
    statistics = stage(with_rule_statistics(docs))
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(150)] + [
        (1, 0),
        (None, 0),
        (200, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")

    def get_rejected_ids(train_labels):
        return {
            row.doc_id
            for row in QualityFilter.fit(statistics, train_labels)
            .judge(statistics)
            .collect()
            if not row.kept
        }

    assert get_rejected_ids(labels) == {None, *range(0, 300, 10)}
    assert get_rejected_ids(labels.filter("quality = 1")) == {None}
    assert (
        QualityFilter.fit(statistics.limit(0), labels)
        .judge(statistics.limit(0))
        .collect()
        == []
    )


def test_filter_matches_naive_tree_traversal_and_rejects_score_at_threshold(spark):
    statistics = stage(
        with_rule_statistics(
            documents(
                spark, [generate_text(n, 40 + n) + " #" * (n % 9) for n in range(60)]
            )
        )
    )
    stats_rows = sorted(statistics.collect())
    points = np.array(
        [
            [
                row[numerator] / max(row[denominator], 1)
                for numerator, denominator in RATIO_FEATURES
            ]
            for row in stats_rows
        ]
    )
    forest = IsolationForest.grow(points, 30, 16, 0)

    def get_path_length(tree, point, node=1):
        if node >= 16:
            return forest.path_length[tree, node]
        return get_path_length(
            tree,
            point,
            2 * node + (point[forest.feature[tree, node]] >= forest.split[tree, node]),
        )

    scores = [
        2
        ** -np.mean(
            [
                get_path_length(tree, point) / expected_path_length(16)
                for tree in range(30)
            ]
        )
        for point in points
    ]
    rows = sorted(
        QualityFilter(forest, forest.scores(points)[30]).judge(statistics).collect()
    )
    assert [row.anomaly_score for row in rows] == pytest.approx(scores)
    assert [row.kept for row in rows] == [
        row.n_words >= 50 and score < scores[30] for row, score in zip(rows, scores)
    ]


def test_query_matches_reference_on_sample_corpus(spark, sample_tables):
    rows = queries.quality_verdicts(spark, sample_tables).collect()
    labels = read_sample_column(sample_tables, "labels", "quality")
    expected = {
        doc_id: brute_force(text)
        for doc_id, text in read_sample_texts(sample_tables).items()
    }
    assert {row.doc_id: row[1:7] for row in rows} == expected
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [
        row
        for row in rows
        if row.held_out and row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.95
