"""Tests for the corpus pipeline, with known cases injected for each stage. The toxic examples are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokeflow.llm.length_buckets import collate_batches
from spokeflow.llm.queries import END_ID, WORD_VOCABULARY
from spokeflow.llm.tokenizing import vocabulary_path
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

PASSAGE = generate_text(900, 55)
CLEAN = range(100)
TOXIC = range(100, 120)
EXACT_COPY = 120
NEAR_COPY = 121
WITH_PASSAGE = (122, 123)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [generate_text(seed, 120) for seed in CLEAN] + [
        f"{generate_text(seed, 120)} idiot" for seed in TOXIC
    ]
    texts[TOXIC[-1]] = texts[TOXIC[-1]].replace("idiot", "1 d 1 0 t")
    texts += [
        texts[0],
        texts[1] + " the end",
        f"{generate_text(901, 90)}<{PASSAGE}>",
        f"[{PASSAGE}]{generate_text(902, 90)}",
    ]
    texts += [None, "", "12 34", generate_text(903, 80, "cc")]
    ids = [*range(len(texts)), 2, None]
    langs = ["aa"] * (len(texts) - 1) + [None] * 3
    docs = documents(
        spark,
        [*texts, texts[2], generate_text(904, 20_000)],
        ids,
        lang=langs,
        n_chars=[0] * len(ids),
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(docs, "score", "document", "n_tokens").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(115)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, corpus, tmp_path):
    docs, rows_by_stage = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs.collect()

    def get_doc_ids(name):
        return sorted(
            -1 if row.doc_id is None else row.doc_id for row in rows_by_stage[name]
        )

    assert get_doc_ids("language_id") == sorted([-1, 2, *range(124)])
    assert get_doc_ids("toxicity") == sorted(
        [-1, 2, *CLEAN, EXACT_COPY, NEAR_COPY, *WITH_PASSAGE]
    )
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("repeated_passages")
        == [-1, *CLEAN, *WITH_PASSAGE]
    )
    input_texts = {row.doc_id: row.text for row in rows_by_stage["near_duplicates"]}
    for row in rows_by_stage["repeated_passages"]:
        assert row.text == input_texts[row.doc_id].replace(
            PASSAGE, ""
        ) and row.n_chars == len(row.text)
        assert row.score == row.document == row.n_tokens == row["dotted.name"] == "mine"
    assert (
        sorted(set(get_doc_ids("packing"))) == get_doc_ids("repeated_passages")
        and get_doc_ids("packing").count(-1) > 1
    )

    # The tokens of the cleaned texts can be reconstructed from the final stage's output alone.
    encode = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY)).encode
    reconstructed = {}
    batches = {
        batch.batch_id: batch.input_ids for batch in collate_batches(docs).collect()
    }
    for row in sorted(rows_by_stage["packing"], key=lambda row: row.token_start):
        reconstructed.setdefault(row.doc_id, []).extend(
            batches[row.batch_id][row.slot][: row.n_tokens]
        )
    cleaned = rows_by_stage["repeated_passages"]
    assert reconstructed == {
        row.doc_id: [*encode(row.text, add_special_tokens=False).ids, END_ID]
        for row in cleaned
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["Some text", "12", None], lang=pa.nulls(3, pa.string()))
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == ["Some text"]


def test_downstream_stages_handle_null_and_empty_texts(spark, corpus):
    docs = documents(spark, [None, "", ""], [None, 1, 1])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert Counter(stage(spark, docs, corpus).collect()) == Counter(docs.collect())
    assert [
        row.n_tokens
        for row in corpus_pipeline.pack_batches(spark, docs, corpus).collect()
    ] == [1, 1, 1]


def test_empty_corpus_produces_empty_plan(spark, corpus, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
