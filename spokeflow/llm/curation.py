"""Pipeline steps that turn a raw corpus into training batches. Each filter preserves its input columns."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct

from spokeflow.llm.language import UNDETERMINED, LanguageIdentifier
from spokeflow.llm.length_buckets import pack_tokens, plan_batches
from spokeflow.llm.repeats import strip_repeats
from spokeflow.llm.tokenizing import with_token_counts, with_token_ids
from spokeflow.llm.toxicity import ToxicityModel

# Unrelated 2,048-dimensional profiles have a cosine similarity of about +/-0.02.
MIN_LANGUAGE_SCORE = 0.1
# Roughly the minimum size of a fifty-word passage, and longer than a boilerplate sentence.
PASSAGE_BYTES = 240


def filter_by_language(
    docs: DataFrame,
    languages: Collection[str] | None = None,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Keep documents that match a language learned from the ``lang`` column, restricted to ``languages`` if given.

    Texts that are null or contain no letters are dropped. If no row has a language label, nothing else is dropped.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_allowed_language = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(list(languages))
    )
    return _score_and_filter(
        docs, identifier.predict, is_allowed_language & (col("score") >= min_score)
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. With no labels, all are kept."""
    return _score_and_filter(
        docs, ToxicityModel.fit(docs, labels).score, col("predicted") == 0
    )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = PASSAGE_BYTES
) -> DataFrame:
    """Remove repeated passages, keeping documents that become empty. Recompute ``n_chars`` if present."""
    deduplicated = strip_repeats(docs, min_length)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def plan_document_batches(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Plan batches from the documents' token counts. Null or empty text is tokenized as just ``end_id``."""
    return plan_batches(
        with_token_counts(docs.select("doc_id", "text"), vocabulary, end_id)
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Return the plan from :func:`plan_document_batches` with each sequence's ``token_ids``."""
    return pack_tokens(
        with_token_ids(docs.select("doc_id", "text"), vocabulary, end_id)
    )


def _score_and_filter(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by ``score_fn``. Rows are wrapped in a struct so it cannot overwrite input columns."""
    wrapped = docs.select(struct("*").alias("document"), "text")
    return score_fn(wrapped).filter(condition).select("document.*")
