"""Predefined corpus queries. Each takes a Spark session and a folder with one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Large outputs are summarized by size and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from spokeflow.llm import byte_bpe, curation
from spokeflow.llm.frames import as_binary
from spokeflow.llm.jaccard_join import near_duplicate_groups
from spokeflow.llm.language import LanguageIdentifier
from spokeflow.llm.mixing import mix_sources, assign_cyclic_weights
from spokeflow.llm.quality import QualityFilter
from spokeflow.llm.quality_rules import with_rule_statistics
from spokeflow.llm.repeats import annotate_repeats
from spokeflow.llm.token_shards import write_token_shards
from spokeflow.llm.tokenizing import vocabulary_path
from spokeflow.llm.top_k import exact_top_k
from spokeflow.llm.toxicity import ToxicityModel
from spokeflow.llm.url_filter import ALLOW, BLOCK, Blocklist, Rule, filter_urls
from spokeflow.storage.scratch import create_scratch_folder, stage

WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 1
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the holdout fold (one of five), whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language."""
    docs = read_table(spark, folder, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def length_bucket_batches(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document a batch and slot, using length buckets that minimize padding."""
    vocabulary = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    return curation.plan_document_batches(
        read_table(spark, folder, "documents"), vocabulary, END_ID
    )


def token_shard_roundtrip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write wavelet token shards, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, folder, "documents")
    output_dir = create_scratch_folder(spark, "shards")
    try:
        shards = write_token_shards(
            docs,
            output_dir.path,
            vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
            END_ID,
        )
    finally:
        output_dir.remove_at_exit()
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, folder: str, blocked_urls: DataFrame
) -> DataFrame:
    """Return each page's verdict from the URL rules, falling back to the ``url`` blocklist in ``blocked_urls``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = filter_urls(pages, Blocklist.build(blocked_urls), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def byte_bpe_roundtrip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded bytes."""
    vocabulary = vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each id divisible by ``query_every``."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity after normalizing obfuscated spellings."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    return model.score(docs).select("doc_id", held_out(), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and report each document's removed size, spans and remaining text."""
    n_bytes = octet_length(as_binary("text")).cast("bigint")
    return annotate_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "kept_text",
        "removed_spans",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = stage(with_rule_statistics(docs).drop("text"))
    verdicts = QualityFilter.fit(
        statistics, read_table(spark, folder, "labels").filter(~held_out())
    ).judge(statistics)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score", held_out()
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights cycling 5, 2, 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixture = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixture.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
