"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["the", "ing", "er", "an", "wh", "ou", "st", "ly", "sh", "ed"],
    "bb": ["sch", "keit", "ung", "zu", "ö", "pf", "ei", "tz", "ge", "ü"],
    "cc": ["да", "не", "ст", "ов", "ка", "ли", "пр", "ым", "ть", "ен"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 345 !!",
    "x",
    "nul\x00byte and no-break spaces \u0085 \x1c here",
    "It's  we'LL 'tis\n\nİSTANBUL ΟΔΟΣ. é ́ ﬁn",
    "日本語のテキスト 🚲🚲 <|endoftext|> end.\nNext\n \nline  ",
]

# Exclude unassigned code points: libraries built on different Unicode versions disagree on recent additions.
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` (sequential from 0 by default), ``text`` and any extra columns."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and one with a dotted name, all set to "mine", to test column name collisions."""
    return df.withColumns({name: lit("mine") for name in (*names, "dotted.name")})


def read_sample_texts(folder: str) -> dict[int, str]:
    """Read the texts of a sample corpus, keyed by document ID."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def read_sample_column(folder: str, table_name: str, column_name: str) -> dict:
    """Read one column of a sample table, keyed by document ID."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@contextmanager
def scattered(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins, and shrink Arrow batches, to mimic large tables."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
