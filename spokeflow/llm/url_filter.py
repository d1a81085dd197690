"""URL filtering by host and path rules and a blocklist of any size, using only DataFrame functions.

The blocklist is indexed by a blocked Bloom filter: a URL's hash selects one 256-bit block and sets
or tests two bits in each of its four words. A single lookup by block index therefore rules out
nearly all pages. Only candidate matches are shuffled for an exact hash join against the blocklist,
which removes the false positives.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from spokeflow.llm.frames import column, temp_column_name
from spokeflow.storage.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETERS = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"

WORDS_PER_BLOCK = 4
MAX_BROADCAST_BLOCKS = 1 << 20


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = rtrim(extract_path(url), lit("/"))
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the longer host, then to block rules.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, result)
    return best_match


@dataclass(frozen=True)
class Blocklist:
    """A blocklist's distinct canonical ``urls`` and the non-empty ``blocks`` of their Bloom filter."""

    urls: DataFrame
    size: int
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, blocked_urls: DataFrame, bits_per_url: int = 16, url_col: str = "url"
    ) -> Blocklist:
        """Build the blocklist, ignoring null URLs and URLs without a host.

        At 16 bits per URL, the Bloom filter's false positive rate is about 1 in 700.
        """
        canonical_urls = blocked_urls.select(
            canonicalize_url(column(url_col)).alias("url")
        )
        urls = stage(canonical_urls.distinct()).dropna()
        size = urls.count()
        n_blocks = size * bits_per_url // (64 * WORDS_PER_BLOCK) + 1
        url = col("url")
        words = array(*[bit_or(mask) for mask in _bloom_masks(url)])
        blocks = urls.groupBy(_bloom_block_index(url, n_blocks).alias("block")).agg(
            words.alias("words")
        )
        return cls(urls, size, stage(blocks), n_blocks)

    def screen(
        self,
        df: DataFrame,
        url_col: str,
        output_col: str,
        max_broadcast: int = MAX_BROADCAST_BLOCKS,
    ) -> DataFrame:
        """Add a boolean ``output_col`` that flags canonical URLs matching the Bloom filter, including false positives.

        Filters of up to ``max_broadcast`` blocks (by default 32 MB, or 16 million URLs) are broadcast.
        Larger ones use a shuffle join, where Spark splits partitions skewed by a very common URL.
        """
        block_col = temp_column_name()
        words_col = temp_column_name()
        url = column(url_col)
        blocks = self.blocks.toDF(block_col, words_col)
        if self.n_blocks <= max_broadcast:
            blocks = broadcast(blocks)
        joined = df.join(
            blocks, _bloom_block_index(url, self.n_blocks) == col(block_col), "left"
        )
        bit_checks = [
            col(words_col)[i].bitwiseAND(mask) == mask
            for i, mask in enumerate(_bloom_masks(url))
        ]
        is_candidate = reduce(operator.and_, bit_checks, url.isNotNull()).eqNullSafe(
            True
        )
        return joined.withColumn(output_col, is_candidate).drop(block_col, words_col)

    def mark(
        self,
        df: DataFrame,
        url_col: str,
        output_col: str,
        max_broadcast: int = MAX_BROADCAST_BLOCKS,
    ) -> DataFrame:
        """Add a boolean ``output_col`` that flags canonical URLs with an exact match in the blocklist."""
        screened = self.screen(df, url_col, output_col, max_broadcast)
        match_col = temp_column_name()
        urls = self.urls.toDF(match_col).hint("shuffle_hash")
        candidates = screened.filter(column(output_col)).join(
            urls, column(url_col) == col(match_col), "left"
        )
        candidates = candidates.withColumn(output_col, col(match_col).isNotNull()).drop(
            match_col
        )
        return screened.filter(~column(output_col)).union(candidates)


def filter_urls(
    pages: DataFrame,
    blocklist: Blocklist,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    The longest matching rule sets the verdict. If none matches, blocklisted URLs are blocked and the
    rest are allowed. A URL that is null or lacks ``://`` has an empty host and path and never matches
    the blocklist. URLs are not truncated and duplicate rows are preserved. Empty input gives empty
    output, an empty blocklist blocks nothing, and existing columns with these names are overwritten.
    """
    url = column(url_col)
    parsed = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "canonical_url": canonicalize_url(url),
        }
    )
    flagged = blocklist.mark(parsed, "canonical_url", "listed")
    rule = match_longest_rule(col("host"), col("path"), rules)
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return flagged.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group), lit("")
    )


def _bloom_block_index(url: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(url), lit(n_blocks))


def _bloom_masks(url: Column) -> list[Column]:
    """Return one mask per word of a block. Each of its two bit positions comes from six bits of a second hash."""
    digest = xxhash64(url, lit(1))
    shifts = [
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(2 * WORDS_PER_BLOCK)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    ]
    return [first.bitwiseOR(second) for first, second in zip(bits[::2], bits[1::2])]
