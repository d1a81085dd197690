"""Exact Jaccard similarity join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two similar documents must share a token in their
prefixes. If both prefixes are extended by m - 1 tokens, they must share m. Each document's m is chosen
by estimated cost. A pair becomes a candidate if it meets the smaller of its two m values, and is then
verified on the full sets. Identical sets are deduplicated first. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokeflow.llm import crowds
from spokeflow.llm.frames import KeyedRows, column, as_utf8_text
from spokeflow.llm.shingle_order import build_ordered_sets
from spokeflow.operators.components import connected_components
from spokeflow.operators.keyed import aggregate_for_skew_join
from spokeflow.storage.scratch import settle

# Hub rounds continue while the exhaustive join would exceed this many pairs per posting (doubled each round).
PAIRS_PER_POSTING = 16
# Target number of postings per salt bucket for a token, on each side of the join.
POSTINGS_PER_PART = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``words``-word shingles is at least ``threshold``."""

    threshold: float = 0.8
    words: int = 5
    max_matches: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1 or self.max_matches < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and words and max_matches must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets (``links``) and duplicates mapped to their representative (``copies``)."""

    links: DataFrame
    copies: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``is_representative``.

    Each component has exactly one representative, the row with that id. Text that is null or has no
    words produces no shingles and matches nothing; text shorter than the shingle size produces one
    shingle. The threshold is inclusive. Each row is treated as a separate document, even if its id
    is null or duplicated, and text is never truncated. Empty input gives empty output. Existing
    columns with the same names are overwritten.
    """
    keyed = KeyedRows.of(docs, id_col)
    join = _PrefixJoin(keyed, text_col, similarity)
    groups = join.sets.select("doc", "size").join(
        join.components().toDF("doc", "root"), "doc", "left"
    )
    joined_df, result = keyed.joined(
        _with_doc_id(groups, "root", "root_id", keyed, id_col)
    )
    is_representative = result["root"].isNull()
    component_id = when(is_representative, column(id_col)).otherwise(result["root_id"])
    new_columns = {
        "n_shingles": result["size"],
        "component_id": component_id,
        "is_representative": is_representative,
    }
    return keyed.released(joined_df.withColumns(new_columns))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the representative rows, as defined by :func:`near_duplicate_groups`. Columns are unchanged."""
    keyed = KeyedRows.of(docs, id_col)
    duplicate_keys = (
        _PrefixJoin(keyed, text_col, similarity)
        .components()
        .select(col("node").alias(keyed.key))
    )
    return keyed.released(keyed.rows.join(duplicate_keys, keyed.key, "left_anti"))


def similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Find all similar pairs of distinct sets, as ``doc_id``, the larger ``other_id``, ``overlap`` and ``jaccard``.

    Each set is represented by its smallest id. ``copies`` maps the remaining ``doc_id`` values to their
    ``representative_id``. The pair count is quadratic in the size of a near-duplicate cluster, so prefer
    :func:`near_duplicate_groups` unless you need the individual pairs.
    """
    keyed = KeyedRows.of(docs, id_col)
    join = _PrefixJoin(keyed, text_col, similarity)
    links = join.all_links(join.contested(join.postings(join.copies)))

    def with_ids(pairs: DataFrame, other_id_col: str) -> DataFrame:
        return _with_doc_id(
            _with_doc_id(pairs, "doc", "doc_id", keyed, id_col),
            "other",
            other_id_col,
            keyed,
            id_col,
        )

    return SimilarPairs(
        with_ids(links, "other_id").select("doc_id", "other_id", "overlap", "jaccard"),
        with_ids(join.copies, "representative_id").select(
            "doc_id", "representative_id"
        ),
    )


class _PrefixJoin:
    """Prefix-filtered similarity self-join. ``x`` and ``y`` alias the two sides of a pair of postings."""

    def __init__(self, keyed: KeyedRows, text_col: str, similarity: SimilaritySettings):
        self._above, self._below = similarity.ratio.as_integer_ratio()
        texts = keyed.rows.select(
            col(keyed.key).alias("doc"), as_utf8_text(text_col).alias("text")
        )
        self.sets = settle(
            build_ordered_sets(
                texts, similarity.words, similarity.ratio, similarity.max_matches
            )
        )
        digests = self.sets.select("doc", "digest").dropna()
        representatives = aggregate_for_skew_join(
            digests, "digest", F.min("doc").alias("other")
        )
        self.copies = settle(
            digests.join(representatives, "digest")
            .filter("doc != other")
            .select("doc", "other")
        )

    def components(self) -> DataFrame:
        """Map each non-root document to the root (smallest key) of its connected component.

        To avoid self-joining a large near-duplicate cluster, documents are first compared with only a
        few hubs, which takes linear work and merges most of the cluster. The exhaustive join then
        checks only the pairs that are still in different components, so no connection is missed.
        """
        groups = self.copies
        postings = self.postings(self.copies)
        for iteration in itertools.count():
            links = settle(
                self.verified(self._hub_candidates(postings, iteration)).select(
                    "doc", "other"
                )
            )
            if iteration and links.isEmpty():
                break
            groups = connected_components(groups.union(links))
            postings = self.contested(self.postings(groups))
            num_postings, estimated_pairs = postings.selectExpr(
                "count(*)", "sum(IF(in_largest, 0D, list_length))"
            ).first()
            if not num_postings:
                return groups
            if estimated_pairs <= PAIRS_PER_POSTING * num_postings << iteration:
                break
        links = settle(self.all_links(postings).select("doc", "other"))
        return groups if links.isEmpty() else connected_components(groups.union(links))

    def prefixes(self) -> DataFrame:
        """Return the sets that could have a match, adding their ``prefix`` and ``shared`` token count."""
        min_overlap = f"(size * {self._above} + {self._below - 1}) DIV {self._below}"
        prefix = f"slice(tokens, 1, CAST(size(tokens) - {min_overlap} + matches AS int)) AS prefix"
        return self.sets.filter("size(tokens) > 0").selectExpr(
            "*", "size(tokens) AS shared", prefix
        )

    def postings(self, groups: DataFrame) -> DataFrame:
        """Explode each distinct set into one row per prefix token. ``rest`` counts this token and those after it."""
        prefixes = self.prefixes()
        prefixes_with_root = prefixes.join(self.copies, "doc", "left_anti").join(
            groups.toDF("doc", "root"), "doc", "left"
        )
        return prefixes_with_root.select(
            "*", posexplode("prefix").alias("place", "token")
        ).selectExpr(
            "token",
            "doc",
            "coalesce(root, doc) AS root",
            "size",
            "matches",
            "typicality",
            "shared - place AS rest",
        )

    def contested(self, postings: DataFrame) -> DataFrame:
        """Keep postings that could still link two components, flagging those in the token's largest component."""
        component_stats = postings.groupBy("token", "root").agg(
            count("*").alias("members"), F.min("size").alias("size")
        )
        token_stats = aggregate_for_skew_join(
            component_stats,
            "token",
            count("*").alias("roots"),
            F.max(struct("members", "root"))["root"].alias("largest"),
            F.sum("members").alias("list_length"),
            (F.sum("members") - F.max("members")).alias("outside"),
            F.min("size").alias("least_size"),
        )
        joined_df = postings.join(token_stats.filter("roots > 1"), "token")
        active_postings = joined_df.filter(
            self._enough("rest + matches - 1", "size + least_size")
        )
        return settle(
            active_postings.selectExpr(
                *postings.columns,
                "root = largest AS in_largest",
                "list_length",
                "outside",
            )
        )

    def all_links(self, active_postings: DataFrame) -> DataFrame:
        """Find all similar pairs across components. Dense groups use a block join instead of their posting lists."""
        dense_members = crowds.find_dense_groups(active_postings)
        if dense_members is None:
            return self.verified(self.all_candidates(active_postings))
        tagged_postings = active_postings.join(
            dense_members.select("doc", "crowd"), "doc", "left"
        )
        sparse_postings = tagged_postings.filter(
            isnull("crowd") | (col("outside") < crowds.LONG_POSTING_LIST_THRESHOLD)
        ).drop("crowd")
        dense_links = crowds.find_dense_group_links(
            dense_members, self.prefixes(), Fraction(self._above, self._below)
        )
        return (
            self.verified(self.all_candidates(sparse_postings))
            .union(dense_links)
            .distinct()
        )

    def all_candidates(self, active_postings: DataFrame) -> DataFrame:
        """Generate all cross-component pairs that pass the prefix filter.

        Both sides are salted and both salts are part of the join key, which spreads long posting lists across tasks.
        """

        def hash_salt(count_col: str) -> Column:
            return pmod(xxhash64("doc"), ceil(col(count_col) / POSTINGS_PER_PART))

        def explode_salts(count_col: str) -> Column:
            return explode(
                sequence(lit(0), ceil(col(count_col) / POSTINGS_PER_PART) - 1)
            )

        left_df = _as_join_side(
            active_postings.filter("NOT in_largest"),
            "x",
            hash_salt("outside"),
            explode_salts("list_length"),
        )
        right_df = _as_join_side(
            active_postings, "y", explode_salts("outside"), hash_salt("list_length")
        )
        token_matches = left_df.join(right_df, left_df.columns[:-1])
        return self._sharing_enough(
            token_matches.filter(
                "x.root != y.root AND (y.in_largest OR x.doc < y.doc)"
            ),
            unordered=True,
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``overlap`` and ``jaccard``."""
        sets = self.sets.filter("size(tokens) > 0").select("doc", "size", "tokens")
        set_pairs = candidates.join(sets, "doc").join(
            sets.toDF("other", "other_size", "other_tokens"), "other"
        )
        overlaps = set_pairs.selectExpr(
            "doc",
            "other",
            "size + other_size AS sizes",
            "size(array_intersect(tokens, other_tokens)) AS overlap",
        )
        verified_pairs = overlaps.filter(self._enough("overlap", "sizes"))
        return verified_pairs.selectExpr(
            "doc", "other", "overlap", "overlap / (sizes - overlap) AS jaccard"
        )

    def _hub_candidates(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each document with up to two hubs. A token's hub is picked by typicality in round 0, then by hash."""
        priority = xxhash64("doc", lit(iteration)) if iteration else col("typicality")
        ranked_postings = _as_join_side(
            postings.select(priority.alias("priority"), *postings.columns), "y"
        )
        hubs = aggregate_for_skew_join(ranked_postings, "token", F.max("y").alias("y"))
        token_matches = (
            _as_join_side(postings, "x").join(hubs, "token").filter("x.root != y.root")
        )
        pairs = self._sharing_enough(token_matches, "max(y.priority) AS priority")
        best_hubs = [
            F.max(struct(metric, "other"))["other"] for metric in ("priority", "met")
        ]
        hubs_by_doc = pairs.groupBy("doc").agg(
            array_distinct(array(*best_hubs)).alias("hubs")
        )
        return hubs_by_doc.select("doc", explode("hubs").alias("other"))

    def _sharing_enough(
        self, token_matches: DataFrame, *extra_aggs: str, unordered: bool = False
    ) -> DataFrame:
        """Keep pairs with enough shared prefix tokens, counting only matches that pass the positional filter."""
        min_matches = "least(x.matches, y.matches)"
        remaining = "least(x.rest, y.rest)"
        size_sum = "x.size + y.size"
        valid_matches = token_matches.filter(
            self._enough(
                f"least({remaining} + {min_matches} - 1, x.size, y.size)", size_sum
            )
        )
        doc, other = (
            ("least(x.doc, y.doc)", "greatest(x.doc, y.doc)")
            if unordered
            else ("x.doc", "y.doc")
        )
        aggs = [
            "count(*) AS met",
            f"min({min_matches}) AS needed",
            f"bool_or({self._enough(remaining, size_sum)}) AS in_time",
        ]
        pairs = valid_matches.groupBy(
            expr(doc).alias("doc"), expr(other).alias("other")
        )
        return pairs.agg(*map(expr, [*aggs, *extra_aggs])).filter(
            "met >= needed AND in_time"
        )

    def _enough(self, overlap: str, size_sum: str) -> str:
        """Build the SQL predicate for the Jaccard threshold from two sets' overlap and the sum of their sizes."""
        return f"({overlap}) * {self._above + self._below}L >= ({size_sum}) * {self._above}L"


def _as_join_side(postings: DataFrame, alias: str, *salts: Column) -> DataFrame:
    salt_cols = [salt.alias(f"part_{i}") for i, salt in enumerate(salts)]
    return postings.select(
        "token", *salt_cols, struct(*postings.drop("token").columns).alias(alias)
    )


def _with_doc_id(
    rows: DataFrame, key: str, name: str, keyed: KeyedRows, id_col: str
) -> DataFrame:
    """Look up the document id for the surrogate key in column ``key`` and add it as column ``name``."""
    ids = keyed.rows.select(col(keyed.key).alias(key), column(id_col).alias(name))
    if keyed.key_is_id:
        return rows.withColumn(name, col(key).cast(ids.schema[name].dataType))
    return rows.join(ids, key, "left")
