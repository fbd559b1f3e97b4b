"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple token orderings.

Two sufficiently similar sets share a token in their prefixes under any global token ordering. A
pair is verified only if it passes this prefix filter under every ordering (Rong et al., 2013):

1. Deduplicate identical texts. A prefix filter in hash order, which needs no statistics, prunes
   texts that share too little with the whole corpus to be similar to any single text.
2. Count the shingles of the remaining texts and build an inverted index on their rarest-first
   prefixes, so boilerplate does not generate candidate pairs.
3. Group texts into blocks of bounded size and use the index to pair blocks instead of texts. For
   each block pair, a task applies the prefix filters of all orderings and verifies the remaining
   candidates. It emits a root and a link count per text, never the pairs themselves.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.columns import (
    prepare_join_sides,
    limit_arrow_batch_size,
    text_or_empty,
)
from feedgauge.llm.ragged import RaggedArray, split_batches
from feedgauge.llm.shingles import overlaps, compute_shingle_sets
from feedgauge.parallel import get_target_parallelism
from feedgauge.primitives.components import (
    EDGES_IN_MEMORY,
    find_local_roots,
    with_connected_components,
)
from feedgauge.primitives.reshape import union_by_name
from feedgauge.primitives.spread import salt
from feedgauge.sources.scratch import materialize

_PREFILTER_MARGIN = 12
_SHINGLES_PER_BLOCK_ROW = 256
# Up to this many blocks per blocking key, comparing all block pairs is cheaper than a second
# connected components pass.
_MOST_BLOCKS_PAIRED = 64
_STAR_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    ``orders`` is the number of token orderings used for prefix filtering. ``block_rows`` is the
    number of texts per block, with long texts counting as several. Neither affects the result.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3
    block_rows: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.words, self.orders, self.block_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive and percent at most 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size shares with any linked set."""
        return F.ceil(size * self.percent / 100)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``n_links`` is the number of other rows it links to directly. Texts without words have no links.
    Rows with a null or duplicate id are treated like any other; ``component_id`` is null only if
    the component has no non-null id.

    Counting requires verifying every link, and m distinct near-duplicates have up to
    m * (m - 1) / 2. With ``count_links=False``, ``n_links`` is omitted and the cost of such a
    group is linear in m.
    """
    return _assign_components(documents, similarity, count_links).select(
        "member.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("head.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each connected component.

    Ties are broken by text digest. Texts without words are always kept.
    """
    linked_df = _assign_components(documents, similarity, count_links=False).filter(
        F.col("n_links") > 0
    )
    is_canonical = F.col("member") == F.col("head")
    member_counts_df = linked_df.groupBy("member", is_canonical.alias("stays")).count()
    duplicates_df = member_counts_df.filter(~F.col("stays") | (F.col("count") > 1))
    keyed_df = documents.select(
        F.struct("*").alias("row"), _member_key().alias("member")
    )
    lookup_df, maybe_matched_df, unmatched_df = prepare_join_sides(
        keyed_df, F.col("member"), duplicates_df, "member"
    )
    deduplicated_df = maybe_matched_df.join(
        lookup_df, "member", "left_anti"
    ).unionByName(unmatched_df)
    repeated_canonical_df = lookup_df.filter("stays")
    if not repeated_canonical_df.isEmpty():
        canonical_df = maybe_matched_df.join(
            repeated_canonical_df, "member", "left_semi"
        ).dropDuplicates(["member"])
        deduplicated_df = deduplicated_df.unionByName(canonical_df)
    return deduplicated_df.select("row.*")


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _member_key() -> Column:
    """Return a row key that sorts by id with nulls last, then by text digest."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        _text_digest().alias("digest"),
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``member``, ``size``, ``n_links`` and ``head``.

    ``head`` is the smallest member key in the row's component. With ``count_links=False``,
    ``n_links`` only indicates whether the row has any links.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(
        _member_key().alias("member"), text_or_empty().alias("text")
    )
    sizes_df = materialize(
        _with_shingles(texts_df, similarity, keep=np.zeros_like).drop("tokens")
    )
    sizes_df = sizes_df.withColumn("digest", F.col("member.digest"))
    distinct_df = materialize(
        sizes_df.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("member").alias("member"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    prefiltered_df = _prefilter_texts(texts_df, distinct_df, similarity)
    lookup_df, maybe_matched_df, _ = prepare_join_sides(
        texts_df, F.col("member"), prefiltered_df, "member"
    )
    candidates_df = _build_candidates(
        maybe_matched_df.join(lookup_df, "member"), similarity
    )
    star_edges_df = _compute_star_edges(candidates_df, similarity, count_links)
    link_counts_df = star_edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = link_counts_df.join(lookup_df.select("node", "member"), "node")
    components_df = with_connected_components(
        nodes_df, _prepare_edges(star_edges_df), id_from="member"
    ).drop("member")
    digest_components_df = distinct_df.join(components_df, "node", "left").select(
        "digest",
        F.coalesce("component_id", "member").alias("head"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return sizes_df.join(
        digest_components_df.filter(F.col("n_links") > 0), "digest", "left"
    ).withColumns(
        {
            "head": F.coalesce("head", "member"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _with_shingles(
    texts_df: DataFrame, similarity: SimilarityConfig, keep=np.asarray
) -> DataFrame:
    """Replace ``text`` with the ``size`` and ``tokens`` of its shingle set.

    ``tokens`` is truncated to the first ``keep(size)`` shingles in hash order.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(
                RaggedArray.of_bytes(batch["text"]), similarity.words
            )
            sized_batch = batch.drop_columns("text").append_column(
                "size", pa.array(shingle_sets.lengths)
            )
            yield sized_batch.append_column(
                "tokens", shingle_sets.heads(keep(shingle_sets.lengths)).to_lists()
            )

    passthrough_schema = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        shingle_batches, f"{passthrough_schema}, size long, tokens array<long>"
    )


def _prefilter_texts(
    texts_df: DataFrame, distinct_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct texts that may have a near-duplicate.

    If the prefixes of two similar sets each exceed the allowed number of unmatched tokens by k,
    they share at least k tokens (Wang, Li and Feng, 2012). Here k is one twelfth of the set size.
    """

    def prefix_lengths(sizes: np.ndarray) -> np.ndarray:
        max_unmatched = sizes * (100 - similarity.percent) // 100
        return np.minimum(sizes, max_unmatched - (-sizes // _PREFILTER_MARGIN))

    keyed_df = texts_df.select(F.xxhash64("member.digest").alias("owner"), "text")
    unshared_counts_df = (
        _with_shingles(keyed_df, similarity, prefix_lengths)
        .select("owner", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter(F.col("owner") == F.col("other"))
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    min_overlap = similarity.least_overlap(size)
    prefix_length = F.least(size, size - min_overlap + F.ceil(size / _PREFILTER_MARGIN))
    return (
        distinct_df.join(
            unshared_counts_df, F.xxhash64("digest") == F.col("owner"), "left"
        )
        .filter(
            prefix_length - F.coalesce("unshared", F.lit(0))
            >= F.ceil(min_overlap / _PREFILTER_MARGIN)
        )
        .select("member", "node", "copies")
    )


def _build_candidates(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``tokens`` each text shares with other texts, and its prefix under each ordering.

    Shingles unique to one text sort first in every ordering. They count toward the prefix length
    but are not stored, and texts whose prefix contains only such shingles are dropped.
    """
    num_partitions = get_target_parallelism(texts_df.sparkSession)
    distinct_df = (
        texts_df.select("node", "copies", "text")
        .repartition(num_partitions, "node")
        .distinct()
    )
    shingles_df = materialize(_with_shingles(distinct_df, similarity))
    postings_df = shingles_df.select("node", F.explode("tokens").alias("token"))
    token_counts_df = postings_df.groupBy("token").count().filter(F.col("count") > 1)
    shared_tokens_df = (
        postings_df.join(token_counts_df, "token")
        .repartition(num_partitions, "node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).token.alias(
                "tokens"
            )
        )
        .join(shingles_df.drop("tokens"), "node")
    )
    prefix_length = (
        F.size("tokens") - similarity.least_overlap(F.col("size")).cast("int") + 1
    )

    def build_prefix(order: int) -> Column:
        # XXH64 is one-to-one on a single 64-bit value, so a token's rank can replace the token.
        ranks = F.sort_array(
            F.transform("tokens", lambda token: F.xxhash64(F.lit(order), token))
        )
        return F.slice(ranks if order else "tokens", 1, prefix_length).alias(
            f"prefix_{order}"
        )

    return materialize(
        shared_tokens_df.filter(prefix_length > 0).select(
            "*", *map(build_prefix, range(similarity.orders))
        )
    )


def _compute_star_edges(
    candidates_df: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each linked ``node`` with its ``root`` and ``links``, once per compared block pair."""

    def compare_blocks(blocks_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        left_df, right_df = (
            blocks_df.select("block", "members").toDF(side, f"of_{side}")
            for side in "ab"
        )
        cross_block_df = (
            pairs_df.join(left_df, "a")
            .join(right_df, "b")
            .select(F.concat("of_a", "of_b"), F.size("of_a"))
        )
        within_block_df = blocks_df.filter(F.col("component").isNull()).select(
            "members", F.lit(0)
        )
        comparisons_df = cross_block_df.union(within_block_df).toDF("members", "split")
        return materialize(
            comparisons_df.mapInArrow(
                partial(_verify_block_pairs, similarity), _STAR_SCHEMA
            )
        )

    blocking_keys_df = _assign_blocking_keys(candidates_df, similarity)
    hot_keys_df = blocking_keys_df.filter(F.col("blocks") > _MOST_BLOCKS_PAIRED)
    if count_links or hot_keys_df.isEmpty():
        blocks_df = _build_blocks(
            candidates_df,
            blocking_keys_df.withColumn("component", F.lit(None).cast("long")),
        )
        return compare_blocks(blocks_df, _find_candidate_block_pairs(blocks_df))

    # For hot blocking keys, comparing each block with itself and the next one finds the large
    # components. Their texts are then reblocked by component and only need to be compared with
    # texts outside that component.
    blocks_df = _build_blocks(
        candidates_df, hot_keys_df.withColumn("component", F.lit(None).cast("long"))
    )
    next_block = F.xxhash64("home", F.col("part") + 1).alias("b")
    first_pass_df = compare_blocks(
        blocks_df, blocks_df.select(F.col("block").alias("a"), next_block)
    )
    components_df = with_connected_components(
        hot_keys_df.select("node", "weight"), _prepare_edges(first_pass_df)
    )
    components_df = components_df.filter(F.col("component_size") > 1).withColumn(
        "home", F.col("component_id")
    )
    components_df = _with_block_counts(components_df, similarity).filter(
        F.col("blocks") > 1
    )
    rekeyed_df = union_by_name(
        components_df.select(
            *blocking_keys_df.columns, F.col("home").alias("component")
        ),
        blocking_keys_df.join(components_df, "node", "left_anti"),
    )
    blocks_df = _build_blocks(candidates_df, rekeyed_df)
    return first_pass_df.union(
        compare_blocks(blocks_df, _find_candidate_block_pairs(blocks_df))
    )


def _assign_blocking_keys(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text a blocking key, ``home``: the most frequent token in its indexed prefix.

    This keeps a group of near-duplicates in as few blocks as its size allows.
    """
    weight = F.greatest(F.lit(1), F.size("tokens") / _SHINGLES_PER_BLOCK_ROW)
    index_df = candidates_df.select(
        "node", weight.alias("weight"), F.explode("prefix_0").alias("token")
    )
    token_counts_df = index_df.groupBy("token").count().filter(F.col("count") > 1)
    blocking_keys_df = (
        index_df.join(token_counts_df, "token")
        .groupBy("node", "weight")
        .agg(F.max(F.struct("count", "token")).token.alias("home"))
    )
    return _with_block_counts(blocking_keys_df, similarity)


def _with_block_counts(
    blocking_keys_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the number of ``blocks`` per blocking key, salting the sum and join to handle skew."""
    salted_df = blocking_keys_df.withColumn("salt", salt("node"))
    total_weight = F.sum(F.sum("weight")).over(Window.partitionBy("home"))
    num_blocks = F.ceil(total_weight / similarity.block_rows).alias("blocks")
    block_counts_df = salted_df.groupBy("home", "salt").agg(num_blocks)
    return materialize(salted_df.join(block_counts_df, ["home", "salt"]).drop("salt"))


def _build_blocks(candidates_df: DataFrame, blocking_keys_df: DataFrame) -> DataFrame:
    """Collect the ``members`` of each ``block``, along with their ``component`` if known."""
    return materialize(
        candidates_df.join(
            blocking_keys_df.withColumn("part", F.pmod(F.hash("node"), "blocks")),
            "node",
        )
        .groupBy("home", "part", "component")
        .agg(F.collect_list(F.struct(*candidates_df.columns)).alias("members"))
        .withColumn("block", F.xxhash64("home", "part", "component"))
    )


def _find_candidate_block_pairs(blocks_df: DataFrame) -> DataFrame:
    """Return block pairs (``a``, ``b``) that share an indexed token but not a known component."""
    tokens = F.explode(F.array_distinct(F.flatten("members.prefix_0")))
    index_df = blocks_df.select(tokens, F.coalesce("component", "block"), "block")
    left_df, right_df = (index_df.toDF("token", f"group_{side}", side) for side in "ab")
    return (
        left_df.join(right_df.drop("b").distinct(), "token")
        .filter(F.col("group_a") < F.col("group_b"))
        .join(right_df, ["token", "group_b"])
        .select("a", "b")
        .distinct()
    )


def _prepare_edges(star_edges_df: DataFrame) -> DataFrame:
    """Coalesce edges into the fewest partitions that fit in memory, to save contraction passes."""
    edges_df = star_edges_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return edges_df.coalesce(star_edges_df.count() // EDGES_IN_MEMORY + 1)


def _verify_block_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the local root and number of linked rows for each text with links in a block pair.

    ``split`` is the index in ``members`` where the second block starts, or 0 when a block is
    compared with itself.
    """
    for batch in batches:
        members = batch["members"].flatten()
        node, size, copies = (
            members.field(name).to_numpy() for name in ("node", "size", "copies")
        )
        tokens = RaggedArray.of_lists(members.field("tokens"))
        prefixes = [
            RaggedArray.of_lists(members.field(f"prefix_{k}"))
            for k in range(similarity.orders)
        ]
        root, links = node.copy(), np.zeros_like(node)
        stop = 0
        for n, split in zip(
            batch["members"].value_lengths().tolist(), batch["split"].tolist()
        ):
            start, stop = stop, stop + n
            sizes = size[start:stop]
            size_filter = 100 * sizes[:, None] >= similarity.percent * sizes
            a, b = np.nonzero(
                np.triu(size_filter & size_filter.T, 1)[: split or n, split:]
            )
            b = b + split
            for prefix in prefixes:
                mask = overlaps(prefix.between(start, stop), a, b) > 0
                a, b = a[mask], b[mask]
            overlap = overlaps(tokens.between(start, stop), a, b)
            mask = 100 * overlap >= similarity.percent * (sizes[a] + sizes[b] - overlap)
            a, b = a[mask], b[mask]
            root[start:stop] = node[start + find_local_roots(n, a, b)]
            np.add.at(links, start + a, copies[start + b])
            np.add.at(links, start + b, copies[start + a])
        yield pa.record_batch({"node": node, "root": root, "links": links}).filter(
            links > 0
        )
