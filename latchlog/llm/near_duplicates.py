"""Near-duplicate clustering using DartMinHash LSH banding and exact verification.

Each distinct text is a node, so exact duplicates add no comparisons. Nodes that match in a band
share a bucket. Instead of generating candidate pairs, a bucket's nodes are grouped under its hub,
the node with the largest total bucket size, and compared exactly there. Buckets from the same
cluster usually share a hub, so each text is shuffled about once no matter how many bands match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    md5,
    octet_length,
    struct,
    unhex,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm import darts
from latchlog.llm.arrays import as_lists, bounds_to_row_ids
from latchlog.llm.tasks import (
    add_text_features,
    to_arrow_table,
    broadcast_if_small,
    build_output_schema,
    stored,
    text_column,
)
from latchlog.llm.words import iter_batch_slices
from latchlog.operators.graph import connected_components
from latchlog.operators.joins import lookup

_LINKS_SCHEMA = build_output_schema(hub="binary", node="binary", first="binary")
_SHINGLES_SCHEMA = build_output_schema(
    hub="binary", node="binary", shingle="int64", weight="double"
)
_ROW_OVERHEAD_BYTES = 64
_SKETCH_BYTES = 1 << 17
# Prevents rounding error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityMatcher:
    """Links texts whose weighted shingle similarity is at least ``threshold``.

    With the default bands, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in two
    million at 0.85. No pair below the threshold is linked. A block's cost can grow with its text
    count times its byte size, so blocks are limited to about ``block_texts`` and ``block_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    block_bytes: int = 4 << 20
    block_texts: int = 256

    def buckets(self, texts: pa.Array) -> list:
        sets = darts.build_shingle_sets(texts, self.shingle_words)
        keys = darts.compute_band_keys(
            darts.compute_signatures(sets, self.bands * self.band_width), self.bands
        )
        return [as_lists(keys.ravel(), np.arange(len(texts) + 1) * self.bands)]

    def links(self, block: pa.Table) -> pa.Table:
        """Link each node in a block to the first node of its component, sorting the hub first."""
        block = block.sort_by([("is_hub", "descending"), ("node", "ascending")])
        sets = darts.build_shingle_sets(block["text"], self.shingle_words)
        roots = darts.label_similar_components(
            sets, self.threshold - _ROUNDING_TOLERANCE
        )
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        linked_nodes = block.select(["hub", "node"]).take(linked)
        return linked_nodes.append_column("first", block["node"].take(roots[linked]))

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_batch_slices(batch["text"], _SKETCH_BYTES)
            ):
                sets = darts.build_shingle_sets(chunk["text"], self.shingle_words)
                keys = (
                    chunk.select(["hub", "node"])
                    .take(bounds_to_row_ids(sets.bounds))
                    .columns
                )
                columns = [*keys, sets.elements.view(np.int64), sets.weights]
                yield from to_arrow_table(columns, _SHINGLES_SCHEMA).to_batches()


def cluster_near_duplicates(
    docs: DataFrame, matcher: SimilarityMatcher = SimilarityMatcher()
) -> DataFrame:
    """Return (doc_id, class_id) per row, labelling each connected component by its smallest id.

    Full texts are compared. A text shorter than a shingle only matches texts with the same words;
    null and blank texts form one cluster. Duplicate rows are preserved, and rows that share an id
    are each clustered by their own text. ``class_id`` is null only if all of a cluster's ids are.
    """
    rows = _assign_components(docs, matcher)
    class_ids = rows.groupBy("component").agg(
        *to_aliased_columns(class_id="min(doc_id)")
    )
    return lookup(rows, class_ids, ["component"], "inner").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, matcher: SimilarityMatcher = SimilarityMatcher()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``cluster_near_duplicates`` cluster."""
    keys = _assign_components(docs, matcher).groupBy(
        "component", *to_aliased_columns(key="struct(doc_id, node)")
    )
    keys = keys.count()
    canonical_key = to_aliased_columns(
        first="min_by(key, struct(key.doc_id IS NULL, key))"
    )
    keys = lookup(
        keys, keys.groupBy("component").agg(*canonical_key), ["component"], "inner"
    )
    duplicate_keys = stored(
        keys.filter("key != first OR count > 1").select("key", "first")
    )

    rows = docs.select(
        struct("*").alias("row"), struct("doc_id", _node_id()).alias("key")
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("key = first").select("key")
    if not repeated_canonical_keys.isEmpty():
        canonical_rows = rows.join(
            broadcast_if_small(repeated_canonical_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(canonical_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _node_id() -> Column:
    return unhex(md5(text_column())).alias("node")


def _assign_components(docs: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    """Return (doc_id, node, component) for every row."""
    size = (octet_length(text_column()) + _ROW_OVERHEAD_BYTES).alias("size")
    rows = docs.select("doc_id", _node_id(), size, text_column())
    sketched = add_text_features(
        rows, "buckets array<long>", matcher.buckets, _SKETCH_BYTES
    )
    sketched = stored(sketched.drop("text"))
    members = _get_hub_members(
        sketched.select("node", "size", "buckets").dropDuplicates(["node"])
    )
    node_ids = broadcast_if_small(members.select("node"))
    texts = (
        rows.select("node", "text")
        .join(node_ids, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    members = stored(_with_block_counts(members, matcher).join(texts, "node"))

    links = _find_links_within_blocks(_assign_blocks(members, "node = hub"), matcher)
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        links = links.union(
            _find_links_across_blocks(multi_block_members, links, matcher)
        )
    components = connected_components(links.selectExpr("node AS a", "first AS b"))
    rows = lookup(sketched.select("doc_id", "node"), stored(components), ["node"])
    return rows.withColumn("component", coalesce("component", "node"))


def _get_hub_members(nodes: DataFrame) -> DataFrame:
    """Return (hub, node, size) rows such that any two nodes in the same bucket share a hub."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    entries = stored(
        lookup(entries, shared_buckets, ["bucket"], "inner").withColumn(
            "count", total_bucket_size
        )
    )
    hubs = entries.groupBy("bucket").agg(
        *to_aliased_columns(hub="max(struct(count, node)).node")
    )
    members = lookup(entries, hubs, ["bucket"], "inner")
    return stored(members.select("hub", "node", "size").distinct())


def _with_block_counts(members: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    """Add ``blocks``, the number of blocks to partition each hub's nodes into."""
    load_factors = (
        f"sum(size) / {matcher.block_bytes}, count(*) / {matcher.block_texts}"
    )
    blocks = to_aliased_columns(blocks=f"ceil(greatest({load_factors}))")
    return lookup(
        members.drop("blocks"), members.groupBy("hub").agg(*blocks), ["hub"], "inner"
    )


def _assign_blocks(members: DataFrame, replicate_when: str) -> DataFrame:
    """Hash each node to one ``block`` of its hub, or copy it to all if ``replicate_when`` holds."""
    hashed_block = "array(pmod(xxhash64(node), blocks))"
    return members.withColumn(
        "block",
        expr(f"explode(if({replicate_when}, sequence(0, blocks - 1), {hashed_block}))"),
    )


def _find_links_within_blocks(
    members: DataFrame, matcher: SimilarityMatcher, *extra_keys: str
) -> DataFrame:
    keys = "hub", "block", *extra_keys
    blocks = members.selectExpr(*keys, "node", "text", "node = hub AS is_hub").groupBy(
        *keys
    )
    return stored(
        blocks.applyInArrow(lambda block: matcher.links(block), _LINKS_SCHEMA)
    )


def _find_links_across_blocks(
    members: DataFrame, links: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Find links that may have been missed by partitioning a large hub group into blocks.

    Nodes linked to the hub are already connected, so any missing link involves a node that is not
    linked to it. Such an unmatched node is pruned unless it shares enough shingle weight with the
    whole group to match even its lowest-weight text, which shingle counts show in linear time. The
    remaining ones are partitioned separately and compared against every block of the group.
    """
    shingles = members.select("hub", "node", "text").mapInArrow(
        matcher.shingles, _SHINGLES_SCHEMA
    )
    counts = shingles.groupBy("hub", "shingle").count().filter("count > 1")
    aggs = to_aliased_columns(
        total="sum(weight)", shared="sum(if(count > 1, weight, 0))"
    )
    node_weights = (
        lookup(shingles, counts, ["hub", "shingle"]).groupBy("hub", "node").agg(*aggs)
    )
    node_weights = stored(node_weights)
    min_weights = node_weights.groupBy("hub").agg(
        *to_aliased_columns(lightest="min(total)")
    )
    candidates = lookup(node_weights, min_weights, ["hub"], "inner").filter(
        f"shared >= {matcher.threshold - _ROUNDING_TOLERANCE}D * (total + greatest(lightest - shared, 0))"
    )
    candidates = candidates.join(
        links.filter("first = hub"), ["hub", "node"], "left_anti"
    )
    unmatched = members.join(
        candidates.filter("node != hub"), ["hub", "node"], "left_semi"
    )
    unmatched = stored(_assign_blocks(_with_block_counts(unmatched, matcher), "false"))
    unmatched = unmatched.select(
        "hub", "node", "text", col("block").alias("stray_block")
    )

    member_blocks = _assign_blocks(members, "false").select(
        "hub", "node", "text", "block"
    )
    replicated_unmatched = unmatched.join(
        member_blocks.select("hub", "block").distinct(), "hub"
    )
    replicated_members = member_blocks.join(
        unmatched.select("hub", "stray_block").distinct(), "hub"
    )
    return _find_links_within_blocks(
        replicated_unmatched.unionByName(replicated_members), matcher, "stray_block"
    )
