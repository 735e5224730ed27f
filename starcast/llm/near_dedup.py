"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

1. A single scan computes each document's shingle set digest and band keys. Documents with
   identical sets collapse into one node, so exact duplicates add no further work.
2. Nodes that share a band key form a bucket. Buckets with the same centre node are merged into a
   neighbourhood, so each text is shuffled roughly once rather than once per band.
3. Each neighbourhood is verified on the full shingle sets in bounded-size tiles, which emit a
   spanning forest rather than all pairs. Most neighbourhoods fit in one tile. Larger ones are split,
   with the centre replicated to every tile, which resolves a near-duplicate cluster in linear time.
4. If a split neighbourhood still spans several components, an exact prefix filter finds the
   remaining candidates. Every candidate pair from different components is compared in some tile.

No candidate is ever dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starcast.llm.batches import map_arrow_columns, map_batches, slice_batches
from starcast.llm.corpus import (
    keyed_texts,
    deduplicate_texts,
    join_findings,
    join_texts,
)
from starcast.llm.shingles import (
    band_keys,
    shingle_sets,
    minhash_signature,
    cluster_by_jaccard,
)
from starcast.operators.graphs import component_leaders
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.operators.sizing import broadcast_if_small, materialize_if_large

_EDGES_PER_BATCH = 10_000

# SQL expressions listing the tiles that each node in a block is assigned to.
_CENTRE_TILES_EXPR = "if(node = centre, sequence(0, blocks - 1), array(block))"
_OPEN_BLOCK_TILES_EXPR = """transform(sequence(0, if(block < open_blocks, blocks, open_blocks) - 1),
                                      b -> least(b, block) * blocks + greatest(b, block))"""


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    With 32 bands of 4 rows, the LSH false negative rate is 1 in 190,000 at a similarity of 0.75 and
    1 in 20 million at 0.8. The block sizes bound per-task memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    band_rows: int = 4
    block_nodes: int = 256
    block_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. Each
    connected component is identified by its lowest ID, and the document with that ID is kept.
    Texts that are null or have no words are never linked. Rows with a null ID are linked normally,
    but `component_id` is null only if no member has an ID. Duplicate rows get the same result,
    other columns are ignored, and empty input produces empty output.
    """
    doc_id = F.col("document.doc_id")
    return _assign_components(docs, config).select(
        doc_id,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        doc_id.eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each connected component, with all columns unchanged.

    A text hash breaks ties between equal IDs. If a document has duplicate rows, only one is kept.
    """
    with scratch_scope() as persist_result:
        is_first = F.expr("document = first AS is_first")
        row_counts = (
            _assign_components(docs, config).groupBy("document", is_first).count()
        )
        # Most rows are kept, so only look up documents that have rows to drop.
        duplicates = persist_result(
            row_counts.filter("count > 1 OR NOT is_first").drop("count"), "surplus"
        )
    joined, finding_col = join_findings(docs, duplicates)
    deduplicated = joined.filter(F.col(finding_col).isNull())
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(F.col(finding_col)["is_first"]).dropDuplicates([finding_col])
        )
    return deduplicated.drop(finding_col)


def _assign_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's `document`, `n_shingles` and its component's canonical document (`first`)."""
    texts = keyed_texts(docs)
    canonical_doc = F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document")
    )
    with scratch_scope() as persist_result:
        sketches = materialize(_compute_sketches(texts, config), "sketches")
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                canonical_doc.alias("document"), F.any_value("buckets").alias("buckets")
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = materialize(nodes, "nodes")
        leaders = _cluster_nodes(deduplicate_texts(texts, sketches), nodes, config)
        linked_nodes = nodes.join(broadcast_if_small(leaders), "node")
        linked_nodes = materialize(
            linked_nodes.select("digest", "document", "leader"), "linked"
        )
        canonical_lookup = Lookup(
            linked_nodes.groupBy("leader").agg(canonical_doc.alias("first")), "leader"
        )
        labelled_nodes = lookup_join(
            linked_nodes, canonical_lookup, stored=True
        ).select("digest", "first")
        canonical_by_digest = nodes.join(labelled_nodes, "digest", "left").select(
            "digest", F.coalesce("first", "document").alias("first")
        )
        rows = sketches.select("document", "n_shingles", "digest")
        joined = lookup_join(
            rows,
            Lookup(materialize_if_large(canonical_by_digest), "digest", "left"),
            stored=True,
        )
        first_col = F.coalesce("first", "document").alias("first")
        return persist_result(
            joined.select("document", "n_shingles", first_col), "components"
        )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    shingle_size = config.shingle_words
    n_bands = config.bands
    signature_length = config.bands * config.band_rows

    def sketch_batch(batch: pa.Array):
        sets = shingle_sets(batch, shingle_size)
        signatures = np.stack(
            [minhash_signature(shingles, signature_length) for shingles in sets]
        )
        digests = [xxh3_128_digest(shingles) for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            digests,
            list(band_keys(signatures, n_bands)),
        )

    output_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return map_arrow_columns(texts, ["text"], output_schema, sketch_batch)


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return each linked `node` with the `leader` of its connected component."""
    members = materialize(_assign_bucket_centres(nodes), "neighbourhoods")
    documents = nodes.select("node", "document")
    blocks = _assign_blocks(members, config).join(documents, "node")
    blocks, totals = materialize_with_totals(
        blocks, "blocks", F.max("blocks").alias("most")
    )
    edges = materialize(
        _verify_candidates(blocks, _CENTRE_TILES_EXPR, texts, config), "edges"
    )
    leaders = component_leaders(edges)
    if (totals["most"] or 0) <= 1:
        return leaders

    unresolved = materialize(
        _find_unresolved_nodes(blocks.filter("blocks > 1"), leaders), "unsettled"
    )
    if unresolved.isEmpty():
        return leaders
    candidates = _prefix_filter_groups(join_texts(unresolved, texts), config)
    blocks = _assign_blocks_by_component(
        materialize(candidates, "suspects"), config
    ).join(documents, "node")
    second_pass_edges = _verify_candidates(
        materialize(blocks, "blocks"), _OPEN_BLOCK_TILES_EXPR, texts, config
    )
    first_pass_edges = leaders.filter("node != leader").toDF("a", "b")
    return component_leaders(
        materialize(second_pass_edges.union(first_pass_edges).distinct(), "edges")
    )


def _assign_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Return each `node` that shares a bucket, with the `centre` of each of its shared buckets.

    The centre is the member with the largest total bucket size. In a cluster of edited copies, this
    is the text closest to the original, which is linked to the most other nodes.
    """
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = lookup_join(entries, Lookup(bucket_sizes, "bucket"), stored=True)
    members = materialize(
        members.withColumn("company", total_bucket_size).drop("count"), "bucket-members"
    )
    centres = members.groupBy("bucket").agg(
        F.expr("max_by(node, (company, -node)) AS centre")
    )
    with_centres = lookup_join(members, Lookup(centres, "bucket"), stored=True)
    return with_centres.select("centre", "node", "n_shingles").distinct()


def _assign_blocks(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Hash-partition each `centre`'s materialized members, adding a `block` index and `blocks` count."""
    block_counts = members.groupBy("centre").agg(
        F.ceil(F.sum(_block_fraction(config))).alias("blocks")
    )
    with_counts = lookup_join(members, Lookup(block_counts, "centre"), stored=True)
    return with_counts.selectExpr(
        "centre", "node", "blocks", "pmod(xxhash64(node), blocks) AS block"
    )


def _assign_blocks_by_component(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Like `_assign_blocks`, but put a large group's largest component in the last blocks.

    Those blocks only need comparing with the preceding `open_blocks`, not with each other. A few
    outliers around a very large component therefore cost only one pass over that component.
    """
    component_sizes = members.groupBy("centre", "leader").agg(
        F.sum(_block_fraction(config)).alias("share")
    )
    block_counts = component_sizes.groupBy("centre").agg(
        F.expr("if(sum(share) > 1, max_by(leader, share), NULL) AS settled"),
        F.expr("if(sum(share) > 1, ceil(max(share)), 0) AS settled_blocks"),
        F.expr("greatest(1, ceil(sum(share) - max(share))) AS open_blocks"),
    )
    with_counts = lookup_join(
        members, Lookup(materialize(block_counts, "groups"), "centre"), stored=True
    )
    return with_counts.selectExpr(
        "centre",
        "node",
        "open_blocks",
        "open_blocks + settled_blocks AS blocks",
        """if(leader = settled, open_blocks + pmod(xxhash64(node), settled_blocks),
              pmod(xxhash64(node), open_blocks)) AS block""",
    )


def _block_fraction(config: MinHashConfig) -> Column:
    """Return a node's share of block capacity, rounded up to a binary fraction so sums are exact."""
    shingle_fraction = F.least(F.col("n_shingles") / config.block_shingles, F.lit(1))
    return (
        F.ceil(F.greatest(shingle_fraction, F.lit(1 / config.block_nodes)) * 4096)
        / 4096
    )


def _verify_candidates(
    blocks: DataFrame, tiles_expr: str, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each tile's components under exact Jaccard similarity."""
    shingle_size = config.shingle_words
    threshold = config.threshold

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]):
        for batch in slice_batches(batches, "text"):
            keys = (
                batch[name].to_numpy().tolist() for name in ("centre", "tile", "node")
            )
            yield from zip(*keys, shingle_sets(batch["text"], shingle_size))

    def iter_edges(batches: Iterator[pa.RecordBatch]):
        for _, tile_rows in groupby(iter_shingled_rows(batches), itemgetter(0, 1)):
            shingles_by_node = {node: shingles for _, _, node, shingles in tile_rows}
            nodes = list(shingles_by_node)
            leader_indices = cluster_by_jaccard(
                list(shingles_by_node.values()), threshold
            )
            yield from (
                (nodes[i], node)
                for i, node in zip(leader_indices, nodes)
                if nodes[i] != node
            )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(list(map(pa.array, zip(*chunk))), names=["a", "b"])

    tiled_texts = (
        join_texts(blocks, texts)
        .select("centre", F.explode(F.expr(tiles_expr)).alias("tile"), "node", "text")
        .repartition("centre", "tile")
        .sortWithinPartitions("centre", "tile", "node")
    )
    return map_batches(tiled_texts, iter_edge_batches, "a bigint, b bigint").distinct()


def _find_unresolved_nodes(split_members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return each `node`, `document` and `leader` in neighbourhoods that span multiple components."""
    with_leaders = split_members.join(
        broadcast_if_small(leaders), "node", "left"
    ).select("centre", "node", "document", F.coalesce("leader", "node").alias("leader"))
    with_leaders = materialize(with_leaders, "dealt-out")
    neighbourhoods = with_leaders.groupBy("centre").agg(
        F.expr("min(leader) < max(leader) AS is_mixed")
    )
    unresolved = lookup_join(
        with_leaders, Lookup(neighbourhoods.filter("is_mixed"), "centre"), stored=True
    )
    return unresolved.select("node", "document", "leader").distinct()


def _prefix_filter_groups(unresolved: DataFrame, config: MinHashConfig) -> DataFrame:
    """Group nodes by `centre` so that every similar pair from different components shares a group.

    Uses prefix filtering (Xiao et al., 2008). With shingles sorted by ascending frequency, the first
    shingle two similar sets share must come early enough in both for the remaining shingles to meet
    the threshold. Each position therefore has an upper bound (`largest`) on a matching set's size.
    """
    shingle_size = config.shingle_words
    threshold = config.threshold

    def shingle_batch(batch: pa.Array):
        return [
            [shingles.view(np.int64) for shingles in shingle_sets(batch, shingle_size)]
        ]

    sets = materialize(
        map_arrow_columns(
            unresolved, ["text"], "shingles array<bigint>", shingle_batch
        ),
        "sets",
    )
    entries = sets.selectExpr(
        "node",
        "leader",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    # A shingle unique to one component cannot link two components, so it implicitly sorts first.
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            F.expr("min(leader) < max(leader) AS is_mixed"),
        )
        .filter("is_mixed")
        .drop("is_mixed")
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    suffix_length = F.row_number().over(suffix_window).cast("bigint")
    max_combined_size = (
        suffix_length
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    prefixes = (
        lookup_join(
            entries,
            Lookup(materialize(shared_shingles, "shingles"), "shingle"),
            stored=True,
        )
        .withColumn("largest", F.floor(max_combined_size) - F.col("n_shingles"))
        .filter(
            f"largest * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        )
    )
    prefixes = materialize(prefixes.drop("frequency"), "prefixes")

    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest_set"),
        F.max("largest").alias("largest_admitted"),
    )
    candidates = lookup_join(
        prefixes, Lookup(size_bounds, "shingle"), stored=True
    ).filter("largest >= smallest_set AND n_shingles <= largest_admitted")
    candidates = materialize(
        candidates.select("shingle", "node", "leader", "n_shingles"), "prefixes"
    )
    centres = candidates.groupBy("shingle").agg(
        F.min("node").alias("centre"), F.expr("min(leader) < max(leader) AS is_mixed")
    )
    with_centres = lookup_join(
        candidates, Lookup(centres.filter("is_mixed"), "shingle"), stored=True
    )
    return with_centres.select("centre", "node", "leader", "n_shingles").distinct()
