"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Compute MinHash signatures and collapse exact duplicates.
2. Group texts that match in an LSH band into a bucket. Large buckets are split into blocks, and each pair of
   blocks forms a *tile*, so a task only needs two blocks at a time and no candidate pair is missed.
3. Prune each tile's candidate pairs using only their signatures.
4. Fetch only the texts that are still in a candidate pair, and verify those pairs with exact Jaccard similarity.

Pairs are never shuffled. Each tile emits a link count per text and a spanning forest of its links.

Counting links requires every tile. Dropping near-duplicates only needs the clusters, so it skips tiles
whose texts are already known to be in the same cluster.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    rebatch_by_bytes,
    ranges,
    get_run_offsets,
    rebatch_by_group,
)
from slotcast.llm.components import connected_components, find_local_roots
from slotcast.llm.corpus import (
    filter_ids,
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_free_shuffle,
)
from slotcast.llm.minhash import VALUE_TYPE, SimilarityConfig
from slotcast.llm.words import mix64
from slotcast.operators.joins import skew_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.workspace import materialize

BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 2**19
_MATRIX_COLUMNS = 2_048
# Which side of a tile a block is on. A block compared with itself is on both sides.
_BOTH, _LEFT, _RIGHT = range(3)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each.

    ``n_links`` is the number of other documents that meet the similarity threshold, including exact duplicates.
    ``class_id`` is the minimum id in the document's connected component.

    A text shorter than one shingle only matches texts with the same words. Null texts are treated as empty,
    and all texts without words are duplicates of each other. Rows with a null id are dropped, and rows with
    the same id are deduplicated, keeping the maximum text. Other columns are ignored; empty input gives empty output.
    Long texts are never split: a task holds all shingles of a text and of the texts it is compared with.
    """
    index = _SimilarityIndex(
        select_id_and_text(deduplicate_by_id(docs)), similarity, block_texts
    )
    links = index.links(
        _assign_blocks(index.members, _find_shared_buckets(index.members)),
        "0L",
        "blocks - 1",
    )
    link_counts = (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(_roots(links), "doc_id", "left")
    )
    duplicates = index.copies
    all_docs = index.ids.join(duplicates, "doc_id", "left").withColumn(
        "first_id", F.coalesce("first_id", "doc_id")
    )
    joined = skew_join(
        all_docs,
        link_counts.withColumnRenamed("doc_id", "first_id"),
        "first_id",
        "left",
        "doc_id",
        duplicates,
    )
    n_links_expr = "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
    return joined.selectExpr(
        "doc_id", "coalesce(root, first_id) AS class_id", n_links_expr
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`similarity_classes` cluster, preserving all columns.

    The first pass compares each block of a bucket with itself and its two neighbours, which merges a group of
    near-duplicates in linear time. The second compares texts outside the bucket's largest cluster with all blocks.
    """
    docs = deduplicate_by_id(docs)
    index = _SimilarityIndex(select_id_and_text(docs), similarity, block_texts)
    buckets = materialize(_find_shared_buckets(index.members))
    roots = _roots(
        index.links(
            _assign_blocks(index.members, buckets),
            "greatest(own - 1, 0)",
            "least(own + 1, blocks - 1)",
        )
    )
    if (
        unmerged := _assign_unmerged_blocks(
            index.members, buckets.where("blocks > 2"), roots
        )
    ) is not None:
        roots = _roots(
            index.links(
                unmerged, "0L", "IF(own < stray_blocks, blocks, stray_blocks) - 1"
            ),
            roots,
        )
    return filter_ids(
        docs, materialize(roots.select("doc_id").union(index.later_copies)), keep=False
    )


class _SimilarityIndex:
    """MinHash LSH index of a corpus's distinct texts. ``copies`` maps exact duplicates to a canonical ``first_id``.

    ``members`` has one row per distinct text and ``band``, with its ``bucket`` and ``load`` (fraction of a block).
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, block_texts: int):
        schema = "doc_id long, digest binary, shingles long, signature binary"
        signatures = materialize(
            docs.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        digests = signatures.select("doc_id", "digest")
        digest_groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        duplicates = skew_join(
            digests, digest_groups.where("copies > 1"), "digest", spread_by="doc_id"
        )
        self.ids = signatures.select("doc_id")
        self.copies = materialize(duplicates.drop("digest"))
        self.later_copies = self.copies.where("doc_id != first_id").select("doc_id")
        distinct_signatures = filter_ids(signatures, self.later_copies, keep=False)
        self.members = _assign_buckets(distinct_signatures, similarity, block_texts)
        self._docs = docs
        self._similarity = similarity
        self._signatures = distinct_signatures.select("doc_id", "signature")

    def links(
        self, block_assignments: DataFrame, first_block_expr: str, last_block_expr: str
    ) -> DataFrame:
        """Return verified links between each member's ``own`` block and a block range given by two SQL expressions."""
        tile_rows = _explode_to_tiles(
            block_assignments.join(self._signatures, "doc_id"),
            first_block_expr,
            last_block_expr,
        )
        schema = "doc_id long, tile long, side int, band int"
        tile_rows = materialize_and_free_shuffle(
            _partition_by_tile(tile_rows).mapInArrow(
                partial(_prune_candidates, self._similarity), schema
            )
        )
        candidate_docs = filter_ids(self._docs, tile_rows).join(
            self.copies.drop("first_id"), "doc_id", "left"
        )
        tile_rows = tile_rows.join(candidate_docs.fillna({"copies": 1}), "doc_id")
        schema = "doc_id long, partner_id long, links long"
        return materialize_and_free_shuffle(
            _partition_by_tile(tile_rows).mapInArrow(
                partial(_verify_candidates, self._similarity), schema
            )
        )


def _roots(links: DataFrame, previous_roots: DataFrame | None = None) -> DataFrame:
    """Map each text to the minimum id in its connected component, omitting the roots themselves."""
    edges = links.select("doc_id", "partner_id")
    return connected_components(
        edges if previous_roots is None else edges.union(previous_roots)
    ).toDF("doc_id", "root")


def _assign_buckets(
    signatures: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    band_bytes = similarity.band_values * VALUE_TYPE.itemsize
    bucket_exprs = (
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    members = signatures.selectExpr(
        "doc_id",
        "shingles",
        f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)",
    )
    load = F.least(
        F.lit(1.0),
        F.greatest(F.lit(1 / block_texts), F.col("shingles") / _BLOCK_SHINGLES),
    )
    return members.select("doc_id", "band", "bucket", load.alias("load"))


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with more than one text, and the number of ``blocks`` each needs."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    return buckets.where("size > 1").drop("size")


def _assign_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Hash-partition the members of ``buckets`` into blocks, storing the block index in ``own``."""
    joined = skew_join(members, buckets, "bucket", spread_by="doc_id")
    return joined.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _assign_unmerged_blocks(
    members: DataFrame, buckets: DataFrame, roots: DataFrame
) -> DataFrame | None:
    """Assign blocks to the members of buckets that still contain multiple clusters, or return None if there are none.

    Texts outside a bucket's largest cluster go in the first ``stray_blocks`` blocks.
    """
    if buckets.isEmpty():
        return None
    members = skew_join(members, buckets.select("bucket"), "bucket", spread_by="doc_id")
    members = materialize(
        members.join(roots, "doc_id", "left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    clusters = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    agg_exprs = (
        F.count("*").alias("classes"),
        F.sum("load").alias("load"),
        F.max(F.struct("load", "root")).alias("main"),
    )
    unmerged_buckets = materialize(
        clusters.groupBy("bucket")
        .agg(*agg_exprs)
        .where("classes > 1")
        .withColumn("stray_blocks", F.expr("ceil(load - main.load)"))
        .selectExpr(
            "bucket",
            "main.root AS main_root",
            "stray_blocks",
            "stray_blocks + ceil(main.load) AS blocks",
        )
    )
    if unmerged_buckets.isEmpty():
        return None
    unmerged_block = F.pmod(F.xxhash64("doc_id"), "stray_blocks")
    main_cluster_block = F.col("stray_blocks") + F.pmod(
        F.xxhash64("doc_id"), F.col("blocks") - F.col("stray_blocks")
    )
    block_index = F.when(
        F.col("root") == F.col("main_root"), main_cluster_block
    ).otherwise(unmerged_block)
    return skew_join(
        members, unmerged_buckets, "bucket", spread_by="doc_id"
    ).withColumn("own", block_index)


def _explode_to_tiles(
    block_assignments: DataFrame, first_block_expr: str, last_block_expr: str
) -> DataFrame:
    """Return one row per text and tile that it belongs to, including the text's signature."""
    return block_assignments.selectExpr(
        "*", f"explode(sequence({first_block_expr}, {last_block_expr})) AS other"
    ).selectExpr(
        "doc_id",
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        f"CASE WHEN own = other THEN {_BOTH} WHEN own < other THEN {_LEFT} ELSE {_RIGHT} END AS side",
        "band",
        "signature",
    )


def _partition_by_tile(tile_rows: DataFrame) -> DataFrame:
    # Tiles are far more expensive than their size suggests, so fix the partition count to prevent AQE coalescing.
    return tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", "side")


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        hashes, offsets = similarity.shingles(batch["text"])
        digests = np.column_stack(
            [
                np.add.reduceat(values, offsets[:-1])
                for values in (hashes, mix64(hashes))
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [row.tobytes() for row in digests],
                "shingles": np.diff(offsets),
                "signature": [
                    row.tobytes() for row in similarity.signatures(hashes, offsets)
                ],
            }
        )


def _prune_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield the tile rows that are in at least one candidate pair after signature pruning."""
    for batch in rebatch_by_group(
        batches, "tile", lambda rows: _get_comparison_ranges(rows)[1] + 8, 2**17
    ):
        signatures = (
            get_bytes_and_offsets(batch["signature"])[0]
            .view(VALUE_TYPE)
            .reshape(len(batch), -1)
        )
        pair_counts = np.bincount(
            np.concatenate(_find_candidate_pairs(similarity, batch, signatures))
        )
        yield batch.drop_columns("signature").take(np.flatnonzero(pair_counts))


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify pairs exactly and yield each linked row's link count within its tile and its local component root."""

    def estimate_cost(rows: pa.RecordBatch) -> np.ndarray:
        return (
            8 * _get_comparison_ranges(rows)[1]
            + pc.binary_length(rows["text"]).to_numpy()
            + 64
        )

    for batch in rebatch_by_group(batches, "tile", estimate_cost, 2**20):
        hashes, offsets = similarity.shingles(batch["text"])
        left, right = _find_candidate_pairs(
            similarity, batch, similarity.signatures(hashes, offsets)
        )
        shingle_sets = [
            pc.unique(hashes[start:end]).to_numpy() for start, end in pairwise(offsets)
        ]
        tile_offsets = get_run_offsets(batch["tile"].to_numpy())
        intersection_sizes = np.zeros(len(left), np.int64)
        for (start, end), pair_range in zip(
            pairwise(tile_offsets), pairwise(np.searchsorted(left, tile_offsets))
        ):
            tile_pairs = slice(*pair_range)
            intersection_sizes[tile_pairs] = _compute_intersection_sizes(
                shingle_sets[start:end],
                left[tile_pairs] - start,
                right[tile_pairs] - start,
            )
        set_sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        is_similar = (
            intersection_sizes
            / (set_sizes[left] + set_sizes[right] - intersection_sizes)
            >= similarity.threshold
        )
        left, right = left[is_similar], right[is_similar]

        doc_ids = batch["doc_id"].to_numpy()
        duplicate_counts = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, left, duplicate_counts[right])
        np.add.at(link_counts, right, duplicate_counts[left])
        nodes, node_indices = np.unique(doc_ids, return_inverse=True)
        root_ids = nodes[
            find_local_roots(len(nodes), node_indices[left], node_indices[right])
        ][node_indices]
        yield pa.record_batch(
            {"doc_id": doc_ids, "partner_id": root_ids, "links": link_counts}
        ).filter(link_counts > 0)


def _get_comparison_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start index and count of the subsequent rows that it is compared with."""
    tile_offsets = get_run_offsets(batch["tile"].to_numpy())
    side = batch["side"].to_numpy()
    tile_indices = offsets_to_row_indices(tile_offsets)
    tile_ends = tile_offsets[1:][tile_indices]
    right_counts = np.bincount(
        tile_indices[side == _RIGHT], minlength=len(tile_offsets)
    )[tile_indices]
    counts = np.select(
        [side == _BOTH, side == _LEFT],
        [tile_ends - np.arange(len(batch)) - 1, right_counts],
        0,
    )
    return tile_ends - counts, counts


def _find_candidate_pairs(
    similarity: SimilarityConfig, batch: pa.RecordBatch, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass pruning. Each pair is only emitted for its first matching band."""
    starts, counts = _get_comparison_ranges(batch)
    left = np.repeat(np.arange(len(batch)), counts)
    right = ranges(starts, counts)
    bands = batch["band"].to_numpy()
    for band, keys in enumerate(similarity.band_keys(signatures)[: bands.max()]):
        keep_mask = (keys[left] != keys[right]) | (bands[left] <= band)
        left, right = left[keep_mask], right[keep_mask]
    return similarity.prune(signatures, left, right)


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using matrix multiplication when many pairs make it cheaper."""
    if len(left) <= len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])
    shingle_ids = pc.dictionary_encode(np.concatenate(sets)).indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    rows = rows[is_shared[shingle_ids]]
    shingle_ids = shingle_ids[is_shared[shingle_ids]]
    chunk_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids], _MATRIX_COLUMNS
    )
    intersection_sizes = np.zeros(len(left), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence_matrix = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        incidence_matrix[
            rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
        ] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T)[
            left, right
        ].astype(np.int64)
    return intersection_sizes
