"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

LSH buckets are never truncated or expanded into all candidate pairs. Instead:

1. Documents with identical shingle sets are deduplicated before banding.
2. Each bucket member is verified against the bucket's most central member. This resolves buckets
   of size two and clusters of near-identical documents with one comparison per member.
3. In buckets that still span multiple components, an exact overlap bound prunes documents that
   share too few shingles with other components to match. This resolves clusters that only have
   boilerplate in common.
4. The remaining documents are compared exactly, in bounded-size tiles that emit only a spanning
   forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, factorize, hash64, arrow_to_numpy
from matricula.llm.components import connected_components, with_component
from matricula.llm.superminhash import compute_band_keys
from matricula.llm.tables import checkpoint, packed, split_by_ids, unpack_row
from matricula.llm.tiles import assign_tiles, map_tiles, with_bucket_centre
from matricula.llm.words import split_record_batches, build_text_shingles
from matricula.operators.joins import lookup_join, with_key_in

_SET_KEY = ["n_shingles", "set_sum", "set_check"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent`
    percent. With the default banding, a pair at exactly 80% shares no bucket with a probability of
    about three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    slots_per_band: int = 5
    block_shingles: int = 200_000

    def sets(self, texts: pa.Array) -> Ragged:
        return build_text_shingles(texts, self.shingle_words).distinct()

    def links(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the connected component of matching documents, and that
    document is marked as kept. A text shorter than one shingle uses its full word sequence as a
    single shingle. Null and blank texts have no shingles and never match. Rows with a null id never
    match and are always kept. Rows sharing an id are treated as one document with the matches of
    all their texts. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = checkpoint(_compute_signatures(texts, config), "sketches")
    comparable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_docs = comparable.groupBy(*_SET_KEY).agg(
        F.min("doc_id").alias("original"), F.first("buckets").alias("buckets")
    )
    exact_edges = lookup_join(
        comparable, canonical_docs.drop("buckets"), _SET_KEY
    ).select("doc_id", "original")

    members = checkpoint(_find_colliding_buckets(canonical_docs), "buckets")
    candidates, _ = split_by_ids(texts, members.select("doc_id"))
    shingle_sets = checkpoint(_compute_shingle_sets(candidates, config), "sets")
    centre_components = connected_components(
        _verify_pairs(_pairs_with_centres(members), shingle_sets, config)
    )
    unresolved = with_component(
        members.filter("size > 2"), "doc_id", centre_components, "component"
    )
    remaining_edges = _find_remaining_links(unresolved, shingle_sets, config)

    components = connected_components(
        exact_edges.union(centre_components).union(remaining_edges)
    )
    grouped = with_component(signatures, "doc_id", components, "component_id")
    kept_expr = "doc_id <=> component_id AS kept"
    return grouped.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    If several rows share the kept id, the one whose text sorts last is retained.
    """
    id_counts = (
        find_near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = checkpoint(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    _, unique_docs = split_by_ids(docs, duplicate_ids.select("doc_id"))
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    repeated_id_docs, _ = split_by_ids(
        docs, duplicate_ids.filter("kept").select("doc_id")
    )
    deduplicated = (
        packed(repeated_id_docs)
        .groupBy("row.doc_id")
        .agg(F.max_by("row", F.struct("row.text")))
    )
    return unique_docs.union(unpack_row(deduplicated.toDF("doc_id", "row")))


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each shingle set's size, its 128-bit hash and its LSH bucket in every band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            shingle_sets = config.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "set_sum": shingle_sets.sums(shingle_sets.values).view(np.int64),
                    "set_check": shingle_sets.sums(hash64(shingle_sets.values)).view(
                        np.int64
                    ),
                    "buckets": compute_band_keys(
                        shingle_sets, config.bands, config.slots_per_band
                    ).to_lists(),
                }
            )

    schema = "doc_id long, n_shingles long, set_sum long, set_check long, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            shingle_sets = config.sets(batch["text"]).to_lists()
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    return texts.distinct().mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def _find_colliding_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return (doc_id, bucket, size) rows for buckets with more than one member."""
    members = canonical_docs.selectExpr(
        "original AS doc_id", "explode(buckets) AS bucket"
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return lookup_join(members, bucket_sizes.filter("size > 1"), ["bucket"], "inner")


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    pairs = with_bucket_centre(members, "doc_id").selectExpr(
        "doc_id", "centre.doc_id AS centre"
    )
    return pairs.filter("doc_id != centre").distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_sets, centre_sets = Ragged.of_lists(batch["shingles"]), Ragged.of_lists(
                batch["central"]
            )
            overlap = [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(doc_sets, centre_sets)
            ]
            is_match = config.links(
                np.array(overlap), doc_sets.sizes + centre_sets.sizes
            )
            yield batch.select(["doc_id", "centre"]).filter(is_match)

    with_doc_sets = lookup_join(pairs, shingle_sets, ["doc_id"], "inner")
    with_both_sets = lookup_join(
        with_doc_sets, shingle_sets.toDF("centre", "central"), ["centre"], "inner"
    )
    return with_both_sets.mapInArrow(verify_batches, "doc_id long, centre long")


def _filter_cross_component(df: DataFrame, key: str, having: str = "true") -> DataFrame:
    """Keep rows whose `key` spans multiple components and meets the aggregate `having` clause."""
    is_cross_component = F.expr(
        f"min(component) < max(component) AND {having} AS mixed"
    )
    return with_key_in(
        df, df.groupBy(key).agg(is_cross_component).filter("mixed"), [key]
    )


def _find_remaining_links(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Find edges between components that share a bucket but were not merged via its centre."""
    members = checkpoint(_filter_cross_component(members, "bucket"), "open-buckets")
    # At threshold p, the smaller document of a match shares at least 2p / (100 + p) of its shingles.
    can_match = (
        f"bool_or(({100 + config.percent}) * shared >= {2 * config.percent} * weight)"
    )
    members = lookup_join(
        members,
        _prune_by_shingle_overlap(members, shingle_sets, config),
        ["doc_id"],
        "inner",
    )
    members = checkpoint(
        _filter_cross_component(members, "bucket", can_match), "open-buckets"
    )
    if members.isEmpty():
        return members.select("doc_id", "component")

    # Merge overlapping buckets into clusters to avoid comparing the same pair once per band.
    min_ids = members.groupBy("bucket").agg(F.min("doc_id").alias("first"))
    clusters = connected_components(
        lookup_join(members, min_ids, ["bucket"]).select("doc_id", "first").distinct()
    )
    docs = members.select("doc_id", "component", "weight").distinct()
    docs = with_component(docs, "doc_id", clusters, "crowd")
    component_sizes = docs.groupBy("crowd", "component").count()
    largest = component_sizes.groupBy("crowd").agg(
        F.expr("max(struct(count, component)).component largest")
    )
    docs = checkpoint(lookup_join(docs, largest, ["crowd"]), "crowds")
    tiled = assign_tiles(
        docs,
        "crowd",
        "doc_id",
        config.block_shingles,
        "weight",
        settled="component = largest",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, config)

    return map_tiles(
        lookup_join(tiled, shingle_sets, ["doc_id"], "inner"),
        compare_tile,
        "component long, other long",
    )


def _prune_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match.

    The `weight` column holds the document's total shingle count.
    """
    docs = lookup_join(
        shingle_sets,
        members.select("doc_id", "component").distinct(),
        ["doc_id"],
        "inner",
    )
    shingles = docs.selectExpr(
        "doc_id", "component", "CAST(size(shingles) AS BIGINT) AS weight", "shingles"
    ).withColumn("shingles", F.explode("shingles"))
    overlap_counts = (
        _filter_cross_component(shingles, "shingles")
        .groupBy("doc_id")
        .agg(F.min("weight").alias("weight"), F.count("*").alias("shared"))
    )
    return checkpoint(
        overlap_counts.filter(f"100 * shared >= {config.percent} * weight"), "bounds"
    )


def _find_spanning_links(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Compare the two sides of a tile and return only the edges that merge two components."""
    hashes = Ragged.of_lists(tile["shingles"])
    codes, vocabulary = factorize(hashes.values)
    shingle_sets = Ragged(codes, hashes.bounds)
    left, right = (
        np.flatnonzero(arrow_to_numpy(tile[side])) for side in ("on_left", "on_right")
    )
    right_sets = shingle_sets.take(right)
    labels = arrow_to_numpy(tile["component"]).copy()
    in_left_set = np.zeros(len(vocabulary), bool)
    edges = []
    for row, left_set in zip(left, shingle_sets.take(left)):
        is_cross_component = labels[right] != labels[row]
        if not is_cross_component.any():
            continue
        in_left_set[left_set] = True
        is_match = config.links(
            right_sets.sums(in_left_set[right_sets.values]),
            right_sets.sizes + len(left_set),
        )
        in_left_set[left_set] = False
        matched_labels = np.unique(labels[right[is_cross_component & is_match]])
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["component", "other"]
    )
