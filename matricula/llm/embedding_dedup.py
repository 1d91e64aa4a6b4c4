"""Near-duplicate vector detection using learned binary codes, Hamming tables and exact reranking.

Identical vectors are deduplicated into a single point. The hash tables store only the 32-byte
codes, and full vectors are shuffled only to buckets where they have a candidate match. Each pair is
evaluated once, in the first table where it collides. Oversized buckets are split into tiles rather
than truncated, and each tile returns link counts and a spanning forest instead of all its pairs.

Points within half the threshold angle of a common centre are all linked to each other. A dense
cluster of near-duplicates is therefore counted as a clique, using one comparison per member, and
the tiles compare its members only with points outside the clique.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, arrow_to_numpy
from matricula.llm.components import connected_components, union_find, with_component
from matricula.llm.itq import (
    CODE_WORDS,
    HammingTables,
    Quantiser,
    to_scaled_matrix,
    l2_normalize,
)
from matricula.llm.tables import checkpoint
from matricula.llm.tiles import assign_tiles, map_tiles, with_bucket_centre
from matricula.operators.joins import lookup_join, anti_join

_LINKS_SCHEMA = "point long, links long, root long"
_EPSILON = 1e-9
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for embedding deduplication.

    The index is fitted on `sample_size` distinct vectors to reach the target `recall` for pairs
    with a similarity of exactly `cosine`; recall is higher for more similar pairs. All vectors are
    indexed. Clique detection runs on buckets with more than `crowd_points` points.
    """

    cosine: float = 0.9
    recall: float = 0.995
    sample_size: int = 4096
    block_points: int = 1024
    crowd_points: int = 256
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found at or above the cosine threshold, in double precision.
    `component_id` is the smallest id in the connected component, and rows with that id are kept.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id
    have no links. Vectors of different dimensions are never linked. Duplicate rows and ids count as
    separate vectors. Other columns are ignored, and empty input gives an empty result.
    """
    hashed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT)",
        "embedding",
        f"if({_VALID_VECTOR_FILTER}, struct(xxhash64(embedding) AS high, hash(embedding) AS low), NULL) digest",
    )
    points = (
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("smallest"),
            F.count("*").alias("copies"),
        )
    )
    points = checkpoint(
        points.withColumn("point", F.monotonically_increasing_id()), "points"
    )
    links = _link_points(points, config)

    roots = connected_components(links.select("point", "root"))
    components = with_component(points.drop("embedding"), "point", roots, "root")
    component_ids = components.groupBy("root").agg(F.min("smallest").alias("name"))
    link_counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = lookup_join(
        lookup_join(components, link_counts, ["point"]), component_ids, ["root"]
    )
    return lookup_join(hashed.drop("embedding"), point_stats, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = EmbeddingDedupConfig.cosine,
    probes: int = 1024,
) -> float:
    """Estimate the recall of `result`, the output of `find_near_duplicate_vectors`.

    Up to `probes` vectors, sampled by id hash, are sent to every task and compared with all rows by
    brute force. Invalid vectors and duplicate ids are never sampled. Returns 1 if the probes have
    no true links.
    """
    valid_vectors = vectors.select("vec_id", "embedding").filter(_VALID_VECTOR_FILTER)
    link_counts = result.groupBy("vec_id").agg(
        F.expr("max(n_links) links"), F.expr("count(*) = 1 once")
    )
    eligible = lookup_join(
        valid_vectors, link_counts.filter("once"), ["vec_id"], "inner"
    )
    sample = eligible.orderBy(F.xxhash64("vec_id")).limit(probes).toArrow()
    if not len(sample):
        return 1.0
    probe_vectors = Ragged.of_lists(sample["embedding"])
    dims = probe_vectors.sizes
    probe_matrix = l2_normalize(
        to_scaled_matrix(probe_vectors, probe_vectors.sizes.max())
    )

    @F.arrow_udf("long")
    def count_probe_matches(embeddings: pa.Array) -> pa.Array:
        batch = Ragged.of_lists(embeddings)
        is_match = (
            l2_normalize(to_scaled_matrix(batch, dims.max())) @ probe_matrix.T
            >= threshold
        )
        return pa.array((is_match & (batch.sizes[:, None] == dims)).sum(axis=1))

    num_true_links = valid_vectors.agg(F.sum(count_probe_matches("embedding"))).first()[
        0
    ] - len(sample)
    return (
        int(arrow_to_numpy(sample["links"]).sum()) / num_true_links
        if num_true_links > 0
        else 1.0
    )


def _link_points(points: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Return each point's link count and local root per clique or tile, as `_LINKS_SCHEMA` rows."""
    sample = points.orderBy("digest").limit(config.sample_size).select("embedding")
    sample = Ragged.of_lists(sample.toArrow()["embedding"])
    if not len(sample):
        return points.selectExpr("point", "copies AS links", "point AS root")
    rng = np.random.default_rng(config.seed)
    sample = l2_normalize(to_scaled_matrix(sample, np.bincount(sample.sizes).argmax()))
    quantiser = Quantiser.fit(sample, rng)
    tables = HammingTables.fit(
        quantiser, sample, points.count(), config.cosine, config.recall, rng
    )
    encoded = checkpoint(_encode_points(points, quantiser), "codes")
    cliques = checkpoint(
        _find_cliques(_assign_buckets(encoded, tables), points, config), "cliques"
    )
    entries = _tag_clique_entries(encoded, cliques, tables)
    tiled = assign_tiles(
        entries, "bucket", "point", config.block_points, settled="settled"
    )
    tiled = tiled.drop("bucket", "settled")

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(
            np.bincount(_candidate_pairs(tile, tables).ravel(), minlength=len(tile)) > 0
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank_candidates(tile, _candidate_pairs(tile, tables), config.cosine)

    candidates = map_tiles(tiled, filter_candidates, tiled.schema)
    candidate_vectors = lookup_join(
        candidates, points.select("point", "copies", "embedding"), ["point"], "inner"
    )
    clique_totals = cliques.groupBy("clique").agg(
        F.expr("sum(copies) total"), F.expr("min(point) root")
    )
    clique_links = lookup_join(cliques, clique_totals, ["clique"]).selectExpr(
        "point", "total - copies links", "root"
    )
    return clique_links.union(
        checkpoint(map_tiles(candidate_vectors, rerank, _LINKS_SCHEMA), "reranked")
    )


def _find_cliques(
    entries: DataFrame, points: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Return (point, copies, clique) for points near the centre of an oversized bucket."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = (
            l2_normalize(to_scaled_matrix(v, v.sizes.max()))
            for v in map(Ragged.of_lists, (left, right))
        )
        return pa.array((left * right).sum(axis=1))

    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    large_buckets = bucket_sizes.filter(F.col("size") > config.crowd_points)
    members = lookup_join(
        entries.select("point", "bucket"), large_buckets, ["bucket"], "inner"
    )
    with_centres = with_bucket_centre(checkpoint(members, "crowds"), "point")
    assignments = with_centres.groupBy("point").agg(
        F.max("centre")["point"].alias("clique")
    )
    member_vectors = lookup_join(
        assignments, points.select("point", "copies", "embedding"), ["point"], "inner"
    )
    centre_pairs = lookup_join(
        member_vectors,
        points.selectExpr("point clique", "embedding centre"),
        ["clique"],
        "inner",
    )
    half_angle_cosine = ((1 + config.cosine) / 2) ** 0.5 + _EPSILON
    clique_members = centre_pairs.filter(
        cosine_similarity("embedding", "centre") >= half_angle_cosine
    )
    return clique_members.select("point", "copies", "clique")


def _tag_clique_entries(
    encoded: DataFrame, cliques: DataFrame, tables: HammingTables
) -> DataFrame:
    """Return table entries tagged with `clique`, marking each bucket's largest clique `settled`."""
    singletons = anti_join(encoded, cliques, ["point"]).selectExpr(
        "*", "-1 - point AS clique"
    )
    clique_members = lookup_join(encoded, cliques.drop("copies"), ["point"], "inner")
    entries = _assign_buckets(clique_members, tables)
    clique_sizes = entries.groupBy("bucket", "clique").count()
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, clique)).clique AS largest")
    )
    clique_entries = lookup_join(entries, largest_cliques, ["bucket"]).withColumn(
        "settled", F.expr("clique = largest")
    )
    singleton_entries = _assign_buckets(singletons, tables).withColumn(
        "settled", F.lit(False)
    )
    return singleton_entries.unionByName(
        checkpoint(clique_entries.drop("largest"), "clique-entries")
    )


def _encode_points(points: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Ragged.of_lists(batch["embedding"])
            codes = quantiser.codes(
                l2_normalize(to_scaled_matrix(vectors, len(quantiser.mean)))
            )
            codes = Ragged(
                codes.ravel(), CODE_WORDS * np.arange(len(batch) + 1)
            ).to_lists()
            yield pa.record_batch(
                {"point": batch["point"], "size": vectors.sizes, "code": codes}
            )

    schema = "point long, size long, code array<long>"
    return points.select("point", "embedding").mapInArrow(encode, schema)


def _assign_buckets(encoded: DataFrame, tables: HammingTables) -> DataFrame:
    """Explode each point into one row per hash table, with its `bucket` in that table."""
    masks = ", ".join(
        f"array{tuple(mask)}" for mask in tables.masks.view(np.int64).tolist()
    )
    masks = f"CAST(array({masks}) AS ARRAY<ARRAY<BIGINT>>)"
    key = ", ".join(f"code[{word}] & mask[{word}]" for word in range(CODE_WORDS))
    entries = encoded.selectExpr("*", f"posexplode({masks}) AS (number, mask)")
    return entries.selectExpr("*", f"xxhash64(number, size, {key}) AS bucket").drop(
        "size", "mask"
    )


def _candidate_pairs(tile: pa.Table, tables: HammingTables) -> np.ndarray:
    """Return the tile's distinct candidate pairs as a (2, n) array of row indices."""
    codes = Ragged.of_lists(tile["code"]).values.view(np.uint64).reshape(-1, CODE_WORDS)
    on_left = arrow_to_numpy(tile["on_left"])
    on_right = arrow_to_numpy(tile["on_right"])
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    left_matches, right_matches = tables.candidates(
        codes[left], codes[right], tile["number"][0].as_py()
    )
    pairs = np.array([left[left_matches], right[right_matches]])
    clique_ids = arrow_to_numpy(tile["clique"])
    pairs = pairs[:, clique_ids[pairs[0]] != clique_ids[pairs[1]]]
    return pairs[:, pairs[0] < pairs[1]] if on_left[0] and on_right[0] else pairs


def _rerank_candidates(tile: pa.Table, pairs: np.ndarray, threshold: float) -> pa.Table:
    vectors = Ragged.of_lists(tile["embedding"])
    matrix = to_scaled_matrix(vectors, vectors.sizes.max())
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    src, dst = pairs[
        :, dot_products[*pairs] / (norms[pairs[0]] * norms[pairs[1]]) >= threshold
    ]

    points = arrow_to_numpy(tile["point"])
    copies = arrow_to_numpy(tile["copies"])
    link_counts = np.zeros(len(tile), np.int64)
    roots = points.copy()
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    node_indices, root_indices = union_find(src, dst)
    roots[node_indices] = points[root_indices]
    return pa.table({"point": points, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
