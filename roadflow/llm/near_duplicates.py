"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two documents share an edge if their probability Jaccard similarity is at least the threshold. The
clusters cover every edge between documents in the same LSH bucket, without enumerating pairs:

- Documents with identical profiles are deduplicated to one representative.
- Shingles unique to one candidate prune most bucket members that cannot match. A document's
  ``excess`` is the weight of those shingles divided by the weight of its other shingles, and the
  similarity of two documents is at most 1 / (1 + the sum of their excesses).
- A bucket's centre is its member with the lowest excess, and buckets with the same centre form a
  neighbourhood. Each neighbourhood is split into tiles of bounded size, each verified in one task.
- In a neighbourhood with several tiles, members left outside its largest cluster are then compared
  with all the other members, tile by tile.

A bucket or neighbourhood may hold much of the corpus, so its aggregates are materialised before
being joined back to its members: adaptive query execution splits a skewed key only in a join of two
plain shuffles, never in a join directly on top of an aggregate.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadflow.llm.arrays import flatten_list_columns, sizes_to_offsets
from roadflow.llm.components import connected_components
from roadflow.llm.corpus import nest_rows, prepare_document_texts, deduplicate_by_id
from roadflow.llm.probminhash import TOLERANCE, ProbMinHash, find_spanning_edges
from roadflow.llm.workspace import Workspace, limit_text_batches
from roadflow.operators.joins import join_lookup

# A document occupies one tile slot (the "places" column) per this many shingles, rounded up.
SHINGLES_PER_SLOT = 2048


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters near-duplicates using a similarity threshold and shingling and banding settings.

    A task verifies a small multiple of ``tile_size`` documents at a time.
    """

    threshold: float = 0.8
    sketching: ProbMinHash = ProbMinHash()
    tile_size: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``class_id``, the lowest id in its cluster.

        Case and whitespace are ignored. A text shorter than a shingle matches only equal texts, and
        null and empty texts form one cluster. Duplicate rows count once; rows with a null id are
        excluded.
        """
        limit_text_batches(docs.sparkSession)
        texts = prepare_document_texts(docs)
        with Workspace(docs.sparkSession, "near-duplicates") as workspace:
            sketches = workspace.table(self.sketching.sketches(texts))
            representatives = workspace.table(
                sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
            )
            members = _find_candidate_buckets(workspace, sketches, representatives)
            candidates = workspace.table(
                members.select(col("node").alias("doc_id")).distinct()
            )
            candidate_texts = join_lookup(texts, candidates, "doc_id", how="semi")
            profiles = workspace.table(
                self.sketching.profiles(candidate_texts).toDF("node", "profile")
            )

            members = workspace.replace(
                members, members.join(_compute_excess_and_slots(profiles), "node")
            )
            neighbourhoods = self._neighbourhoods(workspace, members)
            roots = connected_components(
                workspace, self._verified(_assign_tiles(neighbourhoods), profiles)
            )
            unresolved = self._across_tiles(
                workspace, neighbourhoods.filter(col("tiles") > 1), roots
            )
            if not unresolved.isEmpty():
                roots = connected_components(
                    workspace, roots.union(self._verified(unresolved, profiles))
                )
            return workspace.result(
                sketches.join(representatives, "digest")
                .join(roots, "node", "left")
                .select("doc_id", coalesce("root", "node").alias("class_id"))
            )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Return the document with the lowest id in each cluster, with all its columns."""
        docs = deduplicate_by_id(docs)
        duplicates = (
            self.classes(docs).filter(col("doc_id") != col("class_id")).select("doc_id")
        )
        return join_lookup(nest_rows(docs), duplicates, "doc_id", how="anti").select(
            "row.*"
        )

    def _neighbourhoods(self, workspace: Workspace, members: DataFrame) -> DataFrame:
        """Return members that could match, as ``node``, ``places``, ``centre`` and ``tiles``."""
        centres = members.groupBy("bucket").agg(
            F.min(struct("excess", "node")).alias("best")
        )
        max_similarity = 1 / (1 + col("excess") + col("best.excess"))
        neighbours = workspace.table(
            members.join(workspace.table(centres), "bucket")
            .filter(max_similarity >= self.threshold - TOLERANCE)
            .select(col("best.node").alias("centre"), "node", "places")
            .distinct()
        )
        n_tiles = ceil(F.sum("places") / self.tile_size).alias("tiles")
        return neighbours.join(
            workspace.table(neighbours.groupBy("centre").agg(n_tiles)), "centre"
        )

    def _across_tiles(
        self, workspace: Workspace, neighbourhoods: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Assign members to a grid of tiles for cross-tile comparison.

        The grid has one column per original tile, and one row per ``tile_size`` slots occupied by
        members outside the largest cluster.
        """
        clustered = neighbourhoods.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        cluster_sizes = clustered.groupBy("centre", "root").agg(
            F.sum("places").alias("places")
        )
        grids = cluster_sizes.groupBy("centre").agg(
            max_by("root", struct("places", "root")).alias("largest"),
            ceil((F.sum("places") - F.max("places")) / self.tile_size).alias("rows"),
        )
        n_rows, n_cols = col("rows"), col("tiles")
        row_idx = _hash_bucket(n_rows)
        col_idx = _hash_bucket(n_cols)
        col_tiles = transform(
            sequence(lit(0), n_rows - 1), lambda row: row * n_cols + col_idx
        )
        row_tiles = sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
        is_outside_largest = col("root") != col("largest")
        tile_ids = when(
            is_outside_largest, array_union(col_tiles, row_tiles)
        ).otherwise(col_tiles)
        unresolved = clustered.join(workspace.table(grids.filter(n_rows > 0)), "centre")
        assignments = unresolved.select(
            "centre", explode(tile_ids).alias("tile"), "node", "root"
        )
        return workspace.table(assignments)

    def _verified(self, assignments: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return verified spanning edges that connect all matching clusters within each tile."""
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            nodes = tile["node"].to_numpy()
            offsets = sizes_to_offsets(tile["weight"].to_numpy())
            shingles, roots = (
                *flatten_list_columns(tile, "profile"),
                tile["root"].to_numpy(),
            )
            edges = nodes[find_spanning_edges(offsets, shingles, roots, threshold)]
            return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

        tiles = assignments.join(profiles, "node").withColumn("weight", size("profile"))
        return tiles.groupBy("centre", "tile").applyInArrow(
            verify_tile, "node long, other long"
        )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("centre", "node"), n_buckets)


def _assign_tiles(neighbourhoods: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, and replicate the centre to all."""
    all_tiles = sequence(lit(0), col("tiles") - 1)
    hashed_tile = array(_hash_bucket(col("tiles")))
    tile_ids = when(col("node") == col("centre"), all_tiles).otherwise(hashed_tile)
    return neighbourhoods.select(
        "centre", explode(tile_ids).alias("tile"), "node", col("node").alias("root")
    )


def _find_candidate_buckets(
    workspace: Workspace, sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``bucket`` and ``node`` for each representative that shares a bucket with another."""
    nodes = sketches.withColumnRenamed("doc_id", "node")
    deduplicated = nodes.join(representatives.select("node"), "node")
    members = deduplicated.select(explode("buckets").alias("bucket"), "node")
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    return workspace.table(
        members.join(workspace.table(shared_buckets.select("bucket")), "bucket", "semi")
    )


def _compute_excess_and_slots(profiles: DataFrame) -> DataFrame:
    """Return each node's ``excess`` and the number of tile slots it occupies (``places``)."""
    unshared_weights = (
        profiles.select("node", explode("profile").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            count("*").alias("weight"),
        )
        .filter(col("node") == col("last"))
        .groupBy("node")
        .agg(F.sum("weight").alias("private"))
    )
    total_weight = col("weight")
    unshared_weight = coalesce("private", lit(0))
    return (
        profiles.select("node", size("profile").alias("weight"))
        .join(unshared_weights, "node", "left")
        .filter(unshared_weight < total_weight)
        .select(
            "node",
            try_divide(unshared_weight, total_weight - unshared_weight).alias("excess"),
            ceil(total_weight / SHINGLES_PER_SLOT).alias("places"),
        )
    )
