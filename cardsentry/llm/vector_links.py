"""Near-duplicate vectors by cosine, with navigable small-world graphs per shard.

Equal vectors of a label become one first. The rest of each label is dealt into
shards, and each shard gets a graph. Every shard is then searched with all
vectors of its label, shard against shard, each pair of shards once. Before a
search, an audit compares the graph's answers for some vectors with exact ones
and widens the beam until they agree; a vector whose whole beam is linked gets a
wider one. Found neighbours are verified by cosine in double precision. Tasks
return a row per vector with its number of links and one vector it can reach;
components are united from those.

Defined results: vectors that are null, zero or hold null or non-finite numbers,
and vectors without a label, link with nothing. Repeated rows are copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.llm.small_world import SmallWorld
from cardsentry.llm.vectors import matrix, packed, unpacked, usable, with_blocks
from cardsentry.session import cut_lineage

SHARD = 8192
AT_ONCE = 256
AUDITED = 32
AUDIT_RECALL = 0.95
#: A wider beam costs more than comparing all vectors of a shard.
WIDEST = 1024
EXACT_AT_ONCE = 128
SHARDS = "label int, width int, block int, blocks int, ids binary, copies binary, vectors binary, layers array<binary>"


def build_shard(table: pa.Table) -> pa.Table:
    """One row with a shard's vectors, in random order, and the links of its graph."""
    order = np.random.default_rng(3).permutation(len(table))
    vectors = matrix(table["embedding"])[order]
    graph = SmallWorld(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    first = table.slice(0, 1)
    return first.select(["label", "width", "block", "blocks"]).append_column(
        "ids", pa.array([packed(table["id"].to_numpy()[order])])
    ).append_column("copies", pa.array([packed(table["copies"].to_numpy()[order])])).append_column(
        "vectors", pa.array([packed(vectors)])
    ).append_column("layers", pa.array([[packed(layer) for layer in graph.layers]]))


def audited_beam(graph: SmallWorld, queries: np.ndarray, beam: int = 64) -> int | None:
    """The narrowest beam, by doubling, whose ten nearest agree with an exact search of some queries; None if no beam does."""
    sample = queries[:: max(1, len(queries) // AUDITED)].astype(np.float32)
    exact = sample @ graph.vectors.T
    nearest = min(10, exact.shape[1])
    bar = np.partition(exact, -nearest, 1)[:, -nearest][:, None] - 1e-6
    while beam < min(len(graph.vectors), WIDEST):
        _, scores = graph.search(sample, beam)
        if (scores[:, :nearest] >= bar).mean() >= AUDIT_RECALL:
            return beam
        beam *= 2
    return None


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent`` gives the smallest member of each set."""
    while (differ := parent[a] != parent[b]).any():
        x, y = parent[a[differ]], parent[b[differ]]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _link_shards(similarity: float):
    """The task that searches one shard's graph with the vectors of another, or with its own."""

    def link(queried: pa.Table, searched: pa.Table) -> pa.Table:
        sides = []
        for table in (queried, searched):
            width = table["width"][0].as_py()
            vectors = unpacked(table["vectors"][0], np.float64, width)
            sides.append((unpacked(table["ids"][0], np.int64), unpacked(table["copies"][0], np.int64), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
        (ids, copies, queries), (other_ids, other_copies, points) = sides
        same = queried["block"][0].as_py() == searched["block"][0].as_py()
        graph = SmallWorld(points, layers=[unpacked(x, np.int32, 32) for x in searched["layers"][0]])
        beam = audited_beam(graph, queries)
        links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
        parent = np.arange(len(ids) + len(other_ids))
        if same:
            parent[len(ids) :] = np.arange(len(ids))
        for start in range(0, len(ids), AT_ONCE):
            rows = np.arange(start, min(len(ids), start + AT_ONCE))
            if beam:
                near, scores = graph.search(queries[rows], beam)
                full = scores[:, -1] >= similarity - 1e-3
                maybe = (scores >= similarity - 1e-3) & ~full[:, None]
                query, node = np.repeat(rows, maybe.sum(1)), near[maybe]
                sure = (queries[query] * points[node]).sum(1) >= similarity
                if same:
                    sure &= query != node
                query, node = query[sure], node[sure]
                np.add.at(links, query, other_copies[node])
                if not same:
                    np.add.at(other_links, node, copies[query])
                parent = unite(parent, query, node + len(ids))
                rows = rows[full]
            # More links than the beam holds, or no beam to trust: every vector of the shard is compared.
            for part in np.array_split(rows, -(-len(rows) // EXACT_AT_ONCE)) if len(rows) else ():
                hits = queries[part] @ points.T >= similarity
                if same:
                    hits[np.arange(len(part)), part] = False
                links[part] += hits @ other_copies
                if not same:
                    other_links += copies[part] @ hits
                query, node = np.nonzero(hits)
                parent = unite(parent, part[query], node + len(ids))
        everyone = np.concatenate([ids, other_ids])
        counts = np.concatenate([links, other_links])
        linked = counts > 0
        return pa.table({"id": everyone[linked], "links": counts[linked], "root": everyone[parent[linked]]})

    return link


def linked_vectors(embeddings: DataFrame, similarity: float = 0.93) -> DataFrame:
    """A row per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest linked ``vec_id``), ``kept``.

    Only vectors with the same ``label`` are compared.
    """
    vectors = embeddings.select("vec_id", "label", "embedding")
    compared = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = cut_lineage(
        vectors.where(compared).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding"))
    )
    dealt = with_blocks(distinct, ["label", "width"], SHARD)
    shards = cut_lineage(dealt.groupBy("label", "width", "block", "blocks").applyInArrow(build_shard, SHARDS))
    pair = ["label", "width", "query_shard", "graph_shard"]
    queried = shards.drop("layers").withColumn("query_shard", F.col("block")).withColumn(
        "graph_shard", F.explode(F.sequence("block", F.col("blocks") - 1))
    )
    searched = shards.withColumn("graph_shard", F.col("block")).withColumn(
        "query_shard", F.explode(F.sequence(F.lit(0), F.col("block")))
    )
    found = cut_lineage(
        queried.groupBy(*pair).cogroup(searched.groupBy(*pair)).applyInArrow(_link_shards(similarity), "id long, links long, root long")
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    joined = vectors.where(compared).join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~compared).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
