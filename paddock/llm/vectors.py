"""Near-duplicate vectors: spherical k-means cells, exact cosines within a cell, one row kept per group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.forest import matrix, usable
from paddock.operators.components import connected_components, join_numbers
from paddock.operators.sinks import ensure_checkpoint_dir
from paddock.sources.tables import read_table


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of length one; an empty cell keeps its centre."""
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def visits(vectors: np.ndarray, centres: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own, for each cell in which a vector may have a partner.

    A vector whose partner lies in another cell is no farther than their
    distance from the plane halfway between the two centres.
    """
    near = vectors @ centres.T
    own = near.argmax(axis=1)
    gaps = np.sqrt(np.maximum(0.0, 2 - 2 * centres @ centres.T))
    row, cell = np.nonzero(near[np.arange(len(vectors)), own][:, None] - near <= distance * gaps[own] + 1e-9)
    return row, cell, cell == own[row]


def meetings(placed: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Blocks of the vectors at home in a cell, each with every block of the cell's guests.

    ``home`` and ``met`` number the blocks.  ``itself`` is NULL for a guest; for
    a vector at home it says whether the vector is among the guests it meets.
    """
    parts = lambda rows: F.ceil(rows / block_rows).cast("int")
    blocks = placed.groupBy(*keys).agg(parts(F.count_if("own")).alias("homes"), parts(F.count("*")).alias("guests")).where("homes > 0")
    deal = lambda among: F.pmod(F.xxhash64("id", "vector"), F.col(among)).cast("int")
    dealt = placed.join(blocks, keys).withColumns({"home": deal("homes"), "guest": deal("guests")})
    every = lambda among: F.explode(F.sequence(F.lit(0), F.col(among) - 1))
    hosts = dealt.where("own").select(*keys, "id", "vector", "home", "guest", every("guests").alias("met"))
    hosts = hosts.withColumn("itself", F.col("guest") == F.col("met")).drop("guest")
    guests = dealt.select(*keys, "id", "vector", every("homes").alias("home"), F.col("guest").alias("met"))
    return hosts.unionByName(guests.withColumn("itself", F.lit(None).cast("boolean")))


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    cell_rows: int = 8192, sample_rows: int = 20_000,
) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not NULL and their
    cosine is at least ``threshold`` (over 0).  ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the row that has it.  No link is
    lost to the cells: a vector also visits every cell that may hold a partner.
    The centres are fitted on about ``sample_rows`` vectors, for speed only.
    A cell's own vectors are compared with all that visit it, so each pair is
    looked at twice at most, even where vectors point in all directions and
    visit every cell.  This is done block against block of about ``cell_rows``
    vectors; only counts and one link per vector leave a task.

    Vectors that are NULL, zero or hold a NULL, NaN or infinite component link
    with nothing, nor do those of another length or without an id.  Rows that
    share an id count as one node with the links of all of them.  A row without
    an id is kept, with no component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    all_ids = vectors.select(F.col(id).cast("long").alias("id"))
    good = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    ).where(usable("vector") & F.col("id").isNotNull() & F.col("label").isNotNull()).withColumn("size", F.size("vector"))

    sizes = good.groupBy("label", "size").count().groupBy("size").agg(F.max("count").alias("most"), F.sum("count").alias("n")).collect()
    centres: dict[int, np.ndarray] = {}
    for s in sizes:
        cells = math.ceil(s["most"] / cell_rows)
        if cells == 1:
            centres[s["size"]] = np.full((1, s["size"]), s["size"] ** -0.5)
            continue
        share = min(1.0, sample_rows / s["n"])
        chosen = good.where((F.col("size") == s["size"]) & (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= F.lit(share * 1_000_003)))
        sample = unit(np.array([*chosen.select("vector").orderBy("vector").toPandas()["vector"]] or [[1.0] * s["size"]]))
        centres[s["size"]] = spherical_kmeans(sample, cells)
    distance = math.sqrt(2 - 2 * threshold)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(3))
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                row, cell, own = visits(unit(matrix(pa.chunked_array([part.column(2)]))), centres[int(size)], distance)
                columns = part.take(pa.array(row)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cell, pa.int64()), pa.array(own)], ["id", "label", "vector", "size", "cell", "own"])

    keys = ["label", "size", "cell"]
    schema = "id long, label string, vector array<double>, size int, cell long, own boolean"
    placed = good.mapInArrow(assign, schema).checkpoint()
    def compare(rows: pa.Table) -> pa.Table:
        x, itself = unit(matrix(rows["vector"])), rows["itself"]
        ids, number = np.unique(np.asarray(rows["id"]), return_inverse=True)
        host, guest = np.flatnonzero(itself.is_valid()), np.flatnonzero(itself.is_null())
        alone = np.asarray(itself.fill_null(False)).astype(np.int64)[host]  # a vector meets itself once
        links, head, others = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), x[guest].T
        for at in range(0, len(host), 512):
            mine = host[at : at + 512]
            near = x[mine] @ others >= threshold
            found = np.count_nonzero(near, axis=1) - alone[at : at + 512]
            np.add.at(links, number[mine], found)
            linked = np.flatnonzero(found)
            a, b = np.nonzero(near[linked])
            a, b = number[mine[linked[a]]], number[guest[b]]
            head = join_numbers(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, head]))
        told = (links > 0) | (head != np.arange(len(ids)))
        return pa.table({"id": ids[told], "links": links[told], "head": ids[head][told]})

    met = meetings(placed, keys, cell_rows).groupBy(*keys, "home", "met")
    found = met.applyInArrow(compare, "id long, links long, head long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("id <> head"), "id", "head").withColumnRenamed("node", "id")
    out = all_ids.join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings under the same label."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
