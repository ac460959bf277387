"""Near-duplicate embeddings by lattice hashing.

Vectors are projected to eight random dimensions and rounded to the nearest point of
the E8 lattice, the densest packing there is in eight dimensions.  Close vectors
mostly round to the same or a neighbouring point, so each enters its own cell and the
neighbouring cells it lies nearest to, in several independent tables.  Vectors that
share a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.graph import components
from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

MIN_COSINE = 0.93
# With these settings a pair of 64 dimensions at the least cosine shares a cell in one
# table with probability 0.8, so one in 15,000 such pairs is missed; closer pairs less.
TABLES = 6
NEIGHBOURS = 3
CELL_WIDTH = 0.5
SEED = 7
# Vectors of a cell that are compared with as many others at a time; a larger cell is
# cut into tiles of about this size, and every pair of tiles is a unit of its own.
TILE = 2048
# Pairs whose shared cells are looked up at once.
CHUNK = 1 << 16


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    pairs = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            pairs.append(step)
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8)
              if np.prod(signs) == 1]
    return np.array(pairs + halves)


ROOTS = _roots()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row of eight coordinates.

    E8 is the integer points with an even sum and the same points moved by a half.
    """
    best = None
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        worst = np.abs(moved - whole)[odd].argmax(axis=1)
        whole[odd, worst] += np.where(moved[odd, worst] >= whole[odd, worst], 1, -1)
        whole += shift
        if best is None:
            best = whole
        else:
            nearer = ((points - whole) ** 2).sum(1) < ((points - best) ** 2).sum(1)
            best = np.where(nearer[:, None], whole, best)
    return best


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell numbers [vector, table, probe] of unit vectors: own cell first, then the nearest."""
    random = np.random.default_rng(SEED)
    size = unit.shape[1]
    out = np.empty((len(unit), TABLES, 1 + NEIGHBOURS), np.int64)
    for table in range(TABLES):
        axes = random.standard_normal((size, 8)) / np.sqrt(8)
        points = unit @ axes / CELL_WIDTH
        home = nearest_point(points)
        nearest = np.argpartition(-(points - home) @ ROOTS.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        found = np.concatenate((home[:, None], home[:, None] + ROOTS[nearest]), axis=1)
        out[:, table] = np.ascontiguousarray(
            (found * 2).astype(np.int8)).view(np.int64)[..., 0]
    return out


def _cell_lists(vectors: pd.Series) -> pd.Series:
    """The cells of each vector as one list; vectors may differ in length."""
    out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
    for _, same in vectors.groupby(vectors.map(len)):
        wide = np.stack(same.to_list()).astype(np.float64)
        wide /= np.linalg.norm(wide, axis=1, keepdims=True)
        out[same.index] = pd.Series(list(cells(wide).reshape(len(wide), -1)), index=same.index)
    return out


def _first_shared(one: np.ndarray, other: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether ``cell`` of ``table`` is the first cell that each pair of vectors shares.

    A pair meets in up to 24 cells; counting it in the first one alone counts it once.
    """
    keep = np.ones(len(one), bool)
    for at in range(0, len(one), CHUNK):
        a, b = one[at:at + CHUNK, :table + 1], other[at:at + CHUNK, :table + 1]
        same = (a[..., :, None] == b[..., None, :]).any(3)
        earlier = same[:, :table].any((1, 2))
        lower = (same[:, table] & (a[:, table] < cell)).any(1)
        keep[at:at + CHUNK] = ~(earlier | lower)
    return keep


def _roots_of(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that links lead to, for each of ``size`` positions."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


UNIT = ["label", "length", "table", "cell", "tile_a", "tile_b"]


def _compare(unit: pa.Table, min_cosine: float) -> pa.RecordBatch | None:
    """Links inside one unit: for each vector how many others it links to, and a
    smaller vector that the links lead to."""
    first = unit["first"].to_numpy()
    order = np.argsort(first, kind="stable")
    first, tile = first[order], unit["tile"].to_numpy()[order]
    vectors = unit["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = vectors.reshape(len(first), -1)[order].astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table, cell, a, b = (unit[c][0].as_py() for c in ("table", "cell", "tile_a", "tile_b"))
    if a == b:
        left, right = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    else:
        ones, others = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
        left, right = np.nonzero(vectors[ones] @ vectors[others].T >= min_cosine)
        left, right = ones[left], others[right]
    if not len(left):
        return None
    near = unit["cells"].combine_chunks().flatten().to_numpy()
    near = near.reshape(len(first), TABLES, 1 + NEIGHBOURS)[order]
    once = _first_shared(near[left], near[right], table, cell)
    left, right = left[once], right[once]
    copies = unit["copies"].to_numpy()[order]
    links = (np.bincount(left, copies[right], len(first))
             + np.bincount(right, copies[left], len(first))).astype(np.int64)
    linked = links > 0
    return pa.RecordBatch.from_pydict({
        "first": first[linked], "links": links[linked],
        "root": first[_roots_of(len(first), left, right)][linked]})


def _links(min_cosine: float):
    """Compares the rows of each unit; a partition's rows come sorted by unit."""
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in UNIT], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if held and len(keys) and [held[0][c][0].as_py() for c in UNIT] != keys[0].tolist():
                yield pa.Table.from_batches(held)
                held = []
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                held.append(batch.slice(start, end - start))
                if end < len(keys):
                    yield pa.Table.from_batches(held)
                    held = []
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            if len(unit) > 1 and (found := _compare(unit, min_cosine)) is not None:
                yield found

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector.

    Vectors of one label link when their cosine, in double precision, is at least
    ``min_cosine``.  ``component_id`` is the smallest vec_id that links lead to, the
    vector itself included, and ``kept`` marks the vectors that carry it.

    Equal vectors are reduced to one row with a count before anything is compared, and
    links are counted inside the tasks, so a large group is never listed pair by pair.
    Vectors that are null or zero, or have no label or a null or non-finite component,
    link with nothing; so do vectors of different lengths.  Repeated rows count as
    equal vectors.  Other columns are ignored.
    """
    usable = (F.col("label").isNotNull()
              & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) != float("inf"))))
    marked = vectors.select("vec_id", "label", "embedding",
                            F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = staged(
        marked.filter("usable").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("cells", F.pandas_udf(_cell_lists, "array<bigint>")("embedding")), "vectors")
    entries = distinct.select(
        "first", F.col("label").cast("long"), F.size("embedding").cast("long").alias("length"),
        F.posexplode("cells").alias("at", "cell")).withColumn(
        "table", F.expr(f"cast(at div {1 + NEIGHBOURS} AS bigint)")).drop("at")
    place = ["label", "length", "table", "cell"]
    tiles = (entries.groupBy(place).count().filter("count > 1")
             .select(*place, F.ceil(F.col("count") / TILE).alias("tiles")))
    tile = F.pmod(F.xxhash64("first"), "tiles")
    placed = (entries.join(tiles, place).withColumn("tile", tile)
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
              .select("first", *place, "tile", F.least("tile", "with").alias("tile_a"),
                      F.greatest("tile", "with").alias("tile_b")))
    found = staged(
        placed.join(distinct.select("first", "embedding", "cells", "copies"), "first")
        .repartition(*UNIT).sortWithinPartitions(*UNIT)
        .mapInArrow(_links(min_cosine), "first bigint, links bigint, root bigint"), "links")
    group = components(found.select("first", "root"))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    summary = (distinct.select("label", "embedding", "first", "copies")
               .join(counts, "first", "left")
               .join(group, F.col("first") == F.col("node"), "left")
               .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    linked = (marked.filter("usable")
              .join(summary, (F.col("label") == F.col("_label"))
                    & (F.col("embedding") == F.col("_embedding")))
              .select("vec_id", "n_links", "component_id"))
    alone = marked.filter("NOT usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.expr("vec_id <=> component_id"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return near_duplicates(read_table(spark, root, "embeddings"))
