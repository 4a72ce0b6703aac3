"""Point-in-polygon join (points to the zones that contain them).

Containment is the even-odd rule: a horizontal ray from the point to the
right crosses the zone's boundary an odd number of times.  A point lying on
an edge or a vertex is inside no zone.

Every zone is indexed once, in one pass over its edges, as a quadtree: square
cells that are split as long as they hold many of the zone's edges.  A cell
holds only the edges that come near it.  All edges further right are summed up
in ``flips``: the heights at which the number of their crossings changes
between even and odd.  A corner shared by two of them cancels out, so a cell
wholly inside a zone has no edge and one flip, and a cell outside has no entry.

A point looks up its cell once per cell size in use, mostly one to three.  The
index depends only on the zones, never on the points, so it is broadcast after
a size check and points are located where they are, a batch at a time and in all
layers at once.  Above the size limit points meet the index by equi-joins on
the cell, which run as shuffle joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import broadcast_limit, remember, stored_table

# Cells have this side in grid metres times a power of four.  A cell with more edges of one zone is split, down to the smallest size.
DEFAULT_CELL = 4000.0
CROWDED = 16
FINEST, COARSEST = -4, 8

# Bytes per indexed edge and per zone entry once built into a broadcast hash
# relation (rows, arrays and the hash map around them), used to bound its size.
_EDGE_BYTES = 160
_ENTRY_BYTES = 512


@dataclass(frozen=True)
class ZoneIndex:
    """``cells``: level, cx, cy, zones array<struct<id, edges, flips>>; ``levels`` in use with the bytes that each takes in memory."""

    cells: DataFrame
    cell: float
    levels: dict[int, int]


def zone_index(zones: DataFrame, cell: float = DEFAULT_CELL, crowded: int = CROWDED) -> ZoneIndex:
    """The quadtree index of a layer, shared by all jobs that read the same zones."""
    return remember(zones, f"zone-index-{cell}-{crowded}", lambda: _open_index(zones, cell, crowded))


def _open_index(zones: DataFrame, cell: float, crowded: int) -> ZoneIndex:
    cells = stored_table(zones, f"zone-index-{cell}-{crowded}", lambda: _build_cells(zones, cell, crowded))
    entry = F.aggregate("zones", F.lit(0).cast("long"), lambda total, z: total + F.size(z["edges"]) * _EDGE_BYTES + _ENTRY_BYTES)
    sizes = cells.groupBy("level").agg(F.sum(entry).alias("size")).collect()
    return ZoneIndex(cells, cell, {row["level"]: row["size"] for row in sorted(sizes)})


_EDGE = pa.struct([(c, pa.float64()) for c in ("x1", "y1", "x2", "y2")])


def _tree_builder(cell: float, crowded: int):
    """``mapInArrow`` function from zones to the cells of their trees."""
    edge_type, finest, coarsest = _EDGE, FINEST, COARSEST

    def edges_of(geometry: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``x1, y1, x2, y2`` of all ring edges, and the zone of each."""
        polygons = geometry.flatten()
        rings = polygons.flatten()
        ring = pc.list_parent_indices(rings).to_numpy()
        x, y = (c.to_numpy(zero_copy_only=False) for c in rings.flatten().flatten())
        starts = np.flatnonzero(np.diff(ring, prepend=-1))
        following = np.arange(1, len(x) + 1)
        # The last vertex of a ring is joined to its first.
        following[np.append(starts[1:], len(x))[: len(starts)] - 1] = starts
        edges = np.column_stack([x, y, x[following], y[following]]) if len(x) else np.empty((0, 4))
        owner = pc.list_parent_indices(geometry).to_numpy()[pc.list_parent_indices(polygons).to_numpy()[ring]]
        moving = np.isfinite(edges).all(axis=1) & ((edges[:, 0] != edges[:, 2]) | (edges[:, 1] != edges[:, 3]))
        return edges[moving], owner[moving]

    def leaves(edges: np.ndarray, flips: np.ndarray, level: int, cx: int, cy: int) -> Iterator[tuple]:
        """``level, cx, cy, edges, flips`` of the cell, or of its parts if it is crowded; nothing outside the zone.

        Rows of ``edges`` also hold the bounding box: smallest and largest x, then y.
        """
        side = cell * 4.0**level
        left, right, bottom, top = cx * side, (cx + 1) * side, cy * side, (cy + 1) * side
        x_low, x_high, y_low, y_high = edges.T[4:]
        in_rows = (y_low <= top) & (y_high >= bottom)
        near = edges[in_rows & (x_low <= right) & (x_high >= left)]
        beyond = edges[in_rows & (x_low > right)]
        if len(near):
            heights, times = np.unique(np.clip(np.concatenate([flips, beyond[:, 1], beyond[:, 3]]), bottom, top), return_counts=True)
            flips = heights[(times % 2 == 1) & (heights < top)]
        else:
            # The whole cell lies on one side of the boundary.
            middle = (bottom + top) / 2
            crossed = np.count_nonzero(flips <= middle) + np.count_nonzero((beyond[:, 1] > middle) != (beyond[:, 3] > middle))
            flips = np.array([bottom] * (crossed % 2))
        if len(near) > crowded and level > finest:
            for k in range(16):
                yield from leaves(near, flips, level - 1, 4 * cx + k // 4, 4 * cy + k % 4)
        elif len(near) or len(flips):
            yield level, cx, cy, near, flips

    def trees(edges: np.ndarray) -> Iterator[tuple]:
        x, y = edges[:, (0, 2)], edges[:, (1, 3)]
        edges = np.column_stack([edges, x.min(axis=1), x.max(axis=1), y.min(axis=1), y.max(axis=1)])
        low, high = np.array([x.min(), y.min()]), np.array([x.max(), y.max()])
        # Zones of up to 64 cells across start with cells of the usual size; smaller and larger ones start with cells of their own scale.
        scale = np.log2((high - low).max() / cell) / 2
        level = int(np.clip(np.floor(scale) if scale < 0 else max(0, np.ceil(scale - 3)), finest, coarsest))
        first, last = (np.floor(corner / (cell * 4.0**level)).astype(int) for corner in (low, high))
        for cx in range(first[0], last[0] + 1):
            for cy in range(first[1], last[1] + 1):
                yield from leaves(edges, np.empty(0), level, cx, cy)

    def lists(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, owner = edges_of(batch.column("geometry"))
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            found = [(zone, *leaf) for zone in range(batch.num_rows) if ends[zone] < ends[zone + 1] for leaf in trees(edges[ends[zone] : ends[zone + 1]])]
            if found:
                zone, level, cx, cy, near, flips = zip(*found)
                flat = np.concatenate(near)[:, :4]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(level, pa.int32()), pa.array(cx, pa.int64()), pa.array(cy, pa.int64()), batch.column("id").take(pa.array(zone)),
                        lists(near, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(edge_type))),
                        lists(flips, pa.array(np.concatenate(flips))),
                    ],
                    names=["level", "cx", "cy", "id", "edges", "flips"],
                )

    return run


def _build_cells(zones: DataFrame, cell: float, crowded: int) -> DataFrame:
    # Layers come in few files; their zones are spread over all cores.
    spread = zones.select("id", "geometry").where("geometry IS NOT NULL").repartition(zones.sparkSession.sparkContext.defaultParallelism)
    entry = "edges array<struct<x1:double,y1:double,x2:double,y2:double>>, flips array<double>"
    found = spread.mapInArrow(_tree_builder(cell, crowded), f"level int, cx long, cy long, id string, {entry}")
    return found.groupBy("level", "cx", "cy").agg(F.collect_list(F.struct("id", "edges", "flips")).alias("zones"))


# Added to the crossing count when the point lies on an edge; larger than any count.
_ON_EDGE = 1 << 40


def _edge_code(e: Column, px: Column, py: Column) -> Column:
    """``_ON_EDGE`` if the point is on edge ``e``, 1 if a rightward ray from it crosses ``e``, else 0."""
    d = (py - e["y1"]) * (e["x2"] - e["x1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])
    on_edge = (
        (d == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )
    crossing = ((e["y1"] > py) != (e["y2"] > py)) & ((d > 0) == (e["y2"] > e["y1"]))
    # Most edges near a point lie wholly above or below it, which two comparisons tell.
    apart = ((e["y1"] > py) & (e["y2"] > py)) | ((e["y1"] < py) & (e["y2"] < py))
    none, one, edge = (F.lit(n).cast("long") for n in (0, 1, _ON_EDGE))
    return F.when(apart, none).when(on_edge, edge).when(crossing, one).otherwise(none)


def _crossings(z: Column, px: Column, py: Column) -> Column:
    """Crossings of a rightward ray with a zone, up to an even number; ``_ON_EDGE`` or more if the point is on an edge."""
    beyond = F.size(F.filter(z["flips"], lambda y: y <= py)).cast("long")
    return F.aggregate(z["edges"], beyond, lambda acc, e: acc + _edge_code(e, px, py))


def containing_zones(zones_col: Column, px: Column, py: Column) -> Column:
    """IDs of the zones in an index entry that contain ``(px, py)``."""
    coded = F.transform(zones_col, lambda z: F.struct(z["id"].alias("id"), _crossings(z, px, py).alias("c")))
    return F.transform(F.filter(coded, lambda s: (s["c"] < _ON_EDGE) & (s["c"] % 2 == 1)), lambda s: s["id"])


def boundary_hit(zones_col: Column, px: Column, py: Column) -> Column:
    """True when ``(px, py)`` lies on an edge of any zone in an index entry."""
    return F.exists(zones_col, lambda z: _crossings(z, px, py) >= _ON_EDGE)


def _attach_levels(points: DataFrame, index: ZoneIndex, x: str, y: str) -> tuple[DataFrame, list[str]]:
    """Left-join each point row to the index entry of its cell of every size; also returns the columns that hold them."""
    limit = broadcast_limit(points.sparkSession)
    found = []
    for number, (level, size) in enumerate(index.levels.items()):
        side = index.cell * 4.0**level
        name = f"_zones_{number}"
        cells = index.cells.where(F.col("level") == level).select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("zones").alias(name))
        keyed = points.withColumns({"_cx": F.floor(F.col(x) / side), "_cy": F.floor(F.col(y) / side)})
        points = keyed.join(F.broadcast(cells) if size <= limit else cells, ["_cx", "_cy"], "left").drop("_cx", "_cy")
        found.append(name)
    return points, found


def attach_index(points: DataFrame, index: ZoneIndex, x: str, y: str) -> DataFrame:
    """Left-join each point row to the index entries of its cells (column ``zones``, NULL if there are none)."""
    points, found = _attach_levels(points, index, x, y)
    if len(found) == 1:
        return points.withColumnRenamed(found[0], "zones")
    none = F.array().cast("array<struct<id:string,edges:array<struct<x1:double,y1:double,x2:double,y2:double>>,flips:array<double>>>")
    joined = reduce(lambda a, b: F.concat(a, b), [F.coalesce(name, none) for name in found], none)
    return points.withColumn("zones", joined).drop(*found)


def _flat_index(index: ZoneIndex) -> list[tuple[np.ndarray, ...]]:
    """The index as plain arrays, one tuple per cell size: cells in key order, their zones, and the edges and flips of those."""
    flat = []
    for level in index.levels:
        cells = index.cells.where(F.col("level") == level).select("cx", "cy", "zones").toArrow().combine_chunks()
        cx, cy = (cells[c].to_numpy().astype("float64") for c in ("cx", "cy"))
        columns, rows = np.unique(cx), np.unique(cy)
        keys = np.searchsorted(columns, cx) * len(rows) + np.searchsorted(rows, cy)
        order = np.argsort(keys)
        zones = pa.concat_arrays(cells["zones"].chunks).take(pa.array(order))
        entries = zones.flatten()
        edges, flips = entries.field("edges"), entries.field("flips")
        starts = [np.cumsum([0, *pc.list_value_length(lists).to_numpy()]) for lists in (zones, edges, flips)]
        ends = [edges.flatten().field(c).to_numpy() for c in ("x1", "y1", "x2", "y2")]
        flat.append((index.cell * 4.0**level, columns, rows, keys[order], entries.field("id"), *starts, np.array(ends), flips.flatten().to_numpy()))
    return flat


def _locator(layers, x: str, y: str):
    """``mapInArrow`` function that adds one list of zone IDs per layer of the broadcast ``layers`` to every point."""

    def members(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every member of the ``groups``, and the position in ``groups`` that it belongs to."""
        first, sizes = starts[groups], starts[groups + 1] - starts[groups]
        owner = np.repeat(np.arange(len(groups)), sizes)
        return owner, np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner]

    def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each value in a sorted table, and whether it is there."""
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return at, table[at] == values

    def containing(level: tuple, px: np.ndarray, py: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of points and the IDs of zones that contain them, in the order of the points."""
        side, columns, rows, keys, ids, zone_starts, edge_starts, flip_starts, edges, flips = level
        (column, known), (row, known_row) = find(columns, np.floor(px / side)), find(rows, np.floor(py / side))
        cell, met = find(keys, column * len(rows) + row)
        inside = np.flatnonzero(known & known_row & met)
        owner, entry = members(zone_starts, cell[inside])
        point = inside[owner]
        beyond, flip = members(flip_starts, entry)
        odd = np.bincount(beyond[flips[flip] <= py[point[beyond]]], minlength=len(entry))
        pair, edge = members(edge_starts, entry)
        # Most edges near a point lie wholly above or below it.
        height = py[point[pair]]
        level_with = (np.minimum(edges[1, edge], edges[3, edge]) <= height) & (np.maximum(edges[1, edge], edges[3, edge]) >= height)
        pair, (x1, y1, x2, y2) = pair[level_with], edges[:, edge[level_with]]
        qx, qy = px[point[pair]], py[point[pair]]
        d = (qy - y1) * (x2 - x1) - (qx - x1) * (y2 - y1)
        crossing = ((y1 > qy) != (y2 > qy)) & ((d > 0) == (y2 > y1))
        odd = (odd + np.bincount(pair[crossing], minlength=len(entry))) % 2 == 1
        odd[pair[(d == 0) & (qx >= np.minimum(x1, x2)) & (qx <= np.maximum(x1, x2))]] = False  # on an edge
        return point[odd], ids.take(pa.array(entry[odd]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            px, py = (batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in (x, y))
            placed = np.flatnonzero(np.isfinite(px) & np.isfinite(py))
            qx, qy = px[placed], py[placed]
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, levels in layers.value.items():
                found = [containing(level, qx, qy) for level in levels]
                point = placed[np.concatenate([np.empty(0, int), *[p for p, _ in found]])]
                ids = pa.concat_arrays([pa.array([], pa.string()), *[i for _, i in found]])
                if len(found) > 1:
                    ids = ids.take(pa.array(np.argsort(point, kind="stable")))
                ends = np.cumsum(np.bincount(point, minlength=batch.num_rows))
                columns[name] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), ids)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def layer_hits(points: DataFrame, layers: dict[str, DataFrame], x: str = "x", y: str = "y", cell: float = DEFAULT_CELL) -> DataFrame:
    """Add one column per layer of zones: array of IDs of its zones containing each point (empty if none)."""
    indexes = {name: zone_index(zones, cell) for name, zones in layers.items()}
    limit = broadcast_limit(points.sparkSession)
    small = {name: index for name, index in indexes.items() if sum(index.levels.values()) <= limit}
    if small:
        flat = {name: remember(index.cells, "flat", lambda: _flat_index(index)) for name, index in small.items()}
        schema = T.StructType([*points.schema, *[T.StructField(name, T.ArrayType(T.StringType())) for name in small]])
        points = points.mapInArrow(_locator(points.sparkSession.sparkContext.broadcast(flat), x, y), schema)
    for name in indexes.keys() - small.keys():
        points = _joined_hits(points, indexes[name], x, y, name)
    return points


def _joined_hits(points: DataFrame, index: ZoneIndex, x: str, y: str, out: str) -> DataFrame:
    """``layer_hits`` for an index of any size, by joins on the cell."""
    joined, levels = _attach_levels(points, index, x, y)
    none = F.array().cast("array<string>")
    nowhere = F.isnan(x) | F.isnan(y)
    # Each entry is searched by itself, so only the few IDs found are copied and never the edges.
    hits = [F.when(F.col(level).isNull() | nowhere, none).otherwise(containing_zones(F.col(level), F.col(x), F.col(y))) for level in levels]
    return joined.withColumn(out, F.concat(none, *hits)).drop(*levels)


def assign_points(
    points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y", zone_col: str = "zone", cell: float = DEFAULT_CELL
) -> DataFrame:
    """Left spatial join: one row per point row and containing zone.

    A point in no zone, on a boundary or with NULL coordinates keeps one row
    with ``zone_col`` NULL; a point inside two zones gives two rows.
    """
    hit = layer_hits(points, {"_hits": zones}, x, y, cell)
    return hit.select(*[c for c in points.columns], F.explode_outer("_hits").alias(zone_col))
