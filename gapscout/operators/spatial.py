"""Exact spatial searches by great-circle distance, using a 3D grid of cubes as the index.

A Cartesian grid needs no special handling for the poles or the antimeridian. Dense cubes are subdivided,
and a search descends only into those that it cannot prune or fully include by their bounding box.
In a dense area, the cost thus depends on the points near the search boundary, not on all points inside it.

Both inputs need a valid ``latitude`` and ``longitude``. Rows match only within the same ``layer``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gapscout.operators.boxes import TOLERANCE_KM, BoundingBoxTree
from gapscout.operators.joins import lookup_join, salted_join, materialize_group_stats
from gapscout.operators.ranking import first_per_group
from gapscout.runtime import store

EARTH_RADIUS_KM = 6371.0
HAS_VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

POSITION_COLUMNS = ("latitude", "longitude")
AXES = "xyz"
SIDE_RATIO = 8
MAX_CELL_POINTS = 512
OUTLINE_CUTS = 4
NEAREST_SIDES_KM = [16384 / 4**level for level in range(12)]


def distance_km(other: str) -> Column:
    """Return the great-circle distance from a row's position to the position in the struct column ``other``."""
    lat_term, lon_term = (
        f"pow(sin(radians({other}.{name} - {name}) / 2), 2)"
        for name in POSITION_COLUMNS
    )
    haversine = f"{lat_term} + cos(radians(latitude)) * cos(radians({other}.latitude)) * {lon_term}"
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def find_pairs_within_radius(
    locations: DataFrame, sparse_points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each location to the points within ``radius_km``, adding the point as ``other`` and its ``distance_km``.

    ``sparse_points`` should be materialized, with only a few rows within that distance of each other.
    """
    indexed_points = _with_cartesian_coordinates(sparse_points).select(
        "layer",
        _explode_nearby_cubes(radius_km).alias("cube"),
        F.struct(*sparse_points.columns).alias("other"),
    )
    pairs = lookup_join(
        _with_cartesian_coordinates(locations).withColumn(
            "cube", _cube_index(_search_cube_side(radius_km))
        ),
        indexed_points,
        ["layer", "cube"],
    )
    distances = pairs.select(
        *locations.columns, "other", distance_km("other").alias("distance_km")
    )
    return distances.filter(F.col("distance_km") <= radius_km)


def with_patch(locations: DataFrame, max_distance_km: float) -> DataFrame:
    """Add a grid cell index, ``patch``, such that locations in one cell are less than ``max_distance_km`` apart."""
    return _with_cartesian_coordinates(locations).select(
        *locations.columns,
        _cube_index(_chord_length(max_distance_km) / 1.75).alias("patch"),
    )


def sum_within_radius(
    locations: DataFrame,
    points: DataFrame,
    weights: Sequence[str],
    radius_km: float,
    crowd: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Sum the ``weights`` columns of the points within ``radius_km`` of each location.

    ``locations`` must be distinct. Locations with no points in range are omitted.

    The search descends only into cubes with more than ``crowd`` points. Points in other cubes are matched
    in a shuffle join whose pairs are aggregated as they are produced. Only the keys of dense cubes are broadcast.
    """
    sides = [_search_cube_side(radius_km) / SIDE_RATIO**level for level in range(4)]
    sum_aggs = [F.sum(weight).alias(weight) for weight in weights]
    chord_radius = _chord_length(radius_km)
    points = _with_cartesian_coordinates(
        store(points.groupBy("layer", *POSITION_COLUMNS).agg(*sum_aggs), "points")
    )
    dense_cubes_by_level = _find_dense_cubes(points, sides, crowd)

    frontier = (
        _with_cartesian_coordinates(locations)
        .withColumn("cube", _explode_nearby_cubes(radius_km))
        .withColumn("cube", _key(sides[0], F.col("cube")))
    )
    frontiers, matches = [frontier], []
    for (side, child_side), dense_cubes in zip(pairwise(sides), dense_cubes_by_level):
        child_cubes = _filter_points_in_cubes(points, side, dense_cubes).groupBy(
            "cube", "layer", _key(child_side).alias("part")
        )
        child_cubes = store(child_cubes.agg(*_bounding_box_aggs(), *sum_aggs), "cubes")
        candidates = frontier.join(dense_cubes, "cube", "left_semi").join(
            child_cubes.hint("merge"), ["cube", "layer"]
        )
        candidates = candidates.filter(
            _distance_to_box("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
            <= chord_radius + TOLERANCE_KM
        )
        is_contained = (
            _distance_to_box("greatest(max_{0} - {0}, {0} - min_{0})")
            < chord_radius - TOLERANCE_KM
        )
        matches.append(
            candidates.filter(is_contained).select(*locations.columns, *weights)
        )
        frontier = candidates.filter(~is_contained).select(
            *locations.columns, *AXES, F.col("part").alias("cube")
        )
        frontiers.append(frontier)

    leaf_points = _assign_leaf_cubes(points, sides, dense_cubes_by_level).select(
        "cube", "layer", F.struct(*POSITION_COLUMNS).alias("other"), *weights
    )
    pairs = salted_join(
        reduce(DataFrame.union, frontiers).drop(*AXES),
        leaf_points.hint("merge"),
        ["cube", "layer"],
    )
    in_latitude_band = F.abs(
        F.col("other.latitude") - F.col("latitude")
    ) <= math.degrees((radius_km + TOLERANCE_KM) / EARTH_RADIUS_KM)
    matches.append(
        pairs.filter(in_latitude_band & (distance_km("other") <= radius_km)).select(
            *locations.columns, *weights
        )
    )
    return reduce(DataFrame.union, matches).groupBy(*locations.columns).agg(*sum_aggs)


def find_nearest_points(
    locations: DataFrame, points: DataFrame, tie_break: str, crowd: int | None = None
) -> DataFrame:
    """Join each location to the nearest point in its layer, adding the point as ``other`` and its ``distance_km``.

    ``locations`` must be distinct. Distances are compared to the millimetre, and ties go to the smallest ``tie_break``.

    Cubes are subdivided until they hold at most ``crowd`` points. Their bounding boxes are broadcast to route
    each location to the few cubes that may contain its nearest point. Each cube is then salted so that about
    ``crowd`` locations are searched at a time. By default, both the points per cube and the broadcast size
    grow with the square root of the number of points.
    """
    unique_points = store(
        first_per_group(points, ["layer", *POSITION_COLUMNS], [tie_break]), "points"
    )
    crowd = crowd or max(8 * MAX_CELL_POINTS, 8 * math.isqrt(unique_points.count()))
    cartesian_points = _with_cartesian_coordinates(unique_points)
    leaf_points = _assign_leaf_cubes(
        cartesian_points,
        NEAREST_SIDES_KM,
        _find_dense_cubes(cartesian_points, NEAREST_SIDES_KM, crowd),
    )
    candidates = store(_find_candidate_cubes(locations, leaf_points), "visits")

    salt_counts = materialize_group_stats(
        candidates.groupBy("cube").agg(F.ceil(F.count("*") / crowd).alias("shares"))
    )
    salted_locations = candidates.join(salt_counts, "cube").withColumn(
        "share", F.pmod(F.xxhash64(*locations.columns), "shares")
    )
    salted_locations = salted_locations.select("cube", "share", *locations.columns)
    replicated_points = leaf_points.join(salt_counts, "cube").withColumn(
        "share", F.expr("explode(sequence(0L, shares - 1))")
    )
    replicated_points = replicated_points.select(
        "cube", "share", F.struct(*unique_points.columns).alias("other")
    )

    schema = StructType(
        [*candidates.drop("cube").schema, replicated_points.schema["other"]]
    )
    cogrouped = salted_locations.groupBy("cube", "share").cogroup(
        replicated_points.groupBy("cube", "share")
    )
    pairs = cogrouped.applyInArrow(_find_nearest_in_cube, schema).withColumn(
        "distance_km", distance_km("other")
    )
    return first_per_group(
        pairs, locations.columns, [F.round("distance_km", 6), f"other.{tie_break}"]
    )


def _find_candidate_cubes(locations: DataFrame, leaf_points: DataFrame) -> DataFrame:
    """Return one row per location and leaf ``cube`` that may contain its nearest point.

    Each cube is summarized by a bounding box and a representative point for each of its non-empty subcells.
    """
    subcell_indices = (
        F.floor(F.col(axis) / F.col("side") * OUTLINE_CUTS) for axis in AXES
    )
    representative_point = F.min(F.struct(F.xxhash64(*AXES), *AXES)).alias("point")
    boxes = leaf_points.groupBy("cube", "layer", *subcell_indices).agg(
        *_bounding_box_aggs(), representative_point
    )
    coordinate_columns = (
        f"{prefix}{axis}" for prefix in ("min_", "max_", "point.") for axis in AXES
    )
    broadcast_boxes = locations.sparkSession.sparkContext.broadcast(
        boxes.select("cube", "layer", *coordinate_columns).toArrow()
    )

    def route_to_cubes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_layer_index(
            layer: pa.Scalar,
        ) -> tuple[np.ndarray, BoundingBoxTree | None]:
            layer_boxes = broadcast_boxes.value.filter(
                pc.equal(broadcast_boxes.value["layer"], layer)
            )
            coordinates = (
                np.array([layer_boxes[prefix + axis].to_numpy() for axis in AXES])
                for prefix in ("", "min_", "max_")
            )
            return layer_boxes["cube"].to_numpy(), (
                BoundingBoxTree(*coordinates) if len(layer_boxes) else None
            )

        for batch in batches:
            for layer in batch["layer"].unique():
                cube_keys, tree = get_layer_index(layer)
                layer_rows = batch.filter(pc.equal(batch["layer"], layer))
                for row_indices, box_indices in (
                    tree.candidates(_to_coordinate_matrix(layer_rows)) if tree else ()
                ):
                    candidates = pa.table(
                        {"row": row_indices, "cube": cube_keys[box_indices]}
                    )
                    for unique_pairs in (
                        candidates.group_by(["row", "cube"], use_threads=False)
                        .aggregate([])
                        .to_batches()
                    ):
                        yield layer_rows.take(unique_pairs["row"]).append_column(
                            "cube", unique_pairs["cube"]
                        )

    return locations.mapInArrow(
        route_to_cubes, StructType([*locations.schema, StructField("cube", LongType())])
    )


def _find_nearest_in_cube(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Pair each location in ``visitors`` with its nearest point in ``residents``, including near ties."""
    point_structs = residents["other"].combine_chunks()
    points = _to_coordinate_matrix(pa.RecordBatch.from_struct_array(point_structs))
    row_indices, nearest_indices = map(
        np.concatenate,
        zip(
            *BoundingBoxTree(points, points, points).candidates(
                _to_coordinate_matrix(visitors)
            )
        ),
    )
    return (
        visitors.drop_columns(["cube", "share"])
        .take(row_indices)
        .append_column("other", point_structs.take(nearest_indices))
    )


def _to_coordinate_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Compute the same coordinates as ``_with_cartesian_coordinates``, as a matrix with one row per axis."""
    lat, lon = (np.radians(np.asarray(rows[name], float)) for name in POSITION_COLUMNS)
    return EARTH_RADIUS_KM * (
        1
        + np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    )


def _find_dense_cubes(
    points: DataFrame, sides: Sequence[float], crowd: int
) -> list[DataFrame]:
    """Return the keys of the cubes with more than ``crowd`` points, as one DataFrame per grid level.

    Skips the finest level and stops at the first level with no dense cubes.
    """
    dense_cubes_by_level = []
    remaining_points = points
    for side in sides[:-1]:
        counts = remaining_points.groupBy(_key(side).alias("cube")).count()
        dense_cubes = materialize_group_stats(
            counts.filter(F.col("count") > crowd).select("cube")
        )
        if dense_cubes.isEmpty():
            break
        dense_cubes_by_level.append(dense_cubes)
        remaining_points = _filter_points_in_cubes(points, side, dense_cubes)
    return dense_cubes_by_level


def _filter_points_in_cubes(
    points: DataFrame, side: float, cubes: DataFrame
) -> DataFrame:
    return points.withColumn("cube", _key(side)).join(cubes, "cube", "left_semi")


def _assign_leaf_cubes(
    points: DataFrame, sides: Sequence[float], dense_cubes_by_level: Sequence[DataFrame]
) -> DataFrame:
    """Add the key (``cube``) and length (``side``) of the largest non-dense cube containing each point."""
    points = points.withColumns({"cube": _key(sides[0]), "side": F.lit(sides[0])})
    for child_side, dense_cubes in zip(sides[1:], dense_cubes_by_level):
        points = points.join(
            dense_cubes.withColumn("smaller", F.lit(child_side)), "cube", "left"
        )
        cube = F.when(F.isnull("smaller"), F.col("cube")).otherwise(_key(child_side))
        points = points.withColumns(
            {"cube": cube, "side": F.coalesce("smaller", "side")}
        ).drop("smaller")
    return points


def _bounding_box_aggs() -> list[Column]:
    """Return the min and max aggregates that form the bounding box of a group of points."""
    return [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in AXES
    ]


def _distance_to_box(offset_template: str) -> Column:
    """Return the Euclidean distance to a point of the row's bounding box, given a SQL template for the per-axis offset."""
    return F.expr(
        f"sqrt({' + '.join(f'pow({offset_template.format(axis)}, 2)' for axis in AXES)})"
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in kilometres, with the origin at a corner of the Earth's bounding cube."""
    lat = "radians(latitude)"
    lon = "radians(longitude)"
    unit_vector = f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"
    return df.selectExpr(
        "*",
        *(
            f"{EARTH_RADIUS_KM}D * (1 + {component}) AS {axis}"
            for axis, component in zip(AXES, unit_vector)
        ),
    )


def _chord_length(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def _search_cube_side(radius_km: float) -> float:
    return 2 * (_chord_length(radius_km) + TOLERANCE_KM)


def _cube_index(side: float, shifts: Sequence[float] = (0, 0, 0)) -> Column:
    axis_indices = (
        f"floor({axis} / {side!r}D + {shift}D) AS {axis}"
        for axis, shift in zip(AXES, shifts)
    )
    return F.expr(f"struct({', '.join(axis_indices)})")


def _key(side: float, cube: Column | None = None) -> Column:
    """Hash the layer, side length and cube index into a join key. Defaults to the cube containing the row."""
    return F.xxhash64("layer", F.lit(side), _cube_index(side) if cube is None else cube)


def _explode_nearby_cubes(radius_km: float) -> Column:
    """Explode each row into the eight cubes that together cover its search radius."""
    corners = product((-0.5, 0.5), repeat=3)
    return F.explode(
        F.array_distinct(
            F.array(
                *(
                    _cube_index(_search_cube_side(radius_km), shifts)
                    for shifts in corners
                )
            )
        )
    )
