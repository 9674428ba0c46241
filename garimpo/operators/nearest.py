"""Low-dimensional nearest neighbor search using equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.operators.keyed import first_per_key, join_aggregate
from garimpo.sources.scratch import checkpoint, materialize, materialize_with_metric

# The search radius is multiplied by this factor after each iteration.
_RADIUS_GROWTH_FACTOR = 4
# The initial radius is this factor divided by the square root of the candidate count: with few
# candidates, a small initial radius would resolve almost no points.
_INITIAL_RADIUS_FACTOR = 24


def join_nearest_neighbor(
    df: DataFrame,
    candidates: DataFrame,
    group_col: str,
    coord_cols: Sequence[str],
    label_col: str,
    tolerance: float,
) -> DataFrame:
    """Add ``label_col`` and ``distance`` for the nearest candidate with the same ``group_col``.

    The distance is the exact Euclidean distance to the returned candidate, and exceeds the true
    minimum by at most ``tolerance``. Rows whose group has no candidate are dropped. Coordinates
    must be finite.

    Candidates are deduplicated on a grid whose cell diagonal is the tolerance, so their count is
    bounded by their spatial extent rather than the input size. Each distinct point then searches
    the surrounding cells, and only points with no match within the radius retry with a larger one.
    """
    candidate_cells = candidates.select(group_col, label_col, *coord_cols).withColumn(
        "cell",
        F.expr(_grid_cell_sql(coord_cols, tolerance / math.sqrt(len(coord_cols)))),
    )
    sites, site_count = materialize_with_metric(
        materialize,
        first_per_key(candidate_cells, [group_col, "cell"], [label_col]).drop("cell"),
    )
    point_cols = [group_col, *coord_cols]
    pending = join_aggregate(
        df.select(*point_cols).distinct(),
        sites.select(group_col).distinct(),
        group_col,
        "semi",
    )

    results = []
    radius = max(tolerance, _INITIAL_RADIUS_FACTOR / math.sqrt(site_count + 1))
    unresolved = True
    while unresolved:
        matches = _search_within_radius(
            pending, sites, group_col, coord_cols, label_col, radius
        )
        matches, unresolved = materialize_with_metric(
            checkpoint, matches, "count_if(NOT settled)"
        )
        results.append(matches.where("settled").drop("settled"))
        pending = matches.where("NOT settled").select(*point_cols)
        radius *= _RADIUS_GROWTH_FACTOR
    return df.join(reduce(DataFrame.union, results), point_cols)


def _search_within_radius(
    points: DataFrame,
    sites: DataFrame,
    group_col: str,
    coord_cols: Sequence[str],
    label_col: str,
    radius: float,
) -> DataFrame:
    """Find each point's nearest site in the grid cells covering a ball of ``radius`` around it."""
    # Cells are twice as wide as the radius, so the ball overlaps two cells along each axis.
    corners = [
        [
            f"{axis} {'+' if corner >> i & 1 else '-'} {radius}D"
            for i, axis in enumerate(coord_cols)
        ]
        for corner in range(2 ** len(coord_cols))
    ]
    cells_sql = ", ".join(_grid_cell_sql(corner, 2 * radius) for corner in corners)
    probes = points.selectExpr("*", f"explode(array({cells_sql})) AS cell")
    site_cells = sites.selectExpr(
        group_col,
        label_col,
        f"{_grid_cell_sql(coord_cols, 2 * radius)} AS cell",
        f"struct({', '.join(coord_cols)}) AS site",
    )
    squared_distance = " + ".join(
        f"({axis} - site.{axis}) * ({axis} - site.{axis})" for axis in coord_cols
    )
    return (
        probes.join(site_cells, [group_col, "cell"], "left")
        .withColumn("distance", F.expr(f"sqrt({squared_distance})"))
        .groupBy(group_col, *coord_cols)
        .agg(
            F.min_by(label_col, "distance").alias(label_col),
            F.min("distance").alias("distance"),
        )
        .withColumn("settled", F.expr(f"(distance <= {radius}D) IS TRUE"))
    )


def _grid_cell_sql(coordinates: Sequence[str], cell_size: float) -> str:
    return f"array({', '.join(f'floor(({value}) / {cell_size}D)' for value in coordinates)})"
