"""Grid-based spatial joins that scale linearly even where points are densely clustered.

Points have the columns ``x``, ``y`` and ``z`` from :func:`careflow.functions.geo.to_cartesian`.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.geo import AXES, length, chord_to_great_circle_km
from careflow.operators.joins import lookup_join
from careflow.operators.layout import get_parallelism
from careflow.operators.ordering import top_k_per_group
from careflow.session import checkpoint, materialize, run_with_metrics

_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
_CELL_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_KM = 1e-10


def _grid_cell_columns(cell_size: float) -> dict[str, Column]:
    return {
        cell: F.floor(F.col(axis) / cell_size)
        for cell, axis in zip(_CELL_COLUMNS, AXES)
    }


def _distance_to_cell(cell_size: float) -> Column:
    """Return the minimum distance from a point to a grid cell."""
    offsets = [
        f"({axis} - {cell} * {cell_size}D)" for cell, axis in zip(_CELL_COLUMNS, AXES)
    ]
    return length(
        F.expr(f"greatest(-{offset}, {offset} - {cell_size}D, 0D)")
        for offset in offsets
    )


def _explode_cells_in_radius(queries: DataFrame, cell_size: float) -> DataFrame:
    """Explode each point into one row per grid cell within its search radius, ``reach``.

    If the point already has a cell, only that cell's subcells are considered.
    """
    for cell, axis in zip(_CELL_COLUMNS, AXES):
        first, last = (f"floor(({axis} {sign} reach) / {cell_size}D)" for sign in "-+")
        if cell in queries.columns:
            first = f"greatest({first}, {cell} * {_CELL_SPLIT_FACTOR})"
            last = f"least({last}, ({cell} + 1) * {_CELL_SPLIT_FACTOR} - 1)"
        queries = queries.withColumn(
            cell, F.expr(f"explode(sequence({first}, {last}))")
        )
    return queries.filter(_distance_to_cell(cell_size) <= F.col("reach"))


def nearest_neighbor_join(
    points: DataFrame,
    candidates: DataFrame,
    key: str,
    max_km: float,
    cell_capacity: int = 24,
) -> DataFrame:
    """Find each point's ``nearest`` candidate and its ``distance_km``; null beyond ``max_km``.

    The search is exact. Each point is compared with at most ``cell_capacity`` candidates per grid
    cell within its search radius, and the radius shrinks to the best distance so far. Full cells
    still within the radius are subdivided and searched again until none remain.
    """
    sites = checkpoint(candidates.groupBy(*AXES).agg(F.min(key).alias("nearest")))
    queries = points.select(key, *AXES, F.lit(float(max_km)).alias("reach"))
    chord = length(F.col(axis) - F.col("site")[axis] for axis in AXES)
    # Dividing by a power of two is exact, so the cells of successive grids nest exactly.
    cell_size = 2.0 ** math.ceil(math.log2(2 * max_km))
    matches, num_pending_cells = [], 1
    while num_pending_cells and cell_size > _MIN_CELL_SIZE_KM:
        indexed_sites = sites.withColumns(_grid_cell_columns(cell_size))
        order = [F.xxhash64("nearest"), "nearest"]
        sampled_sites = top_k_per_group(
            indexed_sites, _CELL_COLUMNS, cell_capacity, order, rank="slot"
        ).select(*_CELL_COLUMNS, "slot", "nearest", F.struct(*AXES).alias("site"))
        # Repartition by key before exploding so the queries need no further shuffle.
        partitioned_queries = queries.repartition(get_parallelism(queries), key)
        cell_results = (
            lookup_join(
                _explode_cells_in_radius(partitioned_queries, cell_size),
                sampled_sites,
                _CELL_COLUMNS,
            )
            .withColumn("chord", chord)
            .groupBy(key, *AXES, "reach", *_CELL_COLUMNS)
            .agg(
                F.min("chord").alias("chord"),
                F.min_by("nearest", "chord").alias("nearest"),
                (F.max("slot") == cell_capacity).alias("is_full"),
            )
            .withColumn(
                "reach", F.least("reach", F.min("chord").over(Window.partitionBy(key)))
            )
        )
        is_best = F.col("chord") <= F.col("reach")
        needs_split = F.col("is_full") & (_distance_to_cell(cell_size) < F.col("reach"))
        pruned = cell_results.filter(is_best | needs_split)
        cell_results, (num_pending_cells,) = run_with_metrics(
            checkpoint, pruned, F.count_if(needs_split)
        )
        matches.append(cell_results.filter(is_best))
        queries = cell_results.filter(needs_split).select(
            key, *AXES, "reach", *_CELL_COLUMNS
        )
        cell_size /= _CELL_SPLIT_FACTOR

    best_matches = (
        reduce(DataFrame.unionByName, matches)
        .groupBy(key)
        .agg(F.min(F.struct("chord", "nearest")).alias("best"))
        .select(
            key,
            "best.nearest",
            chord_to_great_circle_km(F.col("best.chord")).alias("distance_km"),
        )
    )
    return points.select(key).join(
        best_matches.filter(F.col("distance_km") <= max_km), key, "left"
    )


def distance_join(points: DataFrame, candidates: DataFrame, max_km: float) -> DataFrame:
    """Join each point to every candidate within ``max_km`` and add ``distance_km``.

    A point is compared only with candidates in grid cells that intersect its search radius. Apart
    from the coordinates, which are dropped, the two DataFrames must have different column names.
    """
    cell_size = float(max_km)
    sites = candidates.withColumns(
        {**_grid_cell_columns(cell_size), "site": F.struct(*AXES)}
    ).drop(*AXES)
    queries = _explode_cells_in_radius(
        points.withColumn("reach", F.lit(cell_size)), cell_size
    )
    chord = length(F.col(axis) - F.col("site")[axis] for axis in AXES)
    return (
        lookup_join(queries, sites, _CELL_COLUMNS)
        .withColumn("distance_km", chord_to_great_circle_km(chord))
        .filter(F.col("distance_km") <= max_km)
        .drop(*AXES, *_CELL_COLUMNS, "site", "reach")
    )


def rebalance_within_distance(points: DataFrame, key: str, max_km: float) -> DataFrame:
    """Transfer whole units from points with a positive ``balance`` to nearby negative ones.

    Returns ``sender``, ``receiver``, ``units`` and ``distance_km``. No point transfers more than its
    balance, and no surplus remains within ``max_km`` of spare capacity. The allocation is greedy,
    not optimal: senders request their nearest receivers, which serve the highest ``priority`` first.
    Each iteration exhausts a sender's surplus or fills one of its receivers.
    """
    balance = F.col("balance")
    pair_cols = ["sender", "receiver", "distance_km"]
    points = materialize(points.select(key, *AXES, balance, "priority"))
    senders = points.filter(balance > 0).withColumnsRenamed(
        {key: "sender", "balance": "surplus"}
    )
    receivers = points.filter(balance < 0)
    receivers = receivers.select(
        F.col(key).alias("receiver"), *AXES, (-balance).alias("room")
    )

    def allocate(
        supply_col: str, demand_col: str, partition_col: str, *order: Column | str
    ) -> Column:
        """Return the units each row receives when its partition's supply is allocated in order."""
        prior_demand = F.sum(demand_col).over(
            Window.partitionBy(partition_col).orderBy(*order)
        ) - F.col(demand_col)
        return F.greatest(
            F.least(F.col(supply_col) - prior_demand, demand_col), F.lit(0)
        )

    def remaining(supply_col: str, partition_col: str) -> Column:
        return F.col(supply_col) - F.sum("units").over(
            Window.partitionBy(partition_col)
        )

    priority_order = [F.desc("priority"), "distance_km", "sender"]
    can_transfer = (F.col("surplus") > 0) & (F.col("room") > 0)
    pairs = distance_join(senders, receivers, max_km)
    transfers = []
    has_pending_pairs = True
    while has_pending_pairs:
        allocated = (
            pairs.withColumn(
                "asked",
                allocate("surplus", "room", "sender", "distance_km", "receiver"),
            )
            .withColumn("units", allocate("room", "asked", "receiver", *priority_order))
            .withColumns(
                {
                    "room": remaining("room", "receiver"),
                    "surplus": remaining("surplus", "sender"),
                }
            )
        )
        allocated, (has_pending_pairs,) = run_with_metrics(
            checkpoint, allocated, F.bool_or(can_transfer)
        )
        transfers.append(allocated.filter("units > 0").select(*pair_cols, "units"))
        pairs = allocated.filter(can_transfer)
    transfer_plan = (
        reduce(DataFrame.union, transfers)
        .groupBy(*pair_cols)
        .agg(F.sum("units").alias("units"))
    )
    return transfer_plan.select("sender", "receiver", "units", "distance_km")
