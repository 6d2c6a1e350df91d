"""Test graph and spatial operators, and the jobs that use them, against brute-force results."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.functions.geo import to_cartesian
from careflow.operators.graph import (
    compute_tree_stats,
    page_rank,
    functional_graph_components,
)
from careflow.operators.spatial import rebalance_within_distance, nearest_neighbor_join
from careflow.plans.medallion.sql import CARE_PRESSURE
from careflow.plans.network.access import patient_redistribution_plan
from careflow.plans.network.referrals import referral_hub_rank
from careflow.plans.network.sql import PATIENT_FLOWS
from tests.builders import make_admission, make_bed_report, make_facility, make_page
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql


def solve_page_rank(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight * (source != target)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = np.radians(point1), np.radians(point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


def build_positions_df(spark, points, extra_schema=""):
    df = spark.createDataFrame(
        points, f"id int, north double, east double{extra_schema}"
    )
    return df.select("*", *to_cartesian(F.col("north"), F.col("east")))


def test_components_of_long_chains_and_cycles(spark):
    rng = Random(3)
    targets = {node: node + 1 for node in range(150)} | {150: 149}
    targets |= {node: 200 + (node + 1) % 37 for node in range(200, 237)}
    targets |= {node: rng.choice([None, *range(300, 500)]) for node in range(300, 500)}
    targets |= {600: None, 601: 601}

    def find_component_id(node):
        path = []
        while node not in path:
            path.append(node)
            node = node if targets[node] is None else targets[node]
        return min(path[path.index(node) :])

    edges_df = spark.createDataFrame(list(targets.items()), "node int, target int")
    assert_rows_equal(
        functional_graph_components(edges_df),
        [(node, find_component_id(node)) for node in targets],
    )


def test_roots_depths_and_descendants(spark):
    rng = Random(4)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)} | {70: None}
    parents |= {node: rng.choice([None, 3, 3, *range(node)]) for node in range(71, 250)}

    def path_to_root(node):
        return [node] if parents[node] is None else [node, *path_to_root(parents[node])]

    descendant_counts = Counter(
        ancestor for node in parents for ancestor in path_to_root(node)[1:]
    )
    forest_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    expected = [
        (
            node,
            path_to_root(node)[-1],
            len(path_to_root(node)) - 1,
            descendant_counts[node],
        )
        for node in parents
    ]
    assert_rows_equal(compute_tree_stats(forest_df), expected)


def test_page_rank_with_rank_sinks_dangling_nodes_and_self_loops(spark):
    rng = Random(5)
    edges = [
        (rng.randrange(40), rng.randrange(60), rng.randint(1, 9)) for _ in range(120)
    ]
    edges += [(50, 51, 1), (51, 50, 1), (52, 52, 5)] + [
        (n, n + 1, 1) for n in range(60, 90)
    ]
    nodes = list(range(95))
    scores_df = page_rank(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "source int, target int, weight int"),
    )
    assert dict(to_sorted_rows(scores_df)) == pytest.approx(
        solve_page_rank(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("folder", ["medium_dir", "rough_dir"])
def test_hub_rank_matches_exact_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = [flow[:3] for flow in to_sorted_rows(run_sql(data_dir, PATIENT_FLOWS))]
    expected_scores = solve_page_rank(
        sorted({node for edge in edges for node in edge[:2]}), edges
    )
    in_degrees = Counter(target for source, target, _ in edges if source != target)
    ranked_rows = to_sorted_rows(referral_hub_rank(spark, data_dir))
    assert {code: score for code, score, _ in ranked_rows} == pytest.approx(
        expected_scores, rel=1e-3
    )
    assert all(
        origin_count == in_degrees[code] for code, _, origin_count in ranked_rows
    )


@pytest.mark.parametrize("cell_capacity", [3, 48])
def test_nearest_neighbor_is_exact_in_dense_areas_at_poles_and_across_antimeridian(
    spark, cell_capacity
):
    rng = Random(6)
    coords = [(rng.gauss(-23, 0.002), rng.gauss(-46, 0.002)) for _ in range(300)]
    coords += [(rng.uniform(-26, -20), rng.uniform(-50, -42)) for _ in range(200)]
    coords += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)]
    coords += [
        (rng.uniform(0, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(30)
    ]
    coords += [(-23.0, -46.0)] * 60
    points = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    candidates = points[::3]
    queries = points[1::3] + points[2::3]

    result_df = nearest_neighbor_join(
        build_positions_df(spark, queries),
        build_positions_df(spark, candidates),
        "id",
        50,
        cell_capacity,
    )
    expected = []
    for point_id, *coord in queries:
        distance, nearest_id = min(
            (haversine_km(coord, candidate[1:]), candidate[0])
            for candidate in candidates
        )
        expected.append(
            (point_id, nearest_id, distance)
            if distance <= 50
            else (point_id, None, None)
        )
    assert any(nearest_id is None for _, nearest_id, _ in expected)
    assert_rows_equal(result_df, expected)


def test_rebalance_respects_balances_and_max_distance(spark):
    rng = Random(8)
    points = [
        (
            n,
            rng.uniform(-24, -21),
            rng.uniform(-49, -46),
            rng.randint(-20, 20),
            rng.random(),
        )
        for n in range(150)
    ]
    df = build_positions_df(spark, points, ", balance long, priority double")
    transfers = to_sorted_rows(rebalance_within_distance(df, "id", 80))
    remaining = {point_id: balance for point_id, _, _, balance, _ in points}
    for sender, receiver, units, distance in transfers:
        remaining[sender] -= units
        remaining[receiver] += units
        assert units > 0 and remaining[sender] >= 0 >= remaining[receiver]
        assert distance == pytest.approx(
            haversine_km(points[sender][1:3], points[receiver][1:3])
        )
        assert distance <= 80
    assert len({transfer[:2] for transfer in transfers}) == len(transfers)
    unmatched_pairs = [
        (a, b) for a in remaining for b in remaining if remaining[a] > 0 > remaining[b]
    ]
    assert all(
        haversine_km(points[a][1:3], points[b][1:3]) > 80 for a, b in unmatched_pairs
    )


def test_redistribution_only_transfers_between_nearby_municipalities(spark, land):
    demand = {1: 50, 2: 5, 3: 5}
    latitudes = {1: -23.0, 2: -23.81, 3: -10.0}
    data_dir = land(
        admissions=[
            make_admission(cnes=str(n), munic_mov=str(n))
            for n in demand
            for _ in range(demand[n])
        ],
        beds=[make_bed_report(cnes=str(n)) for n in demand],
        facility_pages=[
            make_page(
                n,
                [
                    make_facility(
                        n,
                        codigo_municipio=n,
                        latitude_estabelecimento_decimo_grau=latitude,
                        longitude_estabelecimento_decimo_grau=-46.0,
                    )
                ],
            )
            for n, latitude in latitudes.items()
        ],
    )
    (transfer,) = to_sorted_rows(patient_redistribution_plan(spark, data_dir))
    assert transfer == (1, 2, 15, pytest.approx(90.07, abs=0.01), 5.0, 0.5, 2.0)


@pytest.mark.parametrize("folder", ["medium_dir", "rough_dir"])
def test_redistribution_does_not_overshoot_target_pressure(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plan = patient_redistribution_plan(spark, data_dir).toPandas()
    municipalities = (
        run_sql(data_dir, CARE_PRESSURE).to_pandas().set_index("municipio_codigo")
    )
    assert len(plan) > 0 and (plan.distance_km <= 100).all()
    for group_col, sign in (("origem", -1), ("destino", 1)):
        transferred = plan.groupby(group_col).internacoes.sum()
        affected = municipalities.loc[transferred.index]
        pressure_after = (
            affected.total_internacoes + sign * transferred
        ) / affected.leitos_existentes_total
        assert (sign * (plan.pressao_alvo[0] - pressure_after) >= -1e-9).all()
