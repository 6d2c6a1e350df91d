"""Graph analyses of patient flows from municipality of residence to municipality of treatment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import amount_sum
from careflow.operators.graph import (
    compute_tree_stats,
    page_rank,
    functional_graph_components,
)
from careflow.plans.inputs import read_valid_admissions
from careflow.session import materialize

_ENDPOINT_COLUMNS = {
    "municipio_residencia": "origem",
    "municipio_estabelecimento": "destino",
}


def _read_patient_flows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    admissions = read_valid_admissions(spark, data_dir, *_ENDPOINT_COLUMNS, *fields)
    return admissions.dropna(subset=list(_ENDPOINT_COLUMNS)).withColumnsRenamed(
        _ENDPOINT_COLUMNS
    )


def _build_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges from residence (``source``) to treatment (``target``), weighted by admissions."""
    endpoints = (F.col("origem").alias("source"), F.col("destino").alias("target"))
    return (
        _read_patient_flows(spark, data_dir)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )


def compute_node_metrics(edges: DataFrame) -> DataFrame:
    """Compute admissions, in-degree and main destination for each municipality in ``edges``.

    ``treated`` includes the municipality's own residents; ``origins`` excludes self-loops.
    ``target`` is the other municipality that treats the most of its residents, with ties broken by
    the lowest code.
    """
    source = F.col("source")
    target = F.col("target")
    is_inbound = F.col("inbound")
    is_external = source != target
    sort_key = F.struct(-F.col("weight"), target)
    return (
        edges.withColumn("inbound", F.explode(F.lit([False, True])))
        .groupBy(F.when(is_inbound, target).otherwise(source).alias("node"))
        .agg(
            F.sum(F.when(is_inbound, F.col("weight")).otherwise(0)).alias("treated"),
            F.count_if(is_inbound & is_external).alias("origins"),
            F.min(F.when(~is_inbound & is_external, sort_key))["target"].alias(
                "target"
            ),
        )
    )


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and spending by origin and destination municipality."""
    flows = (
        _read_patient_flows(spark, data_dir, "valor_total")
        .groupBy("origem", "destino")
        .agg(
            F.count("*").alias("total_internacoes"),
            amount_sum(F.col("valor_total")).alias("valor_total"),
        )
    )

    def compute_share(partition_col: str) -> Column:
        return F.col("total_internacoes") / F.sum("total_internacoes").over(
            Window.partitionBy(partition_col)
        )

    return flows.withColumns(
        {
            "share_of_origin": compute_share("origem"),
            "share_of_destination": compute_share("destino"),
        }
    )


def care_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into regions: the connected components of the main-destination graph."""
    nodes = materialize(compute_node_metrics(_build_flow_graph(spark, data_dir)))
    members = nodes.join(functional_graph_components(nodes), "node")
    regions = members.groupBy("component").agg(
        F.min("node").alias("region_code"),
        F.count("*").alias("region_size"),
        F.sum("treated").alias("region_internacoes"),
    )
    return members.join(regions, "component").select(
        F.col("node").alias("municipio_codigo"),
        F.col("target").alias("main_destination"),
        "region_code",
        "region_size",
        "region_internacoes",
    )


def referral_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the referral hierarchy and resolve each municipality's root hub.

    A municipality's parent is its main destination, provided that destination has more admissions.
    """
    nodes = materialize(compute_node_metrics(_build_flow_graph(spark, data_dir)))
    destinations = nodes.select(
        F.col("node").alias("target"), F.col("treated").alias("outlet_treats")
    )
    parent = F.when(F.col("outlet_treats") > F.col("treated"), F.col("target"))
    forest = nodes.join(destinations, "target", "left").select(
        "node", "treated", parent.alias("parent")
    )
    return forest.join(compute_tree_stats(forest), "node").select(
        F.col("node").alias("municipio_codigo"),
        "treated",
        F.col("parent").alias("parent_code"),
        F.col("root").alias("hub_code"),
        F.col("depth").alias("hops"),
        F.col("descendants").alias("dependants"),
    )


def referral_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each municipality's centrality in the referral network using weighted PageRank."""
    edges = materialize(_build_flow_graph(spark, data_dir))
    nodes = materialize(compute_node_metrics(edges).select("node", "origins"))
    ranked = nodes.join(page_rank(nodes, edges), "node")
    return ranked.select(F.col("node").alias("municipio_codigo"), "score", "origins")
