"""Geographic analysis: dose flows between municipalities and low-coverage clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, explode, lit

from vaxlake.analysis.coverage import (
    COVERAGE_TARGET,
    filter_below_target,
    pooled_coverage,
)
from vaxlake.operators.components import connected_components
from vaxlake.operators.joins import lookup_join, skew_join, with_group_aggregates
from vaxlake.workspace import materialize


def compute_dose_flows(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Sum yearly doses by home municipality and `site_code`, with their `share` of the home total."""
    sites = facilities.select("facility_id", col("mun_code").alias("site_code"))
    administered = records.filter(col("doses") > 0)
    flows = (
        lookup_join(
            administered, sites, ["facility_id"], "left", spread_by=["record_id"]
        )
        .groupBy("ano", col("mun_code").alias("home_code"), "site_code")
        .agg(F.sum("doses").alias("doses"))
    )
    total_doses = F.sum("doses").alias("all")
    with_totals = with_group_aggregates(
        materialize(flows), ["ano", "home_code"], total_doses, spread_by=["site_code"]
    )
    return with_totals.select(
        *flows.columns, (col("doses") / col("all")).alias("share")
    )


def find_low_coverage_clusters(
    coverage: DataFrame, municipalities: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Group each year's adjacent below-target municipalities into connected components.

    Two municipalities are adjacent if either lists the other as a neighbour. The cluster ID,
    `pocket`, is its smallest municipality code. All years are processed together as one graph.
    Raises `ConvergenceError` rather than returning partially merged clusters.
    """

    def node_id(code_col: str) -> Column:
        return concat("ano", lit("/"), code_col)

    below_target = materialize(
        filter_below_target(coverage, target).select(
            "mun_code", "ano", "doses", "population"
        )
    )
    below_target = below_target.withColumn("node", node_id("mun_code"))
    candidate_edges = (
        below_target.join(municipalities.select("mun_code", "neighbours"), "mun_code")
        .withColumn("neighbour", explode("neighbours"))
        .select(col("node").alias("a"), node_id("neighbour").alias("b"))
    )
    edges = skew_join(
        candidate_edges,
        below_target.select(col("node").alias("b")),
        ["b"],
        spread_by=["a"],
    )
    members = below_target.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return with_group_aggregates(
        members,
        ["component"],
        F.min("mun_code").alias("pocket"),
        count("*").alias("n_municipalities"),
        pooled_coverage().alias("pocket_coverage"),
        spread_by=["mun_code"],
    ).select("mun_code", "ano", "pocket", "n_municipalities", "pocket_coverage")
