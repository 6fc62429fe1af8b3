"""Entity resolution: find organization codes that refer to the same company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.model import tables
from quayhouse.operators.graphs import connected_components
from quayhouse.operators.joins import join_group_aggregate, add_lookup_columns
from quayhouse.warehouse.store import open_tables

# Shorter registration numbers are placeholders such as N/A.
MIN_NUMBER_LENGTH = 5


def organization_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organizations transitively by shared registration numbers, ignoring case and punctuation.

    Returns every organization with its cluster's lowest code and size. Organizations sharing a number are linked only
    to the one with the lowest key, so the edge count stays linear even for a widely shared number.
    """
    snapshot = open_tables(spark, data_dir)
    organizations = snapshot.read(tables.ORGANIZATIONS).select("org_key", "org_code")
    registrations = (
        snapshot.read(tables.REGISTRATIONS)
        .selectExpr(
            "org_key", "upper(regexp_replace(reg_value, '[^A-Za-z0-9]', '')) AS number"
        )
        .where(f"length(number) >= {MIN_NUMBER_LENGTH}")
        .join(organizations, "org_key", "left_semi")
    )
    org_key_bounds = registrations.groupBy("number").agg(
        F.expr("min(org_key) AS lowest"), F.expr("max(org_key) AS highest")
    )
    edges = join_group_aggregate(
        registrations, org_key_bounds.where("lowest < highest"), ["number"]
    ).select("org_key", "lowest")
    orgs_with_root = add_lookup_columns(
        organizations, "org_key", connected_components(edges), "node", root="root"
    )
    members = orgs_with_root.selectExpr(
        "org_code", "coalesce(root, org_key) AS cluster"
    )
    clusters = members.groupBy("cluster").agg(
        F.expr("min(org_code) AS cluster_code"), F.expr("count(1) AS cluster_size")
    )
    return join_group_aggregate(members, clusters, ["cluster"]).drop("cluster")
