"""Volume, on-time performance and route reports built from the fact tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.functions.freight import to_kilograms
from quayhouse.functions.totals import ratio
from quayhouse.model import tables
from quayhouse.operators.graphs import shortest_path_lengths
from quayhouse.operators.picking import last_per_group
from quayhouse.warehouse import views
from quayhouse.warehouse.store import open_tables

TRANSIT_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The rank error of an estimate is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000


def lane_volumes_and_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight volumes and emissions by trade lane, with all weights converted to kilograms.

    Returns shipments, containers, weight, CO2e and CO2e per tonne for each country pair and service level.
    """
    snapshot = open_tables(spark, data_dir)
    shipments = views.with_codes(
        snapshot,
        views.with_port_countries(snapshot, snapshot.read(tables.SHIPMENTS)),
        service_level="service_level_key",
        weight_unit="weight_unit_key",
        co2e_unit="co2e_unit_key",
    ).selectExpr(
        "*",
        f"{to_kilograms('total_weight', 'weight_unit')} AS cargo",
        f"{to_kilograms('co2e', 'co2e_unit')} AS emitted",
    )
    intensity_sql = ratio(
        "sum(if(cargo IS NULL, NULL, emitted))", "sum(if(emitted IS NULL, NULL, cargo))"
    )
    return shipments.groupBy(
        "origin_country", "destination_country", "service_level"
    ).agg(
        F.expr("count(1) AS shipments"),
        F.expr("count_if(is_hazardous) AS hazardous"),
        F.expr("sum(container_count) AS containers"),
        F.expr("CAST(sum(cargo) AS DOUBLE) AS weight_kg"),
        F.expr("CAST(sum(emitted) AS DOUBLE) AS co2e_kg"),
        F.expr(f"1000 * {intensity_sql} AS co2e_per_tonne"),
    )


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure carrier on-time performance over the completed legs of each shipment's route.

    Returns the on-time share and the mean and maximum delay in days per carrier, mode and arrival quarter.
    """
    snapshot = open_tables(spark, data_dir)
    delay_stats = (
        views.get_route_legs(snapshot)
        .selectExpr(
            "carrier_org_key",
            "lower(transport_mode) AS transport_mode",
            f"{dates.year_of('act_arrival_date_key')} AS year",
            f"{dates.quarter_of('act_arrival_date_key')} AS quarter",
            f"{dates.days_between('est_arrival_date_key', 'act_arrival_date_key')} AS delay",
        )
        .where("delay IS NOT NULL")
        .groupBy("carrier_org_key", "transport_mode", "year", "quarter")
        .agg(
            F.expr("count(1) AS legs"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr("sum(delay) AS delays"),
            F.expr("max(delay) AS worst"),
        )
    )
    return (
        views.with_codes(snapshot, delay_stats, carrier_code="carrier_org_key")
        .groupBy("carrier_code", "transport_mode", "year", "quarter")
        .agg(
            F.expr("sum(legs) AS legs"),
            F.expr("sum(late) AS late_legs"),
            F.expr("sum(legs - late) / sum(legs) AS on_time_share"),
            F.expr("sum(delays) / sum(legs) AS mean_delay_days"),
            F.expr("max(worst) AS max_delay_days"),
        )
    )


def milestone_delays(
    spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2025, 7, 6)
) -> DataFrame:
    """Summarize milestone delays, using the latest record for each shipment and event.

    Returns counts of milestones that are reached, late, or overdue on `as_of`, and the mean delay, per branch and event.
    """
    snapshot = open_tables(spark, data_dir)
    milestones = views.under(snapshot, tables.MILESTONES, "shipment_key").where(
        "event_code IS NOT NULL"
    )
    latest_milestones = last_per_group(
        milestones, ["shipment_key", "event_code"], ["milestone_key"]
    ).selectExpr(
        "shipment_key",
        "event_code",
        f"{dates.calendar_date('estimated_date_key')} AS estimated",
        f"{dates.calendar_date('actual_date_key')} AS actual",
    )
    milestones_with_branch = latest_milestones.join(
        snapshot.read(tables.SHIPMENTS).select("shipment_key", "branch_key"),
        "shipment_key",
    )
    return (
        views.with_codes(snapshot, milestones_with_branch, branch_code="branch_key")
        .groupBy("branch_code", "event_code")
        .agg(
            F.expr("count(1) AS milestones"),
            F.expr("count(actual) AS reached"),
            F.expr("count_if(actual > estimated) AS late"),
            F.expr(
                f"count_if(actual IS NULL AND estimated < DATE '{as_of}') AS overdue"
            ),
            F.expr("avg(datediff(actual, estimated)) AS mean_delay_days"),
        )
    )


def route_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each shipment's route, and count port mismatches and time overlaps between consecutive legs.

    Returns a row per shipment that has legs. Only the legs needed for the route string, one per `leg_order`, are
    collected into an array.
    """
    snapshot = open_tables(spark, data_dir)
    legs_with_order = views.get_route_legs(snapshot).where("leg_order IS NOT NULL")
    legs = views.with_codes(
        snapshot,
        legs_with_order,
        loading="loading_port_key",
        discharge="discharge_port_key",
    )
    leg_struct_sql = (
        f"struct(leg_order, loading, discharge, {dates.calendar_date('est_departure_date_key')} AS leaves,"
        f" {dates.calendar_date('act_arrival_date_key')} AS arrived)"
    )
    routes = legs.groupBy("shipment_key", "shipment_ref").agg(
        F.expr(f"sort_array(collect_list({leg_struct_sql})) AS stops")
    )
    leg_label_sql = "concat(nvl(leg.loading, '?'), '>', nvl(leg.discharge, '?'))"
    return routes.selectExpr(
        "shipment_ref",
        "size(stops) AS legs",
        f"array_join(transform(stops, leg -> {leg_label_sql}), ',') AS route",
        "size(filter(stops, (leg, i) -> leg.loading != get(stops, i - 1).discharge)) AS port_breaks",
        "size(filter(stops, (leg, i) -> leg.leaves < get(stops, i - 1).arrived)) AS time_breaks",
    )


def port_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute port reachability over the directed graph of lanes actually used.

    Returns each ordered pair of connected ports with the shortest path length in legs.
    """
    snapshot = open_tables(spark, data_dir)
    port_pairs = (
        snapshot.read(tables.TRANSPORT_LEGS)
        .select("loading_port_key", "discharge_port_key")
        .distinct()
    )
    lanes = views.with_codes(
        snapshot, port_pairs, from_port="loading_port_key", to_port="discharge_port_key"
    )
    return shortest_path_lengths(lanes.select("from_port", "to_port")).toDF(
        "from_port", "to_port", "min_legs"
    )


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of actual transit time, as a basis for realistic quotes.

    Returns the median, 90th and 99th percentile in days per country pair and transport mode.
    """
    snapshot = open_tables(spark, data_dir)
    transit_days_sql = dates.days_between(
        "act_departure_date_key", "act_arrival_date_key"
    )
    legs = (
        views.get_route_legs(snapshot)
        .withColumn("transit", F.expr(transit_days_sql))
        .where("transit >= 0")
    )
    return (
        views.with_port_countries(snapshot, legs)
        .groupBy(
            "origin_country",
            "destination_country",
            F.expr("lower(transport_mode) AS transport_mode"),
        )
        .agg(
            F.expr("count(1) AS legs"),
            F.percentile_approx(
                "transit", list(TRANSIT_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(TRANSIT_QUANTILES)),
        )
    )
