"""Audit the fixity of replicated web archives using Merkle trees.

Record digests are hashed by offset range, then combined level by level into one root per archive and replica.
Matching roots mean identical files. When roots differ, only the mismatched branches are traversed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.llm.warc import SPLIT_BYTES, read_records
from quayhouse.operators.joins import join_group_aggregate
from quayhouse.scratch import CountedFrame, materialize, materialize_with_count


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree dimensions: leaves span `range_bytes`, and each of the `height` levels above spans `fanout` times more.

    The root absorbs all remaining nodes, so any file size fits. With the defaults, it has at most `fanout` children
    for files up to 64 GiB.
    """

    range_bytes: int = 2**16
    fanout: int = 32
    height: int = 4

    def parent(self, level: int) -> str:
        """Build SQL for the parent of `node` at `level`. Level -1 holds the records, whose `node` is their offset."""
        if level == self.height - 1:
            return "0L"
        return f"node div {self.range_bytes if level < 0 else self.fanout}"


@dataclass(frozen=True)
class AuditResult:
    """Result of a fixity audit.

    `roots` holds the `root` hash per `archive` and `replica`, and whether all replicas `agree` on it. `findings`
    lists the discrepancies, and `disputed_nodes` counts the mismatched nodes per level, from the roots down.
    """

    roots: DataFrame
    findings: DataFrame
    disputed_nodes: tuple[int, ...]


def build_merkle_levels(
    records: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> list[DataFrame]:
    """Build one DataFrame of `replica`, `archive`, `node` and `digest` per level, from the leaves to the roots.

    Each node hashes its children's positions and digests in order. An internal node has at most `fanout` children;
    a leaf covers all records that start within its `range_bytes` range.
    """
    children_sql = "transform(sort_array(collect_list(struct(node, digest))), it -> concat(it.node, ':', hex(it.digest)))"
    current_nodes = records.selectExpr("replica", "archive", "offset AS node", "digest")
    levels = []
    for level in range(config.height + 1):
        digest = F.expr(
            f"unhex(sha2(concat_ws(',', 'level {level}', {children_sql}), 256)) AS digest"
        )
        parent_nodes = current_nodes.groupBy(
            "replica", "archive", F.expr(f"{config.parent(level - 1)} AS parent")
        ).agg(digest)
        current_nodes = materialize(
            parent_nodes.withColumnRenamed("parent", "node"), "merkle-level"
        )
        levels.append(current_nodes)
    return levels


def _find_mismatched_nodes(nodes: DataFrame, replica_count: int) -> CountedFrame:
    """Return the `archive` and ID (as `parent`) of each node that is missing or has a different digest in a replica."""
    all_match_sql = (
        f"count(1) = {replica_count} AND min(digest) = max(digest) AS agreed"
    )
    comparison_df = nodes.groupBy("archive", F.col("node").alias("parent")).agg(
        F.expr(all_match_sql)
    )
    return materialize_with_count(
        comparison_df.where("NOT agreed").drop("agreed"), "disputed"
    )


def _select_children(
    mismatches: CountedFrame, nodes: DataFrame, parent_sql: str
) -> DataFrame:
    """Return the children of mismatched nodes, skipping the scan entirely if there are no mismatches."""
    children = nodes.selectExpr("*", f"{parent_sql} AS parent").where(
        F.lit(mismatches.count > 0)
    )
    return children.join(
        mismatches.few(mismatches.rows), ["archive", "parent"], "left_semi"
    )


def _build_findings(candidate_records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Select the canonical record version at each offset and report the replicas that differ from it."""
    replica_names = F.array(*map(F.lit, replicas))
    versions = (
        candidate_records.groupBy(
            "archive", "offset", "digest", "length", "sound", "record_id", "target_uri"
        )
        .agg(F.collect_set("replica").alias("holders"))
        .where(F.size("holders") < len(replicas))
    )
    replica_coverage = versions.selectExpr(
        "archive", "digest", "explode(holders) AS replica"
    ).groupBy("archive", "digest")
    replica_coverage = replica_coverage.agg(
        (F.size(F.collect_set("replica")) == len(replicas)).alias("everywhere")
    )
    versions = materialize(
        join_group_aggregate(versions, replica_coverage, ["archive", "digest"]),
        "versions",
    )

    def build_rank(version_replicas: Column, priority: Column) -> Column:
        first_position = F.array_min(
            F.transform(
                version_replicas,
                lambda replica: F.array_position(replica_names, replica),
            )
        )
        return F.struct(
            F.size(version_replicas).alias("votes"),
            priority.alias("trust"),
            (-first_position).alias("seniority"),
        )

    other_replicas = F.array_except(replica_names, "holders")
    moved_df = versions.where(
        F.col("everywhere")
        & (
            build_rank(F.col("holders"), F.lit(0))
            < build_rank(other_replicas, F.lit(0))
        )
    )
    moved_df = moved_df.selectExpr(
        "*",
        "explode(holders) AS replica",
        "'moved' AS finding",
        "string(NULL) AS repair_from",
    )

    # Break ties on replica count by preferring a valid record, then no record, then a corrupt record.
    version_rank = build_rank(F.col("holders"), F.expr("if(sound, 2, 0)")).alias(
        "standing"
    )
    version_struct = F.struct(
        version_rank, "sound", "holders", "length", "record_id", "target_uri"
    )
    versions_by_offset = (
        versions.where("NOT everywhere")
        .groupBy("archive", "offset")
        .agg(F.collect_list(version_struct).alias("found"))
    )
    missing_rank = build_rank(
        F.array_except(replica_names, F.flatten("found.holders")), F.lit(1)
    )
    best_version = F.array_max(F.filter("found", lambda version: version.sound))
    per_replica_df = versions_by_offset.withColumn(
        "best", F.when(best_version.standing > missing_rank, best_version)
    ).withColumn("replica", F.explode(replica_names))
    per_replica_df = per_replica_df.selectExpr(
        "*", "get(filter(found, it -> array_contains(it.holders, replica)), 0) AS own"
    )
    changed_df = per_replica_df.where("NOT own <=> best").selectExpr(
        *("archive", "replica", "offset"),
        *(
            f"coalesce(best.{field}, own.{field}) AS {field}"
            for field in ("length", "record_id", "target_uri")
        ),
        "CASE WHEN own IS NULL THEN 'missing' WHEN best IS NULL THEN 'unexpected' ELSE 'altered' END AS finding",
        "array_min(best.holders) AS repair_from",
    )
    return changed_df.union(moved_df.select(*changed_df.columns))


def audit_records(
    records: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> AuditResult:
    """Compare `records` across the given replicas. The input schema is that of `warc.read_records`.

    At each offset, the valid version held by the most replicas is canonical; ties go to the replica listed first.
    Findings contain `archive`, `replica`, `offset`, `length`, `record_id`, `target_uri`, a replica to `repair_from`,
    and the `finding` type: `altered`, `missing`, `unexpected` (no valid record belongs at that offset), or `moved`
    (all replicas have the record, but this one at a different offset). Corruption common to all replicas is not
    reported.

    Rows from other replicas, rows with a null archive, offset or digest, and extra columns are ignored. Duplicate
    rows count once; identical records at different offsets are distinct. If a replica lacks an archive, all of that
    archive's records are reported missing from it. Empty input produces no roots and no findings.
    """
    records = (
        records.where(F.col("replica").isin(*replicas))
        .select(
            "replica",
            "archive",
            "offset",
            "length",
            "digest",
            "sound",
            "record_id",
            "target_uri",
        )
        .fillna({"sound": True})
        .dropna(subset=["archive", "offset", "digest"])
    )
    records = materialize(records.distinct(), "records")
    levels = build_merkle_levels(records, config)
    mismatches = [_find_mismatched_nodes(levels[-1], len(replicas))]
    for level in reversed(range(config.height)):
        mismatches.append(
            _find_mismatched_nodes(
                _select_children(mismatches[-1], levels[level], config.parent(level)),
                len(replicas),
            )
        )
    candidate_records = _select_children(
        mismatches[-1], records.withColumn("node", F.col("offset")), config.parent(-1)
    )
    roots = levels[-1].join(mismatches[0].rows, "archive", "left")
    roots = roots.selectExpr(
        "archive", "replica", "lower(hex(digest)) AS root", "parent IS NULL AS agree"
    )
    return AuditResult(
        roots,
        _build_findings(candidate_records, replicas),
        tuple(level.count for level in mismatches),
    )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
    split_bytes: int = SPLIT_BYTES,
) -> AuditResult:
    """Hash the WARC files under each replica's root path in a single pass and compare them with `audit_records`."""
    return audit_records(
        read_records(spark, replicas, split_bytes), list(replicas), config
    )
