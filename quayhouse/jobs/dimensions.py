"""Merge the inbox into the dimension tables and return the resulting dimension members."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.freight import CONSOL_JOB, SHIPMENT_JOB
from quayhouse.functions.values import one_of
from quayhouse.jobs.common import merge_inbox_into_stored
from quayhouse.model import layout, records, tables
from quayhouse.model.codes import CODE_DIMENSIONS, SYSTEMS
from quayhouse.model.fields import BIGINT, derived
from quayhouse.model.sequences import token_code, token_entity
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.operators.picking import last_per_group
from quayhouse.plans import dimensions, keys
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.scratch import materialize_with_count
from quayhouse.session import run_concurrently
from quayhouse.sources.documents import read_inbox_documents
from quayhouse.sources.xml_reader import NormalizedPath
from quayhouse.warehouse import views
from quayhouse.warehouse.store import open_tables

TYPED_DIMENSIONS = ("service_level", "unit")

PLAIN_DIMENSIONS = tuple(
    name
    for name, dimension in CODE_DIMENSIONS.items()
    if not dimension.attributes and name not in (*TYPED_DIMENSIONS, *SYSTEMS)
)

# Maps child elements of a Shipment to the role-playing dimension they reference.
SHIPMENT_ROLES = {
    field.paths[0].removesuffix("/Code"): field.entity
    for field in records.SHIPMENT
    if field.entity in ("port", "currency", *TYPED_DIMENSIONS)
    and field.paths[0].count("/") == 1
}

# Number of documents in the latest load that reference each code.
CODE_USES = Table("code_uses", derived(BIGINT, "key", "uses"))


def _count_uses(batch: Batch, plan: Plan) -> DataFrame:
    return batch.members.of("code").rows


def _merge_codes(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> DataFrame:
    snapshot = merge_inbox_into_stored(spark, data_dir, dimensions.code_plan(names))
    return snapshot.read(tables.CODES).where(one_of("dim_name", names))


def merge_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the twelve dimensions that have only a code and a label, keeping the latest label.

    A blank label defaults to the code. Returns all members with their surrogate keys and flags the new ones.
    """
    members = _merge_codes(spark, data_dir, PLAIN_DIMENSIONS)
    return members.selectExpr(
        "dim_name", "code", "label", views.IS_NEW_EXPR, "code_key"
    )


def merge_typed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert service levels and units. A code can have several roles, e.g. KG for both weight and emissions.

    Returns all members, each with the label and role from its latest occurrence.
    """
    return _merge_codes(spark, data_dir, TYPED_DIMENSIONS).select(
        "dim_name", "code", "label", "code_type", "code_key"
    )


def merge_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ports from all roles. Documents omit a port's country, so it is derived from the port code prefix.

    Returns all ports, each with its country code if the country is known.
    """
    snapshot = merge_inbox_into_stored(spark, data_dir, dimensions.code_plan(["port"]))
    ports = views.with_codes(
        snapshot, snapshot.table("dim_port"), country_code="country_key"
    )
    return ports.select("code", "label", "country_code", "code_key")


def merge_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forwarder's own companies, keeping the existing country when a document omits it.

    Returns all companies with the number of documents each has issued.
    """
    plans = dimensions.code_plan(["company"]), Plan(
        CODE_USES, Step.MEMBERS, _count_uses
    )
    snapshot = merge_inbox_into_stored(spark, data_dir, *plans)
    companies = views.with_codes(
        snapshot, snapshot.table("dim_company"), country_code="country_key"
    )
    return add_lookup_columns(
        companies, "code_key", snapshot.read(CODE_USES), "key", uses="uses"
    ).selectExpr(
        "code", "label", "country_code", "coalesce(uses, 0) AS mentions", "code_key"
    )


def merge_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert branches. Any reference updates the label, but only an invoice's branch address updates the location.

    Returns all branches with street, city, country, port and screening status.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, dimensions.code_plan(["branch"])
    )
    branches = views.with_codes(
        snapshot,
        snapshot.table("dim_branch"),
        country_code="country_key",
        port_code="port_key",
        screening_code="screening_status_key",
    )
    return branches.select(
        "code",
        "label",
        "address1",
        "city",
        "country_code",
        "port_code",
        "screening_code",
    )


def merge_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers, agents and carriers from full addresses and from references without an address.

    Each column takes the latest value provided for it, so a reference without an address never clears one.
    Returns all organizations.
    """
    plans = dimensions.code_plan(["country", "port"]), dimensions.ORGANIZATIONS
    return views.organizations(merge_inbox_into_stored(spark, data_dir, *plans))


def merge_registration_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert tax and licence numbers from invoices, deduplicated by organization, address type and value.

    Returns all registration numbers and flags the new ones. Existing rows are never updated.
    """
    return views.registrations(
        merge_inbox_into_stored(spark, data_dir, dimensions.REGISTRATIONS, family="AR")
    )


def register_jobs_and_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insert-only dimensions: jobs, enterprises, servers and data providers.

    Returns the new members, each with the first file that references it. A job already referenced by an existing
    invoice or shipment gets a dimension row but is not reported as new.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, dimensions.code_plan(SYSTEMS), dimensions.JOBS
    )
    invoice_jobs = snapshot.read(tables.INVOICES).select("job_type", "job_number")
    shipment_jobs = snapshot.read(tables.SHIPMENTS).selectExpr(
        f"stack(2, '{SHIPMENT_JOB}', shipment_ref, '{CONSOL_JOB}', consol_job)"
    )
    jobs = snapshot.read(tables.JOBS).join(
        invoice_jobs.union(shipment_jobs).distinct(), invoice_jobs.columns, "left_anti"
    )
    systems = snapshot.read(tables.CODES).where(
        f"{one_of('dim_name', SYSTEMS)} AND folder IS NOT NULL"
    )
    first_file_exprs = ["folder AS first_folder", "file_name AS first_file_name"]
    return jobs.selectExpr(
        "'job' AS dim_name", "job_type", "job_number AS code", *first_file_exprs
    ).union(systems.selectExpr("dim_name", "''", "code", *first_file_exprs))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new invoices and shipments in load order, after the highest existing key.

    Returns every existing and new invoice and shipment with its key. Keys are deterministic for the same files.
    """
    entities = ("invoice", "shipment")
    issued_keys = keys.read_issued_keys(open_tables(spark, data_dir), entities)
    existing = issued_keys.selectExpr(
        f"{token_entity('token')} AS entity", f"{token_code('token')} AS code", "key"
    )
    max_keys = existing.selectExpr(
        *(
            f"coalesce(max(if(entity = '{name}', key, NULL)), 0) AS {name}"
            for name in entities
        )
    )
    refs_df = keys.extract_member_references(
        read_inbox_documents(spark, data_dir), entities, tokens="array()"
    )
    refs, max_keys = run_concurrently(
        spark, [lambda: materialize_with_count(refs_df, "mentions"), max_keys.first]
    )
    new_keys = keys.assign_keys(
        refs.rows, issued_keys, max_keys.asDict(), refs.count
    ).where("is_new")
    return union_all(
        [new_keys, existing.withColumn("is_new", F.lit(False))]
    ).selectExpr("entity", "code AS business_key", "key AS surrogate_key", "is_new")


def resolve_role_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up keys for the 17 port, service level, unit and currency roles in each shipment's latest version.

    Returns one row per shipment and role with the dimension key and label, both null if the code is not in the
    dimension yet. The roles are unpivoted first, so only one join is needed.
    """
    shipment_layout = layout.shipment(
        *(NormalizedPath(f"{role}/Code") for role in SHIPMENT_ROLES)
    )
    stack_args = ", ".join(
        f"'{role}', '{name}', shipment.`{role}/Code`"
        for role, name in SHIPMENT_ROLES.items()
    )
    role_codes = (
        last_per_group(
            read_inbox_documents(spark, data_dir, "CSL", shipment=shipment_layout),
            ["shipment_ref"],
            LOAD_ORDER,
        )
        .selectExpr(
            "shipment_ref",
            f"stack({len(SHIPMENT_ROLES)}, {stack_args}) AS (role, dim_name, code)",
        )
        .where("code IS NOT NULL")
    )
    members = open_tables(spark, data_dir).read(tables.CODES)
    return role_codes.join(members, ["dim_name", "code"], "left").select(
        "shipment_ref", "role", "dim_name", "code", "code_key", "label"
    )
