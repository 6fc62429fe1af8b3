"""Plan definitions and the batch state shared by all plans in a load."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import DataFrame

from quayhouse.model.fields import Record
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.merges import Changes
from quayhouse.operators.pruning import ColumnRanges
from quayhouse.scratch import CountedFrame, CountedBatch
from quayhouse.warehouse.store import Run, Snapshot


class Step(IntEnum):
    """The shared steps of a load, in execution order. Each populates more of the `Batch`."""

    FILES = 0
    MEMBERS = 1
    DOCUMENTS = 2
    SUBS = 3


@dataclass(frozen=True)
class Members:
    """The members referenced by a batch, each with its `token`, `entity`, `code`, `key`, `uses` and first source file.

    `is_new` marks keys assigned in this load, and `has_row` marks members that already existed in their table.
    """

    rows: DataFrame
    counts: Mapping[str, int]

    def of(self, sequence: str) -> CountedFrame:
        return CountedBatch(
            self.rows.where(f"sequence = '{sequence}'"), self.counts.get(sequence, 0)
        )


@dataclass(frozen=True)
class Batch:
    """The staged input of one load, fully materialized to shared storage.

    files: every input file, parsed, with a rejection `reason` if it is not a valid document.
    parsed: the valid documents and, for late-arriving ones, any newer versions that were already loaded.
    members: the members those documents reference, with their surrogate keys.
    documents: one narrow row per `parsed` row, with its keys and the `targets` it supplies a set of child rows for.
        Its count is the total number of entries across those rows.
    subs: the affected sub-shipments, each with its `state`.
    spans: per business or surrogate key, the ranges covering existing rows that the batch may affect. Keys
        assigned in this load are excluded, because no existing row has them.
    """

    run: Run
    plans: tuple["Plan", ...]
    work_folder: str
    files: CountedFrame
    parsed: CountedFrame
    mention_count: int
    spans: ColumnRanges
    members: Members | None = None
    documents: CountedFrame | None = None
    subs: CountedFrame | None = None

    @property
    def stored(self) -> Snapshot:
        return self.run.before

    def within(self, *columns: str) -> ColumnRanges:
        return {column: self.spans.get(column, ()) for column in columns}

    def with_parts(self, documents_df: DataFrame, *parts: str) -> DataFrame:
        """Join parsed columns to rows of `self.documents`. Only those columns are read, and the join key is not skewed."""
        return self.parsed.rows.selectExpr(*LOAD_ORDER, *parts).join(
            self.documents.few(documents_df), list(LOAD_ORDER)
        )

    def ever_stored(self, table: Table, parents_df: DataFrame) -> DataFrame:
        """Return a superset of the rows ever written for the given parents. Assumes at most two parents per document."""
        header_keys = [
            column for column in parents_df.columns if column != "sub_shipment_key"
        ]
        return self.stored.versions_near(
            table, self.documents.key_set(parents_df), self.within(*header_keys)
        )


@dataclass(frozen=True)
class CandidateSet:
    """The child rows (`members`) that a document supplies for a parent, as a SQL expression over its parts.

    Unless `when` overrides the condition, an empty set is ignored and so deletes no existing rows.
    """

    members: str
    when: str | None = None

    @property
    def condition(self) -> str:
        return self.when or f"size({self.members}) > 0"


@dataclass(frozen=True)
class SetReplacementRule:
    """The merge rule for a table whose rows are replaced, per parent and family, by the latest candidate set.

    An invoice document supplies `to_invoice` and, for its embedded shipment, `to_embedded`. A shipment document
    supplies `to_shipment`. `to_subs` names the part, indexed by level, that supplies the sets of new sub-shipments;
    if `refreshed` is true, later invoices also replace those sets. Sets matching `distinct_if` are deduplicated
    by `identity`, keeping the first occurrence and dropping members that also appear in `unless_in`.
    """

    record: Record
    to_invoice: CandidateSet | None = None
    to_embedded: CandidateSet | None = None
    to_shipment: CandidateSet | None = None
    to_subs: str | None = None
    refreshed: bool = False
    identity: Callable[[str], str] | None = None
    distinct_if: str = "true"
    unless_in: str | None = None


@dataclass(frozen=True)
class Plan:
    """The merge plan for one table: the step it runs after, the document parts it reads and its merge function.

    A `merge` that returns a DataFrame overwrites the whole table. `entities` lists the entities it needs keys for.
    It defaults to those in the table's columns plus the document, whose key is used to derive child row keys.
    """

    table: Table
    after: Step
    merge: Callable[[Batch, "Plan"], Changes | DataFrame]
    parts: tuple[str, ...] = ()
    sets: SetReplacementRule | None = None
    entities: Collection[str] | None = None

    @property
    def keyed_entities(self) -> set[str]:
        if self.entities is not None:
            return set(self.entities)
        return self.table.fields.entities | (
            {"document"} if self.after >= Step.DOCUMENTS else set()
        )

    @property
    def above_subs(self) -> "Plan":
        """A copy of this plan limited to direct children of invoices and shipments; sub-shipment children are unchanged."""
        return replace(self, after=Step.DOCUMENTS)
