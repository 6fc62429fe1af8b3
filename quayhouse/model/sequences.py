"""Surrogate keys: sequences for members, and derived keys for child rows, which need no sequence.

A *member* is anything that has a business key and gets a surrogate key: a code, an organization, a job,
an invoice, a shipment or a document. Its *entity* is its type, and its *token* is a single string that
combines the business key and the entity.
"""

from dataclasses import dataclass

from quayhouse.functions.values import one_of
from quayhouse.model import tables
from quayhouse.model.fields import BIGINT


def token(entity: str, code: str) -> str:
    """Build SQL for a member's token from its entity and code expressions. A null code gives a null token."""
    return rf"concat({code}, '\t', {entity})"


def token_entity(member_token: str) -> str:
    return rf"substring_index({member_token}, '\t', -1)"


def token_code(member_token: str) -> str:
    return f"substr({member_token}, 1, length({member_token}) - length({token_entity(member_token)}) - 1)"


@dataclass(frozen=True)
class KeySequence:
    """A dense surrogate key sequence for one table. `entity` and `code` are SQL expressions over that table."""

    name: str
    table: tables.Table
    key: str
    entity: str
    code: str

    @property
    def token(self) -> str:
        return token(self.entity, self.code)


_DOCUMENT_CODE = "concat_ws('/', content_hash, folder, file_name)"

SEQUENCES = {
    sequence.name: sequence
    for sequence in (
        KeySequence("code", tables.CODES, "code_key", "dim_name", "code"),
        KeySequence(
            "organization",
            tables.ORGANIZATIONS,
            "org_key",
            "'organization'",
            "org_code",
        ),
        KeySequence(
            "job",
            tables.JOBS,
            "job_key",
            "'job'",
            r"concat(job_type, '\t', job_number)",
        ),
        KeySequence(
            "invoice", tables.INVOICES, "invoice_key", "'invoice'", "invoice_number"
        ),
        KeySequence(
            "shipment", tables.SHIPMENTS, "shipment_key", "'shipment'", "shipment_ref"
        ),
        KeySequence(
            "document", tables.DOCUMENTS, "document_key", "'document'", _DOCUMENT_CODE
        ),
    )
}


def sequence_name_sql(entity: str) -> str:
    """Build SQL for the name of an entity's key sequence. All code dimensions share one sequence."""
    return f"if({one_of(entity, SEQUENCES)}, {entity}, 'code')"


# A child row's key encodes its document key, its element number and two bits for the parent type, since one element
# can produce rows under several parents. These keys are unique, deterministic and in document order, and a child
# can derive its parent row's key without a join. A document reserves as many keys as its element count requires.
ELEMENTS_PER_KEY = 2**24
UNDER_SHIPMENT, UNDER_SUB, UNDER_INVOICE = range(3)


def document_keys_needed(element_count: str) -> str:
    return f"({element_count} DIV {ELEMENTS_PER_KEY} + 1)"


def row_key(element_no: str, parent_kind: int | str = UNDER_SHIPMENT) -> str:
    """Build SQL for a child row's key from the `document_key` column, the element number and the parent type."""
    return f"((document_key * {ELEMENTS_PER_KEY} + {element_no}) * 4 + {parent_kind})"


def last_row_key(document_key: int) -> int:
    return (document_key + 1) * ELEMENTS_PER_KEY * 4 - 1


def document_key_from_row_key(key: str) -> str:
    """Build SQL for the document key whose range contains the given row key."""
    return f"({key} DIV {4 * ELEMENTS_PER_KEY})"


def referenced_table(table: tables.Table, column: str) -> tables.Table | None:
    """Infer the referenced table from a foreign key column's name. Return None for other columns."""
    if (column,) == table.key or not column.endswith("_key"):
        return None
    if column.endswith("date_key"):
        return tables.CALENDAR
    return key_owner(column) if table.fields[column].data_type == BIGINT else None


def key_owner(column: str) -> tables.Table:
    """Return the table whose surrogate keys a column holds, e.g. organizations for `debtor_org_key`."""
    owners = (
        tables.SUB_SHIPMENTS,
        tables.SHIPMENTS,
        tables.INVOICES,
        tables.POSTING_JOURNALS,
        tables.ORGANIZATIONS,
        tables.JOBS,
    )
    return next(
        (owner for owner in owners if column.endswith(owner.key[0])), tables.CODES
    )
