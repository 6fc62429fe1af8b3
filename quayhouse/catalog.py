"""Registry of built-in jobs, and the data dictionary mapping table columns to source XML elements."""

import inspect
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from quayhouse.jobs import (
    accounting,
    administration,
    dimensions,
    headers,
    intake,
    loads,
    operations,
    sub_shipments,
)
from quayhouse.learning import charge_codes, forecasts
from quayhouse.model import tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.model.sequences import referenced_table
from quayhouse.profiling import elements, structure
from quayhouse.quality import integrity, repair, validation, values
from quayhouse.reports import (
    deliveries,
    lifecycles,
    organizations,
    receivables,
    transport,
)
from quayhouse.streaming import balances, feed, loading, matching, progress

_MODULES = (
    administration,
    loads,
    intake,
    dimensions,
    headers,
    sub_shipments,
    accounting,
    operations,
    validation,
    values,
    integrity,
    repair,
    elements,
    structure,
    receivables,
    transport,
    organizations,
    deliveries,
    lifecycles,
    loading,
    feed,
    progress,
    balances,
    matching,
    forecasts,
    charge_codes,
)

# All public functions whose first parameters are `(spark, data_dir)`, keyed by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def iter_data_dictionary() -> Iterator[tuple[str, str, str, str, str]]:
    """Yield (table, column, type, referenced table, source element paths) for each column in the star schema."""
    columns_by_table = {
        f"dim_{name}": (tables.CODES, (*dim.columns, "updated_at"))
        for name, dim in CODE_DIMENSIONS.items()
    }
    columns_by_table |= {
        table.name: (table, table.fields.names)
        for table in tables.STAR_TABLES
        if table is not tables.CODES
    }
    for name, (table, column_names) in columns_by_table.items():
        for field in table.fields.only(*column_names):
            ref_table = referenced_table(table, field.name)
            refers_to = (
                f"dim_{field.entity}"
                if ref_table is tables.CODES
                else ref_table.name if ref_table else ""
            )
            yield name, field.name, field.data_type.simpleString(), refers_to, ", ".join(
                field.paths
            )
