"""Type declarations for document values, and a shape that reads the values they apply to.

A warehouse may store its declarations in the `element_mappings` table, including downstream length limits.
Without that table, they are derived from the model's column types and the few length limits in `model.limits`.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType

from quayhouse.model import layout, limits, records, tables
from quayhouse.model.fields import INT, Field
from quayhouse.sources.elements import compute_element_paths
from quayhouse.sources.forest import Forest
from quayhouse.sources.selectors import all_children, anywhere, child, first, outside
from quayhouse.warehouse.store import Snapshot

# Selector factories by scope, used to resolve the first path segment from the document root.
_SCOPES = {
    "root": child,
    "header": layout.header_element,
    "first": lambda name: first(anywhere(name)),
    "anywhere": anywhere,
    "outside_subs": lambda name: first(outside(name, "SubShipment")),
    "outside_shipments": lambda name: outside(name, "Shipment", "SubShipment"),
}

# Types for which validation can fail. Flags and unbounded text accept any value.
_LIMITED_TYPES = r"integer|date|decimal\(\d+,\d+\)|(text|clean)\(\d+\)"


class Declaration(NamedTuple):
    """The expected type of the values at a document path.

    Each segment of `path` after the first selects the first matching child, or all members of an `XCollection`.
    A final `@A` segment selects an attribute. `text(n)` and `clean(n)` allow at most n UTF-16 code units.
    """

    family: str
    scope: str
    path: str
    declared_type: str


def _get_declared_type(field: Field) -> str | None:
    if field.data_type == INT:
        return "date" if field.name.endswith("date_key") else "integer"
    return (
        field.data_type.simpleString()
        if field.data_type.typeName() == "decimal"
        else None
    )


def get_declarations(snapshot: Snapshot) -> list[Declaration]:
    """Return the declarations that a value can violate, at most one per family, location and column."""
    if snapshot.has(tables.ELEMENT_MAPPINGS):
        mappings_df = snapshot.read(tables.ELEMENT_MAPPINGS).where(
            f"declared_type RLIKE r'^({_LIMITED_TYPES})$'"
        )
        return sorted(
            {
                Declaration(*row)
                for row in mappings_df.select(*Declaration._fields).dropna().collect()
            }
        )
    fields = [
        *(field for table in tables.STAR_TABLES for field in table.fields),
        *records.COSTING_MEASURES,
    ]
    path_types = {
        (field.paths[0], _get_declared_type(field))
        for field in fields
        if field.paths and _get_declared_type(field)
    }
    path_types.update(limits.TEXT_TYPES.items())
    return sorted(
        Declaration(family, "anywhere", *path_type)
        for family in layout.ROOTS
        for path_type in path_types
    )


class DeclaredValues:
    """A root-level shape that reads the non-blank values matched by declarations, once per value and type."""

    data_type = ArrayType(tables.DECLARED_VALUE_SCHEMA)

    def __init__(self, declarations: Iterable[Declaration]):
        self.declarations = [tuple(declaration) for declaration in declarations]
        self.types = sorted({declared_type for *_, declared_type in self.declarations})
        starts = {
            (family, scope, path.partition("/")[0])
            for family, scope, path, _ in self.declarations
        }
        self.starts = {
            start: layout.by_family(**{start[0]: _SCOPES[start[1]](start[2])})
            for start in starts
        }

    def _selected(
        self, forest: Forest, roots: np.ndarray
    ) -> dict[tuple[str, str], list[np.ndarray]]:
        """Return the matched elements by declared type and attribute. Shared path prefixes are resolved only once."""
        matches = {
            start: selector(forest, roots).elements
            for start, selector in self.starts.items()
        }
        child_cache = {}
        selected = {("date", ""): [roots[:0]]}
        for family, scope, path, declared_type in self.declarations:
            path, _, attribute = path.partition("/@")
            start, *names = path.split("/")
            prefix = (family, scope, start)
            for name in names:
                parent, prefix = prefix, (*prefix, name)
                if parent not in child_cache:
                    child_cache[parent] = all_children(forest, matches[parent])
                if prefix not in matches:
                    owners, elements = child_cache[parent].take(
                        forest.has_name(child_cache[parent].elements, name)
                    )
                    is_collection = parent[-1] == f"{name}Collection"
                    matches[prefix] = (
                        elements
                        if is_collection
                        else elements[np.diff(owners, prepend=-1) > 0]
                    )
            selected.setdefault((declared_type, attribute), []).append(matches[prefix])
        return selected

    def read(self, forest: Forest, roots: np.ndarray) -> pa.ListArray:
        path_ids, paths = compute_element_paths(forest)
        paths, batches = pa.array(paths, pa.string()), []
        for (declared_type, attribute), rows in self._selected(forest, roots).items():
            rows = np.unique(np.concatenate(rows))
            value_paths = paths.take(path_ids[rows])
            texts = forest.texts.take(rows)
            if attribute:
                value_paths = pc.binary_join_element_wise(
                    value_paths, f"@{attribute}", "/"
                )
                texts = (
                    dict(forest.attributes[row]).get(attribute, "").strip() or None
                    for row in rows.tolist()
                )
                texts = pa.array(list(texts), pa.string())
            columns = [
                rows,
                forest.numbers[rows],
                value_paths,
                pa.repeat(declared_type, len(rows)),
                texts,
            ]
            batches.append(
                pa.record_batch(columns, ["row", *self.data_type.elementType.names])
            )
        values = pa.concat_batches(batches).drop_null().sort_by("row")
        offsets = values["row"].to_numpy().searchsorted(np.append(roots, len(forest)))
        return pa.ListArray.from_arrays(
            offsets, values.drop_columns("row").to_struct_array()
        )
