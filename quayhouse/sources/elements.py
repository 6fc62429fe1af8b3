"""Extract every XML element of a document, mapped or not, for profiling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quayhouse.model.tables import LOAD_ORDER
from quayhouse.sources.documents import read_documents
from quayhouse.sources.forest import Forest
from quayhouse.sources.xml_reader import Shape

_ATTRIBUTE_TYPE = pa.struct([("name", pa.string()), ("value", pa.string())])


def compute_element_paths(forest: Forest) -> tuple[np.ndarray, list[str]]:
    """Return each element's path ID and the distinct local-name paths, built one depth level at a time."""
    names, paths = list(forest.names), []
    path_ids = np.full(len(forest) + 1, -1)
    for level_rows in np.split(forest.by_depth, np.cumsum(np.bincount(forest.depths))):
        path_keys = (
            path_ids[forest.parents[level_rows]] * len(names)
            + forest.name_ids[level_rows]
        )
        unique_keys, inverse = np.unique(path_keys, return_inverse=True)
        path_ids[level_rows] = len(paths) + inverse
        for parent_path_id, name_id in (
            divmod(key, len(names)) for key in unique_keys.tolist()
        ):
            paths.append(
                names[name_id]
                if parent_path_id < 0
                else f"{paths[parent_path_id]}/{names[name_id]}"
            )
    return path_ids[:-1], paths


def _is_first_in_scope(scopes: np.ndarray, path_ids: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(scopes), bool)
    is_first[np.unique(scopes * len(scopes) + path_ids, return_index=True)[1]] = True
    return is_first


def _build_attribute_lists(forest: Forest) -> pa.Array:
    """Build a list of (local name, value) attribute pairs for each element."""
    pairs = [
        (name.rpartition("}")[2], value)
        for attributes in forest.attributes
        for name, value in attributes
    ]
    offsets = np.cumsum([0, *map(len, forest.attributes)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(pairs, _ATTRIBUTE_TYPE))


class ConsumedElements:
    """Root-level shape that lists the numbers of the elements whose text the wrapped shape reads."""

    data_type = ArrayType(IntegerType())

    def __init__(self, shape: Shape):
        self.shape = shape

    def read(self, forest: Forest, roots: np.ndarray) -> pa.ListArray:
        self.shape.read(forest, roots)
        rows = np.flatnonzero(forest.was_read[:-1])
        return pa.ListArray.from_arrays(
            rows.searchsorted(np.append(roots, len(forest))), forest.numbers[rows]
        )


class AllElements:
    """Root-level shape that lists every element in a file with its `path` and the requested `fields`.

    `first_in_file` and `first_in_parent` flag the first occurrence of a path, so the files or parents
    containing that path can be counted without a distinct over the whole dataset.
    """

    FACTS = {
        "path": StringType(),
        "element_no": IntegerType(),
        "parent_no": IntegerType(),
        "depth": IntegerType(),
        "child_count": IntegerType(),
        "text": StringType(),
        "attributes": ArrayType(
            StructType().add("name", StringType()).add("value", StringType())
        ),
        "first_in_file": BooleanType(),
        "first_in_parent": BooleanType(),
    }

    def __init__(self, *fields: str):
        self.facts = ("path", *fields)
        self.data_type = ArrayType(
            StructType([StructField(field, self.FACTS[field]) for field in self.facts])
        )

    def read(self, forest: Forest, roots: np.ndarray) -> pa.ListArray:
        path_ids, paths = compute_element_paths(forest)
        is_root = forest.parents < 0
        column_builders = {
            "path": lambda: pa.array(paths, pa.string()).take(path_ids),
            "element_no": lambda: forest.numbers,
            "parent_no": lambda: pa.array(forest.numbers[forest.parents], mask=is_root),
            "depth": lambda: forest.depths,
            "child_count": lambda: forest.child_counts.astype(np.int32),
            "text": lambda: forest.texts,
            "attributes": lambda: _build_attribute_lists(forest),
            "first_in_file": lambda: _is_first_in_scope(forest.root_of, path_ids),
            "first_in_parent": lambda: _is_first_in_scope(forest.parents, path_ids)
            | is_root,
        }
        elements = pa.StructArray.from_arrays(
            [column_builders[field]() for field in self.facts], self.facts
        )
        return pa.ListArray.from_arrays(np.append(roots, len(forest)), elements)


def extract_document_elements(files: DataFrame, *fields: str) -> DataFrame:
    """Return one row per document element, with its `path` and the requested `fields` from `AllElements.FACTS`."""
    documents = read_documents(files, {"elements": AllElements(*fields)})
    return documents.selectExpr(*LOAD_ORDER, "family", "inline(elements)")
