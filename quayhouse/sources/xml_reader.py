"""Parse a column of XML text into string-valued records with a predefined schema.

Spark's `from_xml` cannot read these documents correctly. It keeps the last occurrence of a duplicate element,
cannot search at arbitrary depth, loses the order of differently named elements and accepts malformed content
after the root element. `parse_xml` replaces it with a single vectorized Arrow UDF that only extracts
text; type casting and all merge rules run in Spark.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quayhouse.sources.forest import Forest, take_rows
from quayhouse.sources.selectors import Selector, first, find_first_matches

# To bound memory use, batches are parsed into columns in slices of roughly this size. Larger files are not split.
BYTES_PER_SLICE = 4 << 20


class NormalizedPath(str):
    """A path whose text is read with each run of internal whitespace collapsed to a single space."""


class KeepBlankPath(str):
    """A path whose blank text is read as '', so that only a missing element yields null."""


class Shape(Protocol):
    """Specifies what to extract from an element and the Spark type of the result."""

    data_type: DataType

    def read(self, forest: Forest, elements: np.ndarray) -> pa.Array:
        """Return one value per element."""


def _scatter(values: pa.Array, positions: np.ndarray, length: int) -> pa.Array:
    """Return an array with `values` at the given ascending `positions` and nulls elsewhere."""
    if len(values) == length:
        return values
    source_indices = np.full(length, -1)
    source_indices[positions] = np.arange(len(positions))
    return values.take(pa.array(source_indices, mask=source_indices < 0))


def _read_texts(forest: Forest, path: str, rows: np.ndarray) -> pa.Array:
    """Read the value of `path` from each matched row. Index -1 means no match and yields null."""
    if rows.max(initial=-1) < 0:
        return pa.nulls(len(rows), pa.string())
    if "@" in path:
        attribute = path.partition("@")[2]
        values = [
            dict(forest.attributes[row]).get(attribute) or None if row >= 0 else None
            for row in rows.tolist()
        ]
        return pa.array(values, pa.string())
    if path.endswith("_name"):
        return take_rows(forest.local_names, rows).dictionary_decode()
    forest.was_read[rows] = True
    if isinstance(path, NormalizedPath):
        return pc.binary_join(
            pc.utf8_split_whitespace(take_rows(forest.texts, rows)), " "
        )
    return take_rows(
        forest.trimmed_texts if isinstance(path, KeepBlankPath) else forest.texts, rows
    )


class TextStruct:
    """Shape that reads an element into a struct with one string field per path, plus nested `parts`.

    A path such as `Port/Code` yields the trimmed text of its first match, or null if that is blank or
    missing. `..` selects the parent. A path may end in `@Name` for an attribute, `_text` for the element's own text
    or `_name` for its local name. Every struct also has `_no`, the element's 1-based position in its file.
    `start` overrides the default child lookup for the first step of each path.
    """

    def __init__(
        self,
        *paths: str,
        start: Callable[[str], Selector] | None = None,
        **parts: Shape
    ):
        self.paths = tuple(dict.fromkeys(paths))
        if len({(path, type(path)) for path in paths}) > len(self.paths):
            raise ValueError("A shape reads each path in one way only")
        self.start = start
        self.parts = parts

    @property
    def data_type(self) -> StructType:
        return StructType(
            [StructField("_no", IntegerType())]
            + [StructField(str(path), StringType()) for path in self.paths]
            + [StructField(name, part.data_type) for name, part in self.parts.items()]
        )

    def read(self, forest: Forest, elements: np.ndarray) -> pa.StructArray:
        path_steps = [
            tuple(name for name in path.split("/") if name[0] not in "@_")
            for path in self.paths
        ]
        first_matches = find_first_matches(forest, elements, path_steps, self.start)
        columns = {"_no": pa.array(forest.numbers[elements])}
        columns |= {
            str(path): _read_texts(forest, path, rows)
            for path, rows in zip(self.paths, first_matches)
        }
        columns |= {
            name: part.read(forest, elements) for name, part in self.parts.items()
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class ArrayOf:
    """Shape that reads an array with one entry per selected element."""

    def __init__(self, selector: Selector, shape: Shape):
        self.select, self.shape = selector, shape

    @property
    def data_type(self) -> ArrayType:
        return ArrayType(self.shape.data_type)

    def read(self, forest: Forest, elements: np.ndarray) -> pa.ListArray:
        owners, matched_elements = self.select(forest, elements)
        offsets = owners.searchsorted(np.arange(len(elements) + 1))
        return pa.ListArray.from_arrays(
            offsets, self.shape.read(forest, matched_elements)
        )


class FirstMatch:
    """Shape that reads the first selected element, or null if there is no match."""

    def __init__(self, selector: Selector, shape: Shape):
        self.select, self.shape = first(selector), shape

    @property
    def data_type(self) -> DataType:
        return self.shape.data_type

    def read(self, forest: Forest, elements: np.ndarray) -> pa.Array:
        owners, matched_elements = self.select(forest, elements)
        return _scatter(
            self.shape.read(forest, matched_elements), owners, len(elements)
        )


def read_batch(contents: pa.Array, shape: TextStruct) -> pa.StructArray:
    """One struct per text, with its `_namespace` and number of `_elements` added; null if it is not well-formed."""
    forest = Forest(content.as_py() for content in contents.cast(pa.large_binary()))
    batch = pa.RecordBatch.from_struct_array(shape.read(forest, forest.roots))
    batch = batch.append_column("_namespace", forest.root_namespaces())
    batch = batch.append_column(
        "_elements", pa.array(forest.ends[forest.roots] - forest.roots, pa.int32())
    )
    return _scatter(batch.to_struct_array(), forest.read_files, len(contents))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice, since a Python worker holds a whole batch and its parsed output in memory.

    DataFrames are evaluated lazily, so the setting is left on the session. It does not affect results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_SLICE))


def parse_xml(content: Column, shape: TextStruct) -> Column:
    """Read each text into `shape`, matching elements by local name; null if it is not well-formed."""

    def parse_xml_batch(contents: pa.Array) -> pa.Array:
        lengths = pc.binary_length(contents).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // BYTES_PER_SLICE
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(contents)]
        return pa.concat_arrays(
            [
                read_batch(contents[start:stop], shape)
                for start, stop in pairwise(bounds)
            ]
        )

    # Mark the UDF nondeterministic so that Catalyst does not duplicate it into a filter and parse twice.
    data_type = shape.data_type.add("_namespace", StringType()).add(
        "_elements", IntegerType()
    )
    return arrow_udf(parse_xml_batch, data_type).asNondeterministic()(content)
