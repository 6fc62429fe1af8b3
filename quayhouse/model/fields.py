"""Building blocks for XML-to-column mappings. A field defines a column, its source paths and its conversion rule."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from quayhouse.functions import dates, values
from quayhouse.sources.xml_reader import NormalizedPath, KeepBlankPath, TextStruct

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column definition.

    `rule` builds the column's SQL expression from the raw string expressions at `paths`. For a foreign key,
    `entity` is the referenced entity.
    """

    name: str
    data_type: DataType = STRING
    paths: tuple[str, ...] = ()
    rule: Callable[..., str] = str
    entity: str | None = None

    def value(self, record_expr: str) -> str:
        """Return a SQL expression for the typed value, given one for the struct of raw strings."""
        return self.rule(*(f"{record_expr}.`{path}`" for path in self.paths))


class Record:
    """The fields read from one element type. Provides the XML read schema and the typed projection."""

    def __init__(self, *groups: Iterable[Field]):
        self._fields = {field.name: field for group in groups for field in group}

    def __iter__(self) -> Iterator[Field]:
        return iter(self._fields.values())

    def __getitem__(self, name: str) -> Field:
        return self._fields[name]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._fields)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(path for field in self for path in field.paths)

    @property
    def entities(self) -> set[str]:
        """The entities referenced by the foreign key fields."""
        return {field.entity for field in self if field.entity}

    def only(self, *names: str) -> "Record":
        return Record(self[name] for name in names)

    def shape(self, *extra_paths: str) -> TextStruct:
        return TextStruct(*self.paths, *extra_paths)

    def values(self, record_expr: str) -> dict[str, str]:
        return {field.name: field.value(record_expr) for field in self}

    def columns(self, record_expr: str) -> list[str]:
        """Return select expressions for all fields, given a SQL expression for the struct of raw strings."""
        return [f"{expr} AS {name}" for name, expr in self.values(record_expr).items()]


def key_of(entity: str, code: str) -> str:
    """Return a SQL expression that looks up the surrogate key for a code.

    After key resolution, a document has one code-to-key map per entity, covering the members it references.
    """
    return f"{entity}_keys[{code}]"


def column_name(path: str) -> str:
    """Convert an XML path to snake_case, e.g. `ChargeCode/Description` to `charge_code_description`."""
    return re.sub(
        r"/|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", path
    ).lower()


def _paths_by_column_name(
    paths: Iterable[str], aliases: dict[str, str]
) -> dict[str, str]:
    return aliases | {column_name(path): path for path in paths}


def _make_field_factory(
    data_type: DataType,
    rule: Callable[[str], str] = str,
    read_as: type[str] = str,
    suffix: str = "",
) -> Callable[..., list[Field]]:
    """Return a field factory. It derives column names from positional paths and takes explicit names as keywords."""

    def make_fields(*paths: str, **aliases: str) -> list[Field]:
        paths_by_name = _paths_by_column_name(paths, aliases)
        return [
            Field(name + suffix, data_type, (read_as(path),), rule)
            for name, path in paths_by_name.items()
        ]

    return make_fields


def _make_decimal_factory(precision: int, scale: int) -> Callable[..., list[Field]]:
    return _make_field_factory(
        DecimalType(precision, scale),
        partial(values.decimal, precision=precision, scale=scale),
    )


texts = _make_field_factory(STRING)
clean_texts = _make_field_factory(STRING, read_as=NormalizedPath)
address_lines = _make_field_factory(
    STRING, values.text_or_empty, read_as=NormalizedPath
)
integers = _make_field_factory(INT, values.integer)
integers_or_zero = _make_field_factory(INT, values.integer_or_zero)
amounts = _make_decimal_factory(18, 4)
measures = _make_decimal_factory(18, 3)
rates = _make_decimal_factory(18, 6)
percentages = _make_decimal_factory(9, 4)
token_flags = _make_field_factory(BOOLEAN, values.token_flag)
strict_flags = _make_field_factory(BOOLEAN, values.strict_flag)
true_flags = _make_field_factory(BOOLEAN, values.true_flag)
present_flags = _make_field_factory(BOOLEAN, values.present_flag, read_as=KeepBlankPath)
affirmed_flags = _make_field_factory(BOOLEAN, values.affirmed_flag)
days = _make_field_factory(INT, dates.date_key, suffix="_date_key")
times = _make_field_factory(STRING, dates.time_text, suffix="_time")


def timestamp_fields(**paths: str) -> list[Field]:
    """Define a date key field and a time string field for each timestamp."""
    return [field for pair in zip(days(**paths), times(**paths)) for field in pair]


def keys(entity: str, **code_paths: str) -> list[Field]:
    """Define a foreign key to `entity` for each role, given the path of the role's code."""
    rule = partial(key_of, entity)
    return [
        Field(f"{role}_key", BIGINT, (NormalizedPath(path),), rule, entity)
        for role, path in code_paths.items()
    ]


def coded(entity: str, *elements: str, **aliases: str) -> list[Field]:
    """Define foreign keys like `keys`, for elements that hold their code in a Code child."""
    return keys(
        entity,
        **{
            role: f"{element}/Code"
            for role, element in _paths_by_column_name(elements, aliases).items()
        },
    )


def derived(data_type: DataType, *names: str, entity: str | None = None) -> list[Field]:
    """Define columns that are computed during the load and have no source path."""
    return [Field(name, data_type, entity=entity) for name in names]
