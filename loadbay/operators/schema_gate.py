"""Validation of the source schema against the target schema before writing."""

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType


class ColumnDefinition(NamedTuple):
    """A column's name and a description of the attributes being compared."""

    name: str
    description: str


@dataclass(frozen=True)
class SchemaDelta:
    """The column definitions found in only one schema. Order is ignored, but duplicates count."""

    only_in_source: tuple[ColumnDefinition, ...]
    only_in_target: tuple[ColumnDefinition, ...]

    @property
    def names_ok(self) -> bool:
        """Whether both schemas have the same column names (case-sensitive)."""
        source = self.only_in_source
        target = self.only_in_target
        return sorted(name for name, _ in source) == sorted(name for name, _ in target)

    @property
    def fields_ok(self) -> bool:
        """Whether both schemas have the same column definitions, including names."""
        return not self.only_in_source and not self.only_in_target

    @property
    def differing_columns(self) -> list[str]:
        """The sorted names of columns that are in only one schema or are defined differently."""
        return sorted({name for name, _ in self.only_in_source + self.only_in_target})

    def __str__(self) -> str:
        parts = [
            "names match" if self.names_ok else "names differ",
            "definitions match" if self.fields_ok else "definitions differ",
        ]
        for side, unmatched in (
            ("source", self.only_in_source),
            ("target", self.only_in_target),
        ):
            if unmatched:
                parts.append(f"only in {side}: " + ", ".join(map(" ".join, unmatched)))
        return "; ".join(parts)


class SchemaMismatchError(ValueError):
    """Raised when the source schema does not match the target schema."""

    def __init__(self, delta: SchemaDelta):
        super().__init__(f"refusing to write: {delta}")
        self.delta = delta


def compare_schemas(
    source: StructType,
    target: StructType,
    *,
    check_nullability: bool = False,
    check_metadata: bool = False,
) -> SchemaDelta:
    """Compare column names and types, and optionally nullability and metadata.

    The latter two are off by default because storage changes them: Parquet makes every column
    nullable and JDBC adds metadata, so data would not even match the table it was written to.
    """

    def to_definition(field: StructField) -> ColumnDefinition:
        description = field.dataType.simpleString()
        if check_nullability and not field.nullable:
            description += " not null"
        if check_metadata and field.metadata:
            description += f" {dict(sorted(field.metadata.items()))}"
        return ColumnDefinition(field.name, description)

    source_counts = Counter(map(to_definition, source))
    target_counts = Counter(map(to_definition, target))
    return SchemaDelta(
        only_in_source=tuple((source_counts - target_counts).elements()),
        only_in_target=tuple((target_counts - source_counts).elements()),
    )


def require_same_schema(source: StructType, target: StructType) -> None:
    """Raise :class:`SchemaMismatchError` unless column names and types match."""
    delta = compare_schemas(source, target)
    if not delta.fields_ok:
        raise SchemaMismatchError(delta)


def require_conformable(source: StructType, target: StructType) -> None:
    """Raise :class:`SchemaMismatchError` if conforming would clearly null-fill columns by mistake.

    This applies when the source has none of the target's columns, or when a column name matches
    only case-insensitively. Other missing columns are allowed.
    """
    missing_names = [name for name in target.names if name not in source.names]
    extra_names = {name.lower() for name in source.names if name not in target.names}
    if len(missing_names) == len(target) or any(
        name.lower() in extra_names for name in missing_names
    ):
        raise SchemaMismatchError(compare_schemas(source, target))
