"""Conform DataFrames to a target schema and report values lost in casting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, lit, nullif, when
from pyspark.sql.types import StructField, StructType

from loadbay.functions.casts import cast_leniently, is_lossy_cast, find_matching_field
from loadbay.functions.columns import named
from loadbay.operators.frames import summarize


@dataclass(frozen=True)
class ColumnMatch:
    """A target column and its matching source column, if any."""

    target: StructField
    source: StructField | None

    @property
    def changes_type(self) -> bool:
        return self.source is not None and self.source.dataType != self.target.dataType

    def converted(
        self, wrap_overflow: bool = False, ignore_case: bool = False
    ) -> Column:
        """Return the source column cast to the target type."""
        if self.source is None:
            return lit(None).cast(self.target.dataType)
        return cast_leniently(
            named(self.source.name),
            self.source.dataType,
            self.target.dataType,
            wrap_overflow=wrap_overflow,
            ignore_case=ignore_case,
        )

    def is_filled(self) -> Column:
        """Return whether the source value is non-null."""
        return named(self.source.name).isNotNull() if self.source else lit(False)

    def is_lost(self) -> Column:
        """Return whether the cast turns a non-null source value, at any depth, into null."""
        if not self.changes_type:
            return lit(False)
        return is_lossy_cast(
            named(self.source.name), self.source.dataType, self.target.dataType
        )


def match_columns(
    source: StructType, target: StructType, *, ignore_case: bool = False
) -> list[ColumnMatch]:
    """Match each target column to a source column by name. Matches must be unambiguous."""
    return [
        ColumnMatch(
            field, find_matching_field(source, field.name, ignore_case=ignore_case)
        )
        for field in target
    ]


def conform(
    rows: DataFrame,
    target: StructType,
    *,
    wrap_overflow: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Select, reorder and cast columns to match the target schema exactly.

    Missing columns are filled with null, and extra columns are dropped. Casts use
    :func:`~loadbay.functions.casts.cast_leniently`, so invalid values never fail the job.
    """
    matches = match_columns(rows.schema, target, ignore_case=ignore_case)
    return rows.select(
        *(
            match.converted(wrap_overflow, ignore_case).alias(match.target.name)
            for match in matches
        )
    )


def with_lost_columns(rows: DataFrame, target: StructType) -> DataFrame:
    """Add ``lost_columns``, listing each row's columns with a lossy cast, or null if none."""
    lost_columns = [
        when(match.is_lost(), match.target.name)
        for match in match_columns(rows.schema, target)
        if match.changes_type
    ]
    return rows.withColumn(
        "lost_columns", nullif(concat_ws(", ", *lost_columns), lit(""))
    )


def cast_losses_by_column(rows: DataFrame, target: StructType) -> DataFrame:
    """Return the source and target types, non-null count and lossy cast count per target column."""
    null_string = lit(None).cast("string")
    column_stats = (
        {
            "column_name": match.target.name,
            "source_type": (
                match.source.dataType.simpleString() if match.source else null_string
            ),
            "target_type": match.target.dataType.simpleString(),
            "filled_rows": count_if(match.is_filled()),
            "lost_rows": count_if(match.is_lost()),
        }
        for match in match_columns(rows.schema, target)
    )
    return summarize(rows, column_stats)


def cast_losses_by_group(
    rows: DataFrame, target: StructType, groups: Sequence[Column | str]
) -> DataFrame:
    """Return per-group ``row_count`` and ``<column>_lost`` counts for columns that change type."""
    loss_counts = [
        count_if(match.is_lost()).alias(f"{match.target.name}_lost")
        for match in match_columns(rows.schema, target)
        if match.changes_type
    ]
    return rows.groupBy(*groups).agg(count("*").alias("row_count"), *loss_counts)
