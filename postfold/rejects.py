"""The rejects table: input that could not be read, recorded instead of stopping the job.

Operators that can fail on a value attach an array column ``_rejects`` to their output, one
struct per failure, so a single pass produces both the good rows and their failures. A job
stages that annotated output once, then writes the rejects and carries on with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold.schema import REJECT_SCHEMA

REJECTS = "_rejects"


def entry(
    condition: Column,
    source: Column,
    cycle: Column | None,
    row_pos: Column | None,
    field: str | Column,
    raw_value: Column | None,
    reason: str | Column,
) -> Column:
    """One possible reject: a struct of the rejects schema when ``condition`` holds, else null."""

    def _typed(value, dtype):
        if value is None:
            return F.lit(None).cast(dtype)
        if isinstance(value, str):
            return F.lit(value)
        return value.cast(dtype)

    record = F.struct(
        _typed(source, "string").alias("source"),
        _typed(cycle, "int").alias("cycle"),
        _typed(row_pos, "int").alias("row_pos"),
        _typed(field, "string").alias("field"),
        _typed(raw_value, "string").alias("raw_value"),
        _typed(reason, "string").alias("reason"),
    )
    return F.when(condition, record)


def collect(*entries: Column) -> Column:
    """The non-null entries as the ``_rejects`` array."""
    if not entries:
        return F.array().cast(f"array<{REJECT_SCHEMA.simpleString()}>")
    return F.array_compact(F.array(*entries))


def explode(annotated: DataFrame) -> DataFrame:
    """The rejects carried by an annotated DataFrame, one row each."""
    return annotated.select(F.inline(REJECTS)).select(*REJECT_SCHEMA.names)


def from_rows(df: DataFrame, source: Column, cycle, row_pos, field, raw_value, reason) -> DataFrame:
    """Every row of ``df`` as one reject."""
    return df.select(F.inline(F.array(entry(F.lit(True), source, cycle, row_pos, field, raw_value, reason))))


def strip(annotated: DataFrame) -> DataFrame:
    return annotated.drop(REJECTS)
