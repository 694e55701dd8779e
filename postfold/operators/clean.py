"""Cleaning: feed rows -> typed 33-column company records, with rejects for unreadable cells.

All of it is built-in expressions over the trimmed rows, in three projections: the cells
each column reads (placeholders nulled), the converted values, and the rejects. Each value
is computed once and referenced by name afterwards, so a cell's conversion runs once even
though both the value and its reject test need it, and each projection stays small enough
for whole-stage code generation. A failed conversion adds a struct to the ``_rejects``
array of its row instead of failing the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold import rejects
from postfold.functions import cells as C
from postfold.operators.feed import cell_for, cell_named, trimmed_output
from postfold.schema import (
    COMPANY_COLUMNS,
    DATE_COLUMNS,
    DISPLAY_HEADERS,
    KEY_COLUMNS,
    LISTING_COLUMNS,
    MONEY_COLUMNS,
    PERCENT_COLUMNS,
    TEXT_COLUMNS,
)

_CONVERSIONS: dict[str, tuple[Callable[[Column], Column], str]] = {
    **{c: (C.money, "not a money amount") for c in MONEY_COLUMNS},
    **{c: (C.display_date, "not a 'd Mon yyyy' date") for c in DATE_COLUMNS},
    **{c: (C.percentage, "not a percentage") for c in PERCENT_COLUMNS},
}


def conversion(column: str) -> Callable[[Column], Column]:
    """How cleaning converts the cells of a stored column that isn't made of several parts."""
    return _CONVERSIONS[column][0] if column in _CONVERSIONS else lambda cell: cell


_POSTCODE_REASON = "address has fewer than two words"


def null_placeholders(trimmed: DataFrame) -> DataFrame:
    """Trimmed rows as output, every empty or en-dash cell null; headers and shape unchanged."""
    return trimmed_output(trimmed).withColumn("cells", F.transform(F.col("cells"), C.null_placeholder))


def _raw(column: str) -> str:
    return f"_raw_{column}"


def _reject(column: str, raw: str, reason: str) -> Column:
    return rejects.entry(
        F.col(raw).isNotNull() & F.col(column).isNull(),
        F.col("request_key"),
        F.col("cycle"),
        F.col("row_pos"),
        column,
        F.col(raw),
        reason,
    )


def _converted(trimmed: DataFrame, columns: list[str]) -> DataFrame:
    """Keys, the converted ``columns`` and their rejects; cells looked up by display header."""
    cells = trimmed.select(
        *KEY_COLUMNS, *[C.null_placeholder(cell_named(DISPLAY_HEADERS[c])).alias(_raw(c)) for c in columns]
    )
    values = cells.select(
        *KEY_COLUMNS, *[_raw(c) for c in columns], *[_CONVERSIONS[c][0](F.col(_raw(c))).alias(c) for c in columns]
    )
    entries = [_reject(c, _raw(c), _CONVERSIONS[c][1]) for c in columns]
    return values.select(*KEY_COLUMNS, *columns, rejects.collect(*entries).alias(rejects.REJECTS))


def normalize_money(trimmed: DataFrame) -> DataFrame:
    return _converted(trimmed, MONEY_COLUMNS)


def normalize_dates(trimmed: DataFrame) -> DataFrame:
    return _converted(trimmed, DATE_COLUMNS)


def normalize_percentages(trimmed: DataFrame) -> DataFrame:
    return _converted(trimmed, PERCENT_COLUMNS)


def derive_postcode(trimmed: DataFrame) -> DataFrame:
    cells = trimmed.select(*KEY_COLUMNS, C.null_placeholder(cell_named("Address")).alias("_raw_address"))
    values = cells.select(*KEY_COLUMNS, "_raw_address", C.address_postcode(F.col("_raw_address")).alias("postcode"))
    reject = _reject("postcode", "_raw_address", _POSTCODE_REASON)
    return values.select(*KEY_COLUMNS, "postcode", rejects.collect(reject).alias(rejects.REJECTS))


def split_company_address(trimmed: DataFrame) -> DataFrame:
    cells = trimmed.select(
        *KEY_COLUMNS,
        C.null_placeholder(cell_named("Company")).alias("_company"),
        C.null_placeholder(cell_named("Address")).alias("_address"),
    )
    return cells.select(
        *KEY_COLUMNS,
        C.split_name(F.col("_company")).alias("company"),
        C.split_address(F.col("_company"), F.col("_address")).alias("address"),
    )


def clean_listing(trimmed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trimmed feed rows -> the keys, the 33 company columns and ``_rejects``.

    Each column reads the cell under the first header that maps to it; placeholders are
    nulled; money, dates and percentages are converted; the postcode comes from the Address
    cell and the company name and address from the Company cell. ``keep`` names extra input
    columns carried through unchanged.
    """
    keep = keep or []
    cells = trimmed.select(
        *KEY_COLUMNS, *keep, *[C.null_placeholder(cell_for(c)).alias(_raw(c)) for c in LISTING_COLUMNS]
    )
    company, address = F.col(_raw("company")), F.col(_raw("address"))
    values: dict[str, Column] = {c: F.col(_raw(c)) for c in TEXT_COLUMNS}
    for column, (fn, _reason) in _CONVERSIONS.items():
        values[column] = fn(F.col(_raw(column)))
    values["company"] = C.split_name(company)
    values["address"] = C.split_address(company, address)
    values["postcode"] = C.address_postcode(address)
    carried = [_raw(c) for c in _CONVERSIONS] + [_raw("address")]
    typed = cells.select(*KEY_COLUMNS, *keep, *carried, *[values[c].alias(c) for c in COMPANY_COLUMNS])
    entries = [_reject(c, _raw(c), reason) for c, (_fn, reason) in _CONVERSIONS.items()]
    entries.append(_reject("postcode", _raw("address"), _POSTCODE_REASON))
    return typed.select(*KEY_COLUMNS, *keep, *COMPANY_COLUMNS, rejects.collect(*entries).alias(rejects.REJECTS))
