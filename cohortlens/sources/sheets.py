"""Form-response sheet documents: one fetched grid per row.

A grid is ``values: array<array<string>>`` with the header row first. Rows
are exploded on the executors; the header is applied per document with
array lookups, so no grid is ever collected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import require_columns

RESPONSE_COLUMNS = ("Timestamp", "Participant_ID", "Issue_Type", "Description", "Contact_Preference")
DEFAULT_TAB = "Sheet1"


def _named_cell(header: Column, row: Column, name: str) -> Column:
    """Cell of ``row`` under the header cell whose text (spaces as ``_``) is ``name``."""
    names = F.transform(header, lambda h: F.regexp_replace(h, " ", "_"))
    idx = F.array_position(names, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(row, idx))


def grid_rows(
    grids: DataFrame, columns: Sequence[str] = RESPONSE_COLUMNS, values: str = "values", raw_cell: Column | None = None
) -> DataFrame:
    """Data rows of every grid: ``fetch_id, row_number`` (1 after the header)
    and one column per name in ``columns`` matched against the header; with
    ``raw_cell``, also ``_raw_cell``, the cell at that 1-based position, which may
    depend on ``_header``; 0 gives null.

    Short rows give null for missing cells; cells past the header are
    dropped; null or header-only grids give no rows.
    """
    require_columns(grids, ("fetch_id", values), "sheet grids")
    exploded = grids.select(
        F.col("fetch_id").cast("long").alias("fetch_id"),
        F.col(values)[0].alias("_header"),
        F.posexplode(F.col(values)).alias("_pos", "_row"),
    ).filter(F.col("_pos") > 0)
    return exploded.select(
        "fetch_id",
        F.col("_pos").cast("int").alias("row_number"),
        *[_named_cell(F.col("_header"), F.col("_row"), c).alias(c) for c in columns],
        *(
            [F.when(raw_cell > 0, F.try_element_at(F.col("_row"), raw_cell)).alias("_raw_cell")]
            if raw_cell is not None
            else []
        ),
    )


def scan_sheet_grid(grids: DataFrame) -> DataFrame:
    """Form-response rows with the five named columns."""
    return grid_rows(grids, RESPONSE_COLUMNS)


_A1 = re.compile(r"^([A-Za-z]+)(\d+):([A-Za-z]+)(\d+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_a1_range(a1: str) -> tuple[int, int, int, int]:
    """``'A1:C50'`` as ``(first_row, last_row, first_col, last_col)``, 1-based."""
    m = _A1.match(a1.strip())
    if not m:
        raise ValueError(f"not an A1 rectangle: {a1!r}")
    c1, r1, c2, r2 = _column_number(m.group(1)), int(m.group(2)), _column_number(m.group(3)), int(m.group(4))
    return min(r1, r2), max(r1, r2), min(c1, c2), max(c1, c2)


def select_sheet_range(
    grids: DataFrame,
    tab: str | None = None,
    a1_range: str | None = None,
    columns: Sequence[str] = RESPONSE_COLUMNS,
) -> DataFrame:
    """One tab (default ``Sheet1``) and one A1 rectangle of the grids, with
    the header taken from the rectangle's first row."""
    require_columns(grids, ("fetch_id", "tab_name", "values"), "sheet grids")
    docs = grids.filter(F.col("tab_name") == F.lit(tab or DEFAULT_TAB))
    if a1_range is not None:
        r1, r2, c1, c2 = parse_a1_range(a1_range)
        rect = F.transform(F.slice(F.col("values"), r1, r2 - r1 + 1), lambda r: F.slice(r, c1, c2 - c1 + 1))
        docs = docs.withColumn("values", rect)
    return grid_rows(docs, columns)
