"""Validate, deduplicate and apply manual edits to a point cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc

from pointframe.cloud import POINT_KEY, XYZ
from pointframe.functions.expressions import finite_sql
from pointframe.operators.ranking import first_per_key

EDITED_COLUMNS = (*XYZ, "classification")

_IS_DELETE = "lower(trim(op)) <=> 'delete'"
IS_VALID = f"{_IS_DELETE} OR (lower(trim(op)) <=> 'upsert' AND {finite_sql(*XYZ)} AND classification IS NOT NULL)"


def invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that ``valid_edits`` rejects, unchanged."""
    return edits.filter(f"NOT ({IS_VALID})")


def valid_edits(edits: DataFrame) -> DataFrame:
    """Return all deletes, plus upserts that have finite coordinates and a classification.

    Deletes have ``is_deleted`` set and null values in ``EDITED_COLUMNS``.
    """
    values = [f"IF({_IS_DELETE}, NULL, {name}) AS {name}" for name in EDITED_COLUMNS]
    return edits.filter(IS_VALID).selectExpr(
        *POINT_KEY, "edit_id", "edited_at", f"{_IS_DELETE} AS is_deleted", *values
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each point, breaking ties by highest ``edit_id``."""
    return first_per_key(edits, POINT_KEY, desc("edited_at"), desc("edit_id"))


def apply_edits(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes to points and add the applied ``edit_id``. Expects one valid edit per edited point."""
    changes = edits.selectExpr(
        *POINT_KEY,
        "edit_id",
        "is_deleted",
        *[f"{name} AS new_{name}" for name in EDITED_COLUMNS],
    )
    merged = points.join(changes, list(POINT_KEY), "full").filter(
        "is_deleted IS NOT TRUE"
    )
    edited = merged.withColumns(
        {name: coalesce(f"new_{name}", name) for name in EDITED_COLUMNS}
    )
    return edited.select(*points.columns, "edit_id")
