"""Data model for point cloud DataFrames.

A cloud has one row per point, and one DataFrame may contain any number of clouds:

``source_id``    ID of the cloud that the point belongs to, of any atomic type
``point_index``  position of the point in its cloud; unique per cloud, with gaps allowed
``chunk_id``     the batch of consecutive points it was read in; assigned once and unaffected by filters
``x, y, z``      coordinates as doubles

Other columns are passed through. Decimation and chunk functions depend on chunk boundaries, so
chunks are defined by a column, never by Spark partitions. Blocks, by contrast, only limit the work
per task and never affect results.
"""

from __future__ import annotations

from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

XY = ("x", "y")
XYZ = ("x", "y", "z")
POINT_KEY = ("source_id", "point_index")
POSITION_KEY = ("survey_id", *XYZ)
CLOUD_COLUMNS = ("source_id", "chunk_id", "point_index", *XYZ)

DEFAULT_POINTS_PER_CHUNK = 1_000_000
POINTS_PER_BLOCK = 65_536


def validate_count(name: str, value: object, least: int = 1) -> int:
    """Validate that ``value`` is an integer >= ``least`` and return it as an int."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < least:
        raise ValueError(
            f"{name} must be an integer of at least {least}, not {value!r}"
        )
    return int(value)


def validate_cloud(value: object, label: str) -> DataFrame:
    """Validate that ``value`` is a DataFrame with the required point cloud columns and return it."""
    if not isinstance(value, DataFrame):
        raise TypeError(
            f"{label} must be a point cloud DataFrame, not {type(value).__name__}"
        )
    missing_columns = [name for name in CLOUD_COLUMNS if name not in value.columns]
    if missing_columns:
        raise TypeError(
            f"{label} is not a point cloud: it lacks {', '.join(missing_columns)}"
        )
    return value


def with_chunks(
    points: DataFrame, points_per_chunk: int = DEFAULT_POINTS_PER_CHUNK
) -> DataFrame:
    """Derive ``chunk_id`` from ``point_index`` and store the chunk size in both columns' metadata.

    Replacing either column invalidates the stored size.
    """
    size = validate_count("points_per_chunk", points_per_chunk)
    chunked_df = points.withColumn("chunk_id", expr(f"point_index div {size}"))
    metadata = {"points_per_chunk": size}
    return chunked_df.withMetadata("chunk_id", metadata).withMetadata(
        "point_index", metadata
    )


def chunk_size(points: DataFrame) -> int | None:
    """Return n if the column metadata shows that ``chunk_id`` is ``point_index div n``, otherwise None."""
    sizes = {
        points.schema[name].metadata.get("points_per_chunk")
        for name in ("chunk_id", "point_index")
    }
    return sizes.pop() if len(sizes) == 1 else None


def get_cloud_metadata(points: DataFrame) -> dict:
    """Return the cloud metadata set by earlier steps. It is stored on ``source_id``, which stages don't modify."""
    return points.schema["source_id"].metadata if "source_id" in points.columns else {}


def with_cloud_metadata(points: DataFrame, **updates: object) -> DataFrame:
    """Merge ``updates`` into the cloud metadata. A DataFrame without ``source_id`` is returned unchanged."""
    return (
        points.withMetadata("source_id", get_cloud_metadata(points) | updates)
        if "source_id" in points.columns
        else points
    )


def with_block_id(points: DataFrame) -> DataFrame:
    """Add ``block_id`` if it is missing. Keeping an existing column lets Spark reuse a shuffle on it."""
    if "block_id" in points.columns:
        return points
    return points.withColumn("block_id", expr(f"point_index div {POINTS_PER_BLOCK}"))
