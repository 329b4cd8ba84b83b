"""LiDAR point clouds as Spark DataFrames. See ``pointframe.cloud`` for the data model."""

from pointframe.cloud import with_chunks
from pointframe.functions.crs import CoordinateSystem, Helmert
from pointframe.operators.compare import compare_clouds, point_counts
from pointframe.operators.pointwise import filter_box, scale, swap_xy, translate
from pointframe.operators.reproject import PerRow, helmert_shift, reproject
from pointframe.operators.thinning import (
    decimate,
    decimate_source,
    head_points,
    sample_points,
    take_chunks,
)
from pointframe.operators.user_functions import map_chunks, map_points, split
from pointframe.plans.stages import Stage, StageLibrary, run_stages
from pointframe.runtime import scratch_scope
from pointframe.session import local_session, session_builder
from pointframe.sources.arrays import (
    from_array_column,
    from_numpy,
    from_table,
    to_numpy,
)
from pointframe.sources.las.headers import read_headers
from pointframe.sources.las.reader import read_las, read_points
from pointframe.sources.las.writer import write_las, write_las_files

__all__ = [
    "CoordinateSystem",
    "Helmert",
    "PerRow",
    "Stage",
    "StageLibrary",
    "compare_clouds",
    "decimate",
    "decimate_source",
    "filter_box",
    "from_array_column",
    "from_numpy",
    "from_table",
    "head_points",
    "helmert_shift",
    "local_session",
    "map_chunks",
    "map_points",
    "point_counts",
    "read_headers",
    "read_las",
    "read_points",
    "reproject",
    "run_stages",
    "sample_points",
    "scale",
    "scratch_scope",
    "session_builder",
    "split",
    "swap_xy",
    "take_chunks",
    "to_numpy",
    "translate",
    "with_chunks",
    "write_las",
    "write_las_files",
]
