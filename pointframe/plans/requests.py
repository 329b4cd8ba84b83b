"""Validate and run a table of command-line requests, each with its own file, chunk size and stage list.

Stage lists are handled as data throughout. Each is split into passes of the form "reproject, then any
pointwise stages, then decimate", and one Spark plan runs the same-numbered pass of every request.
The number of plans therefore equals the maximum pass count, regardless of the number of requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lag

from pointframe.cloud import CLOUD_COLUMNS, DEFAULT_POINTS_PER_CHUNK, XYZ
from pointframe.functions.crs import Catalog
from pointframe.functions.expressions import (
    INFINITY,
    to_agg_columns,
    with_columns_evaluated_once,
    one_of_sql,
)
from pointframe.operators.ranking import with_point_rank
from pointframe.operators.reproject import PerRow, reproject
from pointframe.operators.skew import skew_safe_join
from pointframe.plans.stages import ARGUMENT_PATTERNS
from pointframe.runtime import materialize, repartition_across_cores
from pointframe.sources.las.headers import IS_READABLE
from pointframe.sources.las.reader import (
    LOSSLESS_ATTRIBUTES,
    split_into_blocks,
    decode_blocks,
)

_POINT_COLUMNS = (*CLOUD_COLUMNS, *LOSSLESS_ATTRIBUTES)
_STEPS = """transform(transform(stages, text -> lower(text)), text -> struct(
    text AS text,
    substring_index(text, '=', 1) AS name,
    IF(instr(text, '=') > 0, split(substr(text, instr(text, '=') + 1), ','), array()) AS args))"""


def validate_requests(
    requests: DataFrame, files: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add the parsed stage list as ``steps``, and the first validation error, if any, as ``fault``.

    The error codes are no_stages, unknown_stage, bad_arguments, bad_chunk_size and bad_input. ``files`` is a
    file table whose ``source_id`` joins to the requests' ``file_id``; only its headers are read.
    """
    stage_pattern = "|".join(
        name + pattern for name, pattern in ARGUMENT_PATTERNS.items()
    )
    is_known_crs = one_of_sql("arg", catalog)
    is_number = f"arg IN ('inf', '-inf') OR abs(try_cast(arg AS double)) < {INFINITY}"
    is_valid_step = rf"""step.text RLIKE r'\A(?:{stage_pattern})\z'
        AND forall(step.args, arg -> IF(step.name = 'reproject', {is_known_crs}, {is_number}))"""
    fault_sql = f"""CASE
        WHEN coalesce(array_size(stages), 0) = 0 THEN 'no_stages'
        WHEN exists(steps, step -> coalesce(step.name, '') NOT IN {tuple(ARGUMENT_PATTERNS)}) THEN 'unknown_stage'
        WHEN NOT forall(steps, step -> {is_valid_step}) THEN 'bad_arguments'
        WHEN points_per_chunk < 1 THEN 'bad_chunk_size'
        WHEN is_readable IS NULL THEN 'bad_input' END"""
    readable_files = files.filter(IS_READABLE).selectExpr(
        "source_id AS file_id", "true AS is_readable"
    )
    parsed = skew_safe_join(
        repartition_across_cores(requests, "request_id"),
        readable_files,
        "file_id",
        "left",
    ).withColumn("steps", expr(_STEPS))
    return materialize(parsed.withColumn("fault", expr(fault_sql)).drop("is_readable"))


def with_request_status(validated: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``is_final`` as if the requests ran in submission order.

    ``verdict`` is the validation error, if any; 'exists' if an earlier request wrote the outfile and this one
    may not overwrite it; otherwise 'ok'. The last 'ok' request per outfile is final. Null outfiles all
    share one default name.
    """
    keyed_requests = validated.selectExpr(
        "*",
        "coalesce(concat('named:', outfile), 'default') AS _target",
        "struct(submitted_at, request_id) AS _turn",
    )
    writes_by_target = keyed_requests.filter("fault IS NULL").groupBy("_target")
    writes_by_target = writes_by_target.agg(
        *to_agg_columns(
            _first="min(_turn)",
            _last="coalesce(max(IF(may_overwrite, _turn, NULL)), min(_turn))",
        )
    )
    return skew_safe_join(
        keyed_requests, materialize(writes_by_target), "_target", "left"
    ).selectExpr(
        *validated.columns,
        "coalesce(fault, IF(may_overwrite OR _turn = _first, 'ok', 'exists')) AS verdict",
        "fault IS NULL AND _turn <=> _last AS is_final",
    )


def _numeric_args_sql(defaults: list[str]) -> str:
    return f"array({', '.join(f'coalesce(double(get(args, {i})), {value})' for i, value in enumerate(defaults))})"


def _plan_passes(requests: DataFrame) -> DataFrame:
    """Return one row per request and pass, with its source and target CRS, pointwise ``edits`` and ``stride``."""
    step_window = Window.partitionBy("source_id").orderBy("position")
    steps = requests.selectExpr(
        "request_id AS source_id", "posexplode(steps) AS (position, step)"
    )
    steps = steps.select(
        "source_id",
        "position",
        "step.name",
        "step.args",
        lag("step.name").over(step_window).alias("last"),
    )
    is_pass_start = expr("int(last IS NULL OR last = 'decimate' OR name = 'reproject')")
    args_sql = f"""CASE name WHEN 'translate' THEN {_numeric_args_sql(["0D"] * 3)} WHEN 'scale' THEN {_numeric_args_sql(["1D"] * 3)}
        WHEN 'filter' THEN {_numeric_args_sql([f"-{INFINITY}"] * 3 + [INFINITY] * 3)} END"""
    numbered_steps = steps.withColumns(
        {"pass_no": F.sum(is_pass_start).over(step_window), "numbers": expr(args_sql)}
    )
    passes = numbered_steps.groupBy("source_id", "pass_no").agg(
        *to_agg_columns(
            from_crs="max(IF(name = 'reproject', args[0], NULL))",
            to_crs="max(IF(name = 'reproject', args[1], NULL))",
            edits="sort_array(collect_list(IF(numbers IS NULL, NULL, struct(position, name, numbers))))",
            stride="max(IF(name = 'decimate', bigint(args[0]), 1))",
        )
    )
    return passes.withColumn(
        "is_last",
        col("pass_no") == F.max("pass_no").over(Window.partitionBy("source_id")),
    )


def _apply_edits(points: DataFrame) -> DataFrame:
    """Apply each point's ``edits`` sequentially, so floating-point rounding matches separate stages exactly."""

    def transform_sql(operator: str) -> str:
        return f"struct({', '.join(f'p.{axis} {operator} edit.numbers[{i}] AS {axis}' for i, axis in enumerate(XYZ))})"

    in_bounds = " AND ".join(
        f"p.{a} >= edit.numbers[{i}] AND p.{a} <= edit.numbers[{i + 3}]"
        for i, a in enumerate(XYZ)
    )
    edits_sql = f"""aggregate(edits, struct(x, y, z), (p, edit) -> CASE
        WHEN edit.name = 'translate' THEN {transform_sql("+")}
        WHEN edit.name = 'scale' THEN {transform_sql("*")}
        WHEN {in_bounds} THEN p END)"""
    filtered = with_columns_evaluated_once(points, {"_point": edits_sql}).filter(
        "_point.x IS NOT NULL"
    )
    return filtered.withColumns({axis: col(f"_point.{axis}") for axis in XYZ})


def _run_pass(points: DataFrame, crs_specs: list[PerRow]) -> DataFrame:
    if crs_specs:
        points = reproject(points, *crs_specs).unionByName(
            points.filter("from_crs IS NULL")
        )
    edited = _apply_edits(points).select(*_POINT_COLUMNS, "stride", "is_last")
    ranked = with_point_rank(edited, "_rank", per_chunk=True)
    return ranked.filter("_rank % stride = 0").select(*_POINT_COLUMNS, "is_last")


def run_requests(requests: DataFrame, files: DataFrame, catalog: Catalog) -> DataFrame:
    """Run requests that passed validation and return their output clouds, with ``request_id`` as ``source_id``.

    The first pass runs as the files are decoded, and only the output of each pass is materialized.
    """
    passes = materialize(_plan_passes(requests))
    chunk_size_sql = (
        f"coalesce(points_per_chunk, {DEFAULT_POINTS_PER_CHUNK}) AS chunk_size"
    )
    file_requests = requests.selectExpr(
        "file_id AS source_id", "request_id", chunk_size_sql
    )
    file_requests = file_requests.join(
        passes.filter("pass_no = 1").withColumnRenamed("source_id", "request_id"),
        "request_id",
    )
    blocks = skew_safe_join(split_into_blocks(files), file_requests, "source_id").drop(
        "source_id"
    )
    points = decode_blocks(
        blocks.withColumnRenamed("request_id", "source_id"), LOSSLESS_ATTRIBUTES
    )
    points = points.withColumn("chunk_id", expr("point_index div chunk_size"))

    results = [points.select(*_POINT_COLUMNS, "is_last").limit(0)]
    # Collect one row per pass with the CRS codes it uses, so that only those projection formulas are compiled.
    crs_by_pass = (
        passes.groupBy("pass_no")
        .agg(collect_set("from_crs"), collect_set("to_crs"))
        .collect()
    )
    for pass_no, *crs_codes in sorted(crs_by_pass):
        if pass_no > 1:
            pending_points = results[-1].filter("NOT is_last").drop("is_last")
            points = skew_safe_join(
                pending_points, passes.filter(f"pass_no = {pass_no}"), "source_id"
            )
        column_codes = zip(("from_crs", "to_crs"), crs_codes)
        crs_specs = [
            PerRow(column, {code: catalog[code] for code in codes})
            for column, codes in column_codes
            if codes
        ]
        results.append(materialize(_run_pass(points, crs_specs)))
    return reduce(DataFrame.unionByName, results).filter("is_last").drop("is_last")
