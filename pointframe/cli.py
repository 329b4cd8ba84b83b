"""Command-line interface to transform, copy, load, inspect and compare LAS files, and run archive jobs by name."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pointframe.cloud import DEFAULT_POINTS_PER_CHUNK
from pointframe.jobs.files.ingest import DeliveryTable
from pointframe.jobs.files.single import (
    PointCounts,
    copy_file,
    open_single_file,
    reproject_thin_file,
    transform_file,
)
from pointframe.jobs.registry import discover_jobs
from pointframe.operators.compare import compare_clouds
from pointframe.plans.stages import typed_argument
from pointframe.runtime import scratch_scope
from pointframe.session import session_builder
from pointframe.sources.incremental import publish_version
from pointframe.sources.las.headers import read_headers
from pointframe.sources.las.reader import read_points


def _get_spark_session() -> SparkSession:
    """Return the active session or create one. The master and resources come from ``spark-submit``."""
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _print_counts(options: argparse.Namespace, counts: PointCounts) -> int:
    print(f"read {counts.read} points from {options.file}")
    print(f"wrote {counts.written} points to {options.outfile}")
    return 0


def _run(options: argparse.Namespace) -> int:
    settings = {
        "overwrite": options.overwrite,
        "points_per_chunk": options.points_per_chunk,
    }
    return _print_counts(
        options,
        transform_file(
            _get_spark_session(),
            options.file,
            options.outfile,
            options.stages,
            **settings,
        ),
    )


def _run_thin(options: argparse.Namespace) -> int:
    return _print_counts(
        options,
        reproject_thin_file(
            _get_spark_session(), options.file, options.crs, options.outfile
        ),
    )


def _run_copy(options: argparse.Namespace) -> int:
    count = copy_file(
        _get_spark_session(), options.file, options.outfile, options.points_per_chunk
    )
    return _print_counts(options, PointCounts(count, count))


def _run_load(options: argparse.Namespace) -> int:
    table = DeliveryTable(_get_spark_session(), options.table, newest_only=True)
    table.load_paths(options.paths)
    print(
        f"{options.table} holds {table.points().count()} points; {table.quarantine().count()} files are set aside"
    )
    return 0


def _run_info(options: argparse.Namespace) -> int:
    headers_df = read_headers(_get_spark_session(), options.paths).orderBy("path")
    for header in headers_df.select(
        "path", "verdict", "las_version", "point_format", "point_count"
    ).toLocalIterator():
        print(
            *(header[:2] if header.verdict in ("not_las", "bad_header") else header),
            sep="\t",
        )
    return 0


def _run_compare(options: argparse.Namespace) -> int:
    clouds = [
        read_points(open_single_file(_get_spark_session(), path))
        for path in (options.expected, options.actual)
    ]
    summary = compare_clouds(*clouds, options.tolerance).drop("source_id").first()
    for name, value in (
        summary.asDict() if summary else {"clouds_agree": True}
    ).items():
        print(f"{name}: {value}")
    return 0 if summary is None or summary.clouds_agree else 1


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs().get(options.name)
    if job is None:
        raise ValueError(f"Unknown job {options.name!r}; 'pointframe jobs' lists them")
    job_params = list(inspect.signature(job).parameters)[2:]
    settings = {"out_dir": options.out_dir} if "out_dir" in job_params else {}
    for name, _, raw_value in (setting.partition("=") for setting in options.settings):
        if name not in job_params:
            raise ValueError(
                f"{options.name} has no setting {name!r}; it has {job_params}"
            )
        settings[name] = {"true": True, "false": False}.get(
            raw_value.lower(), typed_argument(raw_value)
        )
    result_df = publish_version(
        job(_get_spark_session(), options.data_dir, **settings),
        f"{options.out_dir}/result",
    )
    print(f"wrote {result_df.count()} rows under {options.out_dir}/result")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pointframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "--file", "-f", required=True, help="the LAS or LAZ file to read"
    )
    file_args.add_argument(
        "--outfile",
        default="out.las",
        help="the LAS file to write (default: %(default)s)",
    )
    chunk_args = argparse.ArgumentParser(add_help=False)
    chunk_args.add_argument(
        "--points-per-chunk",
        "--ppc",
        type=int,
        default=DEFAULT_POINTS_PER_CHUNK,
        metavar="N",
    )

    run = subparsers.add_parser(
        "run",
        parents=[file_args, chunk_args],
        help="apply stages to a file, from left to right",
    )
    run.add_argument(
        "--overwrite", action="store_true", help="replace the outfile if it exists"
    )
    run.add_argument(
        "stages",
        nargs="+",
        metavar="stage[=a,b,...]",
        help="for example translate=2,1,4 decimate=3",
    )
    run.set_defaults(command=_run)

    thin = subparsers.add_parser(
        "thin", parents=[file_args], help="run the standard delivery chain on a file"
    )
    thin.add_argument("--crs", required=True, help="the file's coordinate system")
    thin.set_defaults(command=_run_thin)

    copy = subparsers.add_parser(
        "copy",
        parents=[file_args, chunk_args],
        help="copy to uncompressed LAS, replacing the outfile",
    )
    copy.set_defaults(command=_run_copy)

    load = subparsers.add_parser(
        "load", help="load new and changed files into a point table"
    )
    load.add_argument("--table", required=True, help="the table's folder")
    load.add_argument("paths", nargs="+", help="files, folders or glob patterns")
    load.set_defaults(command=_run_load)

    info = subparsers.add_parser(
        "info", help="print each file's verdict, version, point format and point count"
    )
    info.add_argument("paths", nargs="+", help="files, folders or glob patterns")
    info.set_defaults(command=_run_info)

    compare = subparsers.add_parser(
        "compare", help="compare two files point by point; exits with 1 if they differ"
    )
    compare.add_argument("expected")
    compare.add_argument("actual")
    compare.add_argument("--tolerance", type=float, default=0.001)
    compare.set_defaults(command=_run_compare)

    subparsers.add_parser("jobs", help="list the archive jobs").set_defaults(
        command=_list_jobs
    )

    job = subparsers.add_parser("job", help="run an archive job")
    job.add_argument("name")
    job.add_argument("data_dir", help="the folder that holds the archive's tables")
    job.add_argument("out_dir", help="the folder for the job's outputs and result")
    job.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's keyword arguments"
    )
    job.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for invalid arguments or input."""
    options = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            return options.command(options)
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"pointframe: {error}", file=sys.stderr)
        return 2
