"""Copy LAS files record for record, all or some of them, without turning the records into rows."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pointframe import storage
from pointframe.cloud import POINTS_PER_BLOCK, validate_count
from pointframe.functions.expressions import BOUNDS_COLUMNS, to_agg_columns
from pointframe.runtime import extend_rows, materialize, repartition_across_cores
from pointframe.sources import staging
from pointframe.sources.las import records
from pointframe.sources.las.headers import describe_files
from pointframe.sources.las.layout import RETURN_NUMBERS
from pointframe.sources.las.preamble import Preamble
from pointframe.sources.las.reader import (
    POINTS_PER_TASK,
    split_into_blocks,
    is_decodable,
    load_block,
    repartition_blocks,
)

_HASH_BUFFER_SIZE = 8 << 20
_CONTENT_COLUMNS = ("point_count", "return_counts", *BOUNDS_COLUMNS)


@dataclass(frozen=True)
class RecordFilter:
    """Chooses records. ``keep`` gets an array for each of the ``attributes``, and returns a boolean one."""

    attributes: Sequence[str]
    keep: Callable[..., np.ndarray]

    def load(self, block: dict) -> bytes:
        """The records of a block that pass."""
        data = load_block(block)
        decoded = records.decode(
            data, block["point_format"], block["record_length"], self.attributes
        )
        passes = self.keep(
            *(
                decoded.field(name).to_numpy(zero_copy_only=False)
                for name in self.attributes
            )
        )
        return (
            np.frombuffer(data, np.uint8)
            .reshape(-1, block["record_length"])[passes]
            .tobytes()
        )


def _summarise_filtered_block(row: dict, sieve: RecordFilter) -> dict:
    block = row["block"]
    kept = records.decode(
        sieve.load(block),
        block["point_format"],
        block["record_length"],
        ["return_number"],
    )
    returns = np.bincount(
        kept.field("return_number").to_numpy(), minlength=RETURN_NUMBERS.stop
    )[1:]
    return {
        "point_count": len(kept),
        "return_counts": returns.tolist(),
        **records.bounds(kept, row),
    }


def _apply_record_filter(
    files: DataFrame, headers: DataFrame, sieve: RecordFilter, block_points: int
) -> tuple[DataFrame, DataFrame]:
    """The headers with the contents that pass, and for each block how many records were ``dropped`` before it."""
    columns = ", ".join(
        [
            "point_count bigint, return_counts array<bigint>",
            *(f"{name} double" for name in BOUNDS_COLUMNS),
        ]
    )
    blocks = repartition_blocks(split_into_blocks(files, size=block_points))
    summarise = partial(_summarise_filtered_block, sieve=sieve)
    blocks = materialize(
        extend_rows(blocks, summarise, columns, ["source_id", "block_id"])
    )
    returns = ", ".join(
        f"coalesce(sum(return_counts[{number - 1}]), 0)" for number in RETURN_NUMBERS
    )
    extremes = {name: f"{name[:3]}({name})" for name in BOUNDS_COLUMNS}
    contents = blocks.unionByName(
        headers.select("source_id"), allowMissingColumns=True
    ).groupBy("source_id")
    contents = contents.agg(
        *to_agg_columns(
            point_count="coalesce(sum(point_count), 0)",
            return_counts=f"array({returns})",
            **extremes,
        )
    )
    passed = F.sum("point_count").over(
        Window.partitionBy("source_id").orderBy("block_id")
    ) - col("point_count")
    dropped = blocks.select(
        "source_id",
        "block_id",
        (col("block_id") * block_points - passed).alias("dropped"),
    )
    return headers.drop(*_CONTENT_COLUMNS).join(contents, "source_id"), dropped


def _stage_copy(file: dict, overwrite: bool, restate: bool) -> dict:
    preamble = Preamble(file["preamble"])
    preamble.mark_uncompressed()
    preamble.move_trailer(file["trailer_start"], file["body_size"])
    if restate:
        preamble.set_contents(file)
    return staging.open_file(
        file, preamble.to_bytes(), file["body_size"] + file["trailer_size"], overwrite
    )


def _copy_block(row: dict, sieve: RecordFilter | None) -> dict:
    block = row["block"]
    if row["is_trailer"]:
        data = load_block(block)
        offset = row["body_size"] + block["first_point"]
    else:
        data = sieve.load(block) if sieve else load_block(block)
        offset = (block["first_point"] - row.get("dropped", 0)) * block["record_length"]
    written = staging.write_piece(row["staged_path"], row["head_size"] + offset, data)
    return {"path": row["target"], "piece_size": written}


def copy_las_files(
    files: DataFrame,
    target_path: str,
    overwrite: bool = False,
    restate: bool = False,
    block_points: int = POINTS_PER_BLOCK,
    sieve: RecordFilter | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Copy each decodable file to uncompressed LAS at the SQL expression ``target_path``.

    The header, its variable-length and extended records, and every declared point record are kept
    byte for byte. With ``restate``, the header gets the table's bounds and fifteen ``return_counts``.
    With a ``sieve``, only the records that pass are kept, and the header describes those.
    A task copies up to ``block_points`` records at a time, which doesn't change the result.
    The same files as ``headers_only``, if that is at hand, save one pass over inline bytes.
    Returns ``source_id``, ``path``, ``point_count`` and a ``status``: 'written' or 'exists'.
    """
    block_points = min(validate_count("block_points", block_points), POINTS_PER_TASK)
    files, headers = (
        table.filter(is_decodable()).withColumn(
            "trailer_size", expr("coalesce(byte_count - trailer_start, 0)")
        )
        for table in (files, files if headers is None else headers)
    )
    # The trailer is copied in blocks too, as a second section of plain one-byte records.
    section_columns = ["points_offset", "point_count", "record_length", "is_compressed"]
    sections = files.selectExpr(
        *[name for name in files.columns if name not in section_columns],
        f"""stack(2, false, {", ".join(section_columns)}, true, trailer_start, trailer_size, 1, false)
            AS (is_trailer, {", ".join(section_columns)})""",
    )
    blocks = split_into_blocks(sections, ["is_trailer"], block_points)
    if sieve:
        headers, dropped = _apply_record_filter(files, headers, sieve, block_points)
        blocks = blocks.join(dropped, ["source_id", "block_id"], "left")

    details = [
        "preamble",
        "point_count * record_length AS body_size",
        "trailer_start",
        "trailer_size",
        *_CONTENT_COLUMNS,
    ]
    planned = headers.selectExpr("source_id", f"{target_path} AS path", *details)
    opener = partial(
        _stage_copy, overwrite=overwrite, restate=restate or sieve is not None
    )
    opened = staging.stage_files(
        planned, opener, keep=["source_id", "path", "point_count", "body_size"]
    )
    places = opened.filter("status = 'staged'").withColumnRenamed("path", "target")
    blocks = blocks.join(
        places.select("source_id", "target", "staged_path", "head_size", "body_size"),
        "source_id",
    )
    copy = partial(_copy_block, sieve=sieve)
    pieces = extend_rows(
        repartition_blocks(blocks),
        copy,
        staging.WRITTEN_PIECE_SCHEMA,
        keep=["source_id"],
    )
    return staging.publish_files(opened, pieces)


def read_copied_files(report: DataFrame) -> DataFrame:
    """The file table of the copies that ``report`` lists as written, read from the copies themselves."""
    return describe_files(
        report.filter("status = 'written'").select("source_id", "path")
    )


def _hash_records(file: dict) -> dict:
    digest = hashlib.sha256()
    end = file["points_offset"] + file["point_count"] * file["record_length"]
    with storage.open_input(file["path"]) as stream:
        for start in range(file["points_offset"], end, _HASH_BUFFER_SIZE):
            digest.update(stream.read_at(min(_HASH_BUFFER_SIZE, end - start), start))
    return {"records_sha256": digest.hexdigest()}


def with_record_digest(files: DataFrame) -> DataFrame:
    """Add the SHA-256 of each stored file's point records. That hash is serial, so a file is streamed."""
    return extend_rows(
        repartition_across_cores(files, "path"), _hash_records, "records_sha256 string"
    )
