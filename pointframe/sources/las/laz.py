"""Decompress LAZ records using the optional ``laspy`` package with its ``lazrs`` or ``laszip`` backend."""

from __future__ import annotations

from importlib.util import find_spec
from typing import BinaryIO

MISSING_DECODER_MESSAGE = (
    "Reading LAZ needs the packages laspy and lazrs (or laszip) on every node"
)


class DecodingError(ValueError):
    """Raised when the compressed data is corrupt."""


def has_decoder() -> bool:
    """Return whether ``laspy`` and a LAZ backend are installed on this node."""
    return find_spec("laspy") is not None and any(
        find_spec(backend) for backend in ("lazrs", "laszip")
    )


def decompress(file: BinaryIO, first_point: int, point_count: int) -> bytes:
    """Return a range of records as uncompressed LAS bytes, seeking via the LAZ chunk table."""
    import laspy

    # Use single-threaded backends, since Spark already runs a task on every core.
    backends = (laspy.LazBackend.Lazrs, laspy.LazBackend.Laszip)
    try:
        with laspy.open(file, closefd=False, laz_backend=backends) as reader:
            reader.seek(first_point)
            return reader.read_points(point_count).array.tobytes()
    except (laspy.LaspyException, RuntimeError, ValueError, IndexError) as error:
        raise DecodingError(
            f"Cannot decompress from point {first_point}: {error}"
        ) from error
