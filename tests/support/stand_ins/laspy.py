"""Fake LAZ decoder for synthetic files that simulate compression by inverting their record bytes."""

import contextlib
import struct
from types import SimpleNamespace

import numpy as np

LazBackend = SimpleNamespace(Lazrs="lazrs", Laszip="laszip")


class LaspyException(Exception):
    pass


@contextlib.contextmanager
def open(file, closefd, laz_backend):
    data_offset, _, _, record_length = struct.unpack_from("<IIBH", file.read(227), 96)

    def read_points(count):
        data = file.read(count * record_length)
        if len(data) < count * record_length:
            raise LaspyException("the data ends early")
        return SimpleNamespace(array=~np.frombuffer(data, np.uint8))

    yield SimpleNamespace(
        seek=lambda index: file.seek(data_offset + index * record_length),
        read_points=read_points,
    )
