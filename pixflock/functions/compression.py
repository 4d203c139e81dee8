"""Pickle serialisation with lossless compression of numeric arrays.

Array bytes are grouped by their position within each value, as in Parquet's BYTE_STREAM_SPLIT encoding. This makes
high-order bytes and exponents contiguous and highly compressible, which Spark's built-in compression of unsplit
values cannot achieve.
"""

from __future__ import annotations

import io
import math
import pickle

import numpy as np
import pyarrow as pa

MIN_COMPRESS_BYTES = 512


def dumps_compressed(value: object) -> bytes:
    """Pickle ``value``, compressing its numeric arrays. The result can be read with ``pickle.loads``."""
    buffer = io.BytesIO()
    _CompressingPickler(buffer).dump(value)
    return buffer.getvalue()


class _CompressingPickler(pickle.Pickler):
    def reducer_override(self, value: object):
        is_supported_array = (
            type(value) is np.ndarray
            and value.dtype.kind in "iuf"
            and value.flags.c_contiguous
        )
        if not is_supported_array or value.nbytes < MIN_COMPRESS_BYTES:
            return NotImplemented
        byte_planes = (
            value.reshape(-1).view(np.uint8).reshape(-1, value.itemsize).T.ravel()
        )
        return _decompress_array, (
            pa.compress(byte_planes, "zstd", asbytes=True),
            value.dtype.str,
            value.shape,
        )


def _decompress_array(content: bytes, dtype: str, shape: tuple[int, ...]) -> np.ndarray:
    count = math.prod(shape)
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(content, count * itemsize, "zstd"), np.uint8
    ).reshape(itemsize, count)
    return np.stack(list(byte_planes), axis=1).view(dtype).reshape(shape)
