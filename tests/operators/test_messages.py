"""Messages between tiles serialize compactly and round-trip losslessly."""

import pickle

import numpy as np

from pixflock.operators.messages import address, serialize_messages


def round_trip_message(body):
    (batch,) = serialize_messages(0, [(1, body)])
    return batch["body"][0]


def test_addresses_compress_to_under_a_quarter_of_raw_size():
    addresses = address(7, np.random.default_rng(0).integers(0, 2048, 50_000))
    assert len(round_trip_message(addresses)) < addresses.nbytes / 4


def test_arrays_round_trip_exactly_and_stay_writable():
    values = np.random.default_rng(0).standard_normal((300, 3))
    values[0] = np.nan, np.inf, -0.0
    arrays = [
        values,
        values.T,
        values[::2],
        values[:0],
        np.float32(values),
        values > 0,
        np.ones(900, np.uint8),
    ]
    for array, decoded in zip(
        arrays, pickle.loads(round_trip_message(arrays)), strict=True
    ):
        assert (decoded.dtype, decoded.shape, decoded.tobytes()) == (
            array.dtype,
            array.shape,
            array.tobytes(),
        )
        assert decoded.flags.writeable
