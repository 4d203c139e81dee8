import numpy as np
import pytest

from pixflock.bounded import TooLarge, collect_bounded
from pixflock.operators import seeding
from pixflock.operators.points import VectorBlocks
from tests.helpers import make_point_table


def test_random_seeding_collects_bounded_rows_regardless_of_block_count(
    spark, monkeypatch
):
    collected = []

    def collect_spy(*args):
        collected.append(collect_bounded(*args))
        return collected[-1]

    monkeypatch.setattr("pixflock.operators.points.BLOCK_ROWS", 4)
    monkeypatch.setattr(seeding, "collect_bounded", collect_spy)
    for n_rows in (400, 4000):
        with VectorBlocks(make_point_table(spark, np.arange(n_rows))) as blocks:
            assert (
                blocks.total(lambda matrix, _: np.ones(1), {"vectors": None}, 1)[
                    "vectors"
                ]
                >= n_rows / 4
            )
            seeding.seed_random(blocks, seeding.all_starts(blocks, [1], 1))
    assert len(collected) == 2 and all(len(rows) < 40 for rows in collected)


def test_block_aggregation_raises_when_result_exceeds_declared_size(spark):
    with VectorBlocks(make_point_table(spark, [1, 2])) as blocks, pytest.raises(
        Exception, match=TooLarge.__name__
    ):
        blocks.total(lambda matrix, _: np.ones(9), {"vectors": None}, values=8)
