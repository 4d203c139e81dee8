import numpy as np
from pyspark.sql.functions import lit

from pixflock.llm.linking import link_groups, find_connected_components


def test_hot_group_scales_linearly_and_links_outliers(spark):
    """All nodes match each other, except for two outliers that form their own component."""
    comparison_count = spark.sparkContext.accumulator(0)

    def compare(rows, pair_mask):
        comparison_count.add(int(np.triu(pair_mask, 1).sum()))
        is_outlier = np.array([row["node"] < 2 for row in rows])
        return np.argwhere(
            np.triu(pair_mask & (is_outlier[:, None] == is_outlier), 1)
        ).T

    nodes = spark.range(4000).toDF("node")
    members = nodes.withColumns({"group": lit(0), "bytes": lit(1)})
    components = find_connected_components(
        link_groups(members, nodes, compare, tile_members=20)
    )
    assert sorted(
        row["count"] for row in components.groupBy("component").count().collect()
    ) == [2, 3998]
    assert comparison_count.value < 50 * 4000
