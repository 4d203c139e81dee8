from pixflock.operators import components
from pixflock.tasks import task_count
from tests.helpers import make_point_table


def test_plans_at_most_500k_edges_per_task(spark, monkeypatch):
    def spy_task_count(session, workload, min_per_task, max_per_task):
        task_counts.append(task_count(session, 10**9, min_per_task, max_per_task))
        return task_count(session, workload, min_per_task, max_per_task)

    task_counts = []
    edges_df = spark.range(3).selectExpr(
        "'vectors' AS space", "id AS src", "id + 1 AS dst"
    )
    monkeypatch.setattr(components, "task_count", spy_task_count)
    rows = (
        components.connected_components(make_point_table(spark, range(5)), edges_df)
        .orderBy("id")
        .collect()
    )
    assert [row.component for row in rows] == [0, 0, 0, 0, 4] and task_counts == [2000]
