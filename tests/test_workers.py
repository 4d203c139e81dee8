from pixflock.workers import BATCH_BYTES, kept_between_tasks, small_batches, tidy_task

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_cached_value_is_retained_only_while_tasks_reuse_it():
    cache_misses = []
    load_model = kept_between_tasks(lambda name: cache_misses.append(name))
    for names in ("aa", "a", "", "a", "ba"):
        with tidy_task():
            list(map(load_model, names))
    assert cache_misses == ["a", "a", "b", "a"]


def test_small_batches_restores_session_config(spark):
    with small_batches(spark):
        with small_batches(spark):
            pass
        assert spark.conf.get(BATCH_BYTES_SETTING, None) == str(BATCH_BYTES)
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
