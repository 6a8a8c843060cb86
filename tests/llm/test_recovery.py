"""Tests that results are unchanged when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from stallwise.llm.queries import embedding_groups, page_texts


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per job, and yield the IDs of the affected jobs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    job_ids = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            if new_job_ids := set(sc.statusTracker().getActiveJobsIds()) - job_ids:
                job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("query", [corpus_pipeline.run, embedding_groups, page_texts])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, many_partitions, tiny_data, query
):
    expected = sorted(query(spark, tiny_data).collect())
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = sorted(query(spark, tiny_data).collect())
    assert affected_job_ids and actual == expected
