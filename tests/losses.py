"""Fault injection that simulates worker loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report the worker as lost to the DAG scheduler whenever a new shuffle writes its first map output.

    Spark then unregisters all shuffle output and reruns completed tasks. Fails if no shuffle output was lost.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            if written_ids := set(
                filter(
                    tracker.getNumAvailableOutputs,
                    get_shuffle_ids() - existing_ids - lost_ids,
                )
            ):
                lost_ids.update(written_ids)
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert lost_ids, "no shuffle was lost"
