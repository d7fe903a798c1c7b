"""Spark session setup, concurrent job submission and memory management."""

import gc
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 18


def start_session(app_name: str) -> SparkSession:
    """Get or create a session for the CLI. Master, memory and directory settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run callables that submit Spark jobs concurrently, and return their results in input order.

    A single model fit or small write leaves most of the cluster idle between stages. The threads inherit the
    caller's job group and scheduler pool, so cancelling the caller's group cancels their jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


class MemoryBudget:
    """A memory budget shared by concurrent jobs."""

    def __init__(self):
        self._held = []
        self._freed = threading.Condition()

    @contextmanager
    def holding(self, share: float) -> Iterator[None]:
        """Block until ``share`` of the budget is free and reserve it until exit. A share above 1 runs exclusively."""
        with self._freed:
            self._freed.wait_for(lambda: not self._held or sum(self._held) + share <= 1)
            self._held.append(share)
        try:
            yield
        finally:
            with self._freed:
                self._held.remove(share)
                self._freed.notify_all()


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger GC on the driver JVM. Spark only cleans up finished jobs' broadcasts and shuffle files after a GC."""
    spark._jvm.System.gc()


def release_memory(spark: SparkSession) -> None:
    """Run ``release_finished_jobs`` and return the freed memory to the operating system.

    Query planning and compilation allocate native memory that the process retains after it is freed, which adds up
    over hundreds of jobs. On JVMs without ``System.trim_native_heap``, only garbage collection runs.
    """
    # Python-side Py4J references keep the query plans of finished jobs alive in the JVM.
    gc.collect()
    release_finished_jobs(spark)
    with suppress(Py4JJavaError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines slice and salt counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_diagnostic_command(spark: SparkSession, operation: str) -> None:
    """Run a ``jcmd`` command in the driver JVM. Py4J can only call ``invoke`` via the ``MBeanServer`` interface."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        mbean_server,
        jvm.java.util.ArrayList([mbean_name, operation, None, None]).toArray(),
    )
