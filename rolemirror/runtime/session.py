"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    # AQE splits skewed join partitions at runtime; see ``operators.joins``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows sharing a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # One run generates several times as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_split_settings: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("rolemirror").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable across scans in this context. Reentrant and thread-safe.

    By default, Spark sizes splits based on the number of cores available at scan time.
    """
    with _split_lock:
        if not _split_ref_counts[spark]:
            parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
            n_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or parallelism
            conf = {
                _MIN_PARTITIONS_KEY: n_partitions
                or str(spark.sparkContext.defaultParallelism)
            }
            _split_settings[spark].enter_context(session_settings(spark, conf))
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                _split_settings.pop(spark).close()


def _submit_action(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Submit an action to the thread pool, propagating the caller's job group and workspace."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [_submit_action(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Call ``action`` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )


def run_pipelined(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run actions sequentially in a background thread while ``actions`` lazily prepares the next.

    If an action fails, later actions are skipped. If preparing an action fails, those already
    submitted still finish. The earliest failure in action order is raised.
    """

    def run_after(previous: Future, action: Callable[[], object]) -> None:
        previous.result()
        action()

    with ThreadPoolExecutor(1) as pool:
        last_future = pool.submit(lambda: None)
        try:
            for action in actions:
                if last_future.done() and last_future.exception():
                    break
                last_future = _submit_action(
                    pool, spark, partial(run_after, last_future, action)
                )
        finally:
            last_future.result()
