"""Spark session utilities for shared scratch space, checkpointing and parallelism."""

import atexit
import gc
import math
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CLEANUP_INTERVAL_SECONDS = 5.0
# When garbage collection is slow, wait this multiple of its duration before the next run.
CLEANUP_BACKOFF_FACTOR = 20
# Py4J reports released Python references to the JVM only once a second, so one GC run isn't enough.
CLEANUP_HANDOFF_SECONDS = 1.2
TRAILING_GC_RUNS = 3

_shared_dir_lock = threading.Lock()


def build_session(
    app_name: str = "earshot",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. Cluster size, memory and ``spark.checkpoint.dir`` are the deployment's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or urlparse(configured_dir).path.strip("./") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by the cluster"
                )
            temp_dir = tempfile.mkdtemp(prefix="earshot-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. The result survives executor loss.

    Iterative jobs should set ``drop_shuffles``. Otherwise Spark keeps the shuffle files until the
    next garbage collection, and they can fill the executors' disks.
    """
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if drop_shuffles:
        frame.rdd.cleanShuffleDependencies()
    return checkpointed_df


@contextmanager
def releasing_unused(spark: SparkSession) -> Iterator[None]:
    """Run periodic GC during and after a long block so Spark deletes unreferenced intermediate files.

    Spark only cleans them up after a garbage collection on the driver, which is rare while it is idle.
    """
    stop_event = threading.Event()

    def collect_garbage() -> None:
        remaining_runs = (
            0 if stop_event.wait(CLEANUP_INTERVAL_SECONDS) else TRAILING_GC_RUNS
        )
        while remaining_runs:
            remaining_runs = remaining_runs - stop_event.is_set()
            start_time = time.monotonic()
            gc.collect()
            spark._jvm.System.gc()
            if stop_event.wait(
                max(
                    CLEANUP_INTERVAL_SECONDS,
                    CLEANUP_BACKOFF_FACTOR * (time.monotonic() - start_time),
                )
            ):
                time.sleep(CLEANUP_HANDOFF_SECONDS)

    threading.Thread(target=collect_garbage, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def compute_task_count(
    spark: SparkSession, total_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for ``total_units`` of work.

    No task exceeds ``max_per_task``. Rounds up toward a multiple of the core count as far as ``min_per_task`` allows.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(total_units / max_per_task))
    return max(
        min_tasks,
        min(num_cores * math.ceil(min_tasks / num_cores), total_units // min_per_task),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_once: int | None = None,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as settings or labels."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
