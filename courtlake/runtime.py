"""Spark session utilities: configuration, shared storage, checkpointing and concurrent steps."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_settings_lock = Lock()
_setting_ref_counts: Counter[str] = Counter()
_configured_sessions: dict[str, list[SparkSession]] = {}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with recommended settings. The jobs also run without them."""
    settings = {
        # A long-running stream would otherwise accumulate checkpoints from every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A single load or micro-batch generates more classes than the default cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording call sites costs several JVM round trips per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.appName(app_name).config(map=settings)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _settings_lock:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                _configured_sessions.setdefault(name, []).append(spark)
        _setting_ref_counts.update(settings.keys())
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(settings.keys())
            for name in settings:
                if not _setting_ref_counts[name]:
                    for session in _configured_sessions.pop(name, []):
                        session.conf.unset(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    Only local mode falls back to a temporary folder. On a cluster that folder would be lost
    with its executor, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="courtlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = new_scratch_path(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`. Supports any Hadoop file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def attach_observation(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an `Observation` that holds the metrics after an action."""
    observation = Observation()
    metrics = [column.alias(name) for name, column in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute `aggregates` in the same pass."""
    rows, observation = attach_observation(rows, **aggregates)
    return checkpoint(rows), observation.get


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in a temporary shared folder that is deleted on exit.

    Unlike a checkpoint, this allows column pruning on wide rows. Iterative jobs also need it:
    a checkpoint inherits its plan's size estimate, which joins would square on every iteration
    until planning takes longer than execution.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "staged") as folder:
        rows.write.parquet(folder, mode="append", compression=compression)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def loop_state() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages the next iteration's state, then deletes the previous one."""
    with ExitStack() as stack:

        def stage_next_state(state_df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(state_df))

        yield stage_next_state


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks don't leave the cluster idle.

    Waits for all steps before returning or raising the first failure. Steps inherit the
    caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
