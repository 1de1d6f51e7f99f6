"""Materialise intermediate DataFrames in the cluster's shared checkpoint directory.

A materialised table survives executor loss and gives Spark accurate size statistics, so later joins
broadcast it only if it is small. Upstream shuffle files are cleaned up as soon as it is written, so
a multi-step job needs only enough disk for its largest step, not for all steps combined.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Eagerly materialises a DataFrame and returns one that reads the stored result.
CheckpointFn = Callable[[DataFrame], DataFrame]

_current_scratch: ContextVar["Scratch | None"] = ContextVar("enclosing", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_root(spark)}/tillroll-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _materialise_to_parquet(
    spark: SparkSession, frame: DataFrame, path: str
) -> DataFrame:
    with session_setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back.

    Inside `Scratch.collecting`, the files are deleted when that `Scratch` exits. Otherwise they
    are retained.
    """
    if scratch := _current_scratch.get():
        return scratch.keep(frame)
    spark = frame.sparkSession
    return _materialise_to_parquet(spark, frame, new_scratch_path(spark, "table"))


class Scratch:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "scratch")

    def new_folder(self) -> str:
        """Return a unique path for temporary files that are deleted on exit."""
        return f"{self._path}/{uuid.uuid4().hex}"

    def keep(self, frame: DataFrame) -> DataFrame:
        """Eagerly materialise a DataFrame for reuse within the `with` block."""
        return _materialise_to_parquet(self._spark, frame, self.new_folder())

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Temporarily redirect `materialise` output to this scratch directory."""
        token = _current_scratch.set(self)
        try:
            yield
        finally:
            _current_scratch.reset(token)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        scratch_dir = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            self._path
        )
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        scratch_dir.getFileSystem(hadoop_conf).delete(scratch_dir, True)


def leaves_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialise its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(frame: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        if _current_scratch.get():
            return build(frame, *args, **kwargs)
        with Scratch(frame.sparkSession) as scratch:
            with scratch.collecting():
                result = build(frame, *args, **kwargs)
            return materialise(result)

    return wrapper
