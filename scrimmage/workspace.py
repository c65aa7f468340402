"""Checkpoint, stage and cache intermediate results so that they are recoverable after executor loss."""

import atexit
import io
import logging
import re
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from scrimmage.sources.files import qualify_path, temporary_subfolder, write_bytes

log = logging.getLogger(__name__)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's own folder inside the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    until the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and not (
        current_dir
        and current_dir.startswith(f"{qualify_path(spark, shared_dir).rstrip('/')}/")
    ):
        sc.setCheckpointDir(shared_dir)
        if sc.getCheckpointDir().startswith("file:") and not is_local(sc.master):
            log.warning(
                "%s is a local path, which works only if every machine mounts the same folder there",
                shared_dir,
            )
    elif current_dir is None:
        sc.setCheckpointDir(_get_temp_dir(sc.master))
    return sc.getCheckpointDir()


def is_local(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def _get_temp_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="scrimmage-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary workspace directory and deletes it on exit."""
    return temporary_subfolder(spark, get_workspace_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage with a reliable checkpoint."""
    get_workspace_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this for wide tables that benefit from column or partition pruning."""
    path = new_workspace_path(rows.sparkSession, "staged")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they can import it without installing it."""
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was submitted as an archive that the executors already have.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_workspace_path(spark, package_dir.name)}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
