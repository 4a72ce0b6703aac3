"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Part of the path of tables derived from layers; raised when the way they are derived changes.
DERIVED_VERSION = 2

# Size in bytes above which a side table is joined by shuffle instead of broadcast.
BROADCAST_LIMIT_KEY = "tessera.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def build_session(master: str = "local[*]", app: str = "tessera", partitions: int = 8, driver_memory: str = "12g") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because every executor has to
    reach the folder.  In local mode, where one machine is the whole cluster,
    a fresh folder under the system temp directory is created when unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint folder for one job run; Spark creates it on writing."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write a large table of one job run to its work folder, in columns, and return it as read back."""
    path = f"{work_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Largest side table broadcast: the configured limit, at most a sixteenth of the driver heap.

    A broadcast is held whole on the driver while it is built and on every
    executor while it is used, so the bound follows the smallest heap involved.
    """
    value = spark.conf.get(BROADCAST_LIMIT_KEY, None)
    limit = int(value) if value else DEFAULT_BROADCAST_LIMIT
    try:
        heap = int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory())
        limit = min(limit, heap // 16)
    except Exception:
        pass
    return limit


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcast if its rows, counted here, fit the limit."""
    return F.broadcast(df) if df.count() * row_bytes <= broadcast_limit(df.sparkSession) else df


# Keyed state lives in RocksDB.  Between batches it lies in the shared checkpoint folder only, not on the disks of executors.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their keyed state on disk, so it may grow beyond the memory of executors."""
    before = {key: spark.conf.get(key) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def path_state(spark: SparkSession, path: str) -> tuple | None:
    """Size and newest change time of a file or folder on any file system Spark reads; None if it is absent."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(target):
        return None
    summary = system.getContentSummary(target)
    return summary.getLength(), summary.getFileCount(), system.getFileStatus(target).getModificationTime()


def remember(df: DataFrame, name: str, build: Callable[[], T], *others: DataFrame) -> T:
    """What ``build()`` derives from ``df`` (and ``others``), built once and kept with the DataFrame object.

    It lives as long as the object itself, so a job that reads its inputs anew
    derives everything anew.
    """
    kept = vars(df).setdefault("_derived", {})
    key = (name, *map(id, others))
    if key not in kept:
        kept[key] = (build(), others)
    return kept[key][0]


def content_key(df: DataFrame) -> str:
    """A name for the rows of ``df`` whatever their order: equal only for equal content and schema."""

    def key() -> str:
        sums = [F.sum(F.xxhash64(F.lit(salt), *df.columns).cast("decimal(38,0)")) for salt in (1, 2)]
        return hashlib.sha256(repr((df.dtypes, *df.agg(F.count("*"), *sums).first())).encode()).hexdigest()[:32]

    return remember(df, "content-key", key)


def stored_table(df: DataFrame, name: str, build: Callable[[], DataFrame], *others: DataFrame) -> DataFrame:
    """The table that ``build()`` derives from ``df`` (and ``others``), shared by all jobs with the same input rows.

    Tables lie in the shared checkpoint folder under the content of their
    inputs, so a changed layer never meets what was derived from the old one.
    Each writer has a folder of its own, and only finished ones are read: a
    job that was cut off, or that runs beside another, does no harm.
    """

    def open_or_build() -> DataFrame:
        spark = df.sparkSession
        folder = f"{checkpoint_root(spark)}/tessera/derived-{DERIVED_VERSION}/{'-'.join(map(content_key, (df, *others)))}/{name}"
        finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
        system = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        written = sorted(status.getPath().getParent().toString() for status in system.globStatus(finished) or [])
        if not written:
            written = [f"{folder}/{uuid.uuid4().hex}"]
            build().write.parquet(written[0])
        return spark.read.parquet(written[0])

    return remember(df, f"stored-{name}", open_or_build, *others)
