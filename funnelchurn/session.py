"""Session-level helpers: where jobs write."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their published tables, models and streaming checkpoints below it, so on a
    cluster everything lands on shared storage, and a job without the setting fails there. Only a
    session on a single machine gets a private folder instead.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            root = jsc_dir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs"
            )
        # Single-machine session without a setting: a fresh private folder is the shared folder.
        import tempfile

        root = tempfile.mkdtemp(prefix="funnelchurn-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, under this library's own folder."""
    return posixpath.join(checkpoint_root(spark), "funnelchurn", *parts)


def table_fingerprint(tables_dir: str, *params: object) -> str:
    """A short stable name for outputs derived from one input folder and parameter set."""
    import hashlib

    text = "|".join([posixpath.normpath(tables_dir)] + [repr(p) for p in params])
    return hashlib.sha1(text.encode()).hexdigest()[:16]
