"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time (by target size,
# not to keep every core busy), skew-join splitting guards the state-keyed
# shuffles, and UTC keeps timestamps stable. On a large cluster also raise
# spark.sql.shuffle.partitions (for example to a few thousand) and let the
# coalescing bring it down where the data is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "carelake",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides; locally pass
    e.g. ``"local[8]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder that ``spark.checkpoint.dir`` names, and see to
    it that checkpoints go there. It is the same in every session, so a rerun
    finds what an earlier session wrote.

    On a cluster the setting must name storage that every executor can reach.
    Only a local session may leave it out; it gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and current:
        root = current.rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own for each session
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir is not set; it must name storage that all executors share")
        root = tempfile.mkdtemp(prefix="carelake-ckpt-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A location for a job's written tables under the shared checkpoint folder.

    ``fresh=True`` adds a unique suffix so concurrent or repeated runs never
    share state (used for stream checkpoints); otherwise the location is
    stable so a rerun replaces what an earlier run wrote.
    """
    root = checkpoint_root(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/carelake/{name}{suffix}"


def local_path(uri: str) -> str | None:
    """Local file-system path of a ``file:`` URI or bare path, else None."""
    parsed = urlparse(uri)
    if parsed.scheme == "file":
        return parsed.path
    if parsed.scheme:
        return None
    return os.path.abspath(uri)
