"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (models, stream checkpoints, written
tables) put it under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session; it is only created here when the session
runs in local mode and names none.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "changeloom") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="changeloom-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, kind: str, *parts: str) -> str:
    """A path under the shared folder: ``<root>/changeloom/<kind>/<digest of parts>``.

    The same parts always give the same path, so a job can find what an
    earlier job of the same input wrote (for example a saved model).
    """
    digest = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/changeloom/{kind}/{digest}"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    import uuid

    return f"{checkpoint_root(spark)}/changeloom/{kind}/{uuid.uuid4().hex}"
