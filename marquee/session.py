"""Session settings the plans are designed for, and the shared folder for written state.

The library never creates a session of its own; ``recommended_conf`` lists the
settings a caller should put on theirs. Adaptive execution matters most: it picks
broadcast joins from runtime sizes, coalesces small shuffle partitions and splits
skewed join partitions, such as the one credit key that holds a tenth of all rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Table rows for each shuffle partition of ``session_for_rows``.
ROWS_TOGETHER = 200_000


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for a session running this library; shuffle partitions sized by the caller."""
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    return conf


def session_for_rows(spark: SparkSession, rows: int) -> SparkSession:
    """A session of the same application whose shuffles have more partitions the more rows there are.

    With a fixed number of partitions, what a task sorts or gathers grows with the table. Ids also
    shrink a lot when they are shuffled, so small partitions are joined to smaller ones than usual.
    The caller's own settings stay as they are.
    """
    session = spark.newSession()
    for key in RECOMMENDED_CONF:
        if session.conf.isModifiable(key):
            session.conf.set(key, spark.conf.get(key, RECOMMENDED_CONF[key]))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_TOGETHER + 1)
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    return session


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context, else from ``spark.checkpoint.dir``; only when neither is
    set does it fall back to a folder under the SQL warehouse, which a cluster keeps
    on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path in the shared checkpoint folder for one written table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def derived_table_path(spark: SparkSession, name: str, *sources: str) -> str:
    """Where a table that is derived from the stored tables ``sources`` lives.

    Every run finds the same place as long as the sources' files stay as they are, so a job
    that was stopped goes on with what it has written. Changed sources get a new place.
    The place is in the folder that holds the sessions' checkpoint folders.
    """
    files = spark.read.format("binaryFile").load(list(sources))
    state = files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("files")).first().files
    shared = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/{name}-{(state or 0) & (2 ** 64 - 1):016x}"
