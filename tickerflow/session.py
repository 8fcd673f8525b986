"""Where the library keeps what it writes on its own behalf.

Jobs that cut lineage, keep streaming state or stage output need a folder that every executor
can reach. That folder is the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
Only when a session has none (a laptop, a test) does the library pick one, inside the session's
table warehouse, and register it as the checkpoint folder so ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a fallback if none is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_KEY)
        root = warehouse.rstrip("/") + "/_tickerflow_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the library's area of the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tickerflow", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stable_tag(*values: str) -> str:
    """Short deterministic tag for a set of inputs, used to key resumable state folders."""
    return hashlib.sha1("\x1f".join(values).encode("utf-8")).hexdigest()[:16]
