"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Trip times are zone-less wall-clock readings; on a UTC clock they keep their reading,
    so dates, hours and durations never shift with the machine's zone or daylight saving.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need scratch space (written intermediate tables, streaming checkpoints,
    outputs of a job run for comparison) place it under this folder, which every executor
    can reach. A machine-local temporary folder would not survive a lost executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripsift-{purpose}-{uuid.uuid4().hex[:12]}"


def ship_by_value(*functions: object) -> None:
    """Make Python functions defined in this package loadable by Python workers.

    Workers may not have the package installed; the modules defining these functions are
    registered so that their functions are pickled by value and shipped with each task.
    """
    import sys

    from pyspark import cloudpickle

    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", ""), None)
        if module is not None and module.__name__.startswith("tripsift"):
            cloudpickle.register_pickle_by_value(module)
