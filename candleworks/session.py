"""Session helpers: time zone and the shared working folder for job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds are epoch-aligned regardless of the zone, but formatting
    (store keys, CSV, JSON) and hour/day truncation follow the session zone,
    and every time in this domain is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a fresh scratch folder, registered as its
    checkpoint folder. On a cluster, executors could not share such a folder, so that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candleworks-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
