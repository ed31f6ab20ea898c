"""Session settings and the shared folder for durable state.

Jobs that store tables, ledgers or streaming progress keep them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor or a restarted job finds the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution (partition coalescing,
# skew-join splitting and runtime broadcast of small sides) and UTC days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "epipanel", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for stored state: ``spark.checkpoint.dir`` or the context's checkpoint folder.

    Any other folder might be on the driver's own disk, so without one this fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run under the shared state root."""
    return f"{state_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def ensure_workers_import_package(spark: SparkSession) -> None:
    """Let Python workers import this package for pandas UDFs.

    Adds the folder holding the package to the workers' ``PYTHONPATH`` in the
    context's worker environment.  On a cluster, ship the package with
    ``--py-files`` as usual; this covers sessions started from any folder on
    one machine.
    """
    import os

    import epipanel

    parent = os.path.dirname(os.path.dirname(os.path.abspath(epipanel.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [parent])
