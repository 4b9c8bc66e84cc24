"""Session settings for running the jobs, and the shared work folder.

Operators never change session settings; jobs that write intermediate or
result tables put them under the folder the session names in
`spark.checkpoint.dir`, which on a cluster is shared storage that survives
the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; the UTC
# session zone makes any timestamp rendering agree with the epoch arithmetic
# the operators use.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "sparkrecipes",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Raises when the session names none: a machine-local fallback would not
    survive the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of `job` under the shared checkpoint folder.

    Without `run_id` every call gets a fresh folder, so runs never read each
    other's partial output. Give a fixed `run_id` to resume a stopped run.
    """
    return f"{checkpoint_root(spark)}/sparkrecipes/{job}/{run_id or uuid.uuid4().hex}"
