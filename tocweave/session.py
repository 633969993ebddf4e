"""Where jobs keep the tables and checkpoints they write.

Everything a job writes goes under the shared folder the cluster names in
`spark.checkpoint.dir`, so that any executor can read it back and a lost
executor never takes written data with it. Each run takes a fresh, uniquely
named folder there and never touches folders of other runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PROCESSED_AT_CONF = "spark.tocweave.processedAt"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
        )
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points RDD checkpoints at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and stream checkpoints."""
    return f"{shared_dir(spark)}/tocweave/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes a DataFrame to reliable storage and truncates its lineage.

    Used between iterations of loops, where a growing plan would otherwise be
    re-planned and recomputed from the input on every step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_processed_at(spark: SparkSession):
    """The run's processing time: the session's `spark.tocweave.processedAt`, else now (UTC).

    One value per run, fixed when the plan is built, so every row and every
    micro-batch of the run carries the same stamp.
    """
    from datetime import datetime, timezone

    v = spark.conf.get(PROCESSED_AT_CONF, None)
    if v:
        t = datetime.fromisoformat(v)
        return t if t.tzinfo else t.replace(tzinfo=timezone.utc)
    return datetime.now(timezone.utc).replace(microsecond=0)
