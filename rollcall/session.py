"""Where jobs keep their state: checkpoints, landed batches and keyed tables.

Jobs write only below the shared folder the cluster names in ``spark.checkpoint.dir``.
When a session has none (a bare local session), the session's warehouse folder is used
and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's durable job state."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_rollcall"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Like a checkpoint it cuts the lineage. In loops it also keeps the optimizer from carrying what it
    knows of the columns from round to round, which doubles the planning time each time.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """The Parquet location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
