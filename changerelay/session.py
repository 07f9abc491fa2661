"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session options that make the jobs' results independent of the cluster's
# defaults: adaptive execution for runtime re-planning and skew handling, and
# UTC so that timestamp casts never shift wall-clock values.  Decoding JSON
# payloads costs far more CPU per shuffled byte than the shuffle itself, so
# small shuffles are coalesced into partitions of 128 KB rather than 1 MB and
# keep every core busy; on large inputs the advisory partition size governs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut by writing there, never to a machine-local folder.  When the
    session names none, ``default`` is set and used; without a default, a
    session on a local master (a single machine, as in tests) gets a fresh
    folder, and any other session is refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if default is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for this cluster")
        import tempfile

        default = tempfile.mkdtemp(prefix="changerelay-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, inside the shared checkpoint folder."""
    import os
    import uuid

    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run pandas functions inside tasks need the package on every
    executor.  When it is not installed there, the driver zips it and hands it
    to ``SparkContext.addPyFile``, which distributes it with the job.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="changerelay-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "changerelay"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
