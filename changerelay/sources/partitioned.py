"""Tables written one partition at a time, so that a rerun replaces only its own part."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Spark writes as they are in the names of partition folders.
_PLAIN = " !$&()+,-.;<>@_`|}~"


def overwrite_partition(df: DataFrame, location: str, column: str, value) -> None:
    """Write ``df`` as the ``column=value`` partition of ``location``, replacing that partition only.

    A table without rows leaves an empty partition, so a rerun that finds nothing removes what was there before.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{location}/{column}={quote(str(value), safe=_PLAIN)}")


def read_partitioned(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All partitions written so far; an empty table when nothing was written yet.

    The optimizer knows that the empty table has no rows, and leaves out the joins with it.
    """
    try:
        return spark.read.schema(schema).option("basePath", location).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
