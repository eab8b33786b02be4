"""Planning results as files, one folder per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_site(df: DataFrame, path: str, *order: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by site and sorted by ``order``, nulls last, in place of earlier output.

    Returns what was written, with the columns of ``df`` in their order, also where there are no rows.
    """
    # The partition column leads, or the writer would sort by it anew and lose the order.
    (df.repartition("site_id").sortWithinPartitions("site_id", *[F.col(c).asc_nulls_last() for c in order])
     .write.mode("overwrite").partitionBy("site_id").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
