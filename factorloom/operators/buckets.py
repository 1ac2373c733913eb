"""Store a large table bucketed by key, using a fraction of the space of its shuffle files.

A cached DataFrame retains its upstream shuffle files, so the data is stored twice. Sorted Parquet
is far smaller than either copy, and windows partitioned by the bucket key need no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from factorloom.operators.reuse import shuffle_cleanup
from factorloom.sources.files import Folder
from factorloom.sources.workspace import shared_folder

# Each write pass rescans the input, so the number of passes must not grow with the input size.
_MAX_TURNS = 4


@contextmanager
def bucketed(
    rows: DataFrame, key: str, order: str, buckets: int, read_later: bool = False
) -> Iterator[DataFrame]:
    """Write ``rows`` to a temporary bucketed table in the shared folder and yield that table.

    Buckets are written in passes, so only one pass's shuffle files exist at a time. The table is
    dropped on exit. If ``read_later`` is set, its files are kept until the application ends.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid4().hex}"
    folder = Folder(spark, shared_folder(spark))
    num_cores = spark.sparkContext.defaultParallelism
    writer = rows.limit(0).write.bucketBy(buckets, key).sortBy(key, order)
    try:
        writer.saveAsTable(
            table_name, "parquet", path=folder.child(table_name).uri, compression="zstd"
        )
        for bucket_ids in batched(
            range(buckets), math.ceil(buckets / num_cores / _MAX_TURNS) * num_cores
        ):
            in_bucket_range = pmod(F.hash(key), lit(buckets)).between(
                bucket_ids[0], bucket_ids[-1]
            )
            with shuffle_cleanup(spark):
                rows.where(in_bucket_range).write.insertInto(table_name)
        yield spark.table(table_name)
    finally:
        (folder.remove_own_at_exit if read_later else folder.remove_own)(table_name)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
