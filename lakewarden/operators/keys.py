"""Dense 64-bit ids in a fixed order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order columns, the
result is stored so the partition boundaries cannot change on a retry,
each partition's size is counted, and every row gets
``start + offset(partition) + position within partition``. Only one number per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_ids(
    df: DataFrame,
    order: list[Column],
    start: int | Column = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``id_col`` numbering its rows ``start + 1, start + 2, ...`` in
    ``order``. The order must be total (break ties in the columns given) for
    the ids to be reproducible.

    ``start`` may be a literal or a one-value Column.
    """
    spark = df.sparkSession
    from lakewarden.sources.tables import materialize

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ordered",
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, acc = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = acc
        acc += row["_n"]
    offset_col = F.lit(0).cast("long")
    if offsets:
        pairs = []
        for pid, off in offsets.items():
            pairs += [F.lit(pid), F.lit(off).cast("long")]
        offset_col = F.element_at(F.create_map(*pairs), F.col("_pid"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return ranged.withColumn(id_col, (start_col.cast("long") + offset_col + position + 1)).drop("_pid", "_mid")
