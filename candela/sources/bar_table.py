"""Clean bars as a bucketed table of the warehouse.

Reading bars from files, every series operator first shuffles them by symbol.
A table that is stored in buckets of whole symbols needs that once, when it is
written: windows and aggregates by symbol, and joins of two such tables, then
read it without an exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETS = 64


def write_bar_table(bars: DataFrame, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Stores ``bars`` as the new table ``name``, one sorted file for each bucket; returns the table.

    Take more ``buckets`` for more data: one bucket is what one task reads.
    """
    (bars.repartition(buckets, "symbol").sortWithinPartitions("symbol", "date")
     .write.bucketBy(buckets, "symbol").sortBy("symbol", "date").saveAsTable(name))
    return bars.sparkSession.table(name)
