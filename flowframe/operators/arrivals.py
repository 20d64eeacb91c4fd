"""When something happens in a stream that is read row by row.

Rows are read in the order of an id and carry times that are out of order.  Many
rules depend on the latest time read so far (the watermark).  These operators find
for any number of thresholds the very row that passes them, so results are those
of reading one row after another, however the rows are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowframe.operators.scan import Running, adaptive_segment, keyed_scan

#: Stands for "before the first row of this batch".
EARLIER = -(1 << 63)


def first_to_reach(waiting: DataFrame, threshold: Column, rows: DataFrame, row_id: str, time: Column, reached_before: Column | None = None,
                   beyond: bool = False, into: str = "reached_by") -> DataFrame:
    """Add to ``waiting`` the smallest ``row_id`` of the rows whose ``time`` is at least the threshold, null if there is none.

    With ``beyond``, the time must be greater than the threshold.  ``time`` and the
    threshold are whole numbers.  Where the condition ``reached_before`` holds, an
    earlier batch has passed the threshold, and the result is :data:`EARLIER`.
    """
    marks = rows.select(time.alias("__value"), F.lit(0 if beyond else 2).alias("__kind"), F.col(row_id).alias("__mark"))
    both = waiting.withColumns({"__value": threshold, "__kind": F.lit(1)}).unionByName(marks, allowMissingColumns=True)
    # From the highest value down, the smallest id so far is the first row that reaches a threshold.
    found = keyed_scan(both, [], ["__value", "__kind"], adaptive_segment(both, [], F.col("__value")),
                       running={into: Running("min", F.col("__mark"))}, descending=True)
    found = found.where("__kind = 1").drop("__value", "__kind", "__mark")
    return found if reached_before is None else found.withColumn(into, F.when(reached_before, F.lit(EARLIER)).otherwise(F.col(into)))
