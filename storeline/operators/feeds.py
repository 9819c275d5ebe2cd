"""Request feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storeline.functions.status import status_key
from storeline.operators.changes import decide_status_updates
from storeline.operators.dedupe import first_copies
from storeline.operators.ids import id_bucket


def late_arrivals(requests: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Requests stamped earlier than some request that arrived (by request_id) before them.

    prior_max_ts is a running maximum over arrival order. Computed in two
    levels so no window runs without a partition: each id-range bucket's
    maximum, then the maximum of all earlier buckets (a small table), combined
    with the running maximum inside the bucket.
    """
    r = first_copies(requests).select("request_id", "request_ts").withColumn(
        "_bucket", id_bucket(F.col("request_id"), width))
    bucket_max = r.groupBy("_bucket").agg(F.max("request_ts").alias("_bmax"))
    earlier = bucket_max.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max("request_ts").over(
        Window.partitionBy("_bucket").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1))
    prior = r.join(earlier, "_bucket").withColumn("prior_max_ts", F.greatest("_before", within))
    return (prior.where(F.col("request_ts") < F.col("prior_max_ts"))
            .select("request_id", "request_ts", "prior_max_ts",
                    F.timestamp_diff("SECOND", F.col("request_ts"), F.col("prior_max_ts"))
                    .cast("long").alias("lateness_seconds")))


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT request_id, request_ts FROM order_requests),
m AS (SELECT request_id, request_ts,
             max(request_ts) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_ts FROM r)
SELECT request_id, request_ts, prior_max_ts,
       ((epoch_us(prior_max_ts) - epoch_us(request_ts)) // 1000000)::BIGINT AS lateness_seconds
FROM m WHERE request_ts < prior_max_ts
"""


def order_status_durations(status_updates: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Stays of orders in each status: how many, where they lead and how long they last.

    Only updates that take effect count, in the order they are stamped with. A
    repeated status goes on with the stay; a stay that never ended has no next
    status and no length.
    """
    at = Window.partitionBy("order_id").orderBy("request_ts", "request_id")
    updates = (decide_status_updates(status_updates, shop_orders).where("success")
               .select("order_id", "request_ts", "request_id", status_key(F.col("new_status")).alias("status")))
    begun = (updates.withColumn("_before", F.lag("status").over(at)).where(~F.col("status").eqNullSafe(F.col("_before"))))
    stays = begun.select("status", F.lead("status").over(at).alias("next_status"),
                         F.timestamp_diff("MICROSECOND", F.col("request_ts"), F.lead("request_ts").over(at)).alias("_us"))
    hour = 3_600_000_000
    return (stays.groupBy("status", "next_status")
            .agg(F.count(F.lit(1)).alias("stays"), (F.avg("_us") / hour).alias("mean_hours"),
                 (F.max("_us") / hour).alias("longest_hours")))


ORDER_STATUS_DURATIONS_SQL = """
WITH u AS (SELECT DISTINCT order_id, request_ts, request_id, lower(rtrim(new_status)) AS status FROM status_updates
           WHERE lower(rtrim(new_status)) IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
             AND order_id IN (SELECT order_id FROM shop_orders)),
b AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY request_ts, request_id) AS before FROM u),
s AS (SELECT status, lead(status) OVER w AS next_status, epoch_us(lead(request_ts) OVER w) - epoch_us(request_ts) AS us
      FROM b WHERE status IS DISTINCT FROM before WINDOW w AS (PARTITION BY order_id ORDER BY request_ts, request_id))
SELECT status, next_status, count(*)::BIGINT AS stays, avg(us) / 3600000000 AS mean_hours,
       max(us) / 3600000000 AS longest_hours
FROM s GROUP BY status, next_status
"""
