"""Dropping the exact repeats that feeds deliver.

Copies share every value, so deduplicating on (grouping key, id) equals
deduplicating on the id alone. Clustering by the key a later join or
aggregate needs lets the deduplication reuse that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Order lines that a task holds at a time, and from how many lines on tasks are counted out.
TASK_LINES = 250_000
MANY_LINES = 4 * TASK_LINES


def deal_lines(order_items: DataFrame, key: str, task_lines: int = TASK_LINES,
               many_lines: int = MANY_LINES) -> DataFrame:
    """order_items hash-partitioned by ``key``, into more tasks the more lines there are.

    Spark merges small shuffle partitions until each core has one, so a task's
    sorts and hash tables would grow with the table. A fixed number of tasks
    is left as it is. Few lines are left to Spark.
    """
    lines = order_items.count()
    if lines < many_lines:
        return order_items.repartition(key)
    return _into_tasks(order_items, key, lines, task_lines)


def _into_tasks(rows: DataFrame, key: str, counted: int, task_lines: int) -> DataFrame:
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-counted // task_lines)), key)


def deal_for_join(rows: DataFrame, stored: DataFrame, key: str, task_lines: int = TASK_LINES,
                  many_lines: int = MANY_LINES) -> DataFrame:
    """``rows`` dealt by ``key`` into as many tasks as a join needs that sorts the table ``stored``.

    Beside a small table ``rows`` stay as they are, so Spark can still broadcast either side.
    """
    counted = stored.count()
    return rows if counted < many_lines else _into_tasks(rows, key, counted, task_lines)


def distinct_lines(order_items: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """order_items with exact repeats once.

    ``cluster_by="order_id"`` hash-partitions by order first, so a following
    join or aggregate on order_id needs no second exchange. Order ids are not
    skewed (an order has at most a few hundred lines). Without it the
    shuffle is on order_item_id, which is unique and never skewed; use that
    before aggregating by product, whose hot keys would skew an exchange
    that runs before partial aggregation.
    """
    if cluster_by:
        return deal_lines(order_items, cluster_by).dropDuplicates([cluster_by, "order_item_id"])
    return order_items.dropDuplicates(["order_item_id"])


def first_copies(feed: DataFrame, key: str = "request_id") -> DataFrame:
    """A request feed with each delivered-twice request once."""
    return feed.dropDuplicates([key])
