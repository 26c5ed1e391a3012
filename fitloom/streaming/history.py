"""Limit how much stream history is scanned when reprocessing late data."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort key for a user's messages.
EVENT_ORDER_COLUMNS = ("sent_at", "update_id")
OWN_HORIZONS, NAMED_USERS = 16, 2000


def build_late_data_filter(late_df: DataFrame) -> Column | None:
    """Build a filter on ``user_id`` and ``sent_at`` matching a superset of each user's rows since their ``horizon``.

    ``horizon`` is in microseconds. Returns ``None`` if there are no late rows. The filter uses only literals so that it
    is pushed down to the Parquet scan. Users with the earliest horizons get individual lower bounds, and the next group
    shares one bound through an IN list. This keeps a few very late rows from forcing a scan of every user's history.
    """
    horizons_df = late_df.groupBy("user_id").agg(F.min("horizon").alias("horizon"))
    earliest = horizons_df.orderBy("horizon", "user_id").take(NAMED_USERS + 1)
    groups = [[row] for row in earliest[:OWN_HORIZONS]] + [
        earliest[OWN_HORIZONS:NAMED_USERS]
    ]
    filters = [
        F.col("user_id").isin([row.user_id for row in rows])
        & _sent_since(rows[0].horizon)
        for rows in groups
        if rows
    ]
    return (
        reduce(
            operator.or_,
            filters + [_sent_since(row.horizon) for row in earliest[NAMED_USERS:]],
        )
        if earliest
        else None
    )


def _sent_since(horizon: int) -> Column:
    return F.col("sent_at") >= F.timestamp_micros(F.lit(horizon))
