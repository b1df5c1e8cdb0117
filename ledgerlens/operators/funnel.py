"""How far users get along a sequence of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_STEPS = ("signup", "view", "click", "purchase")


def event_funnel(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, within_hours: int = 24) -> DataFrame:
    """Users who reach each step: ``step`` (from 1), ``event_type``, ``n_users``.

    ``events`` has ``user_id``, ``ts`` (without time zone) and ``event_type``;
    rows with a null in one of them are ignored. A user reaches step k with
    events of steps 1 to k, each later than the one before and the last at
    most ``within_hours`` after the first. Other events may lie between, and
    any first event may be the start. Every step has a row.

    Each event remembers the latest start that leads to it, which leaves most
    time for what follows. Time is cut into spans of the limit, and an event
    also counts in the span before its own: a sequence lies within the span of
    its start and the next. So the events of one busy user are spread over
    tasks, and each is sorted twice at most.
    """
    limit = within_hours * 3_600_000_000
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ts)")
    known = events.where(F.col("event_type").isin(*steps)).select("user_id", "event_type", at.alias("at")).where("user_id is not null and at is not null")
    span = F.floor(F.col("at") / limit)
    rows = known.select("*", span.alias("own"), F.explode(F.array(span, span - 1)).alias("span"))

    earlier = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.when((F.col("event_type") == steps[0]) & (F.col("own") == F.col("span")), F.col("at")))
    reached = F.when(F.col("start").isNotNull(), 1)
    for number, step in enumerate(steps[1:], 2):
        latest = F.max("start" if number == 2 else f"start_{number - 1}").over(earlier)
        rows = rows.withColumn("latest", latest).withColumn(
            f"start_{number}", F.when((F.col("event_type") == step) & (F.col("at") - F.col("latest") <= limit), F.col("latest")))
        reached = F.when(F.col(f"start_{number}").isNotNull(), number).otherwise(reached)
    users = rows.groupBy("user_id").agg(F.max(reached).alias("reached"))
    counts = users.agg(*[F.count_if(F.col("reached") >= k).alias(f"n_{k}") for k in range(1, len(steps) + 1)])
    table = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(s).alias("event_type"), F.col(f"n_{k}").alias("n_users")) for k, s in enumerate(steps, 1)])
    return counts.select(F.inline(table))
