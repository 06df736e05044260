"""Reports over the requests that clients sent to the gateway, retries included.

Copies of a request share its ``attempt_id`` and count once. One session or team
may send a large share of all requests, so its requests are first reduced per hour
and only those results are put in order over the whole session or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import literals
from auditlake.operators import enrich
from auditlake.operators.sizing import broadcast_if_small

# Seconds after which the same request counts as a new one instead of a retry.
RETRY_GAP_SECONDS = 300


def _present(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) != ""


def _time_text(length: int) -> Column:
    """The first characters of ``received_at`` as text: 7 for the month, 13 for the hour."""
    return F.substring(F.col("received_at").cast("string"), 1, length)


def _joined_loops(loops: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Loops of equal ``keys`` joined where the next begins at most ``gap_seconds`` after the one before ends."""
    in_order = Window.partitionBy(*keys).orderBy("first_at", "first_attempt_id")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last_at").over(in_order), F.col("first_at"))
    marked = loops.withColumn("_new", (pause > gap_seconds * 1_000_000).cast("int"))
    numbered = marked.withColumn("_loop", F.sum(F.coalesce("_new", F.lit(0))).over(in_order))
    return numbered.groupBy(*keys, "_loop").agg(
        F.min(F.struct("first_at", "first_attempt_id")).alias("_first"), F.max("last_at").alias("last_at"),
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"),
    ).select(*keys, "_first.*", "last_at", "attempts", "failed")


def session_replays(requests: DataFrame, gap_seconds: int = RETRY_GAP_SECONDS) -> DataFrame:
    """Retry loops: the same messages sent again in a session, each within ``gap_seconds`` of the time before.

    One row per loop of two or more requests. ``failed`` counts those without a
    status or with one from 400 on; ``user_text`` is the last user text. Requests
    without a session or messages are left out.
    """
    sent = requests.where(_present("session_id") & _present("messages"))
    single = sent.select(
        "session_id", F.sha2("messages", 256).alias("_messages"), _time_text(13).alias("_hour"),
        F.col("received_at").alias("first_at"), F.col("attempt_id").alias("first_attempt_id"),
        F.col("received_at").alias("last_at"), F.lit(1).cast("long").alias("attempts"),
        F.coalesce(F.col("status_code") >= 400, F.lit(True)).cast("long").alias("failed"),
    ).dropDuplicates(["first_attempt_id"])
    hourly = _joined_loops(single, ["session_id", "_messages", "_hour"], gap_seconds)
    loops = _joined_loops(hourly, ["session_id", "_messages"], gap_seconds).where(F.col("attempts") > 1)
    texts = sent.select(F.col("attempt_id").alias("first_attempt_id"), "messages")
    # Loops are few and short, so they go to the texts instead of the other way round.
    with_text = broadcast_if_small(loops.checkpoint()).join(texts, "first_attempt_id").dropDuplicates(["first_attempt_id"])
    return with_text.select("first_attempt_id", "session_id", "first_at", "last_at", "attempts", "failed",
                            literals.decode_messages(F.col("messages"))["user_message_preview"].alias("user_text"))


def team_budget_overruns(requests: DataFrame, device_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team and month: spend, when it first exceeded the team's budget, and the requests and spend after that.

    A request belongs to the team its device was assigned to at that time. Teams
    without a budget and requests without a team have no rows.
    """
    once = requests.where(_present("device_id")).select(
        "attempt_id", "received_at", "device_id", F.coalesce("spend_micros", F.lit(0)).alias("spend"),
    ).dropDuplicates(["attempt_id"])
    # An endless budget becomes the largest amount that a running sum can reach.
    micros = F.least(F.round(F.col("max_budget") * 1_000_000), F.lit(9e18)).cast("long")
    budgets = teams.where(F.col("max_budget").isNotNull() & ~F.isnan("max_budget")).select("team_id", micros.alias("budget"))
    month, hour = ["team_id", "month"], ["team_id", "month", "hour"]
    spent = enrich.assign_teams(once, device_teams, at=F.col("received_at")).join(budgets, "team_id").select(
        "team_id", _time_text(7).alias("month"), _time_text(13).alias("hour"), "received_at", "attempt_id", "spend", "budget")

    earlier = Window.partitionBy(*month).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = spent.groupBy(*hour).agg(F.sum("spend").alias("_spend"), F.count(F.lit(1)).alias("_requests")).select(
        *hour, F.coalesce(F.sum("_spend").over(earlier), F.lit(0)).alias("_spend_before"),
        F.coalesce(F.sum("_requests").over(earlier), F.lit(0)).alias("_requests_before"))
    upto = Window.partitionBy(*hour).orderBy("received_at", "attempt_id").rowsBetween(Window.unboundedPreceding, 0)
    running = spent.withColumn("_spend", F.sum("spend").over(upto)).withColumn("_requests", F.count(F.lit(1)).over(upto))
    placed = running.join(hours, hour).withColumn("_spend", F.col("_spend") + F.col("_spend_before")).withColumn(
        "_requests", F.col("_requests") + F.col("_requests_before"))
    crossing = F.when(F.col("_spend") > F.col("budget"), F.struct("received_at", "attempt_id", "_spend", "_requests"))
    total = placed.groupBy(*month).agg(
        F.sum("spend").alias("spend_micros"), F.count(F.lit(1)).alias("_all"), F.min(crossing).alias("_over"))
    return total.select(
        *month, "spend_micros", F.col("_over.received_at").alias("exceeded_at"),
        F.coalesce(F.col("_all") - F.col("_over._requests"), F.lit(0)).alias("late_requests"),
        F.coalesce(F.col("spend_micros") - F.col("_over._spend"), F.lit(0)).alias("late_spend_micros"),
    )


def model_outages(requests: DataFrame) -> DataFrame:
    """Per model: runs of failed requests, of at least two sessions, with no success between them.

    A request fails without a status, with 408, 429 or one from 500 on. Others
    from 400 on are the client's own errors and don't count. All requests
    between two successes have the same number of successes before them, and so has the one that ends
    the outage. Successes are counted per hour first, so that a busy model is never put in order as a whole.
    """
    once = requests.select("attempt_id", "received_at", "model", "session_id", "status_code").dropDuplicates(["attempt_id"])
    down = F.coalesce(F.col("status_code").isin(408, 429) | (F.col("status_code") >= 500), F.lit(True))
    judged = once.withColumn("down", down).where("down or status_code < 400").withColumn("hour", _time_text(13))
    successes = F.count_if(~F.col("down"))
    earlier = Window.partitionBy("model").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = judged.groupBy("model", "hour").agg(successes.alias("_successes")).select(
        "model", "hour", F.coalesce(F.sum("_successes").over(earlier), F.lit(0)).alias("_before"))
    in_hour = Window.partitionBy("model", "hour").orderBy("received_at", "attempt_id").rowsBetween(Window.unboundedPreceding, -1)
    stretches = judged.withColumn("_successes", successes.over(in_hour)).join(hours, ["model", "hour"]).withColumn(
        "_stretch", F.col("_before") + F.col("_successes"))
    failed = F.when(F.col("down"), F.struct("received_at", "attempt_id"))
    return stretches.groupBy("model", "_stretch").agg(
        F.min(failed).alias("_first"), F.max(failed).alias("_last"), F.min(F.when(~F.col("down"), F.col("received_at"))).alias("recovered_at"),
        F.count_if("down").alias("failed"), F.count_distinct(F.when(F.col("down") & _present("session_id"), F.col("session_id"))).alias("sessions"),
    ).where("sessions > 1").select(
        F.col("_first.attempt_id").alias("first_attempt_id"), "model", F.col("_first.received_at").alias("first_at"),
        F.col("_last.received_at").alias("last_at"), "recovered_at", "failed", "sessions")
