"""Usage, quality and client reports over the audit log.

Most reports count calls, where a call is the latest stored version of an
``(id, start_time)`` key (:func:`calls`). Each report first projects the few
columns it needs, so the version pick shuffles only those. Aggregations use
partial (map-side) aggregation; exact distinct counts are planned by Spark as
two-level aggregations, and the approximate reports use HyperLogLog++ and
Greenwald-Khanna sketches whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import dates, literals
from auditlake.operators import enrich, feed, lifecycle, rows
from auditlake.operators.sizing import broadcast_if_small

TOKEN_SUMS = ["prompt_tokens", "completion_tokens", "total_tokens", "cached_tokens", "reasoning_tokens"]
QUANTILES = (0.5, 0.95, 0.99)


def calls(log: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Latest version of each key, projected to ``cols`` (keys and end time kept)."""
    need = list(dict.fromkeys(["id", "start_time", "end_time", *cols]))
    return rows.latest_versions(log.select(*need), cols=need)


def _present(c: str) -> Column:
    """A value that is neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def _count_distinct_present(c: str) -> Column:
    return F.count_distinct(F.when(_present(c), F.col(c)))


def _first_last(col: str = "start_time") -> list[Column]:
    kept = F.when(_present(col), F.col(col))
    return [F.min(kept).alias("first_start"), F.max(kept).alias("last_start")]


def daily_usage_by_model(log: DataFrame) -> DataFrame:
    c = calls(log, ["model", *TOKEN_SUMS]).withColumn("day", dates.day_text(F.col("start_time")))
    return c.where(F.col("day").isNotNull()).groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("calls"), *[F.sum(t).cast("long").alias(t) for t in TOKEN_SUMS]
    )


def family_usage_daily(log: DataFrame) -> DataFrame:
    c = calls(log, ["model", "total_tokens", "finish_reason", "has_tool_calls"])
    c = c.withColumn("day", dates.day_text(F.col("start_time"))).where(F.col("day").isNotNull())
    c = c.withColumn("model_family", enrich.model_family(F.col("model")))
    return c.groupBy("day", "model_family").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.count_if(enrich.is_failed(F.col("finish_reason"))).alias("failed"),
        F.count_if(F.coalesce(F.col("has_tool_calls"), F.lit(False))).alias("with_tools"),
    )


def failure_rate_by_model(log: DataFrame) -> DataFrame:
    c = calls(log, ["model", "finish_reason"])
    agg = c.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(enrich.is_failed(F.col("finish_reason"))).alias("failed"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") / F.col("calls")).cast("double"))


def finish_reason_mix(log: DataFrame) -> DataFrame:
    c = calls(log, ["model", "finish_reason"]).withColumn("model_family", enrich.model_family(F.col("model")))
    agg = c.groupBy("model_family", "finish_reason").agg(F.count(F.lit(1)).alias("calls"))
    # The window runs over the aggregated (family, reason) pairs only.
    total = F.sum("calls").over(Window.partitionBy("model_family"))
    return agg.withColumn("share", (F.col("calls") / total).cast("double"))


def cache_efficiency_by_model(log: DataFrame) -> DataFrame:
    c = calls(log, ["model", "prompt_tokens", "cached_tokens"])
    agg = c.groupBy("model").agg(
        F.sum("prompt_tokens").cast("long").alias("prompt_tokens"),
        F.sum("cached_tokens").cast("long").alias("cached_tokens"),
    )
    ratio = F.when(F.col("prompt_tokens") != 0, F.col("cached_tokens") / F.col("prompt_tokens"))
    return agg.withColumn("cache_ratio", ratio.cast("double"))


def hourly_volume(log: DataFrame) -> DataFrame:
    c = calls(log, ["call_type"]).withColumn("hour", dates.hour_of(F.col("start_time")))
    return c.where(F.col("hour").isNotNull()).groupBy("hour", "call_type").agg(
        F.count(F.lit(1)).alias("calls")
    )


def message_count_histogram(log: DataFrame) -> DataFrame:
    c = calls(log, ["call_type", "message_count"])
    return c.groupBy("call_type", "message_count").agg(F.count(F.lit(1)).alias("calls"))


def top_devices_by_month(log: DataFrame, n: int = 10) -> DataFrame:
    c = calls(log, ["device_id", "total_tokens"]).withColumn("month", dates.month_text(F.col("start_time")))
    c = c.where(F.col("month").isNotNull() & _present("device_id"))
    per = c.groupBy("month", "device_id").agg(
        F.sum("total_tokens").cast("long").alias("total_tokens"), F.count(F.lit(1)).alias("calls")
    )
    w = Window.partitionBy("month").orderBy(F.col("total_tokens").desc(), F.col("device_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("month", F.col("rank").cast("int"), "device_id", "total_tokens", "calls")


def top_calls_per_day(log: DataFrame, n: int = 3) -> DataFrame:
    c = calls(log, ["model", "total_tokens"]).withColumn("day", dates.day_text(F.col("start_time")))
    c = c.where(F.col("day").isNotNull())
    w = Window.partitionBy("day").orderBy(
        F.col("total_tokens").desc(), F.col("id").asc(), F.col("start_time").asc()
    )
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "id", "start_time", "model", "total_tokens")


def _durations(log: DataFrame) -> DataFrame:
    c = calls(log, ["model"]).withColumn(
        "duration_ms", dates.duration_ms(F.col("start_time"), F.col("end_time"))
    )
    return c.where(F.col("duration_ms").isNotNull())


def _duration_percentiles(durations: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Per model its ``calls`` and, for each name, the smallest duration with at least that share of calls up to it.

    Equal durations are counted before the shuffle and the running count can spill, so a busy model needs little memory.
    """
    counts = durations.groupBy("model", "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    model = Window.partitionBy("model")
    placed = counts.withColumn("_upto", F.sum("n").over(model.orderBy("duration_ms"))).withColumn("_all", F.sum("n").over(model))
    found = [F.min(F.when(F.col("_upto") >= F.col("_all") * F.lit(Decimal(str(share))), F.col("duration_ms"))).alias(name)
             for name, share in shares.items()]
    return placed.groupBy("model").agg(F.sum("n").alias("calls"), *found)


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value with cumulative share >= p."""
    return _duration_percentiles(_durations(log), dict(zip(("p50_ms", "p95_ms", "p99_ms"), QUANTILES)))


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with rank error at most 1/accuracy of the count."""
    d = _durations(log)
    agg = d.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration_ms", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "model", "calls", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))]
    )


def approx_distinct_devices_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    c = calls(log, ["device_id"]).withColumn("day", dates.day_text(F.col("start_time")))
    c = c.where(F.col("day").isNotNull())
    return c.groupBy("day").agg(
        F.approx_count_distinct(F.when(_present("device_id"), F.col("device_id")), rsd).alias("devices"),
        F.count(F.lit(1)).alias("calls"),
    )


def approx_distinct_sessions_by_model(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    c = calls(log, ["model", "session_id"])
    return c.groupBy("model").agg(
        F.approx_count_distinct(F.when(_present("session_id"), F.col("session_id")), rsd).alias("sessions"),
        F.count(F.lit(1)).alias("calls"),
    )


def source_ip_summary(log: DataFrame) -> DataFrame:
    c = calls(log, ["source_ip", "device_id"]).where(F.col("source_ip") != "")
    return c.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("calls"), _count_distinct_present("device_id").alias("devices"),
        *_first_last(),
    )


def payload_sizes_by_model(log: DataFrame) -> DataFrame:
    # Only the lengths travel through the version pick, never the texts.
    sized = log.select(
        "id", "start_time", "end_time", "model",
        F.length("raw_messages").cast("long").alias("m"),
        F.length("raw_response").cast("long").alias("r"),
        (F.length("raw_messages") + F.length("raw_response") + F.length("raw_metadata")
         + F.length("raw_model_parameters")).cast("long").alias("all"),
    )
    c = rows.latest_versions(sized, cols=["id", "start_time", "end_time", "model", "m", "r", "all"])
    return c.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.max("m").alias("max_messages_chars"),
        F.avg("m").cast("double").alias("avg_messages_chars"),
        F.max("r").alias("max_response_chars"),
        F.sum("all").cast("long").alias("raw_chars"),
    )


def device_activity(log: DataFrame) -> DataFrame:
    c = calls(log, ["device_id", "session_id", "model", "total_tokens"]).where(_present("device_id"))
    return c.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("calls"),
        _count_distinct_present("session_id").alias("sessions"),
        *_first_last(),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.count_distinct("model").alias("models"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    c = calls(log, ["session_id", "device_id", "total_tokens", "has_tool_calls", "message_count"])
    c = c.where(_present("session_id"))
    agg = c.groupBy("session_id", "device_id").agg(
        F.count(F.lit(1)).alias("calls"),
        *_first_last(),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.count_if(F.coalesce(F.col("has_tool_calls"), F.lit(False))).alias("tool_calls"),
        F.max("message_count").cast("int").alias("max_messages"),
    )
    micros = dates.micros_between(dates.parse_timestamp(F.col("first_start")), dates.parse_timestamp(F.col("last_start")))
    return agg.withColumn("span_seconds", dates.div_toward_zero(micros, 1_000_000)).select(
        "session_id", "device_id", "calls", "first_start", "last_start", "span_seconds",
        "total_tokens", "tool_calls", "max_messages",
    )


def tool_usage_ranking(log: DataFrame) -> DataFrame:
    c = calls(log, ["tool_names", "session_id", "device_id"])
    per_call = c.select(F.explode(F.array_distinct("tool_names")).alias("tool"), "session_id", "device_id")
    agg = per_call.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        _count_distinct_present("session_id").alias("sessions"),
        _count_distinct_present("device_id").alias("devices"),
    )
    placed = rows.global_positions(agg, [F.col("calls").desc(), F.col("tool").asc()], name="_pos")
    return placed.select("tool", "calls", "sessions", "devices", (F.col("_pos") + 1).cast("int").alias("rank"))


def tool_failure_rate(log: DataFrame) -> DataFrame:
    """Per tool: calls that used it, and how many of them ended in ``error`` or ``max_tokens``.

    A call counts once for each distinct tool it used. The explode runs on
    the projected latest versions, and the counts are combined map-side, so a
    tool used by a large share of the calls is reduced in every task.
    """
    c = calls(log, ["tool_names", "finish_reason"])
    per_tool = c.select(F.explode(F.array_distinct("tool_names")).alias("tool"), "finish_reason")
    reason = F.col("finish_reason")
    agg = per_tool.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(reason == "error").alias("errors"),
        F.count_if(reason == "max_tokens").alias("max_tokens"),
        F.count_if(enrich.is_failed(reason)).alias("failed"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") / F.col("calls")).cast("double"))


def usage_by_team(log: DataFrame, device_teams: DataFrame) -> DataFrame:
    c = calls(log, ["device_id", "total_tokens"]).withColumn("month", dates.month_text(F.col("start_time")))
    c = c.where(F.col("month").isNotNull())
    with_team = enrich.assign_teams(c, device_teams)
    return with_team.groupBy("team_id", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        _count_distinct_present("device_id").alias("devices"),
    )


def model_usage(log: DataFrame) -> DataFrame:
    """Stored rows per distinct model value (repeats included)."""
    return log.groupBy("model").agg(F.count(F.lit(1)).alias("calls"))


def model_labels(log: DataFrame) -> DataFrame:
    return enrich.with_model_labels(model_usage(log)).select("model", "model_family", "model_label", "calls")


def status_flags(log: DataFrame) -> DataFrame:
    agg = log.groupBy("finish_reason").agg(F.count(F.lit(1)).alias("calls"))
    return enrich.with_status_flags(agg).select("finish_reason", "is_failed", "is_clean_stop", "calls")


def unresolved_models(log: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Requested names that reach no backend, with their use."""
    kept = F.when(_present("start_time"), F.col("start_time"))
    usage = log.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"), F.min(kept).alias("first_seen"), F.max(kept).alias("last_seen")
    )
    resolved = enrich.resolve_models(usage, catalog, aliases)
    return resolved.where(F.col("provider").isNull()).select("model", "calls", "first_seen", "last_seen")


def latency_outliers(log: DataFrame, p: float = 0.95) -> DataFrame:
    """Calls slower than their model's exact ``p`` percentile duration, slowest first per model.

    The per-model threshold table has one row per model, so it is joined
    back by broadcast after a size check.
    """
    from auditlake.operators.sizing import broadcast_if_small

    d = _durations(log)
    thresholds = _duration_percentiles(d, {"threshold_ms": p}).drop("calls")
    slow = d.join(broadcast_if_small(thresholds), "model").where(F.col("duration_ms") > F.col("threshold_ms"))
    return slow.select("id", "start_time", "end_time", "model", "duration_ms", "threshold_ms")


def client_agents(log: DataFrame) -> DataFrame:
    """Calls, tokens, devices and models per client ``user-agent`` (latest versions)."""
    from auditlake.operators import extract

    c = calls(log, ["raw_metadata", "device_id", "model", "total_tokens"])
    agents = extract.extract_user_agent(c, col="raw_metadata")
    return agents.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        _count_distinct_present("device_id").alias("devices"),
        F.count_distinct("model").alias("models"),
    )


# Spend values are summed exactly as decimals with this scale.
SPEND_TYPE = "decimal(38,12)"


def team_spend_by_month(changes: DataFrame, device_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """Spend of the current calls per team and start month, against the team's budget.

    A call is the current item of its key in the keyed table: the last event
    by ``seq`` wins and a ``REMOVE`` deletes it (as in the snapshot merge).
    Its spend is the ``N`` value of the ``spend`` attribute; calls without a
    readable one are counted but not priced. The team is the device's
    assignment in force at the start time (NULL when there is none), and
    ``budget_share`` is spend over ``max_budget`` (NULL for an unlimited or
    zero budget). Only the metadata text of the winning version is decoded.
    """
    events = lifecycle.change_events(
        changes,
        feed.attribute_text("metadata").alias("metadata"),
        F.col("new_image")["spend"]["N"].try_cast(SPEND_TYPE).alias("spend"),
    )
    cols = ["id", "start_time", "last_event", "metadata", "spend"]
    current = rows.latest_versions(events.select("last_seq", *cols), keys=("id", "start_time"),
                                   order=("last_seq",), cols=cols)
    current = current.where(F.col("last_event").isin(*feed.UPSERT_EVENTS))
    dated = current.withColumn("month", dates.month_text(F.col("start_time"))).where(F.col("month").isNotNull())
    with_device = dated.withColumn("device_id", literals.decode_client(F.col("metadata"))["device_id"])
    with_team = enrich.assign_teams(with_device.drop("metadata"), device_teams)
    per = with_team.groupBy("team_id", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("spend").alias("priced_calls"),
        F.sum("spend").alias("_spend"),
    )
    budgets = teams.select(F.col("team_id").alias("_team"), "max_budget")
    joined = per.join(broadcast_if_small(budgets), F.col("team_id") == F.col("_team"), "left")
    spend = F.col("_spend").cast("double")
    share = F.when(F.col("max_budget") > 0, spend / F.col("max_budget"))
    return joined.select("team_id", "month", "calls", "priced_calls", spend.alias("spend"),
                         "max_budget", share.alias("budget_share"))
