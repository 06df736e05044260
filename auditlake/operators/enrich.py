"""Derived columns and dimension lookups over the log.

Display values of the search screen (model badge, status colouring, cached
share, report formatting) are computed here over whole tables, and the
log's requested model names are resolved against the gateway configuration
(model catalog, aliases, team allow-lists). Dimensions are broadcast only
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import dates
from auditlake.operators.sizing import broadcast_if_small

# Model families, checked in this order against the lower-cased model name.
MODEL_FAMILIES = ["opus", "sonnet", "haiku", "gpt", "gemini"]
OTHER_FAMILY = "other"
FAILED_REASONS = ["max_tokens", "error"]
CLEAN_STOP = "stop"
DASH = "—"
EMPTY_TEXT = "(empty)"


def model_family(model: Column) -> Column:
    lowered = F.lower(F.coalesce(model, F.lit("")))
    expr = F.lit(OTHER_FAMILY)
    for family in reversed(MODEL_FAMILIES):
        expr = F.when(lowered.contains(family), F.lit(family)).otherwise(expr)
    return expr


def model_label(model: Column) -> Column:
    """Text after the last '.', cut before the first '-v'; the whole name when that is ''."""
    label = F.substring_index(F.substring_index(model, ".", -1), "-v", 1)
    return F.when(label == "", model).otherwise(label)


def with_model_labels(df: DataFrame, col: str = "model") -> DataFrame:
    return df.withColumn("model_family", model_family(F.col(col))).withColumn(
        "model_label", model_label(F.col(col))
    )


def is_failed(reason: Column) -> Column:
    return F.coalesce(reason.isin(*FAILED_REASONS), F.lit(False))


def with_status_flags(df: DataFrame, col: str = "finish_reason") -> DataFrame:
    """``is_failed`` (max_tokens or error) and ``is_clean_stop`` (stop), case-sensitive."""
    return df.withColumn("is_failed", is_failed(F.col(col))).withColumn(
        "is_clean_stop", F.coalesce(F.col(col) == CLEAN_STOP, F.lit(False))
    )


def cache_tenths(cached: Column, prompt: Column) -> Column:
    """Cached share of the prompt in tenths of a percent, rounded half up, exactly.

    ``(cached * 2000 + prompt) div (2 * prompt)``; 0 when there are no prompt
    tokens. Decimal arithmetic keeps large counts from overflowing.
    """
    c, p = cached.cast("decimal(38,0)"), prompt.cast("decimal(38,0)")
    num = c * 2000 + p
    den = p * 2
    quotient = (num - num % den) / den
    return F.when(prompt > 0, quotient.cast("long")).otherwise(F.lit(0).cast("long"))


def cache_pct(cached: Column, prompt: Column) -> Column:
    """``100 * cached / prompt`` with one decimal, half up; not capped at 100."""
    return (cache_tenths(cached, prompt) / 10.0).cast("double")


def with_cache_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("cache_pct", cache_pct(F.col("cached_tokens"), F.col("prompt_tokens")))


def grouped(n: Column) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(n, 0)


def _dash(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(DASH))


def _or_empty(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(EMPTY_TEXT))


def detail_view(df: DataFrame) -> DataFrame:
    """Report values of a call: short time, grouped tokens, cached share, placeholders."""
    tenths = cache_tenths(F.col("cached_tokens"), F.col("prompt_tokens"))
    pct = F.when(F.col("prompt_tokens") > 0, F.format_string("%.1f", tenths / 10.0)).otherwise(F.lit("0"))
    return df.select(
        "id", "start_time", "end_time",
        F.substring("start_time", 1, 19).alias("time"),
        F.concat_ws(" / ", grouped(F.col("prompt_tokens")), grouped(F.col("completion_tokens")),
                    grouped(F.col("total_tokens"))).alias("tokens"),
        F.concat(grouped(F.col("cached_tokens")), F.lit(" ("), pct, F.lit("%)")).alias("cached"),
        _dash(F.col("session_id")).alias("session"),
        _dash(F.col("device_id")).alias("device"),
        _dash(F.col("source_ip")).alias("ip"),
        _or_empty(F.col("user_message_preview")).alias("user_text"),
        _or_empty(F.col("response_preview")).alias("response_text"),
    )


def explode_tools(df: DataFrame, keep=("id", "start_time", "end_time")) -> DataFrame:
    """One row per call and tool with its 0-based position; no tools gives one NULL row."""
    return df.select(*keep, F.posexplode_outer("tool_names").alias("position", "tool")).select(
        *keep, F.col("position").cast("int"), "tool"
    )


def with_duration(df: DataFrame) -> DataFrame:
    """``duration_ms`` from the start and end time texts; NULL when either does not parse."""
    return df.withColumn("duration_ms", dates.duration_ms(F.col("start_time"), F.col("end_time")))


def split_target(target: Column) -> tuple[Column, Column]:
    """``provider/model-id`` split at the first '/'."""
    slash = F.instr(target, "/")
    provider = F.when(slash > 0, F.substring_index(target, "/", 1)).otherwise(target)
    model_id = F.when(slash > 0, F.substr(target, slash + 1))
    return provider, model_id


def resolve_models(models: DataFrame, catalog: DataFrame, aliases: DataFrame,
                   col: str = "model") -> DataFrame:
    """Resolve requested names: the catalog name itself, else its alias target.

    Adds ``resolved_name``, ``via_alias``, ``provider`` and ``model_id``; a name
    with several backends gives one row per distinct backend, an unknown name
    (or an alias to a missing name) one row with NULL provider and model id.
    """
    backends = catalog.select("model_name", "target").dropDuplicates()
    provider, model_id = split_target(F.col("target"))
    backends = backends.select(
        F.col("model_name").alias("_resolved"), provider.alias("provider"), model_id.alias("model_id")
    )
    names = catalog.select(F.col("model_name").alias("_direct")).distinct()
    alias_map = aliases.select(F.col("alias").alias("_alias"), F.col("model_name").alias("_alias_to"))
    step = models.join(broadcast_if_small(names), F.col(col) == F.col("_direct"), "left").join(
        broadcast_if_small(alias_map), F.col(col) == F.col("_alias"), "left"
    )
    step = step.withColumn(
        "resolved_name", F.when(F.col("_direct").isNotNull(), F.col("_direct")).otherwise(F.col("_alias_to"))
    ).withColumn(
        "via_alias",
        F.when(F.col("_direct").isNotNull(), F.lit(False)).when(F.col("_alias").isNotNull(), F.lit(True)),
    ).drop("_direct", "_alias", "_alias_to")
    return step.join(broadcast_if_small(backends), F.col("resolved_name") == F.col("_resolved"), "left").drop(
        "_resolved"
    )


def team_intervals(device_teams: DataFrame) -> DataFrame:
    """Assignments as validity intervals ``[assigned_at, next_at)`` per device.

    A later assignment of the same device ends the earlier one; rows with an
    equal ``assigned_at`` are ordered by team id so exactly one of them holds.
    """
    w = Window.partitionBy("device_id").orderBy("assigned_at", "team_id")
    return device_teams.where(F.col("device_id").isNotNull() & F.col("assigned_at").isNotNull()).select(
        "device_id", "team_id", "assigned_at",
        F.lead("assigned_at").over(w).alias("next_at"),
    )


def assign_teams(calls: DataFrame, device_teams: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``team_id``: the device's assignment in force at the call's start time.

    An as-of join expressed as an equi-join on ``device_id`` with an interval
    condition, so each call meets at most one assignment and nothing needs
    regrouping. Calls without a device, an unparsable start time or an
    assignment get NULL. A device with very many calls is split by adaptive
    skew-join handling, or the assignments are broadcast when small.
    """
    ts = at if at is not None else dates.parse_timestamp(F.col("start_time"))
    intervals = team_intervals(device_teams).select(
        F.col("device_id").alias("_dev"), F.col("team_id"), "assigned_at", "next_at"
    )
    keyed = calls.withColumn("_ts", ts)
    cond = (
        (F.col("device_id") == F.col("_dev"))
        & (F.col("_ts") >= F.col("assigned_at"))
        & (F.col("next_at").isNull() | (F.col("_ts") < F.col("next_at")))
    )
    joined = keyed.join(broadcast_if_small(intervals), cond, "left")
    return joined.drop("_dev", "_ts", "assigned_at", "next_at")


def team_access(calls: DataFrame, teams: DataFrame) -> DataFrame:
    """``allowed``: the team's list is empty or holds the requested name exactly.

    Checked before alias resolution, so an alias whose target alone is listed
    is denied. NULL when the team is not configured.
    """
    t = teams.select(F.col("team_id").alias("_team"), F.col("models").alias("_models"))
    joined = calls.join(broadcast_if_small(t), F.col("team_id") == F.col("_team"), "left")
    allowed = F.when(F.col("_team").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.size("_models") == 0) | F.array_contains("_models", F.col("model"))
    )
    return joined.withColumn("allowed", allowed).drop("_team", "_models")


def allowlist_gaps(teams: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names of the full configured list (models and aliases) each restricted team lacks.

    The configured names become one array, read as a scalar subquery, and are
    compared with every team's list.
    """
    names = catalog.select(F.col("model_name").alias("name")).union(aliases.select("alias"))
    configured = names.agg(F.sort_array(F.collect_set("name")))
    restricted = teams.where(F.size("models") > 0).withColumn("_configured", configured.scalar())
    missing = F.explode(F.array_except("_configured", "models"))
    return restricted.select("team_id", "team_alias", missing.alias("missing_name"))
