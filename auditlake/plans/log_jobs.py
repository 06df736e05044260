"""Jobs over the stored audit log: search, lookup, reports, migration and retention.

The stored log of the earlier writer files some rows under another day than
their start time, so searches over it never prune by folder; they push the
``start_time`` bounds into the scan instead. Searches over a migrated or
freshly ingested log may pass ``prune_partitions=True``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import dates, transcripts
from auditlake.operators import (
    calls, enrich, erasure, feed, ingest, keyword_index, layout, lifecycle, reports, requests, rows, saved_searches, search, threads,
)
from auditlake.operators.drift import extraction_drift
from auditlake.plans.workspace import Tables, work_dir
from auditlake.sources import tables
from auditlake.sources.schemas import LOG_COLUMNS, PARTITION_COLUMNS

# The flagship question: the newest calls of two weeks that used a tool and
# at least 1,000 tokens.
FLAGSHIP = search.SearchRequest(
    start_date="2026-02-02", end_date="2026-02-16", has_tool_calls=True, min_total_tokens=1000, page_size=50
)
MONTH_KEYWORD = search.SearchRequest(start_date="2026-03-01", end_date="2026-04-01", keyword="Don't",
                                     page_size=200)
MARCH = search.SearchRequest(start_date="2026-03-01", end_date="2026-04-01", page_size=50)
MARCH_CURSOR = ("2026-03-20 12:00:00.000000", "chatcmpl-")
FEBRUARY = search.SearchRequest(start_date="2026-02-01", end_date="2026-03-01", page_size=200)
LOOKUP_ID = "chatcmpl-00000120-0000-0000-4eb9-07e5dfc58158"
LEAVING_TEAM = "3f1c9a70-0d4e-4b7a-9c1e-5a7b2d0c0007"
RETENTION_AS_OF = "2026-04-15"
SHARED_RUNNER = search.SearchRequest(start_date="2026-01-01", end_date="2026-05-01", device_id="ci-runner-shared-0001", page_size=200)
LAST_WEEK = search.SearchRequest.last_week(_dt.date(2026, 4, 4))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).audit_log()


def search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship search page over the stored log."""
    return search.search(_log(spark, data_dir), FLAGSHIP)


def keyword_search_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive keyword search over March, newest first."""
    return search.search(_log(spark, data_dir), MONTH_KEYWORD)


def latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest calls of the whole log; the requested size 9999 is capped to 200."""
    return search.newest_first(search.list_view(_log(spark, data_dir)), 9999)


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The March page that follows a cursor."""
    return search.next_page(_log(spark, data_dir), MARCH, MARCH_CURSOR)


def all_pages_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 200-row page of the February result, in order."""
    return search.all_pages(_log(spark, data_dir), FEBRUARY)


def lookup_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full stored record of one id, across all days."""
    return search.get_record(_log(spark, data_dir), LOOKUP_ID)


def attach_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request and response texts for every row of the flagship page."""
    log = _log(spark, data_dir)
    return search.attach_raw(search.search(log, FLAGSHIP), log)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship page as text, saved as CSV under an export-date folder."""
    page = search.search(_log(spark, data_dir), FLAGSHIP)
    return search.export_results(page, work_dir(spark, "results"))


def peek_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.peek(_log(spark, data_dir), ["id", "model", "start_time", "total_tokens"], 5)


def count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.count_records(_log(spark, data_dir), PARTITION_COLUMNS)


def log_month_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc SQL over the log registered as the view ``audit_log``."""
    Tables(spark, data_dir).audit_log(view="audit_log")
    return spark.sql("SELECT count(*) AS n FROM audit_log WHERE year = '2026' AND month = '02'")


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return saved_searches.run_saved_searches(t.search_requests(), t.audit_log())


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_searches.validate_requests(Tables(spark, data_dir).search_requests())


def legacy_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call key: the stored version with the latest end time."""
    return rows.latest_versions(_log(spark, data_dir), cols=LOG_COLUMNS)


def _distinct(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    return rows.distinct_rows(_log(spark, data_dir), cols)


def detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["id", "start_time", "end_time", "prompt_tokens", "completion_tokens", "total_tokens",
            "cached_tokens", "session_id", "device_id", "source_ip", "user_message_preview",
            "response_preview"]
    return enrich.detail_view(_distinct(spark, data_dir, cols))


def explode_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.explode_tools(_distinct(spark, data_dir, ["id", "start_time", "end_time", "tool_names"]))


def cache_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _distinct(spark, data_dir, ["id", "start_time", "end_time", "cached_tokens", "prompt_tokens"])
    return enrich.with_cache_pct(d)


def call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_duration(_distinct(spark, data_dir, ["id", "start_time", "end_time"]))


def model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_labels(_log(spark, data_dir))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_flags(_log(spark, data_dir))


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    usage = reports.model_usage(t.audit_log())
    out = enrich.resolve_models(usage, t.model_catalog(), t.model_aliases())
    return out.select("model", "resolved_name", "via_alias", "provider", "model_id", "calls")


def unresolved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.unresolved_models(t.audit_log(), t.model_catalog(), t.model_aliases())


def team_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    calls = rows.distinct_rows(t.audit_log(), ["id", "start_time", "end_time", "device_id", "model"])
    with_team = enrich.assign_teams(calls, t.device_teams()).where(F.col("team_id").isNotNull())
    out = enrich.team_access(with_team, t.teams())
    return out.select("id", "start_time", "end_time", "device_id", "team_id", "model", "allowed")


def team_allowlist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrich.allowlist_gaps(t.teams(), t.model_catalog(), t.model_aliases())


def usage_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.usage_by_team(t.audit_log(), t.device_teams())


def legacy_extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction_drift(_log(spark, data_dir))


def migrate_legacy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored log as a clean table; returns the written table."""
    root = work_dir(spark, "migrated")
    migrated = lifecycle.migrate_legacy_log(_log(spark, data_dir))
    tables.write_audit_log(migrated, root, mode="overwrite")
    return tables.read_audit_log(spark, root)


def search_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest calls of the last seven days in the unified log; reads only the folders of those days."""
    log = unified_call_log(spark, data_dir)
    # Rows without a valid day are filed under other days, so pruning must not decide about them.
    return search.search(log.where(dates.date_prefix(F.col("start_time")).isNotNull()), LAST_WEEK, prune_partitions=True)


def saved_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the result of every valid saved search and tell which results are past their retention."""
    t = Tables(spark, data_dir)
    stored = saved_searches.store_results(t.search_requests(), t.audit_log(), work_dir(spark, "results"))
    return lifecycle.result_ages(stored, RETENTION_AS_OF)


def message_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every part of every request message, whole, to search beyond the previews."""
    texts = rows.distinct_texts(_log(spark, data_dir).select("id", "start_time", "raw_messages"))
    return texts.select("id", "start_time", F.inline(transcripts.message_parts("raw_messages")))


def tool_call_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tool call the models asked for, with its full arguments."""
    texts = rows.distinct_texts(_log(spark, data_dir).select("id", "start_time", "raw_response"))
    return texts.select("id", "start_time", F.inline(transcripts.tool_calls("raw_response")))


def session_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client retry loops of the gateway's requests."""
    return requests.session_replays(Tables(spark, data_dir).gateway_requests())


def team_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each team's monthly budget ran out, and what came after that."""
    t = Tables(spark, data_dir)
    return requests.team_budget_overruns(t.gateway_requests(), t.device_teams(), t.teams())


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each model failed for several sessions in a row, and when it recovered."""
    return requests.model_outages(Tables(spark, data_dir).gateway_requests())


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier request each request continues, and where its conversation began."""
    return threads.conversation_threads(Tables(spark, data_dir).gateway_requests())


def _all_calls(t: Tables, *columns: str) -> DataFrame:
    """Item columns of all rows that the unified log holds, read from its sources without writing it."""
    ingested, _ = feed.split_valid(feed.keep_upserts(t.change_records()))
    stored = [F.col(f"raw_{c}" if f"raw_{c}" in LOG_COLUMNS else c).alias(c) for c in columns]
    return t.audit_log().select(*stored).union(feed.decode_items(ingested, keep=()).select(*columns))


def calls_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that started in each hour, and the most that ran at once."""
    return calls.calls_in_flight(_all_calls(Tables(spark, data_dir), "id", "start_time", "end_time"))


def call_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges of every logged call beside the spend it carries, and charges without a logged call."""
    t = Tables(spark, data_dir)
    return calls.call_costs(_all_calls(t, "id", "start_time"), t.call_charges(), t.change_records())


def tool_result_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tool that agents ran failed or never answered."""
    return calls.tool_result_errors(_all_calls(Tables(spark, data_dir), "messages"))


def write_unified_log(spark: SparkSession, data_dir: str) -> str:
    """Write the migrated history and the freshly ingested feed side by side; returns the folder."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "unified")
    migrated = lifecycle.migrate_legacy_log(t.audit_log()).withColumn(ingest.RUN_COLUMN, F.lit("history"))
    tables.write_audit_log(migrated, ingest.log_dir(root), mode="append", extra_partitions=(ingest.RUN_COLUMN,))
    ingest.ingest_batch(t.change_records(), root, ingest.DEFAULT_FALLBACK_DATE, run="feed")
    return root


def unified_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated history and freshly ingested feed in one table."""
    return ingest.read_log(spark, write_unified_log(spark, data_dir))


def erase_team_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the calls of a team's devices from the unified log; returns what each day kept and lost."""
    root = write_unified_log(spark, data_dir)
    return erasure.erase_devices(spark, ingest.log_dir(root), erasure.devices_of(Tables(spark, data_dir).device_teams(), LEAVING_TEAM))


def latest_unified_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 newest calls of the unified log; reads only as many of its newest days as they need."""
    return search.latest_page(unified_call_log(spark, data_dir), page_size=200)


def lookup_unified_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full record of one id in the unified log; files without the id are skipped by their Bloom filters."""
    return search.get_record(unified_call_log(spark, data_dir), LOOKUP_ID)


def unified_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts for the flagship page of the unified log, read only from the files that hold its rows."""
    return search.page_texts(unified_call_log(spark, data_dir), FLAGSHIP, prune_partitions=True)


def search_clustered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest calls of a device that many clients share, from the unified log rewritten to keep each device in few files."""
    root = work_dir(spark, "clustered")
    layout.write_clustered(unified_call_log(spark, data_dir), ingest.log_dir(root))
    return search.search(ingest.read_log(spark, root), SHARED_RUNNER, prune_partitions=True)


def search_indexed_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword search over March of the unified log; an index of its previews tells which files may match."""
    log, index = unified_call_log(spark, data_dir), work_dir(spark, "keyword-index")
    keyword_index.index_files(log, index)
    return keyword_index.indexed_search(log, index, MONTH_KEYWORD, prune_partitions=True)


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    logs = lifecycle.partition_ages(t.audit_log(), "logs", RETENTION_AS_OF)
    rejects = lifecycle.partition_ages(t.reject_log(), "rejects", RETENTION_AS_OF)
    return logs.unionByName(rejects)


def reject_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rejects per day and error: how many, how many with an id, and how many models."""
    rejects = Tables(spark, data_dir).reject_log()
    # A parser stops after the first value. Only a text that is one whole JSON value fits both in a list and in an object.
    whole = (F.try_parse_json(F.concat(F.lit("["), "raw_record", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"record":'), "raw_record", F.lit("}"))).isNotNull())
    id_s = F.when(whole, F.get_json_object("raw_record", "$.id.S"))
    model_s = F.when(whole, F.get_json_object("raw_record", "$.model.S"))
    return rejects.groupBy(*PARTITION_COLUMNS, "error").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_if(F.coalesce(id_s != "", F.lit(False))).alias("with_id"),
        F.count_distinct(model_s).alias("models"),
    )


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_log(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


daily_usage_by_model = _report(reports.daily_usage_by_model)
family_usage_daily = _report(reports.family_usage_daily)
failure_rate_by_model = _report(reports.failure_rate_by_model)
finish_reason_mix = _report(reports.finish_reason_mix)
cache_efficiency_by_model = _report(reports.cache_efficiency_by_model)
hourly_volume = _report(reports.hourly_volume)
message_count_histogram = _report(reports.message_count_histogram)
top_devices_by_month = _report(reports.top_devices_by_month)
top_calls_per_day = _report(reports.top_calls_per_day)
latency_percentiles = _report(reports.latency_percentiles)
approx_latency_quantiles = _report(reports.approx_latency_quantiles)
approx_distinct_devices_daily = _report(reports.approx_distinct_devices_daily)
approx_distinct_sessions_by_model = _report(reports.approx_distinct_sessions_by_model)
source_ip_summary = _report(reports.source_ip_summary)
payload_sizes_by_model = _report(reports.payload_sizes_by_model)
device_activity = _report(reports.device_activity)
session_summary = _report(reports.session_summary)
tool_usage_ranking = _report(reports.tool_usage_ranking)
latency_outliers = _report(reports.latency_outliers)
client_agents = _report(reports.client_agents)
tool_failure_rate = _report(reports.tool_failure_rate)
