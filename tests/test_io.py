"""Sources and sinks: JSON feed envelopes, NDJSON log round trip, retention split."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from auditlake.operators import rows, search
from auditlake.operators import extract, feed, ingest, lifecycle
from auditlake.plans.workspace import Tables
from auditlake.sources import tables
from tests.helpers import assert_same, spark_rows


def test_change_feed_envelopes(spark, scratch):
    # Made-up envelopes in the shape a stream trigger delivers.
    envelopes = [
        {"Records": [
            {"eventName": "INSERT", "dynamodb": {"NewImage": {
                "id": {"S": "req-1"}, "startTime": {"S": "2026-01-09 08:15:00.250000"},
                "model": {"S": "mödel"}, "ttl": {"N": "1707380100"}}}},
            {"eventName": "REMOVE", "dynamodb": {}},
        ]},
        {},
    ]
    path = os.path.join(scratch, "feed.json")
    with open(path, "w", encoding="utf-8") as f:
        for e in envelopes:
            f.write(json.dumps(e) + "\n")
    rows = tables.read_change_feed(spark, path).collect()
    assert [r.event_name for r in rows] == ["INSERT", "REMOVE"]
    assert rows[0].new_image.id.S == "req-1" and rows[0].new_image.ttl.N == "1707380100"
    assert rows[1].new_image is None


def test_json_log_round_trip_keeps_text_unescaped(spark, sf001, scratch):
    changes = Tables(spark, sf001).change_records()
    written = ingest.log_rows(changes)
    root = os.path.join(scratch, "json-log")
    tables.write_audit_log(written, root, fmt="json")
    back = tables.read_audit_log(spark, root, fmt="json")
    assert_same(spark_rows(back), spark_rows(written.select(*back.columns)), "json round trip")
    sample = next(p for p in _files(root) if p.endswith(".json"))
    assert "\\u" not in open(sample, encoding="utf-8").read()


def _files(root):
    for d, _, names in os.walk(root):
        for n in names:
            yield os.path.join(d, n)


def test_retention_split_partitions_rows(spark, sf001):
    log = Tables(spark, sf001).audit_log()
    kept, expired = lifecycle.apply_retention(log, "logs", "2026-04-15")
    assert kept.count() + expired.count() == log.count()
    assert expired.where(F.concat_ws("-", "year", "month", "day") > "2026-01-15").count() == 0


def test_view_keeps_partition_text(spark, sf001):
    Tables(spark, sf001).audit_log(view="audit_log_view")
    months = {r.month for r in spark.sql("SELECT DISTINCT month FROM audit_log_view").collect()}
    assert "02" in months


def test_split_valid_is_complementary(spark, odd):
    upserts = feed.keep_upserts(Tables(spark, odd).change_records())
    valid, invalid = feed.split_valid(upserts)
    assert valid.count() + invalid.count() == upserts.count()
    assert extract.normalize(feed.decode_items(valid)).where("id = '' or start_time = ''").count() == 0


def test_exported_csv_keeps_outer_white_space(spark, scratch):
    df = spark.createDataFrame([(1, "  padded\t"), (2, " ")], "n int, text string")
    search.export_results(df, f"{scratch}/export", "2026-01-05")
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{scratch}/export/export_date=2026-01-05"))
    assert {r.n: r.text for r in back.collect()} == {"1": "  padded\t", "2": " "}


def test_rows_that_differ_in_which_value_is_missing_stay_apart(spark):
    df = spark.createDataFrame([("x", None, 1), (None, "x", 1), (None, "x", 1)], "device string, session string, n int")
    assert rows.distinct_rows(df, ["n"]).count() == 2
