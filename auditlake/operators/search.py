"""Search over the audit log: filters, newest-first pages, paging and lookup.

A :class:`SearchRequest` holds the filters of one search. Its predicate is a
single ``Column`` that Catalyst pushes into the scan (the ``start_time`` bounds
reach the Parquet reader; with ``prune_partitions`` the day bound also prunes
``year/month/day`` folders). Result pages are a top-k on
``(start_time desc, id desc)``, which Spark runs as ``TakeOrderedAndProject``
with no full sort or exchange of the matching rows.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions import dates
from auditlake.operators import rows as row_ops
from auditlake.sources.schemas import (
    DEFAULT_PAGE_SIZE, LIST_COLUMNS, MAX_PAGE_SIZE, RAW_COLUMNS,
)

# Columns that can be filtered by exact, case-sensitive equality.
EQUALITY_FILTERS = ("model", "call_type", "session_id", "device_id", "source_ip", "finish_reason")

def newest_first_order() -> list[Column]:
    """Newest first: start time, then id, then end time, each descending (text order)."""
    return [F.col("start_time").desc(), F.col("id").desc(), F.col("end_time").desc()]

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_day(text: str) -> _dt.date:
    """A ``YYYY-MM-DD`` date; raises ``ValueError`` for anything else."""
    if not isinstance(text, str) or not _DATE.match(text.strip()):
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    return _dt.date.fromisoformat(text.strip())


def effective_page_size(page_size: int | None) -> int:
    """Page size capped at 200; ``None`` means 50; a negative size is an error."""
    if page_size is None:
        return DEFAULT_PAGE_SIZE
    if page_size < 0:
        raise ValueError("page size must not be negative")
    return min(int(page_size), MAX_PAGE_SIZE)


def like_contains_pattern(keyword: Column | str, literal: bool = False) -> Column:
    """LIKE pattern ``%keyword%`` (lower-cased) where ``%`` and ``_`` stay wildcards.

    Backslash is Spark's LIKE escape character, so it is doubled to be taken
    literally; with ``literal=True`` the wildcards are escaped as well.
    """
    kw = F.lower(F.lit(keyword) if isinstance(keyword, str) else keyword)
    kw = F.regexp_replace(kw, r"\\", r"\\\\")
    if literal:
        kw = F.regexp_replace(kw, r"([%_])", r"\\$1")
    return F.concat(F.lit("%"), kw, F.lit("%"))


def keyword_predicate(keyword: Column | str, literal: bool = False) -> Column:
    """Case-insensitive match of the keyword in either preview (never raw text)."""
    pattern = like_contains_pattern(keyword, literal)
    return F.like(F.lower("user_message_preview"), pattern) | F.like(F.lower("response_preview"), pattern)


@dataclass(frozen=True)
class SearchRequest:
    """One search: a half-open date range and optional filters.

    Empty filter values mean "no filter"; values are bound as literals (never
    spliced into SQL) after stripping outer white space.
    """

    start_date: str
    end_date: str
    model: str = ""
    call_type: str = ""
    session_id: str = ""
    device_id: str = ""
    source_ip: str = ""
    finish_reason: str = ""
    has_tool_calls: bool | None = None
    min_total_tokens: int | None = None
    keyword: str = ""
    page_size: int | None = DEFAULT_PAGE_SIZE
    literal_keyword: bool = False

    @classmethod
    def last_week(cls, today: _dt.date, **filters) -> "SearchRequest":
        """The default range of the search screen: seven days back up to today (excluded)."""
        start = today - _dt.timedelta(days=7)
        return cls(start.isoformat(), today.isoformat(), **filters)

    @property
    def limit(self) -> int:
        return effective_page_size(self.page_size)

    def is_empty_range(self) -> bool:
        return parse_day(self.start_date) >= parse_day(self.end_date)

    def predicate(self, prune_partitions: bool = False) -> Column:
        """All filters ANDed into one ``Column``."""
        start, end = parse_day(self.start_date), parse_day(self.end_date)
        cond = date_range_predicate(start.isoformat(), end.isoformat(), prune_partitions)
        for name in EQUALITY_FILTERS:
            value = (getattr(self, name) or "").strip()
            if value:
                cond = cond & (F.col(name) == F.lit(value))
        if self.has_tool_calls:
            cond = cond & F.col("has_tool_calls")
        if self.min_total_tokens is not None:
            cond = cond & (F.col("total_tokens") >= F.lit(int(self.min_total_tokens)))
        keyword = (self.keyword or "").strip()
        if keyword:
            cond = cond & keyword_predicate(keyword, self.literal_keyword)
        return cond


def date_range_predicate(start_date: str, end_date: str, prune_partitions: bool = False) -> Column:
    """``start_date <= start_time < end_date`` compared as text.

    With ``prune_partitions`` it also bounds the day folder, which is right
    only for a log where every row is filed under its own start day.
    """
    cond = (F.col("start_time") >= F.lit(start_date)) & (F.col("start_time") < F.lit(end_date))
    if prune_partitions:
        folder = F.concat_ws("-", "year", "month", "day")
        cond = cond & (folder >= F.lit(start_date)) & (folder < F.lit(end_date))
    return cond


def filter_date_range(df: DataFrame, start_date: str, end_date: str,
                      prune_partitions: bool = False) -> DataFrame:
    """Rows with ``start_date <= start_time < end_date``; a reversed range gives none."""
    start, end = parse_day(start_date), parse_day(end_date)
    return df.where(date_range_predicate(start.isoformat(), end.isoformat(), prune_partitions))


def filter_equals(df: DataFrame, **fields: str) -> DataFrame:
    """Exact equality on the given filter columns; empty values are ignored."""
    for name, value in fields.items():
        if name not in EQUALITY_FILTERS:
            raise ValueError(f"not a filter column: {name}")
        value = (value or "").strip()
        if value:
            df = df.where(F.col(name) == F.lit(value))
    return df


def filter_tool_calls(df: DataFrame, flag: bool | None) -> DataFrame:
    """Only a true flag filters (calls with tools); false keeps every row."""
    return df.where(F.col("has_tool_calls")) if flag else df


def filter_min_tokens(df: DataFrame, n: int | None) -> DataFrame:
    return df if n is None else df.where(F.col("total_tokens") >= F.lit(int(n)))


def filter_keyword(df: DataFrame, keyword: str, literal: bool = False) -> DataFrame:
    keyword = (keyword or "").strip()
    return df.where(keyword_predicate(keyword, literal)) if keyword else df


def list_view(df: DataFrame) -> DataFrame:
    """The 19 list columns: no raw texts, no partition keys."""
    return df.select(*LIST_COLUMNS)


def newest_first(df: DataFrame, page_size: int | None = DEFAULT_PAGE_SIZE,
                 rank: str | None = "rank") -> DataFrame:
    """Top-k in newest-first order, k capped at 200.

    With ``rank``, numbers the page 1..k; that window sees at most k rows.
    """
    k = effective_page_size(page_size)
    top = df.orderBy(*newest_first_order()).limit(k)
    if rank is None:
        return top
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*newest_first_order())))
    return ranked.select(rank, *df.columns)


def search(df: DataFrame, request: SearchRequest, prune_partitions: bool = False) -> DataFrame:
    """One result page: every filter ANDed, then the list columns, newest first."""
    if request.is_empty_range():
        return list_view(df.limit(0)).select(F.lit(0).alias("rank"), *LIST_COLUMNS)
    matched = df.where(request.predicate(prune_partitions))
    return newest_first(list_view(matched), request.page_size)


_DAY_FOLDER = re.compile(r"/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/")


def stored_days(log: DataFrame) -> list[str]:
    """Days that a log filed by day has files for, newest first, as its file listing tells."""
    return sorted({"-".join(m.groups()) for m in map(_DAY_FOLDER.search, log.inputFiles()) if m}, reverse=True)


def latest_page(log: DataFrame, request: SearchRequest | None = None, page_size: int | None = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The newest rows of a log filed by start day, read from its newest days only.

    Counts matches in the newest day, then in the two newest, the four newest and so on, until
    they fill a page; older folders are never opened. With ``request``, its filters, range and page
    size apply. Rows whose start time has no valid day are filed elsewhere and belong to no page.
    """
    matched, days = log.where(dates.date_prefix(F.col("start_time")).isNotNull()), stored_days(log)
    if request is not None:
        page_size = request.page_size
        matched = matched.where(request.predicate(prune_partitions=True))
        days = [d for d in days if request.start_date.strip() <= d < request.end_date.strip()]
    size, taken = effective_page_size(page_size), 1
    while True:
        oldest = days[min(taken, len(days)) - 1] if days else "9999"
        recent = matched.where(F.concat_ws("-", "year", "month", "day") >= F.lit(oldest))
        if taken >= len(days) or recent.limit(size).count() == size:
            return newest_first(list_view(recent), size)
        taken *= 2


def page_texts(log: DataFrame, request: SearchRequest, prune_partitions: bool = False) -> DataFrame:
    """The raw texts of each row of a result page: ``(rank, id, start_time, raw texts)``.

    The search notes the file and position of the page's rows, at most 200, without reading a raw text. Then only
    the files that hold these rows are opened. Needs a log in Parquet files.
    """
    spark = log.sparkSession
    place = ["_file", "_row"]
    if request.is_empty_range():
        log = log.limit(0)
    matched = log.where(request.predicate(prune_partitions)).select(
        "id", "start_time", "end_time", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    page = newest_first(matched, request.page_size).drop("end_time")
    rows = page.collect()
    found = spark.createDataFrame(rows, page.schema)
    files = sorted({unquote(r["_file"]) for r in rows})
    if not files:
        return found.select("rank", "id", "start_time", *[F.lit("").alias(c) for c in RAW_COLUMNS])
    texts = spark.read.schema(", ".join(f"{c} string" for c in RAW_COLUMNS)).parquet(*files).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), *RAW_COLUMNS)
    return texts.join(F.broadcast(found), place).select("rank", "id", "start_time", *RAW_COLUMNS)


def after_cursor(start_time: str, record_id: str) -> Column:
    """Rows strictly after ``(start_time, id)`` in newest-first order."""
    st, rid = F.col("start_time"), F.col("id")
    return (st < F.lit(start_time)) | ((st == F.lit(start_time)) & (rid < F.lit(record_id)))


def next_page(df: DataFrame, request: SearchRequest, after: tuple[str, str],
              prune_partitions: bool = False) -> DataFrame:
    """The page that follows the cursor ``after = (start_time, id)``."""
    matched = df.where(request.predicate(prune_partitions) & after_cursor(*after))
    return newest_first(list_view(matched), request.page_size)


def all_pages(df: DataFrame, request: SearchRequest, cols=("id", "start_time", "end_time"),
              prune_partitions: bool = False) -> DataFrame:
    """Every page of a search at once: ``page`` (from 1), ``rank`` within it.

    Equivalent to following pages until one is short, but computed as global
    positions in one distributed pass, so rows tied on ``(start_time, id)``
    across a page edge are neither lost nor repeated.
    """
    size = request.limit
    if size == 0:
        raise ValueError("page size 0 cannot page through a result")
    matched = df.where(request.predicate(prune_partitions)).select(*cols)
    placed = row_ops.global_positions(matched, newest_first_order(), name="_pos")
    return placed.select(
        (F.floor(F.col("_pos") / size) + 1).cast("int").alias("page"),
        (F.col("_pos") % size + 1).cast("int").alias("rank"),
        *cols,
    )


def get_record(df: DataFrame, record_id: str) -> DataFrame:
    """The full row of an id, in any folder: latest start, then latest end time.

    In a log written by this library, Bloom filters of the ids let the scan skip
    row groups without the id.
    """
    found = df.where(F.col("id") == F.lit(record_id))
    return found.orderBy(F.col("start_time").desc(), F.col("end_time").desc()).limit(1)


def attach_raw(page: DataFrame, log: DataFrame) -> DataFrame:
    """Add the raw texts to every row of a result page in one pass over the log.

    A page has at most 200 rows, so it is broadcast and the log is scanned
    once; among several stored versions of a key, the one with the latest
    ``end_time`` is taken, and repeats never multiply page rows.
    """
    keys = page.select("rank", "id", "start_time")
    candidates = log.select("id", "start_time", "end_time", *RAW_COLUMNS).join(
        F.broadcast(keys), ["id", "start_time"]
    )
    best = row_ops.latest_versions(
        candidates, keys=("rank",), order=("end_time",),
        cols=["rank", "id", "start_time", "end_time", *RAW_COLUMNS],
    )
    return best.select("rank", "id", "start_time", *RAW_COLUMNS)


def as_text(df: DataFrame, keep: tuple[str, ...] = ("rank",)) -> DataFrame:
    """Every cell as text: NULL as '', arrays as JSON text; ``keep`` columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
        elif f.dataType.typeName() == "array":
            cols.append(F.coalesce(F.to_json(f.name), F.lit("")).alias(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name).cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def export_results(df: DataFrame, path: str | None = None, export_date: str | None = None) -> DataFrame:
    """A page with every cell as text; optionally saved as CSV under an export date.

    Files go to ``path/export_date=YYYY-MM-DD/`` so that retention of query
    results can drop whole days.
    """
    out = as_text(df)
    if path:
        day = export_date or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
        write_exports(out.withColumn("export_date", F.lit(day)), path)
    return out


# Every cell is quoted and a quote is doubled, so white space, line breaks and backslashes survive.
_CSV = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_exports(df: DataFrame, path: str) -> None:
    """Add text rows as CSV under ``path/export_date=.../``."""
    df.write.mode("append").partitionBy("export_date").options(**_CSV).csv(path)


def read_exports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored results with their ``export_date``; ``schema`` names all columns, that one last."""
    return spark.read.schema(schema).options(**_CSV, multiLine=True, emptyValue="", nullValue="\u0000").csv(path)


def peek(df: DataFrame, columns, n: int = 5) -> DataFrame:
    """Any ``n`` rows, projected; no order is promised."""
    return df.select(*columns).limit(n)


def count_records(df: DataFrame, by=()) -> DataFrame:
    """Row count, overall or per group, repeats included."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))

