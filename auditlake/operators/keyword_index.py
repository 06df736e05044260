"""An index of the three-letter pieces of the previews in each log file, so that keyword searches open few files.

A file can only match a keyword if it has all pieces of the keyword. The index is a plain
table ``(gram, file)`` sorted by piece. Files never change once written, so it never goes stale:
files that it doesn't know yet are always searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import search

GRAM = 3
INDEX_SCHEMA = "gram string, file string"
_FILE = "_metadata.file_path"


def _grams(text: Column) -> Column:
    """The distinct pieces of ``GRAM`` characters of a text, none for a shorter or null one."""
    starts = F.when(F.char_length(text) >= GRAM, F.sequence(F.lit(1), F.char_length(text) - (GRAM - 1)))
    return F.coalesce(F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM)))), F.array().cast("array<string>"))


def index_files(log: DataFrame, path: str) -> None:
    """Add the files behind ``log`` to the index at ``path``. An empty piece marks each of them as known."""
    previews = [_grams(F.lower(c)) for c in ("user_message_preview", "response_preview")]
    pieces = log.select(F.explode(F.array_append(F.array_union(*previews), F.lit(""))).alias("gram"), F.col(_FILE).alias("file"))
    pieces.distinct().repartitionByRange("gram").sortWithinPartitions("gram", "file").write.mode("append").parquet(path)


def files_without(spark: SparkSession, path: str, keyword: str, literal: bool = False) -> list[str]:
    """Indexed files that lack a piece of the keyword; none if no part of it between wildcards has ``GRAM`` characters."""
    lowered = F.lower(F.lit(keyword.strip()))
    parts = F.array(lowered) if literal else F.split(lowered, "[%_]")
    wanted = spark.range(1).select(F.array_distinct(F.flatten(F.transform(parts, _grams))).alias("grams")).first().grams
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    found = index.where(F.col("gram").isin("", *wanted)).groupBy("file").agg(F.count_distinct("gram").alias("n"))
    return [r.file for r in found.where(F.col("n") <= len(wanted)).select("file").collect()]


def indexed_search(log: DataFrame, path: str, request: search.SearchRequest, prune_partitions: bool = False) -> DataFrame:
    """The same page as ``search.search``, without opening indexed files that cannot have the keyword."""
    without = files_without(log.sparkSession, path, request.keyword or "", request.literal_keyword)
    return search.search(log.where(~F.col(_FILE).isin(without)) if without else log, request, prune_partitions)
