"""Finds benchmark texts inside training documents by winnowed fingerprints.

The benchmark is cut into windows of 13 words. The fingerprint of a window is
the smallest hash of its 6-word runs, so a document that contains the window
anywhere has the same fingerprint among its own. Documents that share one are
read again, and the windows around it are compared word by word. Items of fewer
than 13 words are a window of their own length, found by the hash of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import bound, free_name, read_table, rows_with, rows_without, saved

WINDOW = 13
GRAM = 6
NOT_ASCII = r"[^\x00-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only ASCII letters become lower case."""
    lower = F.when(text.rlike(NOT_ASCII), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _window_marks(words: Column) -> Column:
    """The fingerprint of each 13-word window, in order."""
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (GRAM - 1)), lambda i: F.xxhash64(F.slice(words, i, GRAM)))
    return F.when(F.size(words) >= WINDOW, bound(grams, lambda g: F.transform(
        F.sequence(F.lit(1), F.size(g) - (WINDOW - GRAM)), lambda i: F.array_min(F.slice(g, i, WINDOW - GRAM + 1))))
    ).otherwise(F.array().cast("array<bigint>"))


def _run_marks(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, in order, for items that are that short."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.xxhash64(F.slice(words, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def _item_windows(items: DataFrame) -> DataFrame:
    """``(window, length, mark, items)``: each distinct window with the ids of the items that have it."""
    words = items.select("item_id", word_list(F.col("text")).alias("w")).where("item_id is not null and size(w) > 0")
    long = words.where(F.size("w") >= WINDOW).select("item_id", F.explode(F.arrays_zip(F.transform(
        F.sequence(F.lit(1), F.size("w") - (WINDOW - 1)), lambda i: F.array_join(F.slice("w", i, WINDOW), " ")).alias("window"),
        _window_marks(F.col("w")).alias("mark"))).alias("x")).select("item_id", "x.window", F.lit(WINDOW).alias("length"), "x.mark")
    short = words.where(F.size("w") < WINDOW).select("item_id", F.array_join("w", " ").alias("window"), F.size("w").alias("length"), F.xxhash64("w").alias("mark"))
    return long.union(short).groupBy("window", "length", "mark").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``, how much of it stands in the texts of ``items(item_id, text)``.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``n_items`` the items with such windows and ``items_sha256`` is the digest of their
    sorted, comma-joined ids. A document is ``contaminated`` when it has a hit and at
    least one word in twenty is hit. Null and wordless texts have no words
    and no hits, and such items no windows. Items with a null id are ignored. Repeated rows get equal results.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    windows = saved(_item_windows(items), "item-windows")
    short = [r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]  # 12 at most

    def all_marks(w: Column) -> Column:
        return F.array_distinct(F.concat(_window_marks(w), *(_run_marks(w, n) for n in short)))

    texts = docs.select(key, F.col("text"))
    # The outer form: before a plain explode, Spark adds a filter that computes the whole array once more.
    marks = texts.select("key", F.explode_outer(bound(word_list(F.col("text")), all_marks)).alias("mark"))
    shared = saved(marks.join(windows.select("mark").distinct(), "mark").groupBy("key").agg(F.collect_set("mark").alias("marks")), "shared-marks")

    def places(w: Column) -> Column:
        def runs(marks: Column, length: int) -> Column:
            hits = F.filter(F.transform(marks, lambda m, i: F.when(F.array_contains("marks", m), i)), F.isnotnull)
            return F.transform(hits, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(w, i + 1, length), " ").alias("window")))
        return F.concat(runs(_window_marks(w), WINDOW), *(runs(_run_marks(w, n), n) for n in short))

    again = rows_with(texts, shared.select("key"), "key").dropDuplicates(["key"]).join(shared, "key")
    spans = again.select("key", F.explode_outer(bound(word_list(F.col("text")), places)).alias("x")).select("key", "x.*")
    hits = saved(spans.join(windows.select("window", "items"), "window"), "contamination-hits")

    covered = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "length"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
                                                F.greatest(a["end"], s["start"] + s["length"]).alias("end")), lambda a: a["n"].cast("long"))
    n_hit = hits.groupBy("key").agg(covered.alias("n_hit"))
    found = (hits.select("key", "items").distinct().groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    none = F.array().cast("array<string>")
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    return (docs.select("doc_id", key, n_words.alias("n_words")).join(saved(n_hit.join(found, "key"), "contamination"), "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
                    F.expr("coalesce(n_hit > 0 and 20 * n_hit >= n_words, false)").alias("contaminated"), F.coalesce("items", none).alias("items")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows. Each row is judged by its own text, whatever its id."""
    name = free_name(docs, "row_id")
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    judged = contamination(rows.select(F.col(name).alias("doc_id"), "text"), items)
    found = saved(judged.where("contaminated").select(F.col("doc_id").alias(name)).distinct(), "contaminated")
    return rows_without(rows, found, name).select(docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
