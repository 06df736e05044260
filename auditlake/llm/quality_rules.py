"""Quality rules: fixed floors, then robust outlier detection among documents of one language and source.

Mean and covariance of transformed text statistics are estimated from the three
quarters of a group that lie closest together (minimum covariance determinant),
so junk cannot shift the centre it is judged by. A document is rejected when
its Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import bound, free_name, read_table, rows_without, saved

SPACE = " \t\n\x0b\f\r"
REPEAT_WORDS = 8
CORE_SHARE = 0.75
#: Ratio of a 4-dimensional normal covariance to that of its central three quarters.
CORE_FACTOR = 1.49
STEPS = 4
LEAST_GROUP = 200
#: Squared distance; a normal vector exceeds it about once in 20 million.
CUTOFF = 40.0
#: Smallest standard deviations, below which a statistic that a group never varies would reject any trace of it.
FLOORS = (0.08, 0.08, 0.1, 0.1)
LEVELS = ("source", "lang", "all")


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``REPEAT_WORDS`` words that the text has twice or more."""
    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WORDS).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_WORDS), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    def count(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), bound(ordered, covered)).otherwise(0)

    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (REPEAT_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS)))
    return F.when(F.size(words) > REPEAT_WORDS, bound(grams, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as an empty one. Words are runs without ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), F.char_length(F.array_join(w, "")).cast("long").alias("chars"),
                                        _repeated_words(w).cast("long").alias("repeated"))).alias("w"),
        bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("symbols"))


def _vector() -> list[Column]:
    """Rates on a scale where ordinary documents are about normal. A prior of 20 ordinary words steadies short texts."""
    words = F.col("n_words") + 20
    return [2 * F.log((F.col("word_chars") + 110) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)), F.sqrt(F.col("n_repeat_words") / words)]


def _distance(n: int = 4) -> Column:
    """Squared Mahalanobis distance of ``x0..`` from the columns ``m0..`` by the Cholesky factor ``l00..``."""
    solved: list[Column] = []
    for i in range(n):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, n: int = 4) -> DataFrame:
    """Adds the Cholesky factor of the covariances ``c00..``, with the floors on the diagonal."""
    for i in range(n):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * CORE_FACTOR + (FLOORS[i] ** 2 if i == j else 0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-6))) if i == j else value / F.col(f"l{j}{j}"))
    return moments.drop(*(f"c{i}{j}" for i in range(n) for j in range(i + 1)))


def _group(level: str) -> Column:
    """Key of a document's group at a level; a null language or source is a value of its own."""
    parts = {"source": ("lang", "source"), "lang": ("lang",), "all": ()}[level]
    return F.to_json(F.struct(F.lit(level).alias("level"), *parts))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and spread of each group of ``LEAST_GROUP`` documents or more, by concentration steps over all of its documents."""
    xs = [f"x{i}" for i in range(4)]
    spread = rows.select(F.explode_outer(F.array(*map(_group, LEVELS))).alias("g"), *xs)
    quartiles = spread.groupBy("g").agg(F.count("*").alias("n"), *(
        F.percentile(F.round(x, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(x) for x in xs)).where(F.col("n") >= LEAST_GROUP)
    # A quarter of the values lie beyond 0.674 standard deviations on each side.
    now = saved(_factored(quartiles.select("g", *(F.col(x)[1].alias(f"m{i}") for i, x in enumerate(xs)), *(
        (F.pow((F.col(f"x{i}")[2] - F.col(f"x{i}")[0]) / 1.349, F.lit(2)) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i in range(4) for j in range(i + 1)))), "quality-groups")
    for _ in range(STEPS):
        # Distances are compared on a fine logarithmic grid, so that the exact quantile needs a bounded table of counts.
        far = spread.join(now, "g").select("g", *xs, F.round(F.log(_distance() + 1e-6), 2).alias("d"))
        core = saved(far.groupBy("g").agg(F.percentile("d", F.lit(CORE_SHARE)).alias("most")), "quality-core")
        kept = far.join(core, "g").where("d <= most")
        moments = kept.groupBy("g").agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)), *(
            F.covar_pop(xs[i], xs[j]).alias(f"c{i}{j}") for i in range(4) for j in range(i + 1)))
        now = saved(_factored(moments), "quality-groups")
    return now


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each row of ``docs(doc_id, text, lang, source)``.

    ``base_failed`` marks texts of fewer than 20 words, null ones included, and texts of which more
    than 30 percent of the words are repeated runs. ``kept`` is false for these
    and for outliers. A document is judged in its language and source, in
    its language if that group has fewer than ``LEAST_GROUP`` documents, else among all; in a
    smaller table only the fixed rules apply. Repeated rows are judged alike.
    """
    counted = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")).select(
        "doc_id", "lang", "source", F.col("s.w.n").alias("n_words"), F.col("s.w.chars").alias("word_chars"), F.col("s.symbols").alias("n_symbols"),
        F.col("s.l.repeated").alias("n_dup_lines"), F.col("s.w.repeated").alias("n_repeat_words"), F.col("s.l.n").alias("n_lines"))
    counted = counted.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    rows = saved(counted.select("*", *(x.alias(f"x{i}") for i, x in enumerate(_vector()))), "quality-statistics")
    groups = _estimates(rows.where("not base_failed"))
    fields = [c for c in groups.columns if c != "g"]
    judged = rows
    for level in LEVELS:
        judged = judged.withColumn("g", _group(level)).join(groups.select("g", F.struct(*fields).alias(f"at_{level}")), "g", "left").drop("g")
    judged = judged.withColumn("at", F.coalesce(*(f"at_{level}" for level in LEVELS))).select(*rows.columns, "at.*").withColumn("distance", _distance())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"), "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject. Each row is judged by its own text, whatever its id."""
    name = free_name(docs, "row_id")
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text", _group("source")))
    judged = quality_verdicts(rows.select(F.col(name).alias("doc_id"), "text", "lang", "source"))
    rejected = saved(judged.where("not kept").select(F.col("doc_id").alias(name)).distinct(), "rejected")
    return rows_without(rows, rejected, name).select(docs.columns)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
