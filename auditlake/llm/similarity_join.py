"""Near-duplicate documents by the overlap of their word sequences, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. In any fixed order of shingles, linked sets share at least
``m`` of their first ``n - ceil(t * n) + m`` members. Shingles of rare hash
buckets come first. A document whose prefix looks expensive takes a longer one
and asks for more shared members before a comparison.

Comparing all documents under a shared shingle would grow with the square of a
group of near copies. Each that shares enough is compared with one hub of the
group instead, and where one is close to the hub, so are the rest. Documents
near the same hub are then decided by their differences to the group's consensus
alone: most are connected through the member closest to it, and the others can only link when
they share enough differences. Only documents far from several hubs in turn are
compared pair by pair, and of these only the ones that have most of their shingles in common with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.common import discard, free_name, read_table, rows_with, rows_without, saved, summed, together, with_row_ids
from auditlake.llm.components import connected_components
from auditlake.llm.shared_marks import in_table, shared_marks
from auditlake.llm.words import gram_hashes, mix, words_by_text

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS  # hash buckets of the shingle frequency estimate, whatever the size of the corpus
LEAST_SHARED, MOST_SHARED = 12, 16  # shared prefix members that a document may ask for; fewer if it has fewer
HUB_ROUNDS = 3
FAR = 30  # percent of the union in which a document may differ from a hub and still be close to it


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than ``k`` words has one shingle."""
    for own in words_by_text(column):
        yield np.unique(gram_hashes(own, min(k, max(len(own), 1))))


def _profiles(k: int):
    def run(batches):
        loads = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            sizes, marks = [], []
            for s in shingle_sets(batch.column(1), k):
                sizes.append(len(s))
                marks.append(int(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))).view(np.int64)) if len(s) else 0)
                loads[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.nulls(len(sizes), pa.binary())],
                names=["id", "n", "mark", "loads"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([-1], pa.int64()), pa.nulls(1, pa.int64()),
             pa.array([np.minimum(loads, 255).astype(np.uint8).tobytes()], pa.binary())],
            names=["id", "n", "mark", "loads"])
    return run


def _bucket_ranks(profiles: DataFrame) -> np.ndarray:
    """How far each hash bucket stands above the mean load: 0 for ordinary ones, then a step per doubling."""
    def ranks(total: np.ndarray) -> np.ndarray:
        excess = np.maximum(total.astype(np.float32) / max(total.mean(), 1.0) - 1.0, 0)
        return np.where(excess > 1, np.ceil(np.log2(np.maximum(excess, 1))) + 1, 0).astype(np.uint8)

    return summed(profiles.where("loads is not null").select("loads"), BUCKETS, np.uint8, ranks)


def choose_prefix(ranks: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """Prefix length and number of members to share, by the estimated cost of the candidates.

    ``ranks`` are those of the document's shingles in prefix order. Reading a
    posting costs 1 and verifying a candidate 100; at most ``postings / m``
    documents can share ``m`` members. Even a rare shingle is met by chance in every other prefix.
    """
    shortest = n - ceil(percent * n / 100)
    best = None
    for m in range(min(LEAST_SHARED, n - shortest), min(MOST_SHARED, n - shortest) + 1):
        length = shortest + m
        postings = float(np.sum(2.0 ** ranks[:length] - 0.5))
        cost = postings * (1 + 100 / m)
        if best is None or cost < best[0]:
            best = (cost, length, m)
    return best[1], best[2]


def _prefixes(k: int, percent: int, bucket_ranks):
    def run(batches):
        for batch in batches:
            columns = [[], [], [], []]
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for i, s in zip(ids, shingle_sets(batch.column(1), k), strict=True):
                if not len(s):
                    continue
                ranks = bucket_ranks.value[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                order = np.lexsort((s * np.uint64(0x9E3779B97F4A7C15), ranks))
                length, shared = choose_prefix(ranks[order], len(s), percent)
                for column, value in zip(columns, (s[order[:length]].view(np.int64), np.full(length, i),
                                                   np.full(length, len(s), np.int32), np.full(length, shared, np.int8)), strict=True):
                    column.append(value)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 names=["token", "id", "n", "shared"])
    return run


def near(percent: int) -> int:
    """The difference from a hub, in percent of the union, within which all partners of documents close to it lie."""
    return min(FAR + 100 - percent, 100)


def _compare(k: int, percent: int):
    """Sizes of both sets, of their common part, and for near pairs the shingles found in only one of them."""
    def run(batches):
        for batch in batches:
            lefts, rights = shingle_sets(batch.column(2), k), shingle_sets(batch.column(3), k)
            sizes, deltas = [], []
            for a, b in zip(lefts, rights, strict=True):
                apart = np.setxor1d(a, b, assume_unique=True)
                union = (len(a) + len(b) + len(apart)) // 2
                sizes.append((len(a), len(b), union - len(apart), union))
                deltas.append(apart.view(np.int64) if 100 * len(apart) <= near(percent) * union else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([x[j] for x in sizes], pa.int64()) for j in range(4)),
                 pa.array(deltas, pa.list_(pa.int64()))], names=["a", "b", "n_a", "n_b", "common", "union", "delta"])
    return run


def _verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` with what ``_compare`` finds.

    They are saved first: with their size known, Spark sends few pairs to the
    texts instead of shuffling all texts, and of the second side only texts that occur in a pair move.
    """
    pairs = saved(pairs.select("a", "b"), "pairs")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(pairs, "a")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).join(pairs.select("b").distinct(), "b", "left_semi")
    both = left.join(right, "b").select("a", "b", "text_a", "text_b")
    compared = saved(both.mapInArrow(_compare(k, percent), "a long, b long, n_a long, n_b long, common long, `union` long, delta array<long>"), "compared")
    discard(pairs)
    return compared


def _mostly_shared(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Ids of the texts that can link with another one: ``percent`` of their shingles also occur in others.

    Texts that have a passage in common, but not most of their words, go here. Without them, fewer
    shingles of the rest are shared, so there is a second round.
    """
    def marks(column):
        return ((s, np.full(len(s), i)) for i, s in enumerate(shingle_sets(column, k)))

    def kept(table):
        def run(batches):
            for batch in batches:
                enough = [100 * int(in_table(table.value, s).sum()) >= percent * len(s) for s in shingle_sets(batch.column(1), k)]
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(enough, pa.bool_()))], names=["id"])
        return run

    for _ in range(2):
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        table = texts.sparkSession.sparkContext.broadcast(shared_marks(texts.select("text"), marks, size)[0])
        ids = saved(texts.mapInArrow(kept(table), "id long").distinct(), "mostly-shared")
        table.destroy()
        texts = rows_with(texts, ids, "id")
    return ids


def _linkable(rows: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``rows`` of documents that can link with another one, without shingles that only one of them has.

    A document with fewer than ``m`` shingles that others have goes altogether, and so does one whose whole text has too few.
    """
    for _ in range(3):
        often = rows.groupBy("token").agg(F.count("*").alias("often")).where("often > 1").select("token")
        rows = saved(rows.join(often, "token").withColumn("own", F.count("*").over(Window.partitionBy("id"))).where(F.col("own") >= _enough(percent))
                     .select("token", "id", "n", "shared"), "shared-shingles")
    return saved(rows_with(rows, _mostly_shared(rows_with(texts, rows.select("id").distinct(), "id"), k, percent), "id"), "linkable")


def _enough(percent: int) -> Column:
    """Shared prefix members that a document needs for partners of any size that can link."""
    return F.least(F.lit(LEAST_SHARED), F.ceil(F.col("n") * percent * percent / 10_000)).cast("int")


def _rarest(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` without the most frequent shingles of each document, as many as it can do without.

    Documents that share ``m`` shingles still share the rarest of them when each
    leaves out its ``m - 1`` most frequent ones, in an order that is the same for all.
    """
    often = rows.groupBy("token").agg(F.count("*").alias("often"))
    order = Window.partitionBy("id").orderBy(F.desc("often"), "token")
    return saved(rows.join(often, "token").withColumn("skipped", _enough(percent) - 1).where("often > 1").withColumn("place", F.row_number().over(order))
                 .where("place > skipped").select("token", "id", "n", "shared", "skipped"), "rare-shingles")


def _links_around_hubs(around: DataFrame, percent: int) -> list[DataFrame]:
    """Edges ``(a, b)`` that connect all linked documents among those near the same hub.

    Each document is described by its differences to the group's consensus: the
    hub, changed wherever more than half of the group differs from it. Two
    documents then link when ``excess_1 + excess_2 <= 2 * (100 + percent) * both``,
    ``both`` being the differences they share and ``excess`` a number of each alone.
    Pairs that need no shared difference are all linked with the document
    of the least excess. The others are found by the differences they share, and
    those of the consensus are no longer among them. Differences that a document has alone are never shared, which
    bounds ``both``, and with it the excess that a partner may have.
    """
    differences = around.select("b", F.explode("delta").alias("token")).groupBy("b", "token").agg(F.count("*").alias("having"))
    usual = (differences.join(around.groupBy("b").agg(F.count("*").alias("members")), "b").where("2 * having > members")
             .groupBy("b").agg(F.collect_list("token").alias("usual")))
    own = F.coalesce("usual", F.array().cast("array<long>"))
    centred = saved(around.join(usual, "b", "left").select(
        "a", "b", F.col("n_a").alias("n"), F.concat(F.array_except("delta", own), F.array_except(own, "delta")).alias("delta"),
        F.expr(f"100 * common >= {percent} * `union`").alias("linked"),
    ).withColumn("excess", (100 + percent) * F.size("delta") - (100 - percent) * F.col("n")), "differences")

    least = centred.groupBy("b").agg(F.min(F.struct("excess", "a", "linked")).alias("least"))
    by_least = F.col("excess") + F.col("least.excess") <= 0
    placed = centred.join(least, "b").withColumn("connected", by_least | (F.col("linked") & F.col("least.linked")))
    to_least = placed.where(by_least & (F.col("a") != F.col("least.a"))).select("a", F.col("least.a").alias("b"))

    # Of a pair, the member with more excess has more than the least member's deficit. So each knows how many
    # differences the two must share, and may leave out one less than that of its most frequent ones.
    scale = 2 * (100 + percent)
    deficit = -F.col("least.excess")
    placed = placed.withColumn("more", F.when(F.col("excess") > deficit, F.ceil((F.col("excess") - deficit) / scale))).withColumn(
        "less", F.greatest(F.lit(1), F.ceil((F.col("excess") + F.greatest("excess", deficit)) / scale)))
    spread = placed.select("a", "b", "n", "excess", "connected", "more", "less", F.explode("delta").alias("token"))
    often = spread.groupBy("b", "token").agg(F.count("*").alias("having"))
    order = Window.partitionBy("a", "b").orderBy(F.desc("having"), "token")
    shareable = F.count_if(F.col("having") > 1).over(Window.partitionBy("a", "b"))
    ordered = saved(spread.join(often, ["b", "token"]).withColumn("place", F.row_number().over(order)).withColumn("room", scale * shareable - F.col("excess"))
                    .where("having > 1 and place >= least(more, less)"), "frequent-differences")
    other = ordered.where("place >= less").select("b", "token", *(F.col(c).alias(f"{c}_2") for c in ("a", "n", "excess", "connected", "room")))
    most = other.groupBy("b", "token").agg(F.max("room_2").alias("most"))
    one = ordered.where("place >= more").join(most, ["b", "token"]).where("excess <= most")
    met = (one.join(other, ["b", "token"]).where("excess <= room_2 and excess_2 <= room")
           .where("(excess > excess_2 or excess = excess_2 and a < a_2) and a != a_2 and not (connected and connected_2)")
           .where(f"100 * least(n, n_2) >= {percent} * greatest(n, n_2)").select("a", "a_2", "b").distinct())
    first = centred.select("a", "b", "excess", "delta")
    second = centred.select(F.col("a").alias("a_2"), "b", F.col("excess").alias("excess_2"), F.col("delta").alias("delta_2"))
    by_difference = (met.join(first, ["a", "b"]).join(second, ["a_2", "b"])
                     .where(F.col("excess") + F.col("excess_2") <= scale * F.size(F.array_intersect("delta", "delta_2")))
                     .select("a", F.col("a_2").alias("b")))
    return [to_least, by_difference]


def similar_documents(docs: DataFrame, percent: int = 90, words: int = 3,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row: its smallest relative reachable over links.

    Documents link when ``100 * common >= percent * union`` over their sets of
    ``words``-word shingles, words being runs without white space, ASCII letters
    in lower case. ``percent`` is 1 to 100. Null, empty and blank texts have no shingles and stay alone;
    a text of fewer words is one shingle. Rows that share an id count as one
    document. Rows with a null id link with nothing and have a null component.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = saved(texts.mapInArrow(_profiles(words), "id long, n long, mark long, loads binary"), "profiles")
    ranks = spark.sparkContext.broadcast(_bucket_ranks(profiles))
    rows = profiles.where("n >= 0").select("id", "n", "mark")
    classes = saved(rows.where("n > 0 and id is not null").groupBy("mark", "n").agg(F.min("id").alias("first_id")), "classes")

    # One text of each group of equal sets takes part from here on.
    firsts = rows_with(texts, classes.select(F.col("first_id").alias("id")).distinct(), "id")
    prefix = saved(firsts.mapInArrow(_prefixes(words, percent, ranks), "token long, id long, n int, shared byte"), "prefixes")
    ranks.destroy()
    common = prefix.groupBy("token").agg(F.count("*").alias("often")).where("often > 1").select("token")
    members = saved(prefix.join(common, "token").distinct(), "members")
    discard(prefix)
    needed = rows_with(texts, members.select("id").distinct(), "id")

    comparisons = [_verified(members.limit(0).select(F.col("id").alias("a"), F.col("id").alias("b")), needed, words, percent)]
    compared = comparisons[0]
    far = members
    for step in range(HUB_ROUNDS):
        if step == 1:  # documents that only have a passage in common would be the hubs again
            far = _linkable(far, needed, words, percent)
        hubs = far.groupBy("token").agg(F.min(F.struct("id", "n", "shared")).alias("hub")).select(
            "token", F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.shared").alias("shared_b"))
        met = saved(far.join(hubs, "token"), "met")
        pairs = met.where(f"id != b and 100 * least(n, n_b) >= {100 - near(percent)} * greatest(n, n_b)")
        likely = (pairs.groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("met"), F.min(F.least("shared", "shared_b")).alias("asked"))
                  .where("met >= asked").join(compared, ["a", "b"], "left_anti"))
        comparisons.append(_verified(likely, needed, words, percent))
        compared = together(comparisons)
        close = compared.where(f"100 * (`union` - common) <= {FAR} * `union`").select(F.col("a").alias("id"), "b")
        # Where a document is close to the hub, all others are compared with it too; elsewhere nothing is decided yet.
        settled = saved(met.join(close, ["id", "b"], "left_semi").select("token").distinct(), "settled")
        others = pairs.join(settled, "token", "left_semi").select(F.col("id").alias("a"), "b").distinct().join(compared, ["a", "b"], "left_anti")
        comparisons.append(_verified(others, needed, words, percent))
        compared = together(comparisons)
        close = compared.where(f"100 * (`union` - common) <= {FAR} * `union`").select(F.col("a").alias("id"), "b")
        far = saved(met.join(settled, "token", "left_anti").select(members.columns).union(
            met.join(settled, "token", "left_semi").where("id != b").join(close, ["id", "b"], "left_anti").select(members.columns)), "far")
        discard(met, settled)

    links = [compared.where(f"100 * common >= {percent} * `union`").select("a", "b")]
    links += _links_around_hubs(compared.where("delta is not null"), percent)

    rare = _rarest(far, percent)
    partner = rare.select("token", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"), F.col("skipped").alias("skipped_b"))
    rest = (rare.join(partner, "token").where(f"id < b and 100 * least(n, n_b) >= {percent} * greatest(n, n_b)")
            .groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("met"), F.first(F.expr("least(shared, shared_b) - greatest(skipped, skipped_b)")).alias("asked"))
            .where("met >= asked"))
    links.append(_verified(rest, needed, words, percent).where(f"100 * common >= {percent} * `union`").select("a", "b"))

    # Each kind is written by itself: one plan for all of them would take much of the driver's memory.
    parts = connected_components(together([saved(some, "linked") for some in links]))
    named = classes.join(parts, F.col("first_id") == F.col("id"), "left").select(
        "mark", "n", F.coalesce("component", "first_id").alias("component"))
    joined = rows.join(named, ["mark", "n"], "left")
    return joined.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                         F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document it is connected to by near copies."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def without_near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id. Of equal rows, one stays."""
    name = free_name(docs, "row_id")
    rows = with_row_ids(docs, name)
    groups = similar_documents(rows.select(F.col(name).alias("id"), "text"), percent, words, "id")
    copies = saved(groups.where("component_id != id").select(F.col("id").alias(name)).distinct(), "near-copies")
    kept = rows_without(rows, copies, name)
    repeated = saved(kept.groupBy(name).agg(F.count("*").alias("times")).where("times > 1").select(name), "repeated-rows")
    once = rows_with(kept, repeated, name).dropDuplicates([name])
    return rows_without(kept, repeated, name).unionByName(once).select(docs.columns)
