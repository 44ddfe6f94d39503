"""Mix overlapping sources to target weights by min-cost flow.

Documents are aggregated by the set of sources they belong to.  A flow routes the
words of each set to the sources' quotas; reading a document again costs more each
time, so repeats are used only where a quota can't be met otherwise.  Which documents
are read one time more is settled by a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_work_path

SLICES = 4096  # pieces of the seeded order, so that a source's running sum is spread over tasks
MAX_PATTERNS = 50_000  # sets of sources that the flow takes; more raise an error


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_by_weight(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``max_repeats`` times its size, and the excess goes to the rest by weight."""
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            shares[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], max_repeats: int) -> list[list[int]]:
    """Words that each pattern sends to each of its sources, at the least total cost.

    The k-th reading of a pattern costs k a word.  Readings are opened in order of cost;
    within one, paths that move words between sources are found breadth first, so every
    quota that can be met at that cost is met.
    """
    sent = [dict.fromkeys(m, 0) for m in members]
    short = list(quotas)
    holders: dict[int, list[int]] = {}
    for p, m in enumerate(members):
        for s in m:
            holders.setdefault(s, []).append(p)
    for _ in range(max_repeats):
        free = list(capacity)
        for start in range(len(capacity)):
            while free[start]:
                # Breadth-first search from the pattern to a source that is short of words.
                came: dict[int, tuple[int, int | None]] = {s: (start, None) for s in members[start]}
                queue, goal = list(came), None
                for s in queue:
                    if short[s]:
                        goal = s
                        break
                    for p in holders[s]:
                        if sent[p][s]:
                            for other in members[p]:
                                if other not in came:
                                    came[other] = (p, s)
                                    queue.append(other)
                if goal is None:
                    break
                steps, s = [], goal
                while s is not None:
                    steps.append((*came[s], s))
                    s = came[s][1]
                amount = min([free[start], short[goal], *(sent[p][old] for p, old, _ in steps if old is not None)])
                for p, old, new in steps:
                    sent[p][new] += amount
                    if old is not None:
                        sent[p][old] -= amount
                free[start] -= amount
                short[goal] -= amount
    return [[x[s] for s in m] for x, m in zip(sent, members, strict=True)]


def select_documents(sized: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """Add ``taken``: the words read from each document, repeats counted.

    ``wanted`` has the words to take per pattern.  All documents of a pattern are read as
    often as fits whole, then one time more in the seeded order until the words are met;
    the last of them is read in part.  The running sum is built from sums of slices of
    the order, so no task sees a whole source.
    """
    placed = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("slice", F.pmod("place", F.lit(SLICES)))
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("pattern")
    slices = (
        placed.groupBy("pattern", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select("pattern", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("ahead"), F.sum("slice_size").over(whole).alias("pattern_size"))
        .join(wanted, "pattern")
    )
    inside = Window.partitionBy("pattern", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.when(F.col("pattern_size") > 0, F.floor(F.col("wanted") / F.col("pattern_size"))).otherwise(0)
    rest = F.col("wanted") - rounds * F.col("pattern_size") - F.col("ahead") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return placed.join(slices, ["pattern", "slice"]).withColumn(
        "taken", (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 20,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Take ``total_share`` of all words, shared among the sources by weight.

    ``docs`` has doc_id, text and either ``source`` or an array ``sources`` where documents
    belong to several.  Sources in code-point order, null last, get the weights in turn.
    Equal doc_ids count as separate rows with the same place in the order.  Returns per
    row: doc_id, size, source_size, target and taken (for several sources, the sums over
    them), and the columns of ``docs`` named in ``carry``.  Null and empty texts have size 0 and nothing is taken of them.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "mixing")
    source = F.array_sort(F.array_distinct("sources")) if "sources" in docs.columns else F.array("source")
    docs.select("doc_id", *carry, source.alias("pattern"), word_count(F.col("text")).alias("size")).write.parquet(f"{work}/sizes")
    sized = spark.read.parquet(f"{work}/sizes")

    found = sized.groupBy("pattern").agg(F.sum("size").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} sets of sources; group the sources first")
    names = sorted({s for row in found for s in row["pattern"]}, key=lambda s: (s is None, s or ""))
    at = {s: i for i, s in enumerate(names)}
    members = [[at[s] for s in row["pattern"]] for row in found]
    capacity = [row["words"] for row in found]
    sizes = [sum(c for c, m in zip(capacity, members, strict=True) if i in m) for i in range(len(names))]
    targets = share_by_weight(sizes, [weights[i % len(weights)] for i in range(len(names))], total_share * sum(capacity), max_repeats)
    sent = route(capacity, members, [int(t) for t in targets], max_repeats)
    plan = [
        (row["pattern"], sum(x), sum(sizes[i] for i in m), sum(targets[i] for i in m))
        for row, x, m in zip(found, sent, members, strict=True)
    ]
    wanted = spark.createDataFrame(plan, "pattern array<string>, wanted long, source_size long, target double")
    return select_documents(sized, wanted, seed).select("doc_id", "size", "source_size", "target", "taken", *carry)
