"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents in key order draws them with
probability proportional to their weight. A source whose target exceeds its
size is first taken whole as often as it fits (complete epochs); the rest of
its target is filled in key order until the budget is met.

Only DataFrame functions are used. No source is sorted in one task: sizes are
summed into key ranges first, only the range in which a source's budget ends
is sorted, and the result is one cut-off key per source, which every document
is compared with in place. Rows that repeat id and text share a key; if the
budget ends among them, a cut-off row number says how many are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import Workspace
from .corpus import WORD, numbered, read_corpus

#: Key ranges that a source's sizes are summed into before one of them is sorted.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_quality(text: Column, words: Column) -> Column:
    """1 for texts with 3 to 15 characters a word, as prose has; a quarter for all others."""
    per_word = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(per_word.between(3, 15), 1.0).otherwise(0.25)


def sampling_key(doc_id: Column, text: Column, words: Column, seed: int) -> Column:
    """An exponential key, made from the row's hash so that reruns agree, divided by the quality weight."""
    # 52 hash bits as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5) / float(2**52)
    return -F.log(uniform) / length_quality(text, words)


def _keyed(docs: DataFrame, seed: int, row: Column) -> DataFrame:
    words = word_count(F.col("text"))
    return docs.select(row.alias("row"), "doc_id", "source", words.alias("size"), sampling_key(F.col("doc_id"), F.col("text"), words, seed).alias("sample_key"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Share the total size over sources by weight; no target exceeds ``max_epochs`` times its source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, take the weights in turn. What a capped source
    cannot take is shared again by weight among the others until none is above
    its cap. That fixed point is one water level: sources fill in the order of
    cap per weight, and the level follows from running sums over them.
    """
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))).withColumn("cap", F.col("source_size") * float(max_epochs))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level")), ignorenulls=True).over(whole))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def sampling_plan(keyed: DataFrame, work: Workspace, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source: its size, target, complete ``epochs``, and the last key and row that the fractional epoch takes."""
    ranged = keyed.withColumn("key_range", F.least(F.floor((1 - F.exp(-F.col("sample_key"))) * KEY_RANGES), F.lit(KEY_RANGES - 1)))
    ranges = work.save(ranged.groupBy("source", "key_range").agg(F.sum("size").alias("size")), "key-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = work.save(targets, "targets")
    running = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranges.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .groupBy("r.source")
        .agg(F.min_by(F.struct("key_range", "before", "rest"), "key_range").alias("end"))
        .select("source", "end.*")
    )
    ends = work.save(ends, "budget-ends")
    # Rows of one key are one class; a document is taken if at least half of it fits into what is left of the budget.
    classes = (
        ranged.alias("k")
        .join(ends.alias("e"), F.col("k.source").eqNullSafe(F.col("e.source")) & (F.col("k.key_range") == F.col("e.key_range")))
        .groupBy("k.source", "sample_key", F.col("k.size"), "before", "rest")
        .agg(F.count("*").alias("rows"))
    )
    in_order = Window.partitionBy("source").orderBy("sample_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum(F.col("size") * F.col("rows")).over(in_order), F.lit(0))
    fitting = F.when(F.col("size") == 0, F.when(left >= 0, F.col("rows"))).otherwise(F.least(F.floor(left / F.col("size") + 0.5), F.col("rows")))
    within = classes.withColumn("fitting", fitting).filter("fitting > 0").groupBy("source").agg(F.max(F.struct("sample_key", "fitting", "rows")).alias("last"))
    within = work.save(within.select("source", "last.*"), "last-classes")
    # If no document of that range fits, all keys of the ranges before it are still taken.
    range_start = -F.log(1 - F.col("key_range") / float(KEY_RANGES))
    plan = (
        targets.alias("t")
        .join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
        .join(within.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
        .join(_last_rows(keyed, within, work).alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.source", "source_size", "target", "epochs", F.coalesce("w.sample_key", range_start).alias("last_key"), F.coalesce("last_row", F.lit((1 << 63) - 1)).alias("last_row"))
    )
    return work.save(plan, "sampling-plan")


def _last_rows(keyed: DataFrame, within: DataFrame, work: Workspace) -> DataFrame:
    """``source, last_row``: where a budget ends among rows of one key, the number of the last row it takes.

    The upper bits of a row number tell the partition it was numbered in, so
    rows are counted by partition first, and only one partition's are put in order.
    """
    cut = within.filter("fitting < rows").alias("w")
    tied = keyed.alias("k").join(cut, F.col("k.source").eqNullSafe(F.col("w.source")) & (F.col("k.sample_key") == F.col("w.sample_key")))
    tied = tied.select("k.source", "row", F.shiftrightunsigned("row", 33).alias("part"), "fitting")
    counts = tied.groupBy("source", "part", "fitting").count()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = counts.withColumn("taken", F.coalesce(F.sum("count").over(earlier), F.lit(0))).filter("taken < fitting and taken + count >= fitting")
    ends = work.save(ends.select("source", "part", (F.col("fitting") - F.col("taken")).alias("place")), "ends-among-copies").alias("e")
    inside = tied.alias("t").join(ends, F.col("t.source").eqNullSafe(F.col("e.source")) & (F.col("t.part") == F.col("e.part"))).select("t.source", "row", "place")
    return inside.withColumn("n", F.row_number().over(Window.partitionBy("source").orderBy("row"))).filter("n = place").select("source", F.col("row").alias("last_row"))


def _times(key: Column, row: Column) -> Column:
    taken = (key < F.col("plan.last_key")) | (key == F.col("plan.last_key")) & (row <= F.col("plan.last_row"))
    return F.col("plan.epochs") + F.when(taken, 1).otherwise(0)


def mix_sizes(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id, size, source_size, target, taken``, one row per input row.
    Null and blank texts have size 0 and take nothing; a null source is a source
    of its own. Rows that repeat id and text are taken one by one. An empty
    table gives no rows; further columns of ``docs`` are ignored.
    """
    work = Workspace(docs.sparkSession)
    keyed = work.save(_keyed(docs, seed, F.monotonically_increasing_id()), "keyed")
    plan = sampling_plan(keyed, work, weights, max_epochs)
    return keyed.alias("d").join(plan.alias("plan"), F.col("d.source").eqNullSafe(F.col("plan.source"))).select(
        "d.doc_id", "d.size", "plan.source_size", "plan.target", (F.col("d.size") * _times(F.col("d.sample_key"), F.col("d.row"))).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with all its columns."""
    work = Workspace(docs.sparkSession)
    rows = numbered(docs, work)
    keyed = work.save(_keyed(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), seed, F.col("row")), "keyed")
    plan = sampling_plan(keyed, work, weights, max_epochs)
    key = sampling_key(F.col("doc.doc_id"), F.col("doc.text"), word_count(F.col("doc.text")), seed)
    joined = rows.join(plan.alias("plan"), F.col("doc.source").eqNullSafe(F.col("plan.source")))
    return joined.select(F.explode(F.array_repeat("doc", _times(key, F.col("row")).cast("int"))).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources weigh 1, 2, 3 in turn."""
    return mix_sizes(read_corpus(spark, folder))
