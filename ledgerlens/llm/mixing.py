"""Mix sources to target weights by cutting a random order at exact budgets.

Every document gets a hash-random key. Within its source, documents lie in
key order; a document's place is the number of words before it. That place
is a prefix sum over key ranges: word counts are summed per (source, range),
the few range sums are accumulated, and each range is accumulated on its own,
so that no task ever sorts a whole source. A source is then taken from the
start of its order up to its budget, after as many full epochs as the budget
holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_if_small
from ledgerlens.session import materialize

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Key ranges a source is split into: the leading 12 bits of the key.
_RANGE_SHIFT = 52


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _order_key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code point order, null last, take ``weights`` in turn,
    repeating. Together they get ``share`` times all words, in proportion to
    their weights; a source gets at most ``max_epochs`` times its size, and
    what is over goes to the others by weight. Adds ``target``.

    One task handles the source rows: a mixture lists its sources by hand,
    so there are few.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    rows = (
        sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
    )
    # Fill the sources that reach their limit first. The level (words per unit
    # of weight) rises while sources are full and falls afterwards, so its
    # maximum is the level at which the rest share what is left.
    by_fill = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    here = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left_words = F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(here), F.lit(0.0))
    left_weight = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(here), F.lit(0.0))
    return (
        rows.withColumn("_level", left_words / left_weight)
        .withColumn("_level", F.max("_level").over(everyone))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words). Returns those
    columns with ``source_size``, ``target``, ``taken`` (words, repeats
    counted), ``epochs`` (times the whole source is taken), ``order_key`` and,
    for rows that share one, ``copy`` (from 1) of ``copies``.
    The words taken from a source add up to its target, rounded; the document
    at the cut gives the part that is missing. Rows with a null source form a
    source of their own. Rows that are equal in all columns are
    interchangeable. An empty table gives an empty result. The same input and
    seed give the same mix, however the table is partitioned.
    """
    rows = materialize(
        docs.sparkSession,
        docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .withColumn("order_key", _order_key(F.col("doc_id"), seed))
        .withColumn("_range", F.shiftright("order_key", _RANGE_SHIFT)),
    )
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    ranges = (
        ranges.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("_range").alias("_r"), "_before", "source_size", "target", "epochs", "_rest")
    )
    within = Window.partitionBy("source", "_range").orderBy("order_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.col("_upto") - F.col("size")
    alike = Window.partitionBy("source", "_range", "order_key")
    return (
        rows.withColumn("_upto", F.sum("size").over(within))
        .withColumn("copy", F.row_number().over(alike.orderBy("doc_id", "size")))
        .withColumn("copies", F.count("*").over(alike))
        .join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
        .withColumn("_part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - start)))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("size") * F.col("epochs") + F.col("_part")).alias("taken"), "epochs", "order_key", "copy", "copies",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus: whole documents, each as often as the mix takes it.

    ``docs`` has ``doc_id``, ``source``, ``text`` and any other columns, all
    of which are returned. Rows are told apart by id and text, so ids can be
    null or shared. The document at a source's cut is kept if at least half of
    it is within the budget. Texts do not move between executors: each source's
    last key is looked up instead. Only where equal rows lie across a cut are
    they numbered, to take as many of them as are within.
    """
    name = F.xxhash64("doc_id", "text")
    plan = plan_mix(docs.select(name.alias("doc_id"), "source", word_count(F.col("text")).alias("size")), weights, share, max_epochs, seed)
    extra = F.col("taken") - F.col("size") * F.col("epochs")
    last = F.max(F.when((extra > 0) & (2 * extra >= F.col("size")), F.struct("order_key", "copy", "copies")))
    cuts = materialize(docs.sparkSession, plan.groupBy(F.col("source").alias("of"), "epochs").agg(last.alias("cut")))

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), _order_key(name, seed).alias("key"))
    rows = rows.join(broadcast_if_small(cuts), F.col("from").eqNullSafe(F.col("of")))
    within = F.coalesce(F.col("key") <= F.col("cut.order_key"), F.lit(False))
    across = F.coalesce((F.col("key") == F.col("cut.order_key")) & (F.col("cut.copy") < F.col("cut.copies")), F.lit(False))
    if not cuts.where("cut.copy < cut.copies").isEmpty():
        number = F.row_number().over(Window.partitionBy("from").orderBy("key"))
        numbered = rows.where(across).withColumn("taken", number <= F.col("cut.copy"))
        rows = rows.where(~across).withColumn("taken", within).unionByName(numbered)
    else:
        rows = rows.withColumn("taken", within)
    copies = (F.col("epochs") + F.col("taken").cast("long")).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
