"""Mixing document sources to target weights.

Each source gets a budget of words.  Whole passes over a source come first; what
is left of its budget goes to documents drawn without replacement, the better
ones likelier: every document gets an exponential random key divided by its
quality, and the smallest keys are taken until their sizes fill the budget
(Efraimidis and Spirakis).

A source is never sorted as a whole: its key range is cut into slices, running sums
over the sizes of the slices give what is left of the budget in each, and documents
are only put in order inside their slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SLICES_PER_LOG = 1 << 13


def word_count(text: str) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: str) -> Column:
    """Share of letters and spaces among the characters, at least 0.05."""
    other = F.length(F.regexp_replace(F.col(text), r"[\p{L}\x20]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - F.try_divide(other, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word budget per source: adds ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn and share the
    sum of all sizes by them.  No target exceeds ``max_epochs`` times its source; the
    excess goes to the others by weight.  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    # Sources reach their cap in the order of cap per weight. The common level is the
    # words per weight left when all sources that the level would overfill are capped.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    # It holds from the first source that it does not overfill; later figures only fall.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levels.withColumn("common", F.max(fits).over(Window.partitionBy()))
            .withColumn("target", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")))
            .select("source", "source_size", "target"))


def key_slice(key: str) -> Column:
    """Slice of the key range that holds ``key``, in the order of keys.

    Quality only shifts the logarithm of a key, so no slice fills up at any quality.
    """
    return F.floor(F.log(F.greatest(F.col(key), F.lit(1e-20))) * SLICES_PER_LOG).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``quality`` (above 0).
    Returns these ids with ``size``, ``source_size``, ``target`` (both of the source),
    ``copies`` (whole passes over the document) and ``part`` (words taken from its
    beginning beyond them).  Per source at most one document is taken in part, so its
    words add up to the target.  The draw depends only on ``seed`` and the rows.
    Null sources form one source; empty documents are taken in whole passes only.
    Rows that repeat an id share its key and are taken one after the other.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = docs.withColumn("key", -F.log(uniform) / F.col("quality")).withColumn("slice", key_slice("key"))
    keyed = stored(keyed, "draw-keys")
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    budget = (source_targets(sizes, weights, max_epochs)
              .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
              .withColumn("left", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
              .withColumnRenamed("source", "of_source"))
    earlier = Window.unboundedPreceding, -1
    over_slices = Window.partitionBy("source").orderBy("slice").rowsBetween(*earlier)
    limits = (slices.withColumn("before", F.coalesce(F.sum("slice_size").over(over_slices), F.lit(0)))
              .join(budget, F.col("source").eqNullSafe(F.col("of_source")))
              .select("of_source", F.col("slice").alias("of_slice"), "source_size", "target", "epochs",
                      (F.col("left") - F.col("before")).alias("left")))
    drawn = keyed.join(limits, F.col("source").eqNullSafe(F.col("of_source")) & F.col("slice").eqNullSafe(F.col("of_slice")))
    in_slice = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(*earlier)
    open_words = F.col("left") - F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", open_words))
    whole = (F.col("size") > 0) & (F.col("part") == F.col("size"))
    return drawn.withColumn("part", part).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") + whole.cast("long")).cast("long").alias("copies"),
        F.when(whole, 0).otherwise(F.col("part")).cast("long").alias("part"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` (see ``mix_sources``) takes them.

    A document of which only a part is left is taken whole if that part is at least half of
    it, else not at all: texts are never cut.  Columns stay as they are; rows that repeat an
    id are each taken as often as the one that the mix takes most.
    """
    times = F.col("copies") + (F.col("part") * 2 >= F.greatest("size", F.lit(1))).cast("long")
    taken = mix.groupBy(F.col("doc_id").alias("_of_doc")).agg(F.max(times).cast("int").alias("_times"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_of_doc"))).where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_of_doc", "_times", "_copy"))
