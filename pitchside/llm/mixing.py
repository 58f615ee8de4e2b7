"""Mix sources to target weights, repeating scarce sources a bounded number of times.

Every source gets a share of the mix by its weight, but no more than
``max_epochs`` times its own words; what it can't take goes to the others by
weight, until no source is above its limit. A source's target is then met by
taking all its documents a whole number of times and once more those whose
seeded hash lies below a cut. One document more may follow if that ends nearer
to the target. Built from DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.joins import small_side
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_WEIGHTS = (3.0, 1.0, 2.0)
DEFAULT_TOTAL = 1.5
DEFAULT_EPOCHS = 2.0
# Hash buckets of a source; only the bucket that holds the cut is put in order.
_BUCKETS = 4096
# Later fills take smaller documents into what a large one at the cut left open.
_FILLS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS,
                   total: float = DEFAULT_TOTAL, max_epochs: float = DEFAULT_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, which has one row a source.

    The weights are dealt to the sources in code-point order, null last, and
    repeat. ``total`` is the size of the mix as a multiple of all words. With
    sources ordered by how soon they fill up, each position gives the level at
    which the later sources would use up what the earlier ones leave; the
    highest of these levels is the one at which the whole mix is used.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(total))
    return (
        sizes.withColumn("_weight", weight).withColumn("_cap", cap)
        .withColumn("_level", (budget - filled) / later)
        .withColumn("target", F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_level")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, total: float = DEFAULT_TOTAL,
                max_epochs: float = DEFAULT_EPOCHS, seed: int = 0) -> DataFrame:
    """Add to every document how often the mix takes it.

    New columns: ``size`` (words), ``source_size`` and ``target`` (of its
    source) and ``repeats`` (0 or more). They replace columns of the same
    names. Rows without text have size 0; rows without a source form a source
    of their own. Equal ids are taken equally often. The choice depends only
    on ids, sizes and ``seed``, so a rerun repeats it.
    """
    docs = docs.drop("size", "source_size", "target", "repeats")
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    bucket = F.pmod(F.shiftright(place, 20), F.lit(_BUCKETS))
    rows = materialize(docs.select("source", word_count(F.col("text")).alias("size"), place.alias("_place"),
                                   bucket.alias("_bucket")), "mix")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = small_side(
        source_targets(totals, weights, total, max_epochs).withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("need", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumnRenamed("source", "of")
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    once_more = F.lit(False)
    for number in range(_FILLS):
        plan = small_side(_cut(rows.join(plan, same).where(~once_more), plan, number))
        once_more = once_more | _below(number)
    plan = small_side(_nearest(rows.join(plan, same).where(~once_more), plan))
    once_more = once_more | F.coalesce((F.col("_place") == F.col("last")) & _may_close("size"), F.lit(False))
    return (
        docs.withColumn("size", word_count(F.col("text"))).withColumn("_place", place).withColumn("_bucket", bucket)
        .join(plan.select("of", "source_size", "target", "whole", "need", "last", *[f"cut{k}" for k in range(_FILLS)]), same)
        .withColumn("repeats", F.col("whole") + once_more.cast("long"))
        .drop("_place", "_bucket", "of", "whole", "need", "last", *[f"cut{k}" for k in range(_FILLS)])
    )


def _below(number: int) -> Column:
    """Whether a document lies below its source's cut and is no larger than what that cut had to fill."""
    cut = F.col(f"cut{number}")
    ahead = (F.col("_bucket") < cut["bucket"]) | ((F.col("_bucket") == cut["bucket"]) & (F.col("_place") <= cut["place"]))
    return F.coalesce((F.col("size") > 0) & (F.col("size") <= cut["room"]) & ahead, F.lit(False))


def _cut(left: DataFrame, plan: DataFrame, number: int) -> DataFrame:
    """Add the cut up to which the documents in ``left`` fit into each source's ``need``.

    Documents larger than the need are passed over. ``need`` becomes what the
    cut leaves open, which is less than the first document beyond it.
    """
    fits = left.where("size > 0 and size <= need").select("source", "_bucket", "_place", "size", "need")
    buckets = fits.groupBy("source", "_bucket").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("_bucket"))
    ends = (
        buckets.withColumn("upto", upto).groupBy("source")
        .agg(F.min(F.when(F.col("upto") > F.col("need"), F.col("_bucket"))).alias("bucket"),
             F.max(F.when(F.col("upto") <= F.col("need"), F.col("upto"))).alias("full"))
        .select(F.col("source").alias("of2"), F.coalesce("bucket", F.lit(_BUCKETS)).alias("bucket"),
                F.coalesce("full", F.lit(0)).alias("full"))
    )
    ends = small_side(ends)
    in_order = Window.partitionBy("source").orderBy("_place")
    last = (
        fits.join(ends, F.col("source").eqNullSafe(F.col("of2")) & (F.col("_bucket") == F.col("bucket")))
        .withColumn("upto", F.col("full") + F.sum("size").over(in_order)).where("upto <= need")
        .groupBy(F.col("source").alias("of3")).agg(F.max("_place").alias("place"), F.max("upto").alias("filled"))
    )
    room = F.struct("bucket", "place", F.col("need").alias("room"))
    return (
        plan.join(ends, F.col("of").eqNullSafe(F.col("of2")), "left")
        .join(last, F.col("of").eqNullSafe(F.col("of3")), "left")
        .withColumn(f"cut{number}", room)
        .withColumn("need", F.col("need") - F.coalesce("filled", "full", F.lit(0)))
        .drop("of2", "of3", "bucket", "place", "full", "filled")
    )


def _may_close(size: str) -> Column:
    """Whether so many words more bring a source nearer to its target, be it from below or above."""
    return (F.col(size) > 0) & (F.col(size) < 2 * F.col("need"))


def _nearest(left: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``last``: the document in ``left`` that brings each source nearest to its target, if one does."""
    documents = left.where(_may_close("size")).groupBy("source", "_place").agg(
        F.sum("size").alias("words"), F.first("need").alias("need"))
    last = documents.where(_may_close("words")).groupBy(F.col("source").alias("of2")).agg(
        F.min_by("_place", F.struct(F.abs(F.col("words") - F.col("need")), F.col("_place"))).alias("last"))
    return plan.join(last, F.col("of").eqNullSafe(F.col("of2")), "left").drop("of2")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the default mix takes of every stored document."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
