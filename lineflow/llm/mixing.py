"""Mixes the sources of a collection to target weights by repeating or leaving out documents.

The words of each source are added up and compared with its target. The ratio is how often
each of its documents has to appear: as many whole times as the ratio has, and once more
with the probability of its fraction. A hash of the document's id draws the extra copies. It is
compared with a limit that is set for documents of about the same size, so that the drawn
ones make up the fraction of every size and a few long documents cannot spoil the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.rows import unfolded
from lineflow.operators.joins import broadcast_if_small
from lineflow.session import materialize

CELLS = 4096


def word_count(text: str) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in string order, null last, get the weights 1, 2, 3, 1, 2, 3 and so on, and share
    the total size by weight. No target passes ``most_repeats`` times the size of its source;
    what is over goes to the others by weight. All windows here run over one row per source.

    In order of size per weight, the sources that reach their limit come first. The share of
    a unit of weight among the rest is what they leave, divided by the remaining weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1
    sums = sums.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(most_repeats)})
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heavier = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = sums.withColumn("unit", left / heavier).withColumn(
        "unit", F.when(F.col("limit") >= F.col("unit") * F.col("weight"), F.col("unit"))
    )
    # The first source below its limit fixes the share of all that follow.
    unit = F.first("unit", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.when(unit.isNull(), F.col("limit")).otherwise(F.least("limit", unit * F.col("weight")))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def _chance(key: Column, seed: int) -> Column:
    """A number from 0 to 1, drawn from a document's key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _size_class(size: Column) -> Column:
    """Documents of one class differ by a fifth in size at most."""
    return F.when(size > 0, F.floor(F.log2(size) * 4)).otherwise(-1).cast("int")


def _extra_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, size_class, rate, extra``: documents whose chance is under ``extra`` get one copy more.

    From the largest class of a source to the smallest, the drawn documents are to be the
    fraction of all so far, rounded; so the number in each class is known, and with it the
    chance below which that many lie. Chances are counted in :data:`CELLS` equal cells, and a
    limit within a cell is set in proportion. ``docs`` has ``source, size_class, chance``.
    """
    cells = docs.groupBy("source", "size_class", F.floor(F.col("chance") * CELLS).alias("cell")).agg(F.count("*").alias("n"))
    classes = cells.groupBy("source", "size_class").agg(F.sum("n").alias("members"))
    so_far = F.sum("members").over(Window.partitionBy("source").orderBy(F.desc("size_class")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    fraction = F.col("rate") - F.floor("rate")
    drawn = F.floor(F.col("so_far") * fraction + 0.5) - F.floor((F.col("so_far") - F.col("members")) * fraction + 0.5)
    classes = (
        classes.withColumn("so_far", so_far)
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .select("source", "size_class", "source_size", "target", "rate", drawn.alias("drawn"))
    )
    below = Window.partitionBy("source", "size_class").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counted = cells.withColumn("below", F.coalesce(F.sum("n").over(below), F.lit(0))).select(
        F.col("source").alias("of"), F.col("size_class").alias("class"), "cell", "n", "below"
    )
    last = (F.col("below") <= F.col("drawn")) & (F.col("drawn") < F.col("below") + F.col("n"))
    limit = (F.col("cell") + (F.col("drawn") - F.col("below")) / F.col("n")) / CELLS
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("class"))
    return (
        classes.join(counted, same & last, "left")  # no cell is the last one where all are drawn
        .select("source", "size_class", "source_size", "target", "rate", F.coalesce(limit, F.lit(1.0)).alias("extra"))
    )


def plan_mix(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: Column | None = None, text: str = "text", seed: int = 0
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words of the text unless another column is given. Null sources
    are one source; sources without any words have the target 0 and their documents no
    copies. Rows with the same id share their chance, so equal rows are copied alike. Columns
    with the names of the new ones are replaced. What a source gives differs from its target
    by about half of its largest document at most.
    """
    size = word_count(text) if size is None else size
    chance = _chance(F.col(doc_id), seed)
    sized = docs.select(F.col(source).alias("source"), size.alias("size"), chance.alias("chance"))
    sized = materialize(sized.withColumn("size_class", _size_class(F.col("size"))), "sizes")
    plan = _extra_copies(sized, source_targets(sized)).withColumnsRenamed({"source": "of", "size_class": "class"})
    plan = broadcast_if_small(materialize(plan, "mix-plan"))  # some dozen rows a source
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), chance.alias("chance"), size.alias("size"))
    same = F.col("source").eqNullSafe(F.col("of")) & (_size_class(F.col("size")) == F.col("class"))
    return rows.join(plan, same).select(
        unfolded(
            "row",
            docs.columns,
            size=F.col("size"),
            source_size=F.col("source_size"),
            target=F.col("target"),
            copies=(F.floor("rate") + (F.col("chance") < F.col("extra")).cast("long")).cast("long"),
        )
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixed collection: every row of ``docs`` as often as :func:`plan_mix` says."""
    planned = plan_mix(docs.select(F.struct("*").alias("row"), doc_id, source, text), doc_id, source, text=text, seed=seed)
    repeated = planned.select("row", F.explode(F.expr("array_repeat(0, cast(copies as int))")).alias("copy"))
    return repeated.select(unfolded("row", docs.columns))
