"""Mixing document sources to target word counts by entropy balancing.

Rates r of the documents should stay as near to 1 as their sources' targets allow:
minimise the sum over documents of size * (r log r - r + 1), so that every word
counts alike, subject to each source's words adding up to its target. The dual has
one variable per source, r = exp(variable), and its gradient and curvature need only
the source's words, which one aggregate over the documents gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import staged

MOST_COPIES = 3
NEWTON_STEPS = 60
CELLS = 4096


def word_count(text):
    """Words of a text: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table of one row per source (part, source, source_size), each part on its own.

    Sources in code point order, a null one last, weigh 1, 2, 3 and so on again.
    Together they get as many words as there are; none gets more than MOST_COPIES
    times what it has, and what that leaves goes to the others by weight. With the
    sources sorted by the level at which they reach that limit, the common level is
    the highest that any cut between limited and unlimited sources gives.
    """
    order = Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    limit = MOST_COPIES * F.col("source_size")
    by_level = Window.partitionBy("part").orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy("part")
    total = F.sum("source_size").over(everything)
    limited = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    cut = weighed.withColumn("level", (total - limited) / open_weight)
    level = F.max("level").over(everything)
    return cut.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("weight", "level")


def balance(targets: DataFrame) -> DataFrame:
    """Add ``rate``, the exponential of the dual variable that meets each source's target.

    Newton's step on the convex dual, source_size * exp(v) - target * v, is
    v - 1 + target / (source_size * exp(v)).
    """
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                         lambda v, _: v - 1 + F.col("target") / (F.col("source_size") * F.exp(v)))
    return targets.withColumn("rate", F.when(F.col("source_size") > 0, F.exp(solved)).otherwise(0.0))


def hash_cell(doc_id, text):
    """One of CELLS cells for a row; the same on every run."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(CELLS)).cast("int")


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per source of ``sizes`` (part, source, size, cell): of_part, of_source, source_size, target, rate,
    whole and last_cell. A document is taken ``whole`` times, and once more in cells up to last_cell."""
    cells = staged(sizes.groupBy("part", "source", "cell").agg(F.sum("size").alias("words")), "mixing")
    rates = balance(source_targets(cells.groupBy("part", "source").agg(F.sum("words").alias("source_size"))))
    rates = rates.withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("int"))
    rates = rates.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    rates = rates.withColumnsRenamed({"part": "of_part", "source": "of_source"})
    so_far = F.sum("words").over(Window.partitionBy("part", "source").orderBy("cell"))
    ends = cells.withColumn("middle", so_far - F.col("words") / 2)
    ends = ends.join(rates, _same_source())
    last = F.max(F.when(F.col("middle") < F.col("missing"), F.col("cell")))
    return ends.groupBy("of_part", "of_source", "source_size", "target", "rate", "whole").agg(
        F.coalesce(last, F.lit(-1)).alias("last_cell"))


def _same_source() -> Column:
    return F.col("part").eqNullSafe(F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source"))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("whole") + (F.col("cell") <= F.col("last_cell")).cast("int")
    return rows.join(plan, _same_source()).withColumn("copies", copies)


def mix_to_targets(docs: DataFrame) -> DataFrame:
    """How often to take each document so that its source comes to its target.

    Returns one row per row of ``docs``: doc_id, source, size (words), source_size,
    target, rate, copies and taken (words with repeats). A rate between two whole
    numbers is rounded up for documents in the order of a hash until the source has its
    words, so reruns agree and a source is off by at most half of what one of CELLS hash
    cells holds, or half a document. Null texts count as empty; a null source is a source
    like any other. An empty table gives an empty result. Other columns are ignored.
    """
    sizes = staged(docs.select("doc_id", F.lit("").alias("part"), "source", word_count(F.col("text")).alias("size"),
                               hash_cell("doc_id", "text").alias("cell")), "mixing")
    return _with_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, within: Column | None = None) -> DataFrame:
    """The rows of ``docs`` repeated, or left out, as ``mix_to_targets`` says, for each value of ``within`` on its own."""
    part = F.lit("") if within is None else within
    rows = docs.withColumns({"part": part, "cell": hash_cell("doc_id", "text")})
    plan = plan_mix(rows.select("part", "source", "cell", word_count(F.col("text")).alias("size")))
    taken = _with_copies(rows, plan).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
