"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Every word falls into one
of BINS bins and draws, from generators that its hash seeds, two gamma variates r and
c and a uniform b. With t = floor(log(weight) / r + b), the word with the least
log(c) - r * (t - b + 1) is its bin's sample, together with t. Two texts have the same
sample in a bin with a probability equal to the generalised Jaccard similarity of
the words in it. Drawing one sample from each bin instead of BINS samples from all
words takes one pass over the words (bin-wise consistent weighted sampling).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
RANGES_PER_PARTITION = 4


def with_samples(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add array column ``name``: for each bin that has a word, bin * 65536 + 16 bits of its sample.

    Sorting the hashes of the words brings repeats together, so a word's weight is the
    distance to the next start of a run. Candidates are packed into one integer each (bin,
    order within the bin, sample), so that sorting them puts each bin's sample first.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.withColumn("_h", F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
    places = F.when(F.size("_h") > 0, F.sequence(F.lit(0), F.size("_h") - 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_s", F.filter(places, lambda i: (i == 0) | (F.get("_h", i) != F.get("_h", i - 1))))
    rows = rows.withColumn("_c", F.sort_array(F.transform("_s", lambda i, j: _candidate(
        F.get("_h", i), F.coalesce(F.get("_s", j + 1), F.size("_h")) - i))))
    bins = F.transform("_c", lambda c: F.shiftright(c, 56))
    rows = rows.withColumn("_b", bins)
    first = F.filter(F.transform("_c", lambda c, j: F.when((j == 0) | (F.get("_b", j) != F.get("_b", j - 1)), c)),
                     lambda c: c.isNotNull())
    packed = F.transform(first, lambda c: (F.shiftright(c, 56) * 65536 + c.bitwiseAND(F.lit(65535))).cast("int"))
    return rows.withColumn(name, packed).drop("_h", "_s", "_c", "_b")


def _candidate(word: Column, weight: Column) -> Column:
    """A word's draw: 7 bits for its bin, 40 for log(c) - r * (t - b + 1), 16 to tell the sample."""
    one, two = F.xxhash64(word, F.lit(1)), F.xxhash64(word, F.lit(2))

    def uniform(bits: Column, shift: int) -> Column:
        return (F.shiftright(bits, shift).bitwiseAND(F.lit((1 << 24) - 1)) + 0.5) / float(1 << 24)

    r = -F.log(uniform(one, 0) * uniform(one, 24))
    log_c = F.log(-F.log(uniform(two, 0) * uniform(two, 24)))
    b = (F.shiftrightunsigned(one, 48).bitwiseXOR(F.shiftrightunsigned(two, 48)) + 0.5) / 65536.0

    def pack(t: Column) -> Column:
        order = ((log_c - r * (t - b + 1) + 1024) * float(1 << 28)).cast("long")
        sample = F.xxhash64(word, t).bitwiseAND(F.lit(65535))
        return F.shiftleft(F.pmod(word, F.lit(BINS)), 56) + F.shiftleft(order, 16) + sample

    # a single occurrence always has t = 0; saying so spares most words half of the work
    return F.when(weight == 1, pack(F.lit(0).cast("long"))).otherwise(pack(F.floor(F.log(weight) / r + b)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either text whose samples agree; 1 for two texts without words."""
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(sampled: Column) -> Column:
    """Six hex digits for each bin used: its number and its sample."""
    return F.array_join(F.transform(sampled, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(part, guest, place, tie, doc_id, text): documents in parts by descending doc_id, each part followed
    by a copy of the document that comes after it (a guest), so that no order over all rows is needed.

    Part borders are approximate quantiles of doc_id, a few for each shuffle partition.
    Rows that share a doc_id are ordered by a hash of the text; rows without one come last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("at", F.col("place").cast("double"))
    # an empty table has no quantiles, and any border cuts it
    borders = rows.approxQuantile("at", [i / parts for i in range(1, parts)], 1 / (4 * parts)) or [0.0]
    cut = Bucketizer(splits=[-math.inf, *sorted(set(borders)), math.inf], inputCol="at", outputCol="part")
    rows = cut.transform(rows).drop("at")
    heads = rows.groupBy("part").agg(F.max(F.struct("place", "tie")).alias("head"))
    # one row per part, so both the window over them and the broadcast are bounded by the number of borders
    before = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    heads = heads.select("part", "head.place", "head.tie", before.alias("host"))
    rows = rows.join(F.broadcast(heads), ["part", "place", "tie"], "left")
    own = F.struct("part", F.lit(False).alias("guest"))
    also = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    spots = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, also))
    return rows.select(F.explode(spots).alias("spot"), "place", "tie", "doc_id", "text").select(
        "spot.part", "spot.guest", "place", "tie", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and say how alike the fingerprints are.

    The edited copy has the last third of the code points replaced by as many from the
    start of the next document (by descending doc_id; the first follows the last).
    Returns one row per row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the
    next document, 0 to 1). Null texts count as empty; an only document is its own next.
    """
    rows = with_next_text(docs)
    order = Window.partitionBy("part").orderBy("guest", F.desc("place"), F.desc("tie"))
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    rows = rows.withColumn("edited", edited).drop("next_text")
    rows = with_samples(with_samples(rows, "text", "own"), "edited", "changed")
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256)).drop("text", "edited")
    rows = rows.withColumn("following", F.lead("own").over(order)).where("not guest")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
