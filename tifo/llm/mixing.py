"""Mixing sources to target weights by repeating or thinning their documents.

Sizes are summed per source, target sizes follow from the weights, and their
ratio is the source's repetition rate. A document is taken floor(rate) times,
and once more when a number hashed from its id falls below the fraction, so
that reruns take the same documents. A few long documents can carry a small
source far off its target; each source therefore uses the one of several hash
seeds whose draws come nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tifo.llm.tables import read_table, saved, small_side

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEEDS = tuple(range(16))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def ranked(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, null last, without sorting them in one task."""
    order = F.col("source").asc_nulls_last()
    place = F.monotonically_increasing_id()
    placed = saved(sources.repartitionByRange(order).sortWithinPartitions(order)
                   .withColumns({"part": F.shiftright(place, 33), "place": place.bitwiseAND(F.lit((1 << 33) - 1))}))
    before, start = 0, {}
    for row in placed.groupBy("part").count().orderBy("part").collect():  # one row per partition
        start[row["part"]] = before
        before += row["count"]
    if not start:
        return placed.select("source", "source_size", F.col("place").alias("number"))
    starts = F.create_map(*(F.lit(x) for pair in start.items() for x in pair))
    return placed.select("source", "source_size", (F.col("place") + starts[F.col("part")]).alias("number"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target size of every source: weights repeat over the ranked sources and
    share the total size; a target stops at ``most`` times its source's size and
    the rest is shared again among the others."""
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    weighed = saved(ranked(sources).withColumns({"weight": weight, "most": F.col("source_size") * float(most)}))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        taken, free = weighed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (taken or 0.0)) / free if free else level
        if new <= level:
            break
        level = new
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _rate(most: int) -> Column:
    return F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)


def _copies(rate: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                 seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """Size, target and hash seed of every source of ``sizes`` (doc_id, source, size)."""
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    named = small_side(targets.withColumnRenamed("source", "_source"))
    drawn = (sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).groupBy("source", "source_size", "target")
             .agg(*(F.sum(_copies(_rate(most), F.lit(seed)) * F.col("size")).alias(f"n{seed}") for seed in seeds)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"n{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in seeds)))
    return drawn.select("source", "source_size", "target", nearest["seed"].alias("seed"))


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies (times taken).

    ``docs`` needs doc_id, text and source; other columns stay, those with the
    added names are replaced. A null text has size 0, a null source is a source
    of its own, and a source without words is not taken. Rows that share a
    doc_id share the draw.
    """
    sized = docs.withColumn("size", word_count()).drop("source_size", "target", "copies")
    rates = small_side(saved(source_rates(saved(sized.select("doc_id", "source", "size")), weights, most))
                       .withColumnsRenamed({"source": "_source", "seed": "_seed"}))
    return (sized.join(rates, sized["source"].eqNullSafe(rates["_source"]))
            .withColumn("copies", _copies(_rate(most), F.col("_seed"))).drop("_source", "_seed"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the number of the ``copy``."""
    whole = with_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), weights, most)
    return (whole.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .select("_row.*", "_copy").drop("copy").withColumnRenamed("_copy", "copy"))


def document_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
