"""Benchmark items that leaked into documents.

Each run of five words that a document shares with a benchmark item proposes a
window of the document for that item, as long as the item and starting where it
would start. Windows and items get SimHash fingerprints, cut into one block more
than the allowed number of differing bits, so that any two fingerprints within
the radius agree on a block. A window is looked up among the blocks of the items
it was proposed for, so its comparisons do not grow with the benchmark. What
agrees is compared exactly, by the weighted overlap of all runs of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.llm.grams import with_grams, word_array
from tifo.llm.tables import read_table, saved, small_side, without_ids

WORDS = 5
#: At a similarity of 0.8 about 10 of 64 bits differ; more than 24 do in at most 3 of a million windows.
RADIUS = 24
MIN_SIMILARITY = 0.8
PAIR_OF_BITS = (1 << 32) | 1
#: A window: document, hash of its text, first word and number of word runs.
WINDOW = ("doc_id", "text_id", "start", "runs")


def counted(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Weight of every word run in each window (array column ``grams``)."""
    return windows.select(*keys, F.explode("grams").alias("gram")).groupBy(*keys, "gram").agg(F.count("*").alias("weight"))


def fingerprints(weights: DataFrame, keys: list[str]) -> DataFrame:
    """64-bit SimHash per key: each bit is the weighted majority among the runs.

    Two bits are counted in the two halves of one sum.
    """
    sums = [F.expr(f"sum((shiftrightunsigned(gram, {bit}) & {PAIR_OF_BITS}L) * weight)").alias(f"b{bit}") for bit in range(32)]
    counts = weights.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)
    count = [f"(b{bit} & {0xFFFFFFFF}L)" for bit in range(32)] + [f"shiftrightunsigned(b{bit}, 32)" for bit in range(32)]
    majority = " | ".join(f"if(2 * {count[bit]} > total, shiftleft(1L, {bit}), 0L)" for bit in range(64))
    return counts.select(*keys, "total", F.expr(majority).alias("fingerprint"))


def blocks(df: DataFrame, radius: int) -> DataFrame:
    """One row per block of the fingerprint, ``radius`` + 1 in all."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
             for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
    return df.select("*", F.explode(F.array(*parts)).alias("part")).select("*", "part.*").drop("part")


def gram_items(benchmark: DataFrame) -> DataFrame:
    """item_id, number of word runs and their hashes of every item long enough to have one."""
    items = with_grams(benchmark.select("item_id", word_array(F.col("text")).alias("words")), WORDS).where("size(grams) > 0 and item_id is not null")
    return saved(items.withColumn("runs", F.size("grams")).dropDuplicates(["item_id"]).select("item_id", "runs", "grams"))


def proposed_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places in a document where an item would start, given a word run they share: (*WINDOW, item_id)."""
    places = small_side(items.select("item_id", "runs", F.posexplode("grams").alias("place", "gram")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), word_array(F.col("text")).alias("words")).where(F.size("words") >= WORDS)
    grams = with_grams(texts, WORDS).select("doc_id", "text_id", F.posexplode_outer("grams").alias("at", "gram"))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")
    return saved(grams.join(places, "gram").select("doc_id", "text_id", start, "runs", "item_id").distinct())


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, with the best place.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of letters and digits, lower-cased. Returns
    doc_id, item_id, similarity (shared weight over joint weight of five-word
    runs, at least ``similarity``), first_word and n_words of the window; the
    earliest window wins a tie. Null, empty and items under five words match
    nothing. Rows that repeat an id count as one document or item.
    """
    items = gram_items(benchmark)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    proposed, keys = proposed_windows(docs, items), list(WINDOW)
    places = proposed.groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).agg(F.collect_set(F.struct("start", "runs")).alias("places"))
    places = small_side(places, entries="places")
    found = (docs.join(places, docs["doc_id"].eqNullSafe(places["_doc"]) & (docs["text_id"] == places["_text"]))
             .select("doc_id", "text_id", "places", word_array(F.col("text")).alias("words")))
    windows = (with_grams(found, WORDS).select("doc_id", "text_id", "grams", F.explode("places").alias("p"))
               .select("doc_id", "text_id", "p.start", "p.runs", F.slice("grams", F.col("p.start") + 1, F.col("p.runs")).alias("grams"))
               .dropDuplicates(keys))
    weights = saved(counted(windows, keys))

    item_weights = counted(items, ["item_id", "runs"])
    item_prints = blocks(fingerprints(item_weights, ["item_id", "runs"]).withColumnsRenamed({"total": "item_total"}), radius)
    prints = fingerprints(weights, keys)
    asked = proposed.join(prints, [proposed[k].eqNullSafe(prints[k]) for k in keys]).select(*(proposed[k] for k in keys), "item_id", "total", "fingerprint")
    near = (blocks(asked, radius)
            .join(item_prints.withColumnRenamed("fingerprint", "item_fingerprint").drop("runs"), ["item_id", "block", "bits"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
            .select(*keys, "item_id", "total", "item_total").distinct())

    shared = (near.join(weights, [near[k].eqNullSafe(weights[k]) for k in keys])
              .select(*(near[k] for k in keys), "item_id", "total", "item_total", "gram", "weight")
              .join(item_weights.select("item_id", "gram", F.col("weight").alias("item_weight")), ["item_id", "gram"])
              .groupBy(*keys, "item_id", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("shared")))
    scored = shared.withColumn("similarity", F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared")))
    best = F.max(F.struct("similarity", -F.col("start"), "runs"))
    return (scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), (F.col("best.runs") + WORDS - 1).alias("n_words")))


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents and the benchmark items they contain."""
    return leaked_items(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return without_ids(docs, leaked_items(docs, benchmark).select("doc_id").distinct())
