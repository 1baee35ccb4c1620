"""Lines repeated across a corpus, exactly or with one word changed.

Exact repeats of any length are equal hashes. One word is too much of a short
line to call two of them the same, so near repeats need five words or more.
Every such line also stands for the lines it becomes with one word left out. Two
lines that become equal by leaving out the word at the same place differ in one
word; a line that equals another with a word left out lacks that word. Both are
one word edit, so joining equal shortened lines finds all lines within the
bound, and the place is the check of the distance. The earliest line by doc_id
and position stays.

Lines within one edit also agree on their first or last half. Only lines whose
half occurs in another line are shortened, and only what two different lines
become is looked at further. Bitmaps of fixed size hold these shared halves and
shortened lines; a chance hit in them costs work but changes no result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tifo.llm.tables import read_table, saved, with_package
from tifo.llm.words import Sequences, line_spans, mix, span_hashes, text_blocks, word_spans

#: Lines with fewer words repeat each other only exactly.
MIN_WORDS = 5
BITMAP_BITS, PIECE_BITS = 26, 15
WHOLE = -1


def worded_lines(texts: pa.Array, least: int):
    """Per block: rows, line numbers, first and end word, and hash of its lines of ``least`` or more words."""
    at = 0
    for data, offsets in text_blocks(texts):
        starts, ends, _ = word_spans(data, offsets)
        line_starts, line_ends, rows, numbers = line_spans(data, offsets)
        first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        full = last - first >= least
        words = Sequences(span_hashes(data, starts, ends))
        first, last = first[full], last[full]
        yield rows[full] + at, numbers[full], first, last, words, mix(words.raw(first, last))
        at += len(offsets) - 1


def half_keys(words: Sequences, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of the halves of each line, as the shorter and as the longer of a pair."""
    keys = []
    for shorter in (last - first, last - first - 1):
        half = shorter // 2
        tag = shorter.astype(np.uint64) * np.uint64(2)
        keys += [mix(words.raw(first, first + half) + tag), mix(words.raw(last - shorter + half, last) + tag + np.uint64(1))]
    return np.stack(keys, axis=1) if len(first) else np.zeros((0, 4), np.uint64)


def _lines(batches):
    for batch in batches:
        ids, texts = batch["doc_id"], batch["text_id"]
        for rows, numbers, first, last, words, line in worded_lines(batch["text"], 1):
            halves, short = half_keys(words, first, last).view(np.int64), last - first < MIN_WORDS
            yield pa.record_batch([pa.array(line.view(np.int64)), ids.take(pa.array(rows)), texts.take(pa.array(rows)),
                                   pa.array(numbers, pa.int32()), *(pa.array(halves[:, i].copy(), mask=short) for i in range(4))],
                                  ["line", "doc_id", "text_id", "number", "h0", "h1", "h2", "h3"])


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys >> np.uint64(64 - BITMAP_BITS)
    return ((bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _shortened(batches, halves, wanted=None):
    """Lines with a half in the bitmap ``halves``, whole and shortened; with ``wanted``, only results in that bitmap."""
    seen: dict[int, tuple] = {}
    for batch in batches:
        ids = batch["doc_id"]
        for rows, numbers, first, last, words, line in worded_lines(batch["text"], MIN_WORDS):
            shared = marked(halves, half_keys(words, first, last)).any(axis=1)
            chosen = []
            for i in np.flatnonzero(shared).tolist():  # copies of a line count once, by the earliest so far
                doc_id = ids[int(rows[i])].as_py()
                place = (doc_id is not None, doc_id or 0, int(numbers[i]))
                if place < seen.get(int(line[i]), (2,)):
                    if len(seen) < 500_000:
                        seen[int(line[i])] = place
                    chosen.append(i)
            chosen = np.array(chosen, np.int64)
            size = (last - first)[chosen]
            of = np.repeat(chosen, size)
            place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            short = np.concatenate((line[chosen], mix(words.without(first[of], last[of], first[of] + place))))
            of, place = np.concatenate((chosen, of)), np.concatenate((np.full(len(chosen), WHOLE), place))
            if wanted is not None:
                kept = marked(wanted, short)
                short, of, place = short[kept], of[kept], place[kept]
            for a in range(0, len(of), 200_000):
                part = slice(a, a + 200_000)
                yield pa.record_batch([
                    pa.array(short[part].view(np.int64)), pa.array(place[part], pa.int32()),
                    pa.array(line[of[part]].view(np.int64)), ids.take(pa.array(rows[of[part]])),
                    pa.array(numbers[of[part]], pa.int32())], ["short", "place", "line", "doc_id", "number"])


def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; null where there are none to remove."""
    kept = []
    for text, numbers in zip(texts, removed):
        gone = set(numbers.as_py() or ())
        kept.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
    return pa.array(kept, pa.string())


def shared_keys(lines: DataFrame) -> np.ndarray:
    """Bitmap of the keys that more than one distinct line has, from rows (key, line)."""
    keys = lines.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high")
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    pieces = (keys.groupBy(F.shiftright(bit, PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << PIECE_BITS) - 1))).alias("bits")).collect())
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    size = 1 << (PIECE_BITS - 3)
    for row in pieces:
        bitmap[row["piece"] * size:(row["piece"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, text_id, number), where text_id is xxhash64 of the text."""
    texts = with_package(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text"))
    lines = saved(texts.mapInArrow(_lines, "line long, doc_id long, text_id long, number int, h0 long, h1 long, h2 long, h3 long"))
    place = F.struct("doc_id", "number")
    halves = shared_keys(lines.where("h0 is not null").select(F.explode(F.array("h0", "h1", "h2", "h3")).alias("key"), "line"))

    def shortened(**bitmaps) -> DataFrame:
        return texts.select("doc_id", "text").mapInArrow(partial(_shortened, halves=halves, **bitmaps),
                                                         "short long, place int, line long, doc_id long, number int")

    short = shortened(wanted=shared_keys(shortened().select(F.col("short").alias("key"), "line")))
    # Whole lines meet all lines shortened to them; shortened lines meet whole ones and those cut at the same place.
    # A shortened line has few places but may stand for any number of lines, so its minima are grouped and joined back.
    groups = short.groupBy("short", "place").agg(F.min(place).alias("first"))
    together, whole = Window.partitionBy("short"), F.col("place") == WHOLE
    earliest = (F.when(whole, F.min("first").over(together))
                .otherwise(F.least("first", F.min(F.when(whole, F.col("first"))).over(together))))
    shared = groups.select("short", "place", earliest.alias("near"))
    near = short.select("short", "place", "line").join(shared, ["short", "place"]).groupBy("line").agg(F.min("near").alias("near"))
    first = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    found = (first.join(near, "line", "left").withColumn("stays", F.expr("near is null or near >= first"))
             .where("times > 1 or not stays").select("line", "first", "stays"))
    return (lines.select("line", "doc_id", "text_id", "number").join(found, "line")
            .where(~(F.col("stays") & (place == F.col("first")))).select("doc_id", "text_id", "number"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one.

    Lines of five or more words repeat each other within one word edit, shorter
    ones when all their words are equal. A-Z count as a-z. Lines without words stay.

    ``docs`` needs doc_id (a whole number) and text; lines are split at ``\\n``.
    Earlier means a smaller doc_id, null first, then a smaller line number.
    ``text`` is rewritten and the array ``removed_lines`` added (replaced if
    present); other columns stay. A null or empty text is unchanged. Rows equal in doc_id and text count as one.
    """
    drop = (repeated_lines(docs).distinct().groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list("number")).alias("_numbers"))
            .select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_numbers"))
    joined = docs.drop("removed_lines").join(
        drop, docs["doc_id"].cast("long").eqNullSafe(drop["_doc"]) & (F.xxhash64(docs["text"]) == drop["_text"]), "left")
    kept = F.arrow_udf(_without_lines, "string")(F.when(F.col("_numbers").isNotNull(), F.col("text")), "_numbers")
    return (joined.withColumn("text", F.when(F.col("_numbers").isNull(), F.col("text")).otherwise(kept))
            .withColumn("removed_lines", F.coalesce("_numbers", F.array().cast("array<int>"))).drop("_doc", "_text", "_numbers"))


def deduplicated_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document without its repeated lines, and the numbers of those removed."""
    return without_repeated_lines(read_table(spark, tables_root, "documents").select("doc_id", "text"))
