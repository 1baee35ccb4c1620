"""Quality rules: plain text statistics and an n-gram likelihood ratio.

Trusted texts and the whole corpus each give a multinomial over hashed runs of
four bytes. A document's score is the mean log-ratio of the two over all its
runs, so that length does not matter; text unlike the trusted ones scores far
below zero. Every document is decided by fixed thresholds, nothing is drawn.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.llm.tables import read_table, small_side, with_package
from tifo.llm.words import gram_hashes, line_spans, mix, span_hashes, text_blocks, word_spans

RUN_BYTES, BUCKET_BITS = 4, 14
#: Weight of the corpus in the trusted model, as a share of the trusted runs.
PRIOR = 0.02
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_SCORE = 50, 50, -0.3

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def byte_runs(data: np.ndarray) -> np.ndarray:
    """Bucket of the run of bytes that starts at each byte but the last few."""
    n = max(0, len(data) - RUN_BYTES + 1)
    key = np.zeros(n, np.uint32)
    for place in range(RUN_BYTES):
        key = (key << np.uint32(8)) | data[place:place + n]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _within_rows(offsets: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which runs of ``size`` items start and end in the same row."""
    inside = np.ones(max(0, total - size + 1), bool)
    for back in range(1, size):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside


def _count_runs(batches):
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        trusted = np.array(batch["trusted"].to_pylist(), bool)
        at = 0
        for data, offsets in text_blocks(batch["text"]):
            runs = byte_runs(data)[_within_rows(offsets, RUN_BYTES, len(data))]
            counts[0] += np.bincount(runs, minlength=counts.shape[1])
            rows = len(offsets) - 1
            for row in np.flatnonzero(trusted[at:at + rows]):
                counts[1] += np.bincount(byte_runs(data[offsets[row]:offsets[row + 1]]), minlength=counts.shape[1])
            at += rows
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                          ["bucket", "n_all", "n_trusted"])


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log-ratio of trusted to corpus probability of every bucket; zeros without trusted text."""
    ids = small_side(trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct())
    marked = (docs.join(ids, docs["doc_id"] == ids["trusted_id"], "left")
              .select(F.col("trusted_id").isNotNull().alias("trusted"), "text"))
    counts = (with_package(marked).mapInArrow(_count_runs, "bucket long, n_all long, n_trusted long")
              .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_trusted")).collect())  # a fixed number of buckets
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    if sum(r[2] for r in counts):
        bucket, everywhere, trusted = np.array(counts, float).T
        corpus = everywhere / everywhere.sum()
        ratios[bucket.astype(int)] = np.log((trusted / trusted.sum() + PRIOR * corpus) / (1 + PRIOR) / corpus)
    return ratios


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, again


def block_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The plain statistics of each row of a block of texts."""
    starts, ends, words = word_spans(data, offsets)
    n_rows = len(offsets) - 1
    salt = mix(np.arange(1, n_rows + 1, dtype=np.uint64))
    per_row = lambda flags, cuts: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[cuts])
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    chars = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))

    line_starts, line_ends, row, _ = line_spans(data, offsets)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, row = line_starts[full], line_ends[full], row[full]
    again = _repeats(span_hashes(data, line_starts, line_ends, fold_case=False) ^ salt[row])[1]

    covered = np.zeros(len(starts), bool)
    if len(starts) > 2:
        windows = gram_hashes(span_hashes(data, starts, ends, fold_case=False), 3)
        at = np.flatnonzero(_within_rows(words, 3, len(starts)))
        at = at[_repeats(windows[at] ^ salt[np.searchsorted(words, at, "right") - 1])[0]]
        for place in range(3):
            covered[at + place] = True
    return {"n_words": np.diff(words), "word_chars": np.diff(chars[words]), "n_symbols": per_row(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(row[again], minlength=n_rows), "n_repeat_words": per_row(covered, words)}


def judge(texts: pa.Array, ratios: np.ndarray) -> pa.StructArray:
    """Statistics and mean log-ratio of each text."""
    columns = {name: [np.zeros(0, np.int64)] for name in STATS} | {"score": [np.zeros(0)]}
    for data, offsets in text_blocks(texts):
        for name, values in block_stats(data, offsets).items():
            columns[name].append(values)
        sums = np.concatenate(([0], np.cumsum(ratios[byte_runs(data)], dtype=float), np.zeros(RUN_BYTES)))
        last = np.maximum(offsets[1:] - RUN_BYTES + 1, offsets[:-1])
        columns["score"].append((sums[last] - sums[offsets[:-1]]) / np.maximum(1, last - offsets[:-1]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(v)) for v in columns.values()], list(columns))


def with_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` with text statistics, a likelihood-ratio score and the verdict ``kept``.

    ``docs`` needs ``doc_id`` and ``text``, ``trusted_ids`` a column ``doc_id``.
    Added are n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words, score, base_failed (under 50 words, or more
    than half of them in repeated three-word windows) and kept (neither
    base_failed nor a score under the threshold). Input columns with these names
    are replaced, all others stay. A null or empty text has zero statistics and
    fails. Without trusted texts every score is 0 and only the statistics decide.
    """
    ratios = likelihood_ratios(docs.select("doc_id", "text"), trusted_ids)
    kind = ", ".join(f"{name}: bigint" for name in STATS) + ", score: double"

    @F.arrow_udf(f"struct<{kind}>")
    def judged(texts: pa.Array) -> pa.Array:
        return judge(texts, ratios)

    found = docs.withColumn("_judged", judged("text"))
    found = found.withColumns({name: F.col(f"_judged.{name}") for name in (*STATS, "score")}).drop("_judged")
    found = found.withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
    return found.withColumn("kept", F.expr(f"not base_failed and score >= {MIN_SCORE}"))


def trusted_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, tables_root, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Statistics, score and verdict of every document."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    return (with_quality(docs, trusted_documents(spark, tables_root))
            .select("doc_id", *STATS, "base_failed", "kept", "score"))


def good_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, columns unchanged."""
    judged = with_quality(docs.select(F.struct("*").alias("_row"), "doc_id", "text"), trusted_ids)
    return judged.where("kept").select("_row.*")
