"""Toxic passages of texts, found as maximal runs of words that speak for toxicity.

Each word scores the log-odds of being in toxic against clean documents, or those of
its first few letters if they say more, since insults have endings too. The prior
counts are Dirichlet, from all documents of the corpus, and the score is what remains
of the log-odds after two standard errors, so that rare words say nothing. A small
cost for every word makes ordinary text sink. One scan over a text then finds all
its maximal runs (no part of such a run, and no longer run around it, scores more).

The highest runs of clean text follow an extreme-value law, whose rate comes from
labelled documents that no score was learned from. By it the runs of a document
together have a chance of arising in clean text of its length, and this chance and
the share of toxic documents give the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.llm.tables import read_table, saved, with_package
from tifo.llm.words import TERM_BYTES, gram_hashes, span_hashes, text_blocks, word_spans

#: Labelled documents learned from: so many at most, chosen by a hash of the id.
SAMPLE_DOCUMENTS = 100_000
#: Every word has a bucket in each of two tables and scores the lower of both, so that few words share a score.
TABLES, BUCKET_BITS = 2, 17
PRIOR_SHARE, STANDARD_ERRORS, WORD_COST = 0.3, 2.0, 0.05
#: Bytes of the beginnings that score besides the whole word.
BEGINNINGS = (5, 6, 7)
SIGNATURE_WORDS = 5
#: Runs are reported if clean text of that length has fewer than so many of them.
EXPECTED_RUNS = 0.05
TOXIC_FROM = 0.3


def plain_words(texts: pa.Array):
    """Per block of texts, the hashes of all words and of their beginnings, and each text's offsets into them."""
    for data, offsets in text_blocks(texts):
        data = TERM_BYTES[data]
        starts, ends, rows = word_spans(data, offsets)
        yield np.stack([span_hashes(data, starts, np.minimum(starts + size, ends)) for size in (len(data), *BEGINNINGS)]), rows


def buckets(words: np.ndarray) -> np.ndarray:
    """Place of each hash in each table, numbered through; tables come first."""
    return np.stack([((words >> np.uint64(BUCKET_BITS * n)) & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64) + (n << BUCKET_BITS)
                     for n in range(TABLES)])


def maximal_runs(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs (score, start, end) of a sequence, in order and in linear time."""
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=float)))
    up = np.flatnonzero(scores > 0)
    runs: list[tuple[float, float, int, int, int]] = []  # total before and after, start, end, last earlier run that begins lower
    for low, high, at in zip(total[up].tolist(), total[up + 1].tolist(), up.tolist()):
        start, behind = at, len(runs) - 1
        while True:
            while behind >= 0 and runs[behind][0] >= low:
                behind = runs[behind][4]
            if behind < 0 or runs[behind][1] >= high:
                break
            low, start, before = runs[behind][0], runs[behind][2], runs[behind][4]
            del runs[behind:]
            behind = before
        runs.append((low, high, start, at + 1, behind))
    return [(high - low, start, end) for low, high, start, end, _ in runs]


@dataclass
class ToxicityModel:
    """Word scores by bucket, the extreme-value law of clean text and the share of toxic documents."""
    scores: np.ndarray
    decay: float
    rate: float
    share: float

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        return self.scores[buckets(words)].min(axis=0).max(axis=0)

    def judge(self, scores: np.ndarray) -> tuple[float, list[dict]]:
        """Score of a document with these word scores, and its significant runs."""
        runs = maximal_runs(scores)
        if not runs:
            return 0.0, []
        level = log(max(self.rate * len(scores), 1.0))
        chance = combined_chance(sorted((self.decay * score - level for score, _, _ in runs), reverse=True))
        found = [{"start": start, "end": end, "score": score, "expected": exp(min(level - self.decay * score, 700))} for score, start, end in runs]
        return posterior(chance, self.share), [run for run in found if run["expected"] <= EXPECTED_RUNS]


def combined_chance(heights: list[float]) -> float:
    """Chance that clean text has runs as high as the best one, two, three ... of these together.

    Heights are in units of the extreme-value law. The sum of the best r has a
    tail of exp(-sum) * sum**(r-1) / (r! (r-1)!); halving the weight with each further
    run pays for choosing r.
    """
    best, total = 1.0, 0.0
    for r, height in enumerate(heights, 1):
        total += height
        if height <= 0 or total <= 0:
            break
        best = min(best, 1 - exp(-2 * exp(-total)) if r == 1 else exp(r * log(2) - total + (r - 1) * log(total) - lgamma(r + 1) - lgamma(r)))
    return best


def posterior(chance: float, share: float) -> float:
    """Probability of a toxic document: the least that the odds for a clean one can be at this chance, times their prior."""
    if chance >= exp(-1):
        return share * (1 - chance) / (1 - exp(-1))
    against = -exp(1) * chance * log(max(chance, 1e-300))
    return share / (share + (1 - share) * against)


def _signatures(batches):
    """The lowest hash of five words of each document, which copies and most near copies share."""
    for batch in batches:
        lowest = [int(gram_hashes(words[0, a:b], SIGNATURE_WORDS).min() >> np.uint64(1)) if b > a else -1
                  for words, rows in plain_words(batch["text"]) for a, b in zip(rows[:-1], rows[1:])]
        yield pa.record_batch([batch["doc_id"], batch["toxic"], pa.array(lowest, pa.int64())], ["doc_id", "toxic", "signature"])


def _count_words(batches):
    """Documents by bucket of their words: all, toxic and clean ones."""
    counts = np.zeros((3, TABLES << BUCKET_BITS), np.int64)
    for batch in batches:
        toxic, at = np.array(batch["toxic"].fill_null(-1)), 0
        for words, rows in plain_words(batch["text"]):
            width = TABLES << BUCKET_BITS
            keys = np.unique(np.repeat(np.arange(len(rows) - 1), np.diff(rows)) * width + buckets(words))
            place, kind = keys % width, toxic[at + keys // width]
            for row, chosen in enumerate((slice(None), kind == 1, kind == 0)):
                counts[row] += np.bincount(place[chosen], minlength=width)
            at += len(rows) - 1
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(seen), *(pa.array(c[seen]) for c in counts)], ["bucket", "everywhere", "toxic", "clean"])


def log_odds(everywhere: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against clean text, nearer to zero by some standard errors, less the cost of a word."""
    words = everywhere.sum() / TABLES
    weight = max(PRIOR_SHARE * (toxic.sum() + clean.sum()) / TABLES, 1.0)
    prior = weight * np.maximum(everywhere, 0.5) / words
    logit = lambda counts: np.log((counts + prior) / (counts.sum() / TABLES + weight - counts - prior).clip(0.5))
    odds = logit(toxic) - logit(clean)
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.sign(odds) * np.maximum(np.abs(odds) - STANDARD_ERRORS * error, 0) - WORD_COST


def decay_of(scores: np.ndarray, chances: np.ndarray) -> float:
    """The positive x for which exp(x * score) is 1 on average over clean words."""
    low, high = 0.0, 1.0
    mean = lambda x: float(chances @ np.exp(np.minimum(x * scores, 700)))
    while mean(high) < 1 and high < 4:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def _clean_maxima(batches, scores: np.ndarray, decay: float):
    """Length of each text times the extreme-value weight of its highest run."""
    model = ToxicityModel(scores, decay, 1.0, 0.0)
    for batch in batches:
        weights = [(b - a) * exp(-decay * max((run[0] for run in maximal_runs(model.word_scores(words[:, a:b]))), default=0.0))
                   for words, rows in plain_words(batch["text"]) for a, b in zip(rows[:-1], rows[1:]) if b > a]
        yield pa.record_batch([pa.array(weights, pa.float64())], ["weight"])


def learned(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); None without labelled texts of both kinds.

    At most about ``sample`` labels are used. Of documents that are copies of each
    other one counts. A quarter sets the extreme-value law, the others the word scores.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    draw = F.shiftrightunsigned(F.xxhash64("_labelled", F.lit("toxicity sample")), 1)
    chosen = F.broadcast(labels.where(draw < sample / max(labels.count(), 1) * 2.0 ** 63))  # about ``sample`` rows at most
    texts = with_package(docs.select("doc_id", "text"))
    marked = lambda ids, how: texts.join(ids, texts["doc_id"] == ids["_labelled"], how).select("doc_id", "text", "toxic")
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = marked(chosen, "inner").mapInArrow(_signatures, f"doc_id {kind}, toxic int, signature long").where("signature >= 0")
    single = saved(signed.groupBy("signature").agg(F.min(F.struct("doc_id", "toxic")).alias("_")).select(
        F.col("_.doc_id").alias("_labelled"), "_.toxic").distinct())
    tuning = F.pmod(F.xxhash64("_labelled", F.lit("tuning")), F.lit(4)) == 0
    counts = marked(F.broadcast(single.where(~tuning)), "left").mapInArrow(_count_words, "bucket long, everywhere long, toxic long, clean long")
    found = counts.groupBy("bucket").agg(F.sum("everywhere"), F.sum("toxic"), F.sum("clean")).toArrow()  # a fixed number of buckets
    everywhere, toxic, clean = np.zeros((3, TABLES << BUCKET_BITS))
    for column, target in zip(found.columns[1:], (everywhere, toxic, clean)):
        target[found.column(0).to_numpy()] = column.to_numpy()
    if not toxic.sum() or not clean.sum():
        return None
    scores = log_odds(everywhere, toxic, clean)
    seen = clean + 0.5 * (everywhere > 0)  # half a document for words that no clean one has
    decay = decay_of(scores, seen / seen.sum())
    calm = marked(F.broadcast(single.where(tuning & (F.col("toxic") == 0))), "inner").select("text")
    n, total = calm.mapInArrow(lambda batches: _clean_maxima(batches, scores, decay), "weight double").agg(F.count("*"), F.sum("weight")).first()
    share = single.agg(F.avg("toxic")).first()[0]
    return ToxicityModel(scores.astype(np.float32), decay, (n + 1) / ((total or 0.0) + 1), share)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_passages of every text.

    A passage has start and end (words from 0, the end not included), score, and
    how many runs as high are expected in clean text of that length. Only ``text``
    is read. A text that is null or has no word has 0 and no passages, and so has
    every text without a model. Columns with the added names are replaced.
    """
    listed = "array<struct<start: bigint, end: bigint, score: double, expected: double>>"
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic_passages": F.array().cast(listed)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())])

    @F.arrow_udf(f"struct<toxicity: double, passages: {listed}>")
    def judged(texts: pa.Array) -> pa.Array:
        model, scores, passages = shared.value, [], []
        for words, rows in plain_words(texts):
            found = model.word_scores(words)
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                score, runs = model.judge(found[a:b])
                scores.append(score)
                passages.append(runs)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))], ["toxicity", "passages"])

    return with_package(docs).withColumn("_judged", judged("text")).withColumns(
        {"toxicity": F.col("_judged.toxicity"), "toxic_passages": F.col("_judged.passages")}).drop("_judged")


def document_toxicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Toxicity of every document; the labels of a quarter of them, by a checksum of the id, are never learned from."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    held_out = lambda name: F.coalesce(F.crc32(F.col(name).cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_root, "labels").where(~held_out("doc_id"))
    found = with_toxicity(docs, learned(docs, labels))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
