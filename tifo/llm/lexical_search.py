"""Ranked search for a set of texts in all documents, without an index of them.

The terms of all items form one Aho-Corasick automaton. Every term stands in it
between two guards, and so does every term of a document in the text it reads,
so that only whole terms match. One scan counts documents and term occurrences;
a second one scores each document against the items of the terms it meets and
keeps the best of each item per task. Neither writes anything about a document.
Large sets of items are searched in blocks, each with an automaton of its own.
"""

from __future__ import annotations

import math
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tifo.llm.tables import read_table, saved, with_package
from tifo.llm.words import TERM_BYTES, text_blocks

TOP = 10
#: Characters of items that are searched together; bounds the automaton that tasks receive.
BLOCK_CHARS = 1_000_000
#: Bytes of text that are scanned together, and sums that are formed together.
SCAN_BYTES, SUMS = 1 << 20, 1 << 21
#: Share of the length in the weight of an occurrence, in percent.
LENGTH_PERCENT = 90

GUARD = ord(" ")


def terms_of(text: str | None) -> set[str]:
    """Distinct terms of a text, as the automaton spells them: one character for each byte."""
    return set(TERM_BYTES[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode("latin-1").split(" ")) - {""}


class Terms:
    """The terms of a block of items, each with the numbers of its items."""

    def __init__(self, texts: list[str | None]) -> None:
        items: dict[str, list[int]] = {}
        for number, text in enumerate(texts):
            for term in terms_of(text):
                items.setdefault(term, []).append(number)
        self.n_items, self.names = len(texts), sorted(items)
        self.sizes = np.array([len(items[t]) for t in self.names], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.items = np.array([i for t in self.names for i in items[t]], np.int64)
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}  # built again where it is used

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for number, term in enumerate(self.names):
                self._automaton.add_word(f" {term} ", number)
            self._automaton.make_automaton()
        return self._automaton

    def count(self, texts: pa.Array):
        """Per block of texts: number of terms of each, and row, term and occurrences of all that match."""
        for data, offsets in text_blocks(texts, SCAN_BYTES):
            rows = len(offsets) - 1
            guarded = np.full(len(data) + rows + 1, GUARD, np.uint8)  # a guard before each text and at the end
            guarded[np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(offsets))] = TERM_BYTES[data]
            starts = np.flatnonzero((guarded[1:] != GUARD) & (guarded[:-1] == GUARD))
            edges = offsets + np.arange(rows + 1)
            lengths = np.diff(np.searchsorted(starts, edges))
            if self.names:
                width = len(self.names)
                found = np.fromiter((end * width + term for end, term in self.automaton.iter(guarded.tobytes().decode("latin-1"))), np.int64)
                # A match ends on the guard after its term, which is also the one before the next text.
                row = np.searchsorted(edges, found // width - 1, "right") - 1
                keys, tf = np.unique(row * width + found % width, return_counts=True)
                yield lengths, keys // width, keys % width, tf
            else:
                yield lengths, *(np.zeros(0, np.int64) for _ in range(3))


    def sums(self, row: np.ndarray, term: np.ndarray, gained: np.ndarray, rows: int) -> np.ndarray:
        """What the terms of each text bring to each item: (texts, items)."""
        sizes = self.sizes[term]
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        cell = np.repeat(row, sizes) * self.n_items + self.items[np.repeat(self.first[term], sizes) + nth]
        # Whole numbers below 2**53, so that sums of doubles are exact.
        return np.bincount(cell, np.repeat(gained, sizes), rows * self.n_items).astype(np.int64).reshape(rows, self.n_items)


def parts(work: np.ndarray, limit: int):
    """Cut rows into runs whose work stays within ``limit``, or is a single row's."""
    done, start = np.concatenate(([0], np.cumsum(work))), 0
    while start < len(work):
        end = max(start + 1, int(np.searchsorted(done, done[start] + limit, "right")) - 1)
        yield start, end
        start = end


def _statistics(batches, terms: Terms):
    """Documents with terms (-1), their terms (-2) and the documents of each term."""
    documents, words, df = 0, 0, np.zeros(len(terms.names), np.int64)
    for batch in batches:
        for lengths, _, term, _ in terms.count(batch.column(0)):
            documents, words = documents + int(np.count_nonzero(lengths)), words + int(lengths.sum())
            df += np.bincount(term, minlength=len(df))
    seen = np.flatnonzero(df)
    yield pa.record_batch([pa.array(np.concatenate(([-1, -2], seen))), pa.array(np.concatenate(([documents, words], df[seen])))], ["term", "n"])


class Best:
    """The documents with the highest scores of each item, equal scores by lower id, null last."""

    def __init__(self, top: int) -> None:
        self.top, self.rows = top, np.zeros((4, 0), np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray, missing: np.ndarray) -> None:
        item, score, doc, missing = rows = np.concatenate((self.rows, np.stack((item, score, doc, missing))), axis=1)
        order = np.lexsort((doc, missing, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = rows[:, order[place < self.top]]


def _scores(batches, terms: Terms, weights: np.ndarray, documents: int, words: int, top: int):
    best, floor = Best(top), np.zeros(terms.n_items, np.int64)
    for batch in batches:
        ids, at = batch.column(1), 0
        missing, ids = np.array(ids.is_null()), np.array(ids.fill_null(0))
        for lengths, row, term, tf in terms.count(batch.column(0)):
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(words, 1)
            gained = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
            work = terms.n_items + np.bincount(row, terms.sizes[term], len(lengths))
            for start, end in parts(work, SUMS):
                part = slice(*np.searchsorted(row, (start, end)))
                total = terms.sums(row[part] - start, term[part], gained[part], end - start)
                doc, item = np.nonzero((total > 0) & (total >= floor))
                best.add(item, total[doc, item], ids[at + start + doc], missing[at + start + doc])
                kept, many = np.unique(best.rows[0], return_counts=True)
                last = np.cumsum(many) - 1
                floor[kept[many == top]] = best.rows[1][last[many == top]]
            at += len(lengths)
    item, score, doc, missing = best.rows
    yield pa.record_batch([pa.array(item), pa.array(doc, mask=missing.astype(bool)), pa.array(score)], ["item", "doc_id", "score"])


def _search(texts: DataFrame, items: list, top: int) -> DataFrame:
    """Best documents of one block of items, from each task."""
    spark, terms = texts.sparkSession, Terms([r["text"] for r in items])
    shared = spark.sparkContext.broadcast(terms)
    counted = texts.select("text").mapInArrow(lambda batches: _statistics(batches, shared.value), "term long, n long")
    sums = dict(counted.groupBy("term").agg(F.sum("n")).collect())  # one row for each term of the items
    documents, words = sums.get(-1, 0), sums.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * sums.get(t, 0) + 1))) for t in range(len(terms.names))], np.int64)
    found = texts.select("text", "doc_id").mapInArrow(
        lambda batches: _scores(batches, shared.value, weights, documents, words, top), "item long, doc_id long, score long")
    names = spark.createDataFrame([(number, r["item_id"]) for number, r in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")  # a block of items is bounded


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents of each item by a whole-number variant of BM25.

    ``docs`` needs doc_id (an integer) and text, ``items`` item_id (an integer) and
    text. Returns item_id, rank (from 1), doc_id and score, the highest first and
    equal scores by lower doc_id, null last. Terms are runs of letters, digits and
    non-ASCII characters, A-Z as a-z. Documents that share no term with an item, and
    those whose terms are too common to weigh anything, are not returned; neither are
    items without any such document. Texts that are null have no term. Rows of
    ``items`` with one item_id are one item with the terms of all; each row of
    ``docs`` is a document of its own. Other columns are ignored.
    """
    texts = with_package(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    whole = saved(items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")))
    blocks = math.ceil((whole.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / block_chars)
    number = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    parts = [_search(texts, whole.where(number == block).collect(), top) for block in range(max(blocks, 1))]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))


#: The same ranking in SQL, which joins every term of every document.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
weights AS (SELECT term, CAST(floor(1000 * ln(CAST(2 * max(docs) + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS w
            FROM counts, totals GROUP BY term),
wanted AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words)))) AS BIGINT) AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
