"""Language of a text by a bidirectional gated recurrent network over its bytes.

One GRU reads the bytes forwards and one backwards; from both states every byte
gets a probability for each language, and a document's are the mean over all its
bytes. Texts are read in windows of fixed length, thousands side by side, so a
step is one matrix product whatever the lengths of the texts. The network is
small and trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tifo.llm.tables import read_table, small_side, with_package
from tifo.llm.words import text_blocks

WINDOW, HIDDEN, EMBEDDED, SIDE_BY_SIDE = 64, 8, 8, 2048
SIDES, GATES = ("fore", "back"), ("update", "reset", "candidate")
#: Documents learned from: so many at most, evenly over the languages, an excerpt of each.
SAMPLE_DOCUMENTS, EXCERPT_CHARS = 1200, 600
STEPS, BATCH, RATE = 250, 128, 0.02
UNDETERMINED = "und"

#: A-Z count as a-z, digits as one digit, controls as space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[ord("0"):ord("9") + 1] = ord("0")
FOLDED[:32] = 32


class ByteTagger:
    """A GRU in each direction and a softmax over the languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)

        def draw(rows: int, columns: int) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.languages = languages
        self.weights = {"embedding": draw(256, EMBEDDED) * 16, "bias": np.zeros(len(languages), np.float32)}
        for side in SIDES:
            self.weights[f"{side}_out"] = draw(HIDDEN, len(languages))
            for gate in GATES:
                self.weights |= {f"{side}_{gate}_in": draw(EMBEDDED, HIDDEN), f"{side}_{gate}_state": draw(HIDDEN, HIDDEN),
                                 f"{side}_{gate}_bias": np.zeros(HIDDEN, np.float32)}

    def _states(self, codes: np.ndarray, side: str, kept: list | None):
        """State after each byte in one direction; ``kept`` collects what training needs."""
        w, h = self.weights, np.zeros((codes.shape[1], HIDDEN), np.float32)
        inputs = [w["embedding"] @ w[f"{side}_{gate}_in"] + w[f"{side}_{gate}_bias"] for gate in GATES]
        states = [w[f"{side}_{gate}_state"] for gate in GATES]
        for row in codes if side == "fore" else codes[::-1]:
            update, reset, candidate = (table.take(row, axis=0) for table in inputs)
            for gate, state in ((update, states[0]), (reset, states[1])):  # the logistic function as a tanh
                gate += h @ state
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            inner = h @ states[2]
            candidate += reset * inner
            np.tanh(candidate, out=candidate)
            if kept is not None:
                kept.append((row, h, update, reset, inner, candidate))
            h = h + update * (candidate - h)
            yield h

    def label(self, codes: np.ndarray, kept: dict[str, list] | None = None) -> np.ndarray:
        """Language probabilities of every byte: codes (steps, windows) to (steps, windows, languages)."""
        scores = np.zeros((*codes.shape, len(self.languages)), np.float32) + self.weights["bias"]
        for side, along in zip(SIDES, (scores, scores[::-1])):
            for at, h in zip(along, self._states(codes, side, None if kept is None else kept.setdefault(side, []))):
                at += h @ self.weights[f"{side}_out"]
        np.exp(np.minimum(scores, 80, out=scores), out=scores)
        scores /= scores @ np.ones((len(self.languages), 1), np.float32)
        return scores

    def gradients(self, codes: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes; ``languages`` numbers each window's."""
        w, kept = self.weights, {}
        wrong = self.label(codes, kept)
        wrong[:, np.arange(len(languages)), languages] -= 1
        wrong /= codes.size
        found = {name: np.zeros_like(value) for name, value in w.items()}
        found["bias"] = wrong.sum(axis=(0, 1))
        for side, along in zip(SIDES, (wrong, wrong[::-1])):
            inputs, dh = {gate: np.zeros((256, HIDDEN), np.float32) for gate in GATES}, 0.0
            for step in range(len(codes) - 1, -1, -1):
                row, h, update, reset, inner, candidate = kept[side][step]
                found[f"{side}_out"] += (h + update * (candidate - h)).T @ along[step]
                dh = dh + along[step] @ w[f"{side}_out"].T
                inside = dh * update * (1 - candidate ** 2)
                slopes = (2 * dh * (candidate - h) * update * (1 - update), 2 * inside * inner * reset * (1 - reset), inside)
                chosen = (np.arange(256)[:, None] == row).astype(np.float32)
                dh = dh * (1 - update)
                for gate, slope in zip(GATES, slopes):
                    inputs[gate] += chosen @ slope
                    slope = slope * reset if gate == "candidate" else slope
                    found[f"{side}_{gate}_state"] += h.T @ slope
                    dh += slope @ w[f"{side}_{gate}_state"].T
            for gate, slope in inputs.items():
                found[f"{side}_{gate}_bias"] = slope.sum(axis=0)
                found[f"{side}_{gate}_in"] = w["embedding"].T @ slope
                found["embedding"] += slope @ w[f"{side}_{gate}_in"].T
        return found

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text and its mean probability over all bytes."""
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for data, offsets in text_blocks(texts):
            first, rows, full = windows(offsets)
            sums = np.zeros((len(first), len(self.languages)))
            codes = np.append(FOLDED[data], np.full(WINDOW, 32, np.uint8))
            for at in range(0, len(first), SIDE_BY_SIDE):
                part = slice(at, at + SIDE_BY_SIDE)
                steps = np.arange(WINDOW)[:, None]
                inside = steps < full[part]
                labels = self.label(np.where(inside, codes[first[part] + steps], np.uint8(32)))
                sums[part] = np.einsum("twk,tw->wk", labels, inside.astype(np.float32))
            total = np.vstack((np.zeros(len(self.languages)), np.cumsum(sums, axis=0)))
            cuts = np.searchsorted(rows, np.arange(len(offsets)))
            mean = (total[cuts[1:]] - total[cuts[:-1]]) / np.maximum(1, np.diff(offsets))[:, None]
            best.append(mean.argmax(axis=1))
            scores.append(np.clip(mean.max(axis=1), 0, 1))
        return np.concatenate(best), np.concatenate(scores)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, row and number of bytes of the windows that cover each row."""
    sizes = np.diff(offsets)
    number = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), number)
    back = (np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)) * WINDOW
    return offsets[rows] + back, rows, np.minimum(WINDOW, sizes[rows] - back)


def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 0) -> ByteTagger | None:
    """A tagger fitted to labelled texts by Adam, languages drawn evenly; None without texts."""
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    cut = [(FOLDED[d[at:at + WINDOW]], label) for d, label in zip(data, labels) for at in range(0, len(d) - WINDOW + 1, WINDOW)]
    cut += [(np.pad(FOLDED[d], (0, WINDOW - len(d)), constant_values=32), label) for d, label in zip(data, labels) if 0 < len(d) < WINDOW]
    if not cut:
        return None
    languages = sorted({label for _, label in cut})
    tagger, rng = ByteTagger(languages, seed), np.random.default_rng(seed)
    codes, target = np.stack([c for c, _ in cut]), np.array([languages.index(label) for _, label in cut])
    chance = (1 / np.bincount(target))[target] / len(languages)
    mean = {name: [0.0, 0.0] for name in tagger.weights}
    for step in range(1, steps + 1):
        chosen = rng.choice(len(target), BATCH, p=chance / chance.sum())
        for name, slope in tagger.gradients(codes[chosen].T, target[chosen]).items():
            first, second = mean[name] = [0.9 * mean[name][0] + 0.1 * slope, 0.99 * mean[name][1] + 0.01 * slope ** 2]
            rate = RATE * (1 - step / (steps + 1))
            tagger.weights[name] -= (rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return tagger


def labelled_sample(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = EXCERPT_CHARS) -> tuple[list[str], list[str]]:
    """Excerpts of at most ``documents`` labelled texts and their languages, as
    evenly over the languages as there are texts. Both the documents and where
    an excerpt starts follow from a hash of the id, so reruns agree."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 1)
    start = F.pmod(draw, F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    # Only the lowest draws can be chosen, so a common language sends a few times the sample, whatever its size.
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    counts = small_side(docs.groupBy(F.col("lang").alias("_lang")).agg((4.0 * documents / F.count("*") * 2.0 ** 63).alias("_below")))
    excerpts = (docs.join(counts, docs["lang"] == counts["_lang"]).where(draw < F.col("_below"))
                .select("lang", draw.alias("draw"), F.substr("text", start.cast("int"), F.lit(chars)).alias("text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = excerpts.withColumn("place", place).where(F.col("place") <= documents).orderBy("place", "lang").limit(documents).collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score, learned from ``labelled`` (doc_id, text, lang).

    Only ``text`` is read to predict. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing is labelled. Columns
    with the added names are replaced, all others stay.
    """
    tagger = train(*labelled_sample(labelled))
    if tagger is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def judged(texts: pa.Array) -> pa.Array:
        best, scores = tagger.judge(texts)
        return pa.StructArray.from_arrays([pa.array(tagger.languages).take(pa.array(best)), pa.array(scores)], ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = with_package(docs).withColumns({"_judged": judged("text"), "_letters": letters})
    return found.withColumns({"lang_pred": F.when(F.col("_letters"), F.col("_judged.lang")).otherwise(UNDETERMINED),
                              "score": F.when(F.col("_letters"), F.col("_judged.score")).otherwise(0.0)}).drop("_judged", "_letters")


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, tables_root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return with_language(docs.drop("lang"), docs.where(~F.col("held_out"))).select("doc_id", "held_out", "lang_pred", "score")
