"""Token counts under a unigram vocabulary, by dynamic programming over a trie.

A pre-token is a word with the mark that pieces carry at a word's start. The
distinct ones form a trie, which is built level by level: a node is a distinct
prefix, and holds its best forward score and the tokens in it. Prefixes shared by
many words are scored once, all nodes of a level together. The node where a word
ends answers for all its occurrences.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.llm.tables import read_table, with_package
from tifo.llm.words import mix

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: A character in no piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counts kept by a task, characters of text taken together, and longest pre-token in a trie.
MOST_KNOWN, BLOCK_CHARS, LONG = 1_000_000, 4_000_000, 256
_BASE = 0x9E3779B97F4A7C15


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a sentencepiece file by Zipf's law: a
    piece's probability falls with its rank by the file's own score. Control and
    byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=model.get_score, reverse=True)
    scores = -np.log(np.arange(2.0, len(plain) + 2))
    return dict(zip(map(model.id_to_piece, plain), (scores - np.log(np.exp(scores).sum())).tolist()))


def _characters(words: list[str]) -> np.ndarray:
    return mix(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))


class Vocabulary:
    """Pieces by length, found by a polynomial hash of their characters."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.powers = np.array([pow(_BASE, n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        self.pieces = {}
        for size in range(1, self.longest + 1):
            pieces = [p for p in scores if len(p) == size]
            hashes = (_characters(pieces).reshape(-1, size) * self.powers[size - 1::-1][:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            self.pieces[size] = hashes[order], np.array([scores[p] for p in pieces], float)[order]

    def find(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Score of each piece of ``size`` characters; minus infinity where there is none."""
        known, scores = self.pieces[size]
        missing = self.unknown if size == 1 else -np.inf
        if not len(known):
            return np.full(len(hashes), missing)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, scores[at], missing)

    def count_long(self, word: str) -> int:
        """Tokens of one word, by the same recurrence over its own prefixes."""
        last = deque([(0.0, 0)], self.longest)
        for end in range(1, len(word) + 1):
            steps = ((size, self.scores.get(word[end - size:end], self.unknown if size == 1 else None))
                     for size in range(1, len(last) + 1))
            last.append(max((last[-size][0] + score, last[-size][1] - 1) for size, score in steps if score is not None))
        return -last[-1][1]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens in the best segmentation of each distinct word; the fewest win a tie."""
        sizes = np.array([len(w) for w in words], np.int64)
        found = np.zeros(len(words), np.int64)
        for i in np.flatnonzero(sizes > LONG):
            found[i] = self.count_long(words[i])
        order = np.flatnonzero(sizes <= LONG)
        order = order[np.argsort(-sizes[order], kind="stable")]
        sizes = sizes[order]
        characters, starts = _characters([words[i] for i in order]), np.cumsum(sizes) - sizes
        node = np.zeros(len(order), np.int64)  # of each word on the level above
        levels = deque([(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))], self.longest)
        ancestors: list[np.ndarray] = []
        for depth in range(1, int(sizes.max(initial=0)) + 1):
            alive = int(np.searchsorted(-sizes, -depth, "right"))
            prefix = levels[-1][0][node[:alive]] * self.powers[1] + characters[starts[:alive] + depth - 1]
            nodes, first, at = np.unique(prefix, return_index=True, return_inverse=True)
            parent = node[first]
            ancestors = [parent] + [a[parent] for a in ancestors[:self.longest - 1]]
            best, tokens = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int64)
            for size, above in enumerate(ancestors, 1):
                hashes, scores, counts = levels[-size]
                score = scores[above] + self.find(nodes - hashes[above] * self.powers[size], size)
                count = counts[above] + 1
                better = (score > best) | ((score == best) & (count < tokens))
                best, tokens = np.where(better, score, best), np.where(better, count, tokens)
            levels.append((nodes, best, tokens))
            node = at
            ends = sizes[:alive] == depth
            found[order[:alive][ends]] = tokens[at[ends]]
        return found


def text_counts(texts: list[str | None], vocabulary: Vocabulary, known: dict[str, int]) -> tuple[list[int], list[int]]:
    """Words and tokens of each text. ``known`` keeps the counts of words across calls."""
    split = [(text or "").split() for text in texts]
    new = list(set().union(*split).difference(known))
    known.update(zip(new, vocabulary.count([WORD_START + word for word in new]).tolist()))
    counts = [len(words) for words in split], [sum(map(known.__getitem__, words)) for words in split]
    if len(known) > MOST_KNOWN:
        known.clear()
    return counts


def with_token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``docs`` with n_pretokens and n_tokens of the column ``text``.

    Pre-tokens are split at white space. ``scores`` gives the vocabulary's pieces
    with their log scores; a character in no piece is one token. A null or empty
    text has none of either. Columns with the added names are replaced.
    """
    @F.arrow_udf("struct<n_pretokens: bigint, n_tokens: bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = Vocabulary(scores), {}
        for texts in batches:
            words, tokens, block, chars = [], [], [], 0
            for number, text in enumerate(texts, 1):
                block.append(text.as_py())
                chars += len(block[-1] or "")
                if chars > BLOCK_CHARS or number == len(texts):
                    for column, part in zip((words, tokens), text_counts(block, vocabulary, known)):
                        column += part
                    block, chars = [], 0
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_pretokens", "n_tokens"])

    found = with_package(docs).withColumn("_counted", counted("text"))
    return found.withColumns({name: F.col(f"_counted.{name}") for name in ("n_pretokens", "n_tokens")}).drop("_counted")


def document_tokens(spark: SparkSession, tables_root: str, vocabulary: str | None = None) -> DataFrame:
    """Pre-tokens and tokens of every document. ``vocabulary`` is a sentencepiece
    file, by default the one in the folder that TOKENIZER_DIR names."""
    scores = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_token_counts(read_table(spark, tables_root, "documents").select("doc_id", "text"), scores).select("doc_id", "n_pretokens", "n_tokens")
