"""Ranked search against SQL on whole tables and a plain version on small rows."""

import math
import random
import re
from collections import Counter

from tests.compare import assert_frames_match, duck
from tests.conftest import tables
from tifo.llm.lexical_search import BENCHMARK_MATCHES_SQL, benchmark_matches, ranked_documents


def test_benchmark_matches_equal_sql(spark):
    for name in ("sf0.01", "odd"):
        assert_frames_match(benchmark_matches(spark, tables(name)).toPandas(), duck(tables(name), BENCHMARK_MATCHES_SQL), ["item_id", "rank"])


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for item in {i for i, _ in items}:
        wanted, scored = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, count in counts:
            length = 10 + 90 * sum(count.values()) * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 8 * length)) for t in wanted if count[t])
            if score:
                scored.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return Counter(found)


def test_odd_rows_and_blocks_of_items(spark):
    rng, words = random.Random(3), ["a", "B", "été", "x1", "x1y", "1", "日本", "É", "ab"]
    text = lambda size: rng.choice([" ", "-", "\n", "a"]).join(rng.choice(words) for _ in range(size))
    docs = [(n, text(rng.choice([1, 3, 9, 40]))) for n in range(60)] + [(7, "x1 ab"), (None, "x1 ab"), (99, None), (98, ""), (97, "?!"), (96, "zz " * 100_000 + "ab")]
    items = [(n, text(3)) for n in range(12)] + [(3, "été"), (3, "été"), (50, None), (51, ""), (52, "never seen"), (None, "x1")]
    left = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    right = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    expected = plain(docs, items, 4)
    for block_chars in (10, 1000):
        assert Counter(tuple(r) for r in ranked_documents(left, right, 4, block_chars).collect()) == expected
    assert ranked_documents(left.limit(0), right).count() == ranked_documents(left, right.limit(0)).count() == 0
