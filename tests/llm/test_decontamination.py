"""Leaks against comparing every window of every document with every item."""

import random
import re
from collections import Counter

from tests.conftest import tables
from tifo.llm.decontamination import gram_items, leaked_items, proposed_windows, without_leaks
from tifo.llm.tables import read_table


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def plain_leaks(docs, items, least=0.8):
    found = set()
    for item_id, text in items:
        item = Counter(runs(text))
        n = sum(item.values())
        for doc_id, doc in docs:
            grams = runs(doc)
            for at in [i for i, g in enumerate(grams) if g in item]:
                for start in range(max(0, at - n), at + 1):
                    window = Counter(grams[start:start + n])
                    shared = sum((window & item).values())
                    if shared >= least * (sum(window.values()) + n - shared):
                        found.add((doc_id, item_id))
                        break
                else:
                    continue
                break
    return found


def test_leaks_equal_brute_force(spark):
    root = tables("sf0.001")
    docs, items = read_table(spark, root, "documents").limit(150), read_table(spark, root, "benchmark")
    rng = random.Random(5)
    made = []  # made-up leaks: items inside other text, some with a word changed or cut at an end
    for n, row in enumerate(items.collect()):
        words = row["text"].split()
        if n % 3 == 1:
            words[rng.choice((0, len(words) - 1))] = "changed"
        made.append((10_000 + n, " ".join(["lead"] * (n % 4) + [w.upper() for w in words] + ["tail", "end"] * (n % 5))))
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect()}
    expected = plain_leaks([tuple(r) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert found == expected and len({p[0] for p in found if p[0] >= 10_000}) >= 2 / 3 * len(made)


def test_long_items_with_a_middle_word_changed(spark):
    rng = random.Random(8)
    items, docs = [], []  # made-up items of random words, each leaked with one word changed
    for n in range(330):
        words = [f"w{rng.randrange(100_000)}" for _ in range(49 + n % 11)]
        items.append((n, " ".join(words)))
        words[len(words) // 2] = "changed"
        docs.append((n, " ".join(["lead", *words, "tail"])))
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = plain_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected == {(n, n) for n in range(330)}


def test_a_window_meets_only_the_items_it_was_proposed_for(spark):
    rng = random.Random(9)  # made-up items, equally long and unrelated; 40 of them are in documents
    items = [(n, " ".join(f"w{rng.randrange(10_000)}" for _ in range(20))) for n in range(2000)]
    docs = spark.createDataFrame([(n, f"lead {text} tail") for n, text in items[:40]], "doc_id long, text string")
    windows = [proposed_windows(docs, gram_items(spark.createDataFrame(items[:n], "item_id long, text string"))).count() for n in (40, 2000)]
    assert windows == [40, 40]


def test_odd_rows(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, f"x {item}", "a"), (1, f"x {item}", "a"), (2, None, "b"), (None, item, "c"), (3, "", None), (4, "one two", None)],
                                 "doc_id long, text string, start string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "one two"), (None, item)], "item_id long, text string")
    found = leaked_items(docs, items).collect()
    assert sorted(map(str, found)) == sorted(map(str, [r for r in found if r["item_id"] == 7 and r["similarity"] == 1.0]))
    assert {(r["doc_id"], r["first_word"]) for r in found} == {(1, 1), (None, 0)}
    assert sorted(str(r["doc_id"]) for r in without_leaks(docs, items).collect()) == ["2", "3", "4", "None"]
    assert leaked_items(docs, items.limit(0)).count() == 0 and leaked_items(docs.limit(0), items).count() == 0
