"""Line removal against comparing every pair of lines."""

import random
import tracemalloc

import pyarrow as pa

from tests.conftest import tables
from tifo.llm.line_dedup import half_keys, without_repeated_lines, worded_lines
from tifo.llm.tables import read_table


def one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(rows):
    lines = sorted((d, n, tuple(x.lower().split())) for d, t in rows for n, x in enumerate((t or "").split("\n")))
    lines = [x for x in lines if x[2]]
    gone = {(d, n) for i, (d, n, w) in enumerate(lines)
            if any(w == v or min(len(w), len(v)) >= 5 and one_edit(w, v) for _, _, v in lines[:i])}
    return {d: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in rows}


def test_equals_brute_force(spark):
    rng = random.Random(3)  # made-up lines with words changed, dropped, added and repeated
    bases = [[rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)] for n in (1, 2, 4, 5, 5, 6, 7, 8, 12, 13, 30) for _ in range(3)]
    rows = [(1000, None), (1001, ""), (1002, "\n\n")]
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(len(words) == 1, 1))
            lines.append("  ".join(words) + rng.choice(("", " ")))
        rows.append((doc_id, "\n".join(lines)))
    df = spark.createDataFrame([(d, t, None) for d, t in rows], "doc_id long, text string, removed_lines string").repartition(5)
    assert {r["doc_id"]: r["text"] for r in without_repeated_lines(df).collect()} == brute_force(rows)


def test_short_lines_repeat_exactly(spark):
    rows = [(1, "Home\nRead more\n\nAll rights reserved"), (2, "home\nRead  more\n\nNo rights reserved\n\nHome"), (3, "Read less\nHOME")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "\nNo rights reserved\n", 3: "Read less"}


def test_one_document_of_repeated_lines(spark):
    lines = [f"item {n % 50_000} of a list" for n in range(150_000)]  # made-up list, given three times
    found = without_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    # "item N of a list" has five words, so all lines are one word apart and the first one stays
    assert found["text"] == lines[0] and found["removed_lines"] == list(range(1, 150_000))


def test_many_variants_of_a_greeting(spark):
    rows = [(n, f"Hello name{n}, welcome to our little shop\nown{n}") for n in range(20_000)]  # made-up greetings
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {n: t if n == 0 else f"own{n}" for n, t in rows}


def test_odd_rows(spark):
    df = read_table(spark, tables("odd"), "documents")
    found = without_repeated_lines(df)
    assert found.count() == df.count() and found.columns == [*df.columns, "removed_lines"]
    line = "one two three four five six"
    rows = [(None, line), (None, line), (2, f"{line}\n{line}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in without_repeated_lines(df).collect()) == ["", line, line]
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_memory_for_many_texts_is_bounded():
    texts = pa.array([f"made-up line {n} of a long table\n" * 100 for n in range(3_000)])  # about 10 MB
    tracemalloc.start()
    lines = sum(half_keys(words, first, last).shape[0] for _, _, first, last, words, _ in worded_lines(texts, 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 300_000 and peak < 40e6
