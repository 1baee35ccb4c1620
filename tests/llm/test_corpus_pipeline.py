"""Stages of the corpus pipeline on small tables."""

from collections import Counter

from corpus_pipeline import decontamination, line_dedup, near_duplicates, source_mix

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def words(first, count):
    return " ".join(f"w{n}" for n in range(first, first + count))


def documents(spark, texts, sources=()):
    rows = [(d, text, None, sources[d - 1] if sources else None, len(text or "")) for d, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, COLUMNS)


def test_documents_emptied_by_line_dedup_are_dropped(spark):
    first, second = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, f"{first}\n{second}"), (2, f"{first}\n\n \t\r\n{second}"), (3, f"{second}\nnew"), (4, " \n"), (5, None), (6, ""), (7, f"{first}\n\u00a0\u00e9")]
    docs = spark.createDataFrame([(d, t, len(t or "")) for d, t in rows], "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in line_dedup(spark, docs, "").collect()}
    assert found == {1: (rows[0][1], len(rows[0][1])), 3: ("new", 3), 4: (" \n", 2), 5: (None, None), 6: ("", 0), 7: ("\u00a0\u00e9", 2)}


def test_one_of_each_near_copy_stays(spark):
    docs = documents(spark, [words(0, 60), words(0, 59) + " other", words(0, 60), words(100, 60), None, ""])
    kept = near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["doc_id"] for r in kept.collect()}
    assert len(found & {1, 2, 3}) == 1 and found >= {4, 5, 6}


def test_documents_with_benchmark_items_go(spark, scratch):
    spark.createDataFrame([(1, words(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [f"{words(0, 40)} {words(500, 30)} {words(50, 40)}", words(0, 90), None])
    kept = decontamination(spark, docs, scratch)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3}


def test_mix_repeats_and_thins_sources(spark):
    # Targets are 5/7 and 2/7 of all words: 1.43 and 0.57 times what the sources have.
    docs = documents(spark, [words(n, 10) for n in range(400)], ["a"] * 200 + ["b"] * 200)
    taken = Counter(r["doc_id"] for r in source_mix(spark, docs, "").collect())
    assert {taken[d] for d in range(1, 201)} == {1, 2} and {taken[d] for d in range(201, 401)} == {0, 1}
    assert abs(sum(taken[d] for d in range(1, 201)) - 286) < 30 and abs(sum(taken[d] for d in range(201, 401)) - 114) < 30
