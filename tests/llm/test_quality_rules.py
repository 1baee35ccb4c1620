"""Text statistics against plain Python; verdicts against the labels."""

import re
from collections import Counter

from tests.conftest import tables
from tifo.llm.quality_rules import document_quality, good_documents, with_quality
from tifo.llm.tables import read_table


def plain_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark):
    # Made-up texts with repeated lines and windows, at row borders too.
    texts = [None, "", "\n", "a b c", "a b c", "x a b c\na b c\na b c \n\n\n", "é# ü|\n é# ü|\né# ü|", "w " * 70, "\na\n\na", "a b c a b c"]
    rows = [(i, t, None, "z") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string, other string").coalesce(1)
    found = with_quality(df, df.select("doc_id")).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in found] == [
        plain_stats(t) for t in texts]
    assert [r["other"] for r in found] == ["z"] * len(texts) and not any(r["kept"] for r in found)
    assert with_quality(df.limit(0), df.limit(0).select("doc_id")).count() == 0


def test_verdicts_follow_labels(spark):
    docs = {r[0]: r[1] for r in read_table(spark, tables("sf0.01"), "documents").select("doc_id", "text").collect()}
    found = {r["doc_id"]: r for r in document_quality(spark, tables("sf0.01")).collect()}
    assert all(tuple(found[d][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_stats(t)
               for d, t in docs.items())
    labels = read_table(spark, tables("sf0.01"), "labels").collect()
    fit = [r for r in labels if found[r["doc_id"]]["n_words"] >= 50]
    assert all(found[r["doc_id"]]["kept"] for r in fit if r["quality"] == 1)
    bad = [found[r["doc_id"]]["kept"] for r in labels if r["quality"] == 0]
    assert sum(bad) <= 0.1 * len(bad)


def test_kept_rows_are_unchanged(spark):
    docs = read_table(spark, tables("odd"), "documents")
    good = read_table(spark, tables("odd"), "labels").where("quality = 1")
    kept = good_documents(docs, good)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count() and kept.exceptAll(docs).count() == 0
