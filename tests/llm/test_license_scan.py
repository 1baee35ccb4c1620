"""Licence phrases against a plain search of the words."""

import re

from tests.conftest import tables
from tifo.llm.license_scan import PHRASES, document_licenses, with_licenses
from tifo.llm.tables import read_table


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_plain_search(spark):
    for name in ("sf0.01", "odd"):
        texts = {r[0]: r[1] for r in read_table(spark, tables(name), "documents").select("doc_id", "text").collect()}
        found = document_licenses(spark, tables(name)).collect()
        assert len(found) == len(texts) and any(r["n_base"] for r in found)
        for r in found:
            assert tuple(r[1:6]) == plain(texts[r["doc_id"]])
            assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) or not r["base_labels"]


def test_notices_and_odd_rows(spark):
    texts = ["MIT-License, the mit license: MIT License", "general public general public license", None, "", "mit", "License MIT",
             "x Permission is hereby granted, free of charge, to any person getting a copy of this nice software and associated documentation files (y)",
             "Licensed under CC BY-NC 4.0.", "licensed under oath by the court"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 1)] * 2, "doc_id long, text string, n_base int")
    found = with_licenses(df).collect()
    assert len(found) == len(texts) + 2 and all(r["n_base"] == 3 for r in found if r["doc_id"] is None)
    rows = {r["doc_id"]: r for r in found}
    assert all(tuple(rows[i][1:6]) == plain(t) for i, t in enumerate(texts))
    assert [rows[i]["labels"] for i in range(len(texts))] == ["mit", "gpl", "", "", "", "", "mit", "cc-by-nc", ""]
    assert with_licenses(df.limit(0)).count() == 0
