"""Benchmark passages in documents against a plain scan of every window, odd rows included."""

import hashlib
import re

import numpy as np
import pytest

from meteoscope.llm import queries
from meteoscope.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_hits(doc, items, span=10):
    """Hit word positions of a text and the ids of the items with windows in it."""
    words, hit, ids = words_of(doc), set(), set()
    for item, text in items:
        own = words_of(text)
        size = min(span, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                ids |= {str(item)} - {"None"}
    return words, hit, sorted(ids)


@pytest.fixture(scope="module")
def made_up():
    """Made-up items and documents that quote them whole, in part, changed and not at all."""
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "naïve", "x"]
    passages = [" ".join(rng.choice(vocabulary, n)) for n in (30, 25, 12, 10, 11, 40)]
    items = [*enumerate(passages), (10, passages[0]), (2, "tiny item"), (11, "lone"), (12, ""),
             (13, None), (None, passages[5]), (14, "again again again again again again again "
                                                "again again again again again"), (14, "Tiny, ITEM")]
    plain = [" ".join(rng.choice(vocabulary, 200)) for _ in range(6)]
    docs = [f"{a} {p.upper()} ... {b}" for a, p, b in zip(plain, passages, plain[1:] + plain[:1])]
    docs += [" ".join(passages[0].split()[:9]), " ".join(passages[0].split()[3:13]),
             " ".join(passages[1].split()[5:20]).replace(" ", ",\n"), "a tiny item, a lone wolf",
             "again " * 30, "", None, "-- !", passages[5], *plain, "x " * 5000 + passages[3]]
    return items, docs


def test_hits_equal_a_plain_scan(spark, made_up):
    items, docs = made_up
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, window int")
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(docs)],
                                 "doc_id long, text string, at string")
    got = {r["doc_id"]: r for r in benchmark_hits(rows, bench).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        words, hit, ids = plain_hits(text, items)
        spans = [set(range(s["start"], s["end"])) for s in got[i]["spans"]]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), ids)
        assert set().union(*spans) == hit


def test_repeated_rows_and_empty_tables(spark, made_up):
    items, docs = made_up
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame([(None, docs[0]), (1, docs[0]), (1, docs[0])], "doc_id long, text string")
    assert len({(r["n_hit"], tuple(r["items"])) for r in benchmark_hits(rows, bench).collect()}) == 1
    assert benchmark_hits(rows, bench).count() == 3
    assert benchmark_hits(rows.limit(0), bench).collect() == []
    assert [r["n_hit"] for r in benchmark_hits(rows, bench.limit(0)).collect()] == [0, 0, 0]


def test_leaks_of_the_landed_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    items = [tuple(r) for r in queries.read_table(spark, root, "benchmark").collect()]
    docs = queries.read_table(spark, root, "documents").select("doc_id", "text").collect()
    got = {r["doc_id"]: r for r in queries.benchmark_leaks(spark, root).collect()}
    assert any(r["contaminated"] for r in got.values())
    for doc, text in docs[::10]:
        words, hit, ids = plain_hits(text, items)
        assert tuple(got[doc])[:6] == (doc, len(words), len(hit), len(ids),
                                       hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
