"""Backoff scores of longer n-grams and odd rows against plain counting."""

import collections
import math

import numpy as np
import pytest

from meteoscope.llm import lm_scores


def plain_scores(texts, order):
    """Score of each text with the n-grams of all others, counted one by one."""
    words = [["^"] * (order - 1) + (t or "").split() for t in texts]
    grams = [collections.Counter(tuple(w[i - k : i + 1]) for i in range(order - 1, len(w))
                                 for k in range(order)) for w in words]
    every = sum(grams, collections.Counter())
    out = []
    for w, own in zip(words, grams):
        rest = collections.Counter({g: n - own[g] for g, n in every.items() if n > own[g]})
        total = sum(n for g, n in rest.items() if len(g) == 1)
        before = collections.Counter()
        for g, n in rest.items():
            before[len(g), g[:-1]] += n
        logs = []
        for i in range(order - 1, len(w)):
            for k in range(order, 0, -1):
                g = tuple(w[i - k + 1 : i + 1])
                if rest[g] or k == 1:
                    top = rest[g] or 0.5
                    below = before[k, g[:-1]] if k > 1 else max(total, 1)
                    logs.append(math.log(top / below) + (order - k) * math.log(0.4))
                    break
        out.append(sum(logs) / len(logs) if logs else None)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counting(spark, monkeypatch, order):
    rng = np.random.default_rng(order)
    texts = [" ".join(rng.choice(["a", "b", "B", "cc", "d", "é"], n)) for n in (1, 5, 40, 41, 300, 7)]
    texts += ["", None, " \n", texts[2], texts[2], "unheard of", "a\tb\na"]
    rows = spark.createDataFrame([(None if i == 3 else f"doc {i}", t, 1) for i, t in enumerate(texts)],
                                 "doc_id string, text string, words int").repartition(3)
    monkeypatch.setattr(lm_scores, "PART_WORDS", 50)
    got = {r["doc_id"]: r for r in lm_scores.score_documents(rows, order=order).collect()}
    for i, (text, want) in enumerate(zip(texts, plain_scores(texts, order))):
        r = got[None if i == 3 else f"doc {i}"]
        assert r["n_words"] == len((text or "").split())
        assert r["score"] == (None if want is None else pytest.approx(want))


def test_batches_do_not_change_scores(spark):
    words = np.random.default_rng(1).integers(0, 99, (20, 30)).astype(str)
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)],
                                    "doc_id long, text string").repartition(n) for n in (1, 7)]
    one, many = ([tuple(r) for r in lm_scores.score_documents(f).orderBy("doc_id").collect()] for f in frames)
    assert one == [(i, n, pytest.approx(s)) for i, n, s in many]
