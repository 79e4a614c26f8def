"""Stupid-backoff language-model scores of documents, from n-gram counts of the whole corpus.

Documents are dealt into batches of about a million words.  A batch sends each of its distinct
n-grams once, as a hash, to the part of the count table that its hash belongs to, and gets the
n-gram's count in all batches back.  So tables are partitioned by hash and joined to the n-grams,
while an n-gram takes a few bytes a batch instead of a row for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.shingles import word_hashes
from meteoscope.llm.tables import stored

BACKOFF = 0.4
BATCH_WORDS = 1 << 20
PART_WORDS = 1 << 21
_SPACED = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, len(planes) // size).T).view(kind).ravel()


def _batch(place: int, ids: list, words: list[np.ndarray]) -> pd.DataFrame:
    known, index, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    # Common words get small numbers, which compress best.
    order = np.argsort(-counts, kind="stable")
    known, index = known[order], np.argsort(order)[index]
    return pd.DataFrame({
        "batch": [place], "n": [len(index)], "ids": [ids], "sizes": [packed(np.array([len(w) for w in words]))],
        "known": [packed(np.diff(known, prepend=np.uint64(0)))], "words": [packed(index.astype(np.uint32))]})


def batched(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of (id, text) as batches of word hashes, each with at least one document."""
    place, ids, words, held = TaskContext.get().partitionId() << 32, [], [], 0
    for rows in texts:
        for i, text in zip(rows["id"], rows["text"]):
            ids.append(i)
            words.append(word_hashes(text, _SPACED))
            held += len(words[-1])
            if held >= BATCH_WORDS:
                yield _batch(place, ids, words)
                place, ids, words, held = place + 1, [], [], 0
    if ids:
        yield _batch(place, ids, words)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def ngrams(words: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes that end at each word: 1 to ``order`` words, then what comes before it in 2 to
    ``order`` words.  Words before the start of a text are 0."""
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gram, before = [_mixed(words + np.uint64(1))], [np.zeros(len(words), np.uint64)]
    for k in range(1, order):
        earlier = np.concatenate([np.zeros(k, np.uint64), words[:-k]])[: len(words)]
        earlier[at < k] = 0
        gram.append(_mixed(gram[-1] * _STEP + earlier + np.uint64(k)))
        before.append(_mixed(before[-1] * _STEP + earlier + np.uint64(order + k)))
    return [*gram, *before[1:]]


def _read(row: pd.Series, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    known = np.cumsum(unpacked(row["known"], np.uint64), dtype=np.uint64)
    words = known[unpacked(row["words"], np.uint32)]
    sizes = unpacked(row["sizes"], np.int64)
    return sizes, ngrams(words, sizes, order)


def _sent(order: int, bits: int):
    """Batches -> the distinct n-grams and their counts, a row for each part of the hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                keys, counts = np.unique(np.concatenate(_read(row, order)[1]), return_counts=True)
                part = (keys >> np.uint64(63 - bits)) >> np.uint64(1)
                starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
                ends = np.append(starts, len(keys))[1:]
                yield pd.DataFrame({
                    "part": part[starts].astype(np.int64), "batch": row["batch"],
                    # Differences of sorted hashes have leading zeros.
                    "keys": [packed(np.diff(keys[i:j], prepend=np.uint64(0)))
                             for i, j in zip(starts, ends)],
                    "counts": [packed(counts[i:j]) for i, j in zip(starts, ends)]})

    return run


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """One part of the count table: each batch's n-grams with their counts in all batches."""
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
    counts = np.concatenate([unpacked(c, np.int64) for c in rows["counts"]])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    total = np.zeros(place.max() + 1, np.int64)
    np.add.at(total, place, counts)
    split = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"part": rows["part"], "batch": rows["batch"],
                         "totals": [packed(t) for t in split]})


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _runs(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal keys of one document, from rows in document order.

    Returns the rows' order by key, then for each run its key, whether that key is new, and the
    run's length.  The sort is stable, so a key's documents stay together.
    """
    by_key = np.argsort(keys, kind="stable")
    keys, doc = keys[by_key], doc[by_key]
    new = _changes(keys)
    starts = np.flatnonzero(new | _changes(doc))
    return by_key, keys[starts], new[starts], np.diff(starts, append=len(keys))


def _scored(order: int, n_words: int):
    """A batch and the counts of its n-grams -> (id, n_words, score) of its documents."""

    def run(batch: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        row = batch.iloc[0]
        sizes, keys = _read(row, order)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        total = np.concatenate([np.empty(0, np.int64), *(
            unpacked(t, np.int64) for t in totals.sort_values("part")["totals"])])
        runs = []
        while keys:
            runs.append(_runs(keys.pop(0), doc))
        known = np.unique(np.concatenate([key[new] for _, key, new, _ in runs]))
        others = []
        for by_key, key, new, own in runs:
            place = np.searchsorted(known, key[new])[np.cumsum(new) - 1]
            # A document's own counts are taken off, so that no text vouches for itself.
            left = np.empty(len(doc), np.int64)
            left[by_key] = np.repeat(total[place] - own, own)
            others.append(left)
        alone = np.maximum(others[0], 0.5) / np.maximum(n_words - sizes, 1)[doc]
        logs = np.log(alone) + (order - 1) * math.log(BACKOFF)
        for k in range(1, order):
            seen = others[k] > 0
            logs[seen] = (np.log(others[k][seen] / others[order - 1 + k][seen])
                          + (order - 1 - k) * math.log(BACKOFF))
        sums = np.bincount(doc, logs, len(sizes))
        return pd.DataFrame({"id": row["ids"], "n_words": sizes,
                             "score": np.divide(sums, sizes, np.full(len(sizes), np.nan), where=sizes > 0)})

    return run


def score_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    order: int = 2) -> DataFrame:
    """(id, n_words, score): the mean log of S(word | words before) over a document's words.

    S is count(words before, word) / count(words before) in the other documents, for the longest
    run of up to ``order`` words that they have, times ``BACKOFF`` for each word less; a word that
    they lack counts as half a word.  The first word follows the start of a text.  Words are split
    at ASCII white space and compared as they are.  A null or empty text has no words and a null
    score.  Repeated rows are documents of their own, so each is scored with the other's counts.
    Ids may be null, whole numbers or text; extra columns are ignored.

    N-grams are hashed to 64 bits.  A very long text is a batch of its own.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    batches = stored(texts.mapInPandas(
        batched, "batch long, n long, ids array<string>, sizes binary, known binary, words binary"))
    n_words = batches.agg(F.sum("n")).first()[0] or 0
    bits = (n_words // PART_WORDS).bit_length()
    totals = (batches.mapInPandas(_sent(order, bits), "part long, batch long, keys binary, counts binary")
              .groupBy("part").applyInPandas(_totals, "part long, batch long, totals binary"))
    kind = docs.schema[id_col].dataType
    return (batches.groupBy("batch").cogroup(totals.groupBy("batch"))
            .applyInPandas(_scored(order, n_words), "id string, n_words long, score double")
            .select(F.col("id").cast(kind).alias(id_col), "n_words", "score"))
