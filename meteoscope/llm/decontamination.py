"""Passages that documents share with benchmark items, found by winnowed fingerprints.

Every window of ``span`` words has one fingerprint: the least hash of the word runs inside it,
each half a window long.  Equal windows have equal fingerprints, and neighbouring windows mostly
share theirs, so a join on fingerprints finds each shared span of ``span`` words or more.  The
hash of the whole window then confirms the hit.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.shingles import word_hashes
from meteoscope.llm.tables import stored

# Documents only send windows whose fingerprint falls into a cell that the items use.
CELLS = 1 << 23
_PAGE = 1 << 15
_KEPT = (string.digits + string.ascii_letters).encode()
_WORDS_ONLY = bytes(ord(chr(b).lower()) if b in _KEPT else b if b > 0x7F else 0x20
                    for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
WINDOWS = "n_words long, at array<int>, print array<long>, window array<long>, size array<int>"
KEY = ["size", "print", "window"]


def plain_word_hashes(text: str | None) -> np.ndarray:
    """A hash for each run of ASCII letters, digits and non-ASCII characters, A-Z lowered."""
    return word_hashes(text, _WORDS_ONLY)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` successive values."""
    width, out = 1, values
    while 2 * width <= span:
        out, width = np.minimum(out[:-width], out[width:]), 2 * width
    rest = span - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def windows(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and hash of each window of ``span`` words."""
    if len(words) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    run = (span + 1) // 2
    last = len(words) - run + 1
    runs = words[:last].copy()
    for i in range(1, run):
        runs *= _STEP
        runs += words[i : last + i]
    runs = _mixed(runs)
    # A window is its first run and its last one, which meet or overlap.
    whole = _mixed(runs[: len(words) - span + 1] * _STEP + runs[span - run :])
    return _least(runs, span - run + 1).view(np.int64), whole.view(np.int64)


@lru_cache(maxsize=2)
def _cells(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)


def windows_udf(sizes: list[int], cells: bytes | None = None):
    """Text -> its words and windows of each size; without ``cells``, of the first that fits.

    With ``cells``, only windows whose fingerprint falls into a marked cell are returned.
    """

    @F.pandas_udf(WINDOWS)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = plain_word_hashes(text)
            fit = sizes if cells else [min(sizes[0], len(words))] if len(words) else []
            parts = []
            for size in fit:
                prints, whole = windows(words, size)
                at = np.arange(len(prints), dtype=np.int32)
                if cells:
                    at = np.flatnonzero(_cells(cells)[prints & (CELLS - 1)]).astype(np.int32)
                parts.append((at, prints[at], whole[at], np.full(len(at), size, np.int32)))
            joined = [np.concatenate(p) for p in zip(*parts)] if parts else [[], [], [], []]
            rows.append((len(words), *joined))
        return pd.DataFrame(rows, columns=["n_words", "at", "print", "window", "size"])

    return found


def _exploded(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, F.inline(F.arrays_zip("at", "print", "window", "size")))


def used_cells(prints: DataFrame) -> bytes:
    """A bitmap of ``CELLS`` bits with the cell of every ``print`` set: 1 MB at any input size."""
    cell = F.pmod("print", F.lit(CELLS))
    pages = (prints.select(cell.alias("cell")).groupBy((F.col("cell") / _PAGE).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("cell") % _PAGE).alias("bits")).collect())
    out = bytearray(CELLS // 8)
    for page in pages:
        start = page["page"] * _PAGE // 8
        out[start : start + _PAGE // 8] = page["bits"]
    return bytes(out)


def merged(starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Word ranges, given as their starts and ends in any order, with those that meet joined."""
    rows = []
    for start, end in zip(starts, ends):
        start, end = np.sort(start), np.sort(end)
        # Between two ranges, as many have ended as have started.
        gap = np.flatnonzero(start[1:] > end[:-1])
        rows.append((start[np.r_[0, gap + 1]], end[np.r_[gap, len(end) - 1]]))
    return pd.DataFrame(rows, columns=["start", "end"])


def benchmark_hits(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", span: int = 10) -> DataFrame:
    """One row for each row of ``docs``: id, n_words, n_hit, spans, items.

    A window is ``span`` successive words of an item; an item with fewer words is one window.
    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowered.
    ``spans`` are the word ranges (end exclusive) of ``docs`` that lie in occurrences of windows,
    ``n_hit`` is the number of their words, and ``items`` are the ids, as sorted text, of the
    items with occurring windows.

    Null and empty texts have no words and no hits.  Rows of ``docs`` that are repeated each
    come back.  Items that share an id count as one; an item without an id marks words but is
    not listed.  Texts are read whole, very long ones too.  Extra columns are ignored.

    Texts are read once and never exchanged.  Items with the same windows in common are listed
    once for each set of items, so a passage that many items and documents share stays cheap.
    """
    owned = stored(_exploded(
        items.select(F.col(item_col).cast("string").alias("item"),
                     windows_udf([span])(F.col(item_text_col)).alias("w")).select("item", "w.*"),
        "item").select("item", *KEY).distinct())
    sizes = sorted(r["size"] for r in owned.select("size").distinct().collect())
    # Windows that the same items hold form a class.
    classes = stored(owned.groupBy(*KEY).agg(
        F.count("item").alias("n"), F.bit_xor(F.xxhash64("item")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("y"))
        .select(*KEY, F.xxhash64("n", "x", "y").alias("class")))
    first = classes.groupBy("class").agg(F.min(F.struct(*KEY)).alias("first")).select("class", "first.*")
    members = owned.where("item is not null").join(first, KEY).select("class", "item")

    found = windows_udf(sizes or [span], used_cells(owned))(F.col(text_col))
    texts = stored(docs.select(F.col(id_col).alias("id"), found.alias("w")).select(
        "id", "w.*", F.monotonically_increasing_id().alias("row")))
    hits = stored(_exploded(texts.where(F.size("at") > 0), "row").join(classes, KEY)
                  .groupBy("row").agg(
        F.collect_list("at").alias("at"), F.collect_list(F.col("at") + F.col("size")).alias("end"),
        F.sort_array(F.collect_set("class")).alias("classes")))
    lists = (hits.select("classes").distinct().withColumn("class", F.explode("classes"))
             .join(members, "class").groupBy("classes")
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    hits = (hits.join(lists, "classes", "left")
            .withColumn("m", F.pandas_udf(merged, "start array<int>, end array<int>")("at", "end"))
            .select("row", F.arrays_zip("m.start", "m.end").alias("spans"), "items"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (texts.select("id", "n_words", "row").join(hits, "row", "left")
            .withColumn("spans", F.coalesce("spans", none))
            .select(F.col("id").alias(id_col), "n_words",
                    F.aggregate("spans", F.lit(0).cast("long"),
                                lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
                    "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items")))
