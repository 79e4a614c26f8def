"""Quality rules for documents: word repetition and bands of compression ratios.

Repetitive text compresses far better than prose and random text far worse.  How well
prose compresses depends on its length, so each band of lengths has limits of its own.
Random hexadecimal digits compress like prose; they show by letters that do not depend on
the letter before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25


class Band(NamedTuple):
    """Limits of compressed size over size for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    least: float
    most: float


# Zstandard at level 3 brings texts of about 90 languages to at most 0.82 at 1 KB, 0.70 at
# 2 KB, 0.63 at 4 KB, 0.55 at 8 KB and 0.51 at 16 KB, Chinese always being the highest; a
# short text's frame header weighs too much to judge it.
BANDS = (
    Band(0, 0.0, float("inf")),
    Band(256, 0.30, 0.95),
    Band(1024, 0.26, 0.85),
    Band(1536, 0.26, 0.76),
    Band(2048, 0.26, 0.73),
    Band(4096, 0.22, 0.66),
    Band(8192, 0.22, 0.58),
    Band(16384, 0.16, 0.54),
)
RANDOM_FROM_BYTES = 1024
MIN_DEPENDENCE = 1.3
MIN_EXPECTED = 60
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, ratio double, bad_chunks double, "
            "base_failed boolean, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.uint64)
    # Fewer than 2**21 different words fit a window in 63 bits; longer texts renumber pairs.
    pairs = np.unique(ids[:-1] * np.uint64(len(ids)) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1].astype(np.uint64) * np.uint64(len(ids)) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def letter_pairs(data: bytes) -> tuple[float, float]:
    """Equal pairs of neighbouring letters within words: found, and expected by chance."""
    points = np.frombuffer(data.decode(errors="ignore").encode("utf-32-le"), "<u4").astype(np.int64)
    letter = points > 32
    pairs = ((points[:-1] << 21) + points[1:])[letter[:-1] & letter[1:]]
    n, m = float(letter.sum()), float(len(pairs))
    if m < 2:
        return 0.0, 0.0
    one = np.unique(points[letter], return_counts=True)[1].astype(float)
    two = np.unique(pairs, return_counts=True)[1].astype(float)
    return two @ (two - 1) / 2, (one @ (one - 1) / (n * (n - 1))) ** 2 * m * (m - 1) / 2


def looks_random(data: bytes) -> bool:
    """Whether pairs of letters recur hardly more than those of independent letters would.

    Texts with too many different letters for their length, as short Chinese ones, are not
    judged.
    """
    found, expected = letter_pairs(data)
    return expected >= MIN_EXPECTED and found < MIN_DEPENDENCE * expected


def in_band(compressor: zstandard.ZstdCompressor, data: bytes,
            bands: tuple[Band, ...]) -> tuple[float, bool]:
    """The ratio of ``data`` and whether its length's limits allow it and it is not random."""
    if not data:
        return 0.0, True
    ratio = len(compressor.compress(data)) / len(data)
    band = max(b for b in bands if b.from_bytes <= len(data))
    ok = band.least <= ratio <= band.most
    return ratio, ok and not (len(data) >= RANDOM_FROM_BYTES and looks_random(data))


def measure(text: str | None, compressor: zstandard.ZstdCompressor,
            bands: tuple[Band, ...] = BANDS) -> tuple:
    """The ``MEASURES`` of one text; a null text is measured as an empty one."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = repeated_words(words)
    ratio, ok = in_band(compressor, data, bands)
    chunks = [in_band(compressor, data[i : i + CHUNK_BYTES], bands)[1]
              for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    bad = chunks.count(False) / len(chunks) if chunks else 0.0
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED_SHARE * len(words)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, ratio, bad,
            failed, not failed and ok and bad <= MAX_BAD_CHUNKS)


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    compressor = zstandard.ZstdCompressor(level=3)
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pd.DataFrame([measure(t, compressor) for t in texts], columns=names)


def judge_quality(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``quality`` struct of ``MEASURES``; input of that name is replaced.

    ``base_failed`` marks texts of under 50 words or with over half of their words in
    repeated windows of three.  ``kept`` also needs the whole text's compression ratio
    within its length's band and letters that depend on each other, and no more than a
    quarter of its 4 KB chunks failing the same.
    Null and empty texts have no words, so they fail.  Every row is judged by itself.
    """
    return docs.withColumn("quality", F.pandas_udf(measure_texts, MEASURES)(text_col))
