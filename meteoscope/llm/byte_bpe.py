"""Byte-level BPE token ids of whole texts, and texts from token ids.

Long texts are cut into overlapping chunks that are split into pre-tokens in parallel.
Two neighbours agree from the first pre-token boundary that both find in their overlap;
there the texts are joined again, and each piece between such places is encoded by itself.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.llm.tables import stored

# How the vocabulary's texts were split before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK = 1 << 16
OVERLAP = 1 << 11


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
              "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file; each Python worker builds it once."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_tokens(ranks),
                             special_tokens={})


def encode(ranks: bytes, text: Column) -> Column:
    """Token ids as packed little-endian unsigned 32-bit integers; null as an empty text."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        one = encoding(ranks).encode_ordinary
        return pd.Series([np.array(one(t or ""), "<u4").tobytes() for t in texts])

    return ids(text)


def decode(ranks: bytes, ids: Column) -> Column:
    """The bytes that packed token ids stand for, one after the other."""

    @F.pandas_udf("binary")
    def data(packed: pd.Series) -> pd.Series:
        whole = encoding(ranks).decode_bytes
        return pd.Series([whole(np.frombuffer(p, "<u4").tolist()) for p in packed])

    return data(ids)


def cut(texts: pd.DataFrame, chunk: int, overlap: int) -> pd.DataFrame:
    """Chunks of each text, every one with the first ``overlap`` characters of the next."""
    return pd.DataFrame(
        [(key, version, n, text[at : at + chunk + overlap])
         for key, version, text in zip(texts["id"], texts["version"], texts["text"])
         for n, at in enumerate(range(0, len(text), chunk))],
        columns=["id", "version", "n", "chunk"])


def boundaries(chunks: pd.Series, size: int, overlap: int) -> pd.DataFrame:
    """Pre-token boundaries in a chunk's first characters and in those it shares with the next.

    Only boundaries after a visible character count: white space is split by what follows
    it, so a cut there would change the split.  The end of the chunk is no boundary.
    """
    split, rows = regex.compile(PATTERN), []
    for chunk in chunks:
        ends = [m.end() for m in split.finditer(chunk)
                if (m.end() <= overlap or m.end() >= size) and not m.group()[-1].isspace()]
        rows.append(([e for e in ends if e <= overlap and e < len(chunk)],
                     [e - size for e in ends if size <= e < len(chunk)]))
    return pd.DataFrame(rows, columns=["head", "tail"])


def encode_long(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(id, version, ids) for distinct (id, version, text), chunk by chunk."""
    chunks = stored(
        texts.mapInPandas(lambda batches: (cut(b, chunk, overlap) for b in batches),
                          "id long, version long, n int, chunk string")
        .repartition("id", "version", "n"))

    @F.pandas_udf("head array<int>, tail array<int>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return boundaries(texts, chunk, overlap)

    order = Window.partitionBy("id", "version").orderBy("n")
    # The first boundary that a chunk and the next one both find.
    joint = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    seams = stored(
        chunks.select("id", "version", "n", found("chunk").alias("b"))
        .select("id", "version", "n", "b.*").withColumn("to", joint)
        .withColumn("from", F.coalesce(F.lag("to").over(order), F.lit(0)))
        .withColumn("last", F.lead("n").over(order).isNull())
        .withColumn("torn", F.max(F.col("to").isNull() & ~F.col("last")).over(
            Window.partitionBy("id", "version")))
        .select("id", "version", "n", "from", "to", "last", "torn"))
    end = F.when(F.col("last"), F.char_length("chunk")).otherwise(F.col("to") + chunk)
    pieces = (chunks.join(seams.where("not torn"), ["id", "version", "n"])
              .withColumn("piece", F.substring("chunk", F.col("from") + 1, end - F.col("from"))))
    # Texts with a pre-token longer than the overlap are encoded in one go.
    torn = (texts.join(seams.where("torn and n = 0").select("id", "version"), ["id", "version"])
            .select("id", "version", F.lit(0).alias("n"), F.col("text").alias("piece")))
    encoded = pieces.select("id", "version", "n", "piece").unionByName(torn).select(
        "id", "version", "n", encode(ranks, F.col("piece")).alias("ids"))
    return encoded.groupBy("id", "version").applyInPandas(
        lambda rows: pd.DataFrame({
            "id": rows["id"].iloc[:1], "version": rows["version"].iloc[:1],
            "ids": [b"".join(rows.sort_values("n")["ids"])]}),
        "id long, version long, ids binary")


def encode_documents(docs: DataFrame, ranks: bytes, *, id_col: str = "doc_id",
                     text_col: str = "text", chunk: int = CHUNK,
                     overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids``, packed as by ``encode``; a column of that name is replaced.

    The ids are those of the whole text, without special tokens.  A null text is encoded as
    an empty one, to no ids.  Repeated rows each come back.  Texts of over ``chunk``
    characters are encoded in chunks that share ``overlap`` characters with the next.
    """
    docs = docs.drop("token_ids")
    is_long = F.coalesce(F.char_length(text_col) > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn("token_ids", encode(ranks, F.col(text_col)))
    rows = docs.where(is_long)
    key, version = F.coalesce(F.col(id_col).cast("long"), F.lit(0)), F.xxhash64(text_col)
    done = encode_long(rows.select(key.alias("id"), version.alias("version"),
                                   F.col(text_col).alias("text")).distinct(), ranks, chunk,
                       overlap)
    long = rows.alias("d").join(
        done.alias("e"), (key == F.col("e.id")) & (version == F.col("e.version"))).select(
        "d.*", F.col("e.ids").alias("token_ids"))
    return short.unionByName(long)
