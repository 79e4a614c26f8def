"""Alignment of two tokenizers' tokens over the bytes of each text, and counts of aligned pairs.

Tasks work on Arrow arrays from end to end.  Token ids are flattened with their text's index,
running sums of their lengths give each token's end, and a hash join on (text, end) finds where
both tokenizers cut.  Counts of pairs are grouped in each batch and merged by Spark.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.byte_bpe import encoding, read_ranks
from meteoscope.llm.tables import stored

# Texts aligned at a time, in bytes; a longer text goes alone.
PART = 1 << 20
# The most frequent pairs are sent to every task, up to this many.
FREQUENT = 1 << 20
SPACE = "▁"
_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
SCHEMA = ("id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs array<struct<a:int,b:int,n:int>>, counts array<struct<a:int,b:int,n:int>>")


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model; by default the 32k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
              "rb") as file:
        return file.read()


class Tokenizers:
    """Both tokenizers and the bytes of each of their tokens, by id."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.bytes_bpe = encoding(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = pa.array([self.bytes_bpe.decode_single_token_bytes(i)
                                 for i in range(self.bytes_bpe.n_vocab)], pa.binary())
        self.b_bytes = pa.array([self._piece(i) for i in range(self.pieces.get_piece_size())],
                                pa.binary())

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace(
            SPACE, " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        a = [self.bytes_bpe.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        offsets = np.cumsum([0, *map(len, a)], dtype=np.int32)
        flat = np.concatenate(a).astype(np.int32) if a else np.empty(0, np.int32)
        return (pa.ListArray.from_arrays(offsets, flat),
                pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32())))


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    """Each Python worker builds its tokenizers once."""
    return Tokenizers(ranks, pieces)


def _spelled(tokens: pa.ListArray, spelling: pa.Array) -> pa.Array:
    """The bytes that each list of tokens stands for."""
    parts = pa.ListArray.from_arrays(tokens.offsets, pc.take(spelling, tokens.flatten()))
    return pc.binary_join(parts, b"")


def _ends(tokens: pa.ListArray, spelling: pa.Array, name: str) -> pa.Table:
    """One row for each token: its text, the byte offset where it ends, and its id."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    run = pc.cumulative_sum(pc.take(pc.binary_length(spelling), ids).cast(pa.int64()))
    # A text's offsets start where the one before ends.
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), run]), tokens.offsets[:-1])
    return pa.table({"text": text.cast(pa.int64()),
                     "end": pc.subtract(run, pc.take(before, text)), name: ids})


def _joined(parts: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Successive strings joined, a new string beginning at each of ``starts``."""
    offsets = np.append(starts, len(parts)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _groups(tokens: pa.Table, name: str, cuts: pa.Table) -> pa.Array:
    """The ids of one tokenizer between successive cuts, joined by commas."""
    last = tokens.join(cuts, ["text", "end"], join_type="left outer", use_threads=False).sort_by(
        [("text", "ascending"), ("end", "ascending")])
    is_last = last["cut"].is_valid().to_numpy()
    return _joined(last[name].combine_chunks().cast(pa.string()),
                   np.append(0, np.flatnonzero(is_last)[:-1] + 1), ",")


def align(texts: list[str], tools: Tokenizers) -> pa.Table:
    """Groups, links and pairs of each text, in order; columns as in ``SCHEMA``, without id.

    Where the bytes of either tokenizer's tokens differ from those of a space and the text, the
    text counts as having no tokens.
    """
    a, b = tools.encode(texts)
    whole = pa.array([b" " + t.encode() for t in texts], pa.binary())
    same = pc.and_(pc.equal(_spelled(a, tools.a_bytes), whole),
                   pc.equal(_spelled(b, tools.b_bytes), whole))
    used = pc.and_(same, pc.greater(pc.binary_length(whole), 1)).to_numpy(zero_copy_only=False)
    place = np.flatnonzero(used)
    counts = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    digests = np.full(len(texts), "", object)
    empty = pa.array([[]] * len(texts), _PAIRS)
    if not len(place):
        return pa.table({**counts, "groups_sha256": pa.array(digests, pa.string()),
                         "pairs": empty, "counts": empty})
    a, b = a.take(pa.array(place)), b.take(pa.array(place))
    ends_a, ends_b = _ends(a, tools.a_bytes, "a"), _ends(b, tools.b_bytes, "b")
    # Between two successive ends of either kind lies the overlap of one token of each.
    links = ends_a.join(ends_b, ["text", "end"], join_type="full outer", use_threads=False).sort_by(
        [("text", "ascending"), ("end", "ascending")])
    both = pc.and_(links["a"].is_valid(), links["b"].is_valid())
    cuts = links.filter(both).select(["text", "end"])
    cuts = cuts.append_column("cut", pa.nulls(len(cuts), pa.bool_()).fill_null(True))
    groups = pc.binary_join_element_wise(_groups(ends_a, "a", cuts), _groups(ends_b, "b", cuts), "|")
    text = cuts["text"].to_numpy()
    first = np.flatnonzero(np.diff(text, prepend=-1))
    digests[place] = [hashlib.sha256(s.as_buffer()).hexdigest() for s in _joined(groups, first, ";")]
    for name, column in (("n_a", ends_a["text"]), ("n_b", ends_b["text"]), ("n_groups", text),
                         ("n_links", links["text"])):
        counts[name][place] = np.bincount(np.asarray(column), minlength=len(place))
    links = pa.table({"text": links["text"], "a": pc.fill_null_backward(links["a"]),
                      "b": pc.fill_null_backward(links["b"])})
    each = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")])
    each = each.sort_by("text")
    total = each.group_by(["a", "b"], use_threads=False).aggregate([("count_all", "sum")])
    n = np.zeros(len(texts) + 1, np.int32)
    n[place + 1] = np.bincount(each["text"].to_numpy(), minlength=len(place))
    # The first text carries the counts of the batch.
    at_first = np.minimum(np.arange(len(texts) + 1), 1).astype(np.int32) * len(total)
    return pa.table({**counts, "groups_sha256": pa.array(digests, pa.string()),
                     "pairs": _pairs(each, "count_all", np.cumsum(n, dtype=np.int32)),
                     "counts": _pairs(total, "count_all_sum", at_first)})


def _pairs(table: pa.Table, count: str, offsets: np.ndarray) -> pa.ListArray:
    columns = [table[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", count)]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PAIRS.value_type)))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``PART`` bytes of text, each at least one row."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)).astype(np.int64)
    part = (np.cumsum(size) - size) // PART
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def aligned(texts: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """``align`` for every row of ``texts`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(ranks, pieces)
        for batch in batches:
            for part in _parts(batch):
                out = align([t or "" for t in part.column(1).to_pylist()], tools)
                yield from out.add_column(0, "id", part.column(0)).combine_chunks().to_batches()

    return texts.mapInArrow(run, SCHEMA)


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs reach with their count."""
    power = F.floor(F.log2("count")).cast("int").alias("power")
    rows = counts.groupBy(power).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect()
    least, held = 62, 0
    for row in rows:
        held += row["n"]
        if held > limit:
            break
        least = row["power"]
    return 1 << least


def align_tokenizers(docs: DataFrame, ranks: bytes, pieces: bytes, *, id_col: str = "doc_id",
                     text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """How two tokenizers cut each text: one row for each row of ``docs``.

    Tokenizer A is the byte-level BPE of ``ranks``, applied to a space and the text; B is the
    sentencepiece model ``pieces``, which adds that space itself.  Special tokens' strings are
    plain text.  ``n_a`` and ``n_b`` count tokens.  Where tokens of both end at the same byte, the
    text is cut into ``n_groups`` groups.  ``n_links`` pairs of tokens overlap; ``count_sum`` adds
    up how often their pair of ids is linked in all texts, and ``n_best`` counts the links whose
    pair is the most frequent one of its B id, ties included.  ``groups_sha256`` is the digest of
    the ids ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one whose bytes either tokenizer changes, has zeros and an empty
    digest.  Repeated rows count each time and each come back.  Long texts are tokenized whole, in
    one task.  Extra columns are ignored.  Ids must be whole numbers and may be null.

    At most ``frequent`` pairs, the most frequent ones, are broadcast; links of others are joined.
    """
    texts = stored(aligned(docs.select(F.col(id_col).cast("long"), F.col(text_col)), ranks, pieces)
                   .withColumn("row", F.monotonically_increasing_id()))
    counts = stored(texts.select(F.inline("counts")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = stored(counts.join(most, "b").select("a", "b", "count",
                                                  (F.col("count") == F.col("most")).alias("best")))
    least = frequent_from(counts, frequent)
    common, rare = counts.where(F.col("count") >= least), counts.where(F.col("count") < least)
    links = texts.select("row", F.inline("pairs"))
    key = ["a", "b"]
    found = links.join(F.broadcast(common), key).unionByName(
        links.join(F.broadcast(common.select(*key)), key, "left_anti").join(rare, key))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return texts.drop("pairs", "counts").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256")


__all__ = ["align_tokenizers", "read_pieces", "read_ranks"]
