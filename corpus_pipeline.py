"""A training corpus from raw documents, one stage after the other.

Quality rules, removal of shared lines, one document of each group of near duplicates, a mix of
sources by weight, and token ids.  Each stage is a function of (spark, docs, root) whose result
is written and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm import byte_bpe, line_dedup, near_dedup, quality_rules, queries, source_mix
from meteoscope.llm.tables import stored


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id and text beside ``row``, which holds all other columns, so that no column that an
    operator adds can take the name of an input column."""
    rest = [docs[f"`{c}`"] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest).alias("row"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The input ``columns`` again, from what ``_apart`` made of them."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("row")[c].alias(c)
                         for c in columns])


def _key() -> Column:
    """A document's identity: ids may be missing or shared, so its source and text count too."""
    return F.xxhash64("doc_id", "source", "text").alias("key")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep.  Repeated rows are judged alike and stay."""
    judged = quality_rules.judge_quality(_apart(docs)).where("quality.kept")
    return _together(judged, docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that others have; those left without text go.

    ``n_chars``, if there is such a column, follows the text.
    """
    lean = _together(line_dedup.drop_shared_lines(_apart(docs)).where("text != ''"), docs.columns)
    if "n_chars" in docs.columns:
        lean = lean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return lean


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest hash.

    Documents are told apart by their text too, so one that shares its id with a copy stays, and
    copies without an id go.  Of repeated rows one stays.
    """
    groups = stored(near_dedup.near_duplicates(docs.select(_key(), "text"), id_col="key")
                    .groupBy("key").agg(F.first("kept").alias("kept"), F.count("*").alias("rows")))
    rows = docs.select(_key(), F.struct("*").alias("row"))
    once = rows.join(groups.where("not kept or rows > 1"), "key", "left_anti")
    repeated = rows.join(groups.where("kept and rows > 1"), "key", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["key"])).select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources get their weights' share of words.

    Repeated rows are taken equally often; documents without words are left out.
    """
    sizes = stored(docs.select(_key(), "source", F.coalesce(
        F.regexp_count("text", F.lit(queries.WORD)), F.lit(0)).cast("long").alias("size")))
    _, targets = queries.source_targets(sizes)
    copies = (source_mix.mix_sources(sizes, targets, size_col="size", id_col="key")
              .where("copies > 0").select("key", "copies").distinct())
    return (docs.select(_key(), F.struct("*").alias("row")).join(copies, "key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, packed as unsigned 32-bit integers, in place of its text.

    Input columns named ``token_ids`` and ``n_tokens`` are replaced.
    """
    encoded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks())
    return encoded.drop("text").withColumn(
        "n_tokens", F.floor(F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = queries.read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
