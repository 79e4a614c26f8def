"""The corpus operators applied to the tables of a folder, one summary row per document.

Every function takes (spark, root) and reads whole tables of ``root``: ``documents``
(doc_id, text, lang, source, n_chars) or ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.llm import (
    byte_bpe,
    decontamination,
    embedding_join,
    line_dedup,
    lm_scores,
    near_dedup,
    quality_rules,
    secret_scan,
    sharding,
    source_mix,
    token_alignment,
    whitening,
)
from meteoscope.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_targets(sizes: DataFrame) -> tuple[dict, dict]:
    """Words of each source and its target, from (source, size); one row for each source."""
    words = {r["source"]: r["n"] or 0 for r in
             sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    ordered = sorted(words, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)}
    return words, source_mix.share_by_weight(words, weights)


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    docs = stored(docs)
    words, targets = source_targets(docs)
    known = spark.createDataFrame([(s, words[s], float(t)) for s, t in targets.items()],
                                  "source string, source_size long, target double")
    mixed = source_mix.mix_sources(docs, targets, size_col="size")
    return (mixed.alias("m").join(F.broadcast(known).alias("k"), F.col("m.source").eqNullSafe(
        F.col("k.source"))).select("doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and of the text they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_documents(
        read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ranks, F.col("token_ids")), 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's lines, those dropped because another document has them, and the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def _span(start: Column, order: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), order.alias("order"), kind.alias("kind"),
                    end.alias("end"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("candidates", lambda s: s["kind"] == kind)).cast("long")


def _spans(items: Column) -> Column:
    return F.array_join(F.transform(items, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credential-like strings of each document; values judged live have spans of their own."""
    docs = read_table(spark, root, "documents")
    found = F.col("candidates")
    base = F.transform(found, lambda s: _span(s["start"], s["order"], s["kind"], s["end"]))
    live = F.transform(F.filter(found, lambda s: s["live"]), lambda s: _span(
        s["value_start"], F.lit(len(secret_scan.KINDS)), F.lit(secret_scan.LIVE), s["end"]))
    return secret_scan.scan_secrets(docs).select(
        "doc_id", *[_count_of(k.name).alias(f"n_{k.name}") for k in secret_scan.KINDS],
        F.sha2(_spans(base), 256).alias("base_sha256"),
        _spans(F.array_sort(F.array_union(base, live))).alias("spans"))


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """The shard of near-equal bytes and the place in it for each document."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return sharding.shard_by_bytes(docs, group_col="group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return embedding_join.near_vectors(read_table(spark, root, "embeddings"), cosine=0.9)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and compression measures of each document and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=3,
                                      threshold=0.85).drop("version")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the words of each document follow each other, judged by the rest of the corpus."""
    return lm_scores.score_documents(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the 16 leading principal components, scaled to unit variance."""
    return whitening.whitened_components(read_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How byte-level BPE and sentencepiece tokens of each document line up."""
    return token_alignment.align_tokenizers(read_table(spark, root, "documents"),
                                            byte_bpe.read_ranks(), token_alignment.read_pieces())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten successive words of a benchmark item."""
    hits = decontamination.benchmark_hits(read_table(spark, root, "documents"),
                                          read_table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")
