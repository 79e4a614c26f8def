"""Token totals by source, language and tokenizer version, maintained by signed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.byte_bpe import encode_documents
from meteoscope.plans.store import TableStore

GROUP, TOTALS, BATCHES = "token_counts", "totals", "batches"
KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: str, ranks: bytes) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) for each row of ``docs``.

    Null and empty texts count 0 tokens; ``tokenizer`` names the version of ``ranks``.
    """
    texts = docs.select("doc_id", "source", "lang", "text")
    return encode_documents(texts, ranks).select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("docs"),
                         F.coalesce("n_tokens", F.lit(0)).alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away again."""
    return inserted(counts).withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, of a new text, source or tokenizer version, by others."""
    return deleted(before).unionByName(inserted(after))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def commit_batch(store: TableStore, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals, once: False if it was committed before.

    The new totals and the batch's name become visible together, so a batch that is run
    again after a failure counts once.  If another batch is committed meanwhile, this one raises
    ``PublishConflict`` and is to be run again.  Null keys are groups of their own.  Only the
    batch's documents are read; what is stored has one row for each group.
    """
    published = store.manifest(GROUP)
    done = store.read(GROUP, BATCHES, at=published)
    if done is not None and not done.where(F.col("batch") == batch).isEmpty():
        return False
    name = store.spark.createDataFrame([(batch,)], "batch string")
    delta, old = _summed(changes), store.read(GROUP, TOTALS, at=published)
    store.publish(GROUP, {
        TOTALS: delta if old is None else _summed(old.unionByName(delta)),
        BATCHES: name if done is None else done.unionByName(name)},
        since=published)
    return True


def token_totals(store: TableStore) -> DataFrame | None:
    """Documents and tokens by source, language and tokenizer; None before the first batch.

    Groups whose documents are all gone are left out.
    """
    totals = store.read(GROUP, TOTALS)
    return None if totals is None else totals.where("docs != 0 or tokens != 0")
