"""Credential-like strings in texts, judged by who else in the corpus holds them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.llm.tables import digest, stored


class Kind(NamedTuple):
    """A pattern whose leftmost matches are candidates if their value is long enough."""

    name: str
    pattern: str
    value_group: int
    min_chars: int


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
LIVE = "live"
# An owner's own copies and forks spread a key over a few repositories, not over more.
MAX_REPOSITORIES = 10


def _matches(text: Column, kind: Kind) -> Column:
    """Every match as (gap before it, match, value): split gives the text between matches."""
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda x: F.char_length(x))
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = hits if kind.value_group == 0 else F.regexp_extract_all(
        text, F.lit(kind.pattern), F.lit(kind.value_group))
    zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    return F.when(text.rlike(kind.pattern), F.slice(zipped, 1, F.size(hits)))


def find_candidates(docs: DataFrame, *, text_col: str, carry: dict[str, Column]) -> DataFrame:
    """One row for each candidate: ``carry`` columns, kind, order, start, end, value.

    Positions count code points from 0; the end is exclusive.
    """
    found = docs.select(*[c.alias(n) for n, c in carry.items()], F.explode(F.array(*[
        F.struct(F.lit(k.name).alias("kind"), F.lit(i).alias("order"),
                 F.lit(k.min_chars).alias("least"),
                 _matches(F.col(text_col), k).alias("matches"))
        for i, k in enumerate(KINDS)])).alias("k"))
    each = found.where(F.col("k.matches").isNotNull()).select(
        *carry, "k.kind", "k.order", "k.least",
        F.posexplode("k.matches").alias("at", "m")).distinct()
    # Ends are running sums over one document's matches of one kind; repeated rows are one.
    so_far = Window.partitionBy(*carry, "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.char_length("m.hit")).over(so_far)
    return (each.withColumn("end", end)
            .where(F.char_length("m.value") >= F.col("least"))
            .select(*carry, "kind", "order", (F.col("end") - F.char_length("m.hit")).alias("start"),
                    "end", F.col("m.value").alias("value")))


def looks_random(value: Column) -> Column:
    """Digits and letters, with many different characters, as generated keys have."""
    different = F.size(F.array_distinct(F.split(value, "")))
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (different >= 8)


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 max_owners: int = 1, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row for each row of ``docs``: its id and its credential-like ``candidates``.

    ``KINDS`` find the candidates.  Hashes of their values are counted over the whole
    corpus by distinct repository and owner: a value that more than ``max_owners`` owners or
    more than ``max_repositories`` repositories hold is a copied example; one that few of
    both hold and that looks random is live.  Null owners count as one unnamed owner; null
    repositories are not counted.

    ``candidates`` is an array of (start, order, kind, end, value_start, repositories,
    owners, live), sorted by start and then in the order of ``KINDS``; it is empty for
    null and empty texts.  Repeated rows each come back with the same candidates.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    carry = {"id": F.col(id_col), "version": F.xxhash64(text_col),
             "repository": F.col(repository_col).cast("string"),
             "owner": F.coalesce(F.col(owner_col).cast("string"), F.lit(""))}
    found = stored(
        find_candidates(docs, text_col=text_col, carry=carry)
        .withColumn("value_start", F.col("end") - F.char_length("value"))
        .withColumn("random", looks_random(F.col("value")))
        .withColumn("value", digest("value")))
    # Stored on its own so that the join below can split a much copied value over tasks.
    holders = stored(found.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners")))
    live = (F.col("random") & (F.col("owners") <= max_owners)
            & (F.col("repositories") <= max_repositories))
    judged = (found.join(holders, "value").groupBy("id", "version").agg(
        F.array_sort(F.collect_set(F.struct(
            "start", "order", "kind", "end", "value_start", "repositories", "owners",
            live.alias("live")))).alias("candidates")))
    none = F.array().cast(judged.schema["candidates"].dataType)
    return (rows.alias("r").join(
        judged.alias("j"), F.col("r.id").eqNullSafe(F.col("j.id"))
        & (F.col("r.version") == F.col("j.version")), "left")
        .select(F.col("r.id").alias(id_col),
                F.coalesce("candidates", none).alias("candidates")))
