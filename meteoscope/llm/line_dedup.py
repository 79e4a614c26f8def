"""Removal of lines that several documents share, keeping each in one document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.tables import digest, stored

WHITE_SPACE = " \t\n\x0b\f\r"


def _line_key(line: Column) -> Column:
    lowered = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(lowered, F.lit(WHITE_SPACE))


def drop_shared_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines compare by key: stripped of ASCII white space, A-Z lowered.  A key of
    ``min_chars`` code points or more that is found in ``min_docs`` distinct documents
    keeps its lines only in the document with the smallest id; all others stay in order.

    Returns the input columns with the text rewritten, plus ``n_lines`` (before dropping)
    and ``n_dropped``; input columns of those names are replaced.  A null or empty text is
    one empty line and comes back as an empty text.  Rows without an id never own a line.
    Repeated rows count as one document and each come back.

    Only hashes of lines are exchanged for counting; texts move once, to meet the
    positions of their dropped lines.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(id_col, text_col).alias("version"),
        F.split(F.coalesce(text_col, F.lit("")), "\n", -1).alias("lines"))
    keys = stored(
        rows.select("id", "version", F.posexplode("lines").alias("at", "line"))
        .withColumn("key", _line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "at", digest("key").alias("key")))
    # Stored on its own so that the join below can split a very common line over tasks.
    shared = stored(
        keys.groupBy("key").agg(F.count_distinct("id").alias("n"), F.min("id").alias("owner"))
        .where(F.col("n") >= min_docs).select("key", "owner"))
    dropped = (keys.join(shared, "key")
               .where(~F.col("id").eqNullSafe(F.col("owner")))
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))
    joined = rows.alias("r").join(
        dropped.alias("d"),
        F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.version") == F.col("d.version")),
        "left")
    n_lines = F.size("lines")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), gone)
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(stay, lambda at: F.col("lines")[at]), "\n"))
    return (joined.select("row", text.alias("kept"), n_lines.cast("long").alias("n"),
                          F.size(gone).cast("long").alias("gone"))
            .select("row.*", "kept", F.col("n").alias("_lines"), F.col("gone").alias("_gone"))
            .withColumns({text_col: F.col("kept"), "n_lines": F.col("_lines"),
                          "n_dropped": F.col("_gone")})
            .drop("kept", "_lines", "_gone"))
