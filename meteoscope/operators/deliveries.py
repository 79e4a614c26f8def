"""Small mergeable summaries of what the archive feed delivered, per city and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions import day_of
from meteoscope.operators.latest import latest_per_key

# Sketch sizes: day counts within about 1 %, ranks within about 0.4 % of the values.
DAY_SKETCH = 14
VALUE_SKETCH = 800


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ville", "mois").agg(
        F.sum("n").alias("n"), F.hll_union_agg("jours").alias("jours"),
        F.kll_merge_agg_double("valeurs").alias("valeurs"))


def delivery_summaries(lines: DataFrame) -> DataFrame:
    """Per city and month of import: the number of known daily maxima, a sketch of the days
    delivered and one of the maxima.

    ``lines`` are landed archive lines; a line that landed twice counts once.  A day that was
    delivered again in another file counts again.  Lines are dealt out by city and month, so
    that a task sorts the lines of its own groups only, and finds copies side by side.
    """
    dealt = (lines.select("file_name", "line_no", "batch_id", "ville", day_of("date").alias("jour"),
                          "temp_max", F.trunc(F.col("date_import").cast("date"), "month").alias("mois"))
             .repartition("ville", "mois"))
    return (latest_per_key(dealt, dealt.columns, ["line_no"], []).groupBy("ville", "mois").agg(
        F.count("temp_max").alias("n"),
        F.hll_sketch_agg(F.date_diff("jour", F.lit("1970-01-01").cast("date")), F.lit(DAY_SKETCH))
        .alias("jours"),
        F.kll_sketch_agg_double("temp_max", F.lit(VALUE_SKETCH)).alias("valeurs")))


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of newly landed files merged in, without any earlier line."""
    return _merged(stored.unionByName(new))


def delivery_profile(summaries: DataFrame, duree: int = 12) -> DataFrame:
    """Per city and month with deliveries: days delivered and percentiles of the daily maxima
    over the ``duree`` months that end with it, from the summaries alone."""
    to = F.explode(F.sequence(F.lit(0), F.lit(duree - 1)))
    spread = summaries.withColumn("_plus", to).withColumn("mois", F.add_months("mois", F.col("_plus")))
    wanted = summaries.select("ville", "mois")
    spans = _merged(spread.join(wanted, ["ville", "mois"], "left_semi"))

    def quantile(q: float):
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("valeurs", F.lit(q)))

    return spans.select(
        "ville", "mois", "n", F.hll_sketch_estimate("jours").cast("double").alias("jours_approx"),
        quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
