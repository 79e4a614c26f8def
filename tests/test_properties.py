"""Whole-table properties: partitioning does not change results; fact keys are sound."""

from comparison import diff_frames

from meteoscope.plans import current, star


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [current.climate_analysis(spark, root).collect(),
               star.build_star_schema(spark, root).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [current.climate_analysis(spark, root), star.build_star_schema(spark, root)]
        for rows, df in zip(few, many):
            assert diff_frames(df, spark.createDataFrame(rows, df.schema)) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_fact_keys_are_unique_and_resolve(spark, data_dir):
    tables = star.star_schema(spark, f"{data_dir}/odd")
    fact = tables["fact_weather"]
    assert fact.groupBy("ville_id", "date_id").count().filter("count > 1").count() == 0
    known = fact.filter("ville_id <> -1")
    assert known.join(tables["dim_ville"], "ville_id", "left_anti").count() == 0
    assert fact.join(tables["dim_temps"], "date_id", "left_anti").count() == 0
    assert fact.join(tables["dim_climat"], "climat_id", "left_anti").count() == 0
    ids = [r.ville_id for r in tables["dim_ville"].orderBy("ville_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
