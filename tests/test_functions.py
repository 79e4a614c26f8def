import datetime as dt

from meteoscope.functions import (
    calendar_parts,
    city_slug,
    climate_category,
    day_of,
    epoch_to_utc_date,
    parse_double,
    parse_integer,
    stability_index,
    variability_index,
)


def test_climate_category_thresholds_first_match_wins(spark):
    temps = [-0.1, 0.0, 0.1, 10.0, 10.1, 20.0, 20.1, 29.9, 30.0, None, float("nan")]
    df = spark.createDataFrame([(t,) for t in temps], "t double")
    got = [r.c for r in df.select(climate_category("t").alias("c")).collect()]
    assert got == [5, 5, 4, 4, 3, 3, 2, 2, 1, 4, 4]


def test_epoch_day_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(86399,), (86400,), (None,)], "s bigint")
        got = [r.d for r in df.select(epoch_to_utc_date("s").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), None]


def test_calendar_parts_use_english_names_and_quarter_seasons(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),)], "d date")
    parts = calendar_parts("d")
    row = df.select(*[c.alias(k) for k, c in parts.items()]).first()
    assert (row.date_id, row.mois_nom, row.jour_semaine, row.saison) == (
        "20241231", "December", "Tuesday", "Automne")
    assert (row.jour, row.mois, row.annee) == (31, 12, 2024)


def test_numbers_are_read_only_when_they_spell_a_number(spark):
    texts = ["12.5", " 12.5", "-4", "nan", "NaN", "12,5", "", None, "1e3", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_double("t").alias("x")).collect()]
    assert got == [12.5, 12.5, -4.0, None, None, None, None, None, 1000.0, None]
    ints = [r.x for r in df.select(parse_integer("t").alias("x")).collect()]
    assert ints == [None, None, -4, None, None, None, None, None, None, None]


def test_day_of_reads_the_first_ten_characters(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-29 00:00:00",), ("2024-02-30",),
                                ("junk",)], "t string")
    got = [r.d for r in df.select(day_of("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), None, None]


def test_stability_index_and_slug(spark):
    df = spark.createDataFrame([(None, None), (2.0, None), (1.0, 3.0)], "a double, b double")
    rows = df.select(variability_index("a", "b").alias("v")).select(
        "v", stability_index("v").alias("s")).collect()
    assert [(r.v, r.s) for r in rows] == [(0.0, 1.0), (2.0, 1 / 3), (4.0, 0.2)]
    names = spark.createDataFrame([("Nova Vavafel",), ("Ém São",)], "v string")
    assert [r.s for r in names.select(city_slug("v").alias("s")).collect()] == [
        "nova_vavafel", "ém_são"]


def test_no_python_evaluation_in_plans(spark, data_dir):
    from meteoscope.plans import current
    plan = current.climate_analysis(spark, f"{data_dir}/sf0.001")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_known_variability_and_stability_values(spark):
    known = [(2.9395508366331455, 2.957967886096161, 5.897518722729306, 0.14497967170494408),
             (11.74722595294347, 9.878545189195108, 21.62577114213858, 0.04419738862016442),
             (7.527184991957466, 5.776734788223359, 13.303919780180824, 0.06991090661635117)]
    df = spark.createDataFrame([k[:2] for k in known], "a double, b double")
    got = df.select(variability_index("a", "b").alias("v")).select(
        "v", stability_index("v").alias("s")).collect()
    for (_, _, v, s), row in zip(known, got):
        assert abs(row.v - v) < 1e-12 and abs(row.s - s) < 1e-15
