"""Scalar functions: bed hash vectors, local time parts, text tests."""

from pyspark.sql import functions as F

from wardflow import functions as W


def test_location_id_vectors(spark):
    rows = [("手术室:ICU", "ICU-601", "601-01", 744439140),
            ("手术室:ICU2", "ICU-602", "602-02", 380779774),
            ("nxyk", "1", "1", 1116238836),
            ("", "", "", 0),
            ("Aa", "", "", 2112), ("BB", "", "", 2112),
            ("a😀b", "", "", 57848876),
            (" \t手术室:ICU\n", "ICU-601 ", "\x01601-01", 744439140),
            (None, "ICU-601", "601-01", None)]
    df = spark.createDataFrame(rows, "d string, r string, b string, want bigint")
    W.register_location_function(spark)
    got = df.select("want", W.location_id("d", "r", "b").alias("a"),
                    F.expr("cal_location(d, r, b)").alias("b")).collect()
    for r in got:
        assert r.a == r.want and r.b == r.want


def test_ideographic_space_is_kept(spark):
    df = spark.createDataFrame([("　x", "", ""), ("x", "", "")], "d string, r string, b string")
    a, b = [r[0] for r in df.select(W.location_id("d", "r", "b")).collect()]
    assert a != b


def test_overflow_beds_collide(spark):
    # Room 1 bed 11 and room 11 bed 1 concatenate to the same text.
    df = spark.createDataFrame([("W", "1", "11"), ("W", "11", "1")], "d string, r string, b string")
    a, b = [r[0] for r in df.select(W.location_id("d", "r", "b")).collect()]
    assert a == b


def test_local_time_parts(spark):
    df = spark.createDataFrame([(1685417984666,), (0,), (None,)], "ts bigint")
    r = df.select(W.local_day("ts"), W.local_hour("ts"), W.time_label("ts"),
                  W.time_label("ts", "yyyyMMdd/HH"), W.local_hour("ts", "UTC"),
                  W.time_label("ts", "yyyyMMdd/HH", "UTC")).collect()
    assert tuple(r[0]) == ("2023-05-30", "11", "20230530113944", "20230530/11", "3", "20230530/03")
    assert tuple(r[1])[:4] == ("1970-01-01", "8", "19700101080000", "19700101/08")
    assert all(v is None for v in r[2])


def test_zone_offsets():
    assert W.zone_offset_ms("+08:00") == 8 * 3_600_000
    assert W.zone_offset_ms("UTC-5") == -5 * 3_600_000
    assert W.zone_offset_ms(8) == 8 * 3_600_000


def test_text_helpers(spark):
    df = spark.createDataFrame([("",), (" 　 ",), ("a",), (None,)], "s string")
    assert [r[0] for r in df.select(W.is_blank("s")).collect()] == [True, True, False, None]
    bits = spark.createDataFrame([("1010",), ("1x",), ("",)], "w string")
    got = bits.select(*[W.digit_at("w", i) for i in (1, 2, 3)]).collect()
    assert tuple(got[0]) == (1, 0, 1)
    assert tuple(got[1]) == (1, None, None)
    assert tuple(got[2]) == (None, None, None)
    s = spark.createDataFrame([("mkt-hp-30-1001",), (None,)], "f string")
    assert [r[0] for r in s.select(W.series_name("f")).collect()] == ["hp_mkt_hp_30_1001", None]


def test_sql_function_matches_column_on_real_beds(spark, sf001, odd):
    from wardflow.plans import detail
    W.register_location_function(spark)
    for tables in (sf001, odd):
        beds = detail.bed_location_ids(spark, tables)
        mismatched = beds.filter(F.expr("cal_location(dept, room, bed)") != F.col("location_id")).count()
        assert beds.count() > 0 and mismatched == 0
