"""Raw files as input: feed folders in splits, ';' files by header name, poll logs as whole lines; and column profiles."""

import datetime as dt

import pytest

from horaire.operators.profile import profile_tables
from horaire.sources import storage


def test_feed_lines_are_numbered_across_splits(spark, tmp_path):
    lines = {("F 1+x", "stops.txt"): ["stop_id,stop_name"] + [f"S{i},name {i}" for i in range(3000)],
             ("F 1+x", "trips.txt"): ["trip_id", "", "T1"], ("F2", "stops.txt"): ["stop_name,stop_id", "a,b"]}
    for (feed, file), text in lines.items():
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / file).write_text("\n".join(text) + "\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = storage.read_feed_folders(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(r) for r in rows) == sorted((*k, i + 1, t) for k, text in lines.items() for i, t in enumerate(text))


def test_delimited_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "stops.csv").write_text('Name;line;bdgeo\n"A; ""b""";138;7\n"";;x\n', encoding="utf-8")
    got = storage.read_delimited(spark, str(tmp_path / "stops.csv"), {"bdgeo": "int", "Name": "string", "line": "int"})
    assert [tuple(r) for r in got.collect()] == [(7, 'A; "b"', 138), (None, None, None)]
    with pytest.raises(ValueError, match="stop_id"):
        storage.read_delimited(spark, str(tmp_path / "stops.csv"), {"stop_id": "string"})


def test_poll_logs_keep_commas_and_quotes(spark, tmp_path):
    (tmp_path / "a.log").write_text('2017-11-30;06:00;138_1;"x, y" | \n')
    (tmp_path / "b.log").write_text("timeout; retry, later\n\n")
    assert sorted(r.text for r in storage.read_poll_log(spark, str(tmp_path)).collect()) == [
        "", '2017-11-30;06:00;138_1;"x, y" | ', "timeout; retry, later"]


def test_profile_counts_rows_nulls_and_distinct_values(spark):
    day = dt.date(2017, 11, 30)
    first = spark.createDataFrame([(1, "a", 0.5, day), (1, "A", None, None), (None, "", 0.5, day)], "`n.x` int, t string, d double, on date")
    got = profile_tables({"first": first, "empty": first.limit(0)}).collect()
    assert {tuple(r) for r in got} == {
        ("first", "n.x", 3, 1, 1), ("first", "t", 3, 0, 3), ("first", "d", 3, 1, None), ("first", "on", 3, 1, 1),
        *(("empty", c, 0, 0, None if c == "d" else 0) for c in first.columns)}


def test_reports_and_staged_copies_are_overwritten(spark, tmp_path):
    for rows in ([(2, "b"), (1, "a")], [(3, "c")]):
        df = spark.createDataFrame(rows, "n int, t string")
        assert storage.stage_parquet(df, str(tmp_path / "copy")).count() == len(rows)
        back = storage.read_report(spark, storage.write_report(df, str(tmp_path / "report"), ["n"]), df.schema)
        assert [tuple(r) for r in back.collect()] == sorted(rows)


def test_tables_are_published_beside_files_of_an_earlier_session(spark):
    from horaire.plans.feeds import publish_feed_table

    for name in ("left_behind", "gtfs_calendar_dates"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.range(3).write.mode("overwrite").parquet(storage.output_path(spark, name))
    for n in (5, 7):
        assert storage.publish_table(spark.range(n), "left_behind").count() == n
        rows = spark.range(n).selectExpr("'F1' feed_id", "string(id) service_id", "date '2017-11-30' date", "1 exception_type")
        assert publish_feed_table(rows, "calendar_dates").count() == n
    assert spark.read.parquet(storage.output_path(spark, "left_behind")).count() == 3
