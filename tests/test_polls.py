"""Parsing of poll lines: hand-made lines with edge cases, and the reference SQL on real tables."""

import datetime as dt

from horaire.operators import polls

T = dt.datetime


def _lines(spark, texts):
    rows = [(i, "138", T(2017, 11, 30, 8, 0, 30), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "poll_id bigint, route_code string, received_at timestamp_ntz, text string")


def _timetable(spark, payload_and_key):
    texts = [f"2017-11-30;08:00;{k};{p}" for k, p in payload_and_key]
    return sorted(
        (tuple(r)[1:] for r in polls.actual_timetable(_lines(spark, texts)).collect()),
        key=lambda r: (str(r[0]), str(r[1]), str(r[2]), str(r[5]), r[6]),
    )


def test_predictions_phrases_and_negative_waits(spark):
    rows = _timetable(spark, [
        ("138_7", "null null A 201711300804 4 mn | null null A 201711300815 15 mn |"),
        ("138_8", "\"null null R 201711300800 A l'arret | null null R 201711300801 A l'approche |\""),
        ("138_9_10", "null null A 201711300759 -1 mn |"),
    ])
    assert (138, 7, "A", T(2017, 11, 30, 8, 4), 4, None, False) in rows
    assert (138, 7, "A", T(2017, 11, 30, 8, 15), 15, None, True) in rows
    assert (138, 8, "R", T(2017, 11, 30, 8, 0), 0, None, False) in rows
    assert (138, 8, "R", T(2017, 11, 30, 8, 1), 0, None, True) in rows
    assert (138, 9, "A", T(2017, 11, 30, 7, 59), -1, None, False) in rows
    assert len(rows) == 5  # stop 10 has no token


def test_notices_surplus_and_errors(spark):
    rows = _timetable(spark, [
        ("138_7", "null null A null SERVICE TERMINE | null null A null INFO INDISPO.... | surplus"),
        ("138_8", "timeout; retry, later"),  # made-up junk token for the test
        ("138_9", "null null A null DEVIATION | |"),
    ])
    assert (138, 7, "A", None, None, "SERVICE TERMINE", False) in rows
    assert (138, 7, "A", None, None, "INFO INDISPO....", True) in rows
    assert (None, None, "error", None, None, "timeout; retry, later", False) in rows
    assert (138, 9, "A", None, None, "DEVIATION", False) in rows
    assert (None, None, "error", None, None, "", True) in rows
    assert len(rows) == 5


def test_touching_digits_give_the_wait_the_last_digit(spark):
    rows = _timetable(spark, [("138_7", "null null A 201711300804")])
    assert rows == [(138, 7, "A", None, 4, None, False)]


def test_empty_payloads_and_stopless_keys(spark):
    rows = _timetable(spark, [("138_7", ""), ("138_8", "|"), ("138_", "ignored"), ("", "ignored"), ("_", "x")])
    assert (None, None, "error", None, None, "", False) in rows
    assert (138, None, None, None, None, None, False) in rows
    assert rows.count((None, None, None, None, None, None, False)) == 2
    assert len(rows) == 4  # '138_8;|' gives no row


def test_line_rule(spark):
    texts = [
        "2017-11-30;08:00;138_7;null null A 201711300804 4 mn |\r",
        "2017-02-30;08:00;138_7;x",
        "N15_7;anything",
        "2017-11-30;08:00;N15_7;anything",
        "date;heure;ligne_arrets;messages",
        "2017-11-30;08:00;138_7;a;b;c",
    ]
    classified = {r.poll_id: r.reason for r in polls.classify_lines(_lines(spark, texts)).collect()}
    assert classified == {0: None, 1: "bad_date", 2: "bad_shape", 3: "bad_shape", 4: "bad_shape", 5: None}
    rec = {r.poll_id: r for r in polls.poll_records(_lines(spark, texts)).collect()}
    assert rec[5].payload == "a;b;c" and rec[0].payload == "null null A 201711300804 4 mn |"


def test_slot_count_is_min_of_tokens_and_twice_the_stops(spark):
    texts = ["2017-11-30;08:00;1_1_2_3;a|b|c|d|e|f|g|h", "2017-11-30;08:00;1_1;a|b|c", "2017-11-30;08:00;1__5;a|b|c|d"]
    slots = polls.poll_slots(_lines(spark, texts)).collect()
    per_poll = {}
    for r in slots:
        per_poll.setdefault(r.poll_id, []).append((r.stop, r.stop_index, r.next))
    assert len(per_poll[0]) == 6 and len(per_poll[1]) == 2
    assert sorted(per_poll[2], key=str) == sorted([(None, 0, False), (None, 0, True), (5, 1, False), (5, 1, True)], key=str)


def test_parse_has_no_python_and_no_shuffle(spark):
    df = polls.actual_timetable(_lines(spark, ["2017-11-30;08:00;138_7;null null A 201711300804 4 mn |"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_a_line_break_inside_date_time_or_key_breaks_the_rule(spark):
    texts = ["2017-11-30\n;06:00;138_1;x", "2017-11-30;06:00\n;138_1;x", "2017-11-30;06:00;138_1\n;x", "2017-11-30;06:00;138_1;x\n"]
    df = spark.createDataFrame([(i, None, None, t) for i, t in enumerate(texts)], "poll_id long, route_code string, received_at timestamp_ntz, text string")
    assert [r.poll_id for r in polls.poll_records(df).collect()] == [3]


def test_second_vehicles_are_left_out_before_decoding(spark):
    lines = _lines(spark, ["2017-11-30;08:00;138_7;null null A 201711300804 4 mn | null null A 201711300815 15 mn |"])
    first = polls.actual_timetable(lines).where("not next and arrival_time is not null")
    plan = first._jdf.queryExecution().optimizedPlan().toString().splitlines()
    decoding = [i for i, step in enumerate(plan) if "regexp_replace(token" in step]
    leaving_out = [i for i, step in enumerate(plan) if "Filter" in step and "% 2)" in step]
    assert decoding and leaving_out and max(decoding) < min(leaving_out)  # steps are listed from the last to the first
    assert [r.arrival_time for r in first.collect()] == [T(2017, 11, 30, 8, 4)]


def test_stamps_with_numbers_of_unusual_length(spark):
    texts = ["2017-011-30;8:0;138;", "2017-11-31;08:00;138;", "2017-11-30;08:00:00;138;", "2017-11-30;08:00;138", "17-11-30;08:00;138;"]
    got = {r.poll_id: (r.stamp, r.reason) for r in polls.classify_lines(_lines(spark, texts)).collect()}
    assert got == {
        0: (T(2017, 11, 30, 8, 0), None), 1: (None, "bad_date"), 2: (None, "bad_shape"), 3: (None, "bad_shape"), 4: (T(17, 11, 30, 8, 0), None)}
