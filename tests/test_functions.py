"""Scalar expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.functions.identity import is_human, resolve_principal
from seatwise.functions.text import prompt_text, resource_id, slug_display_name
from seatwise.functions.time import iso_instant, mdy, mdy_time, report_path, time_distance_ms, valid_iso_day

UTC = dt.timezone.utc


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_resolve_principal_cases(spark):
    rows = [
        ("Mara.Okafor1@Larkfield.Example\t", None),  # padding and case fold away
        (None, "principal://pool/subject/Zoe@Example.com"),  # federated user
        ("", "principal://pool/subject/zoe@example.com"),  # empty email does not fall back
        (None, "anonymous"),  # no subject segment
        (None, "principal://pool/subject/group/subject/ann@example.com"),  # first segment wins
        (None, "principal://pool/subject/ann@example.com\n"),  # remainder holds a line break
        (None, "p/subject/a\n/subject/b@example.com"),  # only the last segment qualifies
        (None, "principal://pool/subject/"),  # empty remainder
        (None, None),
        (" Zoë@Ex.com ", None),  # Unicode space and letter
    ]
    got = _one(spark, "e string, s string", rows, resolve_principal(F.col("e"), F.col("s")))
    assert got == [
        "mara.okafor1@larkfield.example",
        "zoe@example.com",
        "",
        None,
        "group/subject/ann@example.com",
        None,
        "b@example.com",
        None,
        None,
        "zoë@ex.com",
    ]


def test_is_human_is_exact_on_suffix(spark):
    rows = [("a@x.example",), ("svc@p.iam.svcaccount.example",), ("svc@p.iam.SvcAccount.Example",), ("",), (None,)]
    got = _one(spark, "u string", rows, is_human(F.col("u"), ".svcaccount.example"))
    assert got == [True, False, True, False, False]


def test_prompt_text_kinds(spark):
    path = '{"request": {"query": {"parts": [%s]}}}'
    rows = [
        (path % '{"text": "plain, with \\"quotes\\" and \\u00e9 "}',),
        (path % '{"text": ""}',),
        (path % '{"text": 55}',),
        (path % '{"text": true}',),
        (path % '{"text": null}',),
        (path % '{"text": {"inline": "x"}}',),
        (path % '{"text": ["x"]}',),
        (path % "",),
        ('{"request": {"assist": {"parts": [{"text": "x"}]}}}',),
        ('{"request": {"query": {"parts": [{"text": "cut off',),
        (None,),
    ]
    got = _one(spark, "p string", rows, prompt_text(F.col("p")))
    assert got == ['plain, with "quotes" and é ', "", "55", "true", None, None, None, None, None, None, None]


def test_title_case_and_resource_id(spark):
    rows = [("team_plan-v2x",), ("Pilot_Seats-2026",), ("GEMINI-business",), ("a1b",), ("",)]
    assert _one(spark, "s string", rows, slug_display_name(F.col("s"))) == [
        "Team Plan V2X",
        "Pilot Seats 2026",
        "Gemini Business",
        "A1B",
        "",
    ]
    cfgs = [("projects/p/licenseConfigs/Cfg-1",), ("projects/p/licenseConfigs/",), ("bare",), (None,)]
    assert _one(spark, "c string", cfgs, resource_id(F.col("c"))) == ["Cfg-1", "", "bare", None]


def test_date_renderings(spark):
    rows = [
        (dt.datetime(2026, 12, 30, 23, 59, 59, tzinfo=UTC),),
        (dt.datetime(2027, 1, 2, 3, 4, 5, 600, tzinfo=UTC),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [tuple(r) for r in df.select(mdy(F.col("t")), mdy_time(F.col("t")), iso_instant(F.col("t"))).collect()]
    assert got == [
        ("12-30-2026", "12-30-2026 23:59:59 UTC", "2026-12-30T23:59:59+00:00"),
        ("01-02-2027", "01-02-2027 03:04:05 UTC", "2027-01-02T03:04:05.000600+00:00"),
        (None, None, None),
    ]


def test_distance_truncates_and_is_symmetric(spark):
    base = dt.datetime(2026, 12, 31, 12, 0, 0, tzinfo=UTC)
    rows = [
        (base, base + dt.timedelta(microseconds=29_999_999)),
        (base + dt.timedelta(microseconds=29_999_900), base),
        (base, base + dt.timedelta(seconds=30)),
        (base, base),
    ]
    got = _one(spark, "a timestamp, b timestamp", rows, time_distance_ms(F.col("a"), F.col("b")))
    assert got == [29_999, 29_999, 30_000, 0]


def test_valid_iso_day(spark):
    rows = [("2026-12-02",), ("2026-02-30",), ("12/01/2026",), (" 2026-12-02",), ("2026-12-2",), ("",), (None,)]
    got = _one(spark, "d string", rows, valid_iso_day(F.col("d")))
    assert got == [dt.date(2026, 12, 2), None, None, None, None, None, None]


def test_report_path():
    assert report_path("gs://bucket/audits/", "2026-12-31T21:00:00Z") == "gs://bucket/audits/2026/12/31/21-00/usage_audit.csv"


def test_prompt_numbers_keep_their_spelling(spark):
    payload = '{"text": 9.0, "request": {"query": {"parts": [{"other": {"text": 7.10}, "note": "\\"text\\": 1.0,", "text" : %s}]}}}'
    literals = ["1.50", "1e5", "1.0", "-0", "1E+2", "0.10 ", "12345678901234567890123", "true", "01", "1."]
    got = _one(spark, "p string", [(payload % text,) for text in literals], prompt_text(F.col("p")))
    assert got == ["1.50", "1e5", "1.0", "-0", "1E+2", "0.10", "12345678901234567890123", "true", None, None]
