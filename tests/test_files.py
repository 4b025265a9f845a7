"""CSV tables and hour files: what they give back, and what they set aside.  All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import types as T

from wordmouth.schemas import RAW_FIELDS
from wordmouth.sources.csv_tables import read_csv_table, write_csv_table
from wordmouth.sources.hour_files import hour_folders, read_hour_files, write_hour_files

SCHEMA = T.StructType().add("a", T.StringType()).add("n", T.IntegerType()).add("t", T.StringType())


def test_csv_round_trip(spark, tmp_path):
    rows = [("a", 1, 'x,"y"\r\nz\rq\\'), (None, None, ""), ("", 3, " blanks "), ("NA", 4, "None"), ('"', 5, '\\"'),
            ("é🎉", 6, "\n"), ("#c", 7, '""'), ("q", 8, "\\"), ("\t", 9, ","), ("\r", 10, "a\rb"), ("x", 11, "  \x85"),
            (None, None, None), ("same", 1, "same"), ("same", 1, "same")]
    write_csv_table(spark.createDataFrame(rows, SCHEMA).repartition(2), str(tmp_path / "t"))
    table = read_csv_table(spark, str(tmp_path / "t"), T.StructType.fromDDL("t string, n int, a string"))
    assert sorted(map(str, ((r.a, r.n, r.t) for r in table.rows.collect()))) == sorted(map(str, rows))
    assert table.rejected.isEmpty()


def test_csv_records_that_do_not_fit(spark, tmp_path):
    (tmp_path / "t.csv").write_text('t,a,other,n\n"x, y",b,1,2\nshort,b\nlong,b,1,2,3\nbad,b,1,two\n"",,,\n')
    table = read_csv_table(spark, str(tmp_path), SCHEMA)
    assert sorted((r.t, r.a, r.n) for r in table.rows.collect()) == [("", None, None), ("x, y", "b", 2)]
    assert sorted(r.record for r in table.rejected.collect()) == ["bad,b,1,two", "long,b,1,2,3", "short,b"]
    assert table.rows.count() == table.rows.select("t").count() == 2  # also if few columns are asked for
    with pytest.raises(ValueError, match="no column z"):
        read_csv_table(spark, str(tmp_path), T.StructType.fromDDL("a string, z string"))


def test_hour_files(spark, tmp_path):
    def line(i: int, text: str = 'a "quoted" \\ text') -> str:
        return "\t".join([str(i), "u", ""] + [text] * 13) + "\t"

    def at(day: int, hour: int, minute: int = 0):
        return datetime(2026, 3, day, hour, minute, tzinfo=timezone.utc)

    landed = [(at(1, 23, 59), line(1)), (at(2, 0), line(2)), (at(2, 0, 30), line(2)), (at(2, 1), "cut\tshort"),
              (at(2, 2), ""), (at(2, 3), line(3) + "\n" + line(4) + "\r" + line(5) + "\r\n" + line(6, "é \x85"))]
    root = str(tmp_path / "posts")
    write_hour_files(spark.createDataFrame(landed[:3], "arrival_ts timestamp, line string"), root)
    write_hour_files(spark.createDataFrame(landed[3:], "arrival_ts timestamp, line string"), root)
    posts = read_hour_files(spark, root)
    assert posts.columns == ["batch_ts", *RAW_FIELDS]
    found = sorted((r.hour, r.tweet_id, r.location, r.text) for r in posts.selectExpr(
        "date_format(batch_ts, 'dd HH:mm') as hour", "tweet_id", "location", "text").collect())
    same = 'a "quoted" \\ text'
    assert found == [("01 23:00", "1", None, same), ("02 00:00", "2", None, same), ("02 00:00", "2", None, same),
                     ("02 03:00", "3", None, same), ("02 03:00", "4", None, same), ("02 03:00", "5", None, same),
                     ("02 03:00", "6", None, "é \x85")]
    asked = ("2026-03-02 00:00:00", "2026-03-02T03:00:00+00:00")
    assert [f[-2:] for f in hour_folders(spark, root, *asked)] == ["00", "01", "02"]
    assert read_hour_files(spark, root, *asked).count() == 2
    assert read_hour_files(spark, root, start="2026-03-02 03:00:00").count() == 4
    assert read_hour_files(spark, root, end="2026-03-02 00:00:00").count() == 1
    assert read_hour_files(spark, root, "2027-01-01", "2027-01-02").isEmpty()
    assert not [p for p in (tmp_path / "posts").iterdir() if p.name != "2026"]
