"""CSV files read in small splits against Python's own reader. All records are made up."""

import csv
import io
import random

import pytest

from moodflow.sources.csv_records import parse_records, read_records
from moodflow.sources.posts import CSV_SCHEMA, read_posts_csv


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_records_across_splits(spark, small_splits, tmp_path):
    pick = random.Random(6)
    parts = ["a", " ", "\n", '"', ",", "\\", "é", "\r", "\t", "''", "\n\n", "longer text", '""', "\r\n"]
    rows = []
    for i in range(400):
        text = "".join(pick.choices(parts, k=pick.choice([0, 1, 3, 9, 30])))
        rows.append((pick.choice([0, 2, 4]), i, pick.choice([None, "", "x"]), "q", "u", pick.choice([text, text, text, None])))
    rows[200] = (0, 200, "", "q", "u", "line\n" * 500)  # longer than several splits
    cuts = [0, 130, 131, 400]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        text = "\n".join(",".join([str(p), str(i), *map(field, more)]) for p, i, *more in rows[a:b]) + "\n" * (k + 1)
        (tmp_path / f"part-{k}.csv").write_bytes(text.encode("latin-1"))
    assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() > 20
    got = read_posts_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(400))
    assert [(tuple(r)[1:], want) for r, want in zip(got, rows) if tuple(r)[1:] != want][:3] == []


def test_plain_fields_line_ends_and_no_rows(spark, small_splits, tmp_path):
    text = '4,1,d,q,u,plain\r\n\r\n0,2,d,q,u,"with ""quotes"""\r\n,x,d,q,u,\r\n4,4,d,q,u,"open\nto the end'
    (tmp_path / "a.csv").write_bytes(text.encode())
    rows = parse_records(read_records(spark, str(tmp_path / "a.csv")), CSV_SCHEMA).orderBy("record_no").collect()
    want = list(csv.reader(io.StringIO(text.replace("\r\n\r\n", "\r\n"), newline="")))
    assert [(r["id"], r["tweet"]) for r in rows[:3]] == [(1, "plain"), (2, 'with "quotes"'), (None, None)]
    assert len(rows) == len(want) == 4 and rows[2]["polarity"] is None
    (tmp_path / "b.csv").write_bytes(b"")
    assert read_posts_csv(spark, str(tmp_path / "b.csv")).count() == 0
