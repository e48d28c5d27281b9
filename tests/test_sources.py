"""Readers: raw Latin-1 CSV exports, vector text files and vector-line parsing."""

import os
import tempfile

from moodflow.sources.posts import read_posts_csv, split_valid_posts
from moodflow.sources.vectors import parse_vector_lines, read_vector_text, word_ids

# Made-up export lines for the test: a quoted comma, doubled quotes, a Latin-1
# byte, a trailing backslash, a neutral row, an unknown code and a repeated id.
CSV_LINES = [
    '"0","11","Mon Apr 01 00:00:01 PDT 2019","NO_QUERY","amy","hello, world"',
    '"4","12","Mon Apr 01 00:00:02 PDT 2019","NO_QUERY","bob","she said ""hi"""',
    '"2","13","Mon Apr 01 00:00:03 PDT 2019","NO_QUERY","cat","caf\xe9 time"',
    '"4","14","Mon Apr 01 00:00:04 PDT 2019","NO_QUERY","dan","ends with \\"',
    '"7","15","Mon Apr 01 00:00:05 PDT 2019","NO_QUERY","eve","odd code"',
    '"0","11","Mon Apr 01 00:00:01 PDT 2019","NO_QUERY","amy","hello, world"',
]


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "wb") as fh:
        fh.write("\n".join(CSV_LINES).encode("latin-1") + b"\n")
    rows = sorted(read_posts_csv(spark, path).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == list(range(6))
    assert rows[0]["tweet"] == "hello, world"
    assert rows[1]["tweet"] == 'she said "hi"'
    assert rows[2]["tweet"] == "café time"
    assert rows[3]["tweet"] == "ends with \\"
    assert rows[5]["id"] == rows[0]["id"] == 11
    valid, quarantine = split_valid_posts(read_posts_csv(spark, path))
    assert valid.count() + quarantine.count() == 6
    assert [r["reason"] for r in quarantine.collect()] == ["unknown polarity"]
    skipped = read_posts_csv(spark, path, skip_first_line=True)
    assert skipped.count() == 5


def test_vector_text_and_parsing(spark):
    folder = tempfile.mkdtemp(prefix="vec-")
    path = os.path.join(folder, "vectors.txt")
    lines = ["good 1 2", "day 3 0", "good 5 6 \r", "", "bad 1", "nbsp 1\u00a02",
             "text 1 x", "tab\t7\t8"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_vector_text(spark, path)
    assert sorted(r["line_no"] for r in raw.collect()) == list(range(len(lines)))
    vectors, quarantine = parse_vector_lines(raw, dim=2)
    got = {r["word"]: (r["vector"], r["line_no"]) for r in vectors.collect()}
    assert got == {"good": ([5.0, 6.0], 2), "day": ([3.0, 0.0], 1), "tab": ([7.0, 8.0], 7)}
    assert sorted(r["line_no"] for r in quarantine.collect()) == [3, 4, 5, 6]
    ids = {r["word"]: r["word_id"] for r in word_ids(raw).collect()}
    assert ids["good"] == 2 and "" not in ids and ids["bad"] == 4
