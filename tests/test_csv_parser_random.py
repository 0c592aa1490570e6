"""The landed-CSV parser against Python's csv reader on randomly generated files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from tillroll.schemas import LANDED_FILES
from tillroll.sources.landed_csv import landed_records

ALPHABET = ["a", "b", "Z", " ", ",", '"', "\n", "é", "☃", "1", "-", "'", "\r\n"]


def random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def random_file(rng: random.Random) -> str:
    """A header and records written with csv quoting rules, line ends varied."""
    end = rng.choice(["\n", "\r\n"])
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["h1", "h2", "h3"])
    for _ in range(rng.randint(0, 12)):
        shape = rng.random()
        if shape < 0.08:
            out.write(end)  # an empty line
        elif shape < 0.12:
            out.write('x"y,plain' + end)  # a quote inside an unquoted field
        elif shape < 0.16:
            out.write('"ab"cd,"x""y"z,"' + end + '"""' + end)  # text after closing quotes; a quoted line break
        else:
            writer.writerow([random_field(rng) for _ in range(rng.randint(1, 4))])
    text = out.getvalue()
    if rng.random() < 0.3:
        text = text[: -len(end)] if text.endswith(end) else text  # no final line end
    if rng.random() < 0.05:
        text += '9,"never closed' + end  # an unterminated quote swallows the rest
    return text


def python_records(content: str) -> list[tuple[int, list[str | None]]]:
    lines = content.split("\n")
    reader = csv.reader(io.StringIO(content, newline=""))
    out, start = [], 1
    for fields in reader:
        end = reader.line_num
        if start > 1:
            raw = "\n".join(lines[start - 1:end])
            out.append((start, [] if raw.rstrip("\r") == "" else [f if f != "" else None for f in fields]))
        start = end + 1
    return out


def test_parser_agrees_with_python_csv_on_random_files(spark):
    rng = random.Random(20270109)
    contents = [random_file(rng) for _ in range(600)]
    files = spark.createDataFrame(
        [(i, f"sales_raw_{i:04d}.csv", dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)], LANDED_FILES
    )
    got = {}
    for r in landed_records(files).collect():
        got[(r["file_id"], r["line_no"])] = list(r["fields"]) if r["well_formed"] else None
    compared = 0
    for file_id, content in enumerate(contents):
        for line_no, fields in python_records(content):
            key = (file_id, line_no)
            assert key in got, (content, key)
            if got[key] is not None:
                assert got[key] == fields, (content, line_no, got[key], fields)
                compared += 1
        expected_keys = {line_no for line_no, _ in python_records(content)}
        assert {k[1] for k in got if k[0] == file_id} == expected_keys, content
    assert compared > 1000
