"""Numbered lines of one file: the same for every size of the ranges it is read in."""

from __future__ import annotations

import pytest

from mirrorkit.sources import line_ranges
from mirrorkit.sources.line_ranges import LineRangeReader, read_numbered_lines

TEXTS = {
    "mixed": "first\n\n\nÜnï 漢字 😀\r\nlong " + "x" * 300 + "\n\r\n \nlast",
    "ended": "a\nbb\nccc\n",
    "only newlines": "\n\n\n",
    "one line": "one line without an end",
    "empty": "",
}


def expected(text: str) -> list[str]:
    return text.removesuffix("\n").split("\n") if text else []


@pytest.mark.parametrize("name", TEXTS)
def test_every_range_size_gives_the_same_lines(tmp_path, name):
    path = tmp_path / "lines.txt"
    path.write_bytes(TEXTS[name].encode())
    for size in (*range(1, 40), 300, 10_000):
        lines, counts = [], []
        reader, counter = (LineRangeReader(str(path), size, counting) for counting in (False, True))
        for part in reader.partitions():
            here = [line for batch in reader.read(part) for line in batch.column("line").to_pylist()]
            counts.append(sum(batch.column("lines")[0].as_py() for batch in counter.read(part)))
            assert counts[-1] == len(here)
            lines += here
        assert lines == expected(TEXTS[name]), size


@pytest.mark.parametrize("size", [7, 64, 10_000])
def test_numbers_run_through_the_file(spark, tmp_path, size):
    path = tmp_path / "lines.txt"
    path.write_bytes(TEXTS["mixed"].encode())
    got = read_numbered_lines(spark, str(path), size).collect()
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(expected(TEXTS["mixed"]), 1))


@pytest.mark.parametrize("tasks", [2, 3, 8])
def test_a_task_reads_many_small_ranges(tmp_path, monkeypatch, tasks):
    path = tmp_path / "lines.txt"
    path.write_bytes(TEXTS["mixed"].encode())
    for size in (1, 5, 17):
        readers = [LineRangeReader(str(path), size, counting, tasks) for counting in (False, True)]
        ranges = -(-path.stat().st_size // size)
        parts = readers[0].partitions()
        assert tasks <= len(parts) < ranges
        lines = []
        for part in parts:
            here = [row for batch in readers[0].read(part) for row in batch.to_pylist()]
            assert [row["line_in_task"] for row in here] == list(range(1, len(here) + 1))
            assert [batch.column("lines").to_pylist() for batch in readers[1].read(part)] == [[len(here)]]
            lines += [row["line"] for row in here]
        assert lines == expected(TEXTS["mixed"])
    # A large file still gets more tasks as it grows.
    monkeypatch.setattr(line_ranges, "TASK_BYTES", 20)
    assert len(LineRangeReader(str(path), 5, False, tasks).partitions()) == -(-path.stat().st_size // 20)
