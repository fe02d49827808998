import os

from logmend.sources import logfiles


def _write(path, data: bytes, mode="ab"):
    with open(path, mode) as f:
        f.write(data)


def test_growing_files_with_partial_lines_and_truncation(spark, tmp_path):
    logfiles.register(spark)
    src = tmp_path / "files"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    a, b = str(src / "a.log"), str(src / "b.log")

    def run():
        stream = spark.readStream.format("growing_log").option("path", str(src)) \
            .option("maxBytesPerPartition", 7).load()
        (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start().awaitTermination())

    # Made-up log lines.
    _write(a, "고객,1,x,Kim\r\nhalf".encode())
    _write(b, b"one\ntwo\n")
    run()
    _write(a, b" line\n\n")
    _write(b, b"three")
    run()
    # b is rotated: truncated and rewritten shorter than what was read.
    _write(b, b"new\n", mode="wb")
    run()
    got = sorted((r.file_name, r.byte_offset, r.line) for r in spark.read.parquet(sink).collect())
    assert got == sorted([
        ("a.log", 0, "고객,1,x,Kim"), ("a.log", len("고객,1,x,Kim\r\n".encode()), "half line"),
        ("a.log", len("고객,1,x,Kim\r\nhalf line\n".encode()), ""),
        ("b.log", 0, "one"), ("b.log", 4, "two"), ("b.log", 0, "new"),
    ])


import pytest


@pytest.mark.parametrize("block", [5, 1 << 20])
def test_ranges_split_on_line_starts(tmp_path, monkeypatch, block):
    monkeypatch.setattr(logfiles, "READ_BLOCK", block)
    path = tmp_path / "c.log"
    lines = [f"line-{i}" * (i % 4 + 1) for i in range(50)]
    path.write_bytes(("\n".join(lines) + "\n").encode())
    end = {"c.log": {"end": os.path.getsize(path), "head": "h"}}
    parts = logfiles.plan_ranges(str(tmp_path), {}, end, 13)
    got = [line for p in parts for _, _, line in logfiles.read_range(p)]
    assert got == lines
