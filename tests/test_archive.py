"""The raw archive cuts its files by bytes and writes each line once. All messages here are made up."""

import datetime as dt
import pathlib

from wardflow.sources.topics import RAW_TOPIC_SCHEMA
from wardflow.streaming.jobs import raw_archive_stream


def test_files_are_limited_by_bytes_and_a_restart_adds_only_new_lines(spark, scratch):
    at = dt.datetime(2026, 3, 2)
    long = [(i % 2, i, at, "p", f'{{"ts": 0, "note": "{"é" * (i * 7 % 400)}{i}"}}') for i in range(300)]
    odd = [(0, 1000, at, None, None), (0, 1001, at, None, ""), (0, 1002, at, None, "x" * 5000)]

    def arrive(rows):
        spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        messages = spark.readStream.schema(RAW_TOPIC_SCHEMA).parquet(f"{scratch}/topic")
        raw_archive_stream(messages, f"{scratch}/archive", f"{scratch}/progress", available_now=True,
                           max_bytes_per_file=4000).awaitTermination()
        files = [f.read_bytes() for f in pathlib.Path(f"{scratch}/archive").glob("day=19700101/hour=08/*/*.txt")]
        lines = sorted(line for f in files for line in f.decode().split("\n")[:-1])
        assert all(len(f) - len(f.rstrip(b"\n").rsplit(b"\n", 1)[-1]) - 1 <= 4000 for f in files)
        return files, lines

    files, lines = arrive(long)
    assert lines == sorted(r[4] for r in long)
    assert len(files) <= sum(map(len, files)) / 4000 + 2
    assert arrive(odd + long[:5])[1] == sorted([r[4] for r in long] + ["", "x" * 5000])
