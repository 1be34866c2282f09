"""Loading feed files from a folder. All files are made up for the tests."""

import json
from pathlib import Path

import pytest
from helpers import as_set, utc
from hirescope.sources import sinks
from hirescope.streaming import backfill


def _write(folder: Path, name: str, body: object) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(body if isinstance(body, str) else json.dumps(body, indent=1) + "\n")


def test_json_lines_files_are_streamed_once(spark, scratch):
    landing, history = Path(scratch) / "landing", f"{scratch}/history"
    _write(landing, "a.jsonl", '{"id":"1"}\r\n{"id":"2"}\n\nnot json\n')
    for name, expected in [("b.jsonl", 3), ("c.jsonl", 4)]:
        _write(landing, name, '{"id":"1"}\n')
        backfill.ingest_feed_stream(spark, str(landing), history, f"{scratch}/checkpoint", text_files=True)
        postings = sinks.read_history(spark, history)[0]
        assert postings.count() == expected == postings.select("_row_id").distinct().count()
    assert as_set(spark.read.parquet(f"{history}/quarantine"), "reason", "line") == {("empty", ""), ("malformed", "not json")}
