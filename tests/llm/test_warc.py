"""Archives: round trips with odd pages, standard record form, and merging of sorted runs."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

from mailmetrics.llm import warc
from mailmetrics.llm.warc import LoserTree, capture_histories, read_record, write_archives


def test_captures_come_back_in_order(spark, tmp_path):
    page = "<html>" + "é\r\n\r\nWARC/1.1\r\n" * 12
    rng = random.Random(9)
    payloads = [None, "", "short", "short", page, page, page, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "z" * 300_000]
    rows = [(i, rng.choice(["http://www.a.com/q?x=1", "https://b.org/", "http://a.com", None, "bad\nurl"]),
             datetime(2024, 1, 1) + timedelta(hours=rng.randrange(50)), p, "more") for i, p in enumerate(payloads * 5, -3)]
    rng.shuffle(rows)
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, payload string, digest string").repartition(6), path)
    got = capture_histories(spark, path).collect()
    assert [(r.url_key, r.captured_at, r.capture_id) for r in got] == sorted((r.url_key, r.captured_at, r.capture_id) for r in got)
    first = {}
    for i, _, _, p, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(p or "", i)
    expected = []
    for i, _, _, p, _ in rows:
        data = (p or "").encode()
        refers = first[p or ""] if len(data) >= 100 and first[p or ""] != i else None
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    assert sorted((r.capture_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(expected)
    records = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path).glob("part-*"))
    assert records.startswith(b"WARC/1.1\r\nWARC-Type: ") and records.endswith(b"\r\n\r\n")


def test_null_ids_and_times_and_utc(spark, tmp_path):
    page, zone = "<p>" + "same " * 40, spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("select * from values (0L, 0L), (1L, 1730613600L), (2L, 1730617200L), (3L, -1L), (cast(null as long), 5L), (5L, null), (null, null) t(capture_id, at)")
        frame = rows.selectExpr("capture_id", "'http://a.com/' as url", "timestamp_seconds(at) as captured_at", f"'{page}' as payload")
        write_archives(frame, str(tmp_path / "nulls"))
        got = [(r.capture_id, r.captured_at, r.record_type, r.refers_to) for r in capture_histories(spark, str(tmp_path / "nulls")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [
        (None, None, "revisit", 0), (5, None, "revisit", 0), (3, "1969-12-31T23:59:59Z", "revisit", 0), (0, "1970-01-01T00:00:00Z", "response", None),
        (None, "1970-01-01T00:00:05Z", "revisit", 0), (1, "2024-11-03T06:00:00Z", "revisit", 0), (2, "2024-11-03T07:00:00Z", "revisit", 0)]


def test_records_are_found_by_offset_in_files_read_in_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_MEMBER_BYTES", 5000)
    rng, path = random.Random(5), str(tmp_path / "splits")
    payloads = {i: rng.randbytes(rng.randrange(9000)).hex() for i in range(200)}
    frame = spark.createDataFrame([(i, f"http://a.com/{i % 7}", p) for i, p in payloads.items()], "capture_id long, url string, payload string")
    write_archives(frame.selectExpr("*", "timestamp_seconds(capture_id) as captured_at").coalesce(2), path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        got = capture_histories(spark, path).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) == 200
    for r in got:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            headers, _, payload = read_record(archive.read(r.size))
        assert int(headers["Capture-ID"]) == r.capture_id and payload.decode() == payloads[r.capture_id]


def test_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], "capture_id long, url string, captured_at timestamp, payload string"), str(tmp_path / "none"))
    assert capture_histories(spark, str(tmp_path / "none")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randrange(12))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
