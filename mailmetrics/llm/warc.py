"""Web archives (WARC): written and read in parallel, with one global capture index.

Every record is a gzip member of its own, as archive tools expect, so one record can be
read from its offset alone. All members open with the same header, which names their
content. Spark's text reader splits files at it, so an archive of any size is read record
by record and by many tasks. Spark's text writer adds a byte after each row; that byte is
the last one of a member, which is 0 for members below 16 MB (longer records take several).

Equal payloads are stored once: the capture with the smallest id is the ``response``, the
others are ``revisit`` records that name it.

Each archive is sorted by URL key and time. To get the histories of all captures, the
index rows of all archives are dealt to tasks by ranges of key, time and id (a URL with
very many captures spans several), and in each task the sorted runs are merged with a
loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 5000
_END = "\r\n\r\n"
_NAME = b"WR" + (16).to_bytes(2, "little") + b"web-archive-item"
#: gzip header with an extra field that nothing else in a file can be expected to hold.
_MEMBER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + len(_NAME).to_bytes(2, "little") + _NAME
_MEMBER_BYTES = 8 << 20
#: Stands in for an unknown time, which the format does not allow to be left out.
_NO_TIME = "0001-01-01T00:00:00Z"
_INDEX = ("archive string, block long, offset long, size long, url string, captured_at string, capture_id long, record_type string, "
          "refers_to long, payload_bytes long, payload_digest string")


def url_key(url: Column) -> Column:
    """A URL without scheme and ``www.``, its host in reverse, so pages of a site sort together."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^(?i)[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def _record_id(capture: Column, digest: Column) -> Column:
    h = F.md5(F.coalesce(capture.cast("string"), F.concat(F.lit("without id "), digest)))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _utc(time: Column) -> Column:
    """A time in UTC to the second, whatever the session's time zone."""
    seconds = F.unix_seconds(time.cast("timestamp"))
    day, rest = F.floor(seconds / 86400).cast("int"), F.pmod(seconds, F.lit(86400))
    clock = F.format_string("T%02d:%02d:%02dZ", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.coalesce(F.concat(F.date_from_unix_date(day).cast("string"), clock), F.lit(_NO_TIME))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members, each without its last byte."""
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            yield pa.record_batch([pa.array([_member(x.as_buffer())[:-1] for x in batch.column("record")[i:i + 64]], pa.binary())], ["record"])


def _member(record: pa.Buffer) -> bytes:
    parts = [memoryview(record)[i:i + _MEMBER_BYTES] for i in range(0, len(record), _MEMBER_BYTES)]
    first = zlib.compressobj(6, zlib.DEFLATED, -15)
    sums = zlib.crc32(parts[0]).to_bytes(4, "little") + len(parts[0]).to_bytes(4, "little")
    return b"".join([_MEMBER, first.compress(parts[0]), first.flush(), sums, *(gzip.compress(x, 6, mtime=0) for x in parts[1:])])


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``capture_id``, ``url``, ``captured_at`` and ``payload`` (text) rows as WARC files.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more all but the one with the smallest
    id become revisits. A NULL payload is empty and a NULL URL is left blank; line ends in
    a URL are percent-encoded. Times are kept to the second; a NULL time or id comes back as
    NULL. A payload that no capture with an id has is stored in full each time. Rows that
    repeat an id stay separate records. Other columns are not read. An empty table gives an
    empty archive folder.
    """
    size = F.octet_length("payload").cast("long")
    pages = captures.select("capture_id", F.coalesce("url", F.lit("")).alias("url"), "captured_at",
                            F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"bytes": size, "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    shared = (pages.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("capture_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("capture_id"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("capture_id"), F.col("digest")), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Date: "), _utc(F.col("captured_at")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nCapture-ID: "), F.coalesce(F.col("capture_id").cast("string"), F.lit("")),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_id(F.col("first"), F.col("digest")), F.lit("\r\nRefers-To-Capture-ID: "), F.col("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(_END), block, F.lit(_END))
    (pages.select(record.alias("record"), url_key(url).alias("key"), "captured_at", "capture_id")
     .sortWithinPartitions("key", "captured_at", "capture_id").select(F.col("record").cast("binary").alias("record"))
     .mapInArrow(_members, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record, from the bytes at its offset."""
    record = gzip.decompress(member)
    head = record.index(b"\r\n\r\n")
    headers = _headers(record[:head])
    end = head + 4 + int(headers["Content-Length"])
    body = record.index(b"\r\n\r\n", head + 4)
    if record[end:] != b"\r\n\r\n":
        raise ValueError("a record is damaged")
    return headers, _headers(record[head + 4:body]), record[body + 4:end]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each record, with its distance from the first one that its split of the file holds."""
    names = [x.split()[0] for x in _INDEX.split(", ")]
    types = [pa.int64() if x.endswith(" long") else pa.string() for x in _INDEX.split(", ")]
    split, at = None, 0
    for batch in batches:
        rows = []
        for path, block, member in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), batch.column("member")):
            if split != (path, block):
                split, at = (path, block), 0
            if not len(member.as_buffer()):
                continue
            raw = _MEMBER + member.as_py()
            warc, http, payload = read_record(raw)
            kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha256:")
            size = int(http["Content-Length"])
            if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"a payload in {path} is damaged")
            time, own, refers = warc["WARC-Date"], warc["Capture-ID"], warc.get("Refers-To-Capture-ID")
            rows.append((path, block, at, len(raw), warc["WARC-Target-URI"], None if time == _NO_TIME else time, int(own) if own else None,
                         kind, int(refers) if refers else None, size, digest))
            at += len(raw)
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, so a row costs one path."""

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            best = self.winner
            self.heads[best] = next(self.runs[best], None)
            node = (best + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(got) if (got := list(batches)) else None
    if table is None or not table.num_rows:
        return
    # NULLs come first, as in Spark's order.
    columns = [[(x is not None, x) for x in table.column(c).to_pylist()] for c in ("url_key", "captured_at", "capture_id", "archive")]
    keys = list(zip(*columns, range(table.num_rows)))
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i][3] != keys[i - 1][3] or keys[i] < keys[i - 1]), len(keys)]
    order = [key[-1] for key in LoserTree([iter(keys[a:b]) for a, b in zip(cuts, cuts[1:])])]
    yield from table.take(pa.array(order)).to_batches(max_chunksize=10_000)


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an archive folder in order of URL key, time and id.

    Every payload is checked against its digest. Returns one row per record: where it lies
    (``archive``, ``offset`` and ``size`` in bytes, enough for ``read_record``), ``url``,
    ``captured_at``, ``capture_id``, ``record_type``, ``refers_to`` (for revisits),
    ``payload_bytes``, ``payload_digest`` and ``url_key``. NULL times and ids come first.
    """
    members = spark.read.option("lineSep", _MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("member"))
    index = write_once(members.mapInArrow(_index, _INDEX), f"{new_run_dir(spark, 'archive-index')}/records")
    # A split starts where the records of the splits before it end.
    before = Window.partitionBy("archive").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (index.groupBy("archive", "block").agg(F.sum("size").alias("bytes"))
              .select("archive", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")))
    placed = index.join(splits, ["archive", "block"]).withColumn("offset", F.col("offset") + F.col("start")).drop("block", "start")
    columns = _INDEX.replace("block long, ", "")
    return (placed.select(*(x.split()[0] for x in columns.split(", ")), url_key(F.col("url")).alias("url_key"))
            .repartitionByRange("url_key", "captured_at", "capture_id").sortWithinPartitions("archive", "offset")
            .mapInArrow(_merge, f"{columns}, url_key string"))
