"""Write web pages to WARC archives with an index, and read records back by byte range.

Every record is a gzip member of its own, so an index entry (archive, offset,
length) is enough to read it.  Pages with a payload that another page holds
too become revisit records without a copy of it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingwatch.llm.work import join_spread, stored

INDEX = "archive string, offset long, length long, record_id long, url string, digest string, record_type string"
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
          "payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ranges that lie at most GAP bytes apart are read at once, up to READ bytes; a reading task takes stretches of BLOCK bytes.
GAP, READ, BLOCK = 64 << 10, 8 << 20, 64 << 20


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, written: str) -> bytes:
    """One record: WARC header, HTTP header and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:record:{row['record_id']}>"),
              ("WARC-Date", written), ("WARC-Payload-Digest", f"sha1:{row['digest']}")]
    if row["url"] is not None:
        # Characters that would break the header line are percent-encoded.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:record:{row['refers_to']}>"), ("WARC-Profile", REVISIT)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The columns of RECORD from one record's bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.search(r"(-?\d+)>$", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"((?:%[01][0-9A-F]|%20|%25|%7F))", lambda m: chr(int(m[0][1:], 16)), url)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and sha1_base32(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return number("WARC-Record-ID"), url, fields["WARC-Type"], number("WARC-Refers-To"), digest, size, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, record_id: str, url: str, payload: str, least: int = 0) -> DataFrame:
    """Write all pages below ``folder`` and return the index (the columns of INDEX).

    Of pages with equal payloads of at least ``least`` bytes, the one with
    the largest id is stored whole and the others refer to it; rows that
    share that id are all stored whole.  A null payload counts as empty, a
    null url is left out, and pages with a null id are stored whole.  An
    empty table gives an empty index.

    A task writes an archive of its own under a fresh name.  The index is
    written with Spark's commit, so archives of lost attempts are never
    named in it.
    """
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(record_id).cast("long").alias("record_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")).withColumn("sha", F.sha1("payload"))
    first = (rows.where(F.length("payload") >= least).groupBy("sha")
             .agg(F.max("record_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # Pages with a very frequent payload are spread over tasks.
    rows = join_spread(rows, stored(first, "copies"), ["sha"], ["record_id", "url"], "left").select(
        "record_id", "url", "payload", F.when(F.col("record_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(f"{path}/archives")
                    out = store.open_output_stream(f"{path}/archives/{name}", compression=None)
                row["digest"] = sha1_base32(row["payload"])
                member = gzip.compress(_record(row, written), 5, mtime=0)
                out.write(member)
                index.append((name, offset, len(member), row["record_id"], row["url"], row["digest"],
                              "response" if row["refers_to"] is None else "revisit"))
                offset += len(member)
            if index:
                yield _batch(index, INDEX)
        if out is not None:
            out.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Read the selected index entries' records (the columns of RECORD; the payload is null for revisits).

    Entries are sorted by place, and neighbouring ranges are read in one go.
    An entry that is selected twice is read twice.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            run: list[dict] = []
            for row in [*batch.to_pylist(), None]:
                if run and (row is None or row["archive"] != run[0]["archive"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP
                            or row["offset"] + row["length"] > run[0]["offset"] + READ):
                    start = run[0]["offset"]
                    with store.open_input_file(f"{path}/archives/{run[0]['archive']}") as file:
                        data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                    at = [r["offset"] - start for r in run]
                    yield _batch([_parse(gzip.decompress(data[a:a + r["length"]])) for a, r in zip(at, run)], RECORD)
                    run = []
                run.append(row)

    places = (selected.select("archive", "offset", "length")
              .repartition("archive", F.expr(f"offset div {BLOCK}")).sortWithinPartitions("archive", "offset"))
    return places.mapInArrow(read, RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for (_, kind), column in zip(fields, zip(*rows))],
                                      names=[name for name, _ in fields])
