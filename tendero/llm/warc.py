"""Web archives: writing pages as WARC records, and reading archives in parallel.

An archive has no index, and a payload may itself contain what looks like a
record.  Readers of separate blocks therefore can't trust what they find.
Each one lists every place that could be a record, with the place where a
chain of records from there leaves the block.  Following those links from
the start of the file shows where each block's first true record is.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.storage import filesystem, new_folder, saved

MAGIC = b"WARC/1.0\r\n"
#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 1000
BLOCK = 8 << 20
_URN = "urn:x-page:"


def _head(fields: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with ``payload``, or a revisit record that names the page with the same payload."""
    reply = b"HTTP/1.1 200 OK\r\n" + _head({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = reply if refers_to is not None else reply + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    named = lambda i: f"<{_URN}{'' if i is None else i}>"
    return MAGIC + _head({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": named(page_id),
        "WARC-Refers-To": None if refers_to is None else named(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + b"\r\n" + block + b"\r\n\r\n"


def parse_head(data: bytes, at: int) -> tuple[dict[str, str], int] | None:
    """The fields of the record at ``at`` and where its block begins; None if no whole head is there."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0 or not data.startswith(MAGIC, at):
        return None
    fields = {}
    for line in data[at + len(MAGIC):end].split(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return (fields, end + 4) if fields.get("content-length", "").isdigit() else None


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row ``(page_id, url, html)``; returns ``(file, bytes)`` of the archives.

    Among equal payloads of ``LEAST_SHARED`` bytes or more the page with the
    largest id is stored, and the others refer to it.  A null html is an
    empty payload.  A repeated row is written again, a row without id as a
    record without number; such a record refers to a page with its payload,
    but none refers to it.  An id may come with several payloads: each is
    stored or refers to a page that stores the same.  Every task writes a
    file of its own to a new folder; the list names only files of tasks that
    ended well.
    """
    folder = new_folder(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.select("page_id", html.alias("payload")).where(F.octet_length("payload") >= LEAST_SHARED).select(
        "page_id", F.sha1("payload").alias("digest"))
    prints = saved(prints, "warc-digests")
    shared = prints.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
    referring = saved(prints.join(shared, "digest").where("not page_id <=> stored and stored is not null")
                            .select("page_id", "digest", F.col("stored").alias("refers_to")).distinct(), "warc-references")

    def write(batches):
        files, path = filesystem(folder)
        files.create_dir(path, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc", 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                out = out or files.open_output_stream(f"{path}/{name}")
                size += out.write(record(*row, date))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [posixpath.join(folder, name)], "bytes": [size]})

    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    rows = rows.join(referring.withColumnRenamed("page_id", "own"), (F.col("own").eqNullSafe(F.col("page_id"))) & (rows.digest == referring.digest), "left")
    return saved(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "file string, bytes long"), "warc-files")


def _candidates(batches):
    """Every place in a block that could be a record, with the place where its chain leaves the block."""
    for batch in batches:
        for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            files, path = filesystem(file)
            with files.open_input_file(path) as f:
                size, end, more = f.size(), start + BLOCK, 1 << 16
                data = f.read_at(min(end + more, size) - start, start)
                found, at = [], data.find(MAGIC)
                while 0 <= at < BLOCK:
                    while b"\r\n\r\n" not in data[at:at + more] and start + len(data) < size:
                        more *= 2
                        data += f.read_at(more, start + len(data))
                    if head := parse_head(data, at):
                        found.append((start + at, start + head[1] + int(head[0]["content-length"]) + 4))
                    at = data.find(MAGIC, at + 1)
            leaves: dict[int, int] = {}
            for offset, follows in reversed(found):
                leaves[offset] = leaves.get(follows, follows)
            yield pa.RecordBatch.from_pydict({"file": [file] * len(leaves), "at": list(leaves), "to": list(leaves.values())},
                                             pa.schema([("file", pa.string()), ("at", pa.int64()), ("to", pa.int64())]))


def record_starts(archives: DataFrame) -> DataFrame:
    """``(file, at)``: the first true record of every block of ``BLOCK`` bytes, for the blocks that have one.

    Pointer jumping: each round adds the places that the known ones lead to
    and doubles the length of all links, so the rounds grow with the
    logarithm of the number of blocks in a file.
    """
    blocks = archives.select("file", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {BLOCK}L)")).alias("start"))
    links = saved(blocks.repartition("file", "start").mapInArrow(_candidates, "file string, at long, to long"), "warc-links")
    # Only where a chain enters a block can a link be needed.
    entered = links.select("file", F.col("to").alias("at")).distinct().union(archives.select("file", F.lit(0).cast("long")))
    links = saved(links.join(entered.distinct(), ["file", "at"], "left_semi"), "warc-links")
    known, n = links.where("at = 0").select("file", "at"), -1
    while (now := known.count()) > n:
        n = now
        reached = known.join(links, ["file", "at"]).select("file", F.col("to").alias("at"))
        known = saved(known.union(reached.join(links, ["file", "at"], "left_semi")).distinct(), "warc-starts")
        onward = links.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        links = saved(links.join(onward, ["file", "to"], "left").select("file", "at", F.coalesce("next", "to").alias("to")),
                      "warc-links")
    return known


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (``file, bytes``), each once.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` (SHA-1 in hexadecimal digits) and ``payload``, null for
    a revisit or without ``with_payload``.  Size and digest are those of the
    full payload: measured for responses, and checked against the record's
    own digest; for revisits as the record states them.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(_URN)
        return int(digits) if digits else None

    def read(batches):
        for batch in batches:
            for file, at in zip(batch["file"].to_pylist(), batch["at"].to_pylist()):
                files, path = filesystem(file)
                with files.open_input_file(path) as f:
                    size, end = f.size(), (at // BLOCK + 1) * BLOCK
                    data, base, rows = f.read_at(end - at, at), at, []
                    while at < min(end, size):
                        while not (head := parse_head(data, at - base)) or len(data) < head[1] + int(head[0]["content-length"]):
                            if base + len(data) >= size:
                                raise ValueError(f"{file} breaks off in the record at {at}")
                            data += f.read_at(max(1 << 16, len(data)), base + len(data))
                        fields, begin = head
                        block = data[begin:begin + int(fields["content-length"])]
                        at = base + begin + len(block) + 4
                        reply, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                        stated = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", reply)[1])
                        whole = fields["warc-type"] == "response"
                        if whole and (len(payload) != stated or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"{file}: the payload before {at} isn't the one its record describes")
                        rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                     number(fields.get("warc-refers-to")), stated, digest,
                                     payload if whole and with_payload else None))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    starts = record_starts(archives)
    return starts.repartition("file", "at").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
