"""WARC archives as seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each holding a group of records, and a footer:
a skippable frame with the sizes of all frames, in the seekable format that Zstandard tools know.
An index maps every record to its bundle, frame and place in the frame, so that reading one record
decompresses one frame. Any Zstandard tool still unpacks a whole bundle to a plain WARC file.

Pages whose payload equals an earlier kept one are stored as revisits, without the payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import keep, small_side

#: Records are grouped into frames, and frames into bundles, until these sizes are passed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Unpacked bytes that one reading task handles on average.
READ_BYTES = 128 << 20
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, place int, length int"


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record: a response, or a revisit of the page ``original``."""
    name = "" if page_id is None else page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, place: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record at ``place``."""
    end = data.index(b"\r\n\r\n", place)
    fields = dict(line.split(": ", 1) for line in data[place:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(fields["Content-Length"])
    return fields, data[start:stop], stop + 4


class Bundle:
    """A bundle being written: records gather in a frame, frames go to the file."""

    def __init__(self, folder: str):
        self.fs, path = pafs.FileSystem.from_uri(folder)
        self.fs.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a repeated task writes a file of its own
        self.out = self.fs.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.held, self.size, self.total = [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and place."""
        if self.size >= FRAME_BYTES:
            self.flush()
        spot = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        self.total += len(data)
        return spot

    def flush(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Frames of a stored bundle, found through its footer."""

    def __init__(self, folder: str, name: str):
        fs, path = pafs.FileSystem.from_uri(folder)
        self.file = fs.open_input_file(f"{path}/{name}")
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table at the end of {name}")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)))
        self.spots, at = [], 0
        for packed, plain in sizes:
            self.spots.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.spots[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    bundle = None
    for batch in batches:
        rows = []
        for page_id, url, html, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
            if bundle is None or bundle.total >= BUNDLE_BYTES:
                if bundle:
                    bundle.close()
                bundle = Bundle(folder)
            data = record(page_id, url, date, (html or "").encode(), digest, original)
            rows.append((page_id, bundle.name, *bundle.add(data), len(data)))
        if rows:
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["page_id", "bundle", "frame", "place", "length"])
    if bundle:
        bundle.close()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row as bundles under ``folder``; returns the index of all records.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is stored and
    the others revisit it. A null page counts as empty, a null URL is left out, and a row with a
    null id is stored under an empty name; it can revisit another but is never revisited. Repeated
    rows are stored each time. The index is kept beside the bundles, in ``folder``/index.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.sha1(F.coalesce(html_col, F.lit(""))).alias("digest"),
    )
    long_enough = F.octet_length("html") >= REVISIT_BYTES
    repeats = keep(rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeats")
    original = F.when(long_enough & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    rows = rows.join(small_side(repeats), "digest", "left").select("page_id", "url", "html", "digest", original.alias("original"))
    uri = _uri(folder)
    rows.mapInArrow(lambda it: _write(it, f"{uri}/bundles", date), INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _uri(folder: str) -> str:
    return folder if ":/" in folder else f"file://{folder}"


PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def _read(batches: Iterator[pa.RecordBatch], folder: str, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Every record of the frames listed as (bundle, frame, places)."""
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    reader, current = None, None
    for batch in batches:
        for bundle, frame, places in zip(*(c.to_pylist() for c in batch.columns)):
            if bundle != current:
                reader, current = BundleReader(folder, bundle), bundle
            data, rows = reader.frame(frame), []
            for place in places:
                fields, block, _ = parse(data, place)
                head, _, payload = block.partition(b"\r\n\r\n")
                size = int(head.rsplit(b": ", 1)[1])
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"][5:]
                if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {bundle}")
                text = payload.decode() if with_text and kind == "response" else None
                rows.append((number(fields["WARC-Record-ID"]), size, digest, kind, number(fields.get("WARC-Refers-To")), text))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[x.split()[0] for x in PAGES.split(", ")])


def read_archives(spark: SparkSession, folder: str, wanted: DataFrame | None = None, with_text: bool = True) -> DataFrame:
    """Records of the bundles under ``folder``, each frame decompressed once.

    ``wanted`` limits them to some rows of the index. Returns page_id, payload_bytes and
    payload_digest (of the full payload), record_type (response or revisit), refers_to (the page a
    revisit repeats) and html (the payload; null for revisits). A payload that does not match its
    digest is an error.
    """
    index = wanted if wanted is not None else spark.read.schema(INDEX).parquet(f"{folder}/index")
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = size // READ_BYTES + spark.sparkContext.defaultParallelism
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("place")).alias("places"))
    frames = frames.repartition(tasks, "bundle", F.floor(F.col("frame") / 16)).sortWithinPartitions("bundle", "frame")
    uri = _uri(folder)
    return frames.mapInArrow(lambda it: _read(it, f"{uri}/bundles", with_text), PAGES)
