"""Derived web-archive records: for each response a metadata record and a plain-text conversion record.

Both name the response in WARC-Refers-To and keep its address, its date and the digest of its payload.  The metadata
record holds the response's own HTTP headers, the page's title and its links.
"""

from __future__ import annotations

import gzip
import hashlib
import html
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for names that are URLs
TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)", re.I)
#: An attribute's name and, after an equals sign, the quote that begins its value or the value itself.
ATTRIBUTE = re.compile(r"[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:([\"'])|([^\s>]*+)))?")
TAG_END = re.compile(r"[\s/]*+>")
PLAIN_END = re.compile(r"[^\"'>]*+>")  # of a tag without quotes
SPACE = re.compile(r"\s+")
#: Elements that begin a line of their own, those whose content is not shown, and those that may stand in a head.
BLOCKS = frozenset("p div li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer blockquote pre form dl dt dd title br hr".split())
UNSEEN = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in ("script", "style", "noscript", "template", "noframes")}
IN_HEAD = frozenset(("head", "title", "meta", "link", "base", "basefont", "bgsound", *UNSEEN))
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)

FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest")


def split_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order (folded lines joined) and the rest of a record or an HTTP message."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon], rest


class Page:
    """An HTML page read in one pass: its text as a reader sees it, its title and its links.

    Tags are read as browsers read them: a quoted value may hold any character, and a comment, a tag or a script without
    an end reaches to the end of the page.  A head ends at its end tag, which may be left out, or at the first thing
    that cannot stand in a head.
    """

    def __init__(self, page: str):
        self.page, self.title, self.links = page, None, []
        self.last = {quote: page.rfind(quote) for quote in "\"'"}
        pieces, at, head, end = [], 0, False, len(page)
        while at < end:
            start = page.find("<", at)
            start = end if start < 0 else start
            if start > at:
                head = head and page[at:start].isspace()
                if not head:
                    pieces.append(SPACE.sub(" ", page[at:start]))
            at = start
            if at == end:
                break
            tag = TAG.match(page, at)
            if not tag:
                at, shown = self._other(at)
                pieces.append(shown)
                continue
            name = tag[2].lower()
            plain = name != "a" and PLAIN_END.match(page, tag.end())
            at, link = (plain.end(), None) if plain else self._attributes(tag.end())
            if name == "a" and link is not None:
                self.links.append(html.unescape(link).strip())
            head = not tag[1] if name == "head" else head and name in IN_HEAD
            if name == "title" and not tag[1]:
                close = page.find("<", at)
                words = " ".join(html.unescape(page[at : end if close < 0 else close]).split())
                self.title = words if self.title is None else self.title
                at = end if head and close < 0 else close if head else at
            if name in UNSEEN and not tag[1]:
                close = UNSEEN[name].search(page, at)
                at = close.end() if close else end
                pieces.append(" ")
            elif name in BLOCKS:
                pieces.append("\n")
        lines = html.unescape("".join(pieces)).split("\n")
        self.text = "\n".join(line for x in lines if (line := " ".join(x.split())))

    def _other(self, at: int) -> tuple[int, str]:
        """Where a comment or declaration at `at` ends; a bracket that begins neither is shown."""
        if self.page.startswith("<!--", at):
            mark, size = "-->", 3
        elif self.page[at + 1 : at + 2] in ("!", "?", "/"):
            mark, size = ">", 1
        else:
            return at + 1, "<"
        close = self.page.find(mark, at + 2)
        return (len(self.page) if close < 0 else close + size), " "

    def _attributes(self, at: int) -> tuple[int, str | None]:
        """Where the tag ends whose attributes begin at `at`, and its first href."""
        link = None
        while not (done := TAG_END.match(self.page, at)):
            found = ATTRIBUTE.match(self.page, at)
            if not found:
                return len(self.page), link
            at, value = found.end(), found[3]
            if found[2] and at <= self.last[found[2]]:  # a quote that is never closed is no quote
                close = self.page.index(found[2], at)
                at, value = close + 1, self.page[at:close]
            if link is None and found[1].lower() == "href":
                link = value
        return done.end(), link


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page: no markup, scripts or styles; one line for each block."""
    return Page(page).text


def _unchunked(body: bytes) -> bytes | None:
    """The joined chunks; a body that is not in chunks (any more) as it is, None if the chunks are damaged."""
    parts, at = [], 0
    while at < len(body):
        size = CHUNK.match(body, at)
        end = size.end() + int(size[1], 16) if size else 0
        if not size or body[end : end + 2] not in (b"\r\n", b"\r", b"") and int(size[1], 16):
            return None if parts else body
        if end == size.end():
            break
        parts.append(body[size.end() : end])
        at = end + 2
    return b"".join(parts)


def _inflated(body: bytes, wbits: int) -> bytes:
    """All compressed members, as far as the record holds them."""
    parts = []
    while body:
        member = zlib.decompressobj(wbits)
        parts.append(member.decompress(body) + member.flush())
        body = member.unused_data if wbits > 15 and member.unused_data[:2] == b"\x1f\x8b" else b""
    return b"".join(parts)


def _uncoded(payload: bytes, sent: list[tuple[str, str]]) -> bytes | None:
    """The payload without transfer and content encodings; None if one of them cannot be undone.

    Some crawlers undo an encoding but keep its header: a body that does not begin as the encoding does is taken as it is.
    """
    named = lambda name: [x.strip().lower() for k, v in sent if k.lower() == name for x in v.split(",") if x.strip()]
    for coding in reversed(named("content-encoding") + named("transfer-encoding")):
        try:
            if coding == "chunked":
                payload = _unchunked(payload)
            elif coding in ("gzip", "x-gzip"):
                payload = _inflated(payload, 31) if payload[:2] == b"\x1f\x8b" else payload
            elif coding == "deflate":  # with the zlib header or, as some servers send it, without
                zlib_header = len(payload) > 1 and payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
                payload = payload if payload.lstrip()[:1] == b"<" else _inflated(payload, 15 if zlib_header else -15)
            elif coding != "identity":
                return None
        except zlib.error:
            return None
        if payload is None:
            return None
    return payload


def _decoded(payload: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type.encode()) or CHARSET.search(payload[:2048])
    try:
        return payload.decode(found[1].decode() if found else "utf-8", "replace")
    except (LookupError, UnicodeError):  # not an encoding, or one that only works on names
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], payload_digest: str, content_type: str, body: bytes) -> dict:
    """One record as bytes, with the fields that link it to its source."""
    of, uri = source["warc-record-id"], source.get("warc-target-uri")
    name = f"<{uuid.uuid5(NAMESPACE, f'{of} {kind}').urn}>"
    digest = f"sha256:{hashlib.sha256(body).hexdigest()}"
    head = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": of, "WARC-Target-URI": uri, "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest, "WARC-Refers-To-Payload-Digest": payload_digest, "Content-Type": content_type, "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return dict(zip(FIELDS, (kind, name, of, uri, payload_digest, digest))) | {"record": f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict]:
    """Metadata and conversion record of a response; none for other records.

    There is no conversion of what is not text, or has an encoding that cannot be undone.
    """
    version, headers, rest = split_headers(record or b"")
    source = {k.lower(): v for k, v in headers}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    status, sent, payload = split_headers(rest[: int(length)] if length.isdecimal() else rest)
    digest = source.get("warc-payload-digest") or f"sha256:{hashlib.sha256(payload).hexdigest()}"
    content_type = next((v for k, v in sent if k.lower() == "content-type"), "")
    kind = content_type.partition(";")[0].strip().lower()
    fields, text = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in sent)], None
    payload = _uncoded(payload, sent)
    if payload is None:
        pass
    elif kind in ("text/html", "application/xhtml+xml", ""):
        page, base = Page(_decoded(payload, content_type)), source.get("warc-target-uri", "")
        text = page.text
        if page.title is not None:
            fields.append(("title", page.title))
        for link in dict.fromkeys(page.links):
            try:
                fields.append(("outlink", "".join(urljoin(base, link).split())))
            except ValueError:  # an address that cannot be joined is kept as it is written
                fields.append(("outlink", "".join(link.split())))
    elif kind.startswith("text/"):
        text = _decoded(payload, content_type)
    out = [_record("metadata", source, digest, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode())]
    return out if text is None else [*out, _record("conversion", source, digest, "text/plain; charset=utf-8", text.encode("utf-8", "replace"))]


@F.arrow_udf(ArrayType(StructType([*(StructField(x, StringType()) for x in FIELDS), StructField("record", BinaryType())])))
def _derived(records: pa.Array) -> pa.Array:
    kind = pa.struct([*((x, pa.string()) for x in FIELDS), ("record", pa.binary())])
    return pa.array([derive(x.as_py()) for x in records], pa.list_(kind))


def derivative_records(responses: DataFrame, record: Column, *, keep: list[str]) -> DataFrame:
    """A row for each derived record, with the columns `keep` of its response.

    `record` holds one uncompressed record in each row.  A row that holds no response, or none at all, stays as one row
    without a derived record, so that nothing is lost unseen.  Repeated responses give repeated records.  A column of
    `keep` that has the name of a derived field is left out.
    """
    rows = responses.select(F.struct(*keep).alias("row"), F.explode_outer(_derived(record.cast("binary"))).alias("made"))
    return rows.select(*(F.col("row")[x].alias(x) for x in keep if x.lower() not in (*FIELDS, "record")), "made.*")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, record) for each record of the .warc and .warc.gz files in folder `path`.

    Every file is read as a stream by one task, a record at a time, so its size does not matter.  What follows a record
    that does not begin as one is left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch["path"].to_pylist()):
            system, inner = fs.FileSystem.from_uri(name)
            with system.open_input_file(inner) as raw:
                for record in records_of(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else io.BufferedReader(raw)):
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([record], pa.binary())], ["file", "record"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc{,.gz}").load(path).select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, "file string, record binary")


def records_of(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Each record of an archive with its headers."""
    while True:
        line = stream.readline()
        while line and not line.strip():  # the blank lines that end the record before
            line = stream.readline()
        if not line.startswith(b"WARC/"):
            return
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        length = next((int(x.partition(b":")[2]) for x in head if x.lower().startswith(b"content-length:")), 0)
        yield b"".join(head) + b"\r\n" + stream.read(length) + b"\r\n\r\n"
