"""Secret scan: a keyword automaton finds where to look, anchored patterns match there, checksums confirm."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, GITHUB, NPM = KINDS = ("assign", "access", "hex", "github", "npm")

#: Lower-case keywords and the kind of secret that may start at each.
KEYWORDS = {
    "password": ASSIGN, "passwd": ASSIGN, "secret": ASSIGN, "token": ASSIGN, "apikey": ASSIGN, "api_key": ASSIGN,
    "akia": ACCESS, "ghp_": GITHUB, "gho_": GITHUB, "ghu_": GITHUB, "ghs_": GITHUB, "ghr_": GITHUB, "npm_": NPM,
}

#: What must match where the keyword starts. Group "value", if any, is what the least length is about.
PATTERNS = {
    ASSIGN: r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"(?P<value>AKIA[A-Z0-9]+)",
    GITHUB: r"(?P<value>gh[opusr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])",
    NPM: r"(?P<value>npm_[A-Za-z0-9]{36})(?![A-Za-z0-9])",
}
LEAST = {ASSIGN: 8, ACCESS: 16, GITHUB: 40, NPM: 40}
HEX_RUN = r"[0-9a-f]{32,}"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])


def base62_crc32(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits, as access tokens carry it at their end."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def checksum_holds(kind: str, value: str) -> bool:
    if kind in (GITHUB, NPM):
        return base62_crc32(value[4:-6]) == value[-6:]
    return True


def make_scanner():
    """A function from a text to its ``(kind, start, end)`` spans, in order of start and kind."""
    automaton = ahocorasick.Automaton()
    for word in KEYWORDS:
        automaton.add_word(word, word)
    automaton.make_automaton()
    patterns = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
    hex_run = re.compile(HEX_RUN)

    def scan(text: str) -> list[tuple[str, int, int]]:
        # bytes.lower() changes A-Z alone, so positions stay those of the text.
        lowered = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        found = [(HEX, m.start(), m.end()) for m in hex_run.finditer(text)]
        starts = sorted((last - len(word) + 1, KEYWORDS[word]) for last, word in automaton.iter(lowered))
        free_from = dict.fromkeys(PATTERNS, 0)
        for start, kind in starts:
            if start < free_from[kind] or not (match := patterns[kind].match(text, start)):
                continue
            free_from[kind] = match.end()
            value = match["value"]
            if len(value) >= LEAST[kind] and checksum_holds(kind, value):
                found.append((kind, match.start(), match.end()))
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    return scan


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each text of ``docs``: ``doc_id, spans``, an array of ``(kind, start, end)``.

    Offsets are code points, the end exclusive. One Aho-Corasick pass over the lower-cased text finds
    keywords; patterns are tried only there, leftmost first and without overlap within a kind. Runs of 32
    and more hexadecimal digits have no keyword and are found by a scan of their own. Service tokens
    (``github``, ``npm``) count only if the checksum in their last six characters holds.

    Null and empty texts have no spans. Repeated rows are each reported; other columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("spans", T.ArrayType(SPAN))])
    arrow_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = make_scanner()
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in scan(value.as_py() or "")] for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, arrow_spans)], names=["doc_id", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(scan_batches, schema)
