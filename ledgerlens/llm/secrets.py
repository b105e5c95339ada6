"""Find credentials in whole texts, by pattern and by compressed novelty.

Three patterns find assignments to a sensitive name, access key ids and long
hexadecimal strings.  Other values assigned to a sensitive name, and long
strings near a sensitive word, are measured with zstandard: how many bytes does
the string add to its surroundings, when the compressor already knows common
identifiers?  Ordinary names and repeated text add little; what adds nearly its
own length is a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

#: Strings that novelty is measured for, and the words that make a context sensitive.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|bearer|credential|private|signature|login|passphrase", re.IGNORECASE)
CONTEXT_BEFORE = 60
#: How a sensitive name ends before an assignment (lower case), and the value: up to the closing quote, or without
#: quotes up to a space or the next field.
NAME_CHARS = 60
NAME = re.compile(
    r"""(?:key(?!board|word)|secret|token|passw|passphrase|pwd|auth(?!or(?:s|ed|ity)?\b)|bearer|credential|private|signature|login)
    \w{0,40}(?:\\?["'`])?\]?[ \t]*$""", re.VERBOSE)
VALUE = re.compile(
    r"""(?::[ \t]*[\w.]{1,40}[ \t]+=|[:=]=?>?)(?!:|//)[ \t]*(?:(?:basic|bearer)[ \t]+)?
    (?:(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\\\n])){6,})
    |(?P<bare>(?:(?![,;&][\w.-]{1,40}[:=])[^\s"'`]){6,}))""", re.IGNORECASE | re.VERBOSE)
#: Of values longer than this that end at the same place, each one measured is at most half as long as the one before.
LONG_VALUE = 1000
_NEAR = 64  # characters after a sign that tell where its value begins
_ASSIGN = re.compile("[:=]")
_CLOSING = ".,:;)]}>"
SURROUNDINGS = 400
#: Share of a string's length that it must add to the compressed text.
NOVEL_FROM = 0.85
#: Compressed sizes are whole bytes, so a short value may add this much less than the second share of its length.
ROUNDING, SHORT_NOVEL_FROM = 1, 0.95
IDENTIFIERS = (
    "access_key secret_key private_key public_key api_key client_id client_secret access_token refresh_token "
    "authorization bearer password username credentials certificate signature configuration environment "
    "application connection_string database_url application/json content-type localhost example https://www. "
    "http://github.com/ index.html function return import export default undefined null true false self "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000 ----BEGIN ----END "
    "getElementById addEventListener toString hashCode IllegalArgumentException NullPointerException "
)
_DIGIT = re.compile("[0-9]")
REPLACEMENT = "[secret]"


class Novelty:
    """Compressed sizes of strings after their surroundings, with a dictionary of identifiers."""

    def __init__(self, identifiers=IDENTIFIERS):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def added(self, text, start, end):
        """Bytes that ``text[start:end]`` adds to the compressed text around it, as a share of its length."""
        around = (text[max(0, start - SURROUNDINGS) : start] + text[end : end + SURROUNDINGS]).encode("utf-8", "replace")
        own = text[start:end].encode()
        return (len(self.compressor.compress(around + own)) - len(self.compressor.compress(around))) / len(own)


class Spans:
    """Answers in logarithmic time whether some of many spans (start, kind number, end) covers or touches a stretch."""

    def __init__(self, found):
        found = sorted(found)
        self.starts = [start for start, _, _ in found]
        self.reach = [0, *accumulate((end for _, _, end in found), max)]

    def cover(self, start, end):
        return self.reach[bisect_right(self.starts, start)] >= end

    def touch(self, start, end):
        return self.reach[bisect_left(self.starts, end)] > start


def _assigned_values(text, sure, novelty):
    """(start, end) of values assigned to a sensitive name that are novel, or that a span in ``sure`` covers in part."""
    run = measured = 0  # where the last value without quotes ends, and the length of the last one measured there
    for sign in _ASSIGN.finditer(text):
        at = sign.start()
        if not NAME.search(text[max(0, at - NAME_CHARS) : at].lower()):
            continue
        # Values that begin inside the last one end where it does, so they aren't read to their end again.
        inside = run - at > _NEAR
        m = VALUE.match(text, at, at + _NEAR if inside else len(text))
        if not m:
            continue
        start, end = m.span("quoted" if m["quote"] else "bare")
        if not m["quote"]:
            if not inside and end != run:
                run, measured = end, 2 * len(text)
            end = run
            while end > start and text[end - 1] in _CLOSING:
                end -= 1
        if end - start < MIN_VALUE or sure.cover(start, end):
            continue
        # Where a pattern stopped at a character that it does not know, the rest of the word is secret too.
        if sure.touch(start, end) and not (m["quote"] and re.search(r"\s", text[start:end])):
            yield start, end
        elif m["quote"] or end - start <= max(LONG_VALUE, measured // 2):
            measured = measured if m["quote"] else end - start
            if novelty.added(text, start, end) >= min(NOVEL_FROM, SHORT_NOVEL_FROM - ROUNDING / (end - start)):
                yield start, end


def find_secrets(text, novelty):
    """(start, kind number, end) of every secret in ``text``, in order; positions count characters."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    if ":" in text or "=" in text:
        found += [(start, 3, end) for start, end in _assigned_values(text, Spans(found), novelty)]
    if _DIGIT.search(text) and SENSITIVE.search(text):
        sure = Spans(found)
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            if (_DIGIT.search(text, start, end) and SENSITIVE.search(text, max(0, start - CONTEXT_BEFORE), start)
                    and not sure.touch(start, end)
                    and novelty.added(text, start, end) >= NOVEL_FROM):
                found.append((start, 3, end))
    return sorted(found)


def name_spans(found):
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def scan_secrets(documents):
    """One row per document: doc_id, how many spans of each pattern, a digest of those spans, and all spans.

    A null text has none.  Columns besides doc_id and text are not returned.
    """
    def scan(batches):
        novelty = Novelty()
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = find_secrets(text or "", novelty)
                kinds = [kind for _, kind, _ in found]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             sha256(name_spans(x for x in found if x[1] < 3).encode()).hexdigest(), name_spans(found)))
            columns = list(zip(*rows)) or [()] * 5
            arrays = [pa.array(c, pa.int64() if k < 3 else pa.string()) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_spans(text, found, replacement=REPLACEMENT):
    """``text`` with each stretch of overlapping spans replaced."""
    parts, last = [], 0
    for start, _, end in found:
        if start >= last:
            parts += [text[last:start], replacement]
        last = max(last, end)
    return "".join(parts) + text[last:]


def redact_secrets(documents):
    """The documents with every secret replaced by a placeholder; all columns and rows stay."""
    at = documents.columns.index("text")

    def redact(batches):
        novelty = Novelty()
        for batch in batches:
            texts = [t and without_spans(t, find_secrets(t, novelty)) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return documents.mapInArrow(redact, documents.schema)


def secret_scan(spark, data_dir):
    """Secrets of every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
