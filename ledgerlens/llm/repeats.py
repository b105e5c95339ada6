"""Remove every byte that a long string covers which the corpus already had.

A string of 100 bytes is a repeat if it also starts earlier: in a document with
a smaller id, or further left in the same one.  The search sorts suffixes, but
only those that begin at *anchors*: of all 24-byte sequences in a 100-byte
string, the one with the least hash.  Equal strings have the same anchor, so no
repeat is missed, while only one suffix in about forty is looked at.

1. The strings with a common anchor form one stretch of text.  Stretches are
   dealt out by the beginning of the anchor's suffix and sorted; of equal ones
   all but the first are repeats.
2. Stretches that differ, though their suffixes begin alike, lie at the edges of
   copied passages.  Their text is fetched, range-partitioned by the leading
   bytes of the suffix, and its strings are sorted to find the exact edges.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.session import checkpoint

REPEAT_BYTES = 100
LEAD_BYTES = 24
#: Stretches that a task collects before it deals them out.
DEALT_AT_ONCE = 1_000_000
_WIDTH = REPEAT_BYTES - LEAD_BYTES + 1
_PLACE = np.uint64((1 << 28) - 1)


def _least_places(values):
    """For each run of ``_WIDTH`` values, the place of the least one, the leftmost of equals."""
    ranked = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= _WIDTH:
        ranked = np.minimum(ranked[:-size], ranked[size:])
        size *= 2
    rest = _WIDTH - size
    ranked = np.minimum(ranked[: len(ranked) - rest], ranked[rest:])
    return (ranked & _PLACE).astype(np.int64)


def _stretches(texts: tb.Texts):
    """(text number, start in the text, anchor's distance, strings, suffix hash, content hash) of all stretches."""
    n = len(texts.symbols)
    if n < REPEAT_BYTES:
        return None
    hashes = tb.span_hasher(tb.BYTE_VALUES[texts.symbols])
    every = np.arange(n - LEAD_BYTES + 1)
    leads = hashes(every, every + LEAD_BYTES)
    anchors = _least_places(leads)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[: len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + REPEAT_BYTES <= texts.offsets[text + 1])
    if not len(starts):
        return None
    own = anchors[starts]
    first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)))
    last = np.append(first[1:], len(starts)) - 1
    begin, end, anchor = starts[first], starts[last], own[first]
    return (text[begin], begin - texts.offsets[text[begin]], anchor - begin, end - begin + 1, leads[anchor],
            hashes(begin, end + REPEAT_BYTES))


def _deal(parts):
    """A map function that deals the stretches of a task's texts into ``parts`` blocks."""
    types = [np.int64, np.int32, np.uint8, np.uint8, np.uint64, np.uint64]
    names = ["block", "doc_id", "start", "reach", "strings", "lead", "content"]

    def deal(found):
        columns = [np.concatenate(c).astype(t) for c, t in zip(zip(*found), types)]
        block = (columns[4] % np.uint64(parts)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        ends = np.searchsorted(block[order], np.arange(parts + 1))
        chosen = [(k, order[ends[k] : ends[k + 1]]) for k in range(parts) if ends[k] < ends[k + 1]]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in chosen], pa.int32()),
             *(pa.array([c[own].tobytes() for _, own in chosen], pa.binary()) for c in columns)], names)

    def run(batches):
        found, held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in tb.utf8_slices(batch.column("text")):
                stretches = _stretches(texts)
                if stretches:
                    found.append((ids[texts.first + stretches[0]], *stretches[1:]))
                    held += len(stretches[0])
                if held >= DEALT_AT_ONCE:
                    yield deal(found)
                    found, held = [], 0
        if found:
            yield deal(found)

    return run


def _compare_stretches(table):
    """Of one block: the stretches that repeat an earlier one, and those that others resemble (``open``)."""
    doc, start, reach, strings, lead, content = (
        np.concatenate([np.frombuffer(v, t) for v in table.column(c).to_pylist()])
        for c, t in (("doc_id", np.int64), ("start", np.int32), ("reach", np.uint8), ("strings", np.uint8),
                     ("lead", np.uint64), ("content", np.uint64)))
    order = np.lexsort((start, doc, content, lead))
    doc, start, reach, strings, lead, content = (c[order] for c in (doc, start, reach, strings, lead, content))
    # Rows that repeat a whole document are that document, not a later one.
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1]) | (content[1:] != content[:-1]))
    doc, start, reach, strings, lead, content = (c[fresh] for c in (doc, start, reach, strings, lead, content))
    new_lead = np.append(True, lead[1:] != lead[:-1])
    first = new_lead | np.append(True, content[1:] != content[:-1])
    kinds = np.add.reduceat(first, np.flatnonzero(new_lead))[np.cumsum(new_lead) - 1]
    told = np.flatnonzero(~first | (kinds > 1))
    return pa.table({"doc_id": doc[told], "start": start[told].astype(np.int32),
                     "length": (strings[told].astype(np.int32) + (REPEAT_BYTES - 1)),
                     "reach": reach[told].astype(np.int32), "open": first[told]})


def _fetch(batches):
    """The text of every open stretch, and the leading bytes of its suffix."""
    for batch in batches:
        rows = []
        for doc_id, text, stretches in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "stretches"))):
            data = text.encode()
            for s in stretches:
                own = data[s["start"] : s["start"] + s["length"]]
                rows.append((doc_id, s["start"], own[s["reach"] : s["reach"] + LEAD_BYTES], own))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "start", "lead", "content"])


def _sort_strings(batches):
    """The strings of a range of suffixes, sorted; all but the first of equal ones, joined to stretches, are repeats."""
    tables = [pa.Table.from_batches([b]) for b in batches]
    if not sum(t.num_rows for t in tables):
        return
    table = pa.concat_tables(tables)
    contents = table.column("content").to_pylist()
    offsets = np.cumsum([0, *map(len, contents)])
    hashes = tb.span_hasher(tb.BYTE_VALUES[np.frombuffer(b"".join(contents), np.uint8)])
    strings = np.maximum(np.diff(offsets) - REPEAT_BYTES + 1, 0)
    row = np.repeat(np.arange(len(contents)), strings)
    place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = offsets[row] + place
    own = hashes(at, at + REPEAT_BYTES)
    doc, start = table.column("doc_id").to_numpy()[row], table.column("start").to_numpy()[row] + place
    order = np.lexsort((start, doc, own))
    own, doc, start = own[order], doc[order], start[order]
    again = np.flatnonzero((own[1:] == own[:-1]) & ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))) + 1
    again = again[np.lexsort((start[again], doc[again]))]
    doc, start = doc[again], start[again]
    if len(doc):
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
        last = np.append(first[1:], len(doc)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(start[first].astype(np.int32)),
             pa.array((start[last] - start[first] + REPEAT_BYTES).astype(np.int32))], ["doc_id", "start", "length"])


def find_repeats(documents):
    """(doc_id, start, length) of repeated stretches, in bytes; they may overlap.

    Rows with a null id or text have no repeats and are none.  Equal rows count as
    one document; different texts under one id share what is found in either.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    blob = ", ".join(f"{c} binary" for c in ("doc_id", "start", "reach", "strings", "lead", "content"))
    told = checkpoint(texts.mapInArrow(_deal(parts), f"block int, {blob}").groupBy("block").applyInArrow(
        _compare_stretches, "doc_id long, start int, length int, reach int, open boolean"), "stretches")
    unsure = told.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "reach")).alias("stretches"))
    edges = (texts.join(unsure, "doc_id").mapInArrow(_fetch, "doc_id long, start int, lead binary, content binary")
             .repartitionByRange(parts, "lead").mapInArrow(_sort_strings, "doc_id long, start int, length int"))
    return told.where("not open").select("doc_id", "start", "length").unionByName(edges)


def _cut(batches):
    """Each text without its repeated stretches, and how much that was."""
    for batch in batches:
        rows = []
        for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist()):
            data, parts, last, removed, spans = (text or "").encode(), [], 0, 0, 0
            for s in sorted(stretches or (), key=lambda s: s["start"]):
                start, end = s["start"], s["start"] + s["length"]
                if start > last or not spans:
                    parts.append(data[last:start])
                    spans, last = spans + 1, start
                removed += max(0, end - last)
                last = max(last, end)
            rows.append((len(data), removed, spans, b"".join(parts) + data[last:]))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents, digest=False):
    """One row per document: doc_id, n_bytes, n_removed, n_spans and what is left, as bytes ``kept``.

    With ``digest`` the SHA-256 of what is left, kept_sha256, takes its place.
    Cuts may fall inside a multi-byte character.  A null text counts as empty.
    """
    def cut(batches):
        for batch in _cut(batches):
            digests = pa.array([sha256(kept).hexdigest() for kept in batch.column("kept").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], digests], [*batch.schema.names[:4], "kept_sha256"])

    by_doc = find_repeats(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("stretches"))
    joined = documents.select(F.col("doc_id").cast("long"), "text").join(by_doc, "doc_id", "left")
    return joined.mapInArrow(cut if digest else _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             + ("kept_sha256 string" if digest else "kept binary"))


def repeated_passages(spark, data_dir):
    """What repeats in every document, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), digest=True)
