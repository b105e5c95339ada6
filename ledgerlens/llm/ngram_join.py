"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is a product of the sparse matrix "document by shingle" with itself,
computed in blocks and without the parts that cannot reach the bound:

1. Columns are dealt out by shingle.  A column with one document adds to no
   overlap, so only shared shingles come back; a document with too few of them
   for its size is similar to none.  Documents with equal sets are one row.
2. Rows that could link meet in groups: two similar rows always share one of
   their rarest shingles.
3. In each group every row is compared with the one that has the fewest
   shingles of its own.  What that leaves apart is compared block by block,
   first by a short bit pattern for each row that bounds the overlap, then by
   the shingles themselves, and only where a link would join something new.

No step lists the pairs within a group of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.components import connected_components
from ledgerlens.session import checkpoint

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: About the most rows, and shared shingles of them, on each side of a block.
BLOCK_ROWS = 4096
BLOCK_CODES = 1 << 21
#: Bits that stand for a row's shared shingles in a first comparison.
MARK_BITS = 1024
#: About the most shingles in a block of columns, which one task holds in memory.
COLUMN_SHINGLES = 4_000_000
#: Shingles that a task collects before it deals them out.
DEALT_AT_ONCE = 3_000_000

_SECOND = np.uint64(0xA0761D6478BD642F)


def _shingle_sets(column):
    """(sorted distinct shingle hashes) of each text of an Arrow column; a shorter text is one shingle."""
    for texts in tb.utf8_slices(column):
        words = tb.find_words(texts)
        hashes = tb.span_hasher(tb.FOLDED_VALUES[texts.symbols])(words.starts, words.ends)
        shingles, text, _ = tb.word_windows(hashes, words, SHINGLE_WORDS)
        begin = np.searchsorted(text, np.arange(len(texts.offsets)))
        first = np.searchsorted(words.text, np.arange(len(texts.offsets)))
        for i in range(len(texts.offsets) - 1):
            if begin[i] < begin[i + 1]:
                yield np.unique(shingles[begin[i] : begin[i + 1]])
            elif first[i] < first[i + 1]:
                whole = hashes[first[i] : first[i] + 1] + np.uint64(first[i + 1] - first[i])
                for k in range(first[i] + 1, first[i + 1]):
                    whole = tb.mix(whole * _SECOND) ^ hashes[k]
                yield tb.mix(whole)
            else:
                yield np.zeros(0, np.uint64)


def _set_id(shingles):
    """A 64-bit number for a whole set."""
    return int(tb.mix(tb.mix(shingles * _SECOND).sum(keepdims=True))[0].astype(np.int64)) if len(shingles) else 0


def shingle_counts(documents):
    """doc_id, n_shingles and set_id, which is equal where the shingle sets are."""
    def measure(batches):
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, set_id long")


def _deal_columns(parts):
    """A map function that deals the shingles of a task's texts into ``parts`` blocks of columns."""
    def deal(sets):
        ids = np.array(list(sets), np.int64)
        sizes = np.array([len(s) for s in sets.values()], np.int32)
        shingles = np.concatenate(list(sets.values()))
        row = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        block = (shingles % np.uint64(parts)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        ends = np.searchsorted(block[order], np.arange(parts + 1))
        rows = []
        for k in range(parts):
            own = order[ends[k] : ends[k + 1]]
            if len(own):
                present, counts = np.unique(row[own], return_counts=True)
                rows.append((k, ids[present].tobytes(), sizes[present].tobytes(), counts.astype(np.int32).tobytes(),
                             shingles[own].tobytes()))
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            ["block", "ids", "sizes", "counts", "shingles"])

    def run(batches):
        sets, held = {}, 0
        for batch in batches:
            for shingles in _shingle_sets(batch.column("text")):
                key = _set_id(shingles)
                if len(shingles) and key not in sets:
                    sets[key] = shingles
                    held += len(shingles)
                if held >= DEALT_AT_ONCE:
                    yield deal(sets)
                    sets, held = {}, 0
        if sets:
            yield deal(sets)

    return run


def _pack(keys, names, ids, sizes, counts, values):
    """One row for each (key, chosen rows, chosen values), the arrays as bytes."""
    rows = [(k, ids[r].tobytes(), sizes[r].tobytes(), counts[r].tobytes(), values[v].tobytes()) for k, r, v in keys]
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names=names)


def _unpack(table, kind):
    """Row ids, sizes and, for each value, the number of its row."""
    ids, sizes, counts, values = (
        np.concatenate([np.frombuffer(v, t) for v in table.column(c).to_pylist()])
        for c, t in (("ids", np.int64), ("sizes", np.int32), ("counts", np.int32), (kind, np.uint64)))
    distinct, row = np.unique(ids, return_inverse=True)
    size = np.zeros(len(distinct), np.int32)
    size[row] = sizes
    return distinct, size, np.repeat(row.astype(np.int32), counts), values


def _shared_shingles(parts):
    """A function that finds, in one block of columns, each row's shingles that another row has too.

    It deals them out into ``parts`` blocks of rows.  A shingle becomes its number
    of rows and 48 bits of its hash, so that the rarest sort first and equal
    shingles stay equal.
    """
    def run(table):
        ids, sizes, row, shingles = _unpack(table, "shingles")
        order = np.lexsort((row, shingles))
        shingles, row = shingles[order], row[order]
        # Tasks that met the same set sent it more than once.
        fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))
        shingles, row = shingles[fresh], row[fresh]
        widths = np.diff(np.append(np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])), len(shingles)))
        rows_of = np.repeat(widths, widths)
        codes = (np.minimum(rows_of, 32767).astype(np.uint64) << np.uint64(48)) | (shingles & np.uint64((1 << 48) - 1))
        row, codes = row[rows_of > 1], codes[rows_of > 1]
        block = ids % parts
        order = np.lexsort((row, block[row]))
        row, codes = row[order], codes[order]
        counts = np.bincount(row, minlength=len(ids)).astype(np.int32)
        present = np.flatnonzero(counts)
        present = present[np.argsort(block[present], kind="stable")]
        edges = np.searchsorted(block[present], np.arange(parts + 1))
        ends = np.searchsorted(block[row], np.arange(parts + 1))
        keys = [(k, present[edges[k] : edges[k + 1]], slice(ends[k], ends[k + 1]))
                for k in range(parts) if edges[k] < edges[k + 1]]
        return _pack(keys, ["row_block", "ids", "sizes", "counts", "codes"], ids, sizes, counts, codes)

    return run


def _likely_rows(table):
    """The rows of a block that share enough shingles for their size, each with its sorted codes."""
    ids, sizes, row, codes = _unpack(table, "codes")
    shared = np.bincount(row, minlength=len(ids))
    likely = 100 * shared >= SIMILAR_PERCENT * sizes
    order = np.lexsort((codes, row))
    order = order[likely[row[order]]]
    offsets = np.cumsum(np.append(0, shared[likely])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[order].astype(np.int64)))
    return pa.table({"set_id": ids[likely], "size": sizes[likely].astype(np.int64), "n": shared[likely], "codes": lists})


def _parity_marks(codes, offsets):
    """``MARK_BITS`` bits for each row, each the parity of the number of its codes that fall there."""
    marks = np.empty((len(offsets) - 1, MARK_BITS // 8), np.uint8)
    for first in range(0, len(marks), 1024):
        ends = offsets[first : first + 1025]
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        bit = codes[ends[0] : ends[-1]] & (MARK_BITS - 1)
        counts = np.bincount(row * MARK_BITS + bit, minlength=(len(ends) - 1) * MARK_BITS)
        marks[first : first + 1024] = np.packbits((counts & 1).astype(bool).reshape(-1, MARK_BITS), axis=1)
    return marks.view(np.uint64)


def _block_links(table):
    """Links between the rows of a block's two sides, only as many as it takes to connect what they connect.

    The bits in which two rows' marks differ are no more than the codes that only one of them has.  This bounds
    the overlap, so that few pairs need their codes compared.
    """
    ids, sizes = table.column("set_id").to_numpy(), table.column("size").to_numpy()
    is_left, near = (table.column(c).to_numpy(zero_copy_only=False) for c in ("left", "near"))
    codes = table.column("codes").combine_chunks()
    values, offsets = codes.flatten().to_numpy(), codes.offsets.to_numpy() - codes.offsets[0].as_py()
    shared, marks = np.diff(offsets), _parity_marks(values, offsets)
    right = np.flatnonzero(~is_left)
    right = right[np.argsort(sizes[right], kind="stable")]
    right_sizes, right_shared, right_marks = sizes[right], shared[right], np.ascontiguousarray(marks[right].T)
    distinct, column = np.unique(values, return_inverse=True)
    present = np.zeros(len(distinct), bool)
    # Rows with one label are connected: at first those near the centre, and the two places of a row on both sides.
    _, label = np.unique(ids, return_inverse=True)
    label[near] = -1

    found = []
    for a in np.flatnonzero(is_left):
        low, high = np.searchsorted(100 * right_sizes, [SIMILAR_PERCENT * sizes[a], 10000 * sizes[a] // SIMILAR_PERCENT + 1])
        differing = np.bitwise_count(right_marks[:, low:high] ^ marks[a][:, None]).sum(axis=0, dtype=np.int32)
        most = (shared[a] + right_shared[low:high] - differing) // 2
        open_pairs = np.flatnonzero(
            ((100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (sizes[a] + right_sizes[low:high]))
            & (label[right[low:high]] != label[a]))
        own = column[offsets[a] : offsets[a + 1]]
        present[own] = True
        for b in right[low:high][open_pairs[np.argsort(differing[open_pairs], kind="stable")]]:
            if label[a] == label[b]:
                continue
            overlap = np.count_nonzero(present[column[offsets[b] : offsets[b + 1]]])
            if 100 * overlap >= SIMILAR_PERCENT * (sizes[a] + sizes[b] - overlap):
                label[label == label[b]] = label[a]
                found.append((ids[a], ids[b]))
        present[own] = False
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _block_count(spark, counted):
    """How many blocks keep each at a bounded size, whatever the number of shuffle partitions; at least one for each of these."""
    shingles = counted.agg(F.sum("n_shingles")).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shingles // COLUMN_SHINGLES))


def _similar_sets(documents, parts):
    """Links (a, b) between different shingle sets that connect all similar ones, found in ``parts`` blocks."""
    dealt = documents.select("text").mapInArrow(
        _deal_columns(parts), "block int, ids binary, sizes binary, counts binary, shingles binary")
    shared = dealt.groupBy("block").applyInArrow(
        _shared_shingles(parts), "row_block int, ids binary, sizes binary, counts binary, codes binary")
    least = F.ceil(F.col("size") * SIMILAR_PERCENT / 100)
    rows = checkpoint(shared.groupBy("row_block").applyInArrow(
        _likely_rows, "set_id long, size long, n long, codes array<long>"), "rows")

    # Rows that share one of their rarest shingles may be similar.
    rare = rows.select("set_id", F.explode(F.slice("codes", 1, (F.col("n") - least + 1).cast("int"))).alias("code"))
    first = rare.groupBy("code").agg(F.min("set_id").alias("b"), F.count("*").alias("k")).where("k > 1")
    groups = connected_components(rare.join(first, "code").select(F.col("set_id").alias("a"), "b").distinct())
    rows = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id").withColumnRenamed("component", "group")

    # The row with the fewest shingles of its own stands closest to all others.
    centre = (rows.groupBy("group").agg(F.min(F.struct(F.col("size") - F.col("n"), "set_id")).alias("c"))
              .select("group", F.col("c.set_id").alias("set_id"))
              .join(rows.select("set_id", F.col("size").alias("centre_size"), F.col("codes").alias("centre_codes")), "set_id")
              .withColumnRenamed("set_id", "centre"))
    overlap = F.size(F.array_intersect("codes", "centre_codes"))
    compared = checkpoint(
        rows.join(centre, "group").select(
            "group", "centre", "set_id", "size", "codes",
            (100 * overlap >= SIMILAR_PERCENT * (F.col("size") + F.col("centre_size") - overlap)).alias("near")), "compared")

    # Each row left apart meets every row of its group once, in blocks of bounded size.
    block_count = lambda codes, rows: F.ceil(F.greatest(codes / BLOCK_CODES, rows / BLOCK_ROWS)).cast("int")
    apart = compared.groupBy("group").agg(
        block_count(F.sum(F.when(~F.col("near"), F.size("codes"))), F.count(F.when(~F.col("near"), 1))).alias("others"),
        block_count(F.sum(F.size("codes")), F.count("*")).alias("members")).where("others > 0")
    blocks = compared.join(apart, "group")
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = ["set_id", "size", "codes", "near"]
    sides = (blocks.where(~F.col("near")).select("group", own("others").alias("i"), every("members").alias("j"),
                                                 F.lit(True).alias("left"), *row)
             .unionByName(blocks.select("group", every("others").alias("i"), own("members").alias("j"),
                                        F.lit(False).alias("left"), *row)))
    links = sides.groupBy("group", "i", "j").applyInArrow(_block_links, "a long, b long")
    return compared.where("near").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).unionByName(links)


def join_similar(documents):
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when their shingle sets, ignoring the case of A-Z, overlap in
    ``SIMILAR_PERCENT`` of their union; component_id is the smallest doc_id that
    links lead to, the document itself included.  A null or wordless text has no
    shingles and stays alone.
    """
    counted = checkpoint(shingle_counts(documents), "counted")
    linked = connected_components(_similar_sets(documents, _block_count(documents.sparkSession, counted))).withColumnRenamed("node", "set_id")
    sets = counted.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    joined = sets.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = joined.join(smallest, "component").select("set_id", "component_id")
    wordless = F.col("n_shingles") == 0
    return (counted.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_similar(documents):
    """The documents without those that are similar to one with a smaller doc_id, with all their columns.

    Of rows that repeat a doc_id all or none stay; rows without a doc_id stay.
    """
    dropped = checkpoint(join_similar(documents).where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def similar_documents(spark, data_dir):
    """Groups of similar documents."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
