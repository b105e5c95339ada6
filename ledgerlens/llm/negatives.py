"""Mine hard negatives: rows of another label that score almost as high as an anchor's nearest rows of its own.

Anchors and rows are dealt to the cells of a grid, where each block of anchors
meets every row once.  In a cell the anchors come first; the rows that
follow are multiplied with them batch by batch.  One such pass finds the
positives.  A second keeps, of each batch, the negatives that can be among the first
below a positive.  These pairs are dealt out by anchor and sorted by
descending score and id, so that one pass over them opens a window at each
positive and fills it without holding an anchor's pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of its positive, and at most as much.
LEAST_PERCENT = 80
#: Vector components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
#: Anchors that are held in memory at once, and how many of them are multiplied with a batch at once.
BLOCK_ANCHORS = 4096
_SLICE = 128
_LOWEST = np.iinfo(np.int64).min


def usable_rows(embeddings):
    """(vec_id, label, vector) of the rows that have a label and a vector of finite numbers; vector holds whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _matrix(column):
    """A column of number lists as a matrix; shorter lists end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _products(a, b):
    """Inner products of all rows of two whole-number matrices, exactly; the narrower one ends in zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def _highest(scores, allowed, ids, most):
    """Row and column numbers of the ``most`` highest allowed scores in each row, ties by smaller id."""
    if scores.shape[1] > most:
        cut = np.partition(np.where(allowed, scores, _LOWEST), -most, axis=1)[:, -most]
        allowed = allowed & (scores >= cut[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def _positives(scores, same, other, windows, ids):
    return _highest(scores, same & other, ids, POSITIVES)


def _negatives(scores, same, other, windows, ids):
    """Those that can be among the first negatives of a window; ``windows`` holds the positives' scores."""
    found = []
    for top in _matrix(windows).T[:, :, None] if len(windows) else ():
        below = ~same & (scores <= top) & (100 * scores >= LEAST_PERCENT * top)
        found.append(np.stack(_highest(scores, below, ids, NEGATIVES)))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), int)
    return pairs[0], pairs[1]


def _score_pairs(anchors, rows, choose):
    """(anchor_id, score, vec_id) of the pairs that ``choose`` picks from each anchor's scores with a batch of rows."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    cells = math.ceil(partitions / blocks)

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    windows = F.lit(None).cast("array<long>").alias("windows")
    grid = (anchors.select(dealt(blocks).alias("block"), "*").select("*", every(cells).alias("cell"), F.lit(0).alias("turn"))
            .unionByName(rows.select("*", windows, dealt(cells).alias("cell"), F.lit(1).alias("turn"))
                         .select("*", every(blocks).alias("block"))))

    def meet(batches):
        place, held, last = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("block", "cell", "turn")])
            cuts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                part, key = batch.slice(begin, end - begin), tuple(keys[:, begin]) if end > begin else None
                if key is None:
                    continue
                if key[:2] != place:
                    place, held = key[:2], []
                # Rows are sorted by id; of rows with one id, the first counts.
                ids = part.column("vec_id").to_numpy()
                new = np.append((*key, ids[0]) != last, ids[1:] != ids[:-1])
                last = (*key, ids[-1])
                part = part.filter(pa.array(new))
                if key[2] == 0:
                    held.append(part)
                elif held and part.num_rows:
                    if len(held) > 1:
                        held = [pa.Table.from_batches(held).combine_chunks().to_batches()[0]]
                    yield from _multiply(held[0], part, choose)

    return (grid.repartition(partitions, "block", "cell").sortWithinPartitions("block", "cell", "turn", "vec_id", "label", "vector")
            .mapInArrow(meet, "anchor_id long, score long, vec_id long"))


def _multiply(anchors, rows, choose):
    vectors, labels, ids = _matrix(rows.column("vector")), rows.column("label").to_numpy(), rows.column("vec_id").to_numpy()
    for begin in range(0, anchors.num_rows, _SLICE):
        part = anchors.slice(begin, _SLICE)
        own = part.column("vec_id").to_numpy()
        scores = _products(_matrix(part.column("vector")), vectors)
        row, column = choose(scores, part.column("label").to_numpy()[:, None] == labels, own[:, None] != ids,
                             part.column("windows"), ids)
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(scores[row, column]), pa.array(ids[column])],
                                         ["anchor_id", "score", "vec_id"])


def _fill_windows(batches):
    """Open a window at each positive of the sorted pairs and give it the first negatives that score close enough."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    anchor = level = None
    for batch in batches:
        found = []
        for own, score, vec_id, positive in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "vec_id", "positive"))):
            if own != anchor:
                anchor, level, windows = own, None, []
            if score != level:
                level, tied = score, []
            if positive:
                window = [vec_id, score, 0]
                windows.append(window)
                meets = [(window, negative) for negative in tied]
            else:
                if len(tied) < NEGATIVES:
                    tied.append(vec_id)
                windows = [w for w in windows if w[2] < NEGATIVES and 100 * score >= LEAST_PERCENT * w[1]]
                meets = [(window, vec_id) for window in windows]
            for window, negative in meets:
                if 100 * score >= LEAST_PERCENT * window[1]:
                    window[2] += 1
                    found.append((own, window[0], window[2], negative, window[1], score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 6, types)], names)


def mine_hard_negatives(embeddings, is_anchor):
    """The hard negatives of each anchor and positive, best first.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  An anchor's positives are
    its POSITIVES highest-scoring other rows of the same label.  Each gets the first NEGATIVES rows of other labels
    that score no more than it and at least LEAST_PERCENT of it; ties go by smaller vec_id.  Rows without an id
    or label, or with a vector that is null or not all finite numbers, take no part.  Of rows with one vec_id the one
    with the smallest label and vector counts.  Scores are exact up to 9e16.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; anchors without positives or negatives have no row.
    """
    rows = usable_rows(embeddings)
    anchors = rows.where(is_anchor)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = checkpoint(
        _score_pairs(anchors.withColumn("windows", F.lit(None).cast("array<long>")), rows, _positives)
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= POSITIVES).drop("place"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    negatives = _score_pairs(anchors.join(windows, "vec_id"), rows, _negatives)
    pairs = positives.withColumn("positive", F.lit(True)).unionByName(negatives.withColumn("positive", F.lit(False)))
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "vec_id")
            .mapInArrow(_fill_windows, "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long"))
