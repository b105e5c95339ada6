"""Quality rules: repetition and length rules, then a learned verdict on what passes them.

The verdict is a logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated to probabilities.  Scoring works
on whole Arrow batches: each n-gram looks up one weight, and a document's
margin is the mean weight of its n-grams.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.training import SparseRows, fit_calibration, fit_logistic, labelled_sample, sigmoid

#: Hash columns of each kind of n-gram: words, word pairs, and runs of four bytes.
COLUMNS = 1 << 15
KINDS = 3
#: Labelled documents of each class that the model learns from.
TRAINING_ROWS = 1500
#: A document is kept from this probability of good quality on.
KEEP_FROM = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# N-gram shares are small numbers; this brings them near one.
SCALE = 30.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


class QualityModel(NamedTuple):
    """Weights by n-gram column, the bias, and the calibration of margins."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _grams(texts: tb.Texts):
    """(column, text number) of every n-gram, kind by kind, in text order."""
    words = tb.find_words(texts)
    hashes = tb.span_hasher(tb.BYTE_VALUES[texts.symbols])(words.starts, words.ends)
    yield (hashes >> np.uint64(49)).astype(np.int64), words.text
    pairs, text, _ = tb.word_windows(hashes, words, 2)
    yield (pairs >> np.uint64(49)).astype(np.int64) + COLUMNS, text
    s = texts.symbols.astype(np.uint32)
    if len(s) >= 4:
        runs = ((s[:-3] | s[1:-2] << 8 | s[2:-1] << 16 | s[3:] << 24) * np.uint32(2654435761)) >> np.uint32(17)
        begin = np.minimum(texts.offsets, len(runs))
        text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        inside = np.arange(len(runs)) + 4 <= texts.offsets[text + 1]
        yield runs[inside].astype(np.int64) + 2 * COLUMNS, text[inside]


def _margins(texts: tb.Texts, model: QualityModel):
    """Sum over the kinds of the mean weight of a text's n-grams."""
    n = len(texts.offsets) - 1
    total = np.full(n, model.bias)
    for columns, text in _grams(texts):
        count = np.bincount(text, minlength=n)
        total += SCALE * np.bincount(text, model.weights[columns], minlength=n) / np.maximum(count, 1)
    return total


def _features(batches):
    """One row per labelled text: its n-gram columns and their shares, as bytes."""
    for batch in batches:
        columns, shares = [], []
        for texts in tb.utf8_slices(batch.column("text")):
            grams = list(_grams(texts))
            for i in range(len(texts.offsets) - 1):
                own = [c[np.searchsorted(t, i) : np.searchsorted(t, i, "right")] for c, t in grams]
                counted = [np.unique(c, return_counts=True) for c in own]
                columns.append(np.concatenate([c for c, _ in counted]).astype(np.int32).tobytes())
                shares.append(np.concatenate([k * (SCALE / max(len(o), 1)) for (_, k), o in zip(counted, own)])
                              .astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(columns, pa.binary()), pa.array(shares, pa.binary())],
            ["label", "columns", "shares"])


def train_quality(documents, labels, rows_per_class=TRAINING_ROWS) -> QualityModel:
    """Fit the model to at most ``rows_per_class`` labelled documents of each class.

    Without labels of both classes the model gives every document 1.0, so that only the rules decide.
    """
    sample = labelled_sample(labels, "quality", rows_per_class)
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
             .mapInArrow(_features, "label int, columns binary, shares binary").collect())
    found.sort(key=lambda r: (r.label, bytes(r.columns), bytes(r.shares)))
    y = np.array([r.label for r in found], float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(KINDS * COLUMNS), 0.0, 0.0, 40.0)

    def rows(chosen):
        return SparseRows([np.frombuffer(found[i].columns, np.int32) for i in chosen],
                          [np.frombuffer(found[i].shares, np.float32) for i in chosen], KINDS * COLUMNS)

    order = np.arange(len(y))
    held = order % 4 == 3
    weights, bias = fit_logistic(rows(order[~held]), y[~held])
    if len(set(y[held])) < 2:
        held[:] = True
    slope, offset = fit_calibration(rows(order[held]).dot(weights) + bias, y[held])
    return QualityModel(weights, bias, slope, offset)


def _repeats(texts: tb.Texts, words: tb.Words, hashes):
    """Words within three-word windows that their text holds twice or more."""
    n = len(texts.offsets) - 1
    windows, text, first = tb.word_windows(hashes, words, 3)
    covered = np.zeros(len(hashes) + 3, bool)
    # Equal windows of one text meet when sorted by a hash that includes the text's number.
    own = tb.mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    hit = first[order[np.append(same, False) | np.insert(same, 0, False)]] if len(own) > 1 else first[:0]
    for k in range(3):
        covered[hit + k] = True
    return np.bincount(words.text[covered[: len(hashes)]], minlength=n)


def _duplicate_lines(text: bytes):
    seen, n = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            n += 1
        elif line and not line.isspace():
            seen.add(line)
    return n


def measure(texts: tb.Texts):
    """The columns of MEASURES for each text."""
    n = len(texts.offsets) - 1
    s = texts.symbols
    words = tb.find_words(texts)
    hashes = tb.span_hasher(tb.BYTE_VALUES[s])(words.starts, words.ends)
    data, o = s.tobytes(), texts.offsets
    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": tb.per_text(((s & 0xC0) != 0x80) & ~tb.is_space(s), texts),
        "n_symbols": tb.per_text(_SYMBOLS[s], texts),
        "n_dup_lines": np.array([_duplicate_lines(data[o[i] : o[i + 1]]) for i in range(n)], np.int64),
        "n_repeat_words": _repeats(texts, words, hashes),
    }


def _judge(column, model, keep_from):
    """MEASURES, base_failed, quality and kept of every text of an Arrow column."""
    parts = []
    for texts in tb.utf8_slices(column):
        found = measure(texts)
        failed = ((found["n_words"] < MIN_WORDS)
                  | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]))
        quality = sigmoid(model.slope * _margins(texts, model) + model.offset)
        parts.append(found | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= keep_from)})
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def score_quality(documents, model: QualityModel, keep_from=KEEP_FROM):
    """One row per document: doc_id, its measures, base_failed, quality (0 to 1) and kept.

    A null or empty text has no words and fails the rules.  Other columns are not returned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                found = _judge(batch.column("text"), shared.value, keep_from)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())],
                                                 ["doc_id", *found])

    counts = ", ".join(f"{m} long" for m in MEASURES)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, f"doc_id long, {counts}, base_failed boolean, quality double, kept boolean")


def keep_good(documents, model: QualityModel, keep_from=KEEP_FROM):
    """The documents that the rules and the model keep, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch.column(at), shared.value, keep_from)["kept"]))

    return documents.mapInArrow(judge, documents.schema)


def quality_rules(spark, data_dir):
    """Measures and verdict of every document, learned from the quality labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(documents, train_quality(documents, labels))
