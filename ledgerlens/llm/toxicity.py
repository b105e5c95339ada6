"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the runs of four letters that both contain in
order, with at most one other character skipped, which halves a run's weight.
The edges of a word count as letters, and punctuation inside it as nothing.  An
insult thus stays close to its misspellings, to forms with inserted characters,
and to other words built on the same stem.

Training maps words to their kernel values with some landmark words (the
Nystroem method) and fits a linear machine there.  Since the kernel is a dot
product over runs, the machine folds into one weight per hashed run, which is
what scoring looks up.  A document is judged by its most toxic words.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.training import SparseRows, fit_calibration, fit_logistic, labelled_sample, sigmoid

#: Labelled documents of each class that the machine learns from.
TRAINING_ROWS = 1200
LANDMARKS = 600
#: A document is called toxic from this score on.
TOXIC_FROM = 0.7
#: Distances between the four letters of a run, and the run's weight.
PATTERNS = (((1, 1, 1), 1.0), ((2, 1, 1), 0.5), ((1, 2, 1), 0.5), ((1, 1, 2), 0.5))
HASH_BITS = 16
#: Words of a document that decide its score, and the margin of harmless ones.
DECIDING_WORDS = 4
HARMLESS = -1.0
#: Longer words are learned in overlapping pieces of this length.
LONGEST_WORD = 64

# Letters a-z are 1-26, the second bytes of accented letters fold into 27-31; all else is 0 and skipped.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:192] = 27 + np.arange(64) % 32 % 5
_EDGE = 32


class ToxicityModel(NamedTuple):
    """A weight for each hashed run of letters with a bias, and how a document's highest word margins make its score."""

    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float


def _units(texts: tb.Texts):
    """Begin, end and text number of each word; letters that stand alone in a row count as one word."""
    starts, ends, text = tb.find_words(texts)
    if not len(starts):
        return starts, ends, text
    single = ends - starts == 1
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    return starts[~joined[:-1]], ends[~joined[1:]], text[~joined[:-1]]


def _runs(texts: tb.Texts):
    """Text number of each word, and for every pattern (word number, hashed run, weight) of its runs."""
    starts, ends, text = _units(texts)
    if not len(starts):
        return text, iter(())
    letters = _LETTERS[texts.symbols]
    at = np.flatnonzero(letters)
    word = np.searchsorted(starts, at, "right") - 1
    row = np.full(len(at) + len(starts) + 1, _EDGE, np.uint32)
    row[np.arange(len(at)) + word + 1] = letters[at]
    edges = np.cumsum(row == _EDGE)

    def patterns():
        for (one, two, three), weight in PATTERNS:
            n = len(row) - one - two - three
            if n > 0:
                begin = np.flatnonzero(edges[one + two + three - 1 : -1] == edges[:n])
                run = ((row[begin] * 37 + row[begin + one]) * 37 + row[begin + one + two]) * 37 + row[begin + one + two + three]
                yield edges[begin] - 1, (run * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS), weight

    return text, patterns()


def _embed(words, columns):
    """Dense rows of normalised run weights, one for each word; only the given ``columns``."""
    place = np.full(1 << HASH_BITS, -1)
    place[columns] = np.arange(len(columns))
    rows, squares = np.zeros((len(words), len(columns)), np.float32), np.zeros(len(words))
    for word, run, weight in _runs(_as_texts(words))[1]:
        squares += weight**2 * np.bincount(word, minlength=len(words))
        here = place[run] >= 0
        np.add.at(rows, (word[here], place[run[here]]), np.float32(weight))
    rows /= np.sqrt(np.maximum(squares, 1.0), dtype=np.float32)[:, None]
    return rows


def _fit_machine(x, y, penalty=1e-3, steps=20):
    """Weights and bias of a class-balanced linear machine with squared hinge loss, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    importance = np.where(y > 0, 1 / max((y > 0).sum(), 1), 1 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        short = y * (x @ w) < 1
        near = x[short] * importance[short, None]
        new = np.linalg.solve(near.T @ x[short] + penalty * np.eye(len(w)), near.T @ y[short])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def _fit_words(positive, negative):
    """Run weights and bias that tell ``positive`` words from ``negative`` ones.

    Each positive word is also learned with a letter inserted in its middle, and with an ending.
    """
    positive = [*positive, *(f"{w[: len(w) // 2]}x{w[len(w) // 2 :]}" for w in positive), *(f"{w}xx" for w in positive)]
    words = [*positive, *negative]
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    half = LANDMARKS // 2
    landmarks = [*positive[:half], *negative[: LANDMARKS - min(half, len(positive))]]
    # Only runs that a landmark has count in the kernel.
    used = np.unique(np.concatenate([run for _, run, _ in _runs(_as_texts(landmarks))[1]] or [np.zeros(0, np.int64)]))
    landmarks = _embed(landmarks, used)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    strong = values > 1e-4 * values.max()
    project = (landmarks.T @ (vectors[:, strong] / np.sqrt(values[strong]))).astype(np.float32)
    x = np.concatenate([_embed(words[i : i + 500], used) @ project for i in range(0, len(words), 500)])
    machine, bias = _fit_machine(x.astype(float), y)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[used] = project @ machine
    return weights, bias


def _margins(texts: tb.Texts, weights, bias):
    """Text number and margin of each word."""
    text, patterns = _runs(texts)
    sums, squares = np.zeros((2, len(text)))
    for word, run, weight in patterns:
        sums += weight * np.bincount(word, weights[run], len(text))
        squares += weight**2 * np.bincount(word, minlength=len(text))
    return text, sums / np.sqrt(np.maximum(squares, 1.0)) + bias


def _highest(text, margins, n):
    """The highest margins of each of ``n`` texts in descending order, filled up with harmless ones."""
    telling = np.flatnonzero(margins > HARMLESS)
    telling = telling[np.lexsort((-margins[telling], text[telling]))]
    rank = np.arange(len(telling)) - np.searchsorted(text[telling], text[telling])
    best = np.full((n, DECIDING_WORDS), HARMLESS)
    use = rank < DECIDING_WORDS
    best[text[telling[use]], rank[use]] = margins[telling[use]]
    return best


def _pieces(word):
    """The word, or pieces of a very long one that overlap by the longest stem."""
    step = LONGEST_WORD - 7
    return [word[i : i + LONGEST_WORD] for i in range(0, max(len(word) - 7, 1), step)]


def _training_words(batches):
    """The words of each text, repeated as often as they can decide its score."""
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            counts = Counter(p for w in (text or "").lower().split() if len(w) > 1 for p in _pieces(w))
            found.append(" ".join(w for w in sorted(counts) for _ in range(min(counts[w], DECIDING_WORDS))))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.string())], ["label", "words"])


def _letters_only(word):
    return "".join(c for c in word if c.isalpha())


def _stems(word):
    """The word's runs of five to seven letters, its edges included, or a shorter word itself."""
    word = f"_{word}_"
    return {word[i : i + n] for n in (5, 6, 7) for i in range(len(word) - n + 1)} or {word}


def _telling_weights(toxic, clean, parts):
    """For each part of a word in toxic documents: how common it is there, times the log of how much more than in clean ones."""
    in_toxic, in_clean = (Counter(p for d in side for p in {p for w in d for p in parts(w)}) for side in (toxic, clean))
    return {p: n / len(toxic) * np.log2(n / len(toxic) / ((in_clean[p] + 0.5) / len(clean)) / 4) for p, n in in_toxic.items()}


def _fit(toxic, clean) -> ToxicityModel:
    """The model for the word lists of toxic and of clean documents."""
    if not any(toxic) or not any(clean):
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 0.0, np.zeros(DECIDING_WORDS), -40.0)
    by_stem = _telling_weights(toxic, clean, _stems)
    weight = {w: max(by_stem[s] for s in _stems(w)) for d in toxic for w in d}
    telling = Counter()
    for d in filter(None, toxic):
        least = max(0.02, max(weight[w] for w in d) / 2)
        telling.update(w for w in set(d) if weight[w] >= least)
    positive = sorted(telling, key=lambda w: (-telling[w] * weight[w], w)) or [max(weight, key=weight.get)]
    known = sorted({w for d in (*toxic, *clean) for w in d})
    number = {w: i for i, w in enumerate(known)}
    documents = [np.array([number[w] for w in d], np.int64) for d in (*toxic, *clean)]
    text, words = np.repeat(np.arange(len(documents)), [len(d) for d in documents]), np.concatenate(documents)
    harmless = np.zeros(len(known), bool)
    harmless[words[text >= len(toxic)]] = True
    harmless[[number[w] for w in positive]] = False
    harmless = np.flatnonzero(harmless)
    negative = sorted((known[i] for i in harmless), key=lambda w: (crc32(w.encode()), w))[:3000] or ["the"]
    for _ in range(3):
        weights, bias = _fit_words(positive, negative)
        margins = _margins(_as_texts(known), weights, bias)[1]
        # The harmless words that come closest to an insult are learned next.
        hardest = harmless[np.argsort(-margins[harmless], kind="stable")[:1500]]
        negative = [*dict.fromkeys([known[i] for i in hardest] + negative)][:4500]
    best = _highest(text, margins[words], len(documents))
    rows = SparseRows([np.arange(DECIDING_WORDS)] * len(best), list(best), DECIDING_WORDS)
    labels = np.repeat([1, 0], [len(toxic), len(clean)])
    slopes, offset = fit_logistic(rows, labels, steps=500)
    slope, shift = fit_calibration(rows.dot(slopes) + offset, labels)
    return ToxicityModel(weights, bias, slope * slopes, slope * offset + shift)


def train_toxicity(documents, labels, keep=None, rows_per_class=TRAINING_ROWS) -> ToxicityModel:
    """Fit the machine to at most ``rows_per_class`` labelled documents of each class.

    ``keep`` is a condition on doc_id that training rows must meet.  Only whole
    documents are labelled, so each toxic one lends its label to its most
    telling words: those with the run of letters that most toxic and fewest
    clean documents share.  Without labels of both classes every document
    scores 0.
    """
    sample = labelled_sample(labels, "toxic", rows_per_class, keep)
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
             .mapInArrow(_training_words, "label int, words string").distinct().collect())
    return _fit(*([[w for w in map(_letters_only, words.split(" ")) if w] for label, words in sorted(found) if label == side]
                  for side in (1, 0)))


def _as_texts(words):
    encoded = [w.encode() for w in words]
    return tb.Texts(0, np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))


def score_toxicity(documents, model: ToxicityModel, toxic_from=TOXIC_FROM):
    """One row per document: doc_id, score (0 to 1) and predicted (1 if toxic).

    A null or empty text scores as a text whose words are all harmless.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        m = shared.value
        for batch in batches:
            best = [_highest(*_margins(t, m.weights, m.bias), len(t.offsets) - 1) for t in tb.utf8_slices(batch.column("text"))]
            score = sigmoid(np.concatenate([*best, np.zeros((0, DECIDING_WORDS))]) @ m.slopes + m.offset)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= toxic_from).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, predicted int")


def toxicity(spark, data_dir):
    """Score of every document; a third of the ids, by checksum, is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(documents, train_toxicity(documents, labels, ~held_out))
    return scored.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
