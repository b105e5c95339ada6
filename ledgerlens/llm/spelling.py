"""Group spelling variants: words that differ in one character, under their most frequent form.

Two words are one edit apart exactly when their common beginning and common
ending together reach the longer length minus one.  One of the two is then at
least half of that, so only words that share half of their letters at one end
are compared.  Such words lie side by side in padded matrices of code points,
and each column is compared for all pairs of a block at once.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

#: Letters that make up a word: A-Z, a-z and U+00C0 to U+00FF.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A-Z as a-z in UTF-8; other characters stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form must be at least this many times as frequent as its variant.
FORM_RATIO = 2
#: Words of one shared half that are compared as one block; more are dealt to pairs of blocks.
BLOCK_WORDS = 1000
# Blocks are put together up to so many rows and cells of a matrix.
_MATRIX_ROWS = 256
_MATRIX_CELLS = 1 << 20
# Distinct words that a task counts before it hands them on.
_COUNTED = 500_000


def _count(batches):
    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    counts = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(WORD.findall((text or "").encode().translate(FOLD).decode()))
            if len(counts) > _COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def count_words(documents, min_length=MIN_LENGTH, min_count=MIN_COUNT):
    """(word, n) of the words with at least ``min_length`` letters that occur ``min_count`` times in all texts together."""
    return (documents.select("text").mapInArrow(_count, "word string, n long")
            .where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _blocks(words):
    """Each word under the halves that it may share with a near word, dealt to blocks of bounded size.

    ``longer`` is the longer length of the pairs that a row is there for; ``begins`` tells a shared beginning
    from a shared ending.
    """
    rows = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
            .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("begins"))
            .withColumn("half", F.expr("if(begins, left(word, longer div 2), right(word, longer div 2))")))
    key = ["longer", "begins", "half"]
    large = (rows.groupBy(key).count().where(F.col("count") > BLOCK_WORDS)
             .select(*key, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts")))
    # The words of a large group are dealt to parts; a block holds one part or the pairs between two.
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(large, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select("word", "n", "longer", "begins", "part", (F.col("part") != F.col("other")).alias("across"),
                    F.concat_ws(" ", "begins", "half", F.least("part", "other"), F.greatest("part", "other")).alias("block")))


def _shared_start(symbols, pairs):
    """Length of the common beginning of each of the ``pairs`` (a square of booleans) of rows of ``symbols``."""
    length, alike = np.zeros(pairs.shape, np.int32), pairs.copy()
    for column in np.ascontiguousarray(symbols.T):
        alike &= column[:, None] == column
        if not alike.any():
            break
        length += alike
    return length


def near_pairs(words, longer, pairs, begins):
    """Which of the ``pairs`` (a square of booleans) of ``words`` are one inserted, deleted or replaced character apart.

    The longer word of a pair has ``longer`` characters.  A pair that shares both halves is left to the
    block of its beginning: where ``begins`` is false, it doesn't count.
    """
    lengths = np.array([len(w) for w in words])
    pairs = pairs & (np.maximum(lengths[:, None], lengths) == longer)
    ahead = np.array(words, f"<U{longer}").view("<u4").reshape(-1, longer)
    back = np.array([w[::-1] for w in words], f"<U{longer}").view("<u4").reshape(-1, longer)
    start = _shared_start(ahead, pairs)
    pairs &= begins | (start < longer // 2)
    return pairs & (start + _shared_start(back, pairs) >= longer - 1)


def _matrices(batches):
    """Cut sorted rows into tables of whole blocks that have one longer length and fit into a matrix."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        block, longer = rows.column("block").to_numpy(), rows.column("longer").to_numpy()
        at = 0
        for cut in np.flatnonzero((longer[1:] != longer[:-1]) | (block[1:] != block[:-1])) + 1:
            if longer[cut] != longer[at] or cut - at >= min(_MATRIX_ROWS, _MATRIX_CELLS // longer[at]):
                yield rows.slice(at, cut - at)
                at = cut
        held = rows.slice(at)
    if held is not None and len(held):
        yield held


def _compare(batches):
    """Of every word in a block: the number of near words there and the first of them, which is the most frequent."""
    for rows in _matrices(batches):
        words, n, block, part = (rows.column(c).to_numpy() for c in ("word", "n", "block", "part"))
        number = np.cumsum(np.append(0, block[1:] != block[:-1]))
        pairs = (number[:, None] == number) & (~rows.column("across").to_numpy() | (part[:, None] != part))
        np.fill_diagonal(pairs, False)
        near = near_pairs(words, int(rows.column("longer")[0].as_py()), pairs, rows.column("begins").to_numpy())
        found = near.sum(1)
        own, best = np.flatnonzero(found), near.argmax(1)[found > 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[own], pa.string()), pa.array(found[own], pa.int64()), pa.array(n[best], pa.int64()),
             pa.array(words[best], pa.string())], ["word", "n_near", "near_n", "near"])


def _roots(forms):
    """(word, root) for a table (word, form): the last form that is reached from each word."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:  # the length of the steps doubles each time
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpoint(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_variants(documents, min_length=MIN_LENGTH, min_count=MIN_COUNT, ratio=FORM_RATIO):
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    A word's form is its near word of largest n (ties: the smallest), if that is at least ``ratio`` times as
    frequent, else null; ``ratio`` must be over 1.  Its root is the end of the chain of forms.  Only A-Z are
    lower-cased.  Null texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    words = checkpoint(count_words(documents, min_length, min_count), "words")
    near = (_blocks(words).repartition("block").sortWithinPartitions("longer", "block", F.desc("n"), "word")
            .mapInArrow(_compare, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    found = checkpoint(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
