"""Pack tokenized documents into as few fixed-length sequences as possible.

Packing is planned on counts: the number of pieces of each length is all that
best-fit needs, and there are no more lengths than tokens in a sequence.  Every
step of the plan places a whole run of equal pieces into a run of equally full
sequences, so the plan stays small however many documents there are.  Pieces
then take the planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.pretokens import read_vocabulary
from ledgerlens.session import checkpoint

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
#: The token id that ends every document.
END_ID = 0
#: A worker remembers the token ids of the words that it met again lately: up to twice as many.
CACHED = 200_000
_MET = 1 << 22
# Python splits words at these characters; the tokenizer does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
# The accented letters of plain Latin text as the vocabulary writes their bytes.
_LETTERS = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
            for c in map(chr, range(128, 256)) if c.isalpha()}


class WordIds(dict):
    """Token ids by white-space-delimited word, as little-endian 32-bit numbers.

    Only for tokenizers that drop white space, whose tokens never cross it.  A broadcast carries the vocabulary
    alone; what a worker adds lasts as long as it runs tasks that use the broadcast.
    """

    def __init__(self, vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.older, self.met = {}, bytearray(_MET)

    def __reduce__(self):
        return WordIds, (self.vocabulary,)

    def encode(self, text):
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merge(self, letters):
        """Ids of a word of lower-case Latin letters, which needs no normalisation and no splitting."""
        tokens = self.merges.tokenize(letters if letters.isascii() else letters.translate(_LETTERS))
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def __missing__(self, word):
        if len(self) >= CACHED:  # words that are used again move on from the older half, the rest are dropped
            self.older, self.met = dict(self), bytearray(_MET)
            self.clear()
        if (known := self.older.get(word)) is not None:
            self[word] = known
            return known
        # In plain Latin text, letter case is dropped and a mark after a letter is a token of its own.
        if "<" in word or not word.isascii() and max(word) > "\xff":
            ids = self.encode(word)
        elif (lower := word.lower()) != word:
            ids = self[lower]
        elif word.isalpha():
            ids = self.merge(word)
        elif word[-1] in ".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encode(word)
        # Most different words occur once, so a word is kept from its second time on.
        slot = hash(word) % _MET
        if self.met[slot]:
            self[word] = ids
        self.met[slot] = 1
        return ids

    def of(self, text):
        """The ids of a whole text and the end id."""
        ids = self.encode(text) if _SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))
        return ids + END_ID.to_bytes(4, "little")


def tokenize_pieces(documents, vocabulary, capacity=SEQUENCE_TOKENS, with_ids=False):
    """Cut each document's tokens into pieces: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document of up to ``capacity`` tokens is one piece.  A null text is a piece that holds the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordIds(vocabulary))

    def cut(batches):
        words = shared.value
        size = 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.of(text.as_py() or "")
                for k, at in enumerate(range(0, len(ids), size)):
                    own = ids[at : at + size]
                    rows.append((doc_id, k, k * capacity, len(own) // 4, crc32(own), own if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


class Run(NamedTuple):
    """Pieces of one length, by rank from ``first_rank`` on, placed ``each`` to a sequence at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def plan_best_fit(counts, capacity=SEQUENCE_TOKENS):
    """Best-fit decreasing over ``counts`` (pieces by length): the runs that place every piece."""
    free = [[] for _ in range(capacity + 1)]  # runs of sequences (first, number) by free tokens
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, room = 0, counts[length], length
        while left:
            while room < capacity and not free[room]:
                room += 1
            each = min(room // length, left)
            if free[room]:
                first, n = free[room].pop()
            else:  # nothing that was begun has room
                first, n = sequences, -(-left // each)
                sequences += n
            used = min(n, left // each)
            runs.append(Run(length, rank, used * each, first, each, capacity - room))
            free[room - each * length].append((first, used))
            if used < n:
                free[room].append((first + used, n - used))
            rank += used * each
            left -= used * each
    return runs


def pack(pieces, capacity=SEQUENCE_TOKENS):
    """``pieces`` (with length from 1 to ``capacity``) plus sequence_id and offset: gapless from 0 in each sequence."""
    spark = pieces.sparkSession
    # The pieces are written once: ranks must refer to the same partitions each time they are read.
    stored = checkpoint(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    by_part = stored.groupBy("length", "_part").count()
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_best_fit(counts, capacity), "length long, first_rank long, pieces long, "
                                 "first_sequence long, each long, at long")
    before = by_part.select("length", "_part", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (stored.withColumn("_row", F.row_number().over(within) - 1).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    place = F.col("_rank") - F.col("first_rank")
    # At most a few runs for each of ``capacity`` lengths, whatever the number of pieces.
    return (ranked.join(F.broadcast(runs), "length").where((place >= 0) & (place < F.col("pieces")))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + place % F.col("each") * F.col("length")).alias("offset")))


def join_sequences(packed):
    """One row per sequence of pieces packed ``with_ids``: sequence_id and ids, 32-bit little-endian numbers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_documents(spark, data_dir, tokenizer_dir=None):
    """Place of every piece of every document; ``tokenizer_dir`` defaults to environment variable TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_dir)


def pack_documents(documents, tokenizer_dir=None):
    """Tokenize and pack all documents."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack(tokenize_pieces(documents, vocabulary))
