"""Exact token counts of whole texts without tokenizing most of them.

Byte-level BPE never merges across pre-tokens, so a text's token count is the
sum over its pre-tokens; here a pre-token is a word with its punctuation.  Frequent pre-tokens are looked up in a broadcast
table; others are encoded once per worker and kept in a bounded cache.  No
pre-token is shuffled.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Entries of the broadcast table, of each task's summary, and of each worker's cache.
FREQUENT = 20_000
SUMMARY = 60_000
CACHED = 400_000
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"

# The white space of the tokenizer's pre-token rule, and its runs that are a pre-token of their own:
# all white space at the end of a text; before a word, all but the last character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OWN_RUN = re.compile(f"([{_SPACE}]+(?![^{_SPACE}]))")
_STARTS_WITH_SPACE = re.compile(f"[{_SPACE}]")


def read_vocabulary(path):
    """The text of a tokenizer file, read once where the job starts and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_pretokens(text):
    """The text's first word, and all that follows it.

    That is every later word with the white space before it (a space is left out),
    and every longer run of white space up to its last character.
    """
    stretch, *others = _OWN_RUN.split(text)
    first, *rest = stretch.replace("\n", " \n").split(" ")
    for run, stretch in zip(others[::2], others[1::2], strict=True):
        word, *words = stretch.replace("\n", " \n").split(" ")
        rest.append(run)
        if word:
            rest.append(word)
        rest += words
    return first, rest


class TokenCounter(dict):
    """Token counts by pre-token as split_pretokens gives them; a missing one is encoded and remembered."""

    def __init__(self, vocabulary):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]
        self.frequent = {}

    def encode(self, text):
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece):
        n = self.encode(piece if _STARTS_WITH_SPACE.match(piece) else " " + piece)
        if len(self) >= CACHED:
            self.clear()
            self.update(self.frequent)
        self[piece] = n
        return n

    def count(self, text):
        """Tokens of a whole text; special strings inside it are one token each."""
        if any(special in text for special in self.special):
            return self.encode(text)
        first, rest = split_pretokens(text)
        return (self.encode(first) if first else 0) + sum(map(self.__getitem__, rest))


@cache
def worker_counter(vocabulary):
    """The counter of this process, whose cache outlives a task."""
    return TokenCounter(vocabulary)


def _trim(counts, size):
    """Keep the ``size`` most frequent entries."""
    return Counter(dict(counts.most_common(size))) if len(counts) > size else counts


def _summarise(batches):
    """The most frequent pre-tokens of a task's texts, as one row."""
    counts = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(split_pretokens(text or "")[1])
            if len(counts) > 5 * SUMMARY:
                counts = _trim(counts, SUMMARY)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(dict(_trim(counts, FREQUENT)))], pa.binary())], ["found"])


def frequent_pretokens(texts, size=FREQUENT):
    """The about ``size`` most frequent pre-tokens of a one-column DataFrame of texts.

    Every task summarises all its texts; summaries of bounded size are merged pairwise in a tree.
    """
    def merge(a, b):
        total = Counter(pickle.loads(a))
        total.update(pickle.loads(b))
        return pickle.dumps(dict(_trim(total, size)))

    found = texts.mapInArrow(_summarise, "found binary").rdd.map(lambda row: bytes(row.found))
    return list(pickle.loads(found.treeReduce(merge, depth=3))) if found.getNumPartitions() else []


def count_tokens(documents, vocabulary, limit=TOKEN_LIMIT):
    """One row per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``vocabulary`` is the text of a byte-level BPE tokenizer file.  A null text counts as empty.
    """
    counter = worker_counter(vocabulary)
    known = {piece: counter[piece] for piece in frequent_pretokens(documents.select("text"))}
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, known))

    def count(batches):
        vocabulary, known = shared.value
        counter = worker_counter(vocabulary)
        counter.frequent = known
        counter.update(known)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [counter.count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark, data_dir, tokenizer_dir=None):
    """Token count of every document; ``tokenizer_dir`` defaults to environment variable TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
