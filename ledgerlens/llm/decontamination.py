"""Find benchmark items in documents, also where a few characters were changed.

An item may differ in a twentieth of its characters.  Cut into one more piece
than it may have edits, it must keep at least one piece unchanged.  An
Aho-Corasick automaton finds all pieces in one pass over a text, and Myers'
bit-parallel algorithm computes the edit distance around each find.  Letter
case and the amount of white space are ignored.
"""

from __future__ import annotations

from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F

#: Characters of an item for each edit that it may have.
CHARS_PER_EDIT = 20
#: Items shorter than an edit's share must be found unchanged and as whole words.
#: Items shorter than this are reported, but are too common to condemn a document.
TELLING_CHARS = 10
#: Items that are broadcast at once; larger benchmarks take several passes over the documents.
BLOCK_ITEMS = 20_000


def normalize(text):
    """Lower-case text with single spaces."""
    return " ".join((text or "").lower().split())


def distance_within(pattern, text, budget):
    """The least edit distance of ``pattern`` to any part of ``text``, or None if over ``budget``.

    One bit of ``up`` and ``down`` for each pattern character says how the
    distance changes from one row of the edit table to the next.
    """
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = where.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        equal |= down
        rise, fall = down | ~(across | up) & full, up & across
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(equal | rise)) & full, rise & equal
    return best if best <= budget else None


class ItemFinder:
    """Benchmark items of at least ``shortest`` characters, ready to be found in normalized texts."""

    def __init__(self, items, shortest=1):
        self.items = [(key, text, len(text) // CHARS_PER_EDIT) for key, text in items if len(text) >= shortest]
        pieces = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text):
        """{item key: distance} of every item that ``text`` holds within its budget."""
        found, tried = {}, set()
        for at, places in self.automaton.iter(text) if self.items else ():
            for number, end in places:
                key, item, budget = self.items[number]
                start = at + 1 - end
                if not budget and (text[max(0, start - 1) : start].isalnum() or text[at + 1 : at + 2].isalnum()):
                    continue
                # One window covers the neighbouring starts too, so finds of the same copy are measured once.
                slot = start // (budget + 1)
                if found.get(key, 1) == 0 or (number, slot) in tried:
                    continue
                tried.add((number, slot))
                first = slot * (budget + 1)
                window = text[max(0, first - budget) : first + 2 * budget + 1 + len(item)]
                distance = 0 if item in window else distance_within(item, window, budget)
                if distance is not None:
                    found[key] = min(found.get(key, distance), distance)
        return found


def _blocks(benchmark):
    """The benchmark's items as lists of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield sorted({(r.item_id, normalize(r.text)) for r in own if r.item_id is not None})


def find_benchmark_items(documents, benchmark):
    """One row per document and benchmark item that it holds: doc_id, item_id and edit distance.

    Documents without any have no row.  Null and empty texts, and items without an id, match nothing.  Rows of
    either table that repeat give the same finds again, or once for an item.
    """
    def search(items):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def scan(batches):
            finder = ItemFinder(shared.value)
            for batch in batches:
                rows = [(doc_id, item, distance)
                        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for item, distance in sorted(finder.find(normalize(text)).items())]
                columns = list(zip(*rows)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "distance"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            scan, "doc_id long, item_id long, distance long")

    return reduce(lambda a, b: a.unionByName(b), map(search, _blocks(benchmark)))


def drop_contaminated(documents, benchmark, shortest=TELLING_CHARS):
    """The documents that hold no benchmark item of at least ``shortest`` characters, with all their columns."""
    at = documents.columns.index("text")

    def search(documents, items):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def scan(batches):
            finder = ItemFinder(shared.value, shortest)
            for batch in batches:
                clean = [not finder.find(normalize(text.as_py())) for text in batch.column(at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return documents.mapInArrow(scan, documents.schema)

    return reduce(search, _blocks(benchmark), documents)


def benchmark_leaks(spark, data_dir):
    """Benchmark items in every document."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
