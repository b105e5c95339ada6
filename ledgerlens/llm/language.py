"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four-character sequences
within words.  N-grams are packed into 64-bit numbers and kept in sorted
arrays, shared by all languages: one search finds the log-probabilities in every
language.  A text gets the language that encodes it in the fewest bits per
character; a logistic curve over the lead turns that into a score, below which
an answer can be rejected.

Models that outgrow one machine's memory stay distributed tables of the same
probabilities, which scoring joins with the n-grams of the texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.training import fit_calibration
from ledgerlens.session import checkpoint

ORDER = 4
#: Models of up to so many (language, n-gram) rows are broadcast as arrays; larger ones are joined as tables.
BROADCAST_GRAMS = 1_000_000
#: Texts, picked by a hash of doc_id, on which scores are calibrated.
CALIBRATION_ROWS = 2000
UNDETERMINED = "und"
DISCOUNT = 0.75
_BITS = np.uint64(15)
_EDGE = 1
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """For each order from 1: sorted n-grams, log-probabilities by language, and log back-off weights by language."""

    languages: list
    grams: list
    logs: list
    backoffs: list
    slope: float
    offset: float


class LanguageTables(NamedTuple):
    """The same as tables: for each order from 1 (lang, gram, log) and (lang, context, backoff)."""

    languages: list
    logs: list
    backoffs: list
    slope: float
    offset: float


def _symbols(texts):
    """Lower-case characters of a list of texts as one array, with where each text begins."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    return tb.Texts(0, points, np.cumsum([0, *map(len, lowered)]))


def _word_grams(texts: tb.Texts):
    """Distinct words as padded character rows: n-grams ending at each of their characters.

    Returns the n-gram of the highest order at each position, the distinct word
    that it belongs to, and for every word of the texts its distinct word.
    """
    words = tb.find_words(texts)
    folded = tb.mix(texts.symbols.astype(np.uint64) + np.uint64(7))
    hashes = tb.span_hasher(folded)(words.starts, words.ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = words.ends[first] - words.starts[first]
    # Each distinct word is laid out with an edge before and after it.
    begin = np.cumsum(lengths + 2) - lengths - 2
    owner = np.repeat(np.arange(len(first)), lengths + 2)
    place = np.arange(len(owner)) - begin[owner]
    line = np.full(len(owner), _EDGE, np.uint64)
    inner = (place > 0) & (place <= lengths[owner])
    line[inner] = texts.symbols[(words.starts[first][owner] + place - 1)[inner]] % 32749 + 2
    packed = np.zeros(len(line), np.uint64)
    for back in range(ORDER):
        moved = np.full(len(line), _EDGE, np.uint64)
        moved[back:] = line[: len(line) - back]
        packed |= np.where(place >= back, moved, np.uint64(_EDGE)) << (_BITS * np.uint64(back))
    predicted = place > 0
    return packed[predicted], owner[predicted], which, words


def _slices(column, limit=tb.SLICE_BYTES):
    """The texts of an Arrow column in lists of about ``limit`` characters."""
    found, size = [], 0
    for text in column.to_pylist():
        found.append(text)
        size += len(text or "")
        if size >= limit:
            yield found
            found, size = [], 0
    if found:
        yield found


def _gram_counts(texts):
    """Distinct n-grams of a list of texts, and how often each occurs."""
    grams, owner, which, _ = _word_grams(_symbols(texts))
    distinct, at = np.unique(grams, return_inverse=True)
    counts = np.bincount(at, np.bincount(which)[owner]) if len(grams) else np.zeros(0)
    return distinct.astype(np.int64), counts.astype(np.int64)


def _count(batches):
    """N-grams and their counts by language, once for each slice of texts."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            own = batch.column("text").filter(pa.array(langs == lang))
            for texts in _slices(own, 4 * tb.SLICE_BYTES):
                grams, counts = _gram_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def _by_context(grams, values):
    """Sum of ``values`` over the n-grams that share all but the last character, for each n-gram."""
    context, at = np.unique(grams >> _BITS, return_inverse=True)
    return context, at, np.bincount(at, values, minlength=len(context))


def _probabilities(grams, counts):
    """Kneser-Ney probabilities of one language: for each order its n-grams, their logs, and contexts with back-off."""
    levels = [(grams, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts the different characters seen before it.
        shorter = levels[0][0] & np.uint64((1 << int(_BITS) * order) - 1)
        distinct, n = np.unique(shorter, return_counts=True)
        levels.insert(0, (distinct, n.astype(float)))
    found, lower = [], None
    for order, (own, n) in enumerate(levels, 1):
        contexts, at, total = _by_context(own, n)
        kinds = np.bincount(at, minlength=len(contexts))
        rest = DISCOUNT * kinds / total
        if lower is None:
            below = np.full(len(own), 1 / 32768)
        else:
            below = lower[np.searchsorted(levels[order - 2][0], own & np.uint64((1 << int(_BITS) * (order - 1)) - 1))]
        lower = (n - DISCOUNT) / total[at] + rest[at] * below
        found.append((own, np.log2(lower), contexts, np.log2(rest)))
    return found


def _build(rows):
    """A model without calibration from (lang, gram, n) arrays."""
    languages = sorted(set(rows["lang"]))
    models = []
    for lang in languages:
        own = rows["lang"] == lang
        order = np.argsort(rows["gram"][own])
        models.append(_probabilities(rows["gram"][own][order], rows["n"][own][order]))
    grams, logs, backoffs = [], [], []
    for level in range(ORDER):
        contexts = np.unique(np.concatenate([m[level][2] for m in models]))
        weights = np.zeros((len(contexts) + 1, len(languages)), np.float32)
        for k, m in enumerate(models):
            weights[np.searchsorted(contexts, m[level][2]), k] = m[level][3]
        backoffs.append((contexts, weights))
        every = np.unique(np.concatenate([m[level][0] for m in models]))
        table = np.zeros((len(every), len(languages)), np.float32)
        grams.append(every)
        logs.append(table)
        # Where a language has not seen an n-gram, its shorter one is weighed down.
        table[:] = _backed_off(every, level, grams, logs, backoffs)
        for k, m in enumerate(models):
            table[np.searchsorted(every, m[level][0]), k] = m[level][1]
    return LanguageModel(languages, grams, logs, backoffs, 1.0, 0.0)


def _find(sorted_values, values):
    """Position of each value, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def _backed_off(packed, level, grams, logs, backoffs):
    """Log-probabilities of n-grams from their back-off weight and the next shorter n-gram."""
    contexts, weights = backoffs[level]
    at, seen = _find(contexts, packed >> _BITS)
    weight = weights[np.where(seen, at, len(contexts))]
    if level == 0:
        return weight - 15
    return weight + _logs(packed & np.uint64((1 << int(_BITS) * level) - 1), level - 1, grams, logs, backoffs)


def _logs(packed, level, grams, logs, backoffs):
    at, seen = _find(grams[level], packed)
    found = logs[level][at]
    if not seen.all():
        found[~seen] = _backed_off(packed[~seen], level, grams, logs, backoffs)
    return found


def _bits(texts, model: LanguageModel):
    """Bits per character of each text in each language; zeros without words."""
    symbols = _symbols(texts)
    packed, owner, which, words = _word_grams(symbols)
    total = np.zeros((len(texts), len(model.languages)))
    if not len(packed):
        return total
    logs = _logs(packed, ORDER - 1, model.grams, model.logs, model.backoffs)
    length = np.bincount(owner)
    size = np.bincount(words.text, length[which], minlength=len(texts))
    for k in range(len(model.languages)):
        by_word = np.bincount(owner, logs[:, k])
        total[:, k] = -np.bincount(words.text, by_word[which], minlength=len(texts)) / np.maximum(size, 1)
    return total


def _best(languages):
    """The language with the fewest ``bits`` and how many bits per character it is ahead of the next, as columns."""
    fewest = F.array_min("bits")
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("bits", fewest).cast("int"))
    return best, F.array_sort("bits")[1] - fewest if len(languages) > 1 else F.lit(1.0)


def _last(gram, order):
    """The last ``order`` characters of an n-gram column."""
    return F.col(gram).bitwiseAND(F.lit((1 << int(_BITS) * order) - 1))


def _build_tables(counted):
    """What :func:`_build` computes, as tables."""
    levels = [counted]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[0].select("lang", _last("gram", order).alias("gram"))
        levels.insert(0, checkpoint(shorter.groupBy("lang", "gram").agg(F.count("*").alias("n")), "language-counts"))
    logs, backoffs = [], []
    for order, own in enumerate(levels, 1):
        own = own.withColumn("context", F.shiftright("gram", int(_BITS)))
        contexts = own.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("rest"))
        own = own.join(contexts, ["lang", "context"])
        if logs:
            lower = logs[-1].select("lang", F.col("gram").alias("shorter"), F.pow(F.lit(2.0), "log").alias("below"))
            own = own.withColumn("shorter", _last("gram", order - 1)).join(lower, ["lang", "shorter"])
        else:
            own = own.withColumn("below", F.lit(1 / 32768))
        log = F.log2((F.col("n") - DISCOUNT) / F.col("total") + F.col("rest") * F.col("below"))
        logs.append(checkpoint(own.select("lang", "gram", log.alias("log")), "language-logs"))
        backoffs.append(checkpoint(contexts.select("lang", "context", F.log2("rest").alias("backoff")), "language-backoffs"))
    languages = sorted(r.lang for r in backoffs[0].select("lang").collect())
    return LanguageTables(languages, logs, backoffs, 1.0, 0.0)


def _joined_logs(grams, model: LanguageTables):
    """For each of the distinct ``grams`` its log-probabilities, in the order of the model's languages."""
    spark = grams.sparkSession
    rows = grams.crossJoin(F.broadcast(spark.createDataFrame([(lang,) for lang in model.languages], "lang string")))
    rows = rows.withColumn("found", F.lit(-15.0))
    for order, (logs, backoffs) in enumerate(zip(model.logs, model.backoffs), 1):
        rows = (rows.withColumn("part", _last("gram", order)).withColumn("context", F.shiftright("part", int(_BITS)))
                .join(logs.withColumnRenamed("gram", "part"), ["lang", "part"], "left")
                .join(backoffs, ["lang", "context"], "left")
                .select("lang", "gram", F.coalesce("log", F.coalesce("backoff", F.lit(0.0)) + F.col("found")).alias("found")))
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("found"))) for lang in model.languages]
    return rows.groupBy("gram").agg(F.array(*by_language).alias("logs"))


def _with_bits(documents, model):
    """doc_id, lang, silent (no letter) and bits per character in each language of every document."""
    columns = documents.select(F.col("doc_id").cast("long"), "lang", "text")
    if isinstance(model, LanguageModel):
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def measure(batches):
            for batch in batches:
                first = 0
                for texts in _slices(batch.column("text")):
                    own = batch.slice(first, len(texts))
                    first += len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("doc_id"), own.column("lang"), _silent(texts), pa.array(list(_bits(texts, shared.value)))],
                        ["doc_id", "lang", "silent", "bits"])

        return columns.mapInArrow(measure, "doc_id long, lang string, silent boolean, bits array<double>")

    def count(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            grams, counts = zip(*(_gram_counts([t]) for t in texts)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("lang"), _silent(texts),
                 pa.array(grams, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                ["row", "doc_id", "lang", "silent", "grams", "counts"])

    # Ids may repeat or be null, so rows are numbered; the stored table keeps the numbers.
    counted = checkpoint(columns.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        count, "row long, doc_id long, lang string, silent boolean, grams array<long>, counts array<long>"), "language-texts")
    held = (counted.select("row", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
            .select("row", F.col("g.grams").alias("gram"), F.col("g.counts").alias("n")))
    logs = _joined_logs(held.select("gram").distinct(), model)
    bits = F.array(*(-F.sum(F.col("n") * F.col("logs")[k]) / F.sum("n") for k in range(len(model.languages))))
    found = held.join(logs, "gram").groupBy("row").agg(bits.alias("bits"))
    nothing = F.array_repeat(F.lit(0.0), len(model.languages))
    return counted.join(found, "row", "left").select("doc_id", "lang", "silent", F.coalesce("bits", nothing).alias("bits"))


def _silent(texts):
    return pa.array([_LETTER.search(t or "") is None for t in texts], pa.bool_())


def train_languages(documents, broadcast_grams=BROADCAST_GRAMS) -> LanguageModel | LanguageTables | None:
    """Fit models to every text of ``documents`` (columns doc_id, text, lang) whose lang is not null.

    None if there is no such text with a word.
    """
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counted = checkpoint(known.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-counts")
    size = counted.count()
    if not size:
        return None
    if size <= broadcast_grams:
        rows = counted.toArrow()
        model = _build({"lang": np.array(rows["lang"].to_pylist(), object), "n": rows["n"].to_numpy(),
                        "gram": rows["gram"].to_numpy().astype(np.uint64)})
    else:
        model = _build_tables(counted)
    best, lead = _best(model.languages)
    sample = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS).distinct()
    found = (_with_bits(known.join(F.broadcast(sample), "doc_id"), model)
             .select(lead.alias("lead"), (best == F.col("lang")).alias("right")).toPandas())
    # One made-up tie that is wrong keeps the curve rising where every answer was right.
    slope, offset = fit_calibration([*found["lead"], 0.0], [*found["right"], False])
    return model._replace(slope=max(slope, 0.0), offset=offset)


def identify_languages(documents, model: LanguageModel | LanguageTables | None, reject_below=0.0):
    """One row per document: doc_id, lang_pred and score (0 to 1, the chance that lang_pred is right).

    ``und`` with score 0 if the text is null or has no letter, if there is no
    model, or if the score is under ``reject_below``.
    """
    if model is None:
        return documents.select(F.col("doc_id").cast("long"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    best, lead = _best(model.languages)
    score = 1 / (1 + F.exp(-(float(model.slope) * lead + float(model.offset))))
    texts = documents.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    return _with_bits(texts, model).select("doc_id", "silent", best.alias("best"), score.alias("score")).select(
        "doc_id", F.when(F.col("silent") | (F.col("score") < reject_below), UNDETERMINED).otherwise(F.col("best")).alias("lang_pred"),
        F.when(F.col("silent"), 0.0).otherwise(F.col("score")).alias("score"))


def languages(spark, data_dir):
    """Language of every document; a fifth of the ids, by checksum, is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(documents, train_languages(documents.where(~held_out)))
    return found.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
