"""Small document tables with odd rows, made up for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, count long, block int"


def sentence(rng, words, letters="abcdefghijklmnoprstu"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words))


def odd_documents(spark, texts=()):
    """``texts`` (ids from 100 on) after a null, empty, blank, accented, very long, repeated and id-less row."""
    rng = random.Random(7)
    long = sentence(rng, 30_000)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "été Ünï ¿qué? 中文 \U0001f600"), (5, long), (6, long), (7, "a b c"),
            (7, "a b c"), (None, "no id but text"), (8, "A B c")]
    rows += [(100 + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "s", 5, 1) for i, t in rows], COLUMNS)
