"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from ledgerlens.llm import spelling
from tests.llm.rows import COLUMNS, odd_documents


def edits(word, letters):
    """Every string that is one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(documents, letters):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for r in documents.collect() for w in spelling.WORD.findall((r.text or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    letters = "abé"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(700)]
    words += ["x" * 300, "x" * 299 + "a", "x" * 299, "Abababé"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=200)) + "," for _ in range(60)]
    texts += [" ".join(words[-4:])] * 3
    documents = odd_documents(spark, texts)
    want = expected(documents, sorted(set("".join(texts).lower()) | set("ABCabcdefghijklmnopqrstuvwxyzéÉ")))
    assert sum(v[0] is not None for v in want.values()) > 50
    assert any(v[0] not in (None, v[1]) for v in want.values())
    for size in (spelling.BLOCK_WORDS, 7):  # with and without groups that are dealt to several blocks
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        found = spelling.group_variants(documents).collect()
        assert len(found) == len(want)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], COLUMNS)).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(1, None), (2, "ab cd")], "doc_id long, text string")).count() == 0
