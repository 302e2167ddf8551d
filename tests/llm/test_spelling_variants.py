"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epimart.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.fixture(scope="module")
def texts():
    # Made-up words of few syllables, many of them one letter apart, in odd texts.
    r = random.Random(3)
    words = ["".join(r.choices(["an", "ta", "é", "ri", "o", "st", "Ä"], k=r.randrange(3, 6))) for _ in range(330)]
    long = ["ab" * 16, "ab" * 16 + "a", "ab" * 15 + "b", "b" + "ab" * 16, "xy" * 3000, "xy" * 1500 + "xy" * 1499 + "x"]
    out = []
    for word in [*words, *long]:
        for _ in range(r.choice((2, 3, 8, 30))):
            at = r.randrange(len(word))
            out.append(r.choice([word, word.upper() if word.isascii() else word, word[:at] + word[at + 1:], word]))
    r.shuffle(out)
    return [None, "", "1_2", *(" ,".join(out[i:i + 40]) for i in range(0, len(out), 40)), "stand.stand\nstand", "naïve÷ " * 3,
            "lanternoo " * 3 + "lanterno " * 7 + "lantern " * 20 + "lanter " * 50 + "anter " * 120]  # forms of forms


@pytest.mark.parametrize("dictionary", [100_000, 20, 0])
def test_variants_are_those_of_all_pairs(spark, texts, dictionary, monkeypatch):
    grams = sv.frequent_grams
    monkeypatch.setattr(sv, "frequent_grams", lambda words: grams(words, dictionary))
    docs = spark.createDataFrame([(t, "clashes", 1) for t in texts], "text string, word string, n int").repartition(3)
    found, expected = sv.spelling_variants(docs).collect(), brute_force(texts)
    assert len(found) == len(expected) > 200 and set(map(tuple, found)) == expected
    assert sum(r.root != r.word and r.root != r.form for r in found) >= 3


def test_one_edit_leaves_a_gram(spark):
    r = random.Random(4)
    frequent = {"".join(r.choices("ab", k=r.randrange(2, 7))): r.randrange(9) for _ in range(40)}
    for _ in range(3000):
        word = "".join(r.choices("abc", k=r.choice((4, 5, 6, 9, 14, 31, 32, 33, 34))))
        at = r.randrange(len(word))
        listed = set(sv.index_keys(word, sv.gram_lengths(word, frequent), frequent))
        for other in (word[:at] + word[at + 1:], word[:at] + "d" + word[at + 1:]):
            assert listed & set(sv.probe_keys(other, sv.gram_lengths(other, frequent)))


def test_no_texts_have_no_words(spark):
    assert sv.spelling_variants(spark.range(0).select(F.col("id").cast("string").alias("text"))).count() == 0
