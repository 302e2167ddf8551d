"""Groups of spelling variants: each word's most frequent form, one letter away.

Words are indexed by grams of variable length.  A gram grows letter by letter while it is in
the dictionary of frequent grams, so that most lists stay short.  Where a gram ends depends on its own
letters and on the length of the word, so two words that agree there have the same gram.
One edit can touch a number of a word's grams, but never two that have no letter in common.
So of two such grams one stays whole in every variant, and only the lists of the two rarest
are merged; an exact comparison follows.

The dictionary has a bounded size and decides how long the lists are, not what is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.session import ensure_checkpoint_dir

WORDS_HELD = 400_000      # distinct words that a task counts before it hands them on
FREQUENT_GRAMS = 100_000  # in the dictionary; some 10 MB
SHORTEST, LONGEST = 2, 6  # letters of the grams in the dictionary
LONG_WORD, LONG_GRAM = 32, 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_ascii(text: str) -> str:
    """A-Z as a-z; all other letters as they are."""
    return text.encode().translate(_LOWER).decode()


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the longest runs of Latin letters in whole texts; A-Z count as a-z."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                if text:
                    held.update(letters.findall(lower_ascii(text)))
                if len(held) > WORDS_HELD:
                    yield rows()
                    held.clear()
        yield rows()

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, most: int = FREQUENT_GRAMS) -> dict[str, int]:
    """The grams that most words hold, and how many; at most ``most`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"].to_pylist():
                if len(word) <= LONG_WORD:
                    held.update([word[i:i + q] for q in range(SHORTEST, LONGEST + 1) for i in range(len(word) - q + 1)])
            if len(held) > WORDS_HELD:
                yield rows(held)
                held.clear()
        yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        kept = {gram: n for gram, n in held.items() if n > 1}  # rare ones are none of the dictionary's
        return pa.RecordBatch.from_arrays(
            [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["gram", "n"])

    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, grams.orderBy(F.desc("n"), "gram").limit(most).collect()))


def gram_lengths(word: str, frequent: Mapping[str, int]) -> list[int]:
    """How long the gram at each place grows, if nothing else limits it."""
    out = []
    for at in range(len(word) - SHORTEST + 1):
        q = SHORTEST
        while q <= LONGEST and at + q < len(word) and word[at:at + q] in frequent:
            q += 1
        out.append(q)
    return out


def _key(letters: int, at: int, gram: str) -> str:
    return f"{letters} {at} {gram}"


def index_keys(word: str, lengths: list[int], frequent: Mapping[str, int]) -> list[str]:
    """The lists that hold a word: those of its two rarest grams without a common letter.

    No gram is longer than half the word, so there always are two.
    """
    if len(word) > LONG_WORD:
        return [_key(len(word), 0, word[:LONG_GRAM]), _key(len(word), -1, word[-LONG_GRAM:])]
    half = len(word) // 2
    grams = [(at, word[at:at + min(q, half)]) for at, q in enumerate(lengths)]
    cost = [frequent.get(gram, 0) for _, gram in grams]
    apart = ((cost[i] + cost[j], i, j) for i, (at, gram) in enumerate(grams) for j in range(at + len(gram), len(grams)))
    return [_key(len(word), *grams[i]) for i in min(apart)[1:]]


def probe_keys(word: str, lengths: list[int]) -> list[str]:
    """The lists in which words stand that have the same length or one letter more."""
    n, out = len(word), []
    for letters in (n, n + 1):
        if letters > LONG_WORD:
            out += [_key(letters, 0, word[:LONG_GRAM]), _key(letters, -1, word[-LONG_GRAM:])]
            continue
        for at, q in enumerate(lengths):
            gram = word[at:at + min(q, letters // 2)]
            out += [_key(letters, at + moved, gram) for moved in range(letters - n + 1)]
    return out


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs, both ways, that one inserted, deleted or replaced letter makes equal.

    ``words`` has different words of four letters or more, and n.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def rows(probe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grams = frequent.value
            for batch in batches:
                keys = []
                for word in batch["word"].to_pylist():
                    lengths = gram_lengths(word, grams) if len(word) <= LONG_WORD else []
                    keys.append(probe_keys(word, lengths) if probe else index_keys(word, lengths, grams))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.string()))], ["word", "n", "keys"])
        return run

    schema = "word string, n long, keys array<string>"
    index = words.select("word", "n").mapInArrow(rows(False), schema).select(
        F.explode("keys").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    probes = words.select("word", "n").mapInArrow(rows(True), schema).select(F.explode("keys").alias("key"), "word", "n")
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = probes.join(index, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select(
        "word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): where its forms end.

    Each step doubles the way gone, so a few joins do.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(step, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not moved.where("moved").head(1):
            return roots
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts.

    A word has ``min_letters`` letters and occurs ``min_count`` times at least.  Its form is the most frequent word one
    letter away (of several the first in code-point order), if that is ``times`` as frequent or
    more; else null.  The root is where the forms lead in the end.  Null texts have no words.
    ``min_letters`` must be 4 or more, ``times`` 2 or more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_letters, min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    is_form = -F.col("best.m") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.m")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
