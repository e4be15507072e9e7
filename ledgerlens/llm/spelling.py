"""Groups the spellings of a word: which words differ by one letter, and which of them is
the usual form.

Near words are found through keys that they share. Words that differ in one letter are equal
once that letter is covered, and a word without one of its letters may be another word. Every
word thus gets about two keys per letter, and each group of words with the same key adds to
its members how many near words they have there and which of them is the most frequent. Pairs
are never written out, so the work grows with the letters of all different words.

The keys of a very long word would take the square of its length. Of two near words, though,
one half is the same in both, so long words are compared with those that share a half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import materialize

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Words of more letters are compared by halves.
KEYED_LETTERS = 32
#: Lower-cases A-Z and turns all but letters of Latin-1 into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: runs of A-Z, a-z and U+00C0 to U+00FF in all texts, A-Z lower-cased.

    Such letters have one byte each in Latin-1, and every other character ends a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in seen], pa.string()),
                                               pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or "").encode("latin-1", "replace").translate(_FOLD).split())
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near_by_key(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` per word and key: how many near words share the key and
    the most frequent of them. Covers pairs of words of up to :data:`KEYED_LETTERS` letters.

    Keys are the word with one letter covered, the word without one letter, and the word itself.
    """
    size, at = F.length("word"), F.col("at")
    gone = at - size
    keys = (words.where(size <= KEYED_LETTERS)
            .select("word", "n", F.explode(F.sequence(F.lit(0), 2 * size)).alias("at"))
            # Equal letters in a row leave the same rest, whichever of them goes.
            .where((at <= size) | (F.substring("word", gone, F.lit(1)) != F.substring("word", gone + 1, F.lit(1))))
            .select("word", "n", (at == 0).alias("whole"), at.between(1, size).alias("covered"),
                    F.when(at == 0, F.col("word")).when(at <= size, F.overlay("word", F.lit("*"), at, F.lit(1)))
                    .otherwise(F.overlay("word", F.lit(""), gone, F.lit(1))).alias("key")))
    ranked = Window.partitionBy("key").orderBy(F.desc("whole"), F.desc("n"), "word")
    group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("n", "word", "whole")
    leads = F.col("place") == 1
    return (keys.withColumn("place", F.row_number().over(ranked)).withColumn("size", F.count(F.lit(1)).over(group))
            .withColumn("first", F.first(member).over(group)).withColumn("second", F.nth_value(member, 2).over(group))
            # Words that only have the same rest are near that rest, not each other.
            .where((F.col("size") > 1) & (F.col("covered") | F.col("first.whole")))
            .withColumn("best", F.when(leads, F.col("second")).otherwise(F.col("first")))
            .select("word", F.when(leads | F.col("covered"), F.col("size") - 1).otherwise(1).alias("n_near"),
                    F.col("best.n").alias("near_n"), F.col("best.word").alias("near")))


def _near_by_half(words: DataFrame) -> DataFrame:
    """The same columns, one row per near word, for pairs of which the longer word has more
    than :data:`KEYED_LETTERS` letters."""
    size = F.length("word")
    sides = (words.where(size >= KEYED_LETTERS)
             .select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
             .where(F.col("longer") > KEYED_LETTERS)
             .withColumn("half", F.floor((F.col("longer") - 1) / 2).cast("int"))
             .select("word", "n", "longer", F.explode(F.array(
                 F.struct(F.lit(False).alias("back"), F.substring("word", F.lit(1), F.col("half")).alias("part")),
                 F.struct(F.lit(True).alias("back"), F.substring("word", -F.col("half"), F.col("half")).alias("part")))).alias("s"))
             .select("word", "n", "longer", "s.*"))
    other = sides.withColumnsRenamed({"word": "near", "n": "near_n"})
    return (sides.join(other, ["longer", "back", "part"])
            .where((F.greatest(size, F.length("near")) == F.col("longer")) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", F.lit(1).cast("long").alias("n_near"), "near_n", "near").distinct())


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for every word that has near words, which differ from it
    by one inserted, deleted or replaced letter: their number, and the most frequent of them
    (the first in code-point order, if several are). ``words`` holds each ``word`` once, with
    its ``n``."""
    return (_near_by_key(words).union(_near_by_half(words)).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)`` rows: where following forms from word to word
    ends. Every round doubles the steps taken, so a few are enough."""
    rows = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = rows.select(F.col("word").alias("root"), F.col("root").alias("further"))
        rows = materialize(rows.join(further, "root", "left")
                           .select("word", F.coalesce("further", "root").alias("root"),
                                   F.col("further").isNotNull().alias("moved")), "roots")
        if rows.where("moved").isEmpty():
            return rows.drop("moved")
        rows = rows.drop("moved")


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, factor: int = 2,
                    text: str = "text") -> DataFrame:
    """Each word of the texts with its usual ``form``, the ``root`` that forms lead to, its
    count ``n``, its number of near words and the form's count.

    Words have at least ``least_letters`` letters and occur ``least_count`` times in all
    texts together. A word's form is its most frequent near word (the first in code-point
    order, if several are), if that is at least ``factor`` times as frequent; else null.
    Null and empty texts have no words, repeated rows count one by one, and other columns
    are not read.
    """
    words = materialize(count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    usual = F.col("near_n") >= factor * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
