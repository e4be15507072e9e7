"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters of other scripts, accents and digits
written for letters do not hide a term. An Aho-Corasick automaton then finds every lexicon
term at the start of a word. Words that signs cut up ("mo-ron", "i.d.i.o.t") and single
letters set apart by spaces are also read as one word, where a term must span a cut. Terms inside an exception
phrase do not count. The summed weights are normalised by the length of the text and
turned into a probability.

The lexicon, its weights and the calibration are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import corpus_table

#: Labelled documents that the lexicon is learned from at most (those with the smallest
#: hashed ids).
TRAINING_DOCUMENTS = 12_000
#: Terms that count even where the labelled documents hold too few examples of them, and
#: their weight.
COMMON_INSULTS = ("idiot", "moron", "stupid", "imbecile", "loser", "scum", "pathetic", "disgusting", "worthless",
                  "clown", "trash")
COMMON_WEIGHT = 4.0
#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ѡ": "w",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ł": "l", "ø": "o", "đ": "d", "ß": "ss",
}
#: Digits and signs written for letters, where they stand next to a letter.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Phrases in which a term of the lexicon insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser rule", "worthless currency")

_LETTERS = str.maketrans(HOMOGLYPHS)
_SIGNS = str.maketrans(SUBSTITUTIONS)
_SWAPPED = re.compile(r"(?<=[^\W\d_])[0134579@$!]+(?=[^\W\d_])|(?<![\w@$!])[0134579@$]+(?=[^\W\d_])")
_OTHER_SCRIPTS = re.compile("[ßđøłıͰ-ԯ]")
_HIDDEN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]+")  # soft hyphens, accents, zero-width signs
_GAPS = re.compile(r"[\W_]+")
_CUT_UP = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:(?:[^\w\s]|_)[^\W\d_]++)+|(?<!\S)(?:[^\W\d_] ){3,}+[^\W\d_](?!\S)")


def plain_letters(text: str) -> str:
    """The text in lower case, with plain letters for accented, foreign and disguised ones."""
    text = text.lower()
    if not text.isascii():
        if _OTHER_SCRIPTS.search(text):
            text = text.translate(_LETTERS)
        text = _HIDDEN.sub("", unicodedata.normalize("NFKD", text))
    return _SWAPPED.sub(lambda m: m[0].translate(_SIGNS), text)


def fold(text: str) -> str:
    """Lower-case words of plain letters, one space between them and at both ends."""
    return f" {_GAPS.sub(' ', plain_letters(text)).strip()} "


def cut_up_weight(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the terms that words of a :func:`plain_letters` text hide by cuts.
    Each word counts by its heaviest term; terms that end before the first cut are found
    without this."""
    total = 0.0
    for found in _CUT_UP.finditer(text):
        first, *others = _GAPS.split(found[0])
        total += max((weight for end, (length, weight) in automaton.iter(f" {first}{''.join(others)}")
                      if weight is not None and end == length > len(first)), default=0.0)
    return total


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded word beginnings, exception phrases, and the calibration
    ``probability = sigmoid(intercept + slope * density)``."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -3.0
    slope: float = 2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 2, None))
        if len(found):
            found.make_automaton()
        return found

    def densities(self, texts: Sequence[str | None]) -> np.ndarray:
        """Summed weights of the terms of each text, divided by the logarithm of its
        number of words. Overlapping terms count once, by the heaviest."""
        automaton, out = self.automaton(), np.zeros(len(texts))
        for i, text in enumerate(texts if len(automaton) else ()):
            text = plain_letters(text or "")
            words = f" {_GAPS.sub(' ', text).strip()} "
            hits, spared = {}, []
            for end, (length, weight) in automaton.iter(words):
                if weight is None:
                    spared.append((end - length, end))
                else:
                    start = end - length + 1
                    hits[start] = max(weight, hits.get(start, 0.0))
            total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spared)) + cut_up_weight(text, automaton)
            out[i] = total / (1 + math.log1p(words.count(" ")) / 10)
        return out

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probabilities from 0 to 1; a text without terms gets the lowest one."""
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.densities(texts), -30, 30)))


def learn_lexicon(texts: Sequence[str], toxic: Sequence[bool], least_documents: int = 5,
                  least_ratio: float = 20.0, shortest: int = 4, longest: int = 12) -> dict[str, float]:
    """Word beginnings that toxic documents hold at least ``least_ratio`` times as often as
    the others, with the logarithm of that ratio as weight.

    Beginnings catch inflected and compounded forms. Of beginnings inside each other the
    shortest stays, since it finds all the others find.
    """
    def beginnings(text: str) -> set[str]:
        return {w[:n] for w in set(fold(text).split()) for n in range(shortest, min(len(w), longest) + 1)}

    toxic = [bool(x) for x in toxic]
    found = Counter(t for text in {x for x, y in zip(texts, toxic) if y} for t in beginnings(text))
    found = Counter({t: n for t, n in found.items() if n >= least_documents})
    others = Counter(t for text, y in zip(texts, toxic) if not y for t in beginnings(text) & found.keys())
    bad, good = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    weights: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (len(t), t)):
        if any(term[:n] in weights for n in range(shortest, len(term))):
            continue
        ratio = (found[term] / bad) / ((others[term] + 0.5) / good)
        if ratio >= least_ratio:
            weights[term] = round(math.log(ratio), 4)
    for term in COMMON_INSULTS:
        if not any(term[:n] in weights for n in range(shortest, len(term) + 1)) and not others[term]:
            weights[term] = COMMON_WEIGHT
    return weights


def fit(texts: Sequence[str], toxic: Sequence[bool], exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon on one half of the documents, keep the terms that hold up on the
    other half, and calibrate there."""
    toxic = np.asarray(toxic, bool)
    half = np.arange(len(texts)) % 2 == 0
    model = ToxicityModel(learn_lexicon(texts, toxic), exceptions)
    part = ToxicityModel(learn_lexicon([t for t, h in zip(texts, half) if h], toxic[half]), exceptions)
    x, y = part.densities([t for t, h in zip(texts, half) if not h]), toxic[~half].astype(float)
    if not 0 < y.sum() < len(y):
        return model
    a, b = -2.0, 1.0
    for _ in range(50):  # Newton steps of a logistic regression with a light penalty
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p) + 1e-6
        g = np.array([(p - y).sum() + 0.01 * a, ((p - y) * x).sum() + 0.01 * b])
        h = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.clip(np.linalg.solve(h, g), -1, 1)
        a, b = a - step[0], b - step[1]
    return ToxicityModel(model.weights, exceptions, float(a), float(max(b, 0.0)))


def train(docs: DataFrame, labels: DataFrame, train_rows: Column, key: str = "doc_id", text: str = "text",
          label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents for which ``train_rows`` holds. Only
    they reach the caller's process. Documents without a label are left out."""
    wanted = (labels.where(train_rows & F.col(label).isNotNull()).select(key, label)
              .groupBy(key).agg(F.max(label).alias(label))
              .orderBy(F.xxhash64(key), key).limit(most))
    rows = (docs.select(key, text).where(F.col(text).isNotNull())
            .join(F.broadcast(wanted), key).groupBy(key).agg(F.min(text).alias(text), F.max(label).alias(label))
            .orderBy(F.xxhash64(key), key).toPandas())
    return fit(rows[text].tolist(), rows[label].astype(bool).tolist())


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.withColumn(output, probability(F.col(text)))


def remainder(key: str, parts: int) -> Column:
    """Which of ``parts`` folds a row falls in, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labels."""
    docs = corpus_table(spark, source_dir, "documents")
    model = train(docs, corpus_table(spark, source_dir, "labels"), remainder("doc_id", 5) != 0)
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose toxicity stays below one half."""
    labels = corpus_table(spark, source_dir, "labels")
    kept = score(docs, train(docs, labels, remainder("doc_id", 5) != 0), output="_toxicity")
    return kept.where("_toxicity < 0.5").drop("_toxicity")
