"""Quality rules: word repetition, and distance from what a language usually looks like.

A text is compared with each language's reference by the shares of character
classes and of common words. The Jensen-Shannon distance to the nearest
reference must stay small; lists, symbol noise and shouting are far from all.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.storage import Scratch

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Histograms of fewer entries say too little and are not compared.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 50
MAX_CHAR_DISTANCE = 0.12
MAX_WORD_DISTANCE = 0.45

# Frequent short words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on with as by be at this are from or an a "
    "der die und das den von zu mit sich des auf für ist im nicht ein eine als auch "
    "le la les et des en un une du que est pour qui dans par sur au plus "
    "el los las y que del se por con una su para como al lo no es"
)
# Digits count with the small letters: numbers, dates and codes are normal in good prose.
CHARACTER_CLASSES = ("plain", "upper", "space", "mark", "symbol", "other")


def class_table() -> np.ndarray:
    """Class of each character below U+10000: an index into CHARACTER_CLASSES."""
    table = np.full(1 << 16, CHARACTER_CLASSES.index("other"), np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalnum():
            kind = "upper" if char.isupper() else "plain"
        elif char.isspace():
            kind = "space"
        elif char in SYMBOLS:
            kind = "symbol"
        elif code < 0x2100 and char.isprintable():
            kind = "mark"
        else:
            continue
        table[code] = CHARACTER_CLASSES.index(kind)
    return table


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words which the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    inside = np.zeros(len(words) + 3, np.int64)
    at = np.flatnonzero(np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1)
    inside[at] += 1
    inside[at + 3] -= 1
    return int((inside.cumsum() > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(lines) - len(set(lines))


def measures(text: Column, common_words: str = COMMON_WORDS) -> Column:
    """A struct for each text (NULL: empty): base counts and the two histograms.

    Words are separated by ASCII white space. ``classes`` counts characters by
    class, ``common`` the common words, in the order given, then all others.
    """
    places = {w: i for i, w in enumerate(dict.fromkeys(common_words.split()))}
    marks = str.maketrans(dict.fromkeys(".,;:!?", " "))

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " classes array<long>, common array<long>"
    )
    def measure(texts: pd.Series) -> pd.DataFrame:
        table, rows = class_table(), []
        for text in texts:
            data = text.encode()
            words = data.split()
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            classes = np.bincount(table[np.minimum(codes, 0xFFFF)], minlength=len(CHARACTER_CLASSES))
            common = np.zeros(len(places) + 1, np.int64)
            plain = text.lower().translate(marks).split()
            for i in filter(None.__ne__, map(places.get, plain)):
                common[i] += 1
            common[-1] = len(plain) - common.sum()
            space = sum(map(text.count, " \t\n\v\f\r"))
            rows.append(
                (
                    len(words),
                    len(text) - space,
                    int(classes[CHARACTER_CLASSES.index("symbol")]),
                    duplicate_lines(text),
                    repeated_words(words),
                    classes.tolist(),
                    common.tolist(),
                )
            )
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"]
        return pd.DataFrame(rows, columns=names)

    return measure(F.coalesce(text, F.lit("")))


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from one distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / (reference.sum() or 1), p.shape)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def rate_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_char_distance: float = MAX_CHAR_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """(id, counts, base_failed, char_distance, word_distance, kept) for every row.

    The references follow all texts of a language that have 50 words or more:
    the median share of each character class, which noisy texts do not move,
    and the shares of the common words in all words. A text fails the base rules if it has under
    50 words or more than half of them in repeated windows. It is kept if it
    passes them and its distances from the nearest reference are not above the
    limits; a histogram with too few entries, or a table in which no row names
    a language, gives distance NULL and decides nothing. NULL texts are empty.
    """
    scratch = Scratch(docs.sparkSession, "quality-divergence")
    measured = scratch.write(
        docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), measures(F.col(text_col)).alias("m")).select(
            "id", "lang", "m.*"
        )
    )

    def shares(name: str, size: int) -> Column:
        total = F.aggregate(name, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.array(*[F.percentile_approx(F.get(name, F.lit(i)) / total, 0.5, 1000) for i in range(size)]).alias(name)

    def sums(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)]).alias(name)

    n_common = len(dict.fromkeys(COMMON_WORDS.split())) + 1
    per_language = measured.where("lang is not null").where(F.col("n_words") >= MIN_WORDS).groupBy("lang")
    usual = per_language.agg(shares("classes", len(CHARACTER_CLASSES)), sums("common", n_common)).collect()
    references = {name: [np.array(row[name], np.float64) for row in usual] for name in ("classes", "common")}

    def nearest(name: str, least: int):
        @F.pandas_udf("double")
        def distance(histograms: pd.Series) -> pd.Series:
            counts = np.array(histograms.tolist(), np.float64)
            far = np.min([js_distance(counts, reference) for reference in references[name]], axis=0)
            return pd.Series(far).where(counts.sum(axis=1) >= least, None)

        return distance(name) if usual else F.lit(None).cast("double")

    far = measured.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
            "char_distance": nearest("classes", MIN_CHARS_COMPARED),
            "word_distance": nearest("common", MIN_WORDS_COMPARED),
        }
    )
    near = (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return far.withColumn("kept", ~F.col("base_failed") & near).select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "char_distance",
        "word_distance",
        "kept",
    )
