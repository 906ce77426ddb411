"""Removal of passages that an earlier text already holds.

Texts are cut into short chunks at places that a rolling hash of the last 32
bytes picks, so an insertion shifts no cuts but those next to it. A chunk whose
digest occurred before is a repeat; runs of repeats that are long enough to be
a passage are taken out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.storage import Scratch

# A cut falls before one word in 2 ** CUT_BITS, at least MIN_CHUNK_WORDS after the last.
CUT_BITS = 2
MIN_CHUNK_WORDS = 3
MIN_PASSAGE_WORDS = 15

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: h = 2 h + GEAR[byte], which the last 32 bytes decide.

    Sums over 1, 2, 4, 8, 16 and 32 bytes follow from each other by doubling.
    """
    h = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        h[span:] = h[span:] + (h[:-span] << np.uint32(span))
    return h


def chunk_bounds(data: bytes) -> tuple[list[int], list[int]]:
    """Byte offsets at which chunks begin, with the end of the text last, and the
    number of words before each offset. A text without a word is one chunk."""
    view = np.frombuffer(data, np.uint8)
    space = SPACE[view]
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ahead = int(len(view) > 0 and not space[0])
    picked = np.flatnonzero(rolling_hash(view)[begins - 1] >> np.uint32(32 - CUT_BITS) == 0)
    cuts, last = [], 0
    for word in (picked + ahead).tolist():
        if word - last >= MIN_CHUNK_WORDS:
            cuts.append(word)
            last = word
    at = begins[np.array(cuts, np.int64) - ahead].tolist() if cuts else []
    return [0, *at, len(view)], [0, *cuts, len(begins) + ahead]


def chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, chunk, digest) for each chunk of each text, numbered from 0.

    Digests have 64 bits. A chance collision alone never removes text, since
    a passage needs several repeated chunks in a row.
    """

    @F.pandas_udf("array<long>")
    def digests(texts: pd.Series) -> pd.Series:
        digest, found = xxhash.xxh3_64_intdigest, []
        for text in texts:
            data = text.encode()
            at, _ = chunk_bounds(data)
            found.append(np.array([digest(data[a:b]) for a, b in zip(at, at[1:])], np.uint64).view(np.int64))
        return pd.Series(found)

    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return whole.where(F.col("id").isNotNull() & (F.length("text") > 0)).select(
        "id", F.posexplode(digests("text")).alias("chunk", "digest")
    )


def passages(data: bytes, repeated: list[int], min_words: int = MIN_PASSAGE_WORDS) -> list[tuple[int, int]]:
    """Byte spans of the runs of repeated chunks that hold ``min_words`` words or more."""
    at, words = chunk_bounds(data)
    spans, run = [], []
    for chunk in [*sorted(repeated), -1]:
        if run and chunk != run[-1] + 1:
            if words[run[-1] + 1] - words[run[0]] >= min_words:
                spans.append((at[run[0]], at[run[-1] + 1]))
            run = []
        run.append(chunk)
    return spans


def _without(text: str | None, repeated, min_words: int) -> tuple[str | None, int]:
    if text is None or repeated is None or len(repeated) == 0:
        return text, 0
    data, kept, last, gone = text.encode(), [], 0, 0
    for a, b in passages(data, list(repeated), min_words):
        kept.append(data[last:a])
        gone += len(data[a:b].decode())
        last = b
    return (b"".join([*kept, data[last:]]).decode(), gone) if gone else (text, 0)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed_chars``.

    The first place of a chunk, by id and then position, keeps it; every later
    place gives it up if it is part of a passage of ``min_words`` words or
    more. Cuts fall on word boundaries, up to a few words inside the passage.
    All rows stay: a text that only repeats others becomes empty, NULL stays
    NULL, and rows with a NULL id keep their text. Rows that repeat an id and
    its text count as one text. A ``removed_chars`` column of ``docs`` is
    replaced.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    every = chunks(docs, id_col, text_col)
    place = F.struct("id", "chunk")
    repeated = scratch.write(
        every.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    later = (
        every.join(repeated, "digest")
        .where(place != F.col("first"))
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("chunk").alias("__chunks"))
    )
    columns = [c for c in docs.columns if c != "removed_chars"]

    @F.pandas_udf("text string, removed_chars long")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_without(t, r, min_words) for t, r in zip(texts, repeats)], columns=["text", "removed_chars"]
        )

    joined = docs.select(*columns).join(later, F.col(id_col) == F.col("__id"), "left")
    done = joined.select(*[c for c in columns if c != text_col], cut(F.col(text_col), "__chunks").alias("__cut"))
    return done.select(
        *[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in columns],
        F.col("__cut.removed_chars").alias("removed_chars"),
    )
