"""Byte-level BPE encoding and decoding, with merges found by a segment tree.

The ranks of all adjacent pairs of a word are the leaves of a tree whose root
is the leftmost pair of the lowest rank. A merge changes three leaves and the
paths above them, so a word of n bytes takes O(n log n) steps, however long.
Words of similar length are merged side by side, one row of an array each.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerlens.llm.batches import slices

# How byte-level tokenizers split text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space after a non-space always begins a new word, whatever stands around it.
UNCERTAIN_SPACE = regex.compile(r"\s |^ ")
UNIT = regex.compile(r"(?<=\S)(?= )")
# Words a Python worker remembers; the memory is emptied when it is full.
REMEMBERED = 300_000
# Bytes of words that are merged side by side; their trees take some forty times as much memory.
MERGED_BYTES = 1_000_000
NO_PAIR = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary file (JSON).

    Gives the ids that the file describes without its truncation and padding;
    special tokens found in a text are single ids, and decoding writes them
    out. Bytes that are no valid UTF-8 decode to replacement characters.
    """

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        self.byte_ids = np.zeros(256, np.int32)
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = vocab[symbol]
        self.none = max(vocab.values()) + 1  # stands where a word has no symbol
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([self._pair(vocab[a], vocab[b]) for a, b in merges], np.int64)
        self.pairs, self.rank_of = np.unique(pairs, return_index=True)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        by_length = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _pair(self, left, right):
        return left * (self.none + 1) + right

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position of each pair, so the smallest is also the leftmost."""
        pair = self._pair(left.astype(np.int64), right)
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.rank_of[found] * width + at, NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, four bytes each: the lowest-ranked pair merges first, the leftmost of equals."""
        done = [b""] * len(words)
        widths: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            widths.setdefault(1 << len(word).bit_length(), []).append(i)
        tiles = (
            (width, rows[i : i + step])
            for width, rows in widths.items()
            for step in [max(1, MERGED_BYTES // width)]
            for i in range(0, len(rows), step)
        )
        for width, chosen in tiles:
            ids = self._merge_rows([words[i] for i in chosen], width)
            kept = ids != self.none
            flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
            for i, a, b in zip(chosen, [0, *ends], ends):
                done[i] = flat[a:b]
        return done

    def _merge_rows(self, words: list[bytes], width: int) -> np.ndarray:
        """One row of ids for each word of under ``width`` bytes; ``none`` where nothing is left."""
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        position = np.arange(width)
        ids = np.where(position < np.array([[len(w)] for w in words]), self.byte_ids[data], self.none)
        after = np.tile(position + 1, (len(words), 1))
        ahead = np.tile(position - 1, (len(words), 1))
        tree = np.full((len(words), 2 * width), NO_PAIR)
        tree[:, width:-1] = self._leaf(ids[:, :-1], ids[:, 1:], position[:-1], width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            root = tree[row, 1]
            at = root % width
            gone = after[row, at]
            # The last place of a row is never used by a word: it stands for "nothing there".
            right, left = after[row, gone] % width, ahead[row, at] % width
            ids[row, at] = symbol = self.merged[root // width]
            ids[row, gone] = self.none
            after[row, at] = right
            ahead[row, right] = at
            for leaf, value in (
                (gone, NO_PAIR),
                (at, self._leaf(symbol, ids[row, right], at, width)),
                (left, self._leaf(ids[row, left], symbol, left, width)),
            ):
                node = leaf + width
                tree[row, node] = value
                while node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] != NO_PAIR]
        return ids

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of text units that have not been seen yet."""
        split = {unit: WORD.findall(unit) for unit in units}
        new = list(set(chain.from_iterable(split.values())).difference(self.words))
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, list(set(chain.from_iterable(split.values())))
        self.words.update(zip(new, self.merge([w.encode() for w in new])))
        for unit, words in split.items():
            self.units[unit] = b"".join(map(self.words.__getitem__, words))

    def _units(self, text: str) -> list[str]:
        """The text cut before every space that surely begins a word."""
        if "\0" in text or UNCERTAIN_SPACE.search(text):
            return UNIT.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text, a slice of the texts at a time so that memory stays bounded."""
        for some in slices(texts):
            if self.split_special and any(map(self.split_special.search, some)):
                parts = [self.split_special.split(text) for text in some]
            else:
                parts = [[text] for text in some]
            # Odd parts are special tokens, even parts the text between them.
            cut = [[[part] if i % 2 else self._units(part) for i, part in enumerate(text)] for text in parts]
            cut = [text[0] if len(text) == 1 else list(chain.from_iterable(text)) for text in cut]
            new = set(chain.from_iterable(cut)).difference(self.units)
            if len(self.units) + len(new) > REMEMBERED:
                self.units = {}
                new = set(chain.from_iterable(cut))
            self._learn(new.difference(self.special))
            self.units.update((token, np.int32(i).tobytes()) for token, i in self.special.items())
            for units in cut:
                yield np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(vocabulary_json: str) -> BytePairCodec:
    """One codec per vocabulary and Python worker."""
    return BytePairCodec(vocabulary_json)


def decoded_text(ids: Column, vocabulary_json: str) -> Column:
    """The text that an array of ids stands for (NULL: NULL)."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(codec(vocabulary_json).decode, na_action="ignore")

    return decode(ids)


def tokenize_documents(docs: DataFrame, vocabulary_json: str, text_col: str = "text") -> DataFrame:
    """Each row with its token ids in place of its text (NULL: empty).

    Adds ``ids``, ``n_tokens`` and ``decodes_to_text``, whether the ids decode
    to the text again. Ids leave a task in slices of some million characters,
    so its memory does not grow with the texts of an Arrow batch. Columns of
    these three names are replaced.
    """
    added = ["ids", "n_tokens", "decodes_to_text"]
    kept = [c for c in docs.columns if c not in (text_col, *added)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary_json)
        for batch in batches:
            begin, texts = 0, batch.column(len(kept)).to_pylist()
            for some in slices(texts):
                ids = list(bpe.encode(some))
                lengths = np.array([*map(len, ids)], np.int32)
                whole = pa.array([bpe.decode(i) == text for i, text in zip(ids, some)])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), np.concatenate(ids))
                rest = batch.slice(begin, len(some)).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*rest, lists, pa.array(lengths), whole], names=[*kept, *added])
                begin += len(some)

    rows = docs.select(*kept, F.coalesce(text_col, F.lit("")).alias(text_col))
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("n_tokens", "integer").add("decodes_to_text", "boolean")
    return rows.mapInArrow(of_batches, schema)


def token_digests(text: Column, vocabulary_json: str) -> Column:
    """A struct for each text (NULL: empty): ``n_tokens``, ``ids_sha256`` of the decimal ids
    joined by commas, and ``decoded_sha256`` of the text decoded from the ids.

    Only digests leave the Python workers, so the ids of long texts are never
    held for a whole batch.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = codec(vocabulary_json), []
        for ids in bpe.encode(texts.tolist()):
            joined = ",".join(map(str, ids.tolist())).encode()
            decoded = bpe.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.coalesce(text, F.lit("")))
