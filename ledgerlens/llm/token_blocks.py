"""Token ids in a compact binary format, and back.

Ids are written in blocks. A block stores its minimum, the differences to it
in as many bits as a percentile of them needs, and the few wider ones in an
exception list. An index of block offsets stands before the blocks, so any
stretch of ids can be read alone.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices

BLOCK_IDS = 4096
PACKED_PERCENTILE = 95
SEGMENT_IDS = 1_000_000
# Texts of about so many characters are tokenized together.
SLICE_CHARS = 20_000_000
MARKS = ".,;:!?"
HEADER, BLOCK = struct.Struct("<4sQI"), struct.Struct("<IHBH")
MAGIC = b"PFB1"


def pack_block(ids: np.ndarray) -> bytes:
    """Header (minimum, count, bits, exceptions), packed differences, exception places and values."""
    base = int(ids.min())
    over = ids - np.uint32(base)
    width = int(np.percentile(over, PACKED_PERCENTILE, method="higher")).bit_length()
    odd = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = (over[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    head = BLOCK.pack(base, len(ids), width, len(odd))
    return head + np.packbits(bits).tobytes() + odd.astype("<u2").tobytes() + over[odd].astype("<u4").tobytes()


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    base, n, width, odd = BLOCK.unpack_from(data, at)
    at += BLOCK.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits
    over = np.packbits(padded, axis=1, bitorder="little").view("<u4")[:, 0].copy()
    places = np.frombuffer(data, "<u2", odd, at + size)
    over[places] = np.frombuffer(data, "<u4", odd, at + size + 2 * odd)
    return over + np.uint32(base)


def pack(ids: np.ndarray) -> bytes:
    """A segment: magic, number of ids and blocks, offset of each block, blocks."""
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8") if blocks else np.zeros(0, "<u8")
    return HEADER.pack(MAGIC, len(ids), len(blocks)) + starts.tobytes() + b"".join(blocks)


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are read."""
    magic, n, blocks = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(segment, "<u8", blocks, HEADER.size)
    first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
    body = HEADER.size + 8 * blocks
    ids = np.concatenate([unpack_block(segment, body + int(index[b])) for b in range(first, last + 1)])
    return ids[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


class WordTokenizer:
    """The tokenizers library, called once for each distinct word of many texts.

    For vocabularies that drop white space, lower-case the text and part
    letters from punctuation: the ids of a text are then the ids of its words
    in a row, and those of a word the ids of its lower-case letters and of the
    marks behind them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        # For letters that are in normal form already, the steps before the merges are left out.
        self.normal = Tokenizer(self.whole.model)
        lines, plain_bytes = pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.normal.pre_tokenizer = pre_tokenizers.Sequence([lines, plain_bytes])
        (self.line_end,) = self.normal.encode("\n", add_special_tokens=False).ids

    def _of_letters(self, letters: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings in a row and the number of each one's; they are tokenized as lines of one text."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(letters), 10_000):
            part = letters[i : i + 10_000]
            (found,) = self.normal.encode_batch_fast(["\n".join([*part, ""])], add_special_tokens=False)
            found = np.array(found.ids, np.uint32)
            within = found != self.line_end
            ids.append(found[within])
            sizes.append(np.diff(np.flatnonzero(~within), prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(sizes)

    def _of_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings in a row and the number of each one's, by every step of the vocabulary."""
        ids, sizes = array("I"), []
        for i in range(0, len(strings), 10_000):
            for found in self.whole.encode_batch_fast(strings[i : i + 10_000], add_special_tokens=False):
                sizes.append(len(found.ids))
                ids.extend(found.ids)
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number of each one's."""
        core = pc.ascii_rtrim(words, characters=MARKS)
        other = pc.invert(pc.ascii_is_alpha(core))
        lowered = pa.array([*map(plain_letters, core.filter(other).to_pylist())], core.type)
        letters = pc.replace_with_mask(pc.ascii_lower(core), other, lowered)
        # What follows the letters; all of a word that has to pass every step.
        marked = pc.or_(pc.is_null(letters), pc.not_equal(core, words))
        known = pc.if_else(pc.is_valid(letters), core, "")
        rest = [word[len(core) :] for word, core in zip(words.filter(marked).to_pylist(), known.filter(marked).to_pylist())]
        behind = pc.replace_with_mask(pa.repeat(pa.scalar("", words.type), len(words)), marked, pa.array(rest, words.type))
        letters, behind = pc.fill_null(letters, "").dictionary_encode(), behind.dictionary_encode()
        front, front_sizes = self._of_letters(letters.dictionary.to_pylist())
        back, back_sizes = self._of_strings(behind.dictionary.to_pylist())
        parts = np.stack([letters.indices.to_numpy(), behind.indices.to_numpy() + len(front_sizes)], axis=1)
        sizes = np.concatenate([front_sizes, back_sizes])
        return joined(np.concatenate([front, back]), np.cumsum(sizes) - sizes, sizes, parts.ravel()), sizes[parts].sum(axis=1)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        for some in slices(texts, SLICE_CHARS):
            cut = pc.ascii_split_whitespace(pa.array(some, pa.large_string()))
            words, ends = cut.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(cut).to_numpy()).tolist()
            ids, sizes = self._of_words(words.dictionary)
            starts, places = np.cumsum(sizes) - sizes, words.indices.to_numpy()
            for a, b in zip([0, *ends], ends):
                yield joined(ids, starts, sizes, places[a:b]).astype("<u4").tobytes()


def plain_letters(core: str) -> str | None:
    """Lower-case letters that need no other step, or None."""
    low = core.lower()
    # The capital sigma has two small forms, which depend on its place.
    return low if low.isalpha() and "\u03a3" not in core and is_normalized("NFC", core) else None


def joined(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that ``places`` names, one behind the other."""
    size = sizes[places]
    ends = np.cumsum(size)
    return ids[np.repeat(starts[places] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer per vocabulary and Python worker."""
    return WordTokenizer(tokenizer_json)


SEGMENTS = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("segment", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids below ``path`` in ascending id order.

    Each range of document ids is a shard, written by one task as rows of
    whole segments: shard, ids of the shard before the segment, number of ids,
    the documents with their lengths, and the packed segment. Spark's own
    commit makes a repeated task harmless. NULL texts count as empty; rows
    with a NULL id come first; of rows with equal ids any may come first.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = tokenizer(tokenizer_json), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        start, size, ids, parts = 0, 0, [], []

        def segment() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in parts]
            packed = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "start": start, "n_ids": size, "doc_ids": ids, "lengths": lengths, "segment": packed}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENTS)

        for batch in batches:
            found = words.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, text_ids in zip(batch.column("id").to_pylist(), found):
                ids.append(doc_id)
                parts.append(text_ids + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    start, size, ids, parts = start + size, 0, [], []
        if ids:
            yield segment()

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    kinds = "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, segment binary"
    ordered.mapInArrow(of_batches, kinds).write.parquet(path)


def read_token_documents(spark, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files below ``path``.

    ``start`` is the number of ids of all documents before it, ``ids_crc32``
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()  # one row per written shard
    before, bases = 0, []
    for row in sorted(shards):
        bases.append((row.shard, before))
        before += row.n
    based = segments.join(F.broadcast(spark.createDataFrame(bases, "shard int, base long")), "shard")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(one["segment"]).astype("<u4").tobytes()
                ends = np.cumsum([0, *one["lengths"]])
                at = (4 * ends).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(one["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + one["start"], pa.int64()),
                        pa.array(one["lengths"], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    plain = based.select((F.col("start") + F.col("base")).alias("start"), "doc_ids", "lengths", "segment")
    return plain.mapInArrow(of_batches, "doc_id long, start long, n_tokens long, ids_crc32 long")
