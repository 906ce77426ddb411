"""SimHash fingerprints and the groups of texts whose fingerprints nearly agree.

A 64-bit fingerprint is cut into 32 segments of two bits. Its segment bit
counts are a point in a grid, and the Manhattan distance of two points never
exceeds the Hamming distance of the fingerprints. The search joins points that
share grid cells, drops pairs whose Manhattan distance is too large, and
checks the rest bit by bit, so no link is missed and none is false.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import smallest_reachable
from ledgerlens.storage import Scratch

HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Points of one grid cell that a task compares at once; fuller cells are cut into tiles.
TILE_ROWS = 2048
# Cells up to this size are compared by shifting the sorted rows, all cells together.
SHIFTED_ROWS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned SimHash of the lower-cased (A-Z) word shingles, repeats included.

    A text with fewer words is one shingle; a text without words has
    fingerprint 0, and so has NULL.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint is a long with the 64 bits."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fingerprint"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def unary_counts(fingerprint_col: Column) -> Column:
    """The 32 segment bit counts, each written as that many ones in its two bits.

    In this form the Manhattan distance of two points is the number of
    differing bits.
    """
    halves = F.shiftrightunsigned(fingerprint_col, 1)
    some = fingerprint_col.bitwiseOR(halves).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint_col.bitwiseAND(halves).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(some)


def grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """(node, fingerprint, part, cell): every cell in which a point has to be looked for.

    The segments form ``max_distance`` + 3 groups. Points within the distance
    differ in at most ``max_distance`` groups, so they have the same counts in
    three groups at least: one cell for each choice of three groups.
    """
    groups = max_distance + 3
    masks = [sum(3 << (2 * s) for s in range(SEGMENTS) if s * groups // SEGMENTS in chosen) for chosen in combinations(range(groups), 3)]
    counts = unary_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.lit(i).alias("part"), counts.bitwiseAND(F.lit(_signed(m))).alias("cell")) for i, m in enumerate(masks)])
    return points.select("node", "fingerprint", F.inline(cells))


def _spanning_links(bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what is within the distance, one for each point reached."""
    left, links = np.arange(len(bits)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_distance
            reached = left[near].tolist()
            links += [(at, x) for x in reached]
            queue += reached
            left = left[~near]
    return links


def _links_of_cells(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    bits = rows["fingerprint"].to_numpy().view(np.uint64)
    some = (bits | (bits >> np.uint64(1))) & np.uint64(LOW_BITS)
    counts = ((bits & (bits >> np.uint64(1)) & np.uint64(LOW_BITS)) << np.uint64(1)) | some
    keys = rows[["part", "cell", "tile"]].to_numpy()
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, len(rows)])
    group = np.repeat(np.arange(len(first)), sizes)
    small = np.repeat(sizes <= SHIFTED_ROWS, sizes)
    found = []
    for shift in range(1, min(SHIFTED_ROWS, len(rows))):
        at = np.flatnonzero((group[shift:] == group[:-shift]) & small[shift:])
        at = at[np.bitwise_count(counts[at] ^ counts[at + shift]) <= max_distance]
        at = at[np.bitwise_count(bits[at] ^ bits[at + shift]) <= max_distance]
        found.append(np.stack([at, at + shift], axis=1))
    for g in np.flatnonzero(sizes > SHIFTED_ROWS):
        links = _spanning_links(bits[first[g] : first[g] + sizes[g]], max_distance)
        found.append(np.array(links, np.int64).reshape(-1, 2) + first[g])
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})


def near_links(points: DataFrame, scratch: Scratch, max_distance: int = 3) -> DataFrame:
    """Links (a, b) between nodes of different fingerprints that differ in few bits.

    ``points`` has one row (node, fingerprint) for each distinct fingerprint.
    Every pair within the distance is connected by the links returned, though
    a crowded cell gives only the links that connect it. Cells of more than
    ``TILE_ROWS`` points are cut into blocks, and each pair of blocks is a
    tile of its own, so no task holds more than two blocks of a cell.
    """
    cells = grid_cells(points, max_distance)
    full = scratch.write(
        cells.groupBy("part", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > TILE_ROWS)
        .select("part", "cell", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(block, j) * F.col("blocks") + F.greatest(block, j)
    )
    dealt = (
        cells.join(full, ["part", "cell"], "left")
        .select("part", "cell", "node", "fingerprint", F.explode(F.coalesce(tiles, F.array(F.lit(0)))).alias("tile"))
        .repartition("part", "cell", "tile")
        .sortWithinPartitions("part", "cell", "tile")
    )

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            keys = rows[["part", "cell", "tile"]].to_numpy()
            # The last cell may go on in the next batch.
            begins = int(np.argmax((keys == keys[-1]).all(axis=1)))
            rest = rows.iloc[begins:]
            yield _links_of_cells(rows.iloc[:begins], max_distance)
        if rest is not None:
            yield _links_of_cells(rest, max_distance)

    kind = points.schema["node"].dataType.simpleString()
    return dealt.mapInPandas(of_batches, f"a {kind}, b {kind}")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Two texts are linked if their fingerprints differ in ``max_distance`` bits
    or fewer; ``component_id`` is the least id reachable over such links. Equal
    fingerprints stand for one point, so copies cost one row each. Texts
    without words (NULL too) share fingerprint 0 and so one group. A row whose
    id is NULL gets the group of its fingerprint, and NULL if all ids there
    are NULL. Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.write(fingerprints(docs, id_col, text_col, shingle_words))
    points = scratch.write(rows.groupBy("fingerprint").agg(F.min("id").alias("node")))
    links = near_links(points.where(F.col("node").isNotNull()), scratch, max_distance)
    groups = smallest_reachable(links, "near-duplicate-groups")
    named = scratch.write(
        points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
