"""Language of a text from unigram piece probabilities summed over all segmentations.

Each language has a probability for every piece of one fixed vocabulary. A word
can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them. The language under which the words of a text are
likeliest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
# The least probability of a piece, the same in every language, so that pieces none has learned tell nothing.
SMALLEST = 1e-8
# Words that are scored together hold about this many letters, counting all as long as the longest.
LETTERS_AT_ONCE = 200_000
LETTER_BITS = 21
REMEMBERED = 300_000


def vocabulary_pieces(model_path: str) -> list[str]:
    """Letter pieces of a sentencepiece vocabulary in lower case, without word marks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p and LETTERS.fullmatch(p)})


class PieceLattice:
    """Word probabilities under several piece distributions at once."""

    def __init__(self, pieces: Sequence[str], probabilities: np.ndarray):
        """``probabilities`` has a row for each piece, a last one for an unknown letter, and a column for each language."""
        self.unknown = len(pieces)
        self.logs = np.log(np.maximum(probabilities, SMALLEST))
        # A prefix tree of the pieces: a step leads from one prefix over a letter to the next.
        prefixes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)})
        nodes, ids = {p: i for i, p in enumerate(["", *prefixes])}, {p: i for i, p in enumerate(pieces)}
        steps = np.array([nodes[p[:-1]] << LETTER_BITS | ord(p[-1]) for p in prefixes], np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = np.append(steps[order], np.iinfo(np.int64).max), order + 1
        self.piece = np.array([ids.get(p, -1) for p in nodes], np.int64)

    def edges(self, words: Sequence[str]) -> np.ndarray:
        """(end, word, begin, piece) for every piece that occurs in a word, by end and word.

        All places of all words walk down the prefix tree together.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lengths = np.array([*map(len, words)], np.int64)
        stops = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        begin = end = np.arange(len(letters))
        node, found = np.zeros(len(letters), np.int64), []
        single = np.zeros(len(letters), bool)
        while len(begin):
            step = node << LETTER_BITS | letters[end]
            place = np.searchsorted(self.steps, step)
            there = self.steps[place] == step
            begin, end, node = begin[there], end[there] + 1, self.reached[place[there]]
            piece = self.piece[node]
            whole = piece >= 0
            if not found:
                single[begin[whole]] = True
            found.append((begin[whole], end[whole], piece[whole]))
            inside = end < stops[word[begin]]
            begin, end, node = begin[inside], end[inside], node[inside]
        rest = np.flatnonzero(~single)
        found.append((rest, rest + 1, np.full(len(rest), self.unknown)))
        begin, end, piece = map(np.concatenate, zip(*found))
        word = word[begin]
        first = (stops - lengths)[word]
        order = np.argsort((end - first) * len(words) + word)
        return np.stack([end - first, word, begin - first, piece], axis=1)[order]

    def sums(self, start: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Log of the summed probabilities of all ways from ``start`` to each place of each word.

        ``start`` is [place, word, language], -inf but where the ways begin. ``edges``
        are (place, word, earlier place, piece) in the order in which places are reached.
        Logarithms keep words of any length in range.
        """
        cuts = [0, *(np.flatnonzero(np.diff(edges[:, 0])) + 1).tolist(), len(edges)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            place, word, earlier, piece = edges[a:b].T
            new = np.r_[True, word[1:] != word[:-1]]
            first, group = np.flatnonzero(new), np.cumsum(new) - 1
            ways = start[earlier, word] + self.logs[piece]
            top = np.maximum.reduceat(ways, first)
            start[place[0], word[first]] = top + np.log(np.add.reduceat(np.exp(ways - top[group]), first))
        return start

    def forward(self, words: Sequence[str], edges: np.ndarray) -> np.ndarray:
        """[end, word, language]: over all segmentations of the first ``end`` letters."""
        start = np.full((max(map(len, words), default=0) + 1, len(words), self.logs.shape[1]), -np.inf)
        start[0] = 0
        return self.sums(start, edges)

    def log_likelihood(self, words: Sequence[str]) -> np.ndarray:
        """One row for each word, one column for each language."""
        if not words:
            return np.zeros((0, self.logs.shape[1]))
        return self.forward(words, self.edges(words))[[*map(len, words)], np.arange(len(words))]

    def expected_counts(self, words: Sequence[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used on average over all segmentations (one language)."""
        edges, whole = self.edges(words), ([*map(len, words)], np.arange(len(words)))
        before = self.forward(words, edges)
        after = np.full_like(before, -np.inf)
        after[whole] = 0
        end, word, begin, piece = edges.T
        back = np.lexsort((word, -begin))
        after = self.sums(after, np.stack([begin, word, end, piece], axis=1)[back])
        use = before[begin, word, 0] + self.logs[piece, 0] + after[end, word, 0] - before[whole][word, 0]
        return np.bincount(piece, np.exp(use) * counts[word], self.unknown + 1)


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return LETTERS.findall((text or "").lower())


def by_length(words: Sequence[str]) -> Iterator[slice]:
    """Slices of words in ascending length that are scored together."""
    begin = 0
    for i, word in enumerate(words):
        if i > begin and (i - begin + 1) * len(word) > LETTERS_AT_ONCE:
            yield slice(begin, i)
            begin = i
    if begin < len(words):
        yield slice(begin, len(words))


def fit_languages(
    labelled: DataFrame,
    pieces: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
    rounds: int = 3,
) -> tuple[list[str], np.ndarray]:
    """The languages in code point order, and piece probabilities with a column for each.

    Rows without language or text are left out. A language learns from about
    ``docs_per_language`` documents, picked by a hash of the id, which bounds
    the model's cost whatever the size of the table. Expectation maximisation
    over all segmentations, from equal probabilities.
    """
    usable = labelled.select(
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1e6).alias("draw"),
    ).where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = usable.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") < docs_per_language)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    counts = sample.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        strings, seen = rows["word"].tolist(), rows["count"].to_numpy(np.float64)
        order = np.argsort([*map(len, strings)], kind="stable")
        share = np.full((len(pieces) + 1, 1), 1 / (len(pieces) + 1))
        for _ in range(rounds):
            lattice, used = PieceLattice(pieces, share), np.zeros(len(pieces) + 1)
            for some in by_length([strings[j] for j in order]):
                used += lattice.expected_counts([strings[j] for j in order[some]], seen[order[some]])
            share = (used / used.sum())[:, None]
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "share": [share[:, 0].tolist()]})

    fitted = sorted(counts.groupBy("lang").applyInPandas(fit, "lang string, share array<double>").collect())
    shares = np.array([r.share for r in fitted]).reshape(len(fitted), len(pieces) + 1).T
    # A letter that no piece holds is as likely in every language: it tells nothing.
    shares[-1] = shares[-1].max(initial=SMALLEST)
    return [r.lang for r in fitted], shares


def predict_language(text: Column, pieces: Sequence[str], languages: Sequence[str], probabilities: np.ndarray) -> Column:
    """A struct for each text: ``lang_pred`` and ``score``, its probability among the languages.

    The whole text counts. Texts without a letter, and NULL, are ``und`` with
    score 0, and so is every text if no language was learned. Of equally
    likely languages the first in code point order is taken.
    """
    memory: dict = {}

    def scores(texts: list[str | None]) -> Iterator[np.ndarray | None]:
        if not memory:
            memory.update(lattice=PieceLattice(pieces, probabilities), rows={}, table=np.zeros((0, len(languages))))
        for some in slices([t or "" for t in texts]):
            cut = [words_of(t) for t in some]
            rows = memory["rows"]
            new = list(set(chain.from_iterable(cut)).difference(rows))
            if len(rows) + len(new) > REMEMBERED:
                rows, new = {}, list(set(chain.from_iterable(cut)))
                memory.update(rows=rows, table=np.zeros((0, len(languages))))
            new.sort(key=len)
            parts = [memory["lattice"].log_likelihood(new[part]) for part in by_length(new)]
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            table = memory["table"] = np.concatenate([memory["table"], *parts])
            for words in cut:
                yield table[[*map(rows.__getitem__, words)]].sum(axis=0) if words else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for total in scores(texts.tolist()) if languages else [None] * len(texts):
            if total is None:
                found.append((UNKNOWN, 0.0))
            else:
                best = int(np.argmax(total))
                found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
