"""The language model: counts against plain Python, normalised probabilities, held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import log_bilinear

DOCS = "doc_id long, text string"


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def made_up_docs(rng, n):
    """Made-up texts in two invented languages whose words never follow each other."""
    tongues = [[f"{letter}{i}" for i in range(40)] for letter in ("ka", "lo")]
    return [(i, " ".join(rng.choices(tongues[i % 2], k=rng.randint(20, 60)))) for i in range(n)]


@pytest.fixture(scope="module")
def trained(spark):
    return log_bilinear.fit_model(spark.createDataFrame(made_up_docs(random.Random(1), 12_000), DOCS))


def test_counts_and_base_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "LISTED_WORDS", 3)
    texts = ["A b c  a", "a É d e\x0bf", "b b " * 9, None, "", "x" * 5000, "a É d e\x0bf"]
    docs = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], DOCS + ", score int")
    seen = Counter(t for text in texts[1:] for t in tokens(text))
    total, distinct = seen.total(), len(seen)
    expected = sorted(
        (i % 6, len(tokens(t)), sum(w in seen for w in tokens(t)), total,
         round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 6))
        for i, t in enumerate(texts)
    )
    trained = log_bilinear.fit_model(spark.createDataFrame([(0, t) for t in texts[1:]], DOCS))
    rows = log_bilinear.score_texts(docs, trained).collect()
    assert sorted((*r[:4], round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)


def test_long_texts_come_in_pieces():
    text = "Ab c\t" * 50 + "d" * 99
    assert sum(log_bilinear.words_of(text, piece=16), []) == [*text.lower().encode().split(), b"\n"]


def test_probabilities_add_up_to_one(trained):
    model = trained.model
    every = np.arange(log_bilinear.OUTPUTS)
    for far, near in [(0, 0), (3, 5), (800, 2)]:
        first, second = (p[c] for p, c in zip(model.position_scores, (near, far)))
        _, target, bias, _ = log_bilinear.unpacked(model.weights)
        assert np.isclose(np.exp(target @ (first + second) + bias - model.log_sums[near, far]).sum(), 1, atol=1e-4)
        one = model.log_probabilities(np.array([far, near, every[7]]))[2]
        assert np.isclose(one, (target @ (first + second) + bias)[7] - model.log_sums[near, far], atol=1e-4)


def test_words_of_an_output_share_it(spark):
    # Made-up words: all but the 767 most frequent share outputs, some of them unseen in training.
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(300)) for _ in range(40)]
    model = log_bilinear.fit_model(spark.createDataFrame(list(enumerate(texts)), DOCS)).model
    for shape in range(log_bilinear.OWN_OUTPUTS, log_bilinear.OUTPUTS):
        counts = [n for w, n in zip(model.words[log_bilinear.OWN_OUTPUTS:], model.counts[log_bilinear.OWN_OUTPUTS:])
                  if log_bilinear.shape_of(w) == shape]
        assert np.isclose(sum(n + 1 for n in counts) + 1, 10 ** model.share_logs[shape])


def test_held_out_texts_are_likelier_than_by_counts_alone(spark, trained):
    held_out = spark.createDataFrame(made_up_docs(random.Random(9), 60), DOCS)
    total = log_bilinear.score_texts(held_out, trained).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[0] > total[1] + 0.2 * total[2]


def test_empty_tables(spark, trained):
    none = spark.createDataFrame([], DOCS)
    assert log_bilinear.score_texts(none, trained).count() == 0
    row = log_bilinear.score_texts(spark.createDataFrame([(1, "a b")], DOCS), log_bilinear.fit_model(none)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0) and row.score < 0
