"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe,
    language_id,
    license_digests,
    quality_divergence,
    simhash_links,
    source_mixing,
    substring_dedup,
    syncmers,
    token_blocks,
)
from ledgerlens.llm.batches import read_vocabulary
from ledgerlens.llm.chat_template import ChatTemplate, format_conversations, read_back, read_turns
from ledgerlens.storage import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOICES = {"en": "the cat and a dog of this house", "de": "der hund und die katze im haus", "fr": "le chien et la maison des chats"}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_text(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    return " ".join(rng.choice(words) + str(rng.randint(0, 999)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: NULLs, no words, copies, one long word, repeated rows."""
    rng = random.Random(5)
    texts = [None, "", "  \n ", "!!", "a", "x" * 5000, made_up_text(rng, 3000), "\u00e9t\u00e9 \U0001f600 \u4e2d\u6587 \x00", "<|endoftext|> b"]
    texts += [made_up_text(rng, 120)] * 4 + [made_up_text(rng, n) for n in (2, 5, 40, 80)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], DOCS)


def brute_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_brute_force():
    rng = random.Random(1)
    for text in [None, "", " \n", "A b", "a B c", "\u00c9 X", *(made_up_text(rng, n) for n in (3, 4, 50, 300))]:
        assert simhash_links.fingerprint(text) == brute_simhash(text)


def groups_of(prints, distance):
    label = dict(enumerate(range(len(prints))))
    moved = True
    while moved:
        moved = False
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
    return label


@pytest.mark.parametrize("tile_rows", [2048, 8])
def test_links_connect_what_is_near(spark, monkeypatch, tile_rows):
    """A dense ball, pairs at every distance and lone points; small tiles cut the crowded cells."""
    monkeypatch.setattr(simhash_links, "TILE_ROWS", tile_rows)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ (1 << a) ^ (1 << b) for a, b in combinations(range(0, 24, 2), 2)}
    for _ in range(60):
        one = rng.getrandbits(64)
        prints |= {one, one ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))}
    prints = list(prints)
    rng.shuffle(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    points = spark.createDataFrame(signed, "node long, fingerprint long")
    links = simhash_links.near_links(points, Scratch(spark, "test"), 3).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 3 for r in links)
    found = dict(enumerate(range(len(prints))))
    for _ in prints:
        for r in links:
            found[r.a] = found[r.b] = min(found[r.a], found[r.b])
    assert found == groups_of(prints, 3)


def test_near_duplicate_groups_on_odd_rows(odd_docs):
    got = simhash_links.near_duplicate_groups(odd_docs).collect()
    rows = odd_docs.collect()
    assert len(got) == len(rows)
    label = groups_of([brute_simhash(r.text) for r in rows], 3)
    ids = [r.doc_id for r in rows]
    want = {ids[i]: min(ids[j] for j in label if label[j] == label[i]) for i in label}
    assert {r.doc_id: r.component_id for r in got} == want


def test_rolling_hash_is_the_recurrence():
    data = bytes(random.Random(3).randbytes(300))
    h, want = 0, []
    for b in data:
        h = (2 * h + int(substring_dedup.GEAR[b])) % (1 << 32)
        want.append(h)
    assert substring_dedup.rolling_hash(np.frombuffer(data, np.uint8)).tolist() == want


def test_repeated_passages_go_and_clean_text_stays(spark):
    rng = random.Random(4)
    passage = made_up_text(rng, 60)
    clean = [made_up_text(rng, 200) for _ in range(20)]
    mixed = [f"{made_up_text(rng, 50)} {passage} {made_up_text(rng, rng.randint(0, 50))}" for _ in range(10)]
    rows = [(i, t, None, "x", 7) for i, t in enumerate([*clean, *mixed, None, "", clean[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, removed_chars string, n_chars long")
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == t and got[i].removed_chars == 0 for i, t in enumerate([*clean, mixed[0]]))
    for i in range(21, 30):
        assert len(rows[i][1]) - len(got[i].text) == got[i].removed_chars > 0.5 * len(passage)
        assert got[i].text.split()[:40] == rows[i][1].split()[:40]
    assert got[30].text is None and got[31].text == "" and got[32].text == ""


def test_passage_cuts_survive_insertions():
    text = made_up_text(random.Random(6), 400).encode()
    shifted = b"some new words stand here " + text
    cuts = [{t[a : a + 30] for a in substring_dedup.chunk_bounds(t)[0][1:-1]} for t in (text, shifted)]
    assert len(cuts[0] & cuts[1]) > 0.9 * len(cuts[0])


def test_language_of_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(VOICES[l].split(), k=12)), l, "s", 0) for i, l in enumerate(rng.choices([*VOICES], k=300))]
    docs = spark.createDataFrame(rows, DOCS)
    pieces = language_id.vocabulary_pieces(vocabulary("piece_bpe_32k.model"))
    languages, shares = language_id.fit_languages(docs.where("doc_id < 200"), pieces)
    assert languages == ["de", "en", "fr"]
    odd = spark.createDataFrame([(1000, None, None, None, None), (1001, "12 !", None, None, None), (1002, "the" * 90, None, None, None)], DOCS)
    # A made-up sentence of each language before 5,000 letters that no language has learned.
    unlearned = [(1003 + i, f"{VOICES[l]} {chr(0x10D0) * 5000}", None, None, None) for i, l in enumerate(languages)]
    odd = odd.union(spark.createDataFrame(unlearned, DOCS))
    found = language_id.predict_language(F.col("text"), pieces, languages, shares)
    got = {r.doc_id: r.f for r in docs.unionByName(odd).select("doc_id", found.alias("f")).collect()}
    held_out = rows[200:]
    assert sum(got[r[0]].lang_pred == r[2] for r in held_out) >= 0.95 * len(held_out)
    assert got[1000].lang_pred == got[1001].lang_pred == "und"
    assert [got[1003 + i].lang_pred for i in range(3)] == languages
    assert all(0 <= r.score <= 1 for r in got.values())


def test_forward_sums_all_segmentations():
    pieces, share = ["a", "ab", "b", "ba"], np.array([[0.3], [0.2], [0.1], [0.3], [0.1]])
    lattice = language_id.PieceLattice(pieces, share)

    def total(word):
        if not word:
            return 1.0
        return sum(
            share[pieces.index(word[:n]) if word[:n] in pieces else -1, 0] * total(word[n:])
            for n in (1, 2)
            if word[:n] in pieces and len(word) >= n or n == 1
        )

    words = ["a", "ab", "aba", "babab", "axb", "x"]
    assert np.allclose(np.exp(lattice.log_likelihood(words))[:, 0], [total(w) for w in words])


def test_quality_counts_and_verdict(spark):
    rng = random.Random(8)
    prose = [" ".join(rng.choices("the of and to in house garden river walks slowly under green trees is".split(), k=90)) + "." for _ in range(30)]
    noise = " ".join(f"{w}###" for w in made_up_text(rng, 90).split())
    again = "one two three " * 40
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([*prose, noise, again, None, "a\nb\na\n\n", "w " * 49])]
    got = {r.doc_id: r for r in quality_divergence.rate_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].kept for i in range(30))
    assert not any(got[i].kept for i in range(30, 35))
    assert (got[30].n_symbols, got[30].base_failed) == (270, False)
    assert (got[31].n_repeat_words, got[31].n_words) == (120, 120)
    assert (got[32].n_words, got[33].n_dup_lines, got[33].word_chars) == (0, 1, 3)


def chained_hash(values) -> int:
    """Signed XXH64 of whole numbers, each seeded with the hash of those before it."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest((v % 2**64).to_bytes(8, "little"), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def brute_anchors(text, k, s):
    """Every anchor with its place, straight from the definition of closed syncmers."""
    hashes = [xxhash.xxh64_intdigest(w, 42) for w in (text or "").encode().split()]
    if len(hashes) < k:
        return [chained_hash(hashes) % 2**32] if hashes else []
    found = []
    for i in range(len(hashes) - k + 1):
        inner = [chained_hash(hashes[j : j + s]) for j in range(i, i + k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append((i << 32) + chained_hash([inner[0], inner[-1]]) % 2**32)
    return found


@pytest.mark.parametrize("k, s", [(4, 2), (7, 4)])
def test_fingerprints_match_brute_force(spark, k, s):
    """Made-up texts of few distinct words, so that hashes tie; with odd and repeated rows."""
    rng = random.Random(11)
    texts = [" ".join(rng.choice(("a", "b", "é", "word")) for _ in range(n)) for n in (1, 3, 4, 5, 8, 40, 3000)]
    texts += [None, "", " \t\n", "a a a a a a a a", "\u00a0 no\u00a0break x y z", texts[5], texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.f for r in docs.select("id", syncmers.fingerprint(F.col("text"), k, s).alias("f")).collect()}
    assert got == {i: brute_anchors(text, k, s) for i, text in enumerate(texts)}
    assert docs.limit(0).select(syncmers.fingerprint(F.col("text"), k, s)).isEmpty()


def test_syncmers_are_free_of_context(spark):
    rng = random.Random(9)
    text = made_up_text(rng, 60)
    rows = [(0, text), (1, f"{made_up_text(rng, 30)} {text} tail"), (2, None), (3, "a b"), (4, f" {text}\n"), (5, made_up_text(rng, 60))]
    docs = spark.createDataFrame(rows, "id long, text string")
    a = {r.id: r.a for r in docs.select("id", syncmers.anchors(F.col("text")).alias("a")).collect()}
    assert set(a[0]) <= set(a[1]) and 0.4 * 57 < len(a[0]) < 0.95 * 57
    assert a[2] == [] and len(a[3]) == 1 and a[4] == a[0]
    prints = docs.select("id", syncmers.fingerprint(F.col("text")).alias("f"))
    one = prints.where("id = 0").select(F.col("f").alias("g"))
    near = {r.id: r.n for r in prints.crossJoin(one).select("id", syncmers.likeness(F.col("f"), F.col("g")).alias("n")).collect()}
    assert near[0] == near[4] == 1 and near[1] > 0.5 and near[2] == near[3] == near[5] == 0


def test_long_texts_are_compared_whole(spark):
    rng = random.Random(12)
    words = made_up_text(rng, 4000).split()
    text, passage = " ".join(words), " ".join(words[1000:1100])
    changed = " ".join([*words[:2000], "other", *words[2001:]])
    moved = f"{made_up_text(rng, 2900)} {passage} {made_up_text(rng, 1000)}"
    shuffled = " ".join(rng.sample([" ".join(words[i : i + 5]) for i in range(0, 4000, 5)], 800))
    rows = [(0, text), (1, changed), (2, moved), (3, shuffled), (4, f"{text} {text}")]
    prints = spark.createDataFrame(rows, "id long, text string").select("id", syncmers.fingerprint(F.col("text")).alias("f"))
    one = prints.where("id = 0").select(F.col("f").alias("g"))
    got = {r.id: r for r in prints.crossJoin(one).select("*", syncmers.likeness(F.col("f"), F.col("g")).alias("n")).collect()}
    places = [x >> 32 for x in got[0].f]
    assert places == sorted(set(places)) and len(places) > 2000 and places[-1] > 3990
    assert got[1].f != got[0].f and 0.99 < got[1].n < 1
    shared = {x & syncmers.LOW for x in got[2].f} & {x & syncmers.LOW for x in got[0].f}
    assert len(shared) > 45 and got[2].n == pytest.approx((len(shared) - 1) / (len(got[2].f) + len(got[0].f) - len(shared) + 1))
    assert got[3].n < 0.2 and got[4].n == pytest.approx(0.5, abs=0.01)


def test_mix_meets_targets(spark):
    rng = random.Random(10)
    rows = [(i, made_up_text(rng, rng.randint(0, 60)), None, rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (-1, None, None, "d", 0)], DOCS)
    got = source_mixing.mix_sources(docs).collect()
    sizes, taken, targets = {}, {}, {}
    by_id = {r[0]: r for r in rows}
    for r in got:
        source = by_id[r.doc_id][3] if r.doc_id >= 0 else "d"
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 60 and targets[s] <= 2 * sizes[s]
    again = {r.doc_id: r.taken for r in source_mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_route_uses_shared_patterns_where_needed():
    # Source 0 can only be filled from the shared pattern; source 1 has its own.
    assert source_mixing.route([10, 10], [[0, 1], [1]], [10, 10], 2) == [10, 10]
    assert source_mixing.route([10, 10], [[0, 1], [1]], [15, 5], 2) == [15, 5]
    assert source_mixing.capped_targets([10, 100, 0], [3, 1, 2], 60, 2) == [20, 40, 0]


def test_mix_of_overlapping_sources(spark):
    rows = [(i, "w " * 10, ["a", "b"] if i % 2 else ["a"]) for i in range(200)]
    got = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source array<string>"), (1,), 1.0, 2).collect()
    assert sum(r.taken for r in got) == 2000


@pytest.mark.parametrize("ids", [[], [5], [2**32 - 1, 0], [7] * 5000, [1] * 4095 + [2**31], list(range(20000))])
def test_token_segments_round_trip(ids):
    data = np.array(ids, "<u4")
    packed = token_blocks.pack(data)
    assert token_blocks.unpack(packed).tolist() == ids
    assert token_blocks.unpack(packed, 1, 4500).tolist() == ids[1:4500]


def test_token_files_equal_the_library(spark, odd_docs, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(Scratch(spark, "test")._folder, "tokens")
    text = read_vocabulary(vocabulary("word_bpe_49k.json"))
    docs = odd_docs.dropDuplicates(["doc_id"])
    token_blocks.write_token_files(docs, path, text, 1)
    plain, start, want = Tokenizer.from_str(text), 0, {}
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want[r.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = token_blocks.read_token_documents(spark, path).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want


def random_texts(n):
    rng = random.Random(11)
    alphabet = " \n\tab'st\u00e9T1., <|>\u3000\ud55c\u03a3\u0130\u0345\x85\x1c\x00"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_codecs_equal_the_library_on_random_texts():
    from tokenizers import Tokenizer

    texts = [*random_texts(3000), "a" * 3000, "<|endoftext|>x", "I'll don't 's"]
    text = read_vocabulary(vocabulary("byte_bpe_50k.json"))
    library, own = Tokenizer.from_str(text), byte_bpe.BytePairCodec(text)
    ids = list(own.encode(texts))
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in ids] == want
    assert [own.decode(i) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in want]
    text = read_vocabulary(vocabulary("word_bpe_49k.json"))
    library, own = Tokenizer.from_str(text), token_blocks.WordTokenizer(text)
    got = [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_reach_the_library_together():
    from tokenizers import Tokenizer

    # Made-up words, more than one call takes, some in capitals, with accents or marks.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh\u00e9", k=7)) for _ in range(25_000)]
    texts = [" ".join(w.title() + "?!" if i % 3 else w for i, w in enumerate(words[at : at + 100])) for at in range(0, len(words), 100)]
    text = read_vocabulary(vocabulary("word_bpe_49k.json"))
    library, own = Tokenizer.from_str(text), token_blocks.WordTokenizer(text)
    normal, passed = own.normal, []

    class Counted:
        def encode_batch_fast(self, strings, **options):
            passed.append(len(strings))
            return normal.encode_batch_fast(strings, **options)

    own.normal = Counted()
    got = [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert 1 < sum(passed) < 10


def test_licence_variants_match(spark):
    known = license_digests.known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT")
    # Made-up variants of a licence text and a text that differs in one word.
    variant = "Copyright (c) 2019 Someone Else\n\n" + mit.upper().replace("SUBLICENSE", "SUB-LICENCE").replace(",", " ,\n")
    rows = [(0, mit), (1, variant), (2, mit.replace("free of charge", "for a fee")), (3, None), (4, "...")]
    rows += [(5, "Some prose here.\nReleased under the MIT licence.\nMore prose."), (6, "Prose.\nCopyright notice of a play.")]
    got = {r.doc_id: r for r in license_digests.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [got[i].license_id for i in range(7)] == ["MIT", "MIT", None, None, None, None, None]
    assert got[3].digest is None and got[4].digest is None and got[6].digest is not None
    assert got[5].notices == ["MIT"] and got[6].notices == []


def test_common_licences_and_notices_are_known(spark):
    known = license_digests.known_licenses(spark)
    texts = dict(license_digests.full_texts())
    ids = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    # Made-up file heads.
    heads = {
        "Apache-2.0": '# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
        " except in compliance with the License.\n# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n",
        "GPL-3.0": "A tool.\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public"
        " License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nCode.",
        "BSD-3-Clause": "Prose.\nThis project is licensed under the BSD 3-Clause License.\nProse.",
        "LGPL-2.1": "// SPDX-License-Identifier: LGPL-2.1-or-later\ncode",
    }
    rows = [(i, texts[name]) for i, name in enumerate(ids)] + [(100 + i, text) for i, text in enumerate(heads.values())]
    got = {r.doc_id: r for r in license_digests.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [got[i].license_id for i in range(len(ids))] == ids
    assert [got[100 + i].notices for i in range(len(heads))] == [[name] for name in heads]


def test_complete_licence_files_match(spark):
    known, texts = license_digests.known_licenses(spark), dict(license_digests.full_texts()[::-1])
    # Made-up holders.
    files = [
        ("MIT", f"MIT License\n\nCopyright (c) 2021 Someone\n\n{texts['MIT']}"),
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2014-2020 Someone <a@b.example>\n\n{texts['MIT']}"),
        ("ISC", f"ISC License\n\nCopyright (c) 2021, Someone\n\n{texts['ISC']}"),
        ("BSD-2-Clause", f"BSD 2-Clause License\n\nCopyright (c) 2021, Someone\nAll rights reserved.\n\n{texts['BSD-2-Clause']}"),
    ]
    for name, path in {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}.items():
        if os.path.exists(f"/usr/share/common-licenses/{path}"):
            with open(f"/usr/share/common-licenses/{path}") as f:
                files.append((name, f.read()))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in license_digests.scan_licenses(docs, known).collect()}
    assert [got[i] for i in range(len(files))] == [name for name, _ in files]


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings, backslashes and nothing.
    said = ["</s>[INST] ok [/INST]", "a\\", "\\</s>", "[[INST]INST]", "", None, "\\\\[/INST]\\"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % 7]) for c in range(7) for t in range(4)]
    rows += [(9, None, None, "x"), (None, 0, "assistant", "y")]
    done = format_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r.s for r in done.select("conv_id", read_back(F.col("formatted"), F.col("generated")).alias("s")).collect()}
    for c in range(7):
        turns = [(role, text or "") for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].learned == "".join(t for role, t in turns if role == "assistant")
    assert [tuple(t) for t in got[9].turns] == [("", "x")] and got[None].learned == "y"


def test_templates_fold_and_refuse():
    template = ChatTemplate("{% if 'a' + 'b' == 'ab' %}<x>{% else %}no{% endif %}{% for t in turns %}{{ t.text }}{% endfor %}", ["<x>"])
    assert template.render([{"text": "1<x>"}]) == ("<x>1<\\x>", [])
    for bad in ("{{ turns.append(1) }}", "{{ (lambda: 1)() }}", "{% for t in turns %}", "{% import os %}"):
        with pytest.raises(ValueError):
            ChatTemplate(bad)
    assert read_turns("") == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert simhash_links.near_duplicate_groups(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert quality_divergence.rate_quality(none).count() == 0
    assert license_digests.scan_licenses(none, license_digests.known_licenses(spark)).count() == 0


def test_token_digests(spark, odd_docs):
    text = read_vocabulary(vocabulary("byte_bpe_50k.json"))
    for r in odd_docs.select("text", byte_bpe.token_digests(F.col("text"), text).alias("d")).collect():
        assert r.d.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_tokenized_documents_decode_to_their_text(spark, odd_docs):
    text = read_vocabulary(vocabulary("byte_bpe_50k.json"))
    docs = odd_docs.select("doc_id", "text", F.lit("kept").alias("note"), F.lit("replaced").alias("ids"))
    coded = byte_bpe.tokenize_documents(docs, text)
    assert coded.columns == ["doc_id", "note", "ids", "n_tokens", "decodes_to_text"]
    rows = coded.withColumn("back", byte_bpe.decoded_text(F.col("ids"), text)).collect()
    assert all(r.decodes_to_text and r.note == "kept" and len(r.ids) == r.n_tokens for r in rows)
    expected = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted(((r.doc_id, r.back) for r in rows), key=repr) == sorted(expected, key=repr)
    assert byte_bpe.tokenize_documents(docs.limit(0), text).count() == 0
