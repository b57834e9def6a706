"""Repeated lines, collocations and shared openings against direct computations over made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from creditlens.llm import collocations, line_dedup, prefix_trie

BLANK = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct_lines(docs, least_chars=40, least_documents=5):
    """(doc_id, n_lines, n_dropped, text) of documents with different ids."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANK).translate(LOWER)].add(doc_id)
    rows = []
    for doc_id, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(BLANK).translate(LOWER)
            if len(key) < least_chars or len(holders[key]) < least_documents or max(holders[key]) == doc_id:
                kept.append(line)
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows)


def direct_collocations(docs, least=100, longest=5, per_language=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        within = set()
        for p, a in frequent.items():
            parts = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            within |= {x for x in parts if 100 * a >= 100 * found[x]}
        kept = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                 for i, (score, a, phrase, left, right) in enumerate(sorted(kept)[:per_language], 1)]
    return sorted(rows)


def direct_trie(conversations):
    """Node rows of ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]),
                   leaves[node], saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, who in members.items())


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is not None, x) for x in r])


LONG_LINE = "A made-up Licence line that is well over forty characters long"


def test_lines_match_direct_removal(spark):
    rng = np.random.default_rng(3)
    lines = [f"made-up line number {i} " + "é" * int(rng.integers(10, 40)) for i in range(30)] + ["", "short", LONG_LINE]
    docs = [(i, "\n".join(rng.choice(lines, rng.integers(1, 12)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, f"\t{LONG_LINE.upper()} \r\n{LONG_LINE}"), (204, f"{LONG_LINE}\n" * 3000)]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, keeper string, documents int")
    assert rows_of(line_dedup.drop_repeated_lines(df.repartition(5))) == direct_lines(docs)


def test_lines_of_odd_rows(spark):
    rows = [(i, LONG_LINE) for i in (1, 2, 3, 3, 3)] + [(None, LONG_LINE)]
    found = rows_of(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [r[2] for r in found] == [0] * 6                       # four different documents are too few
    rows.append((4, LONG_LINE))
    found = rows_of(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(r[0], r[2]) for r in found] == [(None, 1), (1, 1), (2, 1), (3, 1), (3, 1), (3, 1), (4, 0)]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_levels_are_compacted(spark):
    runs = line_dedup.LineRuns(runs_per_level=2)
    for batch in range(5, 0, -1):
        keys = [(k, k, batch * 10 + k % 3) for k in range(batch * 4)]
        runs.add(spark.createDataFrame(keys, "key long, `check` long, document long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    found = {r["key"]: r["keeper"] for r in runs.repeated(3).collect()}
    assert found == {k: 50 + k % 3 for k in range(12)}


def test_collocations_match_direct_counts(spark):
    rng = np.random.default_rng(4)
    words = ["New", "york", "CITY", "é", "ü-x", "the", "of", "b", "ba", "ab", "z" * 300]
    docs = [(["en", "de", None][i % 3], "".join(str(w) + str(rng.choice([" ", "  ", "\t", ", ", "\n", " "]))
             for w in rng.choice(words, 300, p=[.2, .2, .2] + [.05] * 8))) for i in range(60)]
    docs += [("en", "alpha beta gamma delta " * 40), ("en", None), ("fr", ""), (None, "!?"), ("fr", "one one one one one one")]
    df = spark.createDataFrame([(*d, 5, "x") for d in docs], "lang string, text string, n int, phrase string")
    for least in (5, 40):
        found = collocations.mine_collocations(df.repartition(4), least=least, per_language=300)
        assert rows_of(found) == direct_collocations(docs, least, per_language=300)


def test_collocations_of_small_chunks(spark, monkeypatch):
    """Counters that are handed on early and maps that let everything through change no result."""
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 64)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 8)
    import pyarrow as pa
    rows = [("en", "a b c a b. a b c")] * 20
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])
    everything = np.full(1 << collocations.MAP_BITS - 3, 255, np.uint8)
    found = Counter()
    for part in collocations.count_extensions([batch], 2, everything):
        for row in part.to_pylist():
            found[row["prefix"], row["next"]] += row["n"]
    assert sorted(found.values()) == [20, 40, 60]


def test_no_collocations_without_frequent_phrases(spark):
    for rows in ([], [("en", "one two three")]):
        assert collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@pytest.mark.parametrize("block, table_rows", [(1024, 1 << 19), (4, 10)])
def test_trie_matches_direct_nodes(spark, monkeypatch, block, table_rows):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 3)
    rng = np.random.default_rng(block)
    # Made-up turns of few different texts, so that openings are shared.
    conversations = {i: [("user" if d % 2 else "", "hé" * int(rng.integers(0, 3))) for d in range(int(rng.integers(1, 7)))]
                     for i in range(80)}
    conversations[90] = conversations[91] = [("user", str(d)) for d in range(30)]
    conversations[92] = conversations[90][:20] + [("user", "other")] * 9
    conversations |= {i: conversations[90] for i in range(100, 140)} | {95: [], 94: []}
    rows = [(i, None if d == 0 else d, role or None, text or None, 7) for i, turns in conversations.items()
            for d, (role, text) in enumerate(turns)]
    order = rng.permutation(len(rows))
    df = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert rows_of(prefix_trie.prefix_trie(df, ids, block, table_rows)) == sorted(
        direct_trie(conversations), key=lambda r: [(x is not None, x) for x in r])


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 1, "user", "made up"), (1, 1, "user", "made up"), (None, 1, "user", "made up"), (2, 1, "user", "made up")]
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}


def test_slots_are_gapless_and_tell_digests_apart():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 40, 5000, np.uint64), rng.integers(0, 40, 5000, np.uint64)
    slots = prefix_trie.assign_slots(a, b)
    pairs = defaultdict(set)
    for key, slot in zip(zip(a.tolist(), b.tolist()), slots.tolist()):
        pairs[key].add(slot)
    assert all(len(s) == 1 for s in pairs.values())
    assert sorted(s for own in pairs.values() for s in own) == list(range(len(pairs)))
