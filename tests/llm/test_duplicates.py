"""Exact and near duplicates and repeated passages against plain Python."""

import random

import numpy as np
import pytest

from horaire.llm import exact_dedup, jaccard, repeats
from horaire.llm.staging import new_folder

WORDS = [f"w{i}" for i in range(400)]


def _texts():
    """Made-up texts: copies, near copies, shared passages, short, empty and null ones."""
    rng = random.Random(3)
    draw = lambda n: [rng.choice(WORDS) for _ in range(n)]
    base, passage = draw(120), draw(30)
    out = [None, "", " \t", "one", "ONE", "a b c d", " ".join(base), " ".join(base), "\n".join(base).upper()]
    for changes in (1, 2, 3, 4, 5, 6, 7, 8) * 3:
        words = list(base)
        for _ in range(changes):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out.append(" ".join(words))
    out += [" ".join(draw(20) + passage + draw(25)) for _ in range(8)] + [" ".join(passage), " ".join(passage[:13]), " ".join(passage[:12])]
    return out + [" ".join(draw(3000) + base)]


def test_exact_duplicates_keep_the_largest_id_and_the_index_remembers(spark, docs):
    index = exact_dedup.open_index(spark, new_folder(spark, "test-index"), 4)
    first = docs([(1, "a"), (5, "a"), (3, "b"), (4, None), (2, "")])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(first, index).collect()}
    assert got == {1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (4, 2, True), 2: (4, 2, False)}
    later = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs([(9, "a"), (8, "c")]), index).collect()}
    assert later == {9: (5, False), 8: (8, True)}
    assert index.rows().count() == 4


def test_one_of_repeated_rows_survives(spark, docs):
    table = docs([(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "z")])
    verdicts = exact_dedup.deduplicate(table, exact_dedup.open_index(spark, new_folder(spark, "test-index"), 4))
    left = exact_dedup.survivors(table, verdicts)
    assert left.columns == table.columns
    assert sorted(left.collect(), key=str) == [(2, "a", "x"), (None, "z", "x")]


@pytest.mark.parametrize("task_shingles", [jaccard.TASK_SHINGLES, 700])
def test_near_duplicates_equal_all_pairs(docs, task_shingles):
    texts = _texts()
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs(list(enumerate(texts))), task_shingles).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root) - 10


def test_repeated_passages_equal_a_plain_search(docs):
    texts = _texts()
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = (text or "").split()
        gone, own = [False] * len(w), [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 13] = [True] * 13
        seen.update(own)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    rows = repeats.find_repeats(docs(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert all(sum(r.lengths) == r.n_removed and all(s < r.doc_id for s in r.sources) for r in rows)


def test_empty_tables(spark, docs):
    none = docs([]).limit(0)
    assert jaccard.near_duplicates(none).count() == 0
    assert repeats.find_repeats(none).count() == 0
    assert exact_dedup.deduplicate(none, exact_dedup.open_index(spark, new_folder(spark, "test-index"), 4)).count() == 0




def test_repeats_at_both_ends_of_the_id_range(docs):
    words = [f"w{i}" for i in range(20)]
    low, high = -(2**63), 2**63 - 2
    rows = [(2**62, " ".join(f"own{i}" for i in range(20))), (low, " ".join(words)), (high, "new " + " ".join(words)), (None, " ".join(words))]
    got = {r.doc_id: (r.n_words, r.n_removed, r.sources) for r in repeats.find_repeats(docs(rows)).collect()}
    assert got == {2**62: (20, 0, []), low: (20, 0, []), high: (21, 20, [low]), None: (20, 20, [low])}


def test_a_repeated_id_may_have_a_text_without_words(docs):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, " \n"), (1, None), (2, text + " more"), (2**63 - 1, text)]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs(rows)).collect()}
    assert {(1, 26, 1), (2, 27, 1), (2**63 - 1, 26, 1)} <= got and {n for i, n, _ in got if i == 1} == {0, 26}


def test_unlike_copies_of_one_text_are_compared_in_blocks(monkeypatch):
    """Made-up sets: copies of one base of which up to 30 % changed, so that most settle few others."""
    rng = np.random.default_rng(1)
    sets = []
    for i in range(300):
        kept = rng.random(200) >= rng.uniform(0, 0.3)
        sets.append(np.append(np.arange(200)[kept], 1000 * (i + 1) + np.arange(200)[~kept]).astype(np.uint64))
    root = list(range(len(sets)))
    plain = [set(s.tolist()) for s in sets]
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    blocks, linked = [], jaccard.linked
    monkeypatch.setattr(jaccard, "linked", lambda *sizes: blocks.append(1) or linked(*sizes))
    assert jaccard.join_family(sets).tolist() == root
    assert len(set(root)) > 50 and len(blocks) < 20
