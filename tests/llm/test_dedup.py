"""Near-duplicate groups, shared lines and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from corpus_rows import no_rows, odd_rows, random_texts

from basketlens.llm import queries, simhash
from basketlens.llm.components import components
from basketlens.llm.decontaminate import benchmark_overlap, drop_contaminated
from basketlens.llm.line_dedup import drop_shared_lines
from basketlens.llm.simhash import anchors, drop_near_duplicates, fingerprint, fingerprint_links, simhash_groups
from oracle import compare


def groups(nodes, links):
    """Smallest member of each node's component, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = re.findall(r"[^ \t\n\x0b\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in [*random_texts(40), None, "", "É A", "one\x0btwo three", "a b c d"]:
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("check_bits", [0, 3, 4])
def test_linked_values_meet_at_a_home_anchor(check_bits):
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 63, 200, np.int64).view(np.uint64)
    near = values.copy()
    for i in range(len(near)):
        for bit in random.choice(64, random.integers(0, 5), replace=False):
            near[i] ^= np.uint64(1) << np.uint64(bit)
    both = np.concatenate([values, near])
    homes, sent = set(), set()
    for row, anchor, home in anchors(both, 4, check_bits):
        sent |= set(zip(row.tolist(), anchor.tolist()))
        homes |= set(zip(row[home].tolist(), anchor[home].tolist()))
    for i in range(len(values)):
        assert any((i + len(values), anchor) in sent for row, anchor in homes if row == i)


@pytest.mark.parametrize("tile_rows", [simhash.TILE_ROWS, 15])
def test_links_join_what_brute_force_joins(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    random = np.random.default_rng(2)
    values = {0, -1}
    for centre in random.integers(-(1 << 63), (1 << 63) - 1, 12):
        for _ in range(60 if len(values) > 300 else 30):  # dense groups around each centre, some out of reach
            bits = random.choice(64, random.integers(0, 8), replace=False)
            values.add(int(np.bitwise_xor.reduce([np.int64(centre), *(np.uint64(1 << int(b)).astype(np.int64) for b in bits)])))
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    found = groups(values, [tuple(r) for r in fingerprint_links(table).collect()])
    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    assert found == groups(values, close)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = groups({n for pair in links for n in pair if n is not None}, [p for p in links if None not in p])
    assert found == {n: r for n, r in expected.items() if n != r}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_simhash_groups_keep_one_of_each(spark):
    texts = random_texts(30, longest=300)
    texts += [texts[0], texts[0].upper().replace("É", "é").replace("Ö", "ö"), None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = groups(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    rows = simhash_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(expected.values())


def test_one_row_of_each_group_stays_without_ids_too(spark):
    alone, shared, repeated, unnamed = random_texts(4, seed=3, longest=300)
    rows = [(None, alone, "a"), (None, shared, "a"), (5, shared, "b"), (7, repeated, "a"), (7, repeated, "a"), (7, shared, "a"), (None, unnamed, "a"), (None, unnamed, "a")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, alone, "a"), (5, shared, "b"), (7, repeated, "a"), (None, unnamed, "a")], key=str)


def test_shared_lines_match_sql(spark, small, odd):
    for tables in (small, odd):
        compare(queries.shared_line_removal(spark, tables), tables, queries.SHARED_LINES_SQL)


def test_shared_lines_stay_in_the_first_document_only(spark):
    docs = spark.createDataFrame([(2, "A shared line \nmine"), (1, "a Shared line\n\ta shared line\nshort"), (3, "short\na shared line\n"), (4, "ÉCOLE normale\nx"), (5, "école normale\nx")], "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()}
    assert rows == {1: ("a Shared line\n\ta shared line\nshort", 3, 0), 2: ("mine", 2, 1), 3: ("short\n", 3, 1), 4: ("ÉCOLE normale\nx", 2, 0), 5: ("école normale\nx", 2, 0)}


def plain_overlap(text, items, span=13):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, content in items:
        own = words(content)
        size = min(span, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(doc)


def test_benchmark_passages_match_brute_force(spark):
    items = [(i, t) for i, t in enumerate(random_texts(12, seed=5, longest=60))] + [(20, "tiny item"), (21, "Seven words make up this short item"), (22, None), (23, "..."), (None, "tiny item")]
    docs = random_texts(25, seed=6, longest=200)
    for i, (_, text) in enumerate(items[:12]):
        words = text.split()
        docs[i] += " " + " - ".join(words[i % 3 : 12 + 2 * i]) + " " + docs[i + 1]
    docs += [items[3][1] * 3, "A TINY, ITEM!", "x seven words make up this short item y", None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = benchmark_overlap(table, spark.createDataFrame(items, "item_id long, text string"))
    expected = {i: plain_overlap(t, [x for x in items if x[0] is not None]) for i, t in enumerate(docs)}
    assert {r.doc_id: (r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in found.collect()} == expected
    assert sum(e[1] > 0 for e in expected.values()) > 8


def test_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "One line here only"), (2, None)], "item_id long, text string")
    odd, none = odd_rows(spark), no_rows(spark)
    assert simhash_groups(odd).count() == 9
    assert sorted(r.doc_id for r in drop_near_duplicates(odd).select("doc_id").collect()) == [0, 3, 5, 6]
    kept = drop_shared_lines(odd)
    assert kept.count() == 9 and kept.filter("n_dropped > 0").select("doc_id").collect() == [(4,)]
    assert benchmark_overlap(odd, benchmark).filter("contaminated").count() == 4
    assert drop_contaminated(odd, benchmark).count() == 5 and drop_contaminated(odd, benchmark).columns == odd.columns
    for result in (simhash_groups(none), drop_near_duplicates(none), drop_shared_lines(none), benchmark_overlap(none, benchmark), benchmark_overlap(odd, benchmark.limit(0)).filter("n_hit > 0")):
        assert result.count() == 0


def test_items_without_an_id_and_endless_repetition(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, "no " * 1_000_000), (2, "one two three four " * 5), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three four " * 4), ("a", "no " * 500), ("b", "no no")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in benchmark_overlap(docs, items).collect()}
    assert found == {1: (1_000_000, 1_000_000, ["a", "b"], True), 2: (20, 20, [], True), 3: (1, 0, [], False)}
