"""Similarity joins against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nestrel.llm.shingle_join import _Part, _shared_shingles, fewest_links, keep_one_each, link_texts, smallest_hash
from nestrel.llm import vector_join
from nestrel.llm.vector_join import CapFilters, link_vectors, random_pairs


def components(count, linked):
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingle_sets(rows):
    for _, text in rows:
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        yield {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def expected_texts(rows):
    sets = list(shingle_sets(rows))
    linked = [
        (a, b) for a, x in enumerate(sets) for b in range(a) if x and 100 * len(x & sets[b]) >= 75 * len(x | sets[b])
    ]
    root = components(len(rows), linked)
    smallest = {r: min((i for (i, _), q in zip(rows, root, strict=True) if q == r and i is not None), default=None) for r in root}
    return Counter((i, len(s), smallest[r]) for (i, _), s, r in zip(rows, sets, root, strict=True))


def made_up_texts():
    """Groups of texts that are edited from each other, so that some are linked only through others."""
    random.seed(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(40):
        first = last = random.choices(words, k=random.choice([1, 3, 5, 8, 30, 80]))
        for _ in range(random.choice([1, 1, 2, 5, 12])):
            text = list(last if random.random() < 0.6 else first)
            for _ in range(random.choice([0, 0, 1, 1, 2])):
                text[random.randrange(len(text))] = random.choice(words)
            last = text
            rows.append((len(rows), "  ".join(text) if random.random() < 0.5 else "\t".join(text).upper()))
    return rows + [(None, None), (900, ""), (901, " \n"), (None, rows[5][1]), (3, rows[9][1]), (902, "é É"), (903, "é é"), *rows[:4]]


def test_texts_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n_shingles int, key string")
    assert Counter(map(tuple, link_texts(docs).collect())) == expected_texts(rows)
    assert link_texts(docs.limit(0)).count() == 0


def test_a_part_joins_each_group_once():
    base = np.arange(100, dtype=np.int64)
    members = [(group, np.append(base, 1000 + k)) for k, group in enumerate([1, 1, 2, 3, 4])] + [(5, base + 5000)]
    part = _Part(members)
    found = [(group, other) for group, mine in members for other in part.links(group, mine)]
    assert len(found) == 3 and {group for link in found for group in link} == {1, 2, 3, 4}


def test_smallest_hashes_do_not_depend_on_places(spark):
    sets = spark.createDataFrame([([5, 6, 7, 8, 9],), ([1, 5, 6, 7, 8, 9],)], "found array<long>")
    turns = [smallest_hash("found", turn) for turn in range(20)]
    one, other = sets.select(*turns).collect()
    assert sum(a == b for a, b in zip(one, other, strict=True)) > 10 and len(set(one)) == 20


def test_links_are_as_few_as_components_need(spark):
    every = [(a, b) for a in range(40) for b in range(40) if a != b and a % 3 == b % 3]
    kept = [tuple(row) for row in fewest_links(spark.createDataFrame(every, "src long, dst long")).collect()]
    assert len(kept) == 37 and components(40, kept) == components(40, every)


def test_more_buckets_do_not_repeat_a_text(spark):
    words = [f"w{k}" for k in range(600)]
    texts = spark.createDataFrame([(" ".join(words),), (" ".join([*words, "more"]),)], "text string").coalesce(1)
    counted = [(row["class"], row["shared"]) for bits in (2, 8) for row in _shared_shingles(texts, bits).collect()]
    assert sorted(counted[:2]) == sorted(counted[2:]) and {shared for _, shared in counted} == {596}


def test_one_text_of_each_group_stays(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, _row_key int")
    kept = keep_one_each(docs)
    left = [(row["doc_id"], row["text"]) for row in kept.collect()]
    groups = {smallest for (_, size, smallest) in expected_texts(rows) if size}
    assert kept.columns == docs.columns
    assert groups <= {i for i, text in left if text}
    again = expected_texts(left)
    assert all(i == smallest for i, _, smallest in again) and {900, 901, None} <= {i for i, _ in left}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 64))
    vectors = np.concatenate([c + draw.normal(size=(n, 64)) * s for c, n, s in zip(centres, range(1, 31), [0.05, 0.15, 0.2] * 10, strict=True)])
    labels = draw.integers(0, 2, len(vectors))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame(
        [(k, v.tolist(), int(label), 1) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))],
        "vec_id long, embedding array<double>, label int, row int",
    )
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in link_vectors(frame).collect()}
    total = sum(links for links, _ in found.values())
    assert near.sum() * 0.99 <= total <= near.sum()
    root = components(len(vectors), np.argwhere(near).tolist())
    assert np.mean([found[k][1] == r for k, r in enumerate(root)]) > 0.99


def test_small_filters_are_compared_together(monkeypatch):
    # Filter k holds 1 to 3 vectors that point the same way, but for the last; every tenth filter is of a label with longer vectors.
    rows, expected = [], []
    for k in range(400):
        label, size = (2, 3) if k % 10 == 0 else (1, 2)
        members = [3 * k + n for n in range(k % 3 + 1)]
        rows += [(label, k, 0, 0, 0, row, [], [1.0, float(n == 2)] + [0.0] * (size - 2)) for n, row in enumerate(members)]
        expected += [(row, 1, members[0]) for row in members[:2] if len(members) > 1]
    # Another pair meets in filter 500, and as it shared filter 7 it doesn't count again.
    rows += [(3, 500, 0, 0, 0, row, [7, row], [0.0, 1.0]) for row in (5_000, 5_001)]
    names = ["label", "cap", "a", "b", "own", "row", "earlier", "embedding"]
    types = [pa.int64()] * 6 + [pa.list_(pa.int64()), pa.list_(pa.float64())]
    columns = zip(*sorted(rows), strict=True)
    table = pa.table([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)
    parts, links = [], vector_join._links
    monkeypatch.setattr(vector_join, "_links", lambda rows, *more: parts.append(len(rows)) or links(rows, *more))
    found = [tuple(row.values()) for batch in vector_join._compare(table.to_batches(100), 0.93) for row in batch.to_pylist()]
    assert sorted(found) == sorted(expected)
    assert len(parts) < 20


def test_links_in_crowded_filters_do_not_depend_on_blocks(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = [(k, (random.normal(size=8) * 0.1 + (k % 3 == np.arange(8))).tolist(), k % 2) for k in range(150)]
    vectors = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>, label int")
    whole = sorted(map(tuple, link_vectors(vectors).collect()))
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 8)
    assert sorted(map(tuple, link_vectors(vectors).collect())) == whole
    assert max(links for _, links, _ in whole) > 16


def test_odd_vectors_are_linked_with_nothing(spark):
    nan = float("nan")
    rows = [
        (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.1], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1),
        (7, [None, 1.0], 1), (8, [1.0, 0.0], None), (2, [1.0, 0.1], 1), (9, [1.0, 0.0, 0.0], 1), (None, [0.0, 2.0], 3),
        (10, [0.0, 1e-300], 3), (11, [], 1),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = Counter(map(tuple, link_vectors(frame).collect()))
    alone = [(k, 0, k) for k in (3, 4, 5, 6, 7, 8, 9, 11)]
    assert found == Counter([(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 1, 10), (10, 1, 10), *alone])
    assert link_vectors(frame.limit(0)).count() == 0


def test_close_vectors_share_a_cap():
    draw = np.random.default_rng(1)
    one, other = draw.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= one * (one * other).sum(1, keepdims=True)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    filters = CapFilters.random(64, 50_000)
    near = filters.decode(0.95 * one + (1 - 0.95**2) ** 0.5 * other)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(filters.decode(one), near, strict=True)]
    assert np.mean(shared) > 0.95


@pytest.mark.parametrize("vectors", [20_000, 3_000_000, 30_000_000])
def test_as_many_pairs_share_a_cap_in_large_tables(vectors):
    one, other = random_pairs(np.random.default_rng(5), 1000, 64, 0.93)
    assert CapFilters.random(64, vectors).shared(one, other) > 0.965


def test_vector_links_do_not_depend_on_file_splits(spark, scratch, monkeypatch):
    random = np.random.default_rng(12)
    rows = [(k, (random.normal(size=8) * 0.01 + (k // 5 % 7 == np.arange(8))).tolist(), 1) for k in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(6)
    whole = sorted(map(tuple, link_vectors(vectors).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    broadcast = type(spark.sparkContext).broadcast

    # What follows the filters' broadcast reads the table in other splits than what came before.
    def other_splits(context, value):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        return broadcast(context, value)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", other_splits)
    try:
        assert sorted(map(tuple, link_vectors(vectors).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert any(links for _, links, _ in whole)
