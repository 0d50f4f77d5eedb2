import numpy as np
import pytest

from gaslake.llm import embeddings
from tests.llm.test_components import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(900, 32))
    rows[300:420] = rows[0] + rng.normal(size=(120, 32)) * 0.14  # a crowd around the edge of the threshold
    for i in range(420, 520):
        rows[i] = rows[i - 419] + rng.normal(size=32) * 0.1
    return rows.astype(np.float32)


@pytest.mark.parametrize("block", [embeddings.BLOCK_ROWS, 16])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    vectors = made_up_vectors()
    label = np.where(np.arange(len(vectors)) < 600, 1, np.arange(len(vectors)) % 3)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, label))]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(1100, rows[5][1], None), (1101, [1.0, 2.0], 1), (1102, [2.0, 4.0], 1), (1103, rows[5][1], 1)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    a, b = np.nonzero((unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]))
    links = [(int(x), int(y)) for x, y in zip(a, b) if x < y]
    links += [(1101, 1102), (5, 1103)] + [(x if y == 5 else y, 1103) for x, y in links if 5 in (x, y)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    want = smallest_reachable(links)
    assert len(links) > 1000
    for r in found:
        i = r["vec_id"]
        assert r["n_links"] == sum(i in link for link in links)
        assert r["component_id"] == want.get(i, i)
        assert r["kept"] == (i == r["component_id"])


def test_tables_without_usable_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    row = embeddings.near_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).first()
    assert tuple(row) == (1, 0, 1, True)


def test_copies_are_merged_and_ids_may_be_shared(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    base[75:] = base[:75] + rng.normal(size=(75, 16)) * 0.1
    rows = [(i, base[i % 150].tolist()) for i in range(300)] + [(1000 + i, base[0].tolist()) for i in range(200)]
    rows += [(7, base[20].tolist()), (7, base[75].tolist())]  # different vectors under one id
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))
    # A vector is its place in the list here, since an id may name several.
    reach = smallest_reachable(list(zip(a.tolist(), b.tolist())))
    groups = {}
    for i, (vec_id, _) in enumerate(rows):
        groups.setdefault(reach.get(i, i), []).append(vec_id)
    degree = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
    want = sorted((v, int(degree[i]), min(groups[reach.get(i, i)])) for i, (v, _) in enumerate(rows))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r)[:3] for r in embeddings.near_vectors(table).collect()) == want


def test_fewer_cells_are_searched_for_a_lower_recall():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(4000, 64))
    rows[2000:] = rows[:2000] + rng.normal(size=(2000, 64)) * 0.2  # most pairs lie close to the threshold
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = np.flatnonzero((rows[:2000] * rows[2000:]).sum(1) >= 0.98)
    books = [embeddings.codebook(rows[:, :32], 24), embeddings.codebook(rows[:, 32:], 24)]
    home = embeddings.visited_cells(rows[2000:], books, 0)[0]
    visits = []
    for recall, least in ((1, 1), (0.9999, 0.999), (0.9, 0.9)):
        _, row, cell = embeddings.visited_cells(rows[pairs], books, embeddings.search_reach(0.98, recall, 64))
        visits.append(len(row))
        assert (cell == home[pairs][row]).sum() >= least * len(pairs)
    assert len(pairs) > 500 and visits[0] > 2 * visits[1] > 4 * visits[2]
