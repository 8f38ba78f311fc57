import numpy as np

from stratum.llm import vector_links
from stratum.llm.components import connected_components
from stratum.llm.vector_links import link_vectors


def reach(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (230, 2))] + [(i, i + 1) for i in range(400, 460)] + [(500, 501 + i) for i in range(40)]
    want = reach(600, links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: want[i] for link in links for i in link if link[0] != link[1] or i in got}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 100)
    monkeypatch.setattr(vector_links, "LEAF", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 6))
    x = (centres[rng.integers(0, 60, 700)] + rng.normal(size=(700, 6)) * rng.choice([0, 0.1, 0.4], (700, 1))).astype(np.float32)
    rows = [(i, v.tolist(), 3) for i, v in enumerate(x)] + [(700, (x[3] * 2).tolist(), 3), (701, x[3].tolist(), 3)]
    odd = [(800, None, 1), (801, [0.0] * 6, 1), (802, [float("nan")] + [1.0] * 5, 1), (803, [None] + [1.0] * 5, 1), (804, [float("inf")] + [1.0] * 5, 1), (805, [], 1)]
    got = link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, n_links int").repartition(3)).collect()
    assert len(got) == len(rows) + len(odd)
    v = np.array([r[1] for r in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.9
    label = reach(len(v), [(int(a), int(b)) for a, b in np.argwhere(near)])
    for r in got:
        want = (int(near[r.vec_id].sum()) - 1, label[r.vec_id]) if r.vec_id < 702 else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (*want, want[1] == r.vec_id)


def test_rows_without_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.1]), (4, [1.0, 0.1]), (None, [0.0, 1.0])], "vec_id int, embedding array<double>")
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in link_vectors(df).collect()) == [("4", 2, "4"), ("4", 2, "4"), ("None", 0, "None"), ("None", 2, "4")]
    assert link_vectors(df.limit(0)).count() == 0


def test_vectors_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5)]
