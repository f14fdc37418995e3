"""Clustering, whitening and language identification against plain versions, on made-up rows."""

import hashlib
import math

import numpy as np
import pytest

from rankforge.llm import centroid_clusters, contour_eigen, language_id, whitening

VECTORS = "vec_id long, embedding array<float>, cluster string, x int, component string"


def vector_rows(rng, count, size):
    """Random vectors with equal and repeated ones, an id that is missing and rows to leave out."""
    rows = [(i, rng.normal(size=size).round(2).tolist()) for i in range(count)]
    rows += [(900, rows[0][1]), rows[1], (None, rows[2][1])]
    bad = [None, [], [1.0] * (size + 1), [math.nan] + [0.0] * (size - 1), [math.inf] * size, [None] * size]
    return rows, [(2000 + i, v) for i, v in enumerate(bad)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "?", 0, "?") for i, v in rows], VECTORS)


def whole(rows, scale):
    return np.floor(np.array([v for _, v in rows], np.float32).astype(float) * scale).astype(np.int64)


def test_threshold_search_finds_the_nearest_centroid():
    """Whole numbers from a small range give many equal distances; the first centroid wins then."""
    rng = np.random.default_rng(3)
    for count, size in [(1, 1), (2, 5), (30, 2), (12, 40), (60, 3)]:
        centroids, rows = rng.integers(-4, 5, (count, size)), rng.integers(-6, 7, (200, size))
        number, distance = centroid_clusters.SortedCentroids(centroids).nearest(rows)
        every = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_version(spark):
    rows, bad = vector_rows(np.random.default_rng(1), 60, 6)
    assigned, centroids = centroid_clusters.cluster_vectors(table(spark, rows + bad), size=6, clusters=5, rounds=4)
    x = whole(rows, 1024)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{'' if rows[i][0] is None else rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    want = x[order[:5]]
    for _ in range(4):
        near = ((x[:, None] - want) ** 2).sum(axis=2).argmin(axis=1)
        want = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else want[c] for c in range(5)])
    distance = ((x[:, None] - want) ** 2).sum(axis=2)
    assert (centroids == want).all()
    expected = [(i, int(c), int(d)) for (i, _), c, d in zip(rows, distance.argmin(axis=1), distance.min(axis=1))]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in assigned.collect())


def test_few_or_no_vectors_to_cluster(spark):
    assert centroid_clusters.cluster_vectors(table(spark, []))[0].collect() == []
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1e30, -1e30])]
    assigned, centroids = centroid_clusters.cluster_vectors(table(spark, rows), size=2)
    found = {r.vec_id: r.cluster for r in assigned.collect()}
    assert len(centroids) == 3 and found[1] == found[2] != found[3]


def test_eigenpairs_of_any_spectrum():
    rng = np.random.default_rng(0)
    spectra = [rng.random(30), 10.0 ** -np.arange(12), np.ones(9), np.array([5, 5, 5, 2, 2, 0, 0.0]), np.array([3.0]), np.zeros(4)]
    for spectrum in spectra:
        turn = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum))))[0]
        matrix = (turn * spectrum) @ turn.T
        falling = np.sort(spectrum)[::-1]
        reduced = contour_eigen.tridiagonal(matrix)
        for bound in rng.random(20) * 6:
            assert contour_eigen.count_above(reduced, bound) == (spectrum > bound).sum()
        values, vectors = contour_eigen.largest_eigenpairs(matrix, 4)
        assert values == pytest.approx(falling[: min(4, (falling > 0).sum())], abs=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12


def test_whitening_equals_plain_version(spark):
    rows, bad = vector_rows(np.random.default_rng(2), 80, 5)
    got = whitening.whiten(table(spark, rows + [b for b in bad if b[1] != []]), components=3).collect()
    x = whole(rows, 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 3 * len(rows) and {r.n for r in got} == {len(fit)} and max(r.identity_error for r in got) < 1e-9
    for component in (1, 2, 3):
        own = {r.vec_id: r for r in got if r.component == component}
        want = (x - fit.mean(axis=0)) @ vectors[:, -component] / math.sqrt(values[-component])
        sign = math.copysign(1, own[0].whitened * want[0])
        for (i, _), value, entries in zip(rows, want, x):
            assert own[i].whitened * sign == pytest.approx(value, abs=1e-9)
            assert own[i].deviation == ((len(fit) * entries - fit.sum(axis=0)) ** 2).sum()
            assert own[i].explained == pytest.approx(values[-component] / values.sum())


def test_vectors_without_spread_have_no_components(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    line = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1e20, 2.0])])).collect()
    assert {r.component for r in line} == {1} and [r.deviation for r in line if r.vec_id == 3] == [None]


def plain_bits(samples, text):
    """Code length of ``text`` after ``samples``, byte by byte with dictionaries."""
    order, counts = language_id.ORDER, {}
    for sample in samples:
        data = bytes(order) + sample.encode()
        for i in range(order, len(data)):
            for n in range(order + 1):
                after = counts.setdefault(data[i - n : i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    total, data = 0.0, bytes(order) + text.encode()
    for i in range(order, len(data)):
        passed, n = set(), order
        while n >= 0:
            after = counts.get(data[i - n : i], {})
            left = {b: c for b, c in after.items() if b not in passed}
            size = sum(left.values()) + len(left)
            if data[i] in left:
                total += math.log2(size / left[data[i]])
                break
            if left:
                total += math.log2(size / len(left))
            passed |= set(after)
            n -= 1
        else:
            total += math.log2(256 - len(passed))
    return total


def test_code_lengths_equal_plain_version(monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 16)  # long texts come in several parts
    samples = [["abracadabra", "a bad cab", ""], ["der Bär über dem Wasser", "das Wasser"], ["\0\0a\0"]]
    texts = ["abra cab", "über Wasser und Brot " * 9, "", "\0a", "zzz", "abracadabra"]
    model = language_id.LanguageModel(("a", "b", "c"), (language_id.ContextTrees.learn(samples),))
    import pyarrow as pa

    want = np.array([[plain_bits(s, t) for s in samples] for t in texts])
    assert model.code_lengths(pa.array(texts)) == pytest.approx(want, abs=1e-6)


def test_languages_of_unseen_and_odd_texts(spark):
    english = "the cat sat on the mat and the dog ran over the hill to see what it was"
    german = "der Hund lief über den Hügel und die Katze saß auf der Matte, um zu sehen was es war"
    schema = "doc_id long, text string, lang string, score string, lang_pred int"
    known = [(i, t, name, "?", 0) for i in range(4) for t, name in ((english, "en"), (german, "de"))] + [(9, german, None, "?", 0), (None, None, "fr", "?", 0)]
    model = language_id.learn_languages(spark.createDataFrame(known, schema))
    assert model.languages == ("de", "en")
    new = [(1, "what the dog was to the cat"), (2, "die Katze und der Hund auf dem Hügel"), (2, "die Katze"), (None, "the hill"), (3, None), (4, "12 + 3!"), (5, "")]
    rows = spark.createDataFrame([(i, t, "xx", "?", 0) for i, t in new], schema)
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in language_id.predict_languages(rows, model).collect()))
    assert got == [(0, "en"), (1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    nothing = language_id.learn_languages(rows.limit(0))
    assert {(r.lang_pred, r.score) for r in language_id.predict_languages(rows, nothing).collect()} == {("und", 0.0)}
    assert language_id.predict_languages(rows.limit(0), model).collect() == []
