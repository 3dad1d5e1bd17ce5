"""Vector clusters, fill-in-middle cuts and exact copies against plain re-computations on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from roadpulse.llm import centroid_clusters, exact_copies, fill_in_middle

#: Columns named like those of the results, to show that they do no harm.
SCHEMA = "doc_id long, text string, n string, key string, digest string, bucket string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    texts = [None, "", " ", "a", "A", "abc", "aBC", "É", "é", "日本 x", "日本 X", "has <P> a mark", "<M>", "1-2 ab" * 30_000, "\n\n"]
    texts += ["".join(draw.choices("abXY .,<é日😀\n", k=draw.randint(1, 60))) for _ in range(200)]
    texts += ["one Text many times"] * 60 + ["ONE text many times"] * 40
    draw.shuffle(texts)
    return [(i * 7, text, "n", "k", "d", "b") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fill_in_middle_cuts_between_units_and_can_be_undone(spark, docs, rows, nothing):
    expected = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(sha(f"1:{doc_id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted(draw % (len(units) + 1) for draw in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected[doc_id] = (len(units), "plain", None, None, sha(text), sha(text))
        else:
            spm = h[3] % 100 < 20
            out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected[doc_id] = (len(units), "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text))
    got = {row.doc_id: tuple(row)[1:] for row in fill_in_middle.fill_in_middle_report(docs).collect()}
    assert got == expected and {e[1] for e in expected.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle_report(nothing).count() == 0
    no_id = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert len({tuple(row) for row in fill_in_middle.fill_in_middle_report(no_id).collect()}) == 1


def test_ranks_of_a_wavelet_matrix():
    classes = np.random.default_rng(1).integers(0, 4, 700).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(classes), np.arange(701)
    for kind in range(4):
        assert matrix.rank(kind, places).tolist() == [0, *np.cumsum(classes == kind)]


@pytest.mark.parametrize(("bucket_keys", "key_bits"), [(10_000, 64), (20, 64), (20, 3)])
def test_exact_copies(docs, rows, nothing, bucket_keys, key_bits):
    """With few key bits different texts collide, and buckets stay overfull."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(doc_id)
    expected = {i: (max(ids), len(ids), sha(text)) for text, ids in groups.items() for i in ids}
    found = exact_copies.copy_groups(docs, bucket_keys, key_bits).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.digest.hex()) for r in found} == expected
    assert exact_copies.copy_groups(nothing, bucket_keys, key_bits).count() == 0


def test_one_of_equal_texts_stays(spark, docs, rows):
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.keep_id for r in exact_copies.copy_groups(docs).collect()}
    odd = spark.createDataFrame([(None, "x"), (3, "X"), (3, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in exact_copies.copy_report(odd).collect() if r.doc_id is not None)
    assert got == [(3, 3, 3, True)] * 2
    assert sorted((str(r.keep_id), r.kept) for r in exact_copies.copy_report(odd).collect() if r.doc_id is None) == [
        ("3", False), ("None", True), ("None", True),
    ]


def test_directory_splits_overfull_buckets_only():
    keys = np.zeros(16, np.int64)
    keys[[0, 1, 9]] = 5, 6, 3
    directory = exact_copies.directory_of(keys, 8)
    loads = np.bincount(directory, keys.reshape(len(directory), -1).sum(axis=1))
    assert loads.max() <= 8 and len(directory) == 16 and len(loads) == 5
    assert len(exact_copies.directory_of(keys, 14)) == 1


def clustered(rows, clusters, rounds, size):
    """Plain clustering of whole-number vectors: (vec_id, cluster, squared distance) of each."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(usable, key=lambda r: (sha(f"2:{'' if r[0] is None else r[0]}"), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in usable:
            members[nearest(v)[1]].append(v)
        for k, own in members.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in usable], centroids


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 2), (7, 5), (25, 4), (400, 1)])
def test_vector_clusters(spark, clusters, rounds):
    """Made-up vectors in loose groups, with copies, ties and unusable ones."""
    draw = random.Random(clusters)
    centres = [[draw.uniform(-2, 2) for _ in range(6)] for _ in range(9)]
    vectors = [(i, [draw.gauss(x, 0.4) for x in draw.choice(centres)]) for i in range(250)]
    vectors += [(1000 + i, [0.5, -0.5, 0.0, 0.0, 1.0, 1.0]) for i in range(60)]
    vectors += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2004, [math.nan] + [1.0] * 5)]
    vectors += [(2005, [math.inf] + [1.0] * 5), (None, [0.1] * 6), (7, [0.2] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<double>, cluster int").repartition(3)
    members, centroids = centroid_clusters.cluster_vectors(table, clusters, rounds, 6)
    expected, final = clustered(vectors, clusters, rounds, 6)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in members.collect()), key=str) == sorted(expected, key=str)
    assert centroids.tolist() == final


def test_cluster_report_sums_distances(spark, nothing):
    table = spark.createDataFrame([(i, [float(i % 50 // 7)] * 64) for i in range(200)], "vec_id long, embedding array<float>")
    rows = centroid_clusters.cluster_report(table).collect()
    assert len(rows) == 200 and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for row in rows:
        assert row.cluster_inertia == sum(r.distance for r in rows if r.cluster == row.cluster)
    assert centroid_clusters.cluster_report(table.limit(0)).count() == 0
