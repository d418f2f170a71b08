"""MinHash near copies, centroid clustering and importance draws against brute force, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import centroids, importance, minhash

DOCS = "doc_id long, text string, n_words string, curve string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÀB", "x" * 90, "don't"]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(40)]
    near = [b.replace(b.split()[12], "changed", 1) for b in base[:15]]
    chain = rng.choices(words, k=200)
    steps = [" ".join(chain[6 * k:6 * k + 100]) for k in range(15)]
    return [*base, *near, *steps, *base[:4], None, "", " \n\t", "one", "ONE", "one two", "- . !", " ".join(rng.choices(words, k=6000)), "a\nb", "a", "b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (3, texts[3], "clash", "clash")], DOCS).repartition(5)


@pytest.mark.parametrize("block_tokens", [1_000_000, 150])
def test_near_copies_match_all_pairs(docs, texts, tmp_path, block_tokens):
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b))]) for i, a in enumerate(sets)]
    found = minhash.near_copies(docs, str(tmp_path), block_tokens=block_tokens).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (i, len(sets[i]), root[i], root[i] == i) for i in [*range(len(texts)), 3])
    assert len(set(root)) <= len(root) - 30  # near copies and the chain do join


def test_similar_sets_share_a_half_of_each_collection():
    rng = np.random.default_rng(5)
    shared = missed = 0
    for _ in range(400):
        both = rng.integers(0, 2**63, 80).astype(np.uint64)
        a, b = (np.append(both, rng.integers(0, 2**63, 10).astype(np.uint64)) for _ in range(2))
        same = np.equal(*minhash.halves([a, b]))
        missed += not (same[:minhash.HALVES].any() and same[minhash.HALVES:].any())
        shared += same.mean()
    assert missed == 0 and abs(shared / 400 - 0.8**4) < 0.02


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    middle = rng.normal(0, 0.3, (5, 64))
    x = (middle[rng.integers(0, 5, 700)] + rng.normal(0, 0.05, (700, 64))).astype("float32")
    x[500:] = x[499]  # many equal vectors
    odd = [None, [], [0.5] * 63, [0.5] * 65, [*[0.1] * 63, None], [*[0.1] * 63, float("nan")], [*[0.1] * 63, float("inf")]]
    return [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]


def test_clusters_match_plain_k_means(spark, vectors, tmp_path, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", 50)
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, cluster int").repartition(3)
    own = {i: [math.floor(1024 * float(np.float32(c))) for c in v] for i, v in vectors[:700]}
    first = sorted(own, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    middle = [own[i] for i in first]

    def assign():
        out = {}
        for i, v in own.items():
            out[i] = min((sum((a - b)**2 for a, b in zip(v, m)), k) for k, m in enumerate(middle))
        return out

    for _ in range(10):
        groups: dict = {}
        for i, (_, k) in assign().items():
            groups.setdefault(k, []).append(own[i])
        for k, held in groups.items():
            middle[k] = [sum(c) // len(held) for c in zip(*held)]
    last = assign()
    inertia = {k: sum(d for d, c in last.values() if c == k) for k in range(8)}
    found = centroids.cluster_vectors(df, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found) == sorted(
        (i, k, d, inertia[k], sum(inertia.values()), tuple(middle[k])) for i, (d, k) in last.items())


def test_no_vectors_give_no_clusters(spark, tmp_path):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(empty, str(tmp_path)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = centroids.hilbert_keys(cells)
    path = cells[np.argsort(np.array([k.hex() for k in keys]))]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_centroids_ruled_out_by_a_box_are_never_nearest():
    rng = np.random.default_rng(0)
    for _ in range(200):
        x, middle = rng.integers(-20, 20, (30, 3)) + rng.integers(-60, 60, 3), rng.integers(-80, 80, (6, 3))
        own = ((x[:, None] - middle)**2).sum(axis=2).argmin(axis=1)
        assert (centroids.nearest(x, x.min(axis=0), x.max(axis=0), middle)[0] == own).all()


def features(text):
    w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}).encode())
    return len(w), [b" ".join(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)]


def test_ngram_hashes_match_crc32(texts):
    hashes, doc, words = importance.NgramHashes().of(pa.array(texts))
    for i, t in enumerate(texts):
        n, own = features(t)
        assert words[i] == n and sorted(hashes[doc == i]) == sorted(map(zlib.crc32, own))


def test_draw_matches_one_pass_over_all_rows(spark, docs, texts, tmp_path):
    target = [texts[0], texts[1] + " new words", None, ""]
    rows = [(i, *features(t)) for i, t in enumerate(texts)] + [(3, *features(texts[3]))]
    s, t = [0] * 10_000, [0] * 10_000
    for count, own in ((s, [f for *_, f in rows]), (t, [features(x)[1] for x in target])):
        for f in own:
            for x in f:
                count[zlib.crc32(x) % 10_000] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    expected = []
    for i, n, own in rows:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(x) % 10_000] for x in own)
        expected.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for share in (0.05, 0.5):
        drawn = len(able) * round(100 * share) // 100
        ranks = [(*r, k + 1 if k < drawn else 0) for k, r in enumerate(able)] + [(*r, 0) for r in expected if r[1] < 20]
        bench = spark.createDataFrame([(x,) for x in target], "text string")
        found = importance.draw(docs, bench, str(tmp_path / str(share)), share=share).collect()
        assert sorted((*r[:5], r.rank or 0) for r in found) == sorted(ranks)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert minhash.near_copies(none, str(tmp_path / "a")).count() == 0
    assert importance.draw(none, none, str(tmp_path / "b")).count() == 0
    assert importance.draw(docs, none, str(tmp_path / "c")).count() == docs.count()
