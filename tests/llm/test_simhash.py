"""SimHash groups against all pairs on small made-up rows."""

from __future__ import annotations

import random

import xxhash

from sifter.llm.components import connected_components
from sifter.llm.simhash import fingerprint, links, near_duplicates


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprint_by_definition():
    for t in [None, "", " \n", "One", "one two three", "A b C d", "a b c d e " * 7, "É été x y z w v u"]:
        assert fingerprint(t.encode() if t is not None else None) % 2**64 == plain_fingerprint(t)


def test_links_keep_every_connection(spark):
    rng = random.Random(5)
    fps = {0, -1, 2**63 - 1, -2**63}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(5):
            fps.add(x - 2**64 if x >> 63 else x)
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << b
    got = links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert all(bin((r.fp ^ r.hub) % 2**64).count("1") <= 4 for r in got)
    linked = {frozenset((r.fp, r.hub)) for r in got}
    want = groups(sorted(fps), lambda a, b: bin((a ^ b) % 2**64).count("1") <= 4)
    assert groups(sorted(fps), lambda a, b: frozenset((a, b)) in linked) == want


def test_documents(spark):
    rng = random.Random(1)
    base = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    edited = base[:200] + ["changed"] + base[201:]
    rows = [(9, " ".join(base)), (4, " ".join(edited)), (7, " ".join(base).upper()), (3, "quite another text"),
            (5, None), (6, ""), (6, ""), (None, " ".join(base))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = near_duplicates(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    fps = {t: plain_fingerprint(t) for _, t in rows}
    reach = groups(sorted(set(fps.values())), lambda a, b: bin(a ^ b).count("1") <= 4)
    want = sorted((str(i), f"{fps[t]:016x}", min(j for j, u in rows if j is not None and reach[fps[u]] == reach[fps[t]]))
                  for i, t in rows)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got.collect()) == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    pairs += [(500, i) for i in range(501, 560)] + [(1, 1), (100, 101)]
    got = connected_components(spark.createDataFrame([*pairs, (None, 3)], "x long, y long"), "x", "y").collect()
    edges = {frozenset(p) for p in pairs if p[0] != p[1]}
    nodes = sorted(set().union(*edges))
    assert {r.node: r.component for r in got} == groups(nodes, lambda a, b: frozenset((a, b)) in edges)
    assert len(got) == len(nodes)
