"""Shards and duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from loanlens.llm import exact_dedup
from loanlens.llm.common import connected_components, id_remainder
from loanlens.llm.exact_dedup import (
    PerfectHash, add_arrivals, build_history, distinct_digests, resolve_duplicates, with_digests,
)
from loanlens.llm.sharding import Shuffle, assign_shards
from loanlens.llm.simhash import near_duplicate_groups
from loanlens.llm.vector_groups import deals_needed, link_rows, near_vector_groups


def components(nodes, linked) -> dict:
    """Smallest node reachable from each, by repeated relaxation."""
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("count", [1, 2, 17, 1000])
def test_shuffle_is_a_permutation_with_an_inverse(count):
    shuffle = Shuffle(count, 16, seed=3)
    shard, slot = shuffle.place(np.arange(count))
    assert len(set(zip(shard, slot))) == count
    assert (shuffle.row_at(shard, slot) == np.arange(count)).all()


def test_shards_are_even_and_gapless(docs, rows, no_docs, strange_docs):
    found = assign_shards(docs, ["doc_id"], 16).collect()
    assert {tuple(row)[:5] for row in found} == set(rows)
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = assign_shards(docs.coalesce(1), ["doc_id"], 16).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in found} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}
    assert assign_shards(no_docs, ["doc_id"], 16).count() == 0
    assert assign_shards(strange_docs, ["doc_id"], 16).count() == 4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (-5, 2000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), "links").collect()
    assert {r["node"]: r["component"] for r in found} == components({node for link in links for node in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "links").count() == 0


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, no_docs, strange_docs):
    prints = {i: simhash(text) for i, text, *_ in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(prints, close)
    for row in near_duplicate_groups(docs, "doc_id", "text").collect():
        assert row["fingerprint"] % (1 << 64) == prints[row["doc_id"]]
        assert row["component_id"] == expected[row["doc_id"]]
    with pytest.raises(ValueError):
        near_duplicate_groups(docs, "doc_id", "text", radius=3)
    assert near_duplicate_groups(no_docs, "doc_id", "text").count() == 0
    assert near_duplicate_groups(strange_docs, "doc_id", "text").count() == 4


def test_simhash_finds_every_pair_within_the_radius(spark):
    """Fingerprints built around a few centres, so that distances of 0 to 4 bits occur."""
    from loanlens.llm.simhash import near_links

    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.int64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
              for c in centres for _ in range(20)}
    for radius in (0, 2, 4):
        links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), radius)
        found = {r["node"]: r["component"] for r in connected_components(links, "links").collect()}
        close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= radius]
        assert {p: found.get(p, p) for p in prints} == components(prints, close)


def split_texts(docs, arrived):
    """Distinct arriving texts and the history of the others."""
    keyed = with_digests(docs, "doc_id", "text", arrived)
    return distinct_digests(keyed.where("arrived")), build_history(distinct_digests(keyed.where("not arrived")))


@pytest.mark.parametrize("part_digests", [exact_dedup.PART_DIGESTS, 3])
def test_exact_groups(docs, rows, no_docs, strange_docs, monkeypatch, part_digests):
    monkeypatch.setattr(exact_dedup, "PART_DIGESTS", part_digests)
    lower = lambda text: (text or "").encode().lower()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    found = resolve_duplicates(docs, "doc_id", "text", id_remainder("doc_id", 2) == 1).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, *_ in rows}
    for row in found:
        group = groups[lower(texts[row["doc_id"]])]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), row["doc_id"] == max(group))
        assert bytes(row["digest"]) == hashlib.sha256(lower(texts[row["doc_id"]])).digest()
    for arrived in (id_remainder("doc_id", 1) == 1, id_remainder("doc_id", 1) == 0):  # no arrivals, no history
        assert {r["keep_id"] for r in resolve_duplicates(docs, "doc_id", "text", arrived).collect()} == {
            max(group) for group in groups.values()}
        assert add_arrivals(*split_texts(docs, arrived)).count() == len(groups)
        assert resolve_duplicates(no_docs, "doc_id", "text", arrived).count() == 0
    odd = resolve_duplicates(strange_docs, "doc_id", "text", id_remainder("doc_id", 2) == 1).collect()
    assert sorted((r["group_size"], r["kept"]) for r in odd) == [(1, True), (3, False), (3, True), (3, True)]


@pytest.mark.parametrize("count", [1, 2, 5, 3000])
def test_perfect_hash_fills_every_slot_once(count):
    digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(count)), np.uint8).reshape(-1, 32)
    assert sorted(PerfectHash.build(digests).slot(digests)) == list(range(count))


def test_vector_groups(spark):
    """Made-up vectors: clusters around centres, equal ones, and ones that cannot be compared."""
    rng = np.random.default_rng(4)
    vectors = []
    for label in range(3):
        for size in (1, 2, 5, 150):
            centre = rng.standard_normal(16)
            vectors += [(label, (centre + 0.22 * rng.standard_normal(16)).tolist()) for _ in range(size)]
        vectors += [(label, rng.standard_normal(16).tolist()) for _ in range(300)]
        vectors += [(label, vectors[-1][1])] * 3
    odd = [(None, vectors[0][1]), (0, None), (0, [0.0] * 16), (0, [float("nan")] * 16), (0, [1.0, None]), (0, []),
           (0, [float("inf")] + [1.0] * 15), (1, [1e200] * 16), (1, [1e-200] * 16), (2, [1.0])]
    rows = [(i, *row) for i, row in enumerate(vectors + odd)]
    good = {i: (label, np.array(v + [0.0] * (16 - len(v)))) for i, label, v in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, (_, v) in good.items()}
    close = [(a, b) for a in good for b in good if a < b and good[a][0] == good[b][0] and unit[a] @ unit[b] >= 0.93]
    degree, expected = Counter(i for pair in close for i in pair), components([r[0] for r in rows], close)
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, label int, v array<double>"), "vec_id", "v",
                               "label", passes=8, window=32).collect()
    assert len(found) == len(rows)
    assert all(row["n_links"] <= degree[row["vec_id"]] for row in found)
    assert sum(row["n_links"] for row in found) >= 0.999 * 2 * len(close)
    assert np.mean([row["component_id"] == expected[row["vec_id"]] for row in found]) > 0.98
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in found)
    nothing = spark.createDataFrame([], "vec_id long, label int, v array<double>")
    assert near_vector_groups(nothing, "vec_id", "v", "label", passes=1).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.5])
def test_close_vectors_are_found_in_a_large_label(spark, shared):
    """Made-up vectors, evenly spread or around a common centre, with 500 close pairs among them."""
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    vectors = unit(np.sqrt(1 - shared) * unit(rng.standard_normal((20_000, 32))) + np.sqrt(shared) * unit(np.ones(32)))
    vectors[500:1000] = unit(vectors[:500] + 0.3 * unit(rng.standard_normal((500, 32))))
    close = (vectors[:500] * vectors[500:1000]).sum(axis=1) >= 0.93
    table = pa.table({"vec_id": np.arange(len(vectors)), "label": np.zeros(len(vectors), np.int64), "v": vectors.tolist()})
    found = {row["vec_id"]: row["component_id"] for row in near_vector_groups(
        spark.createDataFrame(table), "vec_id", "v", "label").where("vec_id < 1000").collect()}
    assert np.mean([found[i] == found[i + 500] for i in np.flatnonzero(close).tolist()]) > 0.97


def test_a_task_links_its_vectors_exactly_at_the_threshold():
    """Made-up unit vectors: pairs a little above and a little below the threshold, less apart than single precision tells."""
    rng = np.random.default_rng(3)
    first, other = np.linalg.qr(rng.standard_normal((300, 16, 2)))[0].transpose(2, 0, 1)
    cosine = 0.93 + np.where(np.arange(300) % 2 == 0, 1e-10, -1e-10)[:, None]
    rows = np.concatenate([first, cosine * first + np.sqrt(1 - cosine ** 2) * other])
    root = link_rows(np.tile(np.arange(300), 2), rows, 0.93, 64, 0.995, 0)
    assert (root[:300] == np.arange(300)).all()
    assert (root[300:] == np.where(np.arange(300) % 2 == 0, np.arange(300), np.arange(300, 600))).all()


def test_large_labels_need_few_deals():
    assert deals_needed(1_500_000, 65_536, 0.0, 0.93) <= 12
    assert deals_needed(15_000_000, 65_536, 0.0, 0.93) <= 2 * deals_needed(1_500_000, 65_536, 0.0, 0.93)


def test_close_vectors_without_ids(spark):
    rows = [(None, 1, [1.0, 0.0]), (None, 1, [1.0, 0.1]), (7, 1, [0.0, 1.0]), (8, 1, [0.1, 1.0]), (None, 1, [0.05, 1.0])]
    found = near_vector_groups(spark.createDataFrame(rows, "id long, label int, v array<double>"), "id", "v", "label").collect()
    assert sorted((row["id"] or 0, row["n_links"], row["component_id"] or 0) for row in found) == [
        (0, 1, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (8, 2, 7)]
