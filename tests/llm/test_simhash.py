import itertools
import random

import numpy as np
import pytest
import xxhash

from slatecraft.llm import queries
from slatecraft.llm.components import find_connected_components
from slatecraft.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from slatecraft.session import ScratchSpace
from tests.llm.support import (
    ascii_lower,
    assert_passed_through,
    documents,
    replace_words,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import frame


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        members |= dict.fromkeys(merged := members[src] | members[dst], merged)
    return members


def brute_force_groups(rows: list[dict]) -> list[dict]:
    fingerprints = [(row["doc_id"], simhash(row["text"])) for row in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(distinct, 2)
        if (a ^ b).bit_count() <= 2
    ]
    members = components(distinct, near_pairs)
    return [
        dict(
            doc_id=doc_id,
            fingerprint=f"{fingerprint:016x}",
            component_id=min(
                (
                    i
                    for i, other in fingerprints
                    if other in members[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_query_matches_brute_force(spark, data_dir, given_rows):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), brute_force_groups(given_rows)
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for center in [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(8))]:
        bit_masks = [1, -(2**63), *(1 << bit for bit in rng.sample(range(1, 63), 5))]
        fingerprints |= {
            center ^ sum(rng.sample(bit_masks, rng.randrange(5))) for _ in range(25)
        }
    fingerprints_df = frame(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    pairs = itertools.combinations(sorted(fingerprints, reverse=True), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(
            find_near_duplicate_pairs(
                fingerprints_df, len(fingerprints), distance
            ).collect()
        )
        == expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [*itertools.pairwise(path), *((400, n) for n in range(300, 400))]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(50)]
    members = components({node for edge in edges for node in edge}, edges)
    edges_df = frame(
        spark, "node long, other long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    with ScratchSpace(spark) as scratch:
        roots = sorted(find_connected_components(edges_df, scratch).collect())
    assert roots == sorted(
        (node, min(component))
        for node, component in members.items()
        if node > min(component)
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, odd_rows):
    base_text = generate_text("base", 1500)
    variants = make_documents(
        replace_words(base_text, range(0, 40 * n, 40)) for n in range(30)
    )
    rows = odd_rows + [row | dict(doc_id=200 - row["doc_id"]) for row in variants]
    docs = documents(spark, rows)
    expected = brute_force_groups(rows)
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    actual_df = find_near_duplicate_groups(docs).selectExpr(
        "doc_id", hex_expr, "component_id"
    )
    assert_same_rows(actual_df, expected)
    # Two unrelated documents share doc_id 50, and each is the representative of its own group.
    representative_ids = [50, *{row["component_id"] for row in expected}]
    assert len({row["fingerprint"] for row in expected}) > len(representative_ids)

    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == sorted(
        representative_ids, key=str
    )
    assert list(deduplicated[0]) == docs.columns
    assert_passed_through(deduplicated)


def test_empty_input(no_docs):
    assert collect_rows(drop_near_duplicates(no_docs)) == []
