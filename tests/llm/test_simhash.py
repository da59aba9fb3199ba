"""Test SimHash fingerprints, edges and groups against brute-force reference implementations."""

import random
import re
from functools import reduce
from itertools import pairwise
from operator import xor

import numpy as np
import pytest
import xxhash

from staylake.llm import queries
from staylake.llm.components import component_roots
from staylake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.made_up import table, collect_sorted_tuples


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Given fingerprints by ID, map each ID to the smallest ID in its connected component."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[node_id] % 2**64 for node_id in ids], "u8")
    components = {}
    for root_index in range(len(ids)):
        stack = [root_index]
        while stack:
            if ids[i := stack.pop()] not in components:
                components[ids[i]] = ids[root_index]
                distances = np.bitwise_count(values ^ values[i])
                stack += np.flatnonzero(distances <= max_distance).tolist()
    return components


def test_groups_match_brute_force(spark, sample_rows, tmp_path):
    rng = random.Random(1)
    revisions = [prose(rng, 1500)]
    while len(revisions) < 60:
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    extra_cases = [
        "A\x0bb\x0cC  É",
        "a b c É",
        "a b c é",
        "a\x1cb c",
        prose(rng, 100_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *extra_cases,
        *revisions,
        *(row["text"] for row in sample_rows("documents")),
    ]
    rows = list(zip(rng.sample(range(-9999, 9999), len(texts)), texts))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_connected_components(fingerprints).items()
    )
    assert (
        collect_sorted_tuples(queries.simhash_groups(spark, str(tmp_path))) == expected
    )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_skewed_buckets_preserves_components(
    spark, as_on_a_cluster, max_distance
):
    rng = random.Random(2)

    def flip_random_bits(centre):
        masks = (1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        return reduce(xor, masks, centre) - 2**63

    values = {
        flip_random_bits(centre)
        for centre in [rng.getrandbits(64)] * 1500 + [2**63] * 300
    }
    fingerprints_df = table(spark, "fingerprint long", zip(values))
    config = SimHashConfig(max_distance=max_distance, table_rows=300, crowd_rows=200)

    expected = reference_connected_components(
        {value: value for value in values}, max_distance
    )
    roots = dict(
        collect_sorted_tuples(
            component_roots(fingerprint_links(fingerprints_df, config))
        )
    )
    assert roots == {value: root for value, root in expected.items() if value != root}


def test_long_chains_resolve_to_component_roots(spark):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    pairs = [*pairwise(range(200)), *pairwise(shuffled)]
    edges_df = table(
        spark, "node long, parent long", [(max(pair), min(pair)) for pair in pairs]
    )

    expected = {node: 0 for node in range(1, 200)} | {
        node: 1000 for node in range(1001, 1200)
    }
    assert dict(collect_sorted_tuples(component_roots(edges_df))) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (prose(random.Random(seed), 50) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (6, a),
        (None, a),
        (6, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, [*rows, *((doc_id, d) for doc_id in range(100, 3000))])

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (5, a),
        (6, b),
        (8, None),
        (100, d),
    ]
    groups = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, rows[:6])), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 5), (5, 5), (5, 5), (6, 5), (6, 6)]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
