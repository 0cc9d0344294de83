"""Test SimHash near-duplicate groups against a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from gapscout.llm.queries import simhash_groups
from gapscout.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_similar_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, odd_rows, read_sample_table, min_reachable_ids
from tests.support import make_df, collect_sorted


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def close(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b c",
        "a\tB\x0bc\rd",
        "a b c d e",
        "É é \x1c x y z",
        "w w w w w w v",
    ]
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint())
    assert [value % 2**64 for _, value in collect_sorted(fingerprints_df)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(("distance", "block_size"), [(4, 256), (4, 8), (7, 256)])
def test_connected_components_match_pairwise_hamming_comparison(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_id in range(300):
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), rng.randint(1, distance + 1))
            for _ in range(1 if cluster_id else 200)
        ]
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(nodes),) * 2, bool)
    for src, dst in set(
        link_similar_fingerprints(
            make_df(spark, zip(nodes), "node bigint"), distance, block_size
        ).collect()
    ):
        adjacency[nodes.index(src), nodes.index(dst)] = True
    assert min_reachable_ids(nodes, adjacency | adjacency.T) == min_reachable_ids(
        nodes, close(sorted(fingerprints), distance)
    )


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_table(sample_dir, "documents")
    }
    groups = min_reachable_ids(
        list(fingerprints), close(list(fingerprints.values()), 4)
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted(simhash_groups(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    source_df = documents(spark, odd_rows())
    expected_groups = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (None, None),
        (6, 6),
        (7, 7),
        (-8, -8),
    ]
    assert collect_sorted(
        find_near_duplicate_groups(source_df), "doc_id", "component_id"
    ) == sorted(expected_groups, key=repr)
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        -8,
        1,
        4,
        5,
        5,
        6,
        7,
        None,
    ]
    assert drop_near_duplicates(documents(spark, [])).count() == 0
