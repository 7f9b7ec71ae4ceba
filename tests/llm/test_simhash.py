import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import jobs
from ledgerloom.llm.gray_index import find_spanning_edges
from ledgerloom.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from ledgerloom.skew import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    read_table,
    collect_dicts,
    collect_tuples,
    with_settings,
)

UINT64_MASK = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: frozenset(members) for node, members in components.items()}


def find_pairs_within_distance(codes, max_distance=3):
    return [
        (a, b)
        for a, b in itertools.combinations(codes, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def compute_expected_clusters(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    codes = {code for _, code in fingerprints}
    cluster_by_code = classes(codes, find_pairs_within_distance(codes))
    ids_by_cluster = {}
    for doc_id, code in fingerprints:
        ids_by_cluster.setdefault(cluster_by_code[code], set()).add(doc_id)
    return [
        (
            doc_id,
            code,
            min(ids_by_cluster[cluster_by_code[code]] - {None}, default=None),
        )
        for doc_id, code in fingerprints
    ]


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("distance", "page_rows"), [(3, 250_000), (3, 12), (0, 250_000), (6, 250_000)]
)
def test_index_connected_components_match_brute_force(spark, distance, page_rows):
    rng = random.Random(distance)
    codes = {0, 1, UINT64_MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(300))}
    for centre in rng.sample(sorted(codes), 3):
        codes |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            for _ in range(250)
        }
    codes |= set(
        itertools.accumulate(
            range(21), lambda code, step: code ^ (7 << 3 * step), initial=12_345
        )
    )
    codes = [to_signed_int64(code) for code in codes]

    with with_settings(spark, {MAX_GROUP_ROWS_SETTING: str(page_rows)}):
        edges = collect_tuples(
            find_spanning_edges(
                spark.createDataFrame([(code,) for code in codes], "code bigint"),
                distance,
            )
        )
    assert classes(codes, edges) == classes(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_dense_cluster_returns_spanning_edges_instead_of_all_pairs(spark):
    assert find_spanning_edges(spark.range(1_024).toDF("code"), 3).count() < 4 * 1_024


def test_clusters_match_brute_force_on_edge_cases(spark, either_route):
    base_text = generate_text(1, 500)
    rows = [
        *make_edge_case_rows(),
        *((n, perturb_text(base_text, n)) for n in range(30)),
        (40, base_text.upper()),
        (41, base_text),
    ]
    actual = collect_tuples(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    expected = [
        (doc_id, to_signed_int64(code), component)
        for doc_id, code, component in compute_expected_clusters(rows)
    ]
    assert_same_rows(actual, expected)
    assert len({code for _, code, component in actual if component == 0}) > 3


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 300) for seed in (1, 2, 3))
    rows = [
        (5, first, "fr"),
        (5, first, "de"),
        (9, first),
        (None, first),
        (5, second),
        (None, third),
    ]
    rows += [(7, ""), (8, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(5, first, "de"), (5, second, None), (None, third, None), (7, "", None)]
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text", "lang"), expected
    )
    assert {row["fingerprint"] for row in collect_dicts(deduplicated_df)} == {"mine"}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table(data_dir / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{code:016x}", component)
        for doc_id, code, component in compute_expected_clusters(rows)
    ]
    assert_same_rows(
        collect_tuples(jobs.near_duplicates(spark, str(data_dir / "sf0.001"))), expected
    )
