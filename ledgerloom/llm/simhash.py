"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance.

Texts are read once and only their fingerprints are shuffled. Fingerprints are deduplicated before the search in
`gray_index`, so a large group of exact duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.frames import apply_text_udf
from ledgerloom.llm.gray_index import find_spanning_edges
from ledgerloom.llm.words import to_utf8_bytes
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in over half of the shingle hashes, duplicates included.

    Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and null or blank text
    hashes to zero.
    """
    return apply_text_udf(partial(_simhash_batch, shingle_words), text, "bigint")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id` for every input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null and empty texts are linked like any other. Duplicate rows each produce
    an output row. A row with a null id is assigned to its cluster but ignored when choosing `component_id`. Columns
    other than `doc_id` and `text` are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    component_ids = _select_representatives(fingerprints, max_distance).select(
        "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )
    clustered = skew_safe_join(
        fingerprints, materialize(component_ids, "classes"), "fingerprint"
    )
    return clustered.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster from `cluster_near_duplicates`, unchanged.

    Null ids sort last. Ties on the id are broken deterministically by row content, so exactly one row is kept.
    """
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).filter("document = keeper")
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    # Cast to the exact materialised key type so that the join reuses the aggregation's shuffle of the texts.
    join_key = (
        _document_key()
        .cast(representatives.schema["document"].dataType)
        .alias("document")
    )
    deduped_docs = docs.groupBy(join_key).agg(
        F.min_by(F.struct("*"), tiebreaker).alias("row")
    )
    return deduped_docs.join(representatives, "document").select("row.*")


def _document_key() -> Column:
    """Return a struct key that identifies a document. The smallest key in a cluster is its representative."""
    is_null_id = F.isnull("doc_id").alias("no_id")
    text_hash = F.xxhash64("text").alias("digest")
    return F.struct(is_null_id, "doc_id", text_hash).alias("document")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            _document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest `document` key and its cluster's smallest key (`keeper`)."""
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document")),
        "fingerprints",
    )
    edges = find_spanning_edges(
        deduped.select(F.col("fingerprint").alias("code")), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_keys = (
        components.join(deduped, "fingerprint")
        .groupBy("component")
        .agg(F.min("document").alias("keeper"))
    )
    representatives = skew_safe_join(
        components, materialize(min_keys, "keepers"), "component"
    ).drop("component")
    return deduped.join(representatives, "fingerprint", "left").withColumn(
        "keeper", F.coalesce("keeper", "document")
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
