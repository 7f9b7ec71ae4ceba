"""Graph operators over spellings, payers and accounts. Records that share a key link to that key, never pairwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.money import total
from ledgerloom.operators.distances import compute_shortest_distances
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.income import with_payer
from ledgerloom.schemas import MONEY_TOTAL_TYPE
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, materialize_in_small_files, rows_per_task

# Shorter spellings are too often within one edit of an unrelated name.
MIN_FUZZY_MATCH_LENGTH = 7

_PREFIX_LENGTH = 3
_DIGEST_LENGTH = 64

# Number of patterns generated for a shared suffix. A shared prefix generates more.
_PATTERNS_PER_END = 2 * _PREFIX_LENGTH


def cluster_spellings(ledger: DataFrame) -> DataFrame:
    """Cluster each user's counterparty spellings that differ by truncation, appended characters or a single typo."""
    spellings = materialize_in_small_files(
        with_payer(ledger)
        .groupBy("user_id", F.col("payer").alias("spelling"))
        .agg(F.count("*").alias("txns")),
        "spellings",
    ).withColumn("node", F.concat_ws(" ", "user_id", "spelling"))
    num_partitions = max(
        ledger.sparkSession.sparkContext.defaultParallelism,
        spellings.count() // rows_per_task(spellings),
    )
    components = connected_components(_build_spelling_edges(spellings)).repartition(
        num_partitions, "node"
    )
    labelled = spellings.repartition(num_partitions, "node").join(
        components, "node", "left"
    )
    clustered = labelled.withColumn("component", F.coalesce("component", "node")).drop(
        "node"
    )
    return (
        SkewAwareGroups.of(
            materialize_in_small_files(clustered, "clustered"), "component"
        )
        .overall(
            commonest=F.min(F.struct(-F.col("txns"), "spelling")),
            cluster_size=F.count("*"),
        )
        .rows.select(
            "user_id",
            "spelling",
            "txns",
            F.col("commonest.spelling").alias("canonical"),
            "cluster_size",
        )
    )


def _build_spelling_edges(spellings: DataFrame) -> DataFrame:
    """Build edges between spellings where one is a prefix of the other or the edit distance is one.

    Each spelling is expanded into patterns: its prefixes, and variants with a wildcard replacing or inserted before
    each character. Each pattern links it to the minimum spelling that owns the pattern (a proper prefix is not
    owned). A single edit leaves either the prefix or the suffix unchanged, so these serve as blocking keys: only
    spellings that share one with another spelling need to be expanded.
    """
    spelling = F.col("spelling")
    length = F.length("spelling")
    prefix = F.left(spelling, F.lit(_PREFIX_LENGTH))
    suffix = F.right(spelling, F.lit(MIN_FUZZY_MATCH_LENGTH - _PREFIX_LENGTH))

    def build_pattern(text: Column, is_owned: Column | bool) -> Column:
        return F.struct(
            _hash_if_long(text).alias("pattern"), F.lit(is_owned).alias("owned")
        )

    def build_edit_patterns(start: int, stop: Column) -> Column:
        def build_wildcards_at(pos: Column) -> Column:
            return F.array(
                *(
                    build_pattern(
                        F.overlay(spelling, F.lit("?"), pos, replace_len), True
                    )
                    for replace_len in (0, 1)
                )
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(start), stop), build_wildcards_at)
        )

    prefix_lengths = F.sequence(F.lit(MIN_FUZZY_MATCH_LENGTH), length)
    truncation_patterns = F.transform(
        prefix_lengths, lambda end: build_pattern(F.left(spelling, end), end == length)
    )
    same_prefix_patterns = F.concat(
        truncation_patterns, build_edit_patterns(_PREFIX_LENGTH + 1, length)
    )
    patterns = F.when(F.col("shared") == prefix, same_prefix_patterns).otherwise(
        build_edit_patterns(1, F.lit(_PREFIX_LENGTH))
    )
    with_blocking_keys = spellings.filter(length >= MIN_FUZZY_MATCH_LENGTH).withColumn(
        "shared", F.explode(F.array(prefix, suffix))
    )
    return (
        SkewAwareGroups.of(
            with_blocking_keys, "user_id", "shared", weight=_PATTERNS_PER_END
        )
        .overall(sharers=F.count("*"))
        .apply(
            lambda df: df.filter(F.col("sharers") > 1).select(
                "user_id", "shared", "node", F.inline(patterns)
            )
        )
        .overall("pattern", a=F.min(F.when(F.col("owned"), F.col("node"))))
        .rows.select("a", F.col("node").alias("b"))
    )


def _hash_if_long(text: Column) -> Column:
    """Replace text longer than a SHA-256 digest with its digest, to limit shuffle size."""
    return F.when(F.length(text) > _DIGEST_LENGTH, F.sha2(text, 256)).otherwise(text)


def find_payer_rings(ledger: DataFrame) -> DataFrame:
    """Find rings of accounts connected through the payers of their suspicious credits."""
    is_suspicious = (
        terms.is_credit()
        & terms.has_source(*terms.PEER_SOURCES)
        & terms.has_flag(*terms.SUSPICIOUS_FLAGS)
    )
    payments = materialize(
        with_payer(ledger.filter(is_suspicious))
        .groupBy("user_id", "payer")
        .agg(total("amount", terms.is_home_currency()).alias("inflow")),
        "payments",
    ).withColumns(
        {
            "a": F.concat(F.lit("payer "), "payer"),
            "b": F.concat(F.lit("user "), "user_id"),
        }
    )
    users = payments.groupBy("user_id", F.col("b").alias("node")).agg(
        total("inflow").alias("inflow")
    )
    payers = payments.select("payer", F.col("a").alias("node")).distinct()
    nodes = union_by_name([users, payers]).join(connected_components(payments), "node")
    return (
        SkewAwareGroups.of(nodes, "component")
        .overall(
            ring_id=F.min("user_id"),
            ring_users=F.count("user_id"),
            ring_payers=F.count("payer"),
            ring_inflow=F.sum("inflow"),
        )
        .rows.filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            "ring_id",
            "ring_users",
            "ring_payers",
            F.col("ring_inflow").cast(MONEY_TOTAL_TYPE),
        )
    )


def peer_risk_distance(ledger: DataFrame, max_users_per_peer: int = 10) -> DataFrame:
    """Return each account's nearest recipient of fraudulent payroll and the distance to it in shared-peer hops.

    Peers with more than `max_users_per_peer` users are treated as businesses and excluded, since sharing one does
    not imply a relationship between users.
    """
    contacts = materialize(
        with_payer(ledger.filter(terms.has_source("p2p")))
        .select("payer", "user_id")
        .distinct(),
        "contacts",
    )
    with_user_counts = (
        SkewAwareGroups.of(contacts, "payer").overall(users=F.count("*")).rows
    )
    edges = materialize(
        with_user_counts.filter(F.col("users").between(2, max_users_per_peer)).drop(
            "users"
        ),
        "links",
    )
    is_origin = F.bool_or(
        (terms.is_credit() & terms.has_source("fraud_like")).eqNullSafe(True)
    )
    users = materialize(
        ledger.groupBy("user_id").agg(is_origin.alias("is_origin")), "users"
    )
    distances = compute_shortest_distances(
        users.filter("is_origin").select("user_id"), edges
    )
    self_origin = F.when(F.col("is_origin"), F.col("user_id"))
    return users.join(distances, "user_id", "left").select(
        "user_id",
        F.when(F.col("is_origin"), 0).otherwise(F.col("distance")).alias("distance"),
        F.coalesce(self_origin, "nearest_origin").alias("nearest_origin"),
    )
