"""Add noise to clean counterparty names to simulate bank-feed descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import compute_once, null_if_empty
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.functions.feed_text import normalize_words, remove_spaces

# Probability of each noise effect, sampled independently for every row.
NOISE_PROBABILITIES = {
    "truncated": 0.35,
    "with_reference": 0.45,
    "reordered": 0.3,
    "glued": 0.3,
}

TRUNCATION_LENGTH = 6


def add_noise(
    df: DataFrame,
    seed: int,
    name: Column | str = "merchant_name",
    channel: Column | str = "POS",
) -> DataFrame:
    """Add the uppercased party `name`, a flag per effect in `NOISE_PROBABILITIES`, and the noisy `description`.

    Name and description are null when the party name has no letters. `channel` is a column or a string literal.
    """
    rng = SeededRandom(seed, "txn_id")
    clean_name = F.col("name")
    channel = F.lit(channel)
    display_name = F.when(
        F.col("truncated"), F.substring(remove_spaces(clean_name), 1, TRUNCATION_LENGTH)
    ).otherwise(clean_name)
    reference = F.conv(F.floor(rng.skewed("code", 36**2, 36**6)).cast("string"), 10, 36)
    body = F.concat_ws(
        " ",
        display_name,
        F.when(F.col("with_reference"), F.concat(F.lit("REF:"), reference)),
    )
    prefix = F.when(~F.col("reordered"), channel)
    suffix = F.when(F.col("reordered"), channel)
    description = F.col("description")
    return (
        compute_once(df, name=null_if_empty(normalize_words(F.upper(name))))
        .withColumns(
            {
                effect: rng.chance(effect, probability)
                for effect, probability in NOISE_PROBABILITIES.items()
            }
        )
        .withColumn(
            "description",
            F.when(clean_name.isNotNull(), F.concat_ws(" ", prefix, body, suffix)),
        )
        .withColumn(
            "description",
            F.when(F.col("glued"), remove_spaces(description)).otherwise(description),
        )
    )
