"""Parse bank feed descriptions into structured fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import feed_text
from ledgerloom.functions.columns import literal_map, null_if_empty

CHANNEL_DISPLAY_NAMES = {
    "FPS": "Faster payment",
    "BACS": "Bank transfer",
    "POS": "Card payment",
    "DD": "Direct debit",
    "SO": "Standing order",
    "ATM": "Cash machine",
    "CHQ": "Cheque",
    "CASH": "Cash",
}


def split_descriptions(df: DataFrame) -> DataFrame:
    """Add `channel`, `payer_text`, `reference`, `week` and a readable `description_cleaned`. Missing fields are null.

    Reference codes and week numbers are removed first so that their letters do not end up in the payer's name.
    """
    text = F.col("_text")
    stopword_pattern = feed_text.whole_word(
        (*feed_text.CHANNELS, *feed_text.FILLER_WORDS)
    )
    normalized_text = F.regexp_replace(
        F.regexp_replace(text, feed_text.WEEK_NUMBER_PATTERN, " "),
        feed_text.CHANNEL_PREFIX_PATTERN,
        "$1 ",
    )
    display_text = F.concat_ws(
        ": ",
        F.try_element_at(literal_map(CHANNEL_DISPLAY_NAMES), "channel"),
        F.initcap("payer_text"),
    )
    return (
        df.withColumn("_text", F.upper("description_raw"))
        .withColumn(
            "reference", F.regexp_extract(text, feed_text.REFERENCE_CODE_PATTERN, 1)
        )
        .withColumn(
            "_text", F.regexp_replace(text, feed_text.REFERENCE_CODE_PATTERN, " ")
        )
        .withColumn("week", F.regexp_extract(text, feed_text.WEEK_NUMBER_PATTERN, 1))
        .withColumn("_text", normalized_text)
        .withColumn(
            "channel",
            F.regexp_extract(text, feed_text.whole_word(feed_text.CHANNELS), 0),
        )
        .withColumn(
            "payer_text",
            feed_text.normalize_words(F.regexp_replace(text, stopword_pattern, " ")),
        )
        .withColumns(
            {
                name: null_if_empty(name)
                for name in ("channel", "payer_text", "reference", "week")
            }
        )
        .withColumns(
            {"week": F.col("week").cast("int"), "description_cleaned": display_text}
        )
        .withColumn("description_cleaned", null_if_empty("description_cleaned"))
        .drop("_text")
    )
