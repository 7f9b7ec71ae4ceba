"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row rest doc document fingerprint component size weight copies count shard place copy words blocks n_words "
    "kept score label labels target start"
).split()

_SYLLABLES = "ba be ko ku la li mo mu na ne po ra ri sa so ta te vi".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, word_count, syllables=_SYLLABLES):
    """Generate `word_count` random pseudo-words, split into sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        | {"n_chars": row[1] and len(row[1]) or None}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def make_edge_case_rows(first_id=1_000):
    """Return rows covering null, blank and very long text, unusual whitespace, duplicate rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "Two words",
        "İstanbul ÀÉ\x0bK\x1cz  😀 \x00 x\r\n",
        generate_text(7, 30_000),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    duplicate_row = (first_id + 20, generate_text(8, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 20, generate_text(9, 45)),
        (None, generate_text(10, 50)),
        (-(2**63), generate_text(11, 40)),
    ]
