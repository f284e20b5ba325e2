"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.operators.relational import literal_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages: a few function words, and the syllables that all other words are built from.
LANGUAGES = {
    "en": (
        "the of and to in is that it was for",
        "th er on an re he in ed nd ing st ly",
    ),
    "de": (
        "der die das und ist mit von zu den nicht",
        "sch ei ung ge be keit ä ü ch lich ver au",
    ),
    "fr": (
        "le la les de des un une et que pour",
        "é ou eau oi ment è aux ier ç elle tre eux",
    ),
}


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate `n_words` words of random text, deterministic for a given seed."""
    rng = random.Random(seed)
    function_words, syllables = map(str.split, LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            ["."] + [""] * 7
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return literal_table(
        spark,
        [
            (*row, len(row[1]) if row[1] is not None else None)
            for row in rows_with_defaults
        ],
        SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_columns = (
        "shard",
        "range",
        "start",
        "count",
        "row",
        "group",
        "block",
        "_measures",
        "_block",
        "_salt",
        "_size",
    )
    return df.withColumns(
        {name: F.lit("clash") for name in (*internal_columns, *names)}
    )


EDGE_CASE_ROWS = [
    (1000, None, None, None),
    (1001, "", "en", None),
    (1002, " \t\n\v\f\r", "en", ""),
    (1003, "12 + 34 = 46", None, "web"),
    (
        1004,
        "Ünï\u00a0cödé \U0001f600 \x00 İstanbul ΣΊΣΥΦΟΣ 漢字\u2028e\u0301 " * 5,
        "en",
        "web",
    ),
    (1005, generate_text(1005, 150_000), "en", "web"),
    (1006, "a" * 70_000, "en", "web"),
    (1007, generate_text(1007), "en", "web"),
    (1007, generate_text(1007), "en", "web"),
    (-1008, generate_text(1008), "en", "web"),
    (None, generate_text(1009), "en", "web"),
]
