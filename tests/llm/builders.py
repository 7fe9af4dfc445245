"""Builders for small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random

from petrichor.sources.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "en": ("th", "er", "on", "an", "re", "he", "in", "ed", "nd", "st", "ing"),
    "es": ("ci", "ón", "ue", "as", "ña", "ll", "do", "ez", "os", "rr", "que"),
    "ru": ("ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко", "при"),
}
INSULTS = ("blockhead", "numbskull", "dimwit")


def generate_text(seed: int, n_words: int = 60, language: str = "en") -> str:
    """Generate text from random syllables. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(
    text: str, seed: int, n_edits: int, replacements=("x", "y", "z")
) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(replacements)
    return " ".join(words)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs from 0, in three partitions."""
    return create_local_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
