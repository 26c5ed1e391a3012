"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from fitloom.arrow import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = "digest row score kept shard count label fold rate length start n rank draw spans _salt _lookup_doc_id a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é ü 😀\x00 日本語\x1fx",
    "a\n\na\r\n a\n",
]
STOP_WORDS = "the of and to a in is that it for".split()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with extra columns that operators must ignore and pass through unchanged."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def words(rng, n, prefix="w"):
    """Generate ``n`` random words that are unlikely to repeat."""
    return [f"{prefix}{rng.randrange(10**7)}" for _ in range(n)]


def prose(rng, n_words):
    """Generate lines of synthetic sentences that include stop words."""

    def generate_word():
        syllables = rng.choices(
            "ba ko mi ru sel tan vo li pe nor".split(), k=rng.randint(1, 4)
        )
        return rng.choice(STOP_WORDS) if rng.random() < 0.35 else "".join(syllables)

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(n_words // 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(rng, n_words):
    """Generate low-quality text that is all uppercase, symbol-heavy or highly repetitive."""
    tokens = prose(rng, n_words).split(" ")
    variants = (
        [f"{w.upper()}!!" for w in tokens],
        [f"{w}###" for w in tokens],
        [w for w in tokens[::10] for _ in range(10)],
    )
    return " ".join(rng.choice(variants))


def make_graded_corpus(n, seed=0):
    """Generate ``n`` rows of (ID, text, quality label)."""
    rng = random.Random(seed)
    return [
        (i, (prose if i % 4 else junk)(rng, rng.randint(60, 200)), int(i % 4 > 0))
        for i in range(n)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
