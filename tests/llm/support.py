"""Small test corpora and shared helpers. All words and texts are synthetic."""

import random
import re
import string

import duckdb

from stallwise.sources.small_tables import small_table

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12345 !!! ...",
    "nul\x00byte and\xa0no-break separator",
    "ÉCOLE İstanbul Straße ΟΔΟΣ é 😀 漢字かな",
    "y" * 30_000,
    "again and " * 15_000,
]


def random_words(count, seed=0, letters="abcdefghiklmnoprstu"):
    """Generate ``count`` random words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count, seed=0, **options):
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(random_words(count, seed, **options))


def make_corpus(spark, texts, num_partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    documents = small_table(spark, enumerate(texts), "doc_id bigint, text string")
    return documents.repartition(num_partitions)


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by ``id_column``."""
    return {row[id_column]: row for row in df.collect()}


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER_ASCII)


def alphanumeric_words(text):
    """Lowercase A-Z and tokenize on ASCII punctuation, control characters and whitespace."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def smallest_reachable(ids, edges):
    """Map each ID to the smallest ID in its connected component using label propagation."""
    component = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def run_sql(sql, **tables):
    """Run ``sql`` in DuckDB against the named DataFrames and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
