"""Small synthetic corpora, edge-case rows that every operator must handle, and a reference union-find."""

import random

from pyspark.sql.functions import lit

from tests.helpers import dicts, frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

_SYLLABLES = "ba ke li mo nu pra ste vi wo zu é ß".split()

# Names that operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "row digest found key keys band node lane size slice origin identity language document lines words shingles first "
    "before copies partners templates best repeat_no _lane _carried_0 a.b"
).split()


def generate_text(seed, num_words):
    """Generate synthetic text that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É İ 🍐 a\x00b\u00a0c",
    "y" * 100_000,
    generate_text("long", 70_000),
]


def documents(spark, texts, **columns):
    """Create a documents DataFrame with IDs starting at 0. Each keyword argument sets a column from a list."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    for name, values in columns.items():
        for row, value in zip(rows, values, strict=True):
            row[name] = value
    return frame(spark, rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df):
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def collect_checked_results(df):
    """Collect rows as dicts, asserting that the ``with_colliding_columns`` columns are unchanged and dropping them."""
    rows = dicts(df)
    assert all(row.pop(name) == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def least_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
