"""Small synthetic corpora for tests."""

import random

from changefold.session import create_local_df


def make_random_text(seed, num_words, vocabulary=5000):
    """Generate a string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark, rows, clashing=()):
    """Build a (doc_id, text) DataFrame. ``clashing`` adds columns whose names collide with an operator's own."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'clash' as `{name}`" for name in clashing))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by id."""
    return {row[key]: row for row in df.collect()}


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
