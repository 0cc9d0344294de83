"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key count digest lines windows chunks size rare word node score matches toxicity order".split()


def random_text(seed, num_words):
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs or plain texts, adding columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        make_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .selectExpr("*", *(f"'own' AS `{n}`" for n in CONFLICTING_COLUMN_NAMES))
    )


def odd_rows():
    """Return edge cases: null, empty, blank and very long texts, null ids, a duplicate row and an id with two texts."""
    multiline_text = "\n".join(random_text(f"line {i}", 30) for i in range(5))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n\n \n"),
        (4, multiline_text),
        (4, multiline_text),
        (5, random_text("five", 90)),
        (5, random_text("other five", 90)),
        (None, random_text("no id", 90)),
        (None, None),
        (6, random_text("long", 60_000)),
        (7, "ab" * 100_000),
        (-8, "𝔞 \0 İß 日本語"),
    ]


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def min_reachable_ids(ids, adjacency):
    """Map each id to the smallest id in its connected component, given a boolean adjacency matrix."""
    component_ids = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in component_ids:
                component_ids[ids[node]] = ids[root]
                stack += adjacency[node].nonzero()[0].tolist()
    return component_ids
