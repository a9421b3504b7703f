"""Synthetic documents and reference implementations shared by the corpus tests."""

import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb

from tests.brute_force import find_connected_components
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row_key row size kept host count offset spans segments group".split()
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(seed)
    edited_words = words(text)
    for position in rng.sample(range(len(edited_words)), n_edits):
        edited_words[position] = f"edit{seed}x{position}"
    return " ".join(edited_words)


def make_edge_case_documents():
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9000, None, "a"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c", "a"),
        (9003, "one", "a"),
        (9004, "\ufeff😀 no\xa0break\x00nul \x1c\n\n end ", None),
        (9005, generate_text("long", 30_000), "b"),
        (9006, "x" * 100_000, "b"),
        *[(9007, generate_text("repeated", 80), "a")] * 3,
        (9008, generate_text("one id", 80), "a"),
        (9008, generate_text("two texts", 80), "b"),
        (None, generate_text("no id", 80), "a"),
        (None, generate_text("no id either", 80), None),
        (None, None, None),
        (-(2**62), generate_text("negative", 80), "b"),
    ]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    return with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def load_sample_documents(tables):
    return [
        (doc_id, text, source)
        for doc_id, text, _, source, _ in tables.rows("documents")
    ]


def run_sql(query, view_name, path):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {view_name} AS FROM '{path}'")
        return connection.sql(query).fetchall()


def build_shingle_set(text, shingle_size):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def compute_expected_near_duplicates(rows, shingle_size, threshold_pct):
    """Return each row's ID, shingle count, component and keep flag by exact Jaccard similarity."""
    shingle_sets = [build_shingle_set(row[1], shingle_size) for row in rows]
    postings = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[i][0] is not None else []:
            postings[shingle].append(i)
    pairs = {
        pair
        for group in set(map(tuple, postings.values()))
        for pair in combinations(group, 2)
    }
    edges = [
        (rows[a][0], rows[b][0])
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {
        node: min(group) for group in find_connected_components(edges) for node in group
    }
    return [
        (
            row[0],
            len(shingles),
            component_ids.get(row[0], row[0]),
            component_ids.get(row[0], row[0]) == row[0],
        )
        for row, shingles in zip(rows, shingle_sets)
    ]
