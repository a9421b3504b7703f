"""Tests for fuzzy matching and clustering against a brute-force reference, using synthetic typos."""

import random
from collections import Counter

import pytest

from spanbook.operators.components import connected_components
from spanbook.operators.edit_distance import (
    MAX_BUCKET_SIZE,
    _candidates,
    _init_signatures,
    find_fuzzy_matches,
)
from spanbook.operators.single_edits import build_single_edit_edges
from spanbook.plans.leave.identity import (
    email_variant_groups,
    unknown_email_suggestions,
)
from tests.brute_force import (
    find_connected_components,
    edit_distance,
    find_one_edit_pairs,
)
from tests.support import Tables, assert_same_rows, create_df, collect_tuples

LETTERS = "ab😀é"


def generate_misspellings(seed, count):
    """Generate short strings and variants of a long string, causing many signature collisions."""
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        text = rng.choice(["", "ab", "abba😀", "a.long.placeholder@mail.example"])
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            letter = rng.choice([*LETTERS, ""])
            text = text[:position] + letter + text[position + rng.randrange(2) :]
        texts.add(text)
    return sorted(texts)


def create_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string")


def folded(email):
    return email.strip(" ").lower()


@pytest.mark.parametrize("max_bucket", [2, MAX_BUCKET_SIZE], ids=["refined", "direct"])
def test_finds_all_matches_within_two_edits(spark, max_bucket):
    probes = generate_misspellings(1, 200)
    targets = generate_misspellings(2, 300)
    matches_df = find_fuzzy_matches(
        create_text_df(spark, probes), create_text_df(spark, targets), max_bucket
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in probes for b in targets]
    assert_same_rows(
        matches_df.distinct(), [pair for pair in all_pairs if pair[2] <= 2]
    )


def test_dissimilar_strings_with_shared_signature_are_not_candidates(spark):
    texts = [
        f"{name}@mail.example" for name in ("abcde", "fghij", "klmno", "pqrst", "uvwxy")
    ]
    probes_df = create_text_df(spark, ["abcdz@mail.example"])
    targets_df = create_text_df(spark, texts)
    assert (
        _candidates(
            _init_signatures(probes_df), _init_signatures(targets_df), MAX_BUCKET_SIZE
        ).count()
        == 1
    )
    assert collect_tuples(find_fuzzy_matches(probes_df, targets_df)) == [
        ("abcdz@mail.example", texts[0], 1)
    ]


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    texts = generate_misspellings(3, 400)
    edges = collect_tuples(build_single_edit_edges(create_text_df(spark, texts)))
    assert all(edit_distance(*edge) == 1 for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        find_one_edit_pairs(texts)
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(f"{number}@mail.example " for number in range(20_000))
    texts = [text, f"{text[:-1]}!", f"!{text[1:-1]}?"]
    assert find_connected_components(
        collect_tuples(build_single_edit_edges(create_text_df(spark, texts)))
    ) == {frozenset(texts[:2])}

    text = text[:5_000]
    probes_df = create_text_df(spark, [f"!{text[:-1]}", f"!{text[:-1]}??"])
    assert collect_tuples(
        find_fuzzy_matches(probes_df, create_text_df(spark, [text]))
    ) == [(f"!{text[:-1]}", text, 2)]


def test_clique_produces_linear_number_of_edges(spark):
    texts = [f"a{chr(code_point)}b" for code_point in range(0x4E00, 0x5000)]
    assert (
        build_single_edit_edges(create_text_df(spark, texts)).count() == len(texts) - 1
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(150)]
    edges += [("hub", f"spoke {n}") for n in range(100)]
    edges += [tuple(map(str, rng.sample(range(200), 2))) for _ in range(90)]
    edges += [("last hub", f"early spoke {n}") for n in range(100)]
    components_df = connected_components(
        create_df(spark, [*edges, ("x", "x"), ("y",)], "a string, b string")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in find_connected_components(edges)
            for node in component
        ],
    )


def test_suggests_closest_employee_for_unknown_emails(spark, tables):
    known_emails, employee_by_email = set(), {}
    for employee_id, email in sorted(tables.rows("employees")):
        if email is not None:
            known_emails.add(email.strip(" "))
            employee_by_email.setdefault(folded(email), (employee_id, email))
    employee_by_email.pop("", None)

    expected = []
    for email in (
        {row[3] for row in tables.rows("leave_template_rows")} - known_emails - {None}
    ):
        candidates = [
            (edit_distance(folded(email), address), employee)
            for address, employee in employee_by_email.items()
        ]
        distance, employee = min(candidates)
        expected.append(
            (email, *employee, distance) if distance <= 2 else (email, None, None, None)
        )
    assert_same_rows(unknown_email_suggestions(spark, tables.folder), expected)


def test_groups_email_variants(spark, tables):
    employee_counts = Counter(
        folded(email) for _, email in tables.rows("employees") if email
    )
    template_emails = {
        folded(row[3]) for row in tables.rows("leave_template_rows") if row[3]
    }
    groups = find_connected_components(
        find_one_edit_pairs(
            [text for text in template_emails | set(employee_counts) if "@" in text]
        )
    )
    assert_same_rows(
        email_variant_groups(spark, tables.folder),
        [
            (
                address,
                min(group),
                len(group),
                sum(employee_counts[member] for member in group),
            )
            for group in groups
            for address in group
        ],
    )


def test_long_typo_chain_forms_single_group(spark, tmp_path):
    chain = [f"{'b' * n}{'a' * (300 - n)}@mail.example" for n in range(300)]
    tables = Tables.write(tmp_path, employees=list(enumerate(chain)))
    expected = [(address, chain[0], 300, 300) for address in chain]
    assert_same_rows(email_variant_groups(spark, tables.folder), expected)
