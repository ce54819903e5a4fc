"""Test cross-document line template deduplication against a reference that counts tokens in each leaf."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from adtally.llm import line_templates, queries
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    to_sorted_tuples,
    with_clashing_columns,
)

NAMES = ["ann", "ben", "cy", "dee", "ann", "ann"]


def shape(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens]
    return masked if "".join(masked).strip("<*>") else tokens


def expected_texts(rows, min_documents):
    def get_token_keys(line):
        tokens = shape(line)
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line):
        counts = [token_counts[key] for key in get_token_keys(line)]
        threshold = sorted(counts)[max(len(counts) - 2, 0) * 2 // 5] if counts else 0
        return tuple(
            token if count >= threshold else "<*>"
            for token, count in zip(shape(line), counts)
        )

    token_counts = Counter(
        key
        for _, text in rows
        for line in (text or "").split("\n")
        for key in get_token_keys(line)
    )
    docs_by_template = defaultdict(set)
    for row in rows:
        for line in filter(shape, (row[1] or "").split("\n")):
            docs_by_template[extract_template(line)].add(row)
    for doc_id, text in rows:
        retained_lines = [
            line
            for line in (text or "").split("\n")
            if len(docs_by_template[extract_template(line)]) < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines)


def page(number):
    """Build a forum page document with fictional names and addresses."""
    lines = [
        f"Posted by {NAMES[number]} in the main forum",
        generate_text(number, 9),
        "",
        (
            f" {number}:15\tReply to  u{number}@example.com "
            if number % 2
            else "9:00 Reply to https://example.com"
        ),
        f"{number} {number * 7}",
        "All rights reserved.",
    ]
    return number, "\n".join(lines)


def test_replaces_variable_fields_with_wildcards(spark):
    templates = line_templates.find_recurring_templates(
        documents(spark, map(page, range(6)))
    )
    expected = [
        "Posted by <*> in the main forum",
        "<*> Reply to <*>",
        "All rights reserved.",
    ]
    assert dict(templates.collect()) == dict.fromkeys(expected, 6)


def test_preserves_prose_blank_and_numeric_lines_without_python_udfs(
    spark, plans_behind
):
    result = line_templates.remove_recurring_lines(
        documents(spark, map(page, range(6))), keep_first=True
    )
    rows = result.orderBy("doc_id").collect()
    assert [(row.n_lines, row.removed) for row in rows] == [(6, [])] + [
        (6, [0, 3, 5])
    ] * 5
    assert (rows[0].text, rows[2].text) == (
        page(0)[1],
        f"{generate_text(2, 9)}\n\n2 14",
    )
    assert not re.search("Python|Arrow|Pandas", plans_behind(result))


def test_min_documents_counts_distinct_documents(spark):
    rows = [
        (1, "again\n" * 9),
        (2, "again"),
        (2, "again"),
        (3, "other"),
        (4, "other"),
        (None, "other"),
    ]
    result = line_templates.remove_recurring_lines(
        documents(spark, rows), min_documents=3
    )
    assert to_sorted_tuples(
        result.select("doc_id", "text").collect()
    ) == to_sorted_tuples([*rows[:3], (3, ""), (4, ""), (None, "")])


def test_edge_cases_and_large_leaves_match_reference(spark):
    rng = random.Random(0)
    lines = [
        " ".join(rng.choices(["a", "b", "c", "7", "x9"], k=rng.randrange(9)))
        for _ in range(1500)
    ]
    rows = make_edge_case_documents() + [
        (100 + start, "\n".join(lines[start : start + 5]))
        for start in range(0, 1500, 5)
    ]
    result = line_templates.remove_recurring_lines(
        with_clashing_columns(documents(spark, rows)), min_documents=2
    )
    assert to_sorted_tuples(
        result.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected_texts(rows, 2))
    assert result.select("key", "row", "found", "`a.b c`").distinct().collect() == [
        ("extra",) * 4
    ]


def test_empty_input_returns_no_rows(spark):
    assert line_templates.remove_recurring_lines(documents(spark, [])).count() == 0


def test_query_matches_reference(spark, small_dir):
    result = queries.line_template_dedup(spark, small_dir).collect()
    assert {row.doc_id: row.text for row in result} == dict(
        expected_texts(read_documents(small_dir), 5)
    )
    assert sum(row.n_removed for row in result) > 0
