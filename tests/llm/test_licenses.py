"""Tests for the licence scan, checked against brute-force rule matching and pairwise overlap resolution."""

from __future__ import annotations

import re
from random import Random

import duckdb
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.licenses.rules import RULES
from shoptrail.llm.licenses.scan import scan_licenses
from tests.llm.support import documents, get_physical_plan
from tests.support import assert_same_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "CC BY-NC-SA 4.0. Logo: all rights reserved": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "This is not licensed under the GNU General Public License but the ISC license.": [
        "isc"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Submit licenses to the general public. Er kam mit dem Apache.": [],
}


def generate_pattern_examples(pattern: str) -> list[str]:
    examples = []

    @settings(max_examples=6, derandomize=True, phases=[Phase.generate], deadline=None)
    @given(st.from_regex(pattern.replace("[^ ]", "[a-z]"), fullmatch=True))
    def collect_example(text):
        examples.append(text.lower())

    collect_example()
    return examples


def brute_force(text: str) -> list[tuple]:
    padded_text = " " + text
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", padded_text):
            start, end = (padded_text.count(" ", 0, pos) for pos in match.span())
            detections.append((start, end, rule_index, rule.label, rule.priority))

    def suppresses(other: tuple, current: tuple) -> bool:
        if other[4] != current[4]:
            return (
                other[4] > current[4]
                and other[0] < current[1]
                and current[0] < other[1]
            )
        contains = other[0] <= current[0] and current[1] <= other[1]
        return contains and (other[:2] != current[:2] or other[2] < current[2])

    return [
        (*current, any(suppresses(other, current) for other in detections))
        for current in sorted(detections)
    ]


def test_every_rule_passes_its_prefilter_and_overlaps_are_resolved(spark):
    rng = Random(1)
    phrases = [
        phrase for rule in RULES for phrase in generate_pattern_examples(rule.pattern)
    ]
    texts = [*phrases, *(" ".join(rng.choices(phrases, k=12) * 2) for _ in range(60))]
    rows = scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id: row.detections for row in rows} == dict(
        enumerate(map(brute_force, texts))
    )
    assert {detection.rule for row in rows for detection in row.detections} == set(
        range(len(RULES))
    )


def test_selects_most_specific_label_without_python_udfs(spark):
    scanned = scan_licenses(documents(spark, list(enumerate(NOTICES))))
    plan = get_physical_plan(scanned)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    rows = scanned.sort("doc_id").collect()
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [row.score for row in rows[:3]] + [rows[-1].score] == [0.95, 0.8, 0.6, 0.0]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "MIT License, " * 20_000), *[(None, "a GPLv3")] * 2]
    scanned = scan_licenses(documents(spark, rows))
    assert_same_rows(
        scanned.selectExpr(
            "doc_id", "n_words", "size(detections)", "array_max(detections.start)"
        ),
        [
            (1, 0, 0, None),
            (2, 0, 0, None),
            (3, 40_000, 20_000, 39_998),
            (None, 2, 1, 1),
        ],
    )
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize("tricky", [False, True])
def test_query_matches_reference_sql(spark, data_root, tmp_path, tricky):
    data_dir = str(tmp_path) if tricky else f"{data_root}/sf0.01"
    if tricky:
        texts = [
            *NOTICES,
            None,
            "MİT license",
            "émit license mit_LICENSE\nApache--License mit",
        ]
        documents(spark, list(enumerate(texts))).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    connection = duckdb.connect()
    connection.register(
        "documents", queries.read_table(spark, data_dir, "documents").toArrow()
    )
    expected = connection.sql(queries.PLAIN_LICENSE_NAMES_SQL)
    actual = queries.license_notices(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected.fetchall())
    base_match_rows = [row for row in actual if row.n_base]
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in base_match_rows
    )
