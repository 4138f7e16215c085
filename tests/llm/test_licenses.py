"""License detection tests. Copyright holders and surrounding document text are synthetic."""

from __future__ import annotations

import textwrap
from importlib.resources import files

from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, text
from tests.support import values
from tidemark.llm.license_texts import TEXTS
from tidemark.llm.licenses import (
    canonical_digest,
    build_license_catalogue,
    scan_licenses,
)


def scan(frame, *texts):
    result_df = scan_licenses(frame(DOCS_SCHEMA, *enumerate(texts)))
    return [row[1:] for row in values(result_df, "doc_id", "license_id", "licenses")]


def test_matching_ignores_formatting_but_not_wording(frame):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit.upper(), 40), " * ").replace(
        "\n", "\r\n"
    )
    respelled = mit.replace("sublicense", "sub-licence").replace("HOLDERS", "\nOWNERS")
    bulleted = (
        bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "-").replace('"', "”")
    )
    assert (
        scan(
            frame,
            f"The MIT License (MIT)\n\nCopyright (c) 2031 Example Ltd\n{mit}",
            commented,
            f"© Someone\n{respelled}",
            f"# (C) 1999 Example University\n# All rights reserved.\n{bulleted}",
            mit.replace("free of charge", "for a fee"),
            f"{mit}\nThe Software shall not be used on Sundays.",
        )
        == [("MIT", ["MIT"])] * 3
        + [("BSD-3-Clause", ["BSD-3-Clause"])]
        + [(None, [])] * 2
    )


def test_detects_full_text_of_long_licenses(frame):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    cases = []
    for name in [*names, "Unlicense"]:
        full_text = (
            files("tidemark.llm")
            .joinpath("legal", f"{name}.txt")
            .read_text(encoding="utf-8")
        )
        terms = full_text.split("END OF TERMS")[0]
        cases += [
            (variant, name)
            for variant in (full_text, terms, textwrap.indent(full_text.upper(), "# "))
        ]
        # The extra clause is fictional and must prevent a match.
        cases.append((f"{terms}\nNot to be used on Sundays.", None))
    actual = scan(frame, *(variant for variant, _ in cases))
    assert [license_id for license_id, _ in actual] == [name for _, name in cases]


def test_detects_full_apache_header(frame):
    header = """
        # Copyright 2031 Example Ltd
        #
        # Licensed under the Apache License, Version 2.0 (the "License");
        # you may not use this file except in compliance with the License.
        # You may obtain a copy of the License at
        #
        #     https://www.apache.org/licenses/LICENSE-2.0
        #
        # Unless required by applicable law or agreed to in writing, software
        # distributed under the License is distributed on an "AS IS" BASIS,
        # WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        # See the License for the specific language governing permissions and
        # limitations under the License.
    """
    assert scan(frame, header) == [("Apache-2.0", ["Apache-2.0"])]


def test_matches_whole_paragraphs_and_lines(frame):
    assert scan(
        frame,
        f"{text(0, 50_000)}\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT",
        f"My tool\n\n{TEXTS['GPL-3.0-or-later']}\nint main() {{}}",
        f"Copyright 2020 Example. Released under the ISC licence.\n{text(1, 9)}",
        "It is not true that this is released under the MIT License.",
    ) == [
        (None, license_ids)
        for license_ids in (["CC-BY-NC-4.0", "MIT"], ["GPL-3.0-or-later"], ["ISC"], [])
    ]


def test_scans_edge_case_rows_with_custom_catalogue(frame):
    rows = [(1, None), (2, ""), (3, "?!"), (None, "Ours only")] + [
        (4, "ours, only")
    ] * 2
    docs = frame(
        f"{DOCS_SCHEMA}, license_id int, probe int", *((*row, 0, 0) for row in rows)
    )
    catalogue = frame(
        "license_id string, text string", ("Own", "OURS ONLY."), ("Void", "...")
    )
    result_df = scan_licenses(docs, catalogue).withColumn(
        "digest", F.col("digest").isNotNull()
    )
    unmatched = (False, None, [])
    matched = (True, "Own", ["Own"])
    assert values(result_df) == [
        (None, *matched),
        (1, *unmatched),
        (2, *unmatched),
        (3, *unmatched),
        (4, *matched),
    ]
    assert scan_licenses(frame(DOCS_SCHEMA), catalogue).count() == 0


def test_built_in_licenses_have_no_digest_collisions(spark):
    by_digest = build_license_catalogue(spark).groupBy(
        canonical_digest(F.col("text")).alias("digest")
    )
    assert (
        by_digest.agg(F.count_distinct("license_id").alias("n")).where("n > 1").count()
        == 0
    )
