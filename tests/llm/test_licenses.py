"""Tests for license detection. All files and copyright holders are fictional."""

import math
import random

import pytest

from tests.llm.corpora import documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm.license_templates import NOTICES, PROPRIETARY
from txfeatures.llm.licenses import UNRECOGNISED, scan_licenses

LONG_TEXT = "\n".join(generate_text(random.Random(seed), 50) for seed in range(3000))
MIT_FILE = (
    f"Copyright (c) 2020 Nobody\nAll rights reserved.\n\n{NOTICES['MIT']}, and so on."
)
GPL_HEADER = """#!/bin/sh
# Copyright 2020 Nobody
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public Licence as published by
# the Free Software Foundation; either version 2 of the Licence.
echo hello
"""
NO_LICENSE_RESULT = (None, None, None)

# Maps each path to (text, (expected license, origin, path of the declaring file)).
FILE_TREE_CASES = {
    "a/LICENSE.txt": (MIT_FILE, ("MIT", "license_file", "a/LICENSE.txt")),
    "a/main.py": ("print(1)", ("MIT", "inherited", "a/LICENSE.txt")),
    "a/x/y/z/null.py": (None, ("MIT", "inherited", "a/LICENSE.txt")),
    "./a//x/empty.py": ("", ("MIT", "inherited", "a/LICENSE.txt")),
    "a/license.py": ("renew(driving_license)", ("MIT", "inherited", "a/LICENSE.txt")),
    "a/run.sh": (GPL_HEADER, ("GPL-2.0", "header", "a/run.sh")),
    "a/v/COPYING": (
        "Apache License\nVersion 2.0",
        ("Apache-2.0", "license_file", "a/v/COPYING"),
    ),
    "a/v/w/lib.c": ("int x;", ("Apache-2.0", "inherited", "a/v/COPYING")),
    "a/own/LICENSE": ("Ask us first.", (UNRECOGNISED, "license_file", "a/own/LICENSE")),
    "a/own/f.c": ("int y;", (UNRECOGNISED, "inherited", "a/own/LICENSE")),
    "ab/main.py": ("print(2)", NO_LICENSE_RESULT),
    "b/long.md": (
        f"{LONG_TEXT}\nLicensed under CC BY-SA 4.0.",
        ("CC-BY-SA-4.0", "header", "b/long.md"),
    ),
    "b/tag.c": (
        "// SPDX-License-Identifier: BSD-3-Clause",
        ("BSD-3-Clause", "header", "b/tag.c"),
    ),
    "b/closed.md": ("All rights reserved.", (PROPRIETARY, "header", "b/closed.md")),
    "t/LICENSE-A": ("MIT License", ("MIT", "license_file", "t/LICENSE-A")),
    "t/LICENSE-B": ("ISC License", ("ISC", "license_file", "t/LICENSE-B")),
    "t/tie.c": ("", ("ISC", "inherited", "t/LICENSE-B")),
    None: ("no path", NO_LICENSE_RESULT),
}


def test_license_is_declared_or_inherited_from_nearest_directory(spark):
    paths = [*FILE_TREE_CASES, "a/main.py"]
    rows = [
        (list(FILE_TREE_CASES).index(path) or None, FILE_TREE_CASES[path][0], path)
        for path in paths
    ]
    results = scan_licenses(documents(spark, rows, "path")).collect()
    assert {row.path: row[2:5] for row in results} == {
        path: case[1] for path, case in FILE_TREE_CASES.items()
    }
    assert len(results) == len(rows)


def test_similarity_is_tf_idf_cosine_and_root_license_applies_to_all_files(spark):
    templates_df = spark.createDataFrame(
        [("A", "free use"), ("B", "no use")], ["license", "text"]
    )
    files_df = documents(
        spark, [(1, "Free use, free", "LICENSE"), (2, "", "x/y")], "path"
    )
    rare_term_idf = 1 + math.log(3 / 2)
    repeated_term_tf = 1 + math.log(2)
    notice_vector = [repeated_term_tf * rare_term_idf, 1, rare_term_idf, rare_term_idf]
    template_vector = [rare_term_idf, 1, rare_term_idf, 0]
    dot_product = sum(x * y for x, y in zip(notice_vector, template_vector))
    expected_similarity = pytest.approx(
        dot_product / math.hypot(*notice_vector) / math.hypot(*template_vector)
    )
    assert (
        collect_sorted_rows(
            scan_licenses(files_df, templates_df), "license", "similarity"
        )
        == [("A", expected_similarity)] * 2
    )


def test_empty_input_returns_no_licenses(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, [], "path"))) == []
