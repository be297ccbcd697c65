"""The projects, copyright holders and notices in this file are made up for the tests."""

import re
from collections import Counter
from math import hypot, log

import pytest
from pyspark.sql.functions import col, when

from loadbay.llm.license_templates import standard_templates
from loadbay.llm.licenses import match_best_templates, scan_licenses
from tests.llm.corpus import generate_text
from tests.support import bag, make_df, values

MIT_FILE = """Copyright (c) 2031 Nobody

Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.
"""
GPL_HEADER = """# Copyright 2031 Nobody. All rights reserved.
#
# This tool is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
print("hello")
"""
# Maps each file path to its text and its expected license, basis and license path.
REPO_TREE = {
    "app/LICENSE": (MIT_FILE, "MIT", "own", "app/LICENSE"),
    "app/main.py": ("pass", "MIT", "inherited", "app/LICENSE"),
    "/app//a/./b/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
    "app/tool.py": (GPL_HEADER, "GPL-2.0", "own", "app/tool.py"),
    "app/license.py": (
        "Check the driving license first.",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    "app/x/COPYING.txt": (
        "Apache License\nVersion 2.0",
        "Apache-2.0",
        "own",
        "app/x/COPYING.txt",
    ),
    "app/x/y/lib.c": ("int n;", "Apache-2.0", "inherited", "app/x/COPYING.txt"),
    "app/x/tag.c": ("// SPDX-License-Identifier: ISC", "ISC", "own", "app/x/tag.c"),
    "app/z/Licence.md": ("Ask us first.", "NOASSERTION", "own", "app/z/Licence.md"),
    "app/z/data.csv": ("1,2", "NOASSERTION", "inherited", "app/z/Licence.md"),
    "apple/notes": ("Released under the Teapot License.", None, "none", None),
    "essay": (
        generate_text(1, 20_000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        "essay",
    ),
    "log": ("no permission\n\n\n\n\n" * 60_000, None, "none", None),
    "page": (
        "(c) 2031 Nobody Ltd. All rights reserved.",
        "LicenseRef-Proprietary",
        "own",
        "page",
    ),
    None: ("Released under the MIT License.", "MIT", "own", None),
}


def test_in_file_notice_takes_precedence_over_nearest_license_file(spark):
    rows = [(doc_id, path, REPO_TREE[path][0]) for doc_id, path in enumerate(REPO_TREE)]
    licenses_df = scan_licenses(
        make_df(spark, "doc_id long, path string, text string", rows)
    )
    assert bag(
        licenses_df.select("path", "license", "basis", "license_path")
    ) == Counter((path, *expected) for path, (_, *expected) in REPO_TREE.items())


def test_cosine_similarity_matches_dense_vector_reference(spark):
    def count_terms(text):
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_normalized_tfidf(text):
        weights = {
            term: (1 + log(count))
            * (1 + log((1 + len(templates)) / (1 + doc_frequencies[term])))
            for term, count in count_terms(text).items()
        }
        norm = hypot(*weights.values())
        return Counter({term: weight / norm for term, weight in weights.items()})

    def cosine_similarity(left, right):
        return sum(weight * right[term] for term, weight in left.items())

    templates = values(standard_templates(spark))
    doc_frequencies = Counter(
        term for _, text in templates for term in count_terms(text)
    )
    texts = [
        MIT_FILE,
        GPL_HEADER,
        "Use it under the GNU General Public License, version 3.",
    ]
    passages_df = make_df(spark, "passage int, text string", list(enumerate(texts)))
    matches = dict(values(match_best_templates(passages_df, standard_templates(spark))))
    for passage_id, vector in enumerate(map(compute_normalized_tfidf, texts)):
        best_score, name = max(
            (cosine_similarity(vector, compute_normalized_tfidf(text)), name)
            for name, text in templates
        )
        assert matches[passage_id]["license"] == name
        assert matches[passage_id]["cosine"] == pytest.approx(best_score)


def test_handles_edge_case_documents_and_license_file_ties(spark, odd_rows, odd_docs):
    id_col = col("doc_id")
    path_col = (
        when(id_col == 1, "LICENSE-A")
        .when(id_col == 2, "LICENSE-B")
        .when(id_col > 2, "a/b")
    )
    templates_df = make_df(
        spark, "license string, text string", [("X", "Licensed as X"), (None, None)]
    )
    licenses_df = scan_licenses(odd_docs.withColumn("path", path_col), templates_df)
    expected_paths = {1: "LICENSE-A", None: None, -(2**63): None}
    assert bag(licenses_df.select("doc_id", "license_path")) == Counter(
        (doc_id, expected_paths.get(doc_id, "LICENSE-B")) for doc_id, _ in odd_rows
    )
