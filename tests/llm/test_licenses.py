"""Tests for license matching and inheritance on a synthetic source tree."""

import math
import re
from collections import Counter
from importlib import resources
from itertools import pairwise

import pytest

from nichemap.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from nichemap.llm.licenses import scan_licenses
from nichemap.sources.tables import create_local_df
from tests.llm.corpora import documents, random_text, load_sample_texts
from tests.support import get_physical_plan, values

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"

WRAPPED_HEADER = """# Copyright 2020 A. Nobody. All rights reserved.
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.

print("hello")
"""
TRAILING_APACHE_NOTICE = (
    random_text(100_000, 1) + "\nLicensed under the Apache License, Version 2.0."
)

# Repository, path and text, followed by the expected license, origin and declaring file.
FILE_TREE_CASES = [
    (
        "r",
        "LICENSE",
        "MIT License\n\nCopyright (c) A. Nobody",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    ("r", "a/b/c/deep.py", "pass", "MIT", "inherited", "LICENSE"),
    ("r", "a/b/c/deep.py", "pass", "MIT", "inherited", "LICENSE"),
    ("r", "license.py", None, "MIT", "inherited", "LICENSE"),
    ("r", "own.py", WRAPPED_HEADER, "LGPL-2.1", "notice", "own.py"),
    ("r", "long.txt", TRAILING_APACHE_NOTICE, "Apache-2.0", "notice", "long.txt"),
    (
        "r",
        "v/COPYING",
        "SPDX-License-Identifier: GPL-2.0",
        "GPL-2.0",
        "license_file",
        "v/COPYING",
    ),
    ("r", "/v//x/y.c", "", "GPL-2.0", "inherited", "v/COPYING"),
    (
        "r",
        "vv/y.c",
        "She lost her fishing licence in the lake.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "r",
        "u/licence.md",
        "Ask us first.",
        "NOASSERTION",
        "license_file",
        "u/licence.md",
    ),
    ("r", "u/z.c", "z", "NOASSERTION", "inherited", "u/licence.md"),
    (
        "s",
        "LICENSE-B",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "LICENSE-B",
    ),
    (
        "s",
        "LICENSE-A",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "LICENSE-A",
    ),
    ("s", "tie.c", "z", "MIT", "inherited", "LICENSE-A"),
    ("t", "a/b/c/deep.py", "pass", None, "none", None),
    ("t", "q", "Licensed under the Acme Gadget License.", "NOASSERTION", "notice", "q"),
    ("r", "a/license_utils.py", "def check(): pass", "MIT", "inherited", "LICENSE"),
    ("r", "a/license-list.js", "let known = []", "MIT", "inherited", "LICENSE"),
    ("w", "LICENSE.ISC.txt", "ISC License", "ISC", "license_file", "LICENSE.ISC.txt"),
    ("t", "p", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice", "p"),
    ("r", None, "pass", None, "none", None),
    (
        None,
        "",
        "Copyright 1999 Acme. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "notice",
        "",
    ),
]


def test_resolves_license_from_notice_or_nearest_license_file(spark):
    result_df = scan_licenses(
        documents(spark, [(None, *row[:3]) for row in FILE_TREE_CASES], FILES_SCHEMA)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    actual = values(result_df, "repository", "path", "license", "origin", "declared_in")
    assert Counter(actual) == Counter((*row[:2], *row[3:]) for row in FILE_TREE_CASES)


NOTICES = {
    "# SPDX-License-Identifier: SSPL-1.0": "SSPL-1.0",
    "<!-- SPDX-License-Identifier: LicenseRef-Acme-->": "LicenseRef-Acme",
    "/* SPDX-License-Identifier: MIT AND GPL-3.0 */": "MIT AND GPL-3.0",
    "SPDX-License-Identifier: A OR B+\nSPDX-License-Identifier: C.": "(A OR B+) AND C",
    "SPDX-License-Identifier:": "NOASSERTION",
    "Licensed under the Acme Gadget License. Proprietary and confidential.": "NOASSERTION",
    "// Use of this code is governed by a Gadget-style license.": "NOASSERTION",
    "// Distributed under the terms of the GNU GPL, version 3.": "GPL-3.0",
    "// Distributed under the terms of the GNU GPL, version 1.": "NOASSERTION",
    "x = 1\nReleased under the LGPLv2.1": "LGPL-2.1",
    "This work is licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "This work is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "This work is licensed under CC BY-XY 4.0.": "NOASSERTION",
    "This work is licensed under a Creative Commons Attribution 4.0 License.": "CC-BY-4.0",
    "Licensed under the Elastic License 2.0. All rights reserved.": "Elastic-2.0",
}


def test_explicit_notice_overrides_inherited_license(spark):
    rows = [(None, "r", "LICENSE", read_license_text("MIT"))]
    rows += [(n, "r", f"src/{n}.c", text) for n, text in enumerate(NOTICES)]
    result_df = scan_licenses(documents(spark, rows, FILES_SCHEMA)).where(
        "origin = 'notice'"
    )
    assert sorted(values(result_df, "doc_id", "license")) == list(
        enumerate(NOTICES.values())
    )


def test_header_comment_is_scored_without_license_keywords(spark):
    template_rows = [("Own", "do as you see fit with it, uncharacteristically")]
    rows = [(1, "r", "f", "\n/* x */\n\n  // Do as you see fit with it.\nint x;")]
    templates_df = create_local_df(spark, template_rows, "license string, text string")
    assert values(
        scan_licenses(documents(spark, rows, FILES_SCHEMA), templates_df), "license"
    ) == ["Own"]


def count_terms(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
    return Counter([*words, *pairwise(words)])


def test_sample_documents_match_brute_force_sentence_scoring(spark, data_dir):
    templates = standard_templates(spark).collect()
    license_terms = {
        (row.license, term) for row in templates for term in count_terms(row.text)
    }
    doc_freq = Counter(term for _, term in license_terms)
    n_licenses = len({spdx for spdx, _ in license_terms})

    def compute_unit_tfidf(text):
        idf = {
            t: 1 + math.log((1 + n_licenses) / (1 + doc_freq[t]))
            for t in count_terms(text)
        }
        weights = {t: (1 + math.log(n)) * idf[t] for t, n in count_terms(text).items()}
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    vectors = [
        (row.license, compute_unit_tfidf(row.text), count_terms(row.name or "").keys())
        for row in templates
    ]

    def find_best_license(text):
        matches = []
        for query in map(compute_unit_tfidf, re.split(r"\n|(?<=[a-z]{2}\.) ", text)):
            # Cosine similarity is bounded by the query vector's norm over the template vocabulary.
            if (
                math.hypot(
                    *(weight for term, weight in query.items() if term in doc_freq)
                )
                >= 0.5
            ):
                for spdx, vector, name_terms in vectors:
                    cosine = sum(
                        query[term] * vector[term]
                        for term in query.keys() & vector.keys()
                    )
                    if (
                        cosine >= 0.5
                        and name_terms <= query.keys()
                        and spdx != "NOASSERTION"
                    ):
                        matches.append(
                            (spdx == ALL_RIGHTS_RESERVED, -round(cosine, 9), spdx)
                        )
        return min(matches)[-1] if matches else None

    texts = load_sample_texts(data_dir)
    files_df = documents(
        spark, [(n, None, None, text) for n, text in texts.items()], FILES_SCHEMA
    )
    actual = dict(values(scan_licenses(files_df), "doc_id", "license"))
    assert actual == {doc_id: find_best_license(text) for doc_id, text in texts.items()}
    assert len(set(actual.values())) > 4


def read_license_text(spdx):
    return (
        resources.files("nichemap.llm")
        .joinpath(f"license_texts/{spdx}.txt")
        .read_text("utf-8")
    )


def test_distinguishes_full_license_texts_with_shared_clauses(spark):
    rows = []
    for spdx in ("BSD-2-Clause", "BSD-3-Clause"):
        # The copyright holder is fictional.
        terms = read_license_text(spdx).replace(
            "the copyright holder", "Acme Gadget Works"
        )
        text = f"Copyright (c) 2020 Acme Gadget Works\nAll rights reserved.\n\n{terms}"
        lines = text.splitlines(keepends=True)
        files = {
            "LICENSE": text,
            "src/heir.c": "int x;",
            "hash.py": "".join(f"# {line}" for line in lines) + random_text(2_000, 1),
            "slash.go": "".join(
                f"// {line}" for line in [f"{random_text(40, 2)}\n", "\n", *lines]
            ),
            "star.c": "/*\n"
            + "".join(f" * {line}" for line in lines)
            + f" */\n{random_text(2_000, 3)}",
            "page.html": f"{random_text(2_000, 4)}\n<!--\n{text}-->",
            "doc.py": f'"""{text}"""\n{random_text(2_000, 5)}',
        }
        rows += [(None, spdx, path, content) for path, content in files.items()]
    others = """Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0
                Unlicense""".split()
    rows += [(None, spdx, "LICENSE", read_license_text(spdx)) for spdx in others]
    rows.append(
        (
            None,
            "MIT",
            "long.py",
            "# Released under the MIT License.\n" + "# x\n" * 50_000,
        )
    )
    actual = values(
        scan_licenses(documents(spark, rows, FILES_SCHEMA)),
        "repository",
        "path",
        "license",
    )
    assert Counter(actual) == Counter((spdx, path, spdx) for _, spdx, path, _ in rows)


def test_cosine_similarity_matches_tfidf_reference(spark, as_if_large):
    templates = {"A": "free licence for all for ever", "B": "closed licence for none"}
    notice = "a free free licence for all"

    def count_ngrams(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_unit_tfidf(text):
        weights = {
            term: (1 + math.log(n))
            * (
                1
                + math.log(
                    3 / (1 + sum(term in count_ngrams(t) for t in templates.values()))
                )
            )
            for term, n in count_ngrams(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_unit_tfidf(templates["A"]).get(term, 0)
        for term, w in compute_unit_tfidf(notice).items()
    )
    templates_df = create_local_df(
        spark, templates.items(), "license string, text string"
    )
    result_df = scan_licenses(
        documents(spark, [(1, "r", "f", notice)], FILES_SCHEMA), templates_df
    )
    assert values(result_df, "license", "cosine") == [("A", pytest.approx(cosine))]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILES_SCHEMA)).collect() == []
