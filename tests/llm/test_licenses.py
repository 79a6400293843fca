"""Tests for license detection, using synthetic notices with fictional copyright holders."""

import re

import pytest
import regex

from tests.llm.made_up_corpus import LONG_TEXT, values_by_id, create_documents_df
from tests.support import sample_dir
from tickerloom.llm import jobs
from tickerloom.llm.license_rules import (
    CLAUSES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALIZATION_RULES,
    Rule,
)
from tickerloom.llm.licenses import SENTENCE_END, SPDX_LINE, scan_licenses

BSD = """
 * Copyright (c) 2020 Made Up, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy.\n\n"
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
COMPILED_PATTERNS = {
    name: regex.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}

CASES = {
    BSD: (["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"], "permissive"),
    BSD
    + BSD_ENDORSEMENT_CLAUSE: (
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        "permissive",
    ),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "none"),
    f"{MIT_GRANT}This license is void on Sundays. {MIT_NOTICE}": ([], "none"),
    "Released under the MIT Licence. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Licensed under the Apache License, Version 2.0 (the 'License').": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "# modify it under the terms of the GNU Lesser General Public\n# License as published by the "
    "Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later "
    "version.": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "License: GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "Available under the AGPL.": (["AGPL"], "copyleft"),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Bye": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": (
        ["CC-BY-NC-ND-4.0"],
        "restricted",
    ),
    "Code under the MIT license.\nText under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "© 2021 Niemand. Alle Rechte vorbehalten.": (
        ["LicenseRef-All-Rights-Reserved"],
        "all_rights_reserved",
    ),
    "This isn't licensed under the MIT License.": ([], "none"),
    "She compared the Apache License with the GPL, and renewed her driving licence.": (
        [],
        "none",
    ),
    f"{LONG_TEXT}. Dedicated to the public domain": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "Released under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Released under MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Released under the BSD 3-Clause.": (["BSD-3-Clause"], "permissive"),
    "SPDX-License-Identifier: Apache-2.0 AND GPL-2.0-only": (
        ["GPL-2.0-only", "Apache-2.0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT OR GPL-3.0-only": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 OR ISC OR EPL-2.0": (
        ["GPL-2.0-or-later", "EPL-2.0", "ISC"],
        "copyleft",
    ),
    "Licensed under the MIT License or the GPL version 3.": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "It is not licensed under the MIT License or the GPL.": ([], "none"),
    "The GPL is a famous licence that I dislike.": ([], "none"),
    "Under the MIT license, which is compatible with the GPL.": (["MIT"], "permissive"),
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "MIT License\nCopyright (c) 2020 Made Up": (["MIT"], "permissive"),
    "Under GPL 2. Sooner or later it rose by 3. Mit.": (["GPL-2.0-only"], "copyleft"),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(create_documents_df(spark, list(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def brute_force_scan(text):
    """Detect licenses by normalizing every sentence and matching it against every pattern."""
    tag_sequence, licenses = "", []
    for raw_sentence in regex.split(
        SENTENCE_END, regex.sub(SPDX_LINE, r"\1. ", (text or "").lower())
    ):
        sentence, tags = raw_sentence, []
        for pattern, replacement in [*NORMALIZATION_RULES, ("^ | $", ""), *CLAUSES]:
            sentence = regex.sub(pattern, replacement.replace("$", "\\"), sentence)
        for clause in sentence.split("\n"):
            matches = {
                tag: pattern.search(clause)
                for tag, pattern in COMPILED_PATTERNS.items()
            }
            tags += [
                tag
                for _, tag in sorted(
                    (match.start(), name) for name, match in matches.items() if match
                )
            ]
        tags = tags or ["unknown"] * any(
            keyword in raw_sentence for keyword in LEGAL_KEYWORDS
        )
        tag_sequence += "".join(f"<{tag}>" for tag in tags)
    for rule in RULES:
        rule_sequence = "".join(f"<{tag}>" for tag in rule.sentences.split())
        if rule_sequence in tag_sequence:
            tag_sequence = tag_sequence.replace(rule_sequence, "<>")
            licenses.append(rule.license)
    return list(dict.fromkeys(licenses))


def test_license_scan_job_matches_brute_force(spark):
    texts = values_by_id(jobs.read_corpus(spark, sample_dir("sf0.001")), "text")
    actual = values_by_id(jobs.license_scan(spark, sample_dir("sf0.001")), "licenses")
    assert actual == {doc_id: brute_force_scan(text) for doc_id, text in texts.items()}
    assert any(actual.values())


def test_keyword_prefilter_does_not_change_results(spark):
    license_names = (
        "MIT ISC MPL EPL GFDL-1.3 LGPLv3 CC0 CC\nBY CC_BY_SA Apache-2 new-BSD Unlicense"
    )
    texts = [
        prefix + name
        for name in license_names.split(" ")
        for prefix in ("", "Under ", "subject to\t")
    ]
    texts += [
        "(C) 2020",
        "It is in the public\ndomain",
        "Distributed on an AS IS BASIS",
    ]
    texts += [
        "You may obtain a copy of the GNU",
        *(text for text in CASES if len(text or "") < 999),
    ]
    docs_df = create_documents_df(spark, texts)
    prefiltered_df, full_scan_df = (
        scan_licenses(docs_df, patterns)
        for patterns in (SENTENCE_PATTERNS, dict(SENTENCE_PATTERNS))
    )
    assert prefiltered_df.collect() == full_scan_df.collect()


def test_sentences_are_listed_in_text_order(scanned):
    expected = ["copyright", "rights_reserved", "bsd_grant", "bsd_source", "bsd_binary"]
    assert scanned[BSD].license_sentences == expected
    assert scanned[None].license_sentences == []


def test_rules_reference_known_patterns_and_are_not_shadowed():
    for index, rule in enumerate(RULES):
        assert set(rule.sentences.split()) <= set(SENTENCE_PATTERNS)
        assert not any(
            f" {earlier_rule.sentences} " in f" {rule.sentences} "
            for earlier_rule in RULES[:index]
        )


def test_supports_custom_patterns_and_rules(spark):
    docs_df = create_documents_df(spark, ["House rules apply. No warranty on Mondays."])
    patterns = {"house": "house rules", "mondays": "warranty on mondays"}
    result = scan_licenses(
        docs_df, patterns, [Rule("House", "restricted", "house mondays")]
    ).first()
    assert (result.licenses, result.license_category) == (["House"], "restricted")


def test_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir, capsys):
    scan_licenses(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
