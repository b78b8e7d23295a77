"""Tests for license scanning. All copyright holders and notices are synthetic."""

import hashlib
import re
import textwrap
from importlib.resources import files
from itertools import compress

from flightlens.llm import queries
from flightlens.llm.license_texts import NO_LICENSE, LICENSE_TEXTS
from flightlens.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tests.building import read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents,
    make_df_with_extra_columns,
)


def embed_in_prose(text: str) -> str:
    """Rewrap the text's paragraphs and surround them with unrelated prose."""
    paragraphs = (
        textwrap.fill(part, 57) for part in re.split(r"(?<=[.:])\n|(?<=Firm)\n", text)
    )
    return "\n\n".join(["Some prose.", *paragraphs, "More prose."])


def reference_digest(text: str) -> str:
    """Return the SHA-1 of the normalized text. Assumes no copyright statements or list markers."""
    canonical = "".join(char for char in text.lower() if char.isalnum() or char == "&")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = canonical.replace(variant, replacement)
    return hashlib.sha1(canonical.encode()).hexdigest()


def test_matching_ignores_cosmetic_but_not_substantive_changes(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    respelled = bsd.replace("copyright holder", "Copyright Owner").replace(
        " and ", " & "
    )
    apache = (files("flightlens.llm") / "license_files" / "Apache-2.0.txt").read_text()
    two_notices = "a\n// SPDX-License-Identifier: ISC\nLicensed under CC BY 4.0."
    cases = [
        *((text, [name], "text") for name, text in LICENSE_TEXTS.items()),
        (
            f"The MIT Licence\n\nCopyright (c) 2026 A. Person\n\n{mit.upper()}\n",
            ["MIT"],
            "text",
        ),
        (mit.replace("sublicense", "sub-licence").replace('"', "”"), ["MIT"], "text"),
        (mit.replace("above copyright", "above\r\ncopyright"), ["MIT"], "text"),
        (
            textwrap.indent("© Some Firm\n" + textwrap.fill(mit, 40), " * "),
            ["MIT"],
            "text",
        ),
        (
            f"Copyright 2026 A Firm\nAll rights reserved.\n\n{respelled}",
            ["BSD-3-Clause"],
            "text",
        ),
        (
            bsd.replace("\n1.", "\n*").replace("\n2.", "\n (b)"),
            ["BSD-3-Clause"],
            "text",
        ),
        (
            LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"),
            ["Apache-2.0"],
            "text",
        ),
        (f"Some prose.\n\n{mit}\n\nMore prose.", ["MIT"], "notice"),
        (two_notices, ["CC-BY-4.0", "ISC"], "notice"),
        ("Prose.\nALL RIGHTS RESERVED", [NO_LICENSE], "notice"),
        ("Copyright 2024 Acme. Licensed under the MIT License.", ["MIT"], "text"),
        (
            " ".join(f"MIT License Copyright (c) 2024 Acme {mit}".split()),
            ["MIT"],
            "text",
        ),
        (embed_in_prose(mit), ["MIT"], "notice"),
        (
            embed_in_prose(f"Copyright 2026 A Firm\nAll rights reserved.\n{bsd}"),
            ["BSD-3-Clause"],
            "notice",
        ),
        (
            embed_in_prose(respelled).replace("t Owner", "t\nOwner"),
            ["BSD-3-Clause"],
            "notice",
        ),
        (apache, ["Apache-2.0"], "text"),
        (f"Read me.\n\n{apache}\nThe end.", ["Apache-2.0"], "notice"),
        (embed_in_prose(mit.replace("substantial", "tiny")), [], None),
        (mit.replace("free of charge", "for a fee"), [], None),
        (f"{mit} Do no evil.", [], None),
        ("This is not released under the MIT License.", [], None),
    ]
    docs = make_documents(spark, ((n, text) for n, (text, *_) in enumerate(cases)))
    assert values(scan_licenses(docs), "licenses", "matched") == [
        case[1:] for case in cases
    ]


def test_edge_case_rows_with_non_broadcast_catalog(spark):
    entries = [("Own", "Use it freely."), ("Alias", "use it, freely")]
    entries += [("Void", "..."), ("Absent", None), (None, "other")]
    catalog = make_df_with_extra_columns(
        spark, {"license": "string", "text": "string"}, entries
    )
    long_text = "a line\n" * 100_000 + "Use it freely"
    rows = [
        (None, "USE IT FREELY"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "other"),
        (4, "other"),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert values(
            scan_licenses(make_documents(spark, rows), catalog), "doc_id", "licenses"
        ) == [
            (None, ["Alias", "Own"]),
            (1, []),
            (2, []),
            (3, ["Alias", "Own"]),
            (4, []),
        ]
    assert scan_licenses(make_documents(spark, []), catalog).isEmpty()


def test_query_finds_all_notices_without_false_positives(spark, small_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0-only",
        "All rights reserved": NO_LICENSE,
        "MIT License": "MIT",
    }
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    expected = [
        [name for phrase, name in license_by_phrase.items() if phrase in text]
        for text in texts
    ]
    assert any(expected)
    licenses, digests = zip(
        *values(queries.document_licenses(spark, small_dir), "licenses", "digest")
    )
    assert list(licenses) == expected
    is_plain = [
        not re.search(r"(?im)copyright|©|^\W*(\d\d?\.|\w\w?\))[ \t]", text)
        for text in texts
    ]
    assert sum(is_plain) > 0.95 * len(texts)
    assert all(
        digest == reference_digest(text)
        for digest, text in compress(zip(digests, texts), is_plain)
    )
