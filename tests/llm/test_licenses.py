"""Licence phrases and notices over small made-up texts."""

from __future__ import annotations

import re

from shopflow.llm.license_scan import NOTICES, PHRASES, LicenseTemplate, scan_licenses

# Made up: licence lines as they are, edited, cut short, repeated and between odd signs.
TEXTS = [
    "Released under the MIT License.",
    "mit-LICENSE mit license; MIT\x00license",
    "cc by cc by",
    "CC",
    "by the gnu general public",
    "GNU General Public License",
    "é" + "Apache License",
    "Apache\n\tLicense Apache License" * 3,
    None,
    "",
    "...",
    "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the conditions are met",
    "Redistribution and use in source",
    "word " * 40_000 + "mit license",
]


def phrase_places(text: str | None) -> list[tuple[str, int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [(p.label, p.text.split()) for p in PHRASES]
    return sorted((label, i) for label, run in runs for i in range(len(words)) if words[i : i + len(run)] == run)


def test_phrases_equal_a_plain_search(spark):
    rows = [(i // 2, t) for i, t in enumerate([*TEXTS, *TEXTS])] + [(None, TEXTS[0])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs).collect()
    got = sorted((str(r["doc_id"]), sorted((p["label"], p["first"]) for p in r["places"] if p["phrase"])) for r in found)
    assert got == sorted((str(i), phrase_places(t)) for i, t in rows)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_edited_notices_are_found_and_pieces_are_not(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_licenses(docs, NOTICES).collect()}
    (place,) = found[11]["places"]
    assert (place["label"], place["first"], place["last"]) == ("bsd", 0, 17) and 0.8 <= place["share"] < 1
    assert found[12]["places"] == [] and 0 < found[12]["best_share"] < 0.8
    assert found[13]["n_words"] == 40_002


def test_copies_of_a_notice_are_told_apart(spark):
    notice = LicenseTemplate("own", "all of this text may be copied by anyone who asks")
    text = f"{notice.text}. Some words between. {notice.text.replace('by anyone', 'freely by anyone')}."
    (row,) = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), [notice]).collect()
    assert sorted((p["first"], p["last"]) for p in row["places"]) == [(0, 10), (14, 25)]
