"""Phrases and license notices against a scan in plain Python."""

import math
import re

from strata.llm.license_scan import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected(doc_id, text, threshold=0.9):
    words, places, base, share, labels = WORD.findall(lower(text or "")), [], set(), 0.0, set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        here = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += here
        base |= {label} if here else set()
    flat = WORD.findall((text or "").lower())
    for label, notice in NOTICES:
        reach, notice = math.ceil(1.5 * len(notice.split())), set(notice.split())
        for at, word in enumerate(flat):
            held = set(flat[at:at + reach]) if word in notice else ()
            if len(notice.intersection(held)) >= math.ceil(threshold * len(notice)):
                labels.add(label)
                share = max(share, len(held & notice) / len(notice))
    return (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else share)


def test_scan_matches_brute_force(corpus, odd_rows):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = odd_rows + [
        (20, "x All rights reserved. y", "en", "a"), (21, "ALL\nRIGHTS--reserved, all rights reserved", "en", "a"),
        (22, "Licensed under CC BY-NC 4.0.\nno accby or cc byte", "en", "a"), (23, f"# {mit} and more", "en", "a"),
        (24, mit.replace("hereby ", "").replace(" copy", ""), "en", "a"), (25, " ".join(mit.split()[:12]), "en", "a"),
        (26, "This work is licensed under the GNU General Public License, version 3.", "en", "a"),
        (27, "Licensed under the Apache License, Version 2.0.\r\nfoo", "en", "a"),
        (28, "Released under the BSD License; éall rights reserved", "en", "a"), (29, "cc by cc by", "en", "a"),
    ]
    got = [tuple(r) for r in scan_licenses(corpus(rows)).collect()]
    assert sorted(map(str, got)) == sorted(str(expected(r[0], r[1])) for r in rows)


def test_empty_table(corpus):
    assert scan_licenses(corpus([])).count() == 0


def test_wrapped_notices(corpus):
    rows = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
            "documentation files (the \"Software\"), to deal", "en", "a"),
        (2, "# Redistribution and use in source and binary forms, with or without\r\n# modification, are permitted provided", "en", "a"),
        (3, " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General "
            "Public License as published by", "en", "a"),
        (4, "\n\n".join("Permission is hereby granted free of charge to any person obtaining a copy of this software".split()), "en", "a"),
        (5, "Permission is hereby granted, free of charge,\n" + "other words\n" * 20 + "to any person obtaining a copy of this software", "en", "a"),
    ]
    got = {r.doc_id: r.labels for r in scan_licenses(corpus(rows)).collect()}
    assert got == {1: "mit", 2: "bsd", 3: "gpl,gpl-notice", 4: "mit", 5: ""}


def test_scattered_words_are_no_notice(corpus):
    """Made-up texts: the words of a notice, far apart in one long line."""
    words = "released under the mit license".split()
    far = " ".join(f"{word} {'filler ' * 1200}" for word in words)
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(corpus([
        (1, far, "en", "a"), (2, far + " ".join(words), "en", "a")])).collect()}
    assert got[1] == ("", 0.0) and "mit" in got[2][0]


def test_long_texts_of_short_lines(corpus):
    line = "permission is hereby granted\n"
    text = line * 150_000 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    assert [r.labels for r in scan_licenses(corpus([(1, text, "en", "a")])).collect()] == ["mit"]
