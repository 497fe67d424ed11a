"""Licence notices in documents: signature rules gated by keywords, with overlapping detections resolved.

A document is looked at only if a word in it begins with one of the keywords. Its words,
lower-cased and joined by single spaces, are then matched with the rules of those keywords. Rules are
ordered: a detection that lies within one of a rule of higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import LOWER, of_documents, split_words, text_slices, word_hashes

WORD = np.zeros(256, bool)  # digits, letters and all beyond ASCII
WORD[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = True

# Phrases whose words may stand anywhere in a text, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keyword (each of the names has a word that begins with it), its names in running text, its SPDX identifier (words only).
# Where one name begins another, the longer one stands first.
LICENSES = [
    ("mit-0", "mit", r"mit no attribution(?: license)?", r"mit 0"),
    ("mit", "mit", r"(?:the )?mit (?:license|licence)", r"mit"),
    ("apache-1.1", "apache", r"apache software license(?: version)? 1 1", r"apache 1 1"),
    ("apache-2.0", "apache", r"apache license(?: version)? v?2(?: 0)?|apache 2 0", r"apache 2 0"),
    ("gpl-1.0", "gpl", r"gpl ?v?1(?: 0)?", r"gpl 1 0(?: only| or later)?"),
    ("gpl-2.0", "gpl", r"gpl ?v?(?:ersion )?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-2.0", "general", r"gnu general public license(?: as published by the free software foundation either)?(?: version)? v?2(?: 0)?", r"gpl 2"),
    ("gpl-3.0", "gpl", r"gpl ?v?(?:ersion )?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl-3.0", "general", r"gnu general public license(?: as published by the free software foundation either)?(?: version)? v?3(?: 0)?", r"gpl 3"),
    ("lgpl-2.1", "lgpl", r"lgpl ?v?2(?: [01])?", r"lgpl 2 [01](?: only| or later)?"),
    ("lgpl-3.0", "general", r"gnu lesser general public license(?: version)? v?3(?: 0)?", r"lgpl 3"),
    ("lgpl-2.1", "general", r"gnu (?:lesser|library) general public license(?:(?: version)? v?2(?: [01])?)?", r"lgpl 2"),
    ("lgpl-3.0", "lgpl", r"lgpl ?v?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "agpl", r"agpl ?v?3(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "affero", r"gnu affero general public license(?:(?: version)? v?3(?: 0)?)?", r"agpl 3"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd license|bsd (?:2|two) clause(?: license)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd license|bsd (?:3|three) clause(?: license)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd license|bsd (?:4|four) clause(?: license)?", r"bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: license)?", r"0bsd"),
    ("bsd", "bsd", r"bsd(?: style)? (?:license|licence)", r"bsd"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? 1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? 2 0", r"mpl 2 0"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?", r"mpl 2"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1 0", r"epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2 0", r"epl 2 0"),
    ("edl-1.0", "eclipse", r"eclipse distribution license", r"edl 1 0"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 [01])?", r"cddl 1 [01]"),
    ("cddl-1.0", "distribution", r"common development and distribution license", r"cddl"),
    ("cpl-1.0", "common", r"common public license(?: version)? 1 0", r"cpl 1 0"),
    ("isc", "isc", r"isc license", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("libpng", "libpng", r"libpng license", r"libpng(?: 2 0)?"),
    ("bsl-1.0", "boost", r"boost software license", r"bsl 1 0"),
    ("busl-1.1", "business", r"business source license(?: 1 1)?", r"busl 1 1"),
    ("sspl-1.0", "sspl", r"sspl(?: v?1)?", r"sspl 1 0"),
    ("sspl-1.0", "server", r"server side public license", r"sspl"),
    ("elastic-2.0", "elastic", r"elastic license(?: version)?(?: 2 0)?", r"elastic 2 0"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0", r"cc by 4 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0", r"cc by 3 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0", r"cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3 0", r"cc by sa 3 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0", r"cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0", r"cc by nd 4 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0", r"cc by nc nd 4 0"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: \d \d)?(?: international| unported)?(?: license)?", r"cc by sa"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: \d \d)?(?: international| unported)?(?: license)?", r"cc by nc"),
    ("cc-by", "creative", r"creative commons attribution(?: \d \d)?(?: international| unported)?(?: license)?", r"cc by"),
    ("artistic-2.0", "artistic", r"artistic license 2 0", r"artistic 2 0"),
    ("artistic-1.0", "artistic", r"artistic license(?: 1 0)?", r"artistic 1 0"),
    ("python-2.0", "python", r"python software foundation license(?: version 2)?", r"psf 2 0"),
    ("php-3.01", "php", r"php license(?: version)?(?: 3 0 ?1)?", r"php 3 01"),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql"),
    ("openssl", "openssl", r"openssl license", r"openssl"),
    ("w3c", "w3c", r"w3c software (?:notice and )?license", r"w3c"),
    ("ofl-1.1", "sil", r"sil open font license(?: version)?(?: 1 1)?", r"ofl 1 1"),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 [12])?", r"eupl 1 [12]"),
    ("eupl-1.2", "european", r"european union public licen[cs]e", r"eupl"),
    ("gfdl-1.3", "documentation", r"gnu free documentation license(?: version 1 [123])?", r"gfdl 1 [123](?: only| or later)?"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("upl-1.0", "universal", r"universal permissive license", r"upl 1 0"),
    ("osl-3.0", "open", r"open software license(?: 3 0)?", r"osl 3 0"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license", r"odbl 1 0"),
    ("hippocratic-2.1", "hippocratic", r"hippocratic license", r"hippocratic 2 1"),
]

# How a notice names a licence, from the plainest statement to a mere mention.
FORMS = [
    ("spdx license identifier {id}\\b", 0.99),
    ("(?:licen[cs]ed|released|distributed|available|published|provided) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{name}\\b", 0.95),
    ("licen[cs]e (?:is )?{name}\\b", 0.9),
    ("{name}\\b", 0.7),
]

# label, keyword, a sentence that stands in the licence's own text.
SENTENCES = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    # MPL and CDDL notices have this sentence too, so it tells something only beside the name.
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("bsl-1.0", "boost", r"distributed under the boost software license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
]


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    score: float


@lru_cache(1)
def rules() -> list[Rule]:
    """All rules, the most telling first: whole sentences, then each form of notice for each licence."""
    out = [Rule(label, keyword, re.compile(rf"\b{sentence}\b"), 1.0) for label, keyword, sentence in SENTENCES]
    for form, score in FORMS:
        for label, keyword, name, spdx in LICENSES:
            out.append(Rule(label, "spdx" if "{id}" in form else keyword, re.compile(r"\b" + form.format(name=f"(?:{name})", id=spdx)), score))
    return out


@lru_cache(1)
def _keywords() -> tuple[re.Pattern, dict[bytes, set[str]]]:
    """A pattern of all keywords, longer ones first, and for each those that it begins with."""
    names = sorted({r.keyword for r in rules()}, key=lambda x: (-len(x), x))
    return re.compile(rf"(?<![a-z0-9])(?:{'|'.join(names)})".encode()), {x.encode(): {y for y in names if x.startswith(y)} for x in names}


def keywords_in(text: bytes) -> set[str]:
    """Keywords that begin a word of a lower-case text; signs beyond ASCII, such as quotation marks, may stand before it."""
    pattern, begins = _keywords()
    return set().union(*(begins[x] for x in set(pattern.findall(text))))


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    score: float


def detect(text: str, keywords: set[str]) -> list[Detection]:
    """Detections in a text of lower-case words, without those inside one of an earlier rule."""
    kept: list[Detection] = []
    # Those of the kept spans that lie in no other one: by start, and so by end too.
    starts: list[int] = []
    ends: list[int] = []
    for rule in rules():
        if rule.keyword in keywords:
            for m in rule.pattern.finditer(text):
                start, end = m.span()
                at = bisect_right(starts, start)
                if at and ends[at - 1] >= end:
                    continue
                kept.append(Detection(start, end, rule.label, rule.score))
                first, last = bisect_left(starts, start), bisect_right(ends, end)
                starts[first:last], ends[first:last] = [start], [end]
    return kept


def _hash(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return word_hashes(data, split_words(data, np.array([0, len(data)]), WORD))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per document: doc_id, n_words, n_base (places of the three plain
    phrases), first_word and last_word (their smallest and largest place, from 0; else
    null), base_labels, labels (those of the rules too), both distinct, sorted and joined
    by commas, and score (0 without any detection, up to 1 for a licence's own text). A
    null text counts as empty. Repeated rows are scanned as they come.
    """
    phrases = {label: _hash(phrase.split()) for phrase, label in PHRASES.items()}
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column(1)):
                lower = LOWER[data]
                words = split_words(lower, offsets, WORD)
                hashes, doc = word_hashes(lower, words), of_documents(words.first)
                places: dict[int, list] = {}
                for label, phrase in phrases.items():
                    hit = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.empty(0, int)
                    for i, word in enumerate(phrase[1:], 1):
                        hit = hit[(hashes[hit + i] == word) & (doc[hit + i] == doc[hit])]
                    for p in hit.tolist():
                        places.setdefault(int(doc[p]), []).append((p - int(words.first[doc[p]]), label))
                rows = []
                for i, (doc_id, n) in enumerate(zip(batch.column(0)[at:to].to_pylist(), np.diff(words.first).tolist())):
                    base, labels, score = places.get(i, []), set(), 0.0
                    keywords = keywords_in(lower[offsets[i] : offsets[i + 1]].tobytes())
                    if keywords:
                        a, b = words.first[i], words.first[i + 1]
                        text = " ".join(lower[s:e].tobytes().decode() for s, e in zip(words.start[a:b], words.end[a:b]))
                        detections = detect(text, keywords)
                        labels, score = {d.label for d in detections}, max([0.0, *(d.score for d in detections)])
                    plain = {label for _, label in base}
                    starts = [p for p, _ in base]
                    rows.append((doc_id, n, len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(plain)), ",".join(sorted(plain | labels)), max(score, 0.7 * bool(base))))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())], list(kinds))

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(scan, schema)
