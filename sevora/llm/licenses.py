"""Licences in texts: known sentences become identifiers, and ordered rules read their sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import python_ready, read_table

#: Words without which a text holds no licence sentence.
CUE = re.compile(r"licen[cs]e|permission|redistribut|warranty|public domain|spdx|\bCC[ -]?(?:BY|0)|\b[AL]?GPL|\bMPL", re.I)
#: One licence of an SPDX expression, with its exception.
SPDX_ID = r"[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?(?: with [a-z0-9](?:[a-z0-9.-]*[a-z0-9])?)?"
#: A version that follows a licence's name before any other licence is named.
LATER = (r"(?=(?:(?: |(?:(?!licen[cs]e|\b(?:[al]?gpl|mpl|mit|bsd|apache|cc)\b).)*?\b(?:version |v\.? ?))"
         r"(\d(?:\.\d)?)\b(?!-clause))?)")
#: Known sentences, in normal form: one space between words, no quotes, commas or comment marks.
#: The group that matches in a pattern is the version or variant and becomes part of the identifier.
SENTENCES = [(name, re.compile(pattern, re.I)) for name, pattern in {
    "spdx": rf"spdx-license-identifier: ?({SPDX_ID}(?: (?:and|or) {SPDX_ID})*)",
    "apache": r"\bapache(?: software)?(?: licen[cs]e(?:[ -]?(?:version |v ?)?(\d\.\d))?|[ -](?:version |v)?(\d\.\d))",
    "apache-comply": r"may not use this file except in compliance with the license",
    "apache-copy": r"may obtain a copy of the license at",
    "apache-basis": r"distributed on an as is basis",
    "mit": r"\bmit(?:[ /-](?:x11|expat))?(?:[ -]style)? licen[cs]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"above copyright notice and this permission notice shall be included",
    "mit-warranty": r"the software is provided as is without warranty of any kind",
    "bsd": r"\bbsd[ -](\d)-clause|\b(\d)-clause bsd\b",
    "bsd-new": r"\b(?:new|modified|revised) bsd licen[cs]e",
    "bsd-simple": r"\b(?:simplified|freebsd) (?:bsd )?licen[cs]e",
    "bsd-any": r"\bbsd(?:[ -]style)? licen[cs]e",
    "bsd-use": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-name": r"neither the name of .* may be used to endorse",
    "lgpl": r"(?:version (\d(?:\.\d)?) of the )?gnu (?:lesser|library) general public licen[cs]e" + LATER,
    "lgpl-short": r"\blgpl(?:[ -]?(?:version |v ?)?(\d(?:\.\d)?))?(?![\w.]*\w)",
    "agpl": r"(?:version (\d(?:\.\d)?) of the )?gnu affero general public licen[cs]e" + LATER,
    "agpl-short": r"\bagpl(?:[ -]?(?:version |v ?)?(\d(?:\.\d)?))?(?![\w.]*\w)",
    "gpl": r"(?:version (\d(?:\.\d)?) of the )?gnu general public licen[cs]e" + LATER,
    "gpl-short": r"\bgpl(?:[ -]?(?:version |v ?)?(\d(?:\.\d)?))?(?![\w.]*\w)",
    "mpl": r"mozilla public licen[cs]e" + LATER,
    "mpl-short": r"\bmpl[ -]?(?:version |v ?)?(\d\.\d)",
    "cc": r"\bcc[ -](by(?:-(?:nc|nd|sa))*(?: \d\.\d)?|0)",
    "public-domain": r"(?:released into|dedicated to|in) the public domain",
}.items()]
#: Sequences of identifiers and the licence they make; the first rule that fits at a place is taken.
RULES = [(tuple(sequence.split()), name) for sequence, name in [
    ("apache apache-comply apache-copy apache-basis", "Apache-{}"),
    ("apache apache-comply apache-copy", "Apache-{}"),
    ("apache", "Apache-{}"),
    ("mit-grant mit-notice mit-warranty", "MIT"),
    ("mit-grant mit-notice", "MIT"),
    ("mit", "MIT"),
    ("bsd-use bsd-source bsd-binary bsd-name", "BSD-3-Clause"),
    ("bsd-use bsd-source bsd-binary", "BSD-2-Clause"),
    ("bsd", "BSD-{}-Clause"), ("bsd-new", "BSD-3-Clause"), ("bsd-simple", "BSD-2-Clause"), ("bsd-any", "BSD-any"),
    ("lgpl", "LGPL-{}"), ("agpl", "AGPL-{}"), ("gpl", "GPL-{}"), ("mpl", "MPL-{}"),
    ("lgpl-short", "LGPL-{}"), ("agpl-short", "AGPL-{}"), ("gpl-short", "GPL-{}"), ("mpl-short", "MPL-{}"),
    ("cc", "CC-{}"), ("public-domain", "public-domain"), ("spdx", "{}"),
]]
MARKS = re.compile(r"^[ \t]*(?:#+|//+|\*+|/\*+|--|;+)?[ \t]*", re.M)
STOP = re.compile(r"(?<=\.)(?<! v\.)\s+|\n\s*\n")
#: An SPDX expression ends with its line.
SPDX_LINE = re.compile(r"(spdx-license-identifier:[^\n]*)\n", re.I)


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifier and variant of every known wording, in order of place; each licence of an SPDX expression has its own."""
    if not CUE.search(text):
        return []
    found = []
    for sentence in STOP.split(SPDX_LINE.sub(r"\1\n\n", MARKS.sub("", text))):
        if CUE.search(sentence) or "copy of the license" in sentence:
            normal = " ".join(re.sub("[\"',()“”‘’]", " ", sentence).split())
            matches = sorted(((m.start(), -m.end(), name, m) for name, pattern in SENTENCES for m in pattern.finditer(normal)),
                             key=lambda m: m[:2])
            end = 0
            for start, stop, name, match in matches:
                if start >= end:  # not inside a longer wording
                    variant = next(filter(None, match.groups()), "")
                    found += [(name, v) for v in (re.split(" (?:and|or) ", variant, flags=re.I) if name == "spdx" else [variant])]
                    end = -stop
    return found


def licenses_of(ids: list[tuple[str, str]]) -> tuple[list[str], list[str]]:
    """Licences that rules read from the sequence, and the identifiers that fit no rule."""
    names, at = [name for name, _ in ids], 0
    licenses, rest = [], []
    while at < len(ids):
        for sequence, license in RULES:
            if tuple(names[at:at + len(sequence)]) == sequence:
                variant = ids[at][1] if sequence[0] == "spdx" else ids[at][1].upper().replace(" ", "-")
                licenses.append(license.format(variant or "any"))
                at += len(sequence)
                break
        else:
            rest.append(names[at])
            at += 1
    return licenses, rest


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, distinct ``licenses`` in order, ``sentences`` and ``unread`` identifiers of every text.

    A null text, or one without known sentences, has empty lists.
    """
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.list_(pa.string())
        for batch in batches:
            ids = [sentence_ids(t.as_py() or "") for t in batch.column(1)]
            read = [licenses_of(i) for i in ids]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([list({name.lower(): name for name in licenses}.values()) for licenses, _ in read], texts),
                pa.array([[name for name, _ in i] for i in ids], texts), pa.array([rest for _, rest in read], texts)],
                ["doc_id", "licenses", "sentences", "unread"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licenses array<string>, sentences array<string>, unread array<string>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or carries."""
    return scan_licenses(read_table(spark, folder, "documents"))
