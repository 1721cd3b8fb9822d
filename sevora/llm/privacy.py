"""Personal data: exact formats, and identifiers found by the words around them.

Spans in exact formats (e-mail, IP address, card, phone, secret) are the seeds.  Words
such as ``phone:`` or ``call me on`` that mostly stand beside seeds of a kind are
a pattern for that kind; other values beside them gain confidence, and those
values raise other patterns in turn.  Values beside patterns of high confidence
are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import python_ready, read_table, written

KINDS = ("email", "ip", "card", "phone")
#: Passwords, access tokens and private keys: seeds like the others, but counted apart from personal data.
SECRET = "secret"
#: Digits of an IP address start where no digit stands before: a later start in the same run can't match either.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Words that name a secret; its value follows ``=`` or ``:`` and has at least eight characters, letters and digits among them.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "api-key", "apikey", "access_key", "access-key")
NAMED_SECRET = re.compile(
    rf"(?:{'|'.join(SECRET_NAMES)})[\w-]{{0,20}}[\"']?[ \t]{{0,3}}[:=][ \t]{{0,3}}[\"']?([^\s\"',;<>()]{{8,}}+)", re.IGNORECASE)
#: Public formats of access tokens and keys, by the text that they start with.
TOKEN_FORMATS = {
    "AKIA": r"AKIA[0-9A-Z]{16}",
    "ghp_": r"ghp_[A-Za-z0-9]{36}",
    "xox": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "eyJ": r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    "-----BEGIN ": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,20}PRIVATE KEY-----"}
TOKENS = {start: re.compile(r"(?<![A-Za-z0-9_-])" + form) for start, form in TOKEN_FORMATS.items()}
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A value may be groups of digits, or else a run without spaces, brackets or quotes.
NUMBER = re.compile(r"\+?[0-9][0-9()./-]*+(?: \(?[0-9][0-9().-]*+)*+(?![^\s\"',;<>()])")
RUN = re.compile(r"[^\s\"',;<>()]++")
BREAKS = frozenset(" \t\n\r\v\f\"',;<>()")
#: Names before a value in the same run, as in ``phone=...``.
NAMES = re.compile(r"(?:[^\W\d_]{1,30}[:=](?![/:=]))*+")
TELLING = re.compile("[0-9@]")
#: A word of a pattern, with the sign that makes it a label.
WORD = re.compile(r"[^\W_]+(?:[ \t]?[:=])?")
#: Words of the longest pattern before and after a value, and the characters in which they are looked for.
BEFORE, AFTER, REACH = 3, 2, 100

ROUNDS = 4
#: Confidence that a pattern needs, and how many distinct values of that confidence must stand beside it.
PATTERN_CONFIDENCE, PATTERN_VALUES = 0.8, 3


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, each read from its ``@``, so long runs of letters cost nothing."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, after := domain.end()))
        at = text.find("@", max(at + 1, after))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in exact formats by kind, then start, in code points."""
    spans = [("email", *s) for s in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


def secrets(text: str) -> list[tuple[str, int, int]]:
    """Passwords, access tokens and private keys that a name or a public format gives away."""
    spans = {m.span() for start, form in TOKENS.items() if start in text for m in form.finditer(text)}
    low = text.lower()
    if any(name in low for name in SECRET_NAMES):
        spans |= {m.span(1) for m in NAMED_SECRET.finditer(text) if re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])}
    found: list[tuple[str, int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not found or start >= found[-1][2]:
            found.append((SECRET, start, end))
    return found


def other_values(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Values outside ``spans`` that have an ``@`` or at least four digits."""
    at = 0
    for begin, end in [*sorted((s, e) for _, s, e in spans), (len(text), len(text))]:
        if at and at < begin and (rest := RUN.match(text, at, begin)):
            at = rest.end()  # belongs to the span before
        while at < begin and (sign := TELLING.search(text, at, begin)):
            start = sign.start()
            while start > at and text[start - 1] not in BREAKS:
                start -= 1
            start = NAMES.match(text, start, begin).end()
            value = NUMBER.match(text, start, begin) or RUN.match(text, start, begin)
            if value:
                found = value[0].rstrip(".:!?(/-)")
                if "@" in found or sum("0" <= c <= "9" for c in found) >= 4:
                    yield start, start + len(found)
            at = max(sign.end(), value.end() if value else 0)
        at = max(at, end)


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The words before a value, marked ``<``, and after it, marked ``>``: the nearest one, two and so on."""
    before = [w.lower() for w in WORD.findall(text, max(0, start - REACH), start)[-BEFORE:]]
    after = [w.lower() for w in WORD.findall(text, end, end + REACH)[:AFTER]]
    return ["<" + " ".join(before[-k:]) for k in range(1, len(before) + 1)] + \
        [">" + " ".join(after[:k]) for k in range(1, len(after) + 1)]


def surrounded_values(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Every seed, and every other value that may be an identifier, with the patterns around it."""
    return [{"patterns": patterns_around(text, start, end), "kind": kind, "start": start, "end": end,
             "value": text[start:end].rstrip(".").lower()}
            for kind, start, end in [*spans, *((None, *v) for v in other_values(text, spans))]]


def version(text: str) -> F.Column:
    """Tells apart the texts of documents that repeat an id or have none."""
    return F.xxhash64(F.col(text).cast("string"))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``base`` spans and surrounded ``values`` of every text; null counts as empty."""
    python_ready(docs.sparkSession)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    value = pa.list_(pa.struct([("patterns", pa.list_(pa.string())), ("kind", pa.string()), ("start", pa.int32()),
                                ("end", pa.int32()), ("value", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, values = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = base_spans(text)
                base.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
                values.append(surrounded_values(text, spans + secrets(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(base, span), pa.array(values, value)],
                ["doc_id", "version", "base", "values"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), version("text")).mapInArrow(run, """
        doc_id long, version long, base array<struct<kind: string, start: int, end: int>>,
        values array<struct<patterns: array<string>, kind: string, start: int, end: int, value: string>>""")


def confident_patterns(values: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``score`` of trusted patterns, from rows of ``pattern``, ``value`` and the seed's ``kind`` or null.

    A pattern's score for a kind is the mean score of its distinct values, with one
    value of score zero added; a value that is no seed takes the best score of
    the patterns it stands beside.  Patterns that stand beside no seeds of a kind in
    the first round still enter through values they share with others.
    """
    pairs = written(values.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-values")
    size = pairs.groupBy("pattern").agg(F.count("*").alias("size"))
    seeds = pairs.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    scores = written(seeds, "value-scores")
    sure = (F.col("score") >= PATTERN_CONFIDENCE).cast("int")
    for _ in range(ROUNDS):
        patterns = (pairs.select("pattern", "value").join(scores, "value").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("total"), F.sum(sure).alias("sure")).where(F.col("sure") >= PATTERN_VALUES)
                    .join(size, "pattern").select("pattern", "kind", (F.col("total") / (F.col("size") + 1)).alias("score")))
        patterns = written(patterns, "patterns")
        trusted = patterns.where(F.col("score") >= 0.5 * PATTERN_CONFIDENCE)
        found = (pairs.where("kind is null").select("pattern", "value").join(trusted, "pattern")
                 .groupBy("value", "kind").agg(F.max("score").alias("score")))
        scores = written(seeds.union(found).groupBy("value", "kind").agg(F.max("score").alias("score")), "value-scores")
    return patterns.where(F.col("score") >= PATTERN_CONFIDENCE)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: ``doc_id``, ``version``, ``base`` and ``found`` spans.

    ``found`` holds secrets and the spans that patterns add.  A value counts when it has an
    ``@`` or at least four digits, so words beside a trusted pattern stay.  Documents
    that repeat an id, or have none, are told apart by their text.
    """
    scanned = written(scan(docs), "personal-data")
    values = scanned.select("doc_id", "version", F.inline("values")).withColumn("pattern", F.explode("patterns")).drop("patterns")
    added = (values.where("kind is null").drop("kind").join(confident_patterns(values), "pattern")
             .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"), "start", "end")
             .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
             .groupBy("id", "of").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found")))
    own = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    named = F.transform(F.filter("values", lambda v: v["kind"] == SECRET), lambda v: F.struct(
        v["kind"].alias("kind"), v["start"].alias("start"), v["end"].alias("end")))
    return scanned.join(added, own, "left").select(
        "doc_id", "version", "base", F.when(F.col("found").isNull(), named).otherwise(F.array_union(named, "found")).alias("found"))


def joined_spans(spans) -> F.Column:
    """``kind:start:end`` by the order of KINDS, secrets last, then start, comma-joined."""
    order = F.array(*map(F.lit, (*KINDS, SECRET)))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data and secrets in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.array_union("base", "found")).alias("spans"),
                        F.size(F.array_union("base", "found")).cast("long").alias("n_spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; other columns stay."""
    python_ready(docs.sparkSession)
    spans = personal_data(docs).select(
        "doc_id", "version", F.array_sort(F.transform(F.array_union("base", "found"), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("spans")) \
        .where(F.size("spans") > 0).dropDuplicates(["doc_id", "version"])

    @F.udf("string", useArrow=True)
    def mask(text: str | None, found: list | None) -> str | None:
        if not text or not found:
            return text
        parts, at = [], 0
        for start, end, kind in found:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
                at = end
            else:
                at = max(at, end)
        return "".join(parts) + text[at:]

    own = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (version("doc.text") == F.col("version"))
    joined = docs.select(F.struct("*").alias("doc")).join(spans, own, "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(mask("doc.text", "spans"))
    return joined.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
