import base64
import hashlib
import random
import uuid

import numpy as np
import pytest
import sentencepiece

from sevora.llm import archive, articles, licenses, pieces, privacy, toxicity
from tests.llm.brute import made_up_texts


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://c/", ""), (5, "u", "z" * 99_999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = archive.read_archive(*archive.write_archive(table))
    got = {r.page_id: r for r in records.collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert bytes(got[page_id].payload) == body
        assert "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode() in got[page_id].header
        assert "X: y" not in got[page_id].header.split("\r\n")
    assert {i: got[i].refers_to for i in got} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    archive.warc_text(records).coalesce(1).write.option("lineSep", "\r\n\r\n").text(str(tmp_path / "warc"))
    data = next((tmp_path / "warc").glob("part-*")).read_bytes()
    seen = 0
    while data:  # every record's length leads to the next one
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data, seen = rest[length + 4:], seen + 1
    assert seen == len(pages)


def test_rows_that_repeat_an_id_or_have_none_are_archived_each_once(spark):
    pages = [(1, "u", "same"), (1, "u", "same"), (2, "u", "one"), (2, "u", "two"), (None, "u", "alone"), (None, "v", "pair"), (None, "w", "pair")]
    headers, payloads = archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = archive.read_archive(headers, payloads).collect()
    assert sorted((str(r.page_id), bytes(r.payload).decode()) for r in got) == sorted((str(i), html) for i, _, html in pages)
    assert payloads.count() == sum("WARC-Type: response" in r.header for r in got) == 5
    assert len({r.header.partition("WARC-Record-ID: ")[2][:47] for r in got}) == len(pages)
    bodies = [r.value.partition("\r\n\r\n")[2] for r in archive.warc_text(archive.read_archive(headers, payloads)).collect()]
    assert sorted(filter(None, bodies)) == ["alone", "one", "pair", "same", "two"]


def test_a_damaged_payload_stops_the_job(spark):
    headers, payloads = archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"))
    changed = payloads.selectExpr("content_key", "cast('other' as binary) payload")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(headers, changed).collect()


def test_pieces_equal_the_library(spark):
    rnd = random.Random(5)
    texts = [(i, "".join(rnd.choice(" ab▁\n\té日😀<s>.  x") for _ in range(rnd.randrange(12)))) for i in range(2000)]
    texts += [(5000 + i, t) for i, t in made_up_texts()]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode_texts(spark.createDataFrame(texts, "doc_id long, text string"), pieces.default_model())
    got = {r.doc_id: r for r in encoded.collect()}
    for i, text in texts:
        ids = model.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].decoded) == (ids, model.decode(ids))


def test_main_text_leaves_the_frame_out():
    body = "The main story of the day is that it was told in full to all of us by the people who were there."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><nav><a href=x>Home</a></nav>
        <div class="cookie-notice">{body}</div><article><h1>A&amp;B</h1><p>{body}<p>Short<b>est</b> one.
        <div id="comments"><p>{body}</p></div></article><div class=sidebar>{body}</div><form>{body}</form><footer>&copy; x</footer>"""
    assert articles.main_text(page) == f"A&B {body} Shortest one."
    assert articles.main_text("") == "" and articles.main_text("<nav>x</nav>") == ""
    plain = f"<div><p>{body}</p><p>Yes.</p></div><div><a>{body}</a></div>"
    assert articles.main_text(plain) == f"{body} Yes."


def test_hints_around_the_whole_text_are_void():
    body = "The main story of the day is that it was told in full to all of us by the people who were there."
    aside = f"<div class=comments><p>{body}</p></div>"
    assert articles.main_text(f"<div class='layout no-sidebar'><article><p>{body}</p>{aside}</article></div>{aside}") == body
    assert articles.main_text(f"<div class='layout no-sidebar'>{f'<p>{body}</p>' * 3}{aside}</div>") == " ".join([body] * 3)
    assert articles.main_text(f"<article>{body}</article><div class=related><article>{body}</article></div>") == body


@pytest.mark.parametrize("page, expected", [
    ("<article><p>{0}</p><![foo[ x ]]><p>{0}</p></article>", "{0} ]]> {0}"),
    ("<article><p class=ad>Buy now<p>{0}<p>{0}</article>", "{0} {0}"),
    ("<div><p class=ad>Buy now<p>{0}<p>{0}</div>", "{0} {0}"),
    ("<article><ul><li class=promo>Buy now<li>{0}</ul><p>{0}</article>", "{0} {0}"),
    ("<article><header class='entry-header'><h1>The title</h1></header><p>{0}</p></article>", "The title {0}"),
    ("<article><p class='social-history'>{0}</p><p>{0}</p><div class='site-footer'>{0}</div></article>", "{0} {0}")])
def test_pages_with_odd_markup_keep_their_text(page, expected):
    body = "The main story of the day is that it was told in full to all of us by the people who were there."
    assert articles.main_text(page.format(body)).replace("]]> ", "") == expected.format(body).replace("]]> ", "")


@pytest.mark.parametrize("body", [
    "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, aby wspólnie świętować otwarcie nowego mostu nad rzeką.",
    "昨日の夕方、市民は新しい橋の開通を祝うために市役所の前に集まりました。"])
def test_length_decides_in_other_languages(body):
    assert articles.main_text(f"<nav>Menu</nav><div><p>{body}</p></div><div><a href=x>{body}</a></div><footer>x</footer>") == body


def test_pages_without_html_keep_their_row(spark):
    got = articles.extract(spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")).collect()
    assert got[0].text == ""


def test_licence_rules_read_sentences_in_order():
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at http://x
# distributed on an "AS IS" BASIS."""
    assert licenses.licenses_of(licenses.sentence_ids(apache)) == (["Apache-2.0"], [])
    bsd = "Redistribution and use in source and binary forms are permitted. Redistributions of source code must retain x. "
    binary = "Redistributions in binary form must reproduce y."
    assert licenses.licenses_of(licenses.sentence_ids(bsd + binary)) == (["BSD-2-Clause"], [])
    assert licenses.licenses_of(licenses.sentence_ids(bsd)) == ([], ["bsd-use", "bsd-source"])
    assert licenses.sentence_ids("A licence to print money.") == []


@pytest.mark.parametrize("text, expected", [
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND BSD-3-Clause\n// SPDX-License-Identifier: ISC\nor so",
     ["GPL-2.0-only WITH Linux-syscall-note", "BSD-3-Clause", "ISC"]),
    ("Under the MIT License or the GNU General Public License, version 2.", ["MIT", "GPL-2"]),
    ("Licensed under the Apache License 2.0 or the GNU General Public License, or the Mozilla Public License 2.0.",
     ["Apache-2.0", "GPL-any", "MPL-2.0"]),
    ("the GNU General Public License as published by the Free Software Foundation; either version 3 of the License", ["GPL-3"]),
    ("Under version 2.1 of the GNU Lesser General Public License, GPLv3 or the 3-clause BSD license.", ["LGPL-2.1", "GPL-3", "BSD-3-Clause"]),
    ("GNU General Public License v3 and the terms of the Mozilla Public License, v. 2.0.", ["GPL-3", "MPL-2.0"]),
    ("We permit the licence of 2 cars.", [])])
def test_every_licence_of_a_sentence_is_read(text, expected):
    assert licenses.licenses_of(licenses.sentence_ids(text)) == (expected, [])


def test_personal_data_formats():
    # Made-up addresses and numbers.
    text = "é a.b@c.example, 10.0.0.255 10.0.0.256, 4111 1111 1111 1111, +1 (222) 555-0100. x@y 1.2.3 4111 1111 1111 1112"
    found = [(k, text[a:b]) for k, a, b in privacy.base_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (222) 555-0100")]
    assert privacy.base_spans("a" * 100_000 + " " + "1" * 100_000) == []


def test_secrets_are_masked_and_plain_words_stay(spark):
    # Made-up passwords, tokens and keys; none of them was ever valid.
    token, key = "ab12" * 10, "-----BEGIN PRIVATE KEY-----\nAbc1\n-----END PRIVATE KEY-----"
    rows = [(1, f'token = "{token}"; next'), (2, "My password=e3b3ed3cc8 works"), (3, f"see {key} end"), (4, "AKIA" + "A1B2" * 4),
            (5, "The password: something long, the secret of 1984 and a token=short1"), (6, "password=" + "x" * 100_000), (7, None),
            (8, '"api_key": "k9k9k9k9k9", a@b.example')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in privacy.masked(docs).collect()} == {
        1: 'token = "<secret>"; next', 2: "My password=<secret> works", 3: "see <secret> end", 4: "<secret>",
        5: rows[4][1], 6: rows[5][1], 7: None, 8: '"api_key": "<secret>", <email>'}
    docs.write.parquet(folder := f"{spark.conf.get('spark.checkpoint.dir')}/secrets-{uuid.uuid4().hex}/documents.parquet")
    got = {r.doc_id: r for r in privacy.personal_data_report(spark, folder.rpartition("/")[0]).collect()}
    assert (got[8].spans, got[8].n_email, got[8].n_spans) == ("email:25:36,secret:12:22", 1, 2)
    assert got[8].base_sha256 == hashlib.sha256(b"email:25:36").hexdigest() and got[7].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_labels_before_seeds_find_other_identifiers(spark):
    # Made-up numbers behind a label that mostly stands before full phone numbers.
    rows = [(i, f"Hotline: +1 (222) 555-01{i:02d}\nnote: item {i}") for i in range(12)]
    rows += [(50, "x\nhotline: 222 555 0199\nnote: 222 555 0198"), (51, None), (52, "")]
    found = {r.doc_id: r.found for r in privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[50]] == [("phone", 11, 23)]
    assert not any(found[i] for i in found if i != 50)
    masked = privacy.masked(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id in (50, 51)").collect()
    assert {r.text for r in masked} == {"x\nhotline: <phone>\nnote: 222 555 0198", None}


def test_words_around_seeds_find_other_identifiers(spark):
    # Made-up numbers in running text, behind a label that no full number has, and one long value.
    rows = [(i, f"item{i} please call me on +1 (222) 555-01{i:02d} after{i} six") for i in range(40)]
    rows += [(100 + i, f"n{i} so call me on 0171 555 02{i:02d}. Bye{i}") for i in range(20)]
    rows += [(200 + i, f"Fernruf: 0171 555 02{i:02d}") for i in range(20)] + [(300, "Fernruf: 0171 999 8877")]
    rows += [(301, "call me on 1234" + "x" * 300 + " or never"), (302, "built in 1987 by 2000 people")]
    got = {r.doc_id: r.text for r in privacy.masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[107] == "n7 so call me on <phone>. Bye7"
    assert got[205] == got[300] == "Fernruf: <phone>"
    assert got[301] == "call me on <phone> or never" and got[302] == rows[-1][1]


def test_texts_that_share_an_id_are_masked_each_by_itself(spark):
    # Made-up addresses; the other columns are named like those that masking works with.
    rows = [(1, "ask a@b.example", "x", 7), (1, "no address here", "y", 8), (None, "or c@d.example now", None, None), (None, None, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, version long")
    got = privacy.masked(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "ask <email>", "x", 7), (1, "no address here", "y", 8), (None, "or <email> now", None, None), (None, None, "z", 9)], key=str)


def test_long_texts_score_as_one_chain():
    rnd = np.random.default_rng(4)
    chain = toxicity.Chain({}, 0.0, np.array([[0.99, 0.01], [0.6, 0.4]]))
    starts = np.cumsum([0, 1, 64, 0, 65, 1000, 128, 3])
    odds = np.exp(rnd.normal(-1, 3, starts[-1]))
    odds[::50] = np.exp(30)
    index, filled, number = toxicity.parts_of(starts)
    got = np.zeros(len(odds))
    got[index[filled]] = chain.marginals(np.where(filled, odds[np.minimum(index, len(odds) - 1)], 1.0), number)[filled]
    for a, b in zip(starts, starts[1:]):
        ahead, back = np.ones((b - a, 2)), np.ones((b - a, 2))
        for t in range(b - a):
            ahead[t] = (ahead[t - 1] @ chain.steps if t else 1.0) * np.array([1.0, odds[a + t]])
            ahead[t] /= ahead[t].sum()
        for t in range(b - a - 2, -1, -1):
            back[t] = chain.steps @ (back[t + 1] * [1.0, odds[a + t + 1]])
            back[t] /= back[t].sum()
        both = ahead * back
        assert np.allclose(got[a:b], both[:, 1] / both.sum(axis=1), atol=1e-12)


def test_steps_follow_the_gradient_of_the_likelihood():
    rnd = np.random.default_rng(5)
    starts = np.cumsum([0, 3, 0, 64, 130, 1])
    odds, to_toxic = np.exp(rnd.normal(-1, 2, starts[-1])), np.array([-2.0, 0.5])
    index, filled, number = toxicity.parts_of(starts)
    placed = np.where(filled, odds[np.minimum(index, len(odds) - 1)], 1.0)

    def log_sum(steps):  # over all label sequences of all texts, one text at a time
        total = 0.0
        for a, b in zip(starts, starts[1:]):
            ahead = None
            for t in range(a, b):
                ahead = (ahead @ steps if t > a else np.ones(2)) * [1.0, odds[t]]
                total += np.log(ahead.sum())
                ahead /= ahead.sum()
        return total

    steps = toxicity.step_factors(to_toxic)
    expected = toxicity.Chain({}, 0.0, steps).expected_steps(placed, filled, number)
    assert np.isclose(expected.sum(), 2 + 63 + 129)
    for i in range(2):
        for j in range(2):
            change = np.ones((2, 2))
            change[i, j] = np.exp(1e-5)
            slope = (log_sum(steps * change) - log_sum(steps / change)) / 2e-5
            assert np.isclose(expected[i, j], slope, atol=1e-4)


def test_toxic_words_are_learnt_from_document_labels(spark):
    rnd = random.Random(3)
    plain, toxic = [f"word{i}" for i in range(300)], ["vile", "nastyone", "nastytwo", "nastyten"]
    text = lambda bad: " ".join(rnd.choice(toxic) if bad and k % 20 == 5 else rnd.choice(plain) for k in range(80))
    chain = toxicity.fit([text(i % 3 == 0) for i in range(600)], [int(i % 3 == 0) for i in range(600)])
    rows = [(i, text(i % 2 == 0)) for i in range(100)] + [(200, None), (201, ""), (202, "A nastyones!")]
    got = {r.doc_id: r for r in toxicity.toxic_spans(spark.createDataFrame(rows, "doc_id long, text string"), chain).collect()}
    assert all((got[i].score >= toxicity.THRESHOLD) == (i % 2 == 0) for i in range(100))
    assert got[200].score == got[201].score == 0
    assert [(s.start, s.end) for s in got[202].spans] == [(2, 11)]
