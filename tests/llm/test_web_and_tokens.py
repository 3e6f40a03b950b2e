"""URL rules, archive records, tokens, personal data, licences and neighbours on small made-up inputs."""

import gzip
import json
import random
import re
import textwrap
import zlib

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eodlake.llm import licenses, neighbours, personal, pieces, url_rules, warc
from eodlake.session import ship_package

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"), ("EXAMPLE.net", "", "allow")]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES if host and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    best = max(fit, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_url_rules_equal_trying_every_rule(spark):
    urls = [
        None, "", "no scheme", "http://", "https://Example.com/en/1", "https://www.example.com/en/2?x=/es/", "http://a.b.net/essay", "http://a.net/e/s",
        "http://x.example.net", "http://notexample.com/en/", "http://a.com", "http://a.com/", "http://a.com?q", "a://b://c.com/en/", "http://net/es/#x", "http://.com/", "http://a..net/es",
    ] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES), ["page_id"]).collect()
    assert {r.doc.page_id: (r.host, r.path, r.rule, r.verdict) for r in out} == {i: judged(u) for i, u in enumerate(urls)} and len(out) == len(urls)


def test_derived_records_refer_to_their_response(spark, tmp_path):
    html = "<html><head><title>A &amp; B</title><script>x<1</script></head><body><p>One <b>two</b></p><a href='/n'>next</a></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\n\r\n" + html.encode() + "<p>\u00fc</p>".encode("latin-1")
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.com/", "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC"}
    rows = spark.createDataFrame([(headers, block), (None, None), ({}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")], "headers map<string,string>, block binary")
    records = warc.derive(rows)
    out = records.collect()
    assert len(out) == 6 and len({r.record_id for r in out}) == 6
    first = {r.warc_type: r for r in out if r.refers_to == "<urn:uuid:1>"}
    assert first["conversion"].content == "One two\nnext\nü"
    about = json.loads(first["metadata"].content)
    assert (about["title"], about["links"], about["source_headers"]) == ("A & B", ["/n"], headers)
    for r in first.values():
        assert r.headers["WARC-Refers-To"] == "<urn:uuid:1>" and r.headers["WARC-Refers-To-Payload-Digest"] == "sha1:ABC"
    warc.write_warc(records.coalesce(1), f"{tmp_path}/out")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.glob("out/*.gz"))
    for _ in out:  # every record can be read by its length
        head, _, data = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.0\r\n") and data[length : length + 4] == b"\r\n\r\n"
        data = data[length + 4 :]
    assert data == b""


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁\n\tabthe.<s>é€"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_word_table_gives_the_librarys_ids(text):
    processor = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert pieces.WordTable(processor).ids(text) == processor.encode(text)


def test_encoding_and_decoding_columns(spark):
    processor = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    texts = [None, "", "  two  spaces ", "a" * 3000, "the end\nof it " * 500]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", pieces.encode(F.col("text"))).withColumn("back", pieces.decode(F.col("ids")))
    for r in df.collect():
        assert r.ids == processor.encode(r.text or "") and r.back == processor.decode(r.ids)
    both = df.select("ids", "back", pieces.round_trip(F.col("text")).alias("both")).collect()
    assert all((r.both.ids, r.both.decoded) == (r.ids, r.back) for r in both)
    with open(pieces.model_path(), "rb") as f:
        assert pieces.splits_at_markers(f.read())


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for n, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d)))
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(d) <= 19 and total % 10 == 0, "phone": 9 <= len(d) <= 15}[kind]:
                out.append((m.start(), n, m.end()))
    return sorted(out)


def test_formats_equal_the_plain_expressions(spark):
    """Invented addresses and numbers, in awkward neighbourhoods."""
    texts = [
        None, "", "a@b.co", "x a@b.com_c@d.org. y", "😀 ü m.n+1@mail-1.example.com, 1.2.3.4.5.6.7.8 and 256.1.1.1 001.002.003.0004", "a@b a@@b.c @x.y a.@b.c.",
        "4111 1111 1111 1111 4111-1111-1111-1112 12 4111111111111111", "+1 (202) 555-0123 x +44 20 7946 0958) +12 +1((((", "9" * 20000, "a" * 20000 + "@", "1.2.3.4 " * 300,
    ]
    out = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.doc.doc_id: [tuple(s) for s in r.seeds] for r in out} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_reveal_unformatted_numbers(spark):
    """Invented phone numbers: many after one phrase teach it; one without a plus sign is then found, a part number is not."""
    rows = [(i, f"Please ring me on +1 202 555 {1000 + i} today") for i in range(30)]
    rows += [(100, "Please ring me on 0171 555 7788 today"), (101, "Use part 5551234567 here"), (102, "My number 0171 555 7788 again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc.doc_id: r for r in personal.find_personal_data(docs, docs.columns).collect()}
    assert {k for k, r in found.items() if r.found} == {100, 102}
    hidden = personal.find_personal_data(docs, docs.columns).select("doc.doc_id", personal.mask(F.col("doc.text"), F.sort_array(F.concat("seeds", "found"))).alias("text"))
    hidden = dict(hidden.collect())
    assert hidden[100] == hidden[3] == "Please ring me on <PHONE> today" and hidden[101] == rows[31][1]
    assert personal.find_personal_data(docs.limit(0), ["doc_id"]).count() == 0


def test_contexts_reveal_addresses_in_other_forms(spark):
    """Invented addresses: usual ones teach the phrase before them, which then reveals unusual ones."""
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(30)] + [(100 + i, f"Traffic came from 10.0.0.{i} again") for i in range(30)]
    other = {
        200: ("Please write to jo.doe (at) host dot org today", "Please write to <EMAIL> today"), 201: ("Please write to jo at host dot org today", "Please write to <EMAIL> today"),
        202: ("Traffic came from 2001:db8::7 again", "Traffic came from <IP> again"), 203: ("Traffic came from 10[.]0[.]0[.]77 again", "Traffic came from <IP> again"),
        204: ("We met ann (at) home dot party", None), 205: ("Look at std::vector or ab::cd at noon", None),
    }
    docs = spark.createDataFrame(rows + [(k, t) for k, (t, _) in other.items()], "doc_id long, text string")
    hidden = personal.find_personal_data(docs, docs.columns).select("doc.doc_id", personal.mask(F.col("doc.text"), F.sort_array(F.concat("seeds", "found"))))
    hidden = dict(hidden.collect())
    assert {k: hidden[k] for k in other} == {k: masked or t for k, (t, masked) in other.items()}


def test_learning_goes_on_until_nothing_is_new(spark):
    """Invented numbers: each phrase is trusted only once the values of the phrase before it are known."""
    steps = [[f"{6000000 + 100 * n + i}" for i in range(size)] for n, size in enumerate([60, 26, 10, 2])]
    rows = [(f"{5550000 + i}", 3, None, "p0") for i in range(130)]
    rows += [(v, None, None, f"p{n + after}") for n, values in enumerate(steps) for v in values for after in (0, 1)]
    known = personal.learn(spark.createDataFrame(rows, "value string, kind int, form int, pattern string"))
    assert {(r.value, r.kind) for r in known.collect()} == {(r[0], 3) for r in rows}


def test_licence_model_on_held_out_wordings(spark):
    background = [f"ordinary paragraph number {i} about rivers and the weather of the general area" for i in range(200)]
    model = licenses.train(background)
    said = {
        "MIT": "This project is released under the MIT License.", "Apache": "Licensed under the Apache License, Version 2.0 (the License)",
        "GPL": "Our code is licensed under the GNU General Public License, version 3.", "CC-BY-NC": "All pictures are licensed under CC BY-NC 4.0.",
    }
    for family, text in said.items():
        assert model.classify(text)[0] == family
    for text in ["", "He lost his license in the general public area.", "The library is open to the public under the terms of use.", "version 2.0"]:
        assert model.classify(text) is None
    rows = [(1, None), (2, ""), (3, "Hello.\nReleased under the MIT License.\nBye.")]
    out = {r.doc.doc_id: r.notices for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), model, ["doc_id"]).collect()}
    assert out[1] == out[2] == [] and [(n.family, n.start, n.end) for n in out[3]] == [("MIT", 7, 38)]


#: Made-up sentences, worded apart from the model's own templates.
DECLARED = {
    "ISC": ["Node helpers, ISC License, see the file COPYING.", "The daemon is published under an ISC licence."],
    "MIT": ["License: MIT", "Code in this folder is MIT licensed.", "You may use our widgets under the MIT License."],
    "Apache": ["// SPDX-License-Identifier: Apache-2.0", "The models are shared under the Apache License 2.0."],
    "BSD": ["SPDX-License-Identifier: BSD-3-Clause", "Redistributed here under the 2-clause BSD license."],
    "GPL": ["The plugin is licensed under the GPLv2.", "/* SPDX-License-Identifier: GPL-2.0-only */", "Released under the terms of the GNU GPL, version 3 or later."],
    "LGPL": ["This library is covered by the GNU Lesser General Public License.", "License: LGPL-2.1"],
    "AGPL": ["The server is licensed under the GNU Affero General Public License.", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "CC-BY-NC-SA": ["Slides and notes: licensed under CC BY-NC-SA 4.0."],
    "CC-BY-SA": ["Text is available under the Creative Commons Attribution-ShareAlike licence."],
    "CC-BY": ["Figures are released under CC BY 4.0."],
    "MPL": ["This file is subject to the terms of the Mozilla Public License."],
}
UNDECLARED = [
    "Richard wrote the first GPL in his kitchen.", "Which is older, the MIT License or the BSD license?", "A judge had to interpret the GNU General Public License.",
    "This tool is not licensed under the GPL.", "Licensed under the Microsoft Public License.", "Released under the GNU Free Documentation License.",
    "Her driving license was issued in Boston.", "Apache pilots were released from duty.", "A student at MIT holds a fishing license.", "Licensed under the terms of our shop.",
    "The public may use the general reading room.", "Most lawyers find the Apache License easy to read.",
]


def test_licence_model_on_sentences_of_its_own():
    model = licenses.train([f"ordinary paragraph number {i} about rivers and the weather of the general area" for i in range(200)])
    given = [(family, model.classify(x)) for family, texts in DECLARED.items() for x in texts]
    right = sum(hit is not None and hit[0] == family for family, hit in given)
    wrong = sum(hit is not None and hit[0] != family for family, hit in given) + sum(model.classify(x) is not None for x in UNDECLARED)
    assert right / len(given) >= 0.9 and right / (right + wrong) >= 0.9
    assert all(hit is None or hit[0] == family for family, hit in given)  # never another family's name


def test_licence_grants_equal_trying_every_stretch():
    rng = random.Random(4)
    grant = licenses.GRANTS["ISC"].split()
    pairs = set(zip(grant, grant[1:]))
    for _ in range(60):
        kept = [w for w in grant if rng.random() > rng.choice([0, 0.1, 0.3])]
        text = ["some", "words"] * rng.randrange(4) + kept + ["more", "of", "this"] * rng.randrange(4)
        most = max(len(pairs & set(zip(text[i:], text[i + 1 :]))) for i in range(len(text))) / len(pairs)
        found = [share for _, _, family, share in licenses._grants(text) if family == "ISC"]
        assert found == ([most] if most >= licenses.OVERLAP else [])
        if found:
            assert not licenses._SIGNS.isdisjoint(text)


def test_licence_notices_wrapped_over_lines():
    model = licenses.train([f"ordinary paragraph number {i} about rivers and the weather of the general area" for i in range(200)])

    def found(text):
        return [(hit[0], text[start:end]) for start, end, hit in model.notices(text)]

    assert found("Some words first.\nReleased under the\nMIT License\nMore words.") == [("MIT", "Released under the\nMIT License")]
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    for width in (1, 20, 45, 70):
        wrapped = textwrap.fill(grant, width, break_long_words=False)
        assert found(f"Hello.\n\n{wrapped}\n\nBye.") == [("MIT", wrapped)]
    assert found(grant.replace("obtaining", "\n\nobtaining")) == []  # two paragraphs with half of it each
    shared = "# Licensed under a Creative Commons Attribution-\n# ShareAlike 4.0 International License"
    assert found(shared) == [("CC-BY-SA", shared)]
    two = ["Released under the MIT License.", "Licensed under the BSD 3-clause license."]
    assert found("\n".join(two)) == [("MIT", two[0]), ("BSD", two[1])]


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([centres[rng.integers(12, size=1500)] + 0.3 * rng.standard_normal((1500, 16)), np.ones((300, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16), (5020, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    out = neighbours.search(df, F.col("vec_id") % 20 == 0, k=10, fit_rows=1000, block=200).toPandas()
    exact, hits = x.astype(np.float64), 0
    for q, found in out.groupby("query_id"):
        found = found.sort_values("rank")
        s = exact @ exact[q]
        assert list(found["rank"]) == list(range(1, 11)) and np.allclose(found.score, s[found.vec_id], rtol=1e-12)
        assert [*zip(-found.score, found.vec_id)] == sorted(zip(-found.score, found.vec_id))
        s[q] = -np.inf
        hits += len({*np.lexsort((np.arange(len(s)), -s))[:10]} & {*found.vec_id})
    assert out.query_id.nunique() == 90 and hits >= 0.9 * 900
    deeper = neighbours.search(df, F.col("vec_id") % 20 == 0, k=10, partitions=4, fit_rows=400, block=100, largest=250).toPandas()
    both = out.merge(deeper, on=["query_id", "vec_id"])
    assert len(deeper) == len(out) and len(both) >= 0.9 * len(out) and np.allclose(both.score_x, both.score_y, rtol=1e-12)
    assert neighbours.search(df.limit(0), F.lit(True)).count() == 0
    few = neighbours.search(spark.createDataFrame(rows[:3], df.schema), F.lit(True))
    assert few.count() == 6


def test_neighbours_of_a_vector_that_many_rows_share(spark):
    """Each of 3,000 equal rows finds the smallest other ids; no step holds all pairs of them."""
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 1.0, 0.0, 0.0]) for i in range(3000)] + [(3000 + i, (0.1 * rng.standard_normal(4)).tolist()) for i in range(500)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.search(df, F.col("vec_id") < 3000, k=5, partitions=4, block=100).toPandas()
    found = out.sort_values("rank").groupby("query_id").vec_id.agg(list)
    assert len(found) == 3000 and all(ids == [i for i in range(6) if i != q][:5] for q, ids in found.items())
    # Distinct vectors that all tie are compared a bounded number at a time, each once.
    queries = pd.DataFrame({"key": [str(i) for i in range(300)], "v": [np.array([1.0, 0.0])] * 300})
    tied = pd.DataFrame({"ids": [np.array([i, i + 1000]) for i in range(400)], "v": [np.array([1.0, i]) for i in range(400)]})
    best = neighbours._nearest(3, pairs=1000)(queries, tied)
    assert len(best) == 900 and best.groupby("query").vec_id.agg(list).map(lambda x: x == [0, 1, 2]).all()


def test_long_addresses_get_the_same_verdict_as_trying_every_rule(spark):
    """Made-up addresses with thousands of slashes and dots, with and without a rule that fits."""
    urls = [f"http://{'a.' * 3000}example.com/en/{'x/' * 12000}", f"http://b.net/{'es/' * 9000}", f"http://{'c/' * 9000}", "http://net//es/", f"x://{'.' * 5000}/"]
    out = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.rule_table(spark, RULES), ["page_id"])
    assert {r.doc.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {i: judged(u) for i, u in enumerate(urls)}


def made_page(pick, depth=3):
    """Invented markup with the text lines and links that a reader must see in it."""
    html, lines, links = [], [], []
    for _ in range(pick.randrange(1, 6)):
        word = f"word{pick.randrange(1000)}"
        kind = pick.randrange(7)
        if kind == 0 and depth:
            inner = made_page(pick, depth - 1)
            html.append(f"<div>{inner[0]}</div>")
            lines += inner[1]
            links += inner[2]
        elif kind == 1:
            html.append(f"<p>see <a class=x href='/{word}'>{word}  &amp; more</a></p>")
            lines.append(f"see {word} & more")
            links.append(f"/{word}")
        elif kind == 2:
            html.append(f"<script>var a = '<p>{word}</p>';</script><style>p {{}}</style>")
        elif kind == 3:
            html.append(pick.choice(["<!-- <p>gone</p> -->", "<![foo[y]]>", "<![if !IE]>", "<!odd thing>", "<?php echo 1 ?>", "</>", "<![CDATA[x]]>"]))
        else:
            html.append(f"<h2>{word}\n  text</h2>")
            lines.append(f"{word} text")
    return "".join(html), lines, links


def test_pages_give_the_text_they_were_made_from():
    pick = random.Random(12)
    for _ in range(300):
        html, lines, links = made_page(pick)
        page = warc.read_response(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + html.encode())
        assert (page["text"].split("\n") if page["text"] else [], page["links"]) == (lines, links), html


def test_no_markup_ends_the_job():
    pick = random.Random(13)
    bits = ["<", ">", "!", "[", "]", "--", "<!", "<![", "</", "<?", "&#", "&#x110000;", "a", "=", "'", '"', "script", "DOCTYPE", "CDATA[", " ", "\0", "/>", "-->"]
    for _ in range(3000):
        warc.read_response(b"\r\n\r\n" + "".join(pick.choices(bits, k=pick.randrange(1, 25))).encode())


def test_bodies_are_decoded_as_far_as_they_are_intact():
    html = b"<p>" + b"some text " * 3000 + b"</p>"
    text = ("some text " * 3000).strip()

    def read(headers, body):
        return warc.read_response(b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body)["text"]

    def chunks(data):
        return b"".join(b"%X;x=1\r\n%s\r\n" % (len(data[i : i + 700]), data[i : i + 700]) for i in range(0, len(data), 700)) + b"0\r\n\r\n"

    packed = gzip.compress(html)
    assert read(b"Content-Encoding: gzip", packed) == text == read(b"Content-Encoding: deflate", zlib.compress(html))
    assert read(b"Content-Encoding: deflate", zlib.compress(html)[2:-4]) == text  # without a header, as some servers send it
    assert read(b"Transfer-Encoding: chunked", chunks(html)) == text == read(b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks(packed))
    assert read(b"Content-Encoding: gzip", html) == text == read(b"Transfer-Encoding: chunked", html)  # archives may have decoded them
    assert text.startswith(read(b"Transfer-Encoding: chunked", chunks(html)[:5000])[:4000])
    assert read(b"Content-Encoding: br", b"\x01\x02") == "" == read(b"Content-Encoding: gzip", b"\x1f\x8bbroken")


def test_contexts_are_the_last_two_words_however_far_back(spark):
    """Made-up texts: a long run of symbols, a long word, one word only, none."""
    texts = {1: f"please call me {'-' * 90} 5551234", 2: f"first {'x' * 80} 5551234", 3: "call 5551234", 4: f"{'=' * 100}5551234", 5: "a longer sentence that goes on for more than sixty characters before my number 5551234"}
    rows = spark.createDataFrame(list(texts.items()), "i long, t string").select("i", personal._find(F.col("t"), personal.TOKEN)[0].alias("x")).select("i", personal._patterns(F.col("x")).alias("p"))
    assert {r.i: r.p for r in rows.collect()} == {1: ["me", "call me"], 2: ["x" * 80, "first " + "x" * 80], 3: ["call"], 4: [], 5: ["number", "my number"]}
