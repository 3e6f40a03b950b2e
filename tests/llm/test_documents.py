"""Quality rules, near copies, mixing and sharding against plain Python on small made-up texts."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eodlake.llm import mixing, near_copies, quality, sharding
from eodlake.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, copies string"

# Invented for the tests: repeated rows, NULLs, odd white space, one long word and one long text.
TEXTS = [
    None, "", " \t\n", "one", "a b c d", "a b c d e f", "x" * 5000, "a b c a b c a b c " * 40,
    "line one here\nline one here\n\nother\x0bline end", "#%& | <b> *$", "\U0001F600 smile ñ\tÄ",
    " ".join(f"w{i}" for i in range(3000)), "same words again and again " * 12,
]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


def repeated_words(w):
    seen = Counter(zip(w, w[1:], w[2:]))
    return len({j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)})


def test_measures_equal_a_plain_count(docs):
    for r in quality.judge(docs, ["doc_id", "copies"]).collect():
        text = TEXTS[r.doc.doc_id] or ""
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(w), sum(map(len, w)), repeated_words(w))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and m.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 50 or 2 * m.n_repeat_words > len(w))
        assert not (r.base_failed and r.kept)


def test_small_hosts_are_judged_by_the_others_too(spark):
    """A host with one failed page keeps a low rate; a large bad host has a high one."""
    rows = [("good", False)] * 400 + [("bad", True)] * 190 + [("bad", False)] * 10 + [("tiny", True)] + [("fine", False)] * 300
    rates = {r.host: r.rate for r in quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.05 and rates["tiny"] < 1 and rates["tiny"] > rates["good"]


def test_hosts_decide_only_on_pages_that_fail_a_soft_rule(spark):
    """Pages that pass every rule stay on any host; pages with many symbols stay only on a trusted one."""
    text = " ".join(f"word{i}" for i in range(80))
    symbols = text + " #" * 20
    pages = [(i, text if i % 20 == 0 else symbols if i % 20 == 1 else "short", "bad") for i in range(200)]
    pages += [(1000 + i, symbols if i == 7 else text, "good") for i in range(200)]

    def kept(rows):
        judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"])
        return {r.doc.doc_id for r in judged.where("kept").collect()}

    assert kept(pages) == {i for i in range(200) if i % 20 == 0} | {1000 + i for i in range(200)}
    # Hosts that vary no more than chance share one rate, here above one half.
    assert kept([(i, text if i % 4 == 0 else "short", f"s{i // 4 % 5}") for i in range(200)]) == set(range(0, 200, 4))


def near_groups(texts, percent):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_near_copies_equal_all_pairs(spark):
    """Chains of small edits, copies in capitals, a group larger than one block, and unrelated texts."""
    ship_package(spark)
    base = [f"t{i * 7919 % 1000}" for i in range(160)]
    texts = dict(enumerate(TEXTS))
    for step in range(30):  # each differs a little from the one before; the ends share nothing
        texts[100 + step] = " ".join(base[step * 3 :] + [f"n{i}" for i in range(step * 3)])
    for i in range(300):
        words = [f"g{j}" for j in range(120)]
        words[i % 120] = f"edit{i}"
        texts[200 + i] = " ".join(words).upper() if i % 2 else " ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.group_near_copies(df).collect()}
    assert found == near_groups(texts, 85)
    kept = near_copies.drop_near_copies(df)
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, g) in found.items() if g == k} and kept.columns == df.columns


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    """Pairs of made-up texts with one word changed: 45 of 55 shingles are shared."""
    texts = {}
    for i in range(200):
        words = [f"p{i}w{j}" for j in range(54)]
        texts[2 * i] = " ".join(words)
        texts[2 * i + 1] = " ".join([*words[:25], "other", *words[26:]])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, df, "").collect()} == set(range(0, 400, 2))
    assert near_copies.drop_near_copies(df).count() == 400
    assert (near_copies.band_rows(0.85, 1e-5), near_copies.band_rows(0.8, 1e-5)) == (5, 4)


def test_near_copies_of_odd_tables(spark, docs):
    same = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "one two three four five six"), (2, "one two three four five six")]
    rows = near_copies.group_near_copies(spark.createDataFrame(same, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (1, 1), (2, 1), (2, 1)]
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_signature_bounds_keep_pairs_at_the_threshold():
    for compared, needed in near_copies.least_matches(0.85, 1e-5):
        assert 0 < needed < 0.85 * compared


def test_mix_reaches_every_target(spark):
    sizes = {f"s{k}": [1 + (i * 37 + k) % 60 for i in range(200 * (k + 1))] for k in range(5)} | {None: [3] * 50}
    rows = [(i, " ".join(["w"] * n), s) for s, all_sizes in sizes.items() for i, n in enumerate(all_sizes)]
    df = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "doc_id long, text string, source string")
    mixed = mixing.mix(df, ["doc_id"]).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    assert sorted(mixing.mix(df.repartition(7), ["doc_id"]).toPandas().copies) == sorted(mixed.copies)
    mixed["source"] = mixed["source"].fillna("~")
    per = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per.taken - per.target) <= 60).all() and abs(per.target.sum() - 1.5 * per["size"].sum()) < 1e-6
    weights, capped = dict(zip(sorted(per.index), [5, 2, 1, 5, 2, 1])), set()
    while True:  # share by weight, stop at twice the source, share the rest again
        level = (1.5 * per["size"].sum() - sum(2 * per["size"][s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and level * w > 2 * per["size"][s]}
        if not over:
            break
        capped |= over
    assert all(abs(per.target[s] - (2 * per["size"][s] if s in capped else level * w)) < 1e-6 for s, w in weights.items())


def test_preferred_documents_are_drawn_more_often(spark):
    rows = [(i, "five words in every text", "s", 4.0 if i % 2 else 1.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double")
    mixed = mixing.mix(df, ["doc_id"], share=0.3, preference="liking").toPandas()
    liked = mixed["doc"].map(lambda d: d["doc_id"] % 2 == 1)
    assert abs(mixed.copies.sum() - 1200) <= 1
    assert 3 < mixed.copies[liked].mean() / mixed.copies[~liked].mean() < 5


def test_mix_of_odd_tables(docs):
    mixed = mixing.mix(docs, docs.columns).collect()
    assert len(mixed) == len(TEXTS) + 1 and all(r.copies == 0 for r in mixed if not (TEXTS[r.doc.doc_id] or "").strip())
    assert mixing.mix(docs.limit(0), ["doc_id"]).count() == 0


def test_shards_are_even_without_gaps(spark, docs):
    df = docs.select("doc_id", "text").unionByName(spark.range(1000).selectExpr("CASE WHEN id % 3 = 0 THEN NULL ELSE id + 100 END doc_id", "CAST(id AS string) text"))
    out = sharding.shard(df, shards=7).toPandas()
    counts = out["shard"].value_counts()
    assert len(out) == df.count() and len(counts) == 7 and counts.max() - counts.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)
    known = out[out.doc_id < 50].drop_duplicates("doc_id")
    assert all((r.size, r.text_crc32) == (len((TEXTS[int(r.doc_id)] or "").encode()) + 1, zlib.crc32((TEXTS[int(r.doc_id)] or "").encode())) for r in known[["doc_id", "size", "text_crc32"]].itertuples(index=False, name="R") for r in [r])
    assert sharding.shard(df.limit(0)).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(8000).selectExpr("id doc_id", "'x' text")
    before = sharding.shard(df, shards=8, slack=0.1).toPandas()
    after = sharding.shard(df, shards=9, slack=0.1).toPandas()
    assert before["shard"].value_counts().max() <= 1100
    moved = before.merge(after, on="doc_id").query("shard_x != shard_y")
    assert len(moved) < 8000 * 0.35  # a plain remainder would move eight ninths


def test_preference_for_varied_texts_keeps_the_targets(spark):
    """Made-up sources with repetitive and varied texts; one source may take all it has twice."""
    varied, same = (lambda i: " ".join(f"v{i}x{j}" for j in range(40))), (lambda i: "same old words " * 13 + f"t{i}")
    rows = [(i, (varied if i % 2 else same)(i), f"s{i % 20 // 16}") for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"], weights=(1, 4), share=0.9, preference=mixing.variety(F.col("text"))).collect()
    for s in ("s0", "s1"):
        own = [r for r in mixed if r.source == s]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 40 and all(r.copies <= 2 for r in own)
    taken = [sum(r.copies for r in mixed if r.source == "s0" and r.doc.doc_id % 2 == odd) for odd in (0, 1)]
    assert taken[1] > 1.2 * taken[0]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:4]])
def test_stages_take_odd_and_empty_tables_and_keep_all_columns(spark, stage):
    """NULLs in every column, repeated rows and further columns named like those that operators use."""
    good = " ".join(f"word{i}" for i in range(70))
    schema = "doc_id long, text string, lang string, source string, n_chars long, doc string, size int, component_id long, kept string, entry long"
    rows = [(i, f"{good} {i} mail a{i}@b.org", "en", "s", 5, "x", 1, 2, "y", 3) for i in range(6)]
    docs = spark.createDataFrame([*rows, rows[0], (None,) * 10, (9, None, "en", None, None, None, None, None, None, None), (None, good, *[None] * 8)], schema)
    out = stage(spark, docs, "")
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} >= {0}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_token_ids_of_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, "x"), (None, "two  words ", "en", "s", "x")], "doc_id long, text string, lang string, source string, ids string")
    assert {(r.doc_id, r.n_tokens > 0) for r in corpus_pipeline.to_pieces(spark, docs, "").collect()} == {(1, False), (None, True)}
    assert corpus_pipeline.to_pieces(spark, docs.limit(0), "").count() == 0
