"""Corpus operators against plain restatements of what they return. All texts, tokens and keys are made up."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsweep.llm import (components, decontaminate, exact_dedup, html_text, jaccard_join, language_id, mixing, quality,
                           queries, secret_scan, suffix_dedup, token_shards)

RNG = random.Random(5)
VOCABULARY = [a + b for a in "ka lo mi ru té ßo".split() for b in "na RE si tu".split()]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def edited(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY) + "x"
    return " ".join(words)


BASES = [prose(60), prose(90)]
TEXTS = [None, "", " \n", "one", "one two", "One  two", BASES[0], BASES[0], BASES[0].replace(" ", "\n"),
         *[edited(BASES[k % 2], k % 7) for k in range(24)], prose(300) + " " + BASES[1], "a" * 400, "a" * 90,
         prose(40), BASES[1][200:] + prose(5), "é" * 60, "x y " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among ordinary ones, and columns whose names operators could clash with."""
    rows = [(i * 3 % 101, t, "s" if i % 3 else None, "m") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mark string").repartition(3)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    settings = {"content_hash": lambda text: F.length(text).cast("string")} if weak else {}  # many collisions
    groups = {}
    for i, t in texts_of(docs).items():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t), []).append(i)
    wanted = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, **settings).collect())) == wanted


@pytest.mark.parametrize("limit", [0, 1000])
def test_contamination(spark, docs, limit):
    items = [(1, BASES[0][30:160]), (2, "ONE, two"), (3, None), (4, "!"), (5, BASES[1]), (5, BASES[1]), (10, prose(12))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = []
    for i, t in texts_of(docs).items():
        words, hit, found = split(t), set(), set()
        for item, text in items:
            w = split(text)
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        wanted.append((i, len(words), len(hit), sorted(found), bool(hit)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, tests, broadcast_fingerprints=limit)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert decontaminate.contamination(docs, tests.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("least", [80, 30])
def test_near_duplicates(docs, least):
    def shingles(t):
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs, least=least).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("rest", [0, 50, components.REST])  # links that are left for the last step
def test_components_of_a_long_chain(spark, monkeypatch, rest):
    monkeypatch.setattr(components, "REST", rest)
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400)], "a long, b long")
    got = dict(map(tuple, components.connected_components(links).collect()))
    assert got == {**dict.fromkeys(range(201), 0), 400: 400, 500: 400}


@pytest.mark.parametrize("batch", [3, 10000])  # small batches part the rows of one anchor
def test_repeated_passages(spark, docs, batch):
    texts, first = {i: t.encode() for i, t in texts_of(docs).items()}, {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k:k + 50], i)
    wanted = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"x" * 50
        wanted[i] = (len(t), gone.count(b"x"), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(t, gone) if not g))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, batch)
    try:
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.remove_repeats(docs).collect()}
    finally:
        spark.conf.unset(setting)
    assert got == wanted


def test_suffix_order():
    data = bytes(RNG.choice(b"ab") for _ in range(60)) * 3
    starts = np.arange(100)
    order, _ = suffix_dedup.suffix_groups(data, starts, 50)
    strings = [data[s:s + 50] for s in starts]
    assert [strings[i] for i in order] == sorted(strings)


def test_secrets():
    body = "a1" * 15
    token = f"ghp_{body}{secret_scan.base62_crc32(body)}"
    assert secret_scan.base62_crc32(body) != "000000" and zlib.crc32(body.encode()) < 62 ** 6
    text = f"é Token: 'abcdefgh12' password=short AKIA{'Z' * 12} {'0f' * 16} {token} {token[:-1]}! tokenſ=abcdefghi api_key = {'k' * 9}"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.make_scanner()(text)]
    assert found == [("assign", "Token: 'abcdefgh12"), ("access", "AKIA" + "Z" * 12), ("hex", "0f" * 16), ("github", token),
                     ("assign", "api_key = " + "k" * 9)]


def test_languages_and_quality(spark):
    letters = {"aa": "abcdef", "bb": "defghi"}
    word = lambda l: "".join(RNG.choice(letters[l]) for _ in range(5))
    rows = [(i, " ".join(word(l) for _ in range(40)) + ("!!! 77 | " * 20 if i % 4 == 0 else ""), l, int(i % 4 > 0))
            for i, l in enumerate(["aa", "bb"] * 80)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None), (901, "12 !"), (902, "")], "doc_id long, text string")
    profiles = language_id.learn_profiles(known.where("doc_id < 100"))
    got = {r[0]: r[1] for r in language_id.identify(known.select("doc_id", "text").union(odd), profiles).collect()}
    assert all(got[i] == l for i, _, l, _ in rows) and {got[i] for i in (900, 901, 902)} == {"und"}
    model = quality.fit_quality(known, known.where("doc_id < 120").select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in quality.score_quality(known.select("doc_id", "text").union(odd), model).collect()}
    assert all((scores[i] >= 0.5) == bool(q) for i, _, _, q in rows) and all(0 <= s <= 1 for s in scores.values())


def test_html():
    page = ("<title>no</title><p>One &amp; <b>two</b><ul><li>a<li>b<ol start=3><li>c</ol></ul><script>'<p>'</script>"
            "<table><tr><th>Name<th>N<tr><td>Longer<td>12</table><p hidden>no<div style='display: none'>no</div>end")
    assert html_text.visible_text(page) == "One & two\n\n- a\n- b\n  3. c\n\nName    N\nLonger  12\n\nend"
    assert html_text.visible_text(None) == html_text.visible_text("<p") .replace("<p", "") == ""


@pytest.mark.parametrize("page, text", [
    ('<a><svg class="icon"/>Label</a> <math/>on', "Label on"),
    ("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mspace/><mn>2</mn></mrow><annotation>no</annotation></semantics></math>, so", "If x=2, so"),
    ("<p>A <svg><title>no</title><style/>no<defs><text>no</text></defs><path d='M0'/><text>May</text><text>June</text></svg> on", "A May June on"),
    ("<p>A<svg><switch><foreignObject><div>in<p>box</div></foreignObject><text>no</text></switch></svg></p>on", "A\nin\n\nbox\n\non"),
    ("<table><tr><td><math><mi>x<td>y</table><svg><text display='none'>no</text></svg>", "x  y"),
    ("<svg><path><text>Left</text><p>open", "Left\n\nopen"),
    ("<math><mfrac><mn>1</mn><mn>2</mn></mfrac></math><svg><text><![CDATA[a > b]]></text></svg>", "1 2 a > b"),
])
def test_html_drawings_and_formulas(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("rest", ["<p>Text <b>on</b>", "Text <b>on</b>", "<template><p>no</template>\n<div>Text on", "</head><body>Text on"])
def test_html_head_without_end_tag(rest):
    page = "<html><head>\n<meta charset=utf-8><title>no</title><style>no</style>\n<script>no</script>"
    assert html_text.visible_text(page + rest) == "Text on"


def test_mix(docs, spark):
    rows = [(i, "x" * 40, "big" if i < 80 else "small" if i < 90 else None) for i in range(95)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table, most_repeats=3.0, block_tokens=100).collect()
    reads = {i: sum(r["doc_id"] == i for r in got) for i in range(95)}
    assert all(reads[i] == 1 for i in range(80)) and all(1 <= reads[i] <= 3 for i in range(80, 95))
    assert sum(reads[i] for i in range(90, 95)) >= 14  # the smallest source is read three times
    sizes = table.groupBy("source").agg(F.sum(F.length("text")).alias("tokens"))
    x = mixing.find_exponent(sizes, least_entropy=1.0)
    weights = [n ** x for n in (80, 10, 5)]
    assert abs(-sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) - 1.0) < 1e-3
    assert mixing.mix(docs).count() >= len(TEXTS) and mixing.mix(docs.limit(0)).count() == 0


def test_source_mix_counts_tokens_of_the_shards(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r["tokens"] for r in queries.source_mix(spark, scratch).collect()}
    held = token_shards.pack_sequences(docs, queries.vocabulary_file(), length=32).agg(F.sum("n_tokens")).first()[0]
    assert len(got) == len(TEXTS) and sum(got.values()) == held
    assert all((got[i] == 0) == (not text) for i, text in texts_of(docs).items())


def test_mixed_documents_come_in_reading_order(spark, scratch):
    rows = [(i, "x" * 40, "big" if i < 80 else "small" if i < 90 else None, i * 2) for i in range(95)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, place long").repartition(3)
    mixing.mixed_documents(table).write.parquet(scratch + "/mixed")
    files = sorted(name for name in os.listdir(scratch + "/mixed") if name.endswith(".parquet"))
    got = [tuple(r) for name in files for r in spark.read.parquet(f"{scratch}/mixed/{name}").collect()]
    wanted = mixing.mix(table).groupBy("doc_id").count().collect()
    assert sorted(got) == sorted(rows[r["doc_id"]] for r in wanted for _ in range(r["count"])) and len(got) > len(rows)
    at = {}
    for k, row in enumerate(got):
        at.setdefault(row[0], []).append(k)
    assert all(b - a > 3 for ks in at.values() for a, b in zip(ks, ks[1:]))
    halves = [sum(row[2] == "big" for row in half) for half in (got[:len(got) // 2], got[len(got) // 2:])]
    assert abs(halves[0] - halves[1]) <= 4  # sources keep their weights all along


@pytest.mark.parametrize("keep_tokens", [True, False])
def test_token_shards_round_trip(docs, scratch, keep_tokens):
    import tiktoken

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    index = token_shards.write_shards(docs, vocabulary, scratch, length=32, per_shard=7, key=9, keep_tokens=keep_tokens).collect()
    n = len(index)
    assert sorted(r["slot"] for r in index) == list(range(n))
    read = list(token_shards.read_slots(scratch, 0, n + 5, length=32, per_shard=7))
    assert len(read) == n and (read[10] == next(token_shards.read_slots(scratch, 10, 1, length=32, per_shard=7))).all()
    import base64
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(vocabulary, "rb"))}
    encoding = tiktoken.Encoding("own", pat_str=token_shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    wanted = sorted(t for text in texts_of(docs).values() if text for t in [*encoding.encode_ordinary(text), 50256])
    got = sorted(int(t) for r in index for t in read[r["slot"]][:r["n_tokens"]])
    assert got == wanted
    assert sorted(token_shards.permuted(np.arange(1000), 1000, 3)) == list(range(1000))


def test_token_shards_tokenise_every_text_twice_only(spark, scratch, tmp_path, monkeypatch):
    """Once to count sequences and once to write them. Each run of a packing task leaves a file."""
    packed = token_shards.pack_sequences
    runs = str(tmp_path)

    def watched(*given):
        def note(batches):
            import uuid
            open(f"{runs}/{uuid.uuid4().hex}", "w").close()
            yield from batches

        found = packed(*given)
        return found.mapInArrow(note, found.schema)

    monkeypatch.setattr(token_shards, "pack_sequences", watched)
    table = spark.range(40).selectExpr("id doc_id", "repeat('some words ', int(id)) text")
    index = token_shards.write_shards(table, queries.vocabulary_file(), scratch + "/shards", length=32, per_shard=5, keep_tokens=False)
    assert index.count() > 20 and len(os.listdir(runs)) == table.rdd.getNumPartitions()


@pytest.mark.parametrize("size", [1, 2, 599, 600, 601, 602, 1200, 3001])
def test_passages_do_not_depend_on_pieces(monkeypatch, size):
    text = "".join(RNG.choice("abc é") for _ in range(size))
    whole = quality.encode(text)
    monkeypatch.setattr(quality, "PIECE", quality.PASSAGE)
    assert np.array_equal(quality.encode(text), whole)


def test_documents_without_tokens_spread_over_blocks(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "'s' AS source", "CAST(NULL AS string) AS text")
    sizes = [row["count"] for row in mixing.mix(docs, block_tokens=10).groupBy("block").count().collect()]
    assert sum(sizes) == 100 and len(sizes) > 5
