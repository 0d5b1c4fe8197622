"""Text operators against brute-force versions of what they return."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from galphot.llm import line_quality, near_dup, queries, quality_classifier, secrets, syncmers
from galphot.llm.components import connected_components, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


# ------------------------------------------------------------ near-duplicates

def brute_groups(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    by_shingle = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            by_shingle[x].append(i)
    shared = Counter((a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b)
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(sample_docs, size, percent):
    got = {r[0]: (r[1], r[2]) for r in near_dup.near_duplicates(sample_docs, size, percent).drop("kept").collect()}
    assert got == brute_groups(texts_of(sample_docs), size, percent)


def test_near_duplicates_of_a_large_family_in_blocks(spark, monkeypatch):
    """Edited copies of one text, some linked only through others; blocks are made small."""
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 40)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 12)):
            words[at] = f"e{rng.integers(0, 60)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r[0]: (r[1], r[2]) for r in near_dup.near_duplicates(docs, 3, 85).drop("kept").collect()}
    assert got == brute_groups(dict(rows), 3, 85)


def test_near_duplicates_of_a_long_chain(spark, monkeypatch):
    """Windows moved along one row of words: each text resembles its neighbours, and some are near enough to link."""
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 8)
    rng = np.random.default_rng(8)
    starts = np.cumsum(rng.choice([6, 25, 30], 400))
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(at, at + 200))) for i, at in enumerate(starts.tolist())], "doc_id bigint, text string")
    repeated = docs.unionByName(docs.filter("doc_id % 7 = 0"))
    family = near_dup.families(near_dup.sketches(docs, 3).cache())
    assert family.groupBy("id").count().filter("count > 1").count() > 200  # compared band by band
    assert family.groupBy("family").count().agg({"count": "max"}).first()[0] < 30
    got = {r[0]: (r[1], r[2]) for r in near_dup.near_duplicates(repeated, 3, 85).drop("kept").collect()}
    assert got == brute_groups({r[0]: r[1] for r in docs.collect()}, 3, 85)
    assert 10 < len({group for _, group in got.values()}) < 390


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    got = {r[0]: (r[1], r[2]) for r in near_dup.near_duplicates(odd_docs, 3, 85).drop("kept").collect()}
    assert got == brute_groups(texts_of(odd_docs), 3, 85)
    assert near_dup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 900)] + [(7, 7), (3, None), (900, 899)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(path + hub, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 901)}}


# ------------------------------------------------------------ quality rules

def brute_statistics(text):
    w = WORD.findall(text)
    runs = defaultdict(list)
    for i in range(len(w) - 7):
        runs[tuple(w[i:i + 8])].append(i)
    repeated = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 20 or 100 * len(repeated) > 30 * len(w))


@pytest.mark.parametrize("which", ["sample_docs", "odd_docs"])
def test_line_quality_statistics(which, request):
    docs = request.getfixturevalue(which)
    got = {r[0]: tuple(r)[1:] for r in line_quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: brute_statistics(t) for i, t in texts_of(docs).items()}


def test_boilerplate_lines_are_removed_and_depleted_documents_go(spark):
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(30))
    rows = [(i, f"All  Rights Reserved here\n{own(i)}", "a") for i in range(12)]
    rows += [(i, " ".join(f"standing{j}" for j in range(24)) + f"\nown{i} x{i} y{i}", "a") for i in range(15, 30)]
    rows += [(30 + i, "copied line of text\n" + own(99), "b") for i in range(40)]
    rows += [(80, f"all rights reserved here\n{own(80)}", "b"), (81, None, None), (82, own(82), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_quality.clean(docs).collect()}
    assert set(kept) == {*range(12), 15, *range(30, 70), 80, 82}
    assert kept[3] == own(3) and kept[0].startswith("All  Rights") and kept[15].startswith("standing0") and kept[80].startswith("all rights") and kept[35].startswith("copied line")
    assert line_quality.clean(docs.filter("false")).count() == 0


def test_boilerplate_of_many_lines_is_found_whole(spark):
    shared = [f"shared line {k}" for k in range(20)]
    rows = [(i, "\n".join([*shared, " ".join(f"own{i}x{j}" for j in range(30))]), "a") for i in range(200)]
    rows += [(200 + i, "\n".join(f"copied line {k}" for k in range(20)), "a") for i in range(40)]
    got = line_quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r["doc_id"]: r["frequent_words"] for r in got} == {i: 60 if i < 200 else 0 for i in range(240)}


def brute_verdicts(docs, limit=10, least=20):
    """{doc_id: (kept, boilerplate words, cleaned text)} of rows (doc_id, text, host)."""
    normal = lambda line: " ".join(WORD.findall(line)).lower()
    lines = {i: [x for x in dict.fromkeys(map(normal, (t or "").split("\n"))) if x] for i, t, _ in docs}
    holders = defaultdict(set)
    for i, _, host in docs:
        for x in lines[i]:
            holders[host, x].add(tuple(lines[i]))
    frequent = {i: {x for x in lines[i] if len(holders[host, x]) > limit} for i, _, host in docs}
    passing = {i: not brute_statistics(t or "")[-1] for i, t, _ in docs}
    first = {}
    for i, _, host in sorted(docs):
        if frequent[i] and passing[i]:
            first.setdefault((host, frozenset(frequent[i])), i)
    out = {}
    for i, t, host in docs:
        words = sum(len(x.split(" ")) for x in frequent[i])
        whole = not frequent[i] or first.get((host, frozenset(frequent[i]))) == i
        text = t if whole else "\n".join(x for x in t.split("\n") if normal(x) not in frequent[i])
        out[i] = (passing[i] and (whole or len(WORD.findall(t)) - words >= least), words, text)
    return out


def edited_copies(first_id, n, lines=10, words=12):
    """Copies of one text, each with another word in one of its lines."""
    out = []
    for i in range(n):
        text = [[f"t{first_id}l{k}w{j}" for j in range(words)] for k in range(lines)]
        text[i % lines][i % words] = f"edit{i}"
        out.append((first_id + i, "\n".join(map(" ".join, text)), "a"))
    return out


def test_line_verdicts_match_brute_force(spark, sample_docs):
    header = "\n".join(f"standing header line {k}" for k in range(20))
    made = [(10**6 + i, f"{header}\n" + " ".join(f"own{i}x{j}" for j in range(i)), "a") for i in range(10, 40)] + edited_copies(2 * 10**6, 300)
    rows = [tuple(r) for r in sample_docs.select("doc_id", "text", "source").collect()] + made
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5).cache()
    want = brute_verdicts(rows)
    assert {r["doc_id"]: (r["kept"], r["frequent_words"]) for r in line_quality.judge(docs).collect()} == {i: w[:2] for i, w in want.items()}
    assert {r["doc_id"]: r["text"] for r in line_quality.clean(docs).collect()} == {i: t for i, (kept, _, t) in want.items() if kept}


# ------------------------------------------------------------ secrets

def brute_spans(text):
    out = []
    for order, (kind, pattern, group, least) in enumerate([
        ("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24),
    ]):
        out += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(out)]


# Made up for the test: none of these is a real credential.
INVENTED = [
    'Password = "abc123xyz" and api_key:zzzzzzzz', "secret=abc token: 123456", "password=token: abcdefgh", "AKIA" + "Q7" * 8, "AKIAAKIA" + "B" * 11,
    "é\U0001f600 deadbeef" * 3 + "deadbeefdeadbeefdeadbeef0", "toKen=abcdefgh ſecret=abcdefgh", "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----",
    "passwordpassword:abcdefg;APIKEY='qwerty'", "xoxb-" + "1234567890-a",
]


def test_base_secrets_match_plain_search(spark, sample_docs):
    made = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(INVENTED)], "doc_id bigint, text string")
    docs = sample_docs.select("doc_id", "text").union(made)
    rows = secrets.scan(docs, secrets.BASE_RULES).select("doc_id", secrets.span_list(F.col("secret_spans")).alias("s")).collect()
    assert {r[0]: r[1] for r in rows} == {i: ",".join(brute_spans(t)) for i, t in texts_of(docs).items()}
    assert sum(bool(r[1]) for r in rows) > 10


def test_every_rule_has_a_sound_trigram_query():
    for rule in secrets.RULES:
        every = secrets.find_spans(INVENTED, (rule,))
        unindexed = [[(rule.kind, m.start(), m.end()) for m in re.finditer(rule.pattern, t, re.ASCII) if len(m[rule.group]) >= rule.least] for t in INVENTED]
        assert every == unindexed, rule.kind
    assert secrets.trigram_query("[0-9a-f]+") is None
    assert secrets.trigram_query("ab(cd|x+)?e") is None or all(secrets.trigram_query("ab(cd|x+)?e"))


def test_redaction(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "see password=hunter22 now", 5), (2, None, 6), (3, "clean", 7)], "doc_id bigint, text string, extra int")
    assert [r["text"] for r in secrets.redact(docs).orderBy("doc_id").collect()] == ["see [SECRET] now", None, "clean"]
    assert secrets.redact(odd_docs).exceptAll(odd_docs).count() == 0
    assert secrets.redact(no_docs).count() == 0 == secrets.scan(no_docs).count()


def test_private_keys_are_redacted_whole(spark):
    # Made up for the test: no real keys.
    body = ["MIIEow" + "aB3/" * 14 + "+9", "Zy8x" * 16, "Qk1=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = {
        "\n".join(["see", first, *body, last, "and more"]): "see\n[SECRET]\nand more",
        "\r\n".join(["see", first, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *body]): "see\r\n[SECRET]",
        "\n".join(["see", first, *body, "", "The text goes on."]): None,
        '{"key": "' + "\\n".join([first, *body, last]) + '\\n"}': '{"key": "[SECRET]\\n"}',
        '{"key": "' + "\\n".join([first, *body]) + '"}': '{"key": "[SECRET]"}',
        "\n".join([first, *body[:2], first, *body, last, "end"]): "[SECRET]\n[SECRET]\nend",
        f"{first} opens a key file.": "[SECRET] opens a key file.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r["text"] for r in secrets.redact(docs).orderBy("doc_id").collect()]
    assert not any(line in text for text in got for line in body)
    assert got[2].startswith("see\n[SECRET]") and got[2].endswith("The text goes on.")
    assert all(want in (None, text) for text, want in zip(got, texts.values()))


# ------------------------------------------------------------ mix of sources


def test_tokens_keep_the_order_of_the_mix(spark):
    """The mix lies in files of rising size, which Spark reads largest first."""
    rows = [(i, "word " * (1 + i)) for i in range(400)]
    mix = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    tokens = stored(corpus_pipeline.tokenize(spark, stored(mix, "mix-test"), ""), "mix-test")
    assert [r["doc_id"] for r in tokens.orderBy("training_order").collect()] == list(range(400))
    assert tokens.select("training_order").distinct().count() == 400


# ------------------------------------------------------------ fingerprints

@pytest.mark.parametrize("which", ["sample_docs", "odd_docs"])
def test_edited_texts_and_next_documents(which, request):
    docs = request.getfixturevalue(which)
    texts = texts_of(docs)
    ids = sorted(texts)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    prints = {}
    for r in syncmers.edited_texts(docs).collect():
        own, following = texts[r["doc_id"]], texts[after[r["doc_id"]]]
        cut = len(own) // 4
        assert r["edited"] == own[:len(own) - cut] + following[:cut]
        prints[r["doc_id"]] = (r["prints"], r["next_prints"])
    assert len(prints) == len(ids)
    assert all(prints[i][1] == prints[after[i]][0] for i in ids)
    same = defaultdict(set)
    for i in ids:
        same[texts[i]].add(tuple(prints[i][0]))
    assert all(len(x) == 1 for x in same.values())


def test_key_ranges_stay_even_with_far_keys(spark):
    keys = [-(10**17), *range(1000, 11_000), *range(10**15, 10**15 + 50), 9 * 10**17]
    docs = spark.createDataFrame([(k,) for k in [*keys, None]], "k bigint")
    ranges = [r["r"] for r in docs.select("k", syncmers.key_range(docs, "k").alias("r")).orderBy(F.col("k").asc_nulls_last()).collect()]
    assert ranges.pop() == -1 and ranges == sorted(ranges)
    assert 50 < len(set(ranges)) < 300 and max(Counter(ranges).values()) < 300
    after = {r["k"]: r["next_k"] for r in syncmers.with_next(docs.filter("k IS NOT NULL"), "k", ["k"]).collect()}
    assert after == dict(zip(keys, keys[1:] + keys[:1]))


def chained_hash(values):
    """xxHash64 of strings or whole numbers, each with the hash before it as its seed."""
    out = 42
    for v in values:
        out = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v.to_bytes(8, "little", signed=True), out % 2**64)
        out -= (out >> 63) << 64
    return out


def brute_anchors(text):
    """{hash: first position} of the closed syncmers of a text."""
    words = [chained_hash([c]) for w in WORD.findall(text) for c in (w if len(w) > 24 else [w])]
    if len(words) < 5:
        return {chained_hash(words): 0} if words else {}
    inner = [chained_hash(words[i:i + 2]) for i in range(len(words) - 1)]
    found = {}
    for i in range(len(words) - 4):
        if min(inner[i:i + 4]) in (inner[i], inner[i + 3]):
            found.setdefault(chained_hash(words[i:i + 5]), i)
    return found


def brute_likeness(a, b):
    places = [b[h] for h in sorted(a, key=a.get) if h in b]
    n = sum(i == 0 or places[i - 1] < p for i, p in enumerate(places))
    return n / (len(a) + len(b) - n) if a or b else 1.0


@pytest.mark.parametrize("which", ["sample_docs", "odd_docs"])
def test_fingerprints_match_brute_force(which, request):
    docs = request.getfixturevalue(which)
    docs = docs.filter("doc_id % 9 = 0") if which == "sample_docs" else docs
    for r in syncmers.edited_texts(docs).withColumn("edited_prints", syncmers.fingerprint(F.col("edited"))).select(
            "*", syncmers.likeness(F.col("prints"), F.col("edited_prints")).alias("near"), syncmers.as_text(F.col("prints")).alias("string")).collect():
        own, edited = brute_anchors(r["text"]), brute_anchors(r["edited"])
        assert {a["hash"]: a["position"] for a in r["prints"]} == own
        assert r["near"] == pytest.approx(brute_likeness(own, edited))
        assert r["string"] == " ".join(f"{h % 2**64:016X}@{own[h]}" for h in sorted(own))


def test_likeness_follows_order(spark):
    part = lambda k: " ".join(f"p{k}w{j}" for j in range(40))
    chinese = "".join(chr(0x4E00 + i * i * 7 % 900) for i in range(440))  # made up: no sense in it
    pairs = [(part(1) + " " + part(2), part(2) + " " + part(1)), (part(1), " ".join(reversed(part(1).split()))), (chinese, chinese[:200] + "X" + chinese[201:]), ("", None)]
    likeness = syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))
    moved, reverse, edited, empty = (r["l"] for r in spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", likeness.alias("l")).orderBy("i").collect())
    assert 0.7 < moved < 1 and reverse == 0 and 0.9 < edited < 1 and empty == 1


def test_anchors_do_not_depend_on_context(spark):
    passage = " ".join(f"p{i * i % 97}" for i in range(80))
    rows = [("alone", passage), ("inside", "before it some words " * 9 + passage + " and after it more"), ("other", " ".join(f"q{i}" for i in range(80)))]
    got = {r[0]: {a["hash"] for a in r[1]} for r in spark.createDataFrame(rows, "k string, text string").select("k", syncmers.anchors(F.col("text"))).collect()}
    assert got["alone"] <= got["inside"] and not got["alone"] & got["other"] and len(got["alone"]) > 15


def test_likeness_tells_edits_from_other_texts(spark, sf001):
    r = queries.fingerprints(spark, sf001).filter("n_chars > 300").agg(F.expr("percentile(near_edited, 0.1)"), F.expr("percentile(near_next, 0.9)")).first()
    assert r[0] > 0.4 and r[1] < 0.1


# ------------------------------------------------------------ quality classifier

def test_classifier_on_held_out_labels(spark, sf001):
    """Trained on four fifths of the ids, judged on the rest."""
    scores = queries.quality_scores(spark, sf001)
    rows = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").collect()
    good = np.array([r["score"] for r in rows if r["quality"] == 1])
    bad = np.array([r["score"] for r in rows if r["quality"] == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.93


def test_classifier_on_odd_rows(odd_docs, no_docs):
    weights = quality_classifier.train(odd_docs, odd_docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).alias("label")))
    rows = quality_classifier.score(odd_docs, weights).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_classifier.score(no_docs, quality_classifier.train(no_docs, no_docs.select("doc_id", F.lit(1).alias("label")))).count() == 0


def test_edited_digest(spark, sf0001):
    r = queries.fingerprints(spark, sf0001).orderBy("doc_id").first()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").limit(2).collect()
    own, after = docs[0]["text"], docs[1]["text"]
    cut = len(own) // 4
    assert r["edited_sha256"] == hashlib.sha256((own[:len(own) - cut] + after[:cut]).encode()).hexdigest()
