"""Corpus operators on small rows that the tests make up: copies, nulls, empty and odd texts."""

import base64
import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from rafflecast.llm import (
    bpe,
    decontamination,
    languages,
    ngram_join,
    perplexity,
    pseudonyms,
    quality_rules,
    quality_votes,
    secret_scan,
    warc,
)

DOCS = "doc_id long, text string, lang string, score string"  # score clashes with result names


def documents(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(zip(texts, langs))], DOCS)


def words(rnd, n, letters="abcdefgh"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t", "a", "é" * 400, "x" * 30_000, "same text twice", "same text twice"]


# --- n-gram join ---------------------------------------------------------------------------

def brute_components(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_linked_documents_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = list(ODD)
    for _ in range(12):  # families whose members differ more and more, so that links form chains
        text = words(rnd, rnd.randint(3, 90)).split()
        for _ in range(rnd.randint(1, 9)):
            texts.append(" ".join(text))
            text = list(text)
            text[rnd.randrange(len(text))] = words(rnd, 1)
    shared = words(rnd, 20)
    texts += [f"{words(rnd, 8)} {shared} {words(rnd, 8)}" for _ in range(25)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_join.linked_documents(documents(spark, texts)).collect()}
    assert got == brute_components(texts)


def test_few_pairs_of_a_large_family_are_compared(spark, monkeypatch):
    rnd = random.Random(4)
    text, other = words(rnd, 150).split(), words(rnd, 40).split()
    texts = []
    for _ in range(500):  # many differ too much to link with any other
        changed = set(rnd.sample(range(150), rnd.randrange(12)))
        texts.append(" ".join(rnd.choice(other) if i in changed else word for i, word in enumerate(text)))
    compared = []
    verified = ngram_join.verified

    def counted(pairs, docs):
        compared.append(pairs.count())
        return verified(pairs, docs)
    monkeypatch.setattr(ngram_join, "verified", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_join.linked_documents(documents(spark, texts)).collect()}
    assert got == brute_components(texts)
    assert sum(compared) < 3 * len(texts)


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ngram_join.linked_documents(docs).count() == 0
    assert quality_rules.judge_quality(docs).count() == 0
    assert decontamination.leaks(docs, bench).count() == 0
    assert perplexity.score_documents(docs, docs).count() == 0
    for model, column in ((languages.fit(docs), languages.language_column),
                          (quality_votes.fit(docs, labels), quality_votes.score_column)):
        assert docs.select(column(model, docs, F.col("text"))).collect() == []
        texts = documents(spark, ["text", None])
        assert len(texts.select(column(model, docs, F.col("text"))).collect()) == 2
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages, scratch).count() == 0


# --- tokens ----------------------------------------------------------------------------------

def test_tokens_equal_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rnd = random.Random(5)
    texts = ODD + ["".join(chr(rnd.choice((rnd.randrange(32, 127), rnd.randrange(32, 0x3000))))
                           for _ in range(150)) for _ in range(60)] + ["it's  we'll\n\n 's ''s "]
    codec = bpe.Codec.from_file(path)
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                              special_tokens={})
    for row in bpe.encode_and_decode(documents(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


# --- secrets ---------------------------------------------------------------------------------

def test_secrets_plain_and_decoded():
    # All keys and tokens here are made up for the test.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0." + "A" * 43
    der = bytes.fromhex("302e020100300506032b657004220420") + bytes(range(32))
    text = f'Token = "abcd1234" AKIA{"A" * 12} {token} {der.hex()} token=short'
    kinds = Counter(kind for kind, _, _ in secret_scan.find_secrets(text))
    assert kinds == {"assign": 1, "access": 1, "signed_token": 1, "hex": 1, "der_key": 1}
    assert "abcd1234" not in secret_scan.redact(text, "*")
    broken = token[:-5]  # the signature no longer has the size that its header asks for
    assert secret_scan.find_secrets(broken) == []
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []
    assert secret_scan.find_secrets("ſecret=abcdefgh1") == []


def test_key_files_inside_source_text_and_encrypted():
    # All keys here are made up for the test.
    def key_file(data, kind="", head=""):
        body = base64.encodebytes(data).decode()
        return f"-----BEGIN {kind}PRIVATE KEY-----\n{head}{body}-----END {kind}PRIVATE KEY-----"
    plain = key_file(bytes.fromhex("302e020100300506032b657004220420") + bytes(range(200, 232)))
    locked = key_file(bytes.fromhex("3031300d06092a864886f70d01050d30000420") + bytes(range(32)), "ENCRYPTED ")
    head = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n"
    old = key_file(bytes(range(160)), "RSA ", head)
    joined = " +\n".join(json.dumps(line + "\n") for line in plain.split("\n"))
    for text in (plain, locked, old, joined, *map(json.dumps, (plain, locked, old, json.dumps(plain)))):
        assert [s[0] for s in secret_scan.find_secrets(text)].count("pem_key") == 1, text
        assert "PRIVATE" not in secret_scan.redact(text, "*")
    for text in (key_file(bytes(range(160))), key_file(bytes(range(155)), "RSA ", head)):
        assert secret_scan.find_secrets(text) == []


# --- pseudonyms ------------------------------------------------------------------------------

def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["card 4111 1111 1111 1111.", "again 4111 1111 1111 1111", "4111 1111 1111 1112",
             "call +1 (212) 555-0123 on 2001-02-03", "a.b@x.example.com 10.0.0.1", None, "", "none"]
    rows = documents(spark, texts).select("doc_id", pseudonyms.pseudonymise(F.col("text"), "key").alias("t"))
    out = {r.doc_id: r.t for r in rows.collect()}
    assert out[0][5:24] == out[1][6:] != "4111 1111 1111 1111"
    assert out[2] == texts[2]
    for i in (3, 4):
        assert out[i] != texts[i]
        assert re.sub(r"[a-z]", "a", re.sub(r"\d+", "0", out[i])) == \
            re.sub(r"[a-z]", "a", re.sub(r"\d+", "0", texts[i]))
    assert [out[i] for i in (5, 6, 7)] == [None, "", "none"]


def test_pseudonyms_of_other_spellings(spark):
    # Made-up personal data.
    valid = ["12/25/1990", "1/2/1990", "25.7.1990", "2001-2-3", "3782 822463 10005", "3782-822463-10005",
             "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]
    wrong = ["13/25/1990", "31.2.1990", "3782 822463 10006", "DE88 3704 0044 0532 0130 00"]
    texts = [f"on {value} PAID" for value in valid + wrong]
    rows = documents(spark, texts).select("doc_id", pseudonyms.pseudonymise(F.col("text"), "key").alias("t"))
    out = [r.t[3:-5] for r in sorted(rows.collect())]
    assert out[len(valid):] == wrong
    for old, new in zip(valid, out):
        assert new != old
        assert re.sub(r"\w+", "", new) == re.sub(r"\w+", "", old)
    month, day, year = map(int, out[0].split("/"))
    assert month <= 12 < day <= 31 and 1900 <= year < 2100
    for new in out[6:9]:
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_link_values_in_any_spacing(spark):
    # Made-up personal data.
    groups = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
              ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
              ["+1 (212) 555-0123", "+1 212 555 0123", "+12125550123"], ["(212) 555-0123", "212-555-0123"]]
    rows = spark.createDataFrame([(i, v) for i, g in enumerate(groups) for v in g], "g int, v string")
    found = {}
    for g, old, new in rows.select("g", "v", pseudonyms.pseudonymise(F.col("v"), "key")).collect():
        assert new != old and re.sub(r"\w", "0", new) == re.sub(r"\w", "0", old)
        found.setdefault(g, set()).add(re.sub(r"\W", "", new))
    assert [len(found[g]) for g in range(len(groups))] == [1] * len(groups)


def test_social_security_pseudonyms_are_valid_and_different(spark):
    made = "concat_ws('-', lpad(1 + id % 665, 3, '0'), lpad(1 + id % 99, 2, '0'), lpad(1 + id, 4, '0'))"
    out = [r[0] for r in spark.range(3_000).selectExpr(f"{made} AS v").select(
        pseudonyms.pseudonymise(F.col("v"), "key")).collect()]
    assert len(set(out)) == len(out)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", v) for v in out)


def test_month_first_dates_stay_different(spark):
    days = spark.range(400).selectExpr("date_add(date'1990-01-01', int(id)) AS d").where("day(d) > 12")
    texts = days.select(F.date_format("d", "MM/dd/yyyy").alias("t"))
    out = [r[0] for r in texts.select(pseudonyms.pseudonymise(F.col("t"), "key")).collect()]
    assert len(set(out)) == len(out)
    assert all(int(text[3:5]) > 12 for text in out)


def test_number_permutation_is_one_to_one(spark):
    out = spark.range(17 * 40).select(pseudonyms.permute_number(F.col("id"), (17, 40), "k", "t"))
    assert sorted(r[0] for r in out.collect()) == list(range(17 * 40))


# --- quality ---------------------------------------------------------------------------------

def brute_measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_brute_force(spark):
    rnd = random.Random(7)
    texts = ODD + ["\n".join(rnd.choice(["a b c", "d e f g h", "", "#x | y", "\t"]) for _ in range(rnd.randrange(30)))
                   for _ in range(80)] + [words(rnd, 60)]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(text)
        assert not (r.base_failed and r.kept)
    assert rows[len(texts) - 1].kept


def test_votes_tell_marked_up_words_from_plain_ones(spark):
    rnd = random.Random(9)
    texts = [words(rnd, 40) if i % 2 else words(rnd, 40).replace(" ", "!! ") for i in range(200)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None), (None, 1)],
                                   "doc_id long, quality int")
    model = quality_votes.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_votes.score_column(
        model, docs, F.col("text"))).collect()}
    assert all((scores[i] >= 0.5) == i % 2 for i in range(100, 200))
    assert all(0 <= s <= 1 for s in scores.values())


def test_votes_tell_words_of_the_same_shape_apart(spark):
    rnd = random.Random(10)
    good, bad = (["".join(rnd.choices(letters, k=5)) for _ in range(60)] for letters in ("abcdefgh", "mnopqrst"))
    texts = [" ".join(rnd.choices(good if i % 2 else bad, k=40)) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    model = quality_votes.fit(docs, labels)
    scores = dict(docs.select("doc_id", quality_votes.score_column(model, docs, F.col("text"))).collect())
    assert all((scores[i] >= 0.5) == i % 2 for i in range(100, 200))


# --- language, leaks, models -----------------------------------------------------------------

def test_language_of_held_out_texts(spark):
    rnd = random.Random(11)
    texts = [words(rnd, 30, "abcdefgh" if i % 2 else "efghijkl") for i in range(120)] + [None, "12 !", "ab"]
    langs = ["one" if i % 2 else "two" for i in range(60)] + [None] * 63
    docs = documents(spark, texts, langs)
    found = docs.select("doc_id", languages.language_column(languages.fit(docs), docs, F.col("text")).alias("f"))
    out = {r.doc_id: r.f for r in found.collect()}
    assert all(out[i].lang_pred == ("one" if i % 2 else "two") for i in range(120))
    assert out[120].lang_pred == out[121].lang_pred == "und"


def test_language_taught_only_by_long_texts(spark):
    rnd = random.Random(12)
    texts = [words(rnd, 6_000, "mnopqrst") for _ in range(3)] + [words(rnd, 30) for _ in range(20)]
    docs = documents(spark, texts, ["long"] * 3 + ["short"] * 20)
    model = languages.fit(docs)
    assert [found[0] for found in model.predict(texts)] == ["long"] * 3 + ["short"] * 20


def test_leaks_found_also_when_reworded(spark):
    rnd = random.Random(13)
    items = [words(rnd, rnd.randint(15, 50)) for _ in range(40)]
    reworded = items[1].split()
    reworded[3::9] = ["zz"] * len(reworded[3::9])
    texts = [f"{words(rnd, 70)} {items[0].upper()} {words(rnd, 50)}",
             f"{words(rnd, 33)} {' '.join(reworded)}", words(rnd, 300), None, ""]
    bench = spark.createDataFrame(list(enumerate(items)) + [(99, None), (98, "too short")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {(0, 0), (1, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {2, 3, 4}
    assert decontamination.leaks(docs, bench.limit(0)).count() == 0


def test_model_scores_prefer_the_target(spark):
    rnd = random.Random(15)
    lists = [words(rnd, 40).split(), words(rnd, 40).split()]
    texts = [" ".join(rnd.choices(lists[i % 2], k=60)) for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    scores = {r.doc_id: r.score for r in perplexity.score_documents(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert max(scores[i] for i in range(0, 200, 2)) < min(scores[i] for i in range(1, 200, 2))
    assert scores[200] is None and scores[201] is None


@pytest.mark.parametrize("known", [1 << 18, 50])
def test_model_scores_equal_brute_force(spark, monkeypatch, known):
    monkeypatch.setattr(perplexity, "KNOWN_WORDS", known)
    monkeypatch.setattr(perplexity, "KNOWN_PAIRS", known)
    rnd = random.Random(17)
    # More distinct words and pairs than a small table of counts could tell apart.
    texts = [" ".join(f"w{rnd.randrange(400_000)}" if rnd.random() < .7 else "The" for _ in range(900))
             for _ in range(300)] + ["\u2003One  two\n", "The", None, " "]
    # Rare words and pairs that several texts share, at their beginnings and ends too.
    texts += [" ".join(f"w{int(rnd.paretovariate(.5)) % 3_000}" for _ in range(rnd.randint(1, 60))) for _ in range(400)]
    docs = documents(spark, texts)
    half = [zlib.crc32((t or "").encode()) & 1 for t in texts]
    lists = [(t or "").lower().split() for t in texts]
    models = {}
    for kind, step in (("target", 3), ("background", 1)):
        for h in (0, 1):
            chosen = [w for i, w in enumerate(lists) if i % step == 0 and half[i] == h]
            models[kind, h] = (Counter(x for w in chosen for x in w),
                               Counter(p for w in chosen for p in zip(w, w[1:])))
    size = {k: sum(models[k, h][0].total() for h in (0, 1)) for k in ("target", "background")}
    vocabulary = len({x for w in lists for x in w})

    def loss(kind, i):
        one, two = models[kind, 1 - half[i]]
        by, total = size["target"] / size[kind], one.total()
        odds = [(one[x] * by + 1) / (total * by + vocabulary) for x in lists[i]]
        after = [(two[p] * by + 50 * o) / (one[p[0]] * by + 50)
                 for p, o in zip(zip(lists[i], lists[i][1:]), odds[1:])]
        return -sum(map(math.log2, odds[:1] + after)) / len(odds)
    rows = perplexity.score_documents(docs, docs.where("doc_id % 3 = 0")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.n_words == len(lists[r.doc_id])
        if r.n_words:
            assert r.target_loss == pytest.approx(loss("target", r.doc_id))
            assert r.background_loss == pytest.approx(loss("background", r.doc_id))


# --- archives --------------------------------------------------------------------------------

@pytest.mark.parametrize("copies", [1, 40])
def test_archives_resolve_revisits(spark, scratch, copies):
    long, short = "é" * 600, "tiny"
    pages = [(i, f"http://h/{i}", long) for i in range(copies)] + [
        (100, None, short), (101, "http://h/\n", short), (102, "", None), (103, "u", "b\r\n\r\n" * 300)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    out = {r.page_id: r for r in rows.collect()}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), out[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        expected = copies - 1 if html == long and page_id != copies - 1 else None
        assert row.refers_to == expected
        assert row.record_type == ("response" if expected is None else "revisit")


def test_exact_copies_of_items_of_every_length_are_found(spark):
    rnd = random.Random(8)
    vocabulary = words(rnd, 400).split()
    items = [" ".join(rnd.choices(vocabulary, k=n)) for n in range(3, 40) for _ in range(3)] + ["?!", None]
    texts = [f"{' '.join(rnd.choices(vocabulary, k=60))}. {item.title()}! {' '.join(rnd.choices(vocabulary, k=60))}"
             for item in items[:-2]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(documents(spark, texts), bench).collect()}
    assert {(i, i) for i in range(len(texts))} <= got and len(got) < 1.1 * len(texts)


def test_key_blocks_with_other_characters_hold_no_key():
    # Made-up key blocks: one redacted, others of random characters.
    rnd = random.Random(9)
    bodies = ["…redacted…", "\\ud800", "é" * 50] + ["".join(rnd.choices("Aa0+/=\\u\n é…{:", k=80)) for _ in range(300)]
    for body in bodies:
        text = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
        assert "pem_key" not in {kind for kind, *_ in secret_scan.find_secrets(text)}


def test_plain_secrets_equal_brute_force():
    # Made-up strings from the characters that the patterns look at.
    rnd = random.Random(10)
    parts = ["password", "Token", "api_key", "apikey", "secret", ":", "=", " ", "\"", "'", "AKIA", "AKIAAB12CD34EF56",
             "0123456789abcdef", "é", "Aa0", "-", ".", "\n", "PASSWD = "]
    for _ in range(2_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 14)))
        found = [(m.start(), 0, m.end()) for m in re.finditer(
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text,
            re.I | re.A) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = ["assign", "access", "hex"]
        got = [(start, kinds.index(kind), end) for kind, start, end in secret_scan.find_secrets(text) if kind in kinds]
        assert sorted(got) == sorted(found), text
