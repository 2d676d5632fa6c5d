"""Repeated lines, fill-in-the-middle texts and phrases on small rows that the tests make up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rafflecast.llm import collocations, infill, line_dedup

DOCS = "doc_id long, text string, lang string, n string, position string, count string"  # clashing names
ODD = [None, "", " \n\t", "\n\n", "a", "é" * 400, "x" * 30_000, "same text twice, longer than a line",
       "same text twice, longer than a line", "İ" * 25, "i̇" * 25]


def documents(spark, texts, langs=None, ids=None):
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, t, lang in zip(ids, texts, langs)], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- repeated lines --------------------------------------------------------------------------

def brute_lines(rows):
    def key(line):
        return lower(line.strip(" \t\n\x0b\f\r"))
    rows = [(i, (text or "").split("\n")) for i, text in rows]
    holders = defaultdict(set)
    for i, lines in rows:
        for line in lines:
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, lines in rows:
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_repeated_lines_equal_brute_force(spark):
    rnd = random.Random(1)
    pool = [f"{c} line {i:04d} of the pool" + "!" * (i % 3) for i, c in enumerate("abcÄßİ漢" * 4)] + ["", "short", " "]
    texts = ODD + ["\n".join(rnd.choice([str, str.upper, " {}\t".format, "\v{}\r".format])(rnd.choice(pool))
                             for _ in range(rnd.randint(1, 12))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(5, texts[20]), (5, texts[20]), (5, texts[21]), (None, texts[22]), (None, texts[22])]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == brute_lines(rows)
    assert sum(r[2] for r in got) > 50


# --- fill in the middle ----------------------------------------------------------------------

def test_infill_texts_follow_their_form_and_can_be_restored(spark):
    rnd = random.Random(2)
    texts = ODD + ["has a <S> mark", "<", "<<PP>>", "🎟️ ticket"] + [
        "".join(rnd.choices("ab<PSM>é🎟\n ", k=rnd.randint(1, 40))) for _ in range(300)]
    made = infill.infill_documents(documents(spark, texts))
    rows = made.select("*", infill.restored_column(made["output"], made["form"]).alias("back")).collect()
    forms = Counter()
    for r in rows:
        text = texts[r.doc_id] or ""
        h = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        plain = not text or re.search("<[PSM]>", text) or h3 % 100 >= 90
        form = "plain" if plain else "spm" if h4 % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                  "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if plain else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), form, *sizes, output)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.back.text == text and r.back.sha256 == hashlib.sha256(text.encode()).hexdigest()
        forms[form] += 1
    assert min(forms.values()) > 5
    nameless = infill.infill_documents(documents(spark, ["some text"], ids=[None])).first()
    assert infill.restore(nameless.output, nameless.form)


# --- phrases -----------------------------------------------------------------------------------

def brute_phrases(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        if text is None:
            continue
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        cand = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in cand.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in cand.items()):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample, pass_size", [(0.0, 10**6), (0.3, 10**6), (1.0, 40)])
def test_phrases_equal_brute_force(spark, monkeypatch, sample, pass_size):
    monkeypatch.setattr(collocations, "PASS_SIZE", pass_size)
    monkeypatch.setattr(collocations, "PORTION", 5_000)
    rnd = random.Random(4)
    words = ["Ab", "b", "ça", "d d", "e", "F", "ß", "漢", "\x00", "g", "h", "i"]
    fixed = ["ab b ça d d", "new york city", "e F", "漢 ß 漢 ß 漢"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("de", ".,;"), (None, "b b b b b b")]
    for _ in range(250):
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(words) for _ in range(rnd.randint(1, 25))]
        rows.append((rnd.choice(["en", "en", "de", None, "und"]),
                     "".join(p + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\v"]) for p in parts)))
    docs = documents(spark, [t for _, t in rows], [lang for lang, _ in rows])
    got = collocations.collocations(docs, min_count=6, top=40, sample=sample).collect()
    assert sorted(map(tuple, got)) == brute_phrases(rows, 6, 40)


def test_key_sets_answer_in_the_order_asked():
    rnd = np.random.default_rng(3)
    keys = rnd.integers(0, 1 << 63, 5_000)
    asked = rnd.permutation(np.concatenate([keys[::2], keys[::2], rnd.integers(0, 1 << 63, 5_000)]))
    assert (collocations.KeySet(keys).holds(asked.view(np.uint64)) == np.isin(asked, keys)).all()


def test_no_documents(spark):
    docs = documents(spark, [])
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert infill.infill_documents(docs).count() == 0
    assert collocations.collocations(docs).count() == 0
