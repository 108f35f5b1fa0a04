"""Periodic runs, address rules and token alignment against plain Python."""

import os
import random
import re

import pyarrow as pa
import pytest

from shoplens.llm import shingle_join, token_alignment, url_rules, word_runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = "".join("=" if a == b else " " for a, b in zip(words, words[period:]))
        for match in re.finditer("=+", equal):
            span = match.start(), match.end() + period
            if span[1] - span[0] >= max(12, 2 * period):
                found.setdefault(span, period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    rnd = random.Random(3)
    texts = [None, "", "  ", "one", "word " * 500]
    for _ in range(150):
        words = [rnd.choice("aAbcé"[: rnd.randrange(1, 6)]) for _ in range(rnd.randrange(300))]
        start, period = rnd.randrange(len(words) + 1), rnd.randrange(1, 90)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append("".join(w + rnd.choice([" ", "\n", " \t"]) for w in words))
    for text, got in zip(texts, word_runs._described(pa.array(texts, pa.string())).to_pylist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_documents(spark, odd_documents):
    got = word_runs.with_runs(odd_documents).select("row.doc_id", "runs", "collapsed").collect()
    assert len(got) == 11 and {r.doc_id: r.collapsed for r in got}[8] == "word"
    assert word_runs.document_runs(odd_documents.limit(0)).count() == 0


def test_site_rules(spark):
    sites = {"net/": "block", "a.net/en/": "allow"}
    rules = [url_rules.site_rule(*x) for x in sites.items()] + [url_rules.word_rule("casino", "block"), url_rules.word_rule("free-bet*", "block")]
    urls = {
        "http://X.A.net/en/1?q": "a.net/en/", "http://a.net/EN/": "net/", "http://a.net": None, "http://planet/": None, "http://ba.net/en/": "net/",
        "https://my-CASINO.com/x": "casino", "http://casinos.com/": None, "http://x.org/free-bets/1": "free-bet*", "casino": None, None: None, "": None,
    }
    pages = spark.createDataFrame([(u, 1, "x") for u in urls] * 2, "url string, host int, rule string")
    got = url_rules.judged_pages(pages, rules).select("row.url", "host", "path", "rule.name").collect()
    assert len(got) == 2 * len(urls) and all(r.name == urls[r.url] for r in got)
    assert {(r.host, r.path) for r in got if r.url == "http://X.A.net/en/1?q"} == {("x.a.net", "/en/1")}


def brute_alignment(text, a, b):
    ids_b = b.encode(text) if text else None
    if ids_b is None:
        return "", []
    sides = [(list(a.encode(" " + text)), a.sizes), (list(ids_b), b.sizes)]
    ends = [{int(sum(sizes[ids[: i + 1]])): i for i in range(len(ids))} for ids, sizes in sides]
    groups, links, at = [], [], [0, 0]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to = [e[end] + 1 for e in ends]
        groups.append("|".join(",".join(map(str, ids[i:j])) for (ids, _), i, j in zip(sides, at, to, strict=True)))
        links.append(tuple(int(ids[j - 1]) for (ids, _), j in zip(sides, to, strict=True)))
        at = to
    return ";".join(groups), links


@pytest.mark.parametrize("frequent", [1 << 20, 20])
def test_alignment_equals_brute_force(spark, odd_documents, monkeypatch, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as one, open(files[1], "rb") as other:
        tokenizers = token_alignment.ByteTokens(one.read()), token_alignment.PieceTokens(other.read())
    docs = odd_documents.where("doc_id IS NULL OR doc_id <> 8")
    found = token_alignment.aligned_tokens(docs, *files).selectExpr("monotonically_increasing_id() AS id", "row.text", "groups", "links")
    rows = token_alignment.saved(found)
    expected = {r.id: brute_alignment(r.text, *tokenizers) for r in rows.collect()}
    assert all((r.groups, [tuple(x) for x in r.links]) == expected[r.id] for r in rows.collect())
    links = [link for _, own in expected.values() for link in own]
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    for row in token_alignment.link_scores(rows).collect():
        assert row.count_sum == sum(links.count(x) for x in expected[row.id][1])


def test_group_just_below_the_threshold_names_few_pairs(spark):
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    # Made-up texts: each changes five words of its own, which puts most pairs just below the threshold.
    texts = []
    for k in range(120):
        changed = set(rnd.sample(range(200), 5))
        texts.append(" ".join(f"{w}x{k}" if i in changed else w for i, w in enumerate(base)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    named = []
    forest = shingle_join.cluster_links

    def counted(*args):
        links = shingle_join.saved(forest(*args))
        named.append(links.count())
        return links

    shingle_join.cluster_links = counted
    try:
        got = {r.id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    finally:
        shingle_join.cluster_links = forest
    assert named[0] < len(texts)
    assert all(got[i] == min(k for k, g in enumerate(group) if g == group[i]) for i in got)
