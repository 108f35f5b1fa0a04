import base64
import collections
import gzip
import io
import math
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    bilinear_lm,
    bpe,
    exact_dedup,
    language_id,
    length_buckets,
    pii,
    shard_shuffle,
    shingle_join,
    vector_dedup,
    warc,
)
from shoplens.llm.components import connected_components
from shoplens.llm.membership import without_members


@pytest.fixture(scope="module")
def root():
    return os.environ["TEST_DATA_DIR"]


def test_held_out_languages_are_recognised(spark, root):
    found = language_id.document_languages(spark, f"{root}/sf0.01")
    labels = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(labels.where("lang IS NOT NULL"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, odd_documents):
    model = language_id.fit_languages(odd_documents)
    got = odd_documents.select("doc_id", language_id.predicted_language(model, F.col("text")).alias("p")).collect()
    by_id = {r.doc_id: r.p for r in got}
    assert len(got) == 11 and by_id[9].lang == "de" and by_id[None].lang == "fr"
    assert {by_id[i].lang for i in (4, 5, 6)} == {"und"} and by_id[4].score == 0
    empty = language_id.fit_languages(odd_documents.where("lang = 'xx'"))
    assert odd_documents.select(language_id.predicted_language(empty, F.col("text"))["lang"]).distinct().first()[0] == "und"


def test_texts_in_no_learned_language_go(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    # Made-up texts: a language that no document is in, and random bytes in two encodings.
    noise = np.random.default_rng(1).bytes(300)
    foreign = ["Сегодня хорошая погода, и мы идём гулять в парк вместе с друзьями.", base64.b64encode(noise).decode(), noise.hex()]
    rows = spark.createDataFrame([(-i, text) for i, text in enumerate(foreign, 1)], "doc_id long, text string")
    kept = language_id.keep_identified(spark, docs.unionByName(rows, allowMissingColumns=True), "")
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == docs.count()


def test_code_length_is_independent_of_batching():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 3, (64, 64, 64))
    bits = np.stack([language_id.code_lengths(counts)], 1)
    model = language_id.LanguageModel(["x"], np.arange(256) % 64, bits)
    texts = [rng.integers(0, 256, n).astype(np.uint8) for n in (0, 1, 2, language_id.SLICE_BYTES - 4, 5, 0, 2_000_000)]
    whole = language_id.text_bits(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    alone = [language_id.text_bits(model, t, np.array([0, len(t)]))[0, 0] for t in texts]
    assert whole[:, 0] == pytest.approx(alone)


def test_exact_duplicates(spark, odd_documents):
    marks = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(odd_documents).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (4, 5, 2, False), (9, 9, 2, True), (None, None, 1, False)} <= marks
    kept = exact_dedup.drop_duplicate_texts(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.select("doc_id").collect()) == [0, 2, 3, 5, 6, 7, 8, 9]
    assert exact_dedup.drop_duplicate_texts(odd_documents.where("doc_id < 0")).count() == 0


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 3), (9, 8), (8, 10), (None, 1), (20, 3)] + [(i, i + 1) for i in range(100, 130)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {4: 3, 5: 3, 20: 3, 9: 8, 10: 8} | {i: 100 for i in range(101, 131)}


def test_links_read_together_need_few_shuffles(spark):
    links = spark.range(2000).selectExpr("id AS a", "id + 1 AS b").coalesce(1)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long path", "components of one long path")
    try:
        found = connected_components(links)
        jobs = len(tracker.getJobIdsForGroup("long path"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.where("component = 0").count() == 2000
    assert jobs <= 10


def _similar(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_similarity_join_equals_brute_force(spark):
    # Made-up texts: groups whose members drift apart around the threshold.
    rng = np.random.default_rng(4)
    texts, vocabulary = {}, [f"w{i}" for i in range(40)]
    for group in range(12):
        words = rng.choice(vocabulary, int(rng.integers(3, 90)))
        for _ in range(12):
            words = words.copy()
            words[rng.integers(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.id: r.component_id for r in shingle_join.similar_documents(docs, words=3, percent=80).collect()}
    assert found == _similar(texts, 3, 80)


def test_similarity_join_of_odd_texts(spark, odd_documents):
    found = shingle_join.similar_documents(odd_documents).collect()
    by_id = {r.id: (r.n_shingles, r.component_id) for r in found}
    assert len(found) == 11 and by_id[2] == (10, 1) and by_id[4] == (0, 4) and by_id[8] == (1, 8) and by_id[None] == (1, None)
    assert shingle_join.keep_one_of_similar(spark, odd_documents, "").count() == 9


def test_rows_without_members(spark, odd_documents):
    gone = spark.createDataFrame([(1,), (9,), (77,)], "id long")
    left = without_members(odd_documents, "doc_id", gone)
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3, 4, 5, 6, 7, 8]
    assert without_members(odd_documents, "doc_id", gone.limit(0)).count() == odd_documents.count()


def test_personal_data(spark, odd_documents):
    found = {r.row.doc_id: r for r in pii.with_spans(odd_documents, pii.SpanModel()).collect()}
    assert [s.value for s in found[7].spans] == ["x.y@example.org", "+1 (555) 555-0100"] and not found[8].spans
    clean = pii.redact_documents(spark, odd_documents, "")
    assert clean.columns == odd_documents.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[7] == "mail <EMAIL> or <PHONE> now" and texts[4] is None and texts[5] == ""


@pytest.fixture(scope="module")
def span_model(spark):
    return pii.fit_spans(spark)


def test_fitted_model_tells_numbers_apart(spark, span_model):
    # Made-up numbers and addresses.
    texts = {
        "On 2021-03-04 we sold 1234567 units.": [],
        "ISBN 978-3-16-148410-0, 0-306-40615-2; from 1999-2004 12 000 000 people": [],
        "at 2021-03-04 10:22:33 id 1612345678; me @ home. Then": [],
        "pay 4111 1111 1111 1111 5500 0000 0000 0004 now": ["4111 1111 1111 1111", "5500 0000 0000 0004"],
        "call 555-010-0100 555-010-0101": ["555-010-0100", "555-010-0101"],
        "é𝄞 a.b [at] example [dot] org, 10.0.0.1": ["a.b [at] example [dot] org", "10.0.0.1"],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = pii.with_spans(rows, span_model).collect()
    assert {r.text: [s.value for s in r.spans] for r in found} == texts
    assert all(r.text[s.start : s.end] == s.value for r in found for s in r.spans)


def test_strict_spans_equal_plain_patterns(spark, root):
    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            each = [int(c) for c in reversed(m[0]) if c.isdigit()]
            total = sum(each[::2]) + sum(d * 2 - 9 * (d > 4) for d in each[1::2])
            found += [(m.start(), 2, m.end())] if 12 <= len(each) <= 19 and total % 10 == 0 else []
        phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
        return sorted(found + [(m.start(), 3, m.end()) for m in phones if 9 <= sum(map(str.isdigit, m[0])) <= 15])

    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet").unionByName(spark.read.parquet(f"{root}/odd/documents.parquet"))
    found = docs.select("text", pii.strict_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    assert sum(len(r.spans) for r in found) > 50
    assert all([(s.start, s.kind, s.end) for s in r.spans] == plain(r.text or "") for r in found)


def test_redaction_of_a_text_full_of_addresses(spark, span_model):
    # A made-up log. Time grows with its length, not with the square of its addresses.
    line = "u{0}@example.org 10.0.1.{1} is here "
    text = "".join(line.format(i, i % 250) for i in range(25_000))
    row = pii.with_spans(spark.createDataFrame([(text,)], "text string"), span_model)
    began = time.monotonic()
    assert row.select(pii.redacted(F.col("text"), F.col("spans"))).first()[0] == "<EMAIL> <IP> is here " * 25_000
    assert time.monotonic() - began < 60


def test_card_check_digit(spark):
    # Made-up numbers: a valid test number and one with a wrong check digit.
    df = spark.createDataFrame([("4111 1111 1111 1111",), ("4111111111111112",)], "v string")
    assert [r[0] for r in df.select(pii.passes_luhn(F.col("v"))).collect()] == [True, False]


def test_bucket_bounds_are_optimal():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(rng.integers(1, 60, 9)), rng.integers(1, 9, 9)
    counts = counts[: len(lengths)]
    cost = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))
    from itertools import combinations

    best = min(cost([*some, lengths[-1]]) for some in combinations(lengths[:-1], 2))
    assert cost(length_buckets.bucket_bounds(lengths, counts, 3)) == best


def test_packing(spark, odd_documents):
    packed = length_buckets.pack_by_length(odd_documents, length_buckets.token_count(F.col("text")), 3, 100).collect()
    assert len(packed) == 11 and all(r.bucket_tokens >= r.n_tokens for r in packed)
    rows = collections.Counter((r.bucket_tokens, r.slice, r.batch) for r in packed)
    assert all(n * tokens <= 100 or n == 1 for (tokens, _, _), n in rows.items())
    assert length_buckets.pack_by_length(odd_documents.where("false"), F.lit(1)).count() == 0


def test_vectors(spark):
    # Made-up vectors near the threshold, copies, and unusable ones.
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    data = np.repeat(base, 10, 0) + rng.normal(scale=0.14, size=(200, 16))
    data[7] = data[3]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(data)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    found = {r.id: r for r in vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2) & ~np.eye(200, dtype=bool)
    assert links.sum() > 20 and [found[i].n_links for i in range(200)] == links.sum(1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 905))


def test_shards(spark, odd_documents):
    sent = shard_shuffle.shuffle_into_shards(odd_documents.repartition(3).cache(), 4).collect()
    by_shard = collections.defaultdict(list)
    for r in sent:
        by_shard[r.shard].append(r.slot)
    assert sorted(map(len, by_shard.values())) == [2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    counts = np.array([5, 0, 17, 3])
    drawn = np.stack([shard_shuffle.rows_to_shards(counts, 4, p, 1) for p in range(4)])
    assert drawn.sum(1).tolist() == counts.tolist() and drawn.sum(0).tolist() == [7, 6, 6, 6]


def test_shards_stay_even_when_files_are_split_anew(spark, monkeypatch):
    monkeypatch.setattr(shard_shuffle, "CELL_ROWS", 50)
    sent = shard_shuffle.shuffle_into_shards(spark.range(0, 2003, 1, 7), 4)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "500")
    try:
        found = sent.select("row.id", "shard", "slot").collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(r.id for r in found) == list(range(2003))
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert slots == [list(range(n)) for n in (501, 501, 501, 500)]


def test_shards_of_billions_of_rows(monkeypatch):
    counts = np.array([2_500_000_000, 0, 7, 1_500_000_000, 90_000_000_000])
    drawn = np.stack([shard_shuffle.rows_to_shards(counts, 40, p, 1) for p in range(5)])
    assert (drawn >= 0).all() and drawn.sum(1).tolist() == counts.tolist()
    assert drawn.sum(0).tolist() == shard_shuffle.shard_sizes(int(counts.sum()), 40).tolist()
    draw = np.random.default_rng(1)
    room = np.array([3_000_000_000, 1_000_000_000])
    first = [shard_shuffle.draw_rows(room, 2_000_000_000, draw)[0] for _ in range(500)]
    assert np.std(first) == pytest.approx(math.sqrt(2e9 * 0.75 * 0.25 * 0.5), rel=0.12)
    monkeypatch.setattr(shard_shuffle, "_NUMPY_ROWS", 1)
    few = collections.Counter(int(shard_shuffle.draw_rows(np.array([3, 2]), 2, draw)[0]) for _ in range(20_000))
    assert [few[k] / 20_000 for k in range(3)] == pytest.approx([0.1, 0.6, 0.3], abs=0.015)


def test_archives(spark, root):
    pages = [(1, "http://a/ü b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "x", "é\r\n\r\nWARC/1.1")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.mode("overwrite").parquet(
        f"{spark.conf.get('spark.checkpoint.dir')}/made-up/pages.parquet"
    )
    found = {r.page_id: r for r in warc.archived_pages(spark, f"{spark.conf.get('spark.checkpoint.dir')}/made-up").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 14),
    }
    records = [warc.record(i, "u", b"x" * i, None) for i in (0, 3, 70_000)]
    target = io.BytesIO()
    index = list(warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target))
    assert [gzip.decompress(target.getvalue()[o : o + n]) for _, o, n in index] == records


def test_bpe_equals_the_library(spark, root):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [r.text or "" for r in spark.read.parquet(f"{root}/odd/documents.parquet").limit(200).collect()]
    texts += ["", " ", "don't WE'LL", "ΣΑΣ İ é", "a<|endoftext|>b", "a" * 3000, "½²3 日本語 👩‍👧", "\x1c\x85x"]
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_language_model(spark, odd_documents):
    scored = bilinear_lm.score_texts(odd_documents, F.col("doc_id") != 7).collect()
    assert len(scored) == 11
    words = [r.text.lower().split() if r.text else [] for r in odd_documents.where("doc_id <> 7").collect()]
    counts = collections.Counter(w for text in words for w in [*text, None])
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    row = next(r for r in scored if r.row.doc_id == 7)
    tokens = ["mail", "x.y@example.org", "or", "+1", "(555)", "555-0100", "now", None]
    assert row.base_score == pytest.approx(sum(math.log10(counts[t] + 0.1) - total for t in tokens))


def test_word_probabilities_sum_to_one():
    draw = np.random.default_rng(1)
    trainer = bilinear_lm.Trainer(bilinear_lm.new_model(draw.integers(0, 1000, 300))[0], 1)
    trainer.learn(*draw.integers(0, 300, (3, 50_000)))
    for a, b in draw.integers(0, 300, (20, 2)):
        logs = trainer.model.logs(np.full(300, a), np.full(300, b), np.arange(300))
        assert (10**logs).sum() == pytest.approx(1, abs=1e-4)


def test_every_frequent_word_is_predicted_from_its_context(spark):
    # Made-up texts of 150 word pairs, all equally frequent.
    pairs = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(150)))
    texts = spark.range(0, 20_000, 1, 1).select("id", F.array_join(F.transform(pairs, lambda k: F.concat(F.lit("a"), k, F.lit(" b"), k)), " ").alias("text"))
    own, base = bilinear_lm.score_texts(texts, F.lit(True)).agg(F.sum("score"), F.sum("base_score")).first()
    assert own > 0.7 * base


def test_language_model_beats_word_frequencies(spark, root):
    scored = bilinear_lm.document_scores(spark, f"{root}/sf0.01").where("held_out")
    own, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert own > base
