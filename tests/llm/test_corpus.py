"""Corpus operators on small invented rows, against plain Python, round trips and held-out accuracy."""

import math
import os
import re
import time
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattgap.llm import decontaminate, html, languages, licences, packing, personal_data, quality, simhash, site_quality, warc
from wattgap.llm.jobs import tokenizer_file
from wattgap.llm.tables import stage_path

DOCS = "doc_id long, text string, items string"  # items also is the name of a result column
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archives_return_what_was_written(spark):
    page = "<p>éà</p>" * 20
    rows = [(3, "http://a/ x\n", page), (1, None, page), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    written = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), stage_path(spark, "warc"))
    whole = warc.read_archives(written).select("record_id", "record_type", "refers_to", "payload_bytes", "payload")
    found = {r[0]: r for r in whole.collect()}
    assert found["1"]["record_type"] == "response" and bytes(found["1"]["payload"]).decode() == page
    assert found["3"][1:4] == ("revisit", "1", len(page.encode()))
    assert [found[i]["record_type"] for i in "2456"] == ["response"] * 4
    names = ["record_id", "payload_digest"]
    assert rows_of(warc.read_archives(written, split_bytes=50).select(names)) == rows_of(warc.read_archives(written).select(names))


# All addresses and numbers below are made up for the test.
PRIVATE = [
    "a.b@c.de and x@y", "1.2.3.4.5.6.7.8 or 300.1.1.1", "😀 4111 1111 1111 1111, +49 (30) 1234-567.", "+12 34", "9" * 3000,
    "a@b.c_d@e.f", None, "", "nothing",
]


def private_spans(text):
    found, text = [], text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum((v := int(c) * (1 + i % 2)) - 9 * (v > 9) for i, c in enumerate(d[::-1])) % 10 == 0
    for kind, pattern, check in (
        (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) < 256),
        (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if check(m)]
    return found


def test_personal_data_is_what_the_patterns_say(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(PRIVATE)], DOCS)
    found = docs.select("text", personal_data.base_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for text, spans in found:
        assert [(s["kind"], s["start"], s["end"]) for s in spans] == private_spans(text)
    clean = docs.where("doc_id in (0, 8)").withColumn("s", personal_data.base_spans(F.col("text")))
    assert [r[0] for r in clean.orderBy("doc_id").select(personal_data.redacted(F.col("text"), F.col("s"))).collect()] == [
        "[EMAIL] and x@y", "nothing",
    ]


def test_phone_numbers_without_country_code(spark):
    # All numbers are made up for the test.
    phones = [
        "838-555-7235", "(838) 555-7235", "06 12 34 56 78", "01.42.68.53.00", "0612345678", "030 1234567", "0171/1234567", "612 345 678",
    ]
    others = ["2024-03-17", "17.03.2024", "1 234 567", "48392017", "12 345 678 EUR", "302-1234567-7654321", "1998-2004"]
    docs = spark.createDataFrame([(i, f"we saw {x} and left", None) for i, x in enumerate(phones + others)], DOCS)
    found = personal_data.personal_spans(docs).withColumn("safe", personal_data.redacted(F.col("text"), F.col("spans")))
    rows = found.orderBy("doc_id").collect()
    assert [[s["match"] for s in r["spans"] if s["kind"] == 3] for r in rows] == [[x] for x in phones] + [[] for _ in others]
    assert not any(c.isdigit() for r in rows[: len(phones)] for c in r["safe"])
    assert [r["safe"] for r in rows[len(phones) :]] == [r["text"] for r in rows[len(phones) :]]


def test_candidates_of_all_texts_are_learned_from(spark):
    # Addresses made up for the test.
    docs = spark.range(30_000).select(F.concat(F.lit("from 10.1."), F.col("id") % 200, F.lit("."), F.col("id") % 150).alias("text"))
    known = personal_data.labelled_candidates(docs).where("ip = 1 and label = 1")
    assert known.agg(F.sum("n")).first()[0] == 30_000 and known.count() < 100


def test_benchmark_passages_against_every_window(spark):
    ascii_lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    line = " ".join(f"w{i}" for i in range(30))
    items = [(1, line), (2, "Short one"), (3, None), (4, "..."), (5, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 other")]
    texts = [line.upper() + " short, ONE", line[20:90], "w1 w2 w3 w4", None, "", "É short é one", line + " x " + line, line + " x " + line]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS)
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    passages = {}
    for item, text in items:
        words = re.findall(WORD, ascii_lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            passages.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    got = found.select("doc_id", "text", "n_words", "n_hit", "items").collect()
    assert len(got) == len(texts)
    for _, text, n_words, n_hit, owners in got:
        words, hit, want = re.findall(WORD, ascii_lower(text)), set(), set()
        for passage, ids in passages.items():
            for i in range(len(words) - len(passage) + 1):
                if tuple(words[i : i + len(passage)]) == passage:
                    hit |= set(range(i, i + len(passage)))
                    want |= ids
        assert (n_words, n_hit, owners) == (len(words), len(hit), sorted(want))


def test_packing_remembers_a_bounded_number_of_words():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    for i in range(0, 400_000, 50_000):
        encoder.encode(pa.array([" ".join(f"x{j}" for j in range(i, i + 50_000))]), 2)
    assert len(encoder.known) <= 200_000


def test_packing_codes_a_bounded_number_of_words_at_once(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    real, sizes = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return real.encode_batch_fast(words, **options)

    text = " ".join(f"w{i}" for i in range(10_000))
    whole = encoder.encode(pa.array([text]), 2)[0].tolist()
    encoder.tokenizer, encoder.known = Recorder(), {}
    assert encoder.encode(pa.array([text]), 2)[0].tolist() == whole == real.encode(text, add_special_tokens=False).ids + [2]
    assert sum(sizes) == 10_000 and max(sizes) <= 4096


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world's  end.\n" * n for n in (1, 3, 30, 40, 90, 700)] + [None, "", "É¾ 12"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, window=256).toPandas()
    tokenizer = packing.Tokenizer.from_file(path)
    for doc, parts in pieces.sort_values("start").groupby("doc_id"):
        ids = [i for part in parts["ids"] for i in part]
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert (parts["doc_tokens"] == len(ids)).all()
    for _, parts in pieces.sort_values("offset").groupby("sequence_id"):
        ends = parts["length"].cumsum()
        assert (ends - parts["length"] == parts["offset"]).all() and ends.iloc[-1] in [2**k for k in range(9)]
    first = pieces.iloc[0]
    assert first["ids_crc32"] == zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in first["ids"]))


def test_licences():
    found = licences.scan_text("The MIT-License. cc by cc by\nSPDX-License-Identifier: (GPL-2.0-only WITH x) OR Apache-2.0 */")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (20, 3, 1, 5)
    assert found["base_labels"] == "cc-by,mit" and found["labels"] == "apache,cc-by,gpl,mit"
    assert licences.scan_text(None)["n_words"] == 0
    assert licences.evaluate("MIT AND (GPL-3.0 OR ISC)") == ({"mit", "gpl", "isc"}, 1.0)
    assert licences.evaluate("MIT OR") is None and licences.evaluate("(MIT") is None and licences.evaluate(") MIT") is None


def test_long_licence_expressions():
    many = " AND ".join(f"Lib{i}x" for i in range(200))
    found = licences.scan_text(f"SPDX-License-Identifier: {many} AND (MIT OR CC-BY-NC-4.0) AND CC-BY-ND-4.0 ) and so on")
    assert found["score"] == 0.1
    assert set(found["labels"].split(",")) == {"mit", "cc-by", "cc-by-nc", "cc-by-nd", *(f"lib{i}x" for i in range(200))}


def test_main_text():
    page = (
        "<body><nav><a>Menu</a></nav><script>'</p>'</script><div class='ad'>Buy</div><article><h1>Top &amp; all</h1>"
        "<p>One\n <b>two</b><br><p>Ti.</p></article><div id=comments><p>Nice</p></div><footer>&copy; me</footer>"
    )
    assert html.main_text(page) == "Top & all\nOne two\nTi."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p>") == ""
    assert html.main_text("plain < text") == "plain < text"


def test_main_text_follows_text_lengths():
    first, second, links = "a" * 100, "b" * 300, "<li><a href=x>Some other page</a></li>" * 5
    assert html.main_text(f"<p>{first}</p><div class=ad>Buy</div><p>{second}</p>") == f"{first}\n{second}"
    assert html.main_text(f"<div class='content no-sidebar'><p>{first}</p></div>") == first
    assert html.main_text(f"<main><ul>{links}</ul><p>{second}</p><ul>{links}</ul><p>Top</p></main>") == second


def test_main_text_of_common_markup():
    body = f"<p>{'a ' * 60}</p>"
    text = html.main_text(body)
    # The comments are made up for the test.
    comments = f"<li><article><p>{'A reader says something. ' * 9}</p></article></li>" * 3
    assert html.main_text(f"<article>{body}</article><ol class='comments'>{comments}</ol>{body}") == f"{text}\n{text}"
    assert html.main_text(f"<div class=ad>Buy<article>{body}</article>") == text  # the advert is never closed
    assert html.main_text(f"<article><h1><a href=x>Headline</a></h1>{body}</article>") == f"Headline\n{text}"
    assert html.main_text(f"<p title=it's>{body}<p title=\"it's\">{body}") == f"{text}\n{text}"


@pytest.mark.parametrize("junk", ["<a ", "<p a=\"x>", "<p a='x> \"' ", "<div class=ad>", "<!-- ", "<p a= ", "<script>", "=\"' <"])
def test_main_text_of_long_pages_takes_linear_time(junk):
    began = time.process_time()
    html.main_text(junk * (1_000_000 // len(junk)))
    assert time.process_time() - began < 20


@pytest.mark.parametrize("max_bits", range(4))
def test_links_against_all_pairs(spark, max_bits):
    marks = [7, 6, 5, 2, 1 << 20, 7 << 20, 1 << 40, 15 << 40, -1, -2]
    found = simhash.connected_components(simhash.fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), max_bits))
    roots = {r["node"]: r["root"] for r in found.collect()}
    group = {m: m for m in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    assert {m: roots.get(m, m) for m in marks} == group


def test_near_duplicates_against_all_pairs(spark):
    marks = [0, 1, 7, 0b111000, 0b111111000, 1 << 62, -1, -2, 1 << 40, (1 << 40) + (1 << 63) - (1 << 64)]
    found = simhash.connected_components(simhash.fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 3))
    roots = {r["node"]: r["root"] for r in found.collect()}
    group = {m: m for m in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {m: roots.get(m, m) for m in marks} == group
    docs = spark.createDataFrame([(5, "a b c d"), (2, "A b  c D"), (9, None), (7, ""), (None, "x y z")], "doc_id long, text string")
    kept = simhash.one_per_group(docs)
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 2, 7]


def test_one_row_of_each_group_stays(spark):
    rows = [
        (1, "a b c d"), (None, "a b c d"), (None, "clean one here now"), (None, "another text stands alone"), (3, "twice the same row"),
        (3, "twice the same row"), (4, "one id for two"), (4, "quite different texts, both kept"), (None, "no id at all"), (None, "no id at all"),
    ]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(kept) == sorted(set(rows) - {(None, "a b c d")}, key=repr)


def test_quality_rules_count_and_judge(spark):
    good = [f"the quick fox number{i} jumped over a lazy dog and went home again" for i in range(40)]
    texts = [*good, "same five words again now " * 6, "a\n\na\n \nb | #\n", None, "", *[f"x{i}&&& y%%% z### q$$$ r*** s&&& t%%% u### v$$$ w*** k" for i in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality.quality_rules(docs, docs.where("doc_id < 40").select("doc_id")).orderBy("doc_id").collect()
    assert all(r["kept"] for r in found[:40]) and not any(r["kept"] for r in found[40:])
    assert (found[40]["n_repeat_words"], found[40]["base_failed"]) == (30, True)
    assert (found[41]["n_words"], found[41]["word_chars"], found[41]["n_symbols"], found[41]["n_dup_lines"]) == (5, 5, 2, 1)


def test_quality_threshold_follows_trusted_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1").select("doc_id")
    judged = quality.quality_rules(docs, trusted).where("not base_failed").join(labels, "doc_id")
    good = judged.where((F.col("quality") == 1) & quality.held_out(F.col("doc_id")))
    least, lost = good.agg(F.min("ratio"), F.count_if(~F.col("kept"))).first()
    assert lost == 0 and judged.where(F.col("kept") & (F.col("ratio") < least)).count() == 0


def test_all_trusted_documents_are_learned_from(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("good").alias("text"))
    docs = docs.union(spark.range(30_000, 60_000).select("id", F.lit("other")))
    ratios = quality.learn_ratios(docs, docs.where("doc_id < 30000"))
    assert max(ratios) == pytest.approx(math.log(30_005 / 15_005))


def test_rules_learn_from_every_trusted_document_of_a_large_corpus(spark):
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 1000).alias("text"))
    docs = docs.where(~quality.held_out(F.col("doc_id")))
    # The corpus is trusted as a whole, so no word is more frequent in the trusted part.
    assert docs.count() > 200_000
    assert quality.quality_rules(docs, docs.select("doc_id")).where("abs(ratio) > 1e-9").isEmpty()


def test_toxic_documents_are_not_trusted(spark, mid_dir):
    from wattgap.llm.jobs import trusted_documents

    toxic = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic = 1")
    assert toxic.count() > 0 and trusted_documents(spark, mid_dir).join(toxic, "doc_id").count() == 0


def test_languages_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = languages.learn_languages(docs.where(~held_out))
    right = languages.detect_languages(docs.where(held_out), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in languages.detect_languages(odd, model).collect()} == {"und"}


def test_site_quality_separates_labelled_texts(spark):
    rows = [(i, f"a plain text with words number{i}. And more.", "good.org", "en") for i in range(30)]
    rows += [(100 + i, f"x{i}### | y&&& | z%%% | w$$$", "bad.org", None) for i in range(30)] + [(200, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(20), *range(100, 120)]], "doc_id long, quality int")
    found = site_quality.score_documents(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(found) == 61 and all(r["kept"] == (r["doc_id"] < 100) for r in found if r["doc_id"] < 200)


@pytest.mark.parametrize("table", ["filled", "empty"])
def test_pipeline_runs_through(spark, small_dir, table):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.limit(0) if table == "empty" else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns and after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert (table == "empty") == (docs.count() == 0)
