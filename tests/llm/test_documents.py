"""Deduplication, languages, tokens, personal data, pages and benchmark passages.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm import bpe, contamination, dom, exact, fm_index, language, main_text, near, packing, personal_data, suffixes

SCHEMA = "doc_id long, text string, lang string, keep_id string, score string, anchor string"


def docs_of(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(spark):
    rows = {r.doc_id: r for r in exact.deduplicate(docs_of(spark, ["Ab", "aB", None, "", "É", "é"])).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(6)] == [
        (1, 2, False), (1, 2, True), (3, 2, False), (3, 2, True), (4, 1, True), (5, 1, True)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [rows[i].text_sha256 for i in range(6)] == [digest(t) for t in ("ab", "ab", "", "", "É", "é")]


def test_cuckoo_index_grows_and_deletes():
    index, keys = exact.DigestIndex(8), [random.Random(i).randbytes(32) for i in range(3000)]
    for i, key in enumerate(keys + keys[:1000]):
        index.add(key, i, 1)
    assert len(index.keys) == 3000 and all(k in index.filter for k in keys) and index.keys[keys[5]] == [3005, 2]
    for key in keys[:1500]:
        index.remove(key)
    assert len(index.keys) == 1500 and all(k in index.filter for k in keys[1500:])
    assert sum(k in index.filter for k in keys[:1500]) < 30


@pytest.mark.parametrize("limit", [1000, 20])
def test_near_copies_of_one_original_find_each_other(spark, monkeypatch, limit):
    monkeypatch.setattr(near, "NODE_LIMIT", limit)
    chance = random.Random(5)
    base, texts = [f"v{i}" for i in range(150)], [None, "", "a b", "A  b"]
    for _ in range(150):
        words = list(base)
        for _ in range(chance.choice([0, 1, 2, 2, 3, 5])):
            words[chance.randrange(150)] = f"e{chance.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple((t or "").lower().split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} if (t or "").split() else set() for t in texts]
    root = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = sorted(near.near_duplicates(docs_of(spark, texts)).collect())
    assert [(r.component_id, r.n_shingles) for r in rows] == [(root[i], len(s)) for i, s in enumerate(sets)]


def test_pairs_within_a_large_family_of_similar_pages(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE_LIMIT", 20)
    # Two pages of a pair have a similarity of 0.87, all others of 0.80.
    chance, template, texts = random.Random(8), [f"v{i}" for i in range(182)], []
    some = lambda n: [f"e{chance.randrange(10**12)}" for _ in range(n)]
    for _ in range(150):
        page = template + some(8)
        texts += [" ".join(page + some(14)), " ".join(page + some(14))]
    rows = sorted(near.near_duplicates(docs_of(spark, texts)).collect())
    assert [r.component_id for r in rows] == [i - i % 2 for i in range(300)]


def test_corpus_keeps_one_of_two_texts_at_a_similarity_of_0_8(spark):
    words = [f"v{i}" for i in range(100)]
    docs = docs_of(spark, [" ".join(words), " ".join(words[:50] + ["a"] + words[51:80] + ["b"] + words[81:])])
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()] == [0]
    assert all((1 - (p / 100) ** 2) ** near.trees_for(p) < 1e-4 for p in (80, 85)) and near.trees_for(85) == 8


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = language.predict(docs_of(spark, [None, "", "12 !?"]), language.train(docs)).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_tokens_equal_the_tokenizers_library(spark):
    path, chance = tokenizer("word_bpe_49k.json"), random.Random(1)
    texts = ["", "aaaaaaaaaaaa", "<|endoftext|> hello", "ΣΑΣ İ ǅ ½ 日本語 👍🏽 don't", "x" * 3000, "hahahaha _a_ 12"]
    texts += ["".join(chance.choice("abcdeéñ'. 1!") for _ in range(60)) for _ in range(300)]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    rows = sorted(bpe.encode_and_decode(docs_of(spark, texts), path).collect(), key=lambda r: r.doc_id)
    assert [r.token_ids for r in rows] == expected
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert [r.decoded for r in rows] == decoded
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, bpe.token_digests(docs_of(spark, texts), path).collect())) == [
        (i, len(ids), digest(" ".join(map(str, ids))), digest(text)) for i, (ids, text) in enumerate(zip(expected, decoded))]


def test_packing_keeps_every_token(spark):
    path, texts = tokenizer("byte_bpe_50k.tiktoken"), ["one two three " * n for n in range(60)] + [None]
    encoding, pieces = packing.load_encoding(path), {}
    for row in packing.pack(docs_of(spark, texts), path, length=64).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            pieces.setdefault(doc, []).append((offset, ids[a:b].tolist()))
            assert np.frombuffer(row.position_ids, "<u2")[a] == 0
    for i, text in enumerate(texts):
        assert encoding.decode([t for _, p in sorted(pieces.get(i, [])) for t in p]) == (text or "")


def test_packing_of_long_white_space(spark):
    path, texts = tokenizer("byte_bpe_50k.tiktoken"), [" " * 1_000_000, "a" + "\n" * 9000 + " b", "\t" * 4097]
    encoding, found = packing.load_encoding(path), {}
    for row in packing.pack(docs_of(spark, texts), path).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            found[doc, offset] = ids[a:b].tolist()
    assert ["".join(encoding.decode([t for key in sorted(found) if key[0] == i for t in found[key]])) for i in range(3)] == texts


def test_packing_is_a_best_fit():
    chance = random.Random(9)
    for _ in range(50):
        sizes = [chance.randrange(1, 65) for _ in range(chance.randrange(60))]
        rows = []
        for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fits = [r for r in rows if r[0] >= sizes[piece]]
            row = min(fits, key=lambda r: r[0]) if fits else [64]
            rows += [] if fits else [row]
            row[0] -= sizes[piece]
        found = packing.best_fit(sizes, 64)
        assert sorted(i for row in found for i in row) == list(range(len(sizes)))
        assert sorted(64 - sum(sizes[i] for i in row) for row in found) == sorted(r[0] for r in rows)


def test_personal_data_in_a_text_full_of_it(spark):
    # Invented addresses.
    count = 60_000
    text = " ".join(f"a{i}@b.example" for i in range(count))
    row = personal_data.find_personal_data(docs_of(spark, [text])).first()
    ends = np.cumsum([len(f"a{i}@b.example") + 1 for i in range(count)]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    listed = ",".join(f"email:{a}:{b}" for a, b in zip(starts, ends))
    assert (row.n_email, row.spans) == (count, listed)
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_personal_data(spark):
    # Addresses, numbers and accounts below are invented or public test values.
    texts = ["é a@b.c_d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1", "call +1 (212) 555-0100", "4111 1111 1111 1111 4111 1111 1111 1112x",
             "iban DE89370400440532013000", None, "a" * 30000, "ssn 123-45-6789 and 123-45-6789"]
    rows = sorted(personal_data.find_personal_data(docs_of(spark, texts)).collect())
    assert [r.spans for r in rows] == ["email:2:7,email:7:13", "ip:0:7,ip:8:15", "phone:5:22", "", "iban:5:27", "", "", "national_id:4:15"]


@pytest.mark.parametrize("page, expected", [
    ("<nav><a href=x>Menu</a></nav><article><h1>T &amp; U</h1><p>One <b>two<br>three<p>four</article><footer>f</footer>", "T & U\n\nOne two three\n\nfour"),
    ("<article><p>text<div class=ad>buy</div><script>var t='<p>no</p>'</script></article>", "text"), ("", ""),
    # The end of the head, and other ends, may be missing.
    ("<html><head><title>Site</title><meta charset=utf-8><body><article><h1>T</h1><p>text</article>", "T\n\ntext"),
    ("<article><p>a<select><option>x<p>b</article>", "a\n\nb"),
    ("<article><p>a</p><p class=\"x>b</p><p title=don't>c</p></article>", "a\n\nb\n\nc"),
    ("<header>Site</header><article><header><h1>T</h1></header><p>text</article>", "T\n\ntext"),
    ("<article><p title='a > b'>text</p></article>", "text")])
def test_main_text_by_markup(page, expected):
    blocks = dom.parse(page)
    assert dom.block_texts(blocks, main_text.decode(blocks, [float(m) for m in dom.is_content(blocks)])) == expected


def test_main_text_of_pages_whose_markup_names_nothing(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html").toPandas()
    plain = pages.assign(page_id=pages["page_id"] + 10**6)
    plain["html"] = plain["html"].str.replace(r"(</?)(?:article|nav|footer|ul|li|h1|p)\b", r"\1div", regex=True).str.replace(' class="ad"', "")
    form = pages.assign(page_id=pages["page_id"] + 2 * 10**6)
    form["html"] = form["html"].str.replace("<body>", '<body class="has-sidebar"><form>')
    every = spark.createDataFrame(pd.concat([pages, plain.head(50), form.head(50)]))
    texts = {r.page_id: r.text for r in main_text.extract(every).collect()}
    for page_id, page in zip(pages["page_id"], pages["html"]):
        blocks = dom.parse(page[page.index("<article>") : page.index("</article>")])
        assert texts[page_id] == dom.block_texts(blocks, [True] * len(blocks))
    assert all(texts[i + 2 * 10**6] == texts[i] for i in pages["page_id"].head(50))
    assert np.mean([texts[i + 10**6] == texts[i] for i in pages["page_id"].head(50)]) > 0.95


def test_all_siblings_count_for_the_share_of_equal_tags():
    blocks = dom.parse("<div>" + "<p>text</p>" * 60 + "<table>text</table>" * 40 + "</div>")
    shares = [row[dom.FEATURES.index("siblings of the same tag")] for row in dom.features(blocks)]
    assert (shares[2], shares[-1]) == (0.6, 0.4)


def test_benchmark_passages(spark):
    chance = random.Random(2)
    text = lambda n: " ".join(f"t{chance.randrange(5000)}" for _ in range(n))
    items = [(i, text(40)) for i in range(5)] + [(9, None)]
    changed = items[1][1].split()
    changed[7] = changed[20] = "other"
    texts = [text(80) for _ in range(60)] + [text(33) + " " + items[0][1] + " " + text(20), text(10) + " " + " ".join(changed), None]
    found = contamination.find_contamination(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(60, 0), (61, 1)]


def test_short_frequent_and_long_benchmark_items(spark):
    chance = random.Random(12)
    text = lambda n: " ".join(f"t{chance.randrange(5000)}" for _ in range(n))
    frequent, long, short = text(30), text(200), "t1 t2, T3!"
    # A third of the documents hold one item, each with other text around it.
    texts = [text(40) + " " + frequent + " " + text(40) if i % 3 == 0 else text(110) for i in range(300)]
    # Of the long item one stretch of 25 words in four is other text.
    words = long.split()
    texts.append(" ".join(w if i // 25 % 4 else f"x{i}" for i, w in enumerate(words)))
    texts += [text(20) + " t1 t2 t3 " + text(20), "t1 t2 t4 t3", "t3 t2 t1", "t1 t2 t3"]
    items = [(1, frequent), (2, long), (3, short), (4, "t1"), (5, "?!")]
    found = contamination.find_contamination(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    single = {i for i, t in enumerate(texts) if "t1" in t.split()}
    assert pairs == {(i, 1) for i in range(0, 300, 3)} | {(300, 2), (301, 3), (304, 3)} | {(i, 4) for i in single}


def test_no_documents_give_no_rows(spark):
    none = docs_of(spark, ["a"]).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (suffixes.remove_repeats(none), fm_index.remove_repeats(none), exact.deduplicate(none), language.identify(none), near.near_duplicates(none),
                  packing.pack(none, tokenizer("byte_bpe_50k.tiktoken")), personal_data.find_personal_data(none), main_text.extract(pages),
                  bpe.token_digests(none, tokenizer("word_bpe_49k.json"))):
        assert found.count() == 0
