"""Each corpus operator against a plain Python version, on small made-up rows with odd cases among them."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from towerline.llm import bpe, exact, languages, mixing, pages, personal_data, quality, simhash, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, size int"
ODD = [None, "", " \n\t ", "One", "one", "a b\t\tc\n\n d  ", "don't we'll 'S", "ΑΣ ΟΔΟΣ é", "x\x1cy !\x1c!", "<|endoftext|>a <|endoftext|>",
       "日本語 テスト 👩‍👩‍👧", "Élevé Straße ÿ×÷ª DŽ ǅ İ e\u0301té naïve,", "½ ² ٣ 12345", "word " * 3000]


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 120))) for _ in range(60)]
    near = [m.replace(m.split()[4], "changed", 1) for m in made[:20]]
    return ODD + made + near + [m.upper() for m in made[:10]] + made[:5]


@pytest.fixture(scope="module")
def docs(spark):
    # "key" and "size" are columns that some operators also use inside.
    rows = [(i, t, "x", [None, "a", "b", "c"][i % 4], "k", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(prints, close):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if close(prints[i], prints[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [root(i) for i in range(len(prints))]


def _plain_fingerprint(text):
    import xxhash
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [_plain_fingerprint(t) for t in _texts()]
    assert [got[i]["fingerprint"] for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(prints))] == _groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in got.values()}
    assert simhash.near_duplicates(empty).count() == 0


def test_unrelated_documents_that_share_an_id_stay(spark):
    texts = ["one text about the first thing", "quite another story with its own words", "one text about the first thing"]
    rows = spark.createDataFrame([(1, text) for text in texts] + [(2, texts[1]), (None, texts[0])], "doc_id int, text string")
    left = [tuple(r) for r in simhash.drop_near_duplicates(rows).collect()]
    assert sorted(left, key=str) == [(1, texts[0]), (1, texts[1]), (None, texts[0])]


def test_bit_sliced_links_join_what_is_close():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 5, np.uint64)
    members = np.unique(np.concatenate([base ^ np.uint64(1 << int(rng.integers(64))) for _ in range(40)] + [base]))
    links = simhash.linked(members, 2)
    names = members.tolist()
    assert all((a ^ b).bit_count() <= 2 for _, a, b in links)
    want = _groups(names, lambda a, b: (a ^ b).bit_count() <= 2)
    found = _groups(names, lambda a, b: any({a, b} == {x, y} for _, x, y in links))
    assert found == want


@pytest.mark.parametrize("digest", [exact.text_digest, lambda text: F.pmod(F.length(text), F.lit(7))])
def test_exact_duplicates(spark, docs, tmp_path, digest):
    docs.write.parquet(str(tmp_path / "t"))
    got = {r["doc_id"]: r for r in exact.exact_duplicates(spark, str(tmp_path / "t"), digest, files_per_batch=2).collect()}
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in _texts()]
    last, times = {t: i for i, t in enumerate(lower)}, Counter(lower)
    for i, t in enumerate(lower):
        assert tuple(got[i]) == (i, last[t], times[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest())


def test_exact_duplicates_of_nothing(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "t"))
    assert exact.exact_duplicates(spark, str(tmp_path / "t")).count() == 0


def test_mix_meets_targets(docs, empty):
    plan = mixing.mixing_plan(docs)
    rows = mixing.with_copies(docs.select("doc_id", "source", "text"), plan).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in _texts()]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(words))
    assert max(r["copies"] for r in rows) <= 3
    for source in ("a", "b", "c", None):
        of_source = [r for r in rows if r["source"] == source]
        # Nearly all texts have 30 words or more, so a smaller rest cannot be filled.
        assert abs(sum(r["size"] * r["copies"] for r in of_source) - of_source[0]["target"]) <= 30
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(words))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix(empty).count() == 0


def test_fit_fills_budgets_that_leave_documents_to_choose_from():
    sizes, counts = np.array([3, 50, 7, 0]), np.array([40, 5, 9, 3])
    for budget in range(12, 300):
        assert (mixing.fit(sizes, counts, budget) * sizes).sum() == budget
        assert (mixing.fit(sizes, counts, budget) <= counts).all()


@pytest.mark.parametrize("name", [bpe.TOKENIZER_FILE, token_files.TOKENIZER_FILE])
def test_tokens_equal_the_library(name):
    rules = bpe.tokenizer_rules(name=name)
    library, codec = Tokenizer.from_str(rules), bpe.Codec(rules)
    rng = random.Random(2)
    for text in _texts()[:40] + ["".join(rng.choices("ab thein'1!\n ", k=30)) for _ in range(500)]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_documents(docs, empty):
    rules = bpe.tokenizer_rules(name=token_files.TOKENIZER_FILE)
    back = bpe.decode_documents(bpe.encode_documents(docs, rules), rules)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(_texts())}
    assert bpe.token_digests(empty, rules).count() == 0


def test_token_files(spark, docs, empty, tmp_path):
    rules = bpe.tokenizer_rules(name=token_files.TOKENIZER_FILE)
    library, kind = Tokenizer.from_str(rules), token_files.id_type(rules)
    token_files.write_token_files(token_files.encoded_documents(docs, rules), kind, str(tmp_path / "f"))
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "f")).collect()}
    start = 0
    for i, text in enumerate(_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], zlib.crc32(got[i]["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(token_files.encoded_documents(empty, rules), kind, str(tmp_path / "e"))
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_pack_keeps_ranks_of_all_widths():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(len(ranks) + 1):
        assert (token_files.unpack(*token_files.pack(ranks[:n]), n) == ranks[:n]).all()


def test_languages_of_held_out_documents(spark, data_root, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    known = table.join(languages.document_languages(spark, f"{data_root}/sf0.01"), "doc_id").where("held_out and lang is not null")
    right = known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    model = languages.learn(table)
    assert languages.predict(None, *model) == languages.predict("12 !", *model) == ("und", 0.0)
    assert languages.with_known_language(empty).count() == 0
    unlabelled = spark.createDataFrame([("a", "some words", None), ("b", "12 !", None), ("c", None, None)], "doc_id string, text string, lang string")
    assert [r["doc_id"] for r in languages.with_known_language(unlabelled).collect()] == ["a"]


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy this</div><article><h1>Title &amp; more</h1><p><b>First <a href="x">link</a><br>line<p>Second&nbsp;one</article>
      <section id="comments"><p>I disagree with all of this</p></section><footer>&copy; us</footer>"""
    assert pages.main_text(page) == "Title & more\n\nFirst link line\n\nSecond one"
    assert [pages.main_text(p) for p in (None, "", "<p>", "<!-- x", "<script>x")] == [""] * 5


def test_main_text_in_several_blocks():
    parts = [[f"Part {part} paragraph {i} " + "of plain words " * (20 - 4 * part) for i in range(10)] for part in range(2)]
    divs = "".join(f"<div>{''.join(f'<p>{text}</p>' for text in part)}</div>" for part in parts)
    page = f"<html><body><nav><a href='/'>Home</a></nav><h1>Title</h1>{divs}<div><a href='/a'>More</a> <a href='/b'>Next</a></div></body></html>"
    assert pages.main_text(page).split("\n\n") == ["Title", *(text.strip() for part in parts for text in part)]


def test_main_text_keeps_parts_named_after_their_titles():
    text = "Plain words of the article. " * 10
    page = (f'<body><article><p>{text}</p><h2 id="social-and-economic-impact">Impact</h2><section id="related-work"><p>First {text}</p></section>'
            f'<section id="naval-history" class="share-of-trade"><p>Second {text}</p></section><div class="share">Send this</div></article></body>')
    found = pages.main_text(page)
    assert all(part in found for part in ("Impact", "First", "Second")) and "Send" not in found


@pytest.mark.parametrize("around", ["main", "article"])
def test_main_text_without_comments_and_promotions(around):
    text = "Plain words of the article. " * 10
    other = "".join(f"<p>Somebody says much about this article here. {i}</p>" for i in range(4))
    names = ['id="comments" class="comments-area"', 'id="comments"', 'class="post related-posts"', 'class="newsletter-signup"', 'id="sidebar-1"']
    parts = "".join(f"<div {name}>{other}</div>" for name in names)
    page = f"<body><{around}><h1>Title</h1><p>First {text}</p><div class='related-work'><p>Second {text}</p></div>{parts}</{around}></body>"
    assert pages.main_text(page).split("\n\n") == ["Title", f"First {text.strip()}", f"Second {text.strip()}"]


def test_main_text_keeps_links_between_paragraphs():
    text = "Plain words of the article. " * 10
    links = "<ul><li><a href='/a'>One tool</a></li><li><a href='/b'>Other tool</a></li></ul>"
    page = f"<body><article><p>{text}</p><p>See also these tools:</p>{links}<p>{text}</p>{links}</article></body>"
    assert pages.main_text(page).split("\n\n") == [text.strip(), "See also these tools:", "One tool", "Other tool", text.strip()]


def test_personal_data_patterns():
    # Made-up addresses and numbers; the card number only passes the check digit.
    number = next(f"411111111111{i}" for i in range(1000, 9999) if personal_data._passes_luhn(f"411111111111{i}"))
    text = f"ask a.b@example.com. or 10.0.0.256, 10.0.0.25; pay {number} or call +49 (30) 1234-5678."
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@example.com"), ("ip", "10.0.0.25"), ("card", number), ("phone", "+49 (30) 1234-5678")]
    base, mentions = personal_data.personal_spans(f"{text} Again: 12345678 {number[:-1]} {number[:-1]}", [0.0] * 7 + [0.0, 2.0])
    assert len(base) == 4 and all(kind == "mention" for kind, _, _ in mentions)
    assert personal_data.personal_spans(None, [0.0] * 9) == ([], [])
    assert personal_data.personal_spans(f"{text} Again: {number[:-1]}", [0.0] * 7 + [19.5, 19.5])[0] == base


def test_repeated_numbers_in_groups():
    # Made-up numbers; the card number only passes the check digit.
    weights = [0.0] * 8 + [2.0]
    card = next(f"4111 1111 {i} {j}" for i in range(2000, 2010) for j in range(3000, 3010) if personal_data._passes_luhn(f"41111111{i}{j}"))
    for text, repeats in (("Call +44 20 7946 0958 now, or just 20 7946 0958 here.", ["20 7946 0958"]),
                          (f"Card {card}; it starts with 4111 1111 and ends in {card[10:]}.", ["4111 1111", card[10:]])):
        base, mentions = personal_data.personal_spans(text, weights)
        assert len(base) == 1 and [text[a:b] for _, a, b in mentions] == repeats
    # Without any match, a number's form alone can tell.
    text = "Ring 7946 0958 today. Again: 7946 0958"
    assert [text[a:b] for _, a, b in personal_data.personal_spans(text, [0.0, 4.0] + [0.0] * 6 + [1.0])[1]] == ["7946 0958"] * 2


def test_word_statistics_and_rules(spark, docs, empty):
    got = {r["doc_id"]: r for r in quality.word_statistics(docs).collect()}
    for i, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        full = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated))
    rows = [{**dict.fromkeys(quality.FEATURES, 0.1), "symbols_per_word": i % 4, "bad": int(i % 4 == 3)} for i in range(200)]
    rules = quality.learn_rules(rows)
    assert rules == [[("symbols_per_word", True, 2.5)]]
    assert quality.learn_rules([]) == []
    assert quality.judge(empty, rules).count() == 0
