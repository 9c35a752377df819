"""Operators on single documents, against plain versions, round trips and held-out rows."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from statline.llm import bpe, chat, language, licenses, main_text, packing, pii, quality

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made up for the tests: white space of all kinds, digits, marks, special tokens, long runs.
ODD = [None, "", " ", "\n\n", "a  b \n c", "x\x1c\x85\xa0y", "<|endoftext|> a<|endoftext|>", "é一Ⅷ½😀", "a" * 300, "the " * 3000]


def _rows(spark, texts, extra="ids string, kept string, spans int"):
    """Texts with a repeated row and extra columns that have the operators' own names."""
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, {extra}")


def test_bpe_equals_the_tokenizers_library(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abeht ion.,\n'0é") for _ in range(80)) for _ in range(300)]
    coded = bpe.decode(bpe.encode(_rows(spark, texts), VOCABULARY), VOCABULARY)
    library = Tokenizer.from_file(VOCABULARY)
    got = coded.collect()
    assert len(got) == len(texts) + 1
    for row in got:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(_rows(spark, texts).limit(0), VOCABULARY).count() == 0


def test_merging_words_one_by_one_or_together_agrees():
    codec = bpe.encoder(VOCABULARY)
    words = [b"aaaaaaa", b"thention", b" the", b"\xc3\xa9\xc3\xa9", b"x" * 64]
    assert codec.merge_words(words) == [np.array(codec.merge(w), "<u4").tobytes() for w in words]


def test_many_new_words_are_matched_in_small_arrays(monkeypatch):
    codec = bpe.encoder(VOCABULARY)
    words = [f" made{i}up" for i in range(3 * bpe.TOGETHER)]
    matches, sizes = codec.trie.matches, []
    monkeypatch.setattr(codec.trie, "matches", lambda data: sizes.append(len(data)) or matches(data))
    got = codec.encode_words(words)
    assert max(sizes) < 20 * bpe.TOGETHER
    assert got[:: bpe.TOGETHER] == [np.array(codec.merge(word.encode()), "<u4").tobytes() for word in words[:: bpe.TOGETHER]]


def test_packing_places_every_token_once(spark):
    texts = ODD + ["word " * n for n in range(1, 400, 7)] + ["long text " * 3000]
    pieces = packing.token_pieces(_rows(spark, texts), VOCABULARY, capacity=256)
    placed = packing.pack(pieces, 80, capacity=256).toPandas()
    assert (placed.length == placed.ids.str.len() // 4).all() and placed.length.between(1, 256).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 256) * 1.03 + 1
    library = Tokenizer.from_file(VOCABULARY)
    for doc, text in list(enumerate(texts))[1:]:
        own = placed[placed.doc_id == doc].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.length[1:] == 256).all()


def test_local_search_empties_bins():
    bins = packing.empty_bins([[0], [1], [2, 3]], [6, 5, 4, 5], 10)
    assert len(bins) == 2 and all(sum([6, 5, 4, 5][i] for i in b) <= 10 for b in bins)


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.learn(docs.where("doc_id % 3 > 0"), VOCABULARY)
    held = language.predict(docs.where("doc_id % 3 = 0"), model).toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.98 and held.score.between(0, 1).all()
    odd = language.predict(_rows(spark, [None, "", "12 34 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = language.learn(docs.limit(0), VOCABULARY)
    assert language.predict(_rows(spark, ["some text"]), nothing).first().lang_pred == "und"


def test_forward_algorithm_sums_all_segmentations():
    codec = bpe.encoder(VOCABULARY)
    pieces = np.random.default_rng(1).random((codec.size, 1))
    scorer = language.Scorer(language.LanguageModel(VOCABULARY, ["xx"], pieces))
    ids = {token: i for i, token in enumerate(codec.tokens)}

    def total(data: bytes) -> float:
        return 1.0 if not data else sum(pieces[ids[data[:n]], 0] * total(data[n:]) for n in range(1, len(data) + 1) if data[:n] in ids)

    assert np.allclose(np.exp(scorer.words(["then", "é"]))[:, 0], [total(b" then"), total(" é".encode())])


def test_long_words_keep_their_probability():
    """Words of hundreds of letters, also in scripts that no labelled text had."""
    codec = bpe.encoder(VOCABULARY)
    pieces = np.random.default_rng(1).random((codec.size, 2)) * 1e-12
    scorer = language.Scorer(language.LanguageModel(VOCABULARY, ["xx", "yy"], pieces))
    ids = {token: i for i, token in enumerate(codec.tokens)}
    words = ["then" * 30, "ሰላም" * 170, "ꦗꦮ" * 250, "short"]
    for word, got in zip(words, scorer.words(words)):
        data = (" " + word).encode()
        for column in (0, 1):
            logs = [0.0]
            for end in range(1, len(data) + 1):
                ways = [logs[at] + np.log(pieces[ids[data[at:end]], column]) for at in range(max(0, end - 64), end) if data[at:end] in ids]
                logs.append(np.logaddexp.reduce(ways))
            assert np.isclose(got[column], logs[-1])
    assert all(0 <= share <= 1 for share in scorer.predict(words)[1])


def _repeats(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)})


def test_quality_counts_and_verdicts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    references = quality.learn_references(docs)
    judged = quality.judge(docs, references).toPandas()
    assert (judged.n_repeat_words == judged.text.map(_repeats)).all()
    symbols = judged[(judged.n_words >= 60) & (judged.n_symbols > judged.n_words)]
    prose = judged[~judged.base_failed & (judged.n_symbols == 0)]
    assert len(symbols) > 10 and not symbols.kept.any() and prose.kept.mean() > 0.99
    odd = quality.judge(_rows(spark, ODD), references).collect()
    assert len(odd) == len(ODD) + 1 and not any(r.kept for r in odd)
    assert quality.judge(_rows(spark, ["word"]), quality.learn_references(docs.limit(0))).count() == 2


def test_personal_data_is_found_and_redacted(spark):
    # Names, numbers and addresses are made up for the test.
    cases = {
        "mail bo.li@mail.example.com, now": ["email:5:27"],
        "host 10.0.0.255 and 10.0.0.256": ["ip:5:15"],
        "card 4532 0151 1283 0366": ["card:5:24"],
        "call +1 (555) 010-9999 or 555-010-9998": ["phone:5:22", "phone:26:38"],
        "write to jo (at) example dot com": ["email:9:32"],
        "mail jane (at) example.com": ["email:5:26"],
        "mail jane at example.com now": ["email:5:24"],
        "write to jane [at] example.com. Thanks": ["email:9:30"],
        f"mail jo (at) example dot {'a' * 60} dot com": ["email:5:93"],
        "he looked at this. Of course, from at and. Of": [],
        "version 1.2.3 of 2024-01-15": [],
        "": [],
    }
    found = pii.find(_rows(spark, list(cases))).collect()
    for row in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.spans] == cases[row.text]
    clean = [r.text for r in pii.redact(_rows(spark, ["to a@b.co.", None])).orderBy("doc_id").collect()]
    assert clean == ["to [EMAIL].", "to [EMAIL].", None]


def test_chat_windows_round_trip(spark):
    rng = random.Random(2)
    parts = ["<", "\\", "|", "s>", "/s>", "[", "INST]", "</SYS>>", "<|end|>", "a"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(8))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    # A made-up conversation far over the budget, one with NULLs, one with a single turn.
    rows = [(1, 0, "system", "be kind")]
    rows += [(1, t, ("assistant", "user")[t % 2], f"turn {t} </s> " + "word " * (t % 40)) for t in range(1, 60)]
    rows += [(2, None, None, None), (2, 1, "assistant", "hi"), (3, 0, "assistant", "only")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), VOCABULARY, 120, 40)
    table = windows.toPandas()
    assert (table[table.conv_id == 1].window.diff().dropna() == 1).all() and len(table) > 12
    assert table.n_tokens.max() <= 120 and table[table.conv_id == 1].text.str.contains("be kind").all()
    masked = [chat.unescape(r.text[s["start"] : s["end"]]) for r in table[table.conv_id == 1].itertuples() for s in r.loss_spans]
    assert masked == [text for conv, _, role, text in rows if conv == 1 and role == "assistant"]
    assert {r.conv_id: r.n_turns for r in chat.read_back(windows).collect()} == {1: 60, 2: 2, 3: 1}


def test_page_blocks_on_held_out_pages(spark):
    model = main_text.trained()
    pages = main_text.labelled_pages(100, seed=123)
    right = [a == b for html, labels in pages for a, b in zip(model.label(main_text.leaf_blocks(html)), labels)]
    assert np.mean(right) > 0.97
    # Pages made up for the test.
    html = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><footer>&copy; me</footer>"
    cut = "<article><p>Open <b>end"
    got = main_text.extract(_rows(spark, [html, None, "", cut]), html="text", text="main").orderBy("doc_id").collect()
    assert [r.main for r in got] == ["A & B\nOne two three\nFour"] * 2 + ["", "", "Open end"]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Some prose.\nReleased under the MIT License.\nMore prose here.", ["MIT"]),
        (licenses.TEMPLATES["ISC"][1] + "\n\nlicensed under cc-by-nc 4.0", ["ISC", "CC-BY-NC-4.0"]),
        ("We wrote this small tool over many evenings, and it is Released under the MIT License, so use it as you like at home or at work.", ["MIT"]),
        (" ".join(f"word{i}" for i in range(300)) + "\n\n" + licenses.TEMPLATES["BSD"][1].replace("Redistributions", "\n\nRedistributions") + "\n\nMore prose.", ["BSD"]),
        ("The license to print money was never granted.", []),
        ("", []),
    ],
)
def test_licenses(text, names):
    found = licenses.Scanner(licenses.TEMPLATES, 0.7).scan(text)
    assert [m["license"] for m in found] == names and all(0.7 <= m["dice"] <= 1 for m in found)


def test_repeated_notices_and_licence_versions():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.7)
    assert len(scanner.scan("all rights reserved " * 20_000)) == 20_000
    for name, wordings in licenses.TEMPLATES.items():
        for wording in wordings:
            assert [m["license"] for m in scanner.scan(f"Some words come first.\n{wording}\nOthers follow.")] == [name]


def test_packing_search_goes_on_beyond_the_emptiest_sequence():
    rng = random.Random(1)
    lengths = [rng.randint(600, 1100) for _ in range(4096)]
    first = packing.best_fit(lengths, 2048)
    bins = packing.empty_bins(first, lengths, 2048)
    assert sorted(i for items in bins for i in items) == list(range(4096))
    assert max(sum(lengths[i] for i in items) for items in bins) <= 2048
    assert len(bins) <= len(first) - 25


def test_odd_text_with_its_own_language_is_no_reference(spark):
    words = "the of and to in a is that it for house river stone bread water green small walks".split()
    rng = random.Random(3)
    prose = [(" ".join(rng.choice(words) for _ in range(200)) + ".", "en") for _ in range(12)]
    # Made up for the test: a text of symbols and digits that is labelled as a language of its own.
    junk = " ".join(f"{rng.randrange(10**6)}#%{i}" for i in range(200))
    df = spark.createDataFrame(prose + [(junk, "xx")] * 12, "text string, lang string")
    verdicts = {row.lang: row.kept for row in quality.judge(df, quality.learn_references(df)).collect()}
    assert verdicts == {"en": True, "xx": False}
