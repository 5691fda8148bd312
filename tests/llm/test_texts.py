"""Rules, classifier, personal data, chat formatting and tokenizer."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from monthwise.llm.byte_bpe import PATTERN, Vocabulary, decode, encode
from monthwise.llm.chat_format import conversation_digests, format_conversations, unescape
from monthwise.llm import personal_data
from monthwise.llm.personal_data import WINDOW, _examples, find_personal_data, masked_text, pattern_spans, tagged_spans, train
from monthwise.llm.quality_classifier import fit_scorer, score_quality
from monthwise.llm.quality_rules import keep_good, with_measures
from tests.conftest import data_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_measures_equal_a_plain_count(corpus):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in with_measures(corpus).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row.measures[n] for n in names) == expected, row.doc_id


def test_rules_keep_columns_and_drop_short_and_repetitive_texts(corpus, nothing):
    kept = keep_good(corpus.withColumn("measures", F.lit("own")))
    assert kept.columns == [*corpus.columns, "measures"]
    texts = [r.text for r in kept.collect()]
    assert texts and all(t and len(t.split()) >= 10 and not t.startswith("x x") for t in texts)
    assert keep_good(nothing).collect() == []


def test_classifier_agrees_with_held_out_labels(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_scorer(docs)).withColumn("kept", F.col("quality") >= 0.5)
    pairs = scored.select("doc_id", "kept").join(labels, "doc_id").collect()
    good, bad = ([p.kept for p in pairs if p.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.3


def test_classifier_takes_odd_and_no_rows(corpus, nothing):
    weights = fit_scorer(corpus)
    assert score_quality(corpus, weights).where("quality between 0 and 1").count() == corpus.count()
    assert score_quality(nothing, fit_scorer(nothing)).collect() == []


# Made-up personal data, some of it broken on purpose.
PRIVATE = [
    "write to a.b@c.example.org now, or x@y",
    "host 10.0.255.1 and 300.1.1.1 and 1.2.3",
    "card 4111 1111 1111 1111 but not 4111 1111 1111 1112",
    "call +1 (555) 010-9999 or +12",
    "a@b.c@d.e.f 0001.2.3.4.5.6 " + "7" * 5000,
    None,
    "",
]


def test_patterns_find_valid_data_only():
    assert [[(t[a:b], k) for a, b, k in pattern_spans(t)] for t in PRIVATE[:4]] == [
        [("a.b@c.example.org", 0)],
        [("10.0.255.1", 1)],
        [("4111 1111 1111 1111", 2)],
        [("+1 (555) 010-9999", 3)],
    ]
    assert [k for *_, k in pattern_spans(PRIVATE[4])] == [0, 1]


def test_other_languages_are_not_held_to_known_stop_words(spark):
    russian = " ".join(["Мы", "долго", "шли", "через", "лес", "и", "говорили", "о", "новой", "книге", "вечером"])
    polish = " ".join(["Szliśmy", "długo", "przez", "ciemny", "las", "oraz", "mówiliśmy", "o", "nowej", "książce", "wieczorem"] * 1 + [f"słowo{i}" for i in range(40)])
    symbols = " ".join("#%&|*$" for _ in range(40))
    nonsense = " ".join(f"qx{i}z" for i in range(60))
    rows = [(1, russian, None), (2, russian, "ru"), (3, polish, "pl"), (4, symbols, None), (5, symbols, "ru"), (6, nonsense, None), (7, nonsense, "en-GB")]
    kept = keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3}


# Made-up personal data in forms that no pattern knows and training doesn't make.
IRREGULAR = [
    ("call 555-010-9999 today", "555-010-9999"),
    ("send to kim99 @ example . com soon", "kim99 @ example . com"),
    ("ping 192, 168, 10, 44 and wait", "192, 168, 10, 44"),
    ("found at 172 .16 .31 .9 there", "172 .16 .31 .9"),
    ("card: 4111:1111:1111:1111 is mine", "4111:1111:1111:1111"),
    ("paid with 4111 /1111 /1111 /1111 on it", "4111 /1111 /1111 /1111"),
]
CLEAN = ["On 12.03.2021 at 10:30 we paid 1,234,567.89 for 3 of them.", "See section 4.2.1 of version 2.0.17, pages 12-19.", "In 1999-2005 some 12,345,678 people came.", "A dot is small."]


def test_tagger_learns_spans_and_masks(spark, nothing):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    tagger = train(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1").select("text").mapInArrow(_examples, "window binary, labels binary").collect()
    windows, labels = (np.frombuffer(b"".join(r[i] for r in held_out), np.uint8).reshape(-1, WINDOW) for i in (0, 1))
    path, _ = tagger.decode(windows)
    assert (path[labels > 0] == labels[labels > 0]).mean() > 0.9
    assert (path[labels == 0] > 0).mean() < 0.01
    added = find_personal_data(spark.createDataFrame(IRREGULAR, "text string, part string"), tagger)
    hits = [any(r.text[s.start : s.end] == r.part for s in r.spans) for r in added.collect()]
    assert sum(hits) > len(hits) / 2
    plain = find_personal_data(spark.createDataFrame([(t,) for t in CLEAN], "text string"), tagger)
    assert plain.where("size(spans) > 0").count() == 0
    real = find_personal_data(docs.where("doc_id % 2 = 1").select("text"), tagger)
    assert real.where("size(spans) > size(pattern_spans)").count() <= 0.01 * real.count()
    odd = spark.createDataFrame([(t, 1) for t in PRIVATE], "text string, spans int")
    found = find_personal_data(odd, tagger).withColumn("masked", masked_text()).collect()
    assert found[0].masked == "write to [email] now, or x@y" and found[5].masked is None and found[6].masked == ""
    assert all(set(r.pattern_spans) <= set(r.spans) for r in found)
    assert find_personal_data(nothing, train(nothing)).collect() == []


def test_conversations_survive_formatting(spark):
    # Made-up turns that imitate the template's control strings.
    said = ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST][TEXT]", "é\n", "", None]
    rows = [(c, t, r, s) for c in (1, 2) for t, s in enumerate(said) for r in ("user", "assistant", "sys[TEXT]", None)]
    rows += [(3, None, "assistant", "x"), (3, 0, "user", "y"), (3, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conversation in (1, 2, 3):
        own = sorted((x for x in rows if x[0] == conversation), key=lambda x: (x[1] is not None, x[1] or 0, x[2] is not None, x[2] or "", x[3] or ""))
        told = "".join(f"{r or ''}\n{s or ''}\n" for _, _, r, s in own)
        learned = "".join(s or "" for _, _, r, s in own if r == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(told.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    apart = spark.createDataFrame([(None, 0, "assistant", "x")], turns.schema)
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in conversation_digests(apart).collect()] == [(None, 1, 1)]
    assert unescape("[\\INST] \\n") == "[INST] \\n"
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = Vocabulary(file.read()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library_and_decode_back(spark, corpus, nothing, reference):
    more = spark.createDataFrame([(-900 - i, t) for i, t in enumerate(["aaaaaaa aaa", "<|endoftext|>", "'re  \n\n x 12", "é​\x1c\x85", "z" * 3000])], "doc_id long, text string")
    rows = decode(encode(corpus.select("doc_id", "text").union(more).withColumn("decoded", F.lit(1)), RANKS), RANKS).collect()
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or ""), row.doc_id
        assert bytes(row.decoded) == (row.text or "").encode()
    assert decode(encode(nothing, RANKS), RANKS).collect() == []


class _MarkedParts:
    """Stands in for a trained tagger: all that lies between bars is an e-mail address."""

    def decode(self, windows):
        marked = (windows != ord("|")) & (windows != ord(" ")) & (windows != 0)
        return marked.astype(np.int8), marked.astype(np.float32)


def test_tagged_spans_are_those_of_reading_every_window(monkeypatch):
    # Made-up addresses, without digits, @ signs or "dot", some of them across several windows.
    texts = ["| " * 40 + "ann(at)example.com " + "| " * 40, "x" * 200 + ".at.example " + "plain words " * 30, "", "at", "é" * 90 + "(at)" + "b" * 90 + ".org", "a 1" + "9" * 150]

    def counted():
        spans = tagged_spans(texts, _MarkedParts(), 0.5)
        return [personal_data._merged(t, [], s) for t, s in zip(texts, spans)]

    found = counted()
    assert found[0] == [(80, 98, 0)] and found[1] == [(0, 211, 0)] and found[4] == [(90, 188, 0)]
    monkeypatch.setattr(personal_data, "_needed", lambda text, code: np.arange(len(text)))
    assert counted() == found
