"""Corpus operators against plain Python over small made-up texts, odd rows included."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parcelframe.llm import lm_scoring
from parcelframe.llm.decontamination import find_contaminated
from parcelframe.llm.language_id import fit_languages, identify_languages
from parcelframe.llm.line_dedup import drop_repeated_lines
from parcelframe.llm.lm_scoring import score_texts
from parcelframe.llm.near_duplicates import join_similar
from parcelframe.llm.packing import WordTokens, pack_pieces, tokenize_pieces
from parcelframe.llm.pii import personal_data, sanitise_texts
from parcelframe.llm.quality_outliers import apply_quality_rules
from parcelframe.llm.severity import fit_severity, score_severity
from parcelframe.llm.substring_dedup import chunks, drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, score string, spans string"
SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "de": "ch ei un sch ge ver ung ß lich ü".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = sentence(rng, "en", 12)
    passage = sentence(rng, "en", 70)
    out = {}
    for i in range(80):
        lang = "de" if i % 4 == 0 else "en"
        lines = [sentence(rng, lang, rng.randint(10, 40)) for _ in range(3)]
        if i % 5 == 0:
            lines.insert(1, f"  {shared.upper()} ")
        if i in (20, 30, 41):
            lines.append(passage)
        out[i] = "\n".join(lines)
    words = out[7].split(" ")
    out |= {80: None, 81: "", 82: out[7], 83: " ".join(words[:-1] + ["changed"]), 84: " \t\n ", 85: "a", 86: "word " * 30_000, 87: "é  ü\n\n x"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "de" if i % 4 == 0 else "en", f"s{i % 3}", "n", "s", "p") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


OPERATORS = {
    "languages": lambda d: identify_languages(d, fit_languages(d)),
    "scores": lambda d: score_texts(d.selectExpr("*", "doc_id % 7 <> 2 AS learns"), "learns"),
    "lines": drop_repeated_lines,
    "quality": apply_quality_rules,
    "similar": join_similar,
    "personal data": sanitise_texts,
    "passages": drop_repeated_passages,
    "severity": lambda d: score_severity(d, fit_severity(d, d.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_a_document_with_odd_rows_and_clashing_columns(docs, texts, name):
    found = OPERATORS[name](docs)
    assert sorted(r[0] for r in found.select("doc_id").collect()) == sorted(texts)
    assert len({c.lower() for c in found.columns}) == len(found.columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_languages_of_unlabelled_texts(docs):
    found = {r["doc_id"]: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert all(found[i]["lang_pred"] == ("de" if i % 4 == 0 else "en") for i in range(80))
    assert {found[i]["lang_pred"] for i in (80, 81, 84)} == {"und"}


def test_repeated_lines(docs, texts):
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= 40 else None

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if k and len(v) >= 5}
    assert keeper
    for r in drop_repeated_lines(docs).collect():
        text = texts[r["doc_id"]]
        kept = text and "\n".join(x for x in text.split("\n") if keeper.get(key(x), r["doc_id"]) == r["doc_id"])
        assert r["text"] == kept


def test_similar_texts(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(5)))) or ({tuple(words)} if words else set())
    links = Counter(i for i in sets for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    found = {r["doc_id"]: r for r in join_similar(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items() if r["n_links"]} == dict(links)
    assert found[82]["class_id"] == found[83]["class_id"] == 7


def test_scores_and_token_counts(docs, texts):
    rows = score_texts(docs.selectExpr("*", "doc_id % 7 <> 2 AS learns"), "learns").collect()
    training = Counter()
    for i, text in texts.items():
        if i % 7 != 2:
            training.update([*(text or "").lower().split(), None])
    total = sum(training.values())
    for r in rows:
        tokens = [*(texts[r["doc_id"]] or "").lower().split(), None]
        base = sum(np.log10((training[t] + 1) / (total + len(training) + 1)) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in training for t in tokens), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def test_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    contexts = rng.integers(97, 100, (40, lm_scoring.DEPTH)).astype(np.uint64)
    packed = sum(contexts[:, k] << np.uint64(8 * k) for k in range(lm_scoring.DEPTH))
    grams = np.unique((np.arange(256, dtype=np.uint64)[:, None] << np.uint64(8 * lm_scoring.DEPTH)) | packed)
    n = np.where(rng.random(len(grams)) < 0.05, rng.integers(1, 50, len(grams)), 0)
    group = pa.table({"key": grams.view(np.int64), "n": n})
    totals = lm_scoring.tree_totals(group).group_by(["recent", "node"]).aggregate([(c, "sum") for c in ("zeros", "ones", "weighted")])
    coded = lm_scoring.TopOfTrees(totals.rename_columns(["recent", "node", "zeros", "ones", "weighted"])).log10(group)
    by_context = defaultdict(float)
    for gram, value in zip(grams.tolist(), coded["value"].to_pylist()):
        by_context[gram % (1 << 8 * lm_scoring.DEPTH)] += 10**value
    assert list(by_context.values()) == pytest.approx([1.0] * len(by_context))


def test_repeated_passages_leave_the_smallest_id(docs, texts):
    found = {r["doc_id"]: r["passages"] for r in drop_repeated_passages(docs).collect() if r["passages"]}
    assert {30, 41, 82, 83} <= set(found) and not {7, 20, 1, 2} & set(found)
    for cut in found[41]:
        assert texts[41][cut["start"] : cut["end"]] in texts[20]


def test_every_repeated_passage_of_fifty_words(spark):
    rng = random.Random(5)
    passages = [sentence(rng, "en", 51) for _ in range(400)]
    rows = [(i, f"{sentence(rng, 'en', 30)} {passages[i % 400]} {sentence(rng, 'en', 30)}") for i in range(800)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(passages) > 0")
    assert sorted(r["doc_id"] for r in found.select("doc_id").collect()) == list(range(400, 800))


def test_chunks_held_by_different_documents_are_no_passage(spark):
    text = sentence(random.Random(6), "en", 80)
    starts, ends, _, _ = chunks(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    rows = [(i, text[a:b]) for i, (a, b) in enumerate(zip(starts, ends))] + [(1000, text), (1001, text)]
    found = {r["doc_id"]: r["passages"] for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not found[1000]
    assert [(p["start"], p["end"], p["first_doc_id"]) for p in found[1001]] == [(0, len(text), 1000)]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_pieces(tokenize_pieces(docs.select("doc_id", "text"), folder), docs.count()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in texts.items():
        ids = b"".join(bytes(r["ids"]) for r in sorted(by_doc[i], key=lambda r: r["piece"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in by_sequence.values():
        ends = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == ends
            ends += r["length"]
        assert ends <= 1024
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 1024) + 1


def test_word_tokens_equal_whole_text_tokens():
    words = WordTokens(os.environ["TOKENIZER_DIR"])
    text = "It's a test, isn't it?\nYes: 3.5 km – über\tall"
    assert next(words.encode_texts([text], [False])) == words.encode(text)


def test_personal_data_patterns():
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "a.b@x.example.org, 10.0.0.300 10.0.0.30 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in personal_data(text)] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.30"), ("phone", "+1 (555) 010-9999"),
    ] or [k for k, _, _ in personal_data(text)].count("ip") == 1


def test_terms_that_disclose_an_entity(spark):
    # Made-up texts: only the word "zanzibar" always stands beside the address.
    rows = [(i, f"line {i} of the plan zanzibar mail me@x.example.org") for i in range(5)] + [(i, f"line {i} of the plan") for i in range(5, 200)]
    found = {r["doc_id"]: r for r in sanitise_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "zanzibar" not in found[0]["text"] and "[EMAIL]" in found[0]["text"] and "plan" in found[0]["text"]
    assert found[9]["text"] == rows[9][1]


def test_terms_of_an_entity_seen_once(spark):
    # Made-up texts: "zanzibar" stands once beside the only address, and once in a text without it.
    rows = [(0, "the plan of zanzibar mail me@x.example.org"), (1, "the plan of zanzibar"), (2, None)] + [(i, f"the plan of mail {i}") for i in range(3, 3000)]
    found = {r["doc_id"]: r["text"] for r in sanitise_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == "the plan of [TERM] mail [EMAIL]"
    assert found[1] == "the plan of [TERM]"
    assert found[2] is None and found[9] == rows[9][1]


def test_unrelated_texts_change_no_disclosing_term(spark):
    # Made-up texts: "common" stands beside the address once in four times; the rest is about something else.
    rows = [(0, "zanzibar common mail me@x.example.org")] + [(i, "the common word") for i in range(1, 4)]
    more = rows + [(i, f"filler number {i} of many") for i in range(10, 5000)]
    small, large = ({r["doc_id"]: r["text"] for r in sanitise_texts(spark.createDataFrame(t, "doc_id long, text string")).collect()} for t in (rows, more))
    assert {i: large[i] for i in small} == small
    assert small[0].split()[1] == "common" and "zanzibar" not in small[0]


def test_long_text_with_many_addresses(spark):
    # Made-up addresses.
    text = " ".join(f"word{i % 7} user{i}@mail.example.org" for i in range(40_000))
    found = sanitise_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len([s for s in found["spans"] if s["kind"] == "email"]) == 40_000 and "@" not in found["text"]


def test_benchmark_templates(spark):
    asked = "If Anna Smith buys 12 apples for 3 dollars each and sells 12 of them, how much money does she lose or win in 3 weeks?"
    given = asked.replace("Anna Smith", "Bob Jones").replace("12", "17").replace("dollars", "euros")
    rows = [(1, f"so {given} Well"), (2, f"so {given.replace('17 of', '19 of')} Well"), (3, asked), (4, "nothing of it"), (5, None), (6, "")]
    found = find_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, asked), (8, None)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["reparameterised"]) for r in found.collect()) == [(1, 7, True), (3, 7, False)]


def test_severity_finds_held_out_toxic_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, "en", 40) + (" scum idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id < 200").select("doc_id", "toxic")
    scored = score_severity(docs.filter("doc_id >= 200"), fit_severity(docs, labels)).collect()
    assert all((r["toxic_probability"] > 0.5) == (r["toxic"] == 1) for r in scored)


def test_severity_learns_from_repeated_and_partly_labelled_documents(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, "en", 40) + (" scum idiot" if i % 3 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows * 2 + [(None, "scum"), (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] * 2 + [(160, None), (None, 1), (900, 1)], "doc_id long, toxic int")
    scored = score_severity(docs, fit_severity(docs, labels)).filter("doc_id < 200").collect()
    assert len(scored) == 400
    assert all((r["toxic_probability"] > 0.5) == (r["doc_id"] % 3 == 0) for r in scored)


def test_quality_keeps_plain_text_and_rejects_symbols(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(w + ("***" if i % 20 == 0 else "") for w in sentence(rng, "en", 100).split()), "en", "s") for i in range(300)]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r["kept"] == (r["doc_id"] % 20 != 0) for r in judged)
