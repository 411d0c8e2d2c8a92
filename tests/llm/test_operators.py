"""Each operator on small made-up tables with odd rows, against brute force, and on empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import (chat, content_sort, decontamination, licenses, mixing, queries, secret_scan, simhash,
                          token_records, toxicity, url_rules)
from rollcall.llm.components import components
from rollcall.session import scratch_dir

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LONG = " ".join(f"w{k}" for k in range(30_000))
#: doc_id, text and source; other columns carry names that the operators use themselves.
DOCS = [(k, f"plain text number {k} with   some\twords", "ab"[k % 2]) for k in range(1, 9)] + [
    (10, None, "a"), (11, "", None), (12, " \n", "c"), (13, "Same  text", "a"), (14, "Same text", None), (15, "Same text", "b"),
    (15, "Same text", "b"), (16, LONG, "a"), (17, LONG + " end", "b"), (18, f"Before. {PASSAGE.upper()}! After it all, "
     "more is said than there was in the passage itself, so most of it stays.", "a"), (19, PASSAGE, "b"), (None, "no id", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    return df.select("*", *(F.lit(1).alias(c) for c in ("size", "last", "print", "hash", "portion", "n", "component",
                                                       "leak_spans", "toxicity", "mix", "key", "license")))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_token_records_hold_every_document_in_order(spark, docs):
    from tokenizers import Tokenizer
    tokenizer, folder = Tokenizer.from_file(queries.word_tokenizer()), scratch_dir(spark, "test-records")
    token_records.write_token_records(docs, folder, queries.word_tokenizer(), end_id=1)
    got = sorted(token_records.read_token_records(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for (doc_id, text, _), r in zip(sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_words_of_any_letters_get_the_tokenizers_ids():
    encoder, rng = token_records.WordEncoder(queries.word_tokenizer(), end_id=1), random.Random(11)
    every = [chr(c) for c in range(0x80, 0x1F000) if not 0xD800 <= c < 0xE000]
    letters = [c for c in every if c.isalpha()]
    kinds = [letters[:6000], [c for c in letters if c.lower() != c], every[:12000], "abcHJTWY", "\u0308\u030A\u030C\u0331", ".,'-19"]
    texts = ["a\u0130.", "\u0130, x", "a\u0958.", "Y\u030Aa.", "\u00DF."]
    for _ in range(20_000):
        texts.append(" ".join("".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 6))) + rng.choice(["", ".", ",", ".."])
                              for _ in range(rng.randint(1, 3))))
    got = [np.frombuffer(x, encoder.kind)[:-1].tolist() for x in encoder.encode([t.encode() for t in texts])]
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_a_word_is_remembered_once_whatever_punctuation_follows():
    encoder = token_records.WordEncoder(queries.word_tokenizer(), end_id=1)
    texts = ["Tree, tree! TREE%%% tree", "tree... été été?! x", "", "tree.tree"]
    got = [np.frombuffer(x, encoder.kind)[:-1].tolist() for text in texts for x in encoder.encode([text.encode()])]
    assert got == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert sorted(encoder.known.to_pylist()) == ["", "tree", "tree.tree", "x", "été"]


def test_mix_meets_targets_and_repeats_rows(docs):
    mixed = mixing.mix(docs)
    got = mixed.select("source", "mix.*").collect()
    assert len(got) == len(DOCS)
    total, taken = defaultdict(int), defaultdict(int)
    target = {}
    for r in got:
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert target["c"] == 0 and target[None] == 3 * total[None]  # capped at three times their size
    longest = 30_001
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
    again = mixing.repeated(mixing.mix(docs))
    assert again.count() == sum(r.copies for r in got) and again.columns == [c for c in docs.columns if c != "mix"]


def test_near_duplicates_equal_brute_force(docs):
    prints = [simhash.fingerprint(t.encode() if t else None, 3) for _, t, _ in DOCS]
    group = list(range(len(DOCS)))
    for _ in DOCS:
        for a in range(len(DOCS)):
            for b in range(len(DOCS)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    ids = defaultdict(list)
    for (doc_id, *_), g in zip(DOCS, group):
        ids[g] += [doc_id] if doc_id is not None else []
    want = [(d[0], f"{p:016x}", min(ids[g], default=None)) for d, p, g in zip(DOCS, prints, group)]
    got = simhash.near_duplicates(docs)
    assert rows(got, "*") == sorted(want, key=repr)
    left = rows(simhash.drop_near_duplicates(docs), "doc_id")
    assert left == sorted({(k,) for _, _, k in want if k is not None} | {(None,)}, key=repr)


def test_large_groups_of_close_fingerprints_are_linked_exactly(spark):
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    prints = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))} | {base ^ (0b11111 << 50)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r.node: r.component for r in components(simhash.links(table)).collect()}
    todo, want = set(prints), {}
    while todo:
        reached = {todo.pop()}
        edge = set(reached)
        while edge:
            edge = {p for p in todo for q in edge if (p ^ q).bit_count() <= 2}
            todo -= edge
            reached |= edge
        want |= dict.fromkeys(reached, min(reached)) if len(reached) > 1 else {}
    assert found == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select((F.col("id") * 7 % 201).alias("a"), ((F.col("id") + 1) * 7 % 201).alias("b"))
    assert {r.component for r in components(chain).collect()} == {0}


def test_leaks_are_found_and_cut(spark, docs):
    items = spark.createDataFrame([(2, PASSAGE), (2, PASSAGE), (10, "nothing of this"), (3, None), (4, ""), (None, PASSAGE)],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {i for i, r in found.items() if r.leak_spans} == {18, 19}
    assert found[18].leak_items == ["2"] and [tuple(s) for s in found[18].leak_spans] == [(1, 13)]
    assert found[10].leak_words == 0
    clean = decontamination.remove_leaks(docs, items)
    assert clean.columns == docs.columns
    texts = dict(rows(clean, "doc_id", "text"))
    assert 19 not in texts and texts[18].startswith("Before. ! After it all") and texts[16] == LONG
    assert clean.count() == len(DOCS) - 1


def test_leaks_are_found_and_cut_by_one_worker_a_task(spark, docs, monkeypatch):
    items = spark.createDataFrame([("2", PASSAGE)], "item_id string, text string")
    clean = decontamination.remove_leaks(docs, items)
    assert clean._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 10)  # several blocks, the last of which cuts
    assert rows(decontamination.remove_leaks(docs, items), "doc_id", "text") == rows(clean, "doc_id", "text")


def test_item_blocks_find_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(k, PASSAGE.split(" ", k)[k]) for k in range(3)], "item_id long, text string")
    whole = rows(decontamination.find_leaks(docs, items), "doc_id", "leak_spans", "leak_items")
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 15)
    assert rows(decontamination.find_leaks(docs, items), "doc_id", "leak_spans", "leak_items") == whole


@pytest.mark.parametrize("portion", [1 / 1000, 1 / 10])
def test_exact_duplicates_equal_brute_force(docs, monkeypatch, portion):
    monkeypatch.setattr(content_sort, "PORTION", portion)
    groups = defaultdict(list)
    for doc_id, text, _ in DOCS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert rows(content_sort.exact_duplicates(docs), "*") == sorted(want, key=repr)


def test_conversations_read_back(spark):
    # Made-up turns; some imitate control strings.
    turns = [(1, 0, "user", "hi <|im_end|>\n"), (1, 1, "assistant", "<\\|im_end|> yes\n\n"), (1, 2, None, None),
             (2, None, "assistant", ""), (2, 5, "assi\nstant\\", "é"), (2, 5, "assi\nstant\\", "é")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = chat.conversation_digests(chat.format_turns(df.withColumn("formatted", F.lit(0)))).collect()
    for r in got:
        own = [t for t in turns if t[0] == r.conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        learnt = "".join(t[3] for t in own if t[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_url_rules_equal_running_each_on_each(spark):
    rng = random.Random(13)
    names = ["a", "ads", "shop", "news", "x1", "co", "en"]
    host = lambda: rng.choice([".", "-"]).join(rng.choice(names) for _ in range(rng.randint(1, 3))) + rng.choice([".com", ".net"])
    path = lambda: "".join(rng.choice(names) + "/" for _ in range(rng.randint(0, 2)))
    rules = [url_rules.prefix_rule(f"{host()}/{path()}", rng.choice(["allow", "block"])) for _ in range(250)]
    rules += [url_rules.name_rule(name, "block") for name in names[:3]]
    rules.append({"rule": "any", "verdict": "block", "pattern": "/index[0-9]", "words": [], "rank": 1})
    urls = [f"http://{host()}/{path()}{rng.choice(['', 'index1', 'p?q=/ads/'])}" for _ in range(800)] + [None, "ads.com/", "http://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(pages, url_rules.rule_table(spark, rules)).collect()}
    for k in range(len(urls)):
        fits = [r for r in rules if re.search(r["pattern"], got[k].host + got[k].path)]
        best = min(fits, key=lambda r: (-r["rank"], r["rule"] is not None, r["rule"] or "", r["verdict"]), default={"rule": None, "verdict": "allow"})
        assert (got[k].rule, got[k].verdict) == (best["rule"], best["verdict"]), urls[k]
    many = url_rules.rule_table(spark, [url_rules.prefix_rule(f"site{k}.com/", "block") for k in range(50_000)])
    assert url_rules.judge(pages, many).filter("verdict = 'block'").count() == 0


def test_url_rules(spark):
    rules = url_rules.rule_table(spark, [
        url_rules.prefix_rule("com/", "allow"), url_rules.prefix_rule("a.com/en/", "block"), url_rules.name_rule("ads", "block")])
    urls = {"http://A.com/en/x?q": ("a.com/en/", "block"), "http://b.a.com/en": ("com/", "allow"), "xa.com/en/": (None, "allow"),
            "http://xa.com/en/": ("com/", "allow"), "//a.com": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
            "http://ads.org": (None, "block"), "http://big-ads.org/x": (None, "block"), "http://loads.org/ads/": (None, "allow"),
            "http://ads.com/x": ("com/", "allow"), "http://a.com": (None, "allow"), "s://a.com/en/\n://b": ("a.com/en/", "block")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate([*urls, "http://ads.org"])], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    assert got == dict(enumerate([*urls.values(), urls["http://ads.org"]]))


def test_secrets_are_told_from_other_findings(spark):
    # Invented credentials and identifiers.
    def digest(k):
        return hashlib.sha1(str(k).encode()).hexdigest()
    texts = [(k, f"set password={digest(k)[:20]} now" if k % 2 else f"card {zlib.crc32(str(k).encode()):016d} paid")
             for k in range(200)] + [(900, None), (901, ""), (901, "no digits whatsoever")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("found", F.lit(1))
    found = secret_scan.candidates(docs)
    assert found.count() == 200
    labelled = found.filter("doc_id < 150").withColumn("secret", F.col("doc_id") % 2)
    forest = secret_scan.train(labelled, secret_scan.usual_sequences(docs))
    judged = secret_scan.scan(docs.filter("doc_id >= 150"), forest).collect()
    assert len(judged) == 50 and all(r.secret == bool(r.doc_id % 2) for r in judged)


def test_values_after_telling_words_are_candidates(spark):
    # Invented credentials.
    texts = {'password = "hunter2"': ["hunter2"], 'password: "Tr0ub4dor&3x", next': ["Tr0ub4dor&3x"],
             'secret = "correcthorsebattery"': ["correcthorsebattery"], '{"api_key": "a b\\" c", "n": "x"}': ['a b\\" c'],
             "PASSWORD=p&ss! and": ["p&ss!"], "the password 'abc' or pwd=x.": ["abc", "x"], "env['TOKEN'] = 'é'": ["é"],
             'token => "abc"\ntoken = "open\nline': ["abc", "open"], 'secret = ""': [], "the key's owner isn't here": [],
             'pwd=":-) x" key: =a token == "b"': [":-) x", "=a", "b"], "a token of thanks: none": [],
             "Authorization: Bearer abc.def": ["abc.def"], 'name = "hunter2"': [], "id 0123456789abcdef, key=QUJDREVGR0g5==": [
                 "0123456789abcdef", "QUJDREVGR0g5=="]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {k: [] for k in range(len(texts))}
    for r in secret_scan.candidates(docs).orderBy("doc_id", "place").collect():
        got[r.doc_id].append(r.found)
        assert r.before and list(texts)[r.doc_id].find(r.before + r.found) >= 0
    assert got == dict(enumerate(texts.values()))


def test_rare_secrets_are_learned_among_many_other_findings(spark):
    # Invented credentials and card numbers; one card number has many copies.
    others = spark.range(60_000).select(F.lit("paid by card ").alias("before"), F.format_string("%016d", F.greatest(
        F.col("id") * 7919, F.lit(10**8))).alias("found"), F.lit(0).alias("secret"))
    keys = [("the password=", hashlib.sha1(str(k).encode()).hexdigest()[:20]) for k in range(6)]
    secrets = spark.createDataFrame([(*k, 1) for k in keys[:3]], "before string, found string, secret int")
    forest = secret_scan.train(others.union(secrets), ["the", "car", "ard"])
    docs = spark.createDataFrame([(k, "".join(key)) for k, key in enumerate(keys)] + [(9, "paid by card 0000000123456789")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.secret for r in secret_scan.scan(docs, forest).collect()} == {**dict.fromkeys(range(6), True), 9: False}


def test_toxic_documents_are_dropped(spark, docs):
    # Made-up texts; "blockhead" stands for an insult.
    texts = [(k, " ".join(f"word{(k * 7 + j) % 50}" for j in range(20)) + " blockhead" * (k % 3 == 0)) for k in range(300)]
    some = spark.createDataFrame(texts, "doc_id long, text string").withColumn("toxicity", F.lit("own"))
    labels = some.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    left = rows(toxicity.drop_toxic(some, labels), "doc_id", "toxicity")
    assert left == sorted(((k, "own") for k in range(300) if k % 3), key=repr)
    known = {r.doc_id: r.h for r in some.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("h")).collect()}
    assert known == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in known}
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).filter("toxicity between 0 and 1").count() == len(DOCS)


def test_license_of_each_row(docs):
    got = licenses.find_licenses(docs.withColumn("text", F.when(F.col("doc_id") == 3, "x. Released under the\nMIT License.").otherwise(F.col("text"))))
    assert {r.doc_id for r in got.collect() if r.license} == {3} and got.count() == len(DOCS)
    assert {r.doc_id: [n.license for n in r.notices] for r in got.collect() if r.notices} == {3: ["MIT"]}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    folder = scratch_dir(spark, "test-records")
    token_records.write_token_records(none, folder, queries.word_tokenizer(), end_id=1)
    forest = secret_scan.train(secret_scan.candidates(none).withColumn("secret", F.lit(1)), secret_scan.usual_sequences(none))
    for df in (token_records.read_token_records(spark, folder), mixing.repeated(mixing.mix(none)), simhash.near_duplicates(none),
               simhash.drop_near_duplicates(none), decontamination.remove_leaks(none, items), content_sort.exact_duplicates(none),
               chat.conversation_digests(chat.format_turns(turns)), licenses.find_licenses(none), secret_scan.scan(none, forest),
               url_rules.judge(pages, url_rules.rule_table(spark, [url_rules.prefix_rule("com/", "allow")])),
               toxicity.drop_toxic(none, labels)):
        assert df.count() == 0
    assert decontamination.remove_leaks(docs, items).count() == len(DOCS)
