"""WARC bundles by round trip, line dedup and toxicity on texts the tests make up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxframe.llm import line_dedup, toxicity, warc_bundles


def test_archives_round_trip(spark):
    big = "<p>" + "é word " * 60
    pages = [(3, "http://a/3", big), (1, "http://a/1 x\n", big), (2, None, None), (4, "u", ""), (5, "u", "tiny"),
             (6, "u", "tiny"), (None, "u", big), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 40), (1, "http://a/1 x\n", big)]
    pages += [(100 + i, f"u{i}", random.Random(i).randbytes(600).hex()) for i in range(50)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    index = warc_bundles.write_archives(df.repartition(3))
    got = warc_bundles.read_archives(index).collect()
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == big and page_id != 1
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                     1 if revisit else None))
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    for row in index.where(F.col("record_id").isin("urn:x-page:7", "urn:x-page:120")).collect():
        head, length, payload = warc_bundles.read_record(row)
        html = {p[0]: p[2] for p in pages}[int(row.record_id.rpartition(":")[2])]
        assert payload.decode() == html and length == len(payload)
    assert warc_bundles.read_archives(warc_bundles.write_archives(df.limit(0))).count() == 0


def test_a_frame_is_readable_on_its_own(tmp_path):
    writer = warc_bundles.ArchiveWriter(tmp_path.as_uri(), frame_bytes=500)
    rows = [r for i in range(20) for r in writer.add(f"urn:{i}", bytes([65 + i]) * 120)] + list(writer.close())
    frames = list(warc_bundles.read_frames(writer.uri))
    assert len(frames) == 4 and len(rows) == 20
    assert all(frames[r[2]][r[5]:r[5] + r[6]] == bytes([65 + i]) * 120 for i, r in enumerate(rows))


def line(rng):
    return " ".join(rng.choice("red blue green stone river cloud tree house".split()) + str(rng.randrange(999))
                    for _ in range(6))


def test_common_blocks_leave_the_later_document(spark):
    rng = random.Random(1)
    shared, menu = [line(rng) for _ in range(4)], "home about contact"
    own = [[line(rng) for _ in range(5)] for _ in range(40)]
    docs = {0: own[0] + shared + [menu], 1: own[1][:2] + shared + own[1][2:], 2: own[0] + shared + [menu],
            3: own[3] + [shared[2]], 4: [shared[1], shared[0]] + own[4]}
    docs |= {i: [*own[i], menu] for i in range(10, 40)}
    near = [line(rng) for _ in range(8)]
    docs |= {i: near[:i % 8] + [f"changed {i}"] + near[i % 8 + 1:] for i in range(50, 80)}
    rows = [(i, "\n".join(t), "clash") for i, t in docs.items()] + [(90, None, None), (91, "", None), (None, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, h string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_blocks(df).collect()}
    assert len(got) == len(rows)
    assert got[0].n_deleted == 0 and got[0].kept_text == "\n".join(docs[0])
    assert got[1].kept_text.split("\n") == own[1] and got[1].partners == [0]
    assert got[2].kept_text == "" and got[2].partners == [0] and got[2].n_deleted == 10
    assert got[3].kept_text.split("\n") == own[3]
    assert got[4].n_deleted == 1            # crossed lines: only one of them keeps the order
    assert all(got[i].n_deleted == 0 for i in range(10, 40))      # a stock line brings nobody together
    assert all(got[i].n_deleted >= 6 for i in range(51, 80) if i % 8 != 50 % 8)
    assert (got[90].kept_text, got[90].n_lines, got[91].kept_text, got[None].kept_text) == (None, 0, "", "x")
    assert line_dedup.drop_repeated_blocks(df.limit(0)).count() == 0


def test_long_passages_go_however_many_documents_hold_them(spark):
    rng = random.Random(4)
    long, halves = " ".join(line(rng) for _ in range(8)), ["first half " + "of a rule " * 5, "second half " + "of a rule " * 5]
    own = [[line(rng) for _ in range(4)] for _ in range(60)]
    docs = [own[i][:2] + ([long] if i < 30 else halves) + own[i][2:] for i in range(60)]
    df = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    for r in line_dedup.drop_repeated_blocks(df).collect():
        assert r.kept_text.split("\n") == (docs if r.doc_id in (0, 30) else own)[r.doc_id]


def test_passages_that_a_document_holds_twice_are_found(spark):
    rng = random.Random(5)
    block = [line(rng) for _ in range(5)]
    own = [[line(rng) for _ in range(4)] for _ in range(6)]
    docs = [own[0] + block, block + own[1] + block, own[2] + block,                 # twice in the later one
            [block[2], *own[3], *block], [own[4][0], *block, own[4][1]]]            # a line once more further up
    df = spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text.split("\n") for r in line_dedup.drop_repeated_blocks(df).collect()}
    assert (got[0], got[1], got[2], got[4]) == (docs[0], own[1], own[2], own[4][:2])
    assert got[3] == [block[2], *own[3]]


def test_alignment_keeps_order_and_matches_equal_lines():
    rng = random.Random(6)
    for _ in range(2000):
        ours, theirs = ({k: rng.randrange(6) for k in range(20) if rng.random() < 0.8} for _ in range(2))
        found = sorted(line_dedup.align(ours, theirs).items())
        assert all(ours[x] == theirs[y] for x, y in found)
        assert all(a[1] < b[1] for a, b in zip(found, found[1:]))
        assert found or not set(ours.values()) & set(theirs.values())
    twice = [1, 2, 3]
    assert line_dedup.align(dict(enumerate(twice)), dict(enumerate([*twice, 9, *twice]))) == {0: 0, 1: 1, 2: 2}


def distance(a, b):
    """Letters added, left out or replaced, and neighbours swapped."""
    row, last = list(range(len(b) + 1)), None
    for i, x in enumerate(a, 1):
        row, last, before = [i], row, last
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            if i > 1 and j > 1 and a[i - 2] == y and x == b[j - 2]:
                row[-1] = min(row[-1], before[j - 2] + 1)
    return row[-1]


def test_automaton_accepts_exactly_the_words_one_edit_away():
    terms = [toxicity.Term("abcab"), toxicity.Term("abcde"), toxicity.Term("bad"), toxicity.Term("ccca", True)]
    automaton = toxicity.Automaton(terms)
    rng = random.Random(2)
    words = {"".join(rng.choice("abcdez") for _ in range(rng.randint(1, 8))) for _ in range(3000)}
    words |= {t.text[:i] + c + t.text[i + k:] for t in terms for i in range(6) for c in ("", "a", "e", "z") for k in (0, 1)}
    words |= {t.text[:i] + t.text[i:i + 2][::-1] + t.text[i + 2:] for t in terms for i in range(5)}
    classes = automaton.letter_classes()
    for word in words - {""}:
        start, term, edits = automaton.find(classes[np.frombuffer(f" {word} ".encode("utf-32-le"), np.uint32)])
        near = min((distance(word, t.text) for t in terms if not t.is_stem and distance(word, t.text) <= t.edits),
                   default=None)
        stem = word.startswith("ccca")
        assert (len(start) > 0) == (stem or near is not None), word
        if near is not None and not stem:
            assert edits[0] == near, word


# The insults and texts below are invented for the test.
def test_scores_tell_abuse_from_quotation(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = line(rng) + ". " + line(rng)
        kind = i % 4
        if kind == 1:
            text += f" you are a {'gronkel' if i % 8 == 1 else 'grnkel'} and a blarf, " + line(rng)
        if kind == 2:
            text += f' the speaker said "gronkel" and the word blarf in the report {line(rng)}'
        rows.append((i, text, int(kind == 1)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # The lexicon comes from rows without quotations, the weights from all.
    terms = toxicity.learn_lexicon(df.where("doc_id < 300 and doc_id % 4 != 2").select("text", F.col("toxic").alias("label")))
    assert any(t.text.startswith("gron") for t in terms)
    seen = df.where("doc_id < 300").collect()
    finds = toxicity.count_finds([r.text for r in seen], toxicity.Automaton(terms))
    weights = toxicity.fit_weights(np.array([f.features() for f in finds]), np.array([r.toxic for r in seen]))
    model = toxicity.Model(tuple(terms), tuple(weights.tolist()))
    scored = toxicity.with_toxicity(df.unionByName(spark.createDataFrame([(-1, None, None), (-2, "", None)], df.schema)),
                                    model, ["doc_id", "toxic"]).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id >= 300]
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in held) >= 0.95 * len(held)
    assert all(r.score < 0.3 for r in scored if r.doc_id < 0)
    empty = toxicity.learn(df.limit(0))
    assert toxicity.with_toxicity(df, empty, ["doc_id"]).agg(F.max("score")).first()[0] == pytest.approx(0, abs=1e-9)


# The insults are invented for the test.
def test_inflected_terms_may_be_misspelled_and_short_ones_are_learned(spark):
    rng = random.Random(7)
    forms = ["gronkel", "gronkels", "gronkelish"]
    rows = [(f"{line(rng)} {forms[i % 3]} zub" if i % 2 else line(rng), i % 2) for i in range(120)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    texts = ["a gornkel", "a grnkel", "a gronkelhood", "zub", "zubb", "river"]
    finds = toxicity.count_finds(texts, toxicity.Automaton(terms))
    assert [(f.exact, f.misspelled) for f in finds] == [(0, 1), (0, 1), (1, 0), (1, 0), (0, 0), (0, 0)]


# The terms are invented for the test.
def test_terms_of_any_script_are_learned_and_found(spark):
    rng = random.Random(8)
    prose = lambda: "".join(chr(rng.randrange(0x5000, 0x9000)) for _ in range(20))
    rows = [(f"{prose()}笨瓜{prose()}" if i % 2 else prose(), i % 2) for i in range(80)]
    rows += [(f"{line(rng)} 고롱켈루 {line(rng)}" if i % 2 else line(rng), i % 2) for i in range(80)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    finds = toxicity.count_finds([prose() + "笨瓜" + prose(), "a 고롱켈루 b", prose(), line(rng)], toxicity.Automaton(terms))
    assert [f.exact for f in finds] == [1, 1, 0, 0]


def test_all_telling_words_are_learned_however_many(spark):
    # 2,500 invented terms, each in three toxic texts.
    words = ["q" + "".join("bcdfghjklm"[int(d)] for d in f"{k:04d}") for k in range(2500)]
    rows = [(" ".join(words[k::60]) + f" {copy}", 1) for k in range(60) for copy in range(3)] + [("river", 0)] * 9
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert all(any(w == t.text or t.is_stem and w.startswith(t.text) for t in terms) for w in words)


def test_forms_of_clean_texts_are_picked_before_any_shuffle(spark, monkeypatch):
    # Invented words; null and repeated texts teach nothing more.
    rows = [(f"you blarg {w}", 1) for w in ("one", "two", "three", "four")] + [(f"a kind word {i}", 0) for i in range(40)]
    df, plans = spark.createDataFrame(rows + rows[:3] + [(None, 1), ("", 0)], "text string, label int"), []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda d: plans.append(d._jdf.queryExecution().sparkPlan().toString()) or collect(d))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        terms = toxicity.learn_lexicon(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "blarg" in {t.text for t in terms}
    joins = [line for plan in plans for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    # Repeated texts are looked for once, not again by each step that counts.
    assert not any("keys=[text#" in plan for plan in plans)
