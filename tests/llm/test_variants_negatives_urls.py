"""Spelling variants, hard negatives and address rules against plain versions of their rules."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from voxframe.llm import hard_negatives, queries, spelling_variants, url_rules
from voxframe.sources.tables import read_table


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants_by_hand(words, ratio=10):
    forms, near_counts = {}, {}
    for word, n in words.items():
        near = [w for w in words if one_error(w, word)]
        near_counts[word] = len(near)
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= ratio * n else None
    found = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, n, near_counts[word], words.get(forms[word])))
    return found


def made_up_words():
    """Invented words over few letters, so that many are near each other."""
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.choice([1, 2, 6, 7, 8]))): draw.choice([1, 2, 9, 30, 400])
             for _ in range(700)}
    return words | {"aaaaaaa": 5000, "aaaaaaaa": 50000, "x" * 3000: 7, "x" * 2999 + "y": 70, "x" * 3001: 7}


@pytest.mark.parametrize("bucket_words", [1 << 12, 10])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling_variants, "BUCKET_WORDS", bucket_words)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 100)
    words = made_up_words()
    table = spark.createDataFrame([(w, n, "other") for w, n in words.items()], "word string, n long, form string")
    found = spelling_variants.group_variants(table).select("word", "form", "root", "n", "n_near", "form_n")
    assert {tuple(r) for r in found.collect()} == variants_by_hand(words)


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Lettering LETTERING lettering2x Éléphants", 1), (None, 2), ("", 3), ("short", 4), ("Éléphants", 4)]
    runs = spelling_variants.letter_runs(spark.createDataFrame(texts, "text string, word long"))
    counted = spelling_variants.count_words(runs)
    assert {tuple(r) for r in counted.collect()} == {("lettering", 3), ("Éléphants", 2)}


def test_no_words_give_no_variants(spark):
    table = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.group_variants(table).collect() == []


def negatives_by_hand(rows, anchors, window=(50, 95)):
    found = set()
    for anchor in anchors:
        own_label, own = next((label, v) for i, label, v in rows if i == anchor)
        scored = sorted((-sum(int(256 * x // 1) * int(256 * y // 1) for x, y in itertools.zip_longest(own, v, fillvalue=0)),
                         i, label) for i, label, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own_label][:5]:
            fits = [s for s in scored if s[2] != own_label and -window[0] * minus <= -100 * s[0] <= -window[1] * minus]
            found |= {(anchor, positive, k, s[1], -minus, -s[0]) for k, s in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("block_rows", [8192, 37])
def test_negatives_equal_a_comparison_with_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    draw = random.Random(3)
    rows = [(i, draw.choice([0, 0, 0, 1, 2, 9]), [draw.choice([-.5, 0.0, .25, .3, 1.0]) for _ in range(draw.choice([3, 4]))])
            for i in range(300)]
    unusable = [(1000, None, [1.0]), (1005, 0, None), (1010, 0, [float("nan"), 1.0]), (1015, 0, [float("inf")]),
                (1020, 1, [None, 1.0]), (None, 1, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "other") for r in rows + rows[:20] + unusable],
                                  "vec_id long, label int, embedding array<float>, rank string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    plain = [(i, label, [spark_float(x) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, found.collect())) == sorted(negatives_by_hand(plain, range(0, 300, 5)))


def spark_float(x):
    import numpy as np
    return float(np.float32(x))


def test_negatives_of_large_whole_numbers_and_of_nothing(spark):
    schema = "vec_id long, label int, embedding array<double>"
    rows = [(0, 1, [1e5, 1.0]), (1, 1, [1e5, 3.0]), (2, 2, [6e4, 5.0]), (3, 2, [1e5, 1.0])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
    assert set(map(tuple, found.collect())) == negatives_by_hand(rows, [0])
    nothing = hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0)
    assert nothing.collect() == []


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def by_written_rule(url, rules):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = rest[:min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_written_rules_decide_by_the_longest_that_fits(spark):
    urls = ["http://Example.com/en/a?x=/b", "https://www.example.com/en/1#top", "http://a.www.example.com/en/", None, "",
            "notexample.com/en/", "ftp://notexample.com/en/", "http://example.com", "http://example.com?q=://x/y",
            "http://example.org/en/1", "://com/", "http://ÀB.com/x\ny", "http://com/" + "a" * 100_000]
    table = spark.createDataFrame([(u, "old", k) for k, u in enumerate(urls + urls)], "url string, verdict string, id int")
    judged = url_rules.judge_urls(table, RULES)
    assert judged.columns == ["url", "id", "host", "path", "rule", "verdict", "mined_rule"]
    rows = judged.collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = by_written_rule(row["url"], RULES)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")


def test_mined_rules_carry_over_to_other_hosts(spark):
    """The made-up site blocks its /ads/ folder, so that other hosts' /ads/ are blocked too."""
    urls = [f"http://h{k}.site.com/{folder}/{k}" for k in range(60) for folder in ("ads", "news")]
    urls += [f"http://other{k}.org/{folder}/{k}" for k in range(20) for folder in ("ads", "news", "else")]
    rules = [("allow", "com", "/"), ("block", "site.com", "/ads/")]
    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    for row in judged:
        assert row["verdict"] == ("block" if "/ads/" in row["url"] else "allow"), row


def test_mined_rules_equal_counts_of_all_combinations(spark):
    draw = random.Random(1)
    rows = [(sorted({draw.choice("abc"), draw.choice("de"), draw.choice("fgh")}), draw.choice(["allow", "block", "block"]))
            for _ in range(80)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "parts array<string>, verdict string"), 0.03, 0.7)
    expected = set()
    for needs in itertools.chain(*(itertools.combinations("abcdefgh", k) for k in (1, 2, 3))):
        held = [v for parts, v in rows if set(needs) <= set(parts)]
        for verdict in ("allow", "block"):
            if held.count(verdict) >= 0.03 * len(rows) and held.count(verdict) >= 0.7 * len(held):
                expected.add((needs, verdict, held.count(verdict)))
    assert {(tuple(r.needs), r.verdict, round(r.support * len(rows))) for r in mined.collect()} == expected


def test_addresses_without_any_page(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []


def test_page_verdicts_cover_every_page(spark, odd_dir):
    rows = {r["page_id"]: r for r in queries.page_verdicts(spark, odd_dir).collect()}
    pages = read_table(spark, odd_dir, "pages").collect()
    assert len(rows) == len(pages)
    for page in pages:
        row = rows[page["page_id"]]
        host, path, rule, verdict = by_written_rule(page["url"], queries.SITE_RULES)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ([verdict] if rule else ["allow", "block"])
