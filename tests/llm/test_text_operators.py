"""Operators over document texts against brute-force versions, on rows the tests make up."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from voxframe.llm import decontamination, language_id, quality_rules, sharding, simhash, source_mixing
from voxframe.llm.components import connected_components
from voxframe.llm.text import text_key, word_count

SCHEMA = "doc_id long, text string, lang string, source string, fp string, size string"
WORD = re.compile("[^\x20\x09-\x0D]+")
# Odd texts: null, empty, blank, punctuation only, exotic blanks, repeats.
ODD = [None, "", " \n\t ", "...", "a", "a b c a b c a b c", "x y z\nx y z\n\nx y z\n", "é é \x1c e f",
       "same " * 300, "# * $ % & | < >", "one two\r\none two\r\n", "\U0001F600 smile \U0001F600"]


def rows(texts):
    return [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "clash", "clash")
            for i, t in enumerate(texts)]


def prose(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(n))


def brute_measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(hit))


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + [prose(rng, n, "ab") for n in (2, 3, 4, 10, 60, 200)]
    out = quality_rules.apply_rules(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert len(out) == len(texts)
    for r in out:
        want = brute_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.failed_rules) and not (r.kept and r.base_failed)


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(11)
    clean = " ".join(f"{prose(rng, 3)} of the {prose(rng, 2)} is" for _ in range(20))
    junk = " ".join(f"## $$ {i} || %%" for i in range(40))
    verdict = {r.doc_id: r.kept for r in quality_rules.apply_rules(
        spark.createDataFrame(rows([clean, junk]), SCHEMA)).collect()}
    assert verdict == {0: True, 1: False}


def test_language_profiles_separate_alphabets(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60, "abcde" if i % 2 else "defgh") for i in range(60)]
    data = [(i, t, "one" if i % 2 else "two") for i, t in enumerate(texts)]
    df = spark.createDataFrame(data, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(df.where("doc_id < 30"))
    found = df.select("doc_id", "lang", language_id.language_of(F.col("text"), profiles).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 < r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r.p) for r in odd.select(language_id.language_of(F.col("text"), profiles).alias("p")).collect()} \
        == {("und", 0.0)}
    assert language_id.learn_profiles(df.limit(0)) == {}
    assert df.select(language_id.language_of(F.col("text"), {}).alias("p")).first().p.lang == "und"


def test_letter_runs_are_bound_by_place():
    ab, ba = (language_id.bind(language_id.letter_runs(t)[0], 256) for t in ("ab", "ba"))
    assert ab.shape == (2, 256) and not np.array_equal(ab, ba)


def brute_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_matches_brute_force():
    rng = random.Random(3)
    for text in ODD + [prose(rng, n) for n in (1, 3, 4, 5, 50)] + ["ABC É ß Def GHI jkl"]:
        assert simhash.simhash(text) == brute_simhash(text), text


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(4)
    rng = random.Random(4)
    assert len(masks) == 31
    for _ in range(3000):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def brute_groups(values, radius=4):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng, 120).split()
        texts.append(" ".join(base))
        for _ in range(5):
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    want = brute_groups([brute_simhash(t) for t in texts])
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows(texts), SCHEMA), ["doc_id"]).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    assert len(set(want)) < len(texts) - 20
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0


def test_fingerprint_links_keep_chains_and_dense_groups(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(50)]
    chain = values[0]
    for k in range(0, 60, 3):
        chain ^= 0b111 << k
        values.append(chain)
    values += [values[1] ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    values = sorted(set(values))
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(df)).collect()}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    groups = {}
    for s, g in zip(signed, brute_groups(values)):
        groups.setdefault(g, []).append(s)
    assert found == {m: min(g) for g in groups.values() if len(g) > 1 for m in g}


def test_components_of_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 99] + [(5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 if i < 100 else 100 for i in range(201)}
    assert connected_components(edges.limit(0)).count() == 0


def test_shares_stop_at_the_cap():
    assert source_mixing.share_out([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    capped = source_mixing.share_out([10, 1000, 1000], [5, 2, 1])
    assert capped[0] == 30 and capped[1:] == pytest.approx([1980 * 2 / 3, 1980 / 3])
    assert sum(source_mixing.share_out([0, 0], [5, 2])) == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    data = [(i, prose(rng, rng.choice([0, 1, 5, 40, 40, 40, 300])) or None, None,
             rng.choice(["a", "a", "a", "a", "b", "é", None]), "x", "y") for i in range(600)] + [
            (None, "no id", None, "a", None, None)] * 3
    df = spark.createDataFrame(data, SCHEMA).withColumn("k", text_key(F.col("text")))
    out = source_mixing.mix_sources(df.drop("size"), ["doc_id", "k"], word_count(F.col("text"))).collect()
    assert len(out) == len(data) and all(0 <= r.copies <= 3 for r in out)
    taken, target, total = {}, {}, {}
    source = {d[0]: d[3] for d in data}
    for r in out:
        s = source[r.doc_id]
        taken[s] = taken.get(s, 0) + r.copies * r["size"]
        target[s] = r.target
        total[s] = r.source_size
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert {s: target[s] for s in target} == pytest.approx(dict(zip(
        ["a", "b", "é", None], source_mixing.share_out([total[s] for s in ("a", "b", "é", None)], [5, 2, 1, 5]))))
    for s in target:
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 5, (s, taken[s], target[s])
    again = source_mixing.mix_sources(df.drop("size").repartition(5), ["doc_id", "k"], word_count(F.col("text")))
    assert sorted(map(str, again.collect())) == sorted(map(str, out))
    assert source_mixing.mix_sources(df.drop("size").limit(0), ["doc_id", "k"], word_count(F.col("text"))).count() == 0


def test_leaks_are_found_also_with_other_numbers(spark):
    rng = random.Random(8)
    question = ("a train travels 120 km in 3 hours and then another 120 km in 5 hours, said Miller to the driver "
                "before the second stop of the day")
    other = prose(rng, 30)
    filler = prose(rng, 80)
    docs = [f"{filler} {question} {filler}",
            f"{filler} {question.replace('120', '75').replace('Miller', 'Jones')} {filler}",
            f"{filler} {question.replace('120', '75', 1)} {filler}",   # one value stands for two: another question
            filler, None, "", other.upper(), " ".join(other.split()[:9]) + " " + filler]
    items = spark.createDataFrame([(7, question), (8, other), (9, None), (10, "short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows(docs), SCHEMA), items, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id): r.changed_slots for r in found} == {(0, 7): 0, (1, 7): 2, (6, 8): 0}


# The questions are invented for the test.
def leaks(spark, docs, items):
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items, ["doc_id"]).collect()}


def test_leaks_are_found_in_any_case_and_beside_a_changed_copy(spark):
    item = "Tom has 12 apples and 12 pears. Tom gives 5 of them to Anna. How many apples does Tom have left?"
    changed = item.replace("12 pears", "13 pears")
    docs = [item.lower(), item.upper(), f"{item} Then something else follows. {changed}", f"{changed} Then again. {item}", changed]
    assert leaks(spark, docs, [item]) == {(0, 0), (1, 0), (2, 0), (3, 0)}


def test_nothing_leaks_from_or_into_empty_tables(spark):
    assert leaks(spark, [], ["What is the capital of Australia, and who lives there now?"]) == set()
    assert leaks(spark, ["What is the capital of Australia, and who lives there now?"], []) == set()


def test_leaks_are_found_with_names_that_start_sentences_and_numbers_tied_to_units(spark):
    filler = prose(random.Random(12), 60)
    items = ["Tom has 12 apples. Tom gives 5 to Anna. How many apples does Tom have left?",
             "A bag holds 5kg of rice and a box holds 3kg, how much rice is there in both of them?",
             "A 5-year-old pays US$20 for the ride and a 9-year-old pays US$35, so what do they pay for both rides?"]
    docs = [items[0].replace("Tom", "Ben"), items[1].replace("5kg", "7kg").replace("3kg", "4 kg"),
            items[2].replace("5-", "6-").replace("$20", "$15").replace("9-", "8-").replace("$35", "$40")]
    assert leaks(spark, [f"{filler}. {d} {filler}" for d in docs], items) == {(0, 0), (1, 1), (2, 2)}


def test_different_numbers_may_become_equal_but_different_names_may_not(spark):
    item = "Tom has 5 apples and 3 pears in the basket that he wants to share with Anna after the school day"
    docs = [item.replace("5", "4").replace("3", "4"), item.replace("Tom", "Ben").replace("Anna", "Ben")]
    assert leaks(spark, docs, [item]) == {(0, 0)}


def test_texts_are_looked_up_again_only_for_ids_that_several_share(spark, monkeypatch):
    item = "Tom has 12 apples and 12 pears. Tom gives 5 of them to Anna. How many apples does Tom have left?"
    changed = item.replace("12 pears", "13 pears")
    passes, with_words = [], decontamination._with_words
    monkeypatch.setattr(decontamination, "_with_words", lambda docs: passes.append(1) or with_words(docs))
    items = spark.createDataFrame([(0, item)], "item_id long, text string")

    def found(rows):
        out = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items, ["doc_id"])
        return sorted((str(r.doc_id), r.changed_slots) for r in out.collect())

    own_ids = [(1, f"so {item}"), (1, f"so {item}"), (2, changed), (3, item[8:]), (4, None), (5, ""), (None, item.replace("Tom", "Ben"))]
    assert found(own_ids) == [("1", 0), ("3", 0), ("None", 1)]
    assert len(passes) == 1
    # Every text of an id is held against the item, so another text without it settles the changed copy.
    assert found([(1, item), (1, "x"), (2, changed), (2, "x"), (None, item), (None, "x")]) == [("1", 0), ("2", 0), ("None", 0)]
    assert len(passes) == 3


def test_short_items_and_long_excerpts_are_found(spark):
    rng = random.Random(13)
    filler, long = prose(rng, 60), prose(rng, 59).split()
    with_names = [w if i % 5 else f"Anna{w}" for i, w in enumerate(long)]
    items = ["What is the capital of Australia?", "12 + 30 = 42 , 5 + 6 = 11", " ".join(long), " ".join(with_names), "..", ""]
    docs = [f"{filler} {items[0]} {filler}", f"{filler} {items[1]} {filler}", f"{filler} {' '.join(long[10:39])} {filler}",
            f"{filler} {' '.join(with_names[10:39])} Berta Clara Dora {filler}", f"{filler} {' '.join(long[10:22])} {filler}",
            f"{filler} what is the capital of Austria? {filler}", None]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_shards_hold_every_row_once_in_random_order(spark):
    texts = ODD + [f"text {i}" for i in range(300)] + ["copy"] * 50
    df = spark.createDataFrame(rows(texts) + [(None, None, None, None, None, None)] * 5, SCHEMA)
    out = sharding.write_shards(df, 8, bucket_bytes=2000).collect()
    assert sorted(map(str, (r.row for r in out))) == sorted(map(str, df.collect()))
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [r.row.doc_id or 0 for r in sorted(out, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.2
    again = sharding.write_shards(df.repartition(3), 8, bucket_bytes=2000).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))
    assert sharding.write_shards(df.limit(0), 8).count() == 0


def test_a_row_repeated_endlessly_is_dealt_over_all_buckets(spark):
    same = spark.range(100_000).selectExpr("1L as doc_id", "'same' as text", "cast(null as int) as extra")
    other = spark.createDataFrame([(2, "x", k) for k in range(40)], same.schema)
    dealt = sharding.write_shards(same.unionAll(other), 8, bucket_bytes=200_000)
    assert {r.shard: r.n for r in dealt.groupBy("shard").agg(F.count("*").alias("n")).collect()} == dict.fromkeys(range(8), 12_505)
    assert sorted(r.row.extra for r in dealt.where("row.doc_id = 2").collect()) == list(range(40))
    keyed = same.select(F.struct("*").alias("row"), F.lit(1).alias("_key_1"), F.lit(2).alias("_key_2"), F.lit(68).alias("_bytes"))
    copies = sharding._number_repeats(keyed, 200_000).agg(F.countDistinct("_copy"), F.min("_copy"), F.max("_copy"), F.count("*"))
    assert tuple(copies.first()) == (100_000, 0, 99_999, 100_000)


def test_crc_of_utf8_is_unsigned(spark):
    row = spark.createDataFrame([("é",)], "text string").select(F.crc32("text")).first()
    assert row[0] == zlib.crc32("é".encode())


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rng = random.Random(9)
    base = prose(rng, 100)
    texts = [base, base, base + " end", prose(rng, 100), None]
    df = spark.createDataFrame(rows(texts) + [rows(texts)[3]] * 3 + [(None, base, None, None, None, None)], SCHEMA)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
