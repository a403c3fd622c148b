"""Cutting repeated byte strings against a brute-force version, on texts the tests make up."""

import random

import pytest

from voxframe.llm import repeated_bytes


def brute(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                cut[i:i + length] = b"\1" * length
            seen.add(s)
        spans = sum(1 for i, c in enumerate(cut) if c and (i == 0 or not cut[i - 1]))
        out.append((len(data), sum(cut), spans, repeated_bytes.sha256(bytes(d for d, c in zip(data, cut) if not c))))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeilnrstu é") for _ in range(6))
    prose = lambda n: "".join(word() for _ in range(n))
    line, passage = prose(9), prose(40)
    texts = [None, "", "short", "a" * 450, "ab" * 200, "a" * 450, passage, passage[:99], passage[3:104]]
    for _ in range(40):
        own = prose(rng.randint(5, 60))
        texts += [own + passage[rng.randint(0, 60):] + prose(5), line + own + line + prose(10), own]
        k = rng.randrange(len(own))
        texts.append(own[:k] + "#" + own[k + 1:] + passage[:rng.randint(90, 200)])
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed,block", [(1, 1 << 20), (2, 257)])
def test_cuts_match_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    texts = corpus(seed)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = repeated_bytes.remove_repeats(df.repartition(7), finish=repeated_bytes.sha256).collect()
    want = brute(texts, 100)
    assert sum(w[1] > 0 for w in want) > 60
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(want))


def test_repeated_rows_and_null_ids(spark):
    rng = random.Random(3)
    text = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [(None, text), (5, text), (5, text), (6, text[:150]), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed, r.kept) for r in repeated_bytes.remove_repeats(df).collect())
    assert got == [(-1, 0, text), (5, 300, ""), (5, 300, ""), (6, 150, ""), (7, 0, "")]
    assert repeated_bytes.remove_repeats(df.limit(0)).count() == 0
