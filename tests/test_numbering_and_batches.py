import hashlib

from pyspark.sql import functions as F

from voxframe.operators.batching import assign_batches, group_by_length, pad_to_batch
from voxframe.operators.ordering import number_within
from voxframe.operators import ordering, sampling
from voxframe.operators.sampling import sample_rows, sample_with_replacement, take_first


def _keys(spark, n=257):
    rows = [("train" if i % 3 else "test", i * 7 % 1000 + 1) for i in range(n)]
    return spark.createDataFrame(rows, "split string, line_no long")


def test_numbering_is_dense_and_independent_of_partitioning(spark):
    keys = _keys(spark)
    for parts in (1, 3, 17):
        got = {(r["split"], r["line_no"]): r["n"] for r in
               number_within(keys.repartition(parts), ["split"], ["line_no"], "n", num_partitions=parts).collect()}
        for split in ("train", "test"):
            ordered = sorted(ln for (s, ln) in got if s == split)
            assert [got[(split, ln)] for ln in ordered] == list(range(len(ordered)))


def test_many_groups_are_numbered_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_ROWS", 10)
    rows = spark.range(900).selectExpr("if(id < 300, 0, id % 200) as g", "id as k")
    numbered = number_within(rows, ["g"], ["k"], "n")
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()
    places = {}
    for r in sorted(numbered.collect(), key=lambda r: r.k):
        places.setdefault(r.g, []).append(r.n)
    assert len(places) == 200 and all(p == list(range(len(p))) for p in places.values())


def test_assign_batches_covers_each_row_once_per_epoch(spark):
    keys = _keys(spark)
    plan = assign_batches(keys, batch_size=8, epochs=3, seed=42).collect()
    assert len(plan) == 3 * keys.count()
    per = {}
    for r in plan:
        per.setdefault((r["split"], r["epoch"], r["batch"]), []).append(r["pos"])
    for (split, epoch, batch), pos in per.items():
        assert sorted(pos) == list(range(len(pos))) and len(pos) <= 8
    # Shuffled order follows md5 of seed:epoch:split:line_no.
    train0 = sorted((r for r in plan if r["split"] == "train" and r["epoch"] == 0),
                    key=lambda r: (r["batch"], r["pos"]))
    expected = sorted((r["line_no"] for r in train0),
                      key=lambda ln: hashlib.md5(f"42:0:train:{ln}".encode()).hexdigest())
    assert [r["line_no"] for r in train0] == expected
    test0 = sorted((r for r in plan if r["split"] == "test" and r["epoch"] == 0), key=lambda r: (r["batch"], r["pos"]))
    assert [r["line_no"] for r in test0] == sorted(r["line_no"] for r in test0)


def test_group_by_length_batches_are_sorted_and_complete(spark):
    rows = [(i, (i * 37) % 101) for i in range(1, 230)]
    lengths = spark.createDataFrame(rows, "line_no long, length int")
    out = group_by_length(lengths, batch_size=4, mega=20, seed=42).collect()
    assert sorted(r["line_no"] for r in out) == [r[0] for r in rows]
    batches = {}
    for r in out:
        batches.setdefault(r["batch"], []).append((r["pos"], r["length"], r["mega_batch"]))
    for members in batches.values():
        members.sort()
        assert [p for p, _, _ in members] == list(range(len(members)))
        assert all(a[1] >= b[1] for a, b in zip(members, members[1:]))
        assert len({m for _, _, m in members}) == 1


def test_padding_keeps_prefixes_and_element_type(spark):
    ex = spark.createDataFrame([("train", 1, [1.0, 2.0], [2, 1]), ("train", 2, [3.0], [4]),
                                ("train", 3, [], None)],
                               "split string, line_no long, input_values array<float>, labels array<int>")
    plan = spark.createDataFrame([("train", 0, 1, 0, 0), ("train", 0, 2, 0, 1), ("train", 0, 3, 0, 2)],
                                 "split string, epoch int, line_no long, batch long, pos int")
    padded = {r["line_no"]: r for r in pad_to_batch(plan, ex, "input_values", 0.0, "float").collect()}
    assert padded[2]["input_values"] == [3.0, 0.0] and padded[3]["input_values"] == [0.0, 0.0]
    labels = {r["line_no"]: r["labels"] for r in pad_to_batch(plan, ex, "labels", -100, "int").collect()}
    assert labels == {1: [2, 1], 2: [4, -100], 3: [-100, -100]}
    schema = pad_to_batch(plan, ex, "input_values", 0.0, "float").schema["input_values"].dataType
    assert schema.simpleString() == "array<float>"


def test_sampling_matches_brute_force(spark):
    keys = _keys(spark).withColumn("path", F.concat(F.lit("p"), F.col("line_no").cast("string")))
    rows = [(r["split"], r["line_no"]) for r in keys.collect()]
    got = sorted((r["split"], r["line_no"]) for r in sample_rows(keys, n=5, seed=7).collect())
    expected = []
    for split in ("train", "test"):
        mine = sorted((ln for s, ln in rows if s == split),
                      key=lambda ln: hashlib.md5(f"7:{split}:{ln}".encode()).hexdigest())[:5]
        expected += [(split, ln) for ln in mine]
    assert got == sorted(expected)
    first = take_first(keys, {"test": 3}).collect()
    assert sorted(r["line_no"] for r in first) == sorted(ln for s, ln in rows if s == "test")[:3]


def test_draws_with_replacement_match_brute_force(spark):
    keys = _keys(spark).where("split = 'test'")
    ordered = sorted(r["line_no"] for r in keys.collect())
    got = {r["draw"]: r["line_no"] for r in sample_with_replacement(keys, k=7, seed=3).collect()}
    for d in range(7):
        h = int(hashlib.md5(f"3:{d}".encode()).hexdigest()[:15], 16)
        assert got[d] == ordered[h % len(ordered)]


def test_numbering_with_carried_columns_is_exact(spark):
    # Many small input partitions make range bounds come from a sample; columns
    # carried beside the keys must not change which partition a row lands in.
    rows = (spark.range(0, 6000, 1, 13)
            .select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 6007).alias("k"),
                    F.rand(3).alias("payload"), F.lit("x").alias("label")))
    numbered = number_within(rows, ["g"], ["k"], name="i").collect()
    by_group = {}
    for r in numbered:
        by_group.setdefault(r["g"], []).append((r["k"], r["i"]))
    for pairs in by_group.values():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs)))


def test_values_at_ranks_equal_a_sort(spark):
    values = [-5, 0, 1, 2, 3, 10**6, 10**6 + 1, 10**12, *range(50, 900, 7)]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v long").repartition(3)
    assert sampling.values_at(df, "v", list(range(len(values))), bins=10) == dict(enumerate(sorted(values)))
