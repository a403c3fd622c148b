"""Intermediate tables leave no shuffle files behind."""

from voxframe.session import FREE_SHUFFLES_CONF, write_step


def shuffles_kept(spark):
    status = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return status.shuffleStatuses().size()


def test_written_steps_free_their_shuffles(spark, scratch_dir):
    rows = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    before = spark.conf.get(FREE_SHUFFLES_CONF)
    kept = shuffles_kept(spark)
    got = write_step(rows, f"{scratch_dir}/step")
    assert {r["count"] for r in got.collect()} == {142, 143}
    assert shuffles_kept(spark) <= kept
    assert spark.conf.get(FREE_SHUFFLES_CONF) == before
