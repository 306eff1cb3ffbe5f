"""Recommended settings scale the shuffle partition count with the bytes shuffled."""

from marketlens.session import apply_conf, recommended_conf


def test_partitions_follow_shuffle_size():
    small = recommended_conf(10 << 20)
    large = recommended_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_conf_sets_runtime_settings(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        apply_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20)})
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in (str(128 << 20), "128m", "134217728b")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
