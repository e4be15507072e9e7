"""Sizing settings follow the input size and the cluster's slots."""

from __future__ import annotations

from ledgerlens.session import sizing_conf


def test_sizing_grows_with_input_within_bounds():
    small = sizing_conf(10 << 20, task_slots=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = sizing_conf(1 << 40, task_slots=800)
    assert mid["spark.sql.shuffle.partitions"] == str((1 << 40) // (256 << 20))
    two_waves = sizing_conf(1 << 40, task_slots=8000)
    assert two_waves["spark.sql.shuffle.partitions"] == "16000"
    huge = sizing_conf(100 << 40, task_slots=8000)
    assert huge["spark.sql.shuffle.partitions"] == "200000"
    assert huge["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200000"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
