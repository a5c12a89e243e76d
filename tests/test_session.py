from __future__ import annotations

import pytest

from shoptrail.session import state_on_disk


@pytest.mark.parametrize(("keep_open", "unloads"), [(True, "false"), (False, "true")])
def test_state_store_config_is_applied_then_restored(spark, keep_open, unloads):
    original_conf = spark.conf.getAll
    with state_on_disk(spark, keep_open):
        assert "RocksDB" in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.unloadOnCommit") == unloads
        )
    assert spark.conf.getAll == original_conf
