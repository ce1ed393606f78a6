"""Settings and edge cases that guard against lost rows and wrong labels."""

from __future__ import annotations

import pytest
from rivulet.plans import common, stream_jobs
from rivulet.session import path_exists


def test_stream_state_is_kept_by_rocksdb(spark):
    common.prepare(spark)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.get("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition") == "true"


def test_missing_version_is_none_and_unreadable_one_raises(spark, tmp_path):
    assert stream_jobs._latest_version(spark, str(tmp_path / "none")) is None
    assert path_exists(spark, str(tmp_path))
    (tmp_path / "broken.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        stream_jobs._latest_version(spark, str(tmp_path))


def test_repeated_json_field_is_decoded(spark):
    from rivulet.functions.json_codec import decode_payload

    common.prepare(spark)
    rows = spark.createDataFrame([(bytearray(b'{"column_1":"a","note":1,"note":2}'),)], "value binary")
    assert decode_payload(rows, [("column_1", "string")]).first()["column_1"] == "a"
