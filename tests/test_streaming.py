"""Stream refreshes reach the batch result, also after a stop in the middle of a batch."""

import os

import pytest

from tests.compare import spark_rows
from tidemark.operators import events
from tidemark.plans import inputs
from tidemark.streaming import events as event_stream


def stage(df, order, files, path):
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)
    return path


def test_event_stream_equals_batch_after_restart(spark, sf0001, tmp_path):
    ed = inputs.lake(spark, sf0001).event_days
    src = stage(ed, ["landed_at", "doc_id"], 4, str(tmp_path / "landing"))
    batch = inputs.conflict(spark, sf0001)
    calls = {"n": 0}

    def stop_in_second_batch():
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped between writes")

    with pytest.raises(Exception):
        event_stream.event_stream_refresh(spark, src, str(tmp_path / "lake"), str(tmp_path / "ckpt"),
                                          max_files_per_trigger=1, between_writes=stop_in_second_batch)
    fact = event_stream.event_stream_refresh(spark, src, str(tmp_path / "lake"), str(tmp_path / "ckpt"),
                                             max_files_per_trigger=1)
    assert sorted(spark_rows(fact.select(*events.FACT_COLUMNS))) == sorted(spark_rows(batch))
    assert os.path.isdir(str(tmp_path / "ckpt" / "commits"))
