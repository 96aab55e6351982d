"""Where the capture of a folder topic starts, and that restarts neither lose nor repeat records."""

import datetime

import pytest

from vigil.schemas import TOPIC_RECORD_SCHEMA
from vigil.streaming.job import start_record_capture_stream


def _publish(spark, folder, offsets):
    # Payloads made up for the test; one is empty and one is no JSON.
    stamp = datetime.datetime(2025, 3, 1)
    rows = [(o, 0, o, stamp, None, [b"", b"{broken", b"{}"][o % 3]) for o in offsets]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(("start", "expected"), [("latest", [4, 5, 6, 7]), ("earliest", list(range(8)))])
def test_capture_starts_where_asked(spark, tmp_path, start, expected):
    folder, table, checkpoint = (str(tmp_path / name) for name in ("topic", "table", "checkpoint"))
    for offsets in ([0, 1], [2, 3]):
        _publish(spark, folder, offsets)
    for offsets in ([], [4, 5], [5, 4, 6, 7], []):  # some records come twice
        if offsets:
            _publish(spark, folder, offsets)
        query = start_record_capture_stream(spark, folder, table, checkpoint, starting_offsets=start, available_now=True)
        query.awaitTermination()
    got = spark.read.parquet(table).orderBy("topic_offset").collect()
    assert [r.topic_offset for r in got] == expected
    assert [bytes(r.value) for r in got] == [[b"", b"{broken", b"{}"][o % 3] for o in expected]
