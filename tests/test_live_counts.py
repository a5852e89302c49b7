"""Live counts equal those over all lines at once, however the lines arrive."""

import os

from flowgauge.operators.classes import class_balance
from flowgauge.sources.tables import read_capture_lines
from flowgauge.streaming.live_counts import count_batch, current_counts, start_count_stream


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stream_goes_on_where_it_stopped(spark, data_dir, tmp_path):
    lines, source, state = read_capture_lines(spark, os.path.join(data_dir, "odd")), str(tmp_path / "in"), str(tmp_path / "state")
    for part in ("line_no > 3", "line_no <= 3"):
        lines.where(part).coalesce(1).write.mode("append").parquet(source)
        start_count_stream(spark, source, state).awaitTermination()
    count_batch(lines, 0, str(tmp_path / "once"))
    assert _rows(current_counts(spark, state)) == _rows(current_counts(spark, str(tmp_path / "once")))
