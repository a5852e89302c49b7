"""Reading exported CSV files and writing the scorecard."""

import csv
import glob

from flowgauge.operators import profile
from flowgauge.sources.sinks import write_scorecard


def test_scorecard_marks_values_that_could_not_be_computed(spark, tmp_path):
    cards = spark.createDataFrame([(1, "In-Lab IoT", None, None), (2, "In-Lab IoUT", None, None)],
                                  "capture_id long, dataset_type string, missing_pct double, flow_duration_cv double")
    write_scorecard(cards, str(tmp_path / "card"))
    with open(glob.glob(str(tmp_path / "card" / "*.csv"))[0], encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    assert [(r["missing_pct"], r["flow_duration_cv"].strip('"')) for r in rows] == [("N/A", ""), ("N/A", "N/A")]


def test_duplicates_tell_nulls_from_empty_texts_and_other_columns(spark):
    rows = [(1, None, "a", 0.0), (1, "a", None, 0.0), (1, "", "a", 0.0), (1, "", "a", -0.0), (1, None, "a", 0.0)]
    flows = spark.createDataFrame(rows, "capture_id long, src_ip string, dst_ip string, flow_byts_s double")
    found = profile.duplicate_rows(flows).first()
    assert (found.rows, found.duplicate_rows) == (5, 2)
