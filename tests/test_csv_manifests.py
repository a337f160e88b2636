"""CSV feeds keep every character of a value."""

import csv
from datetime import datetime, timezone

from keelson.plans.manifest_jobs import load_csv_manifests
from keelson.sources.manifests import BASELINE_SCHEMA, TEST_SCHEMA, TRAIN_SCHEMA

# Names made up for the test.
NAMES = [' O"Neil, "Al" ', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "Zoë 漢字", "NA", "null", '"', "\ttab "]


def test_values_survive(spark, tmp_path):
    at = datetime(2024, 2, 3, 4, 5, 6, 789012, tzinfo=timezone.utc)
    rows = [[i, 1, 3, name, "male", 0.1 + i, 0, 0, "A/5 1", "", "", "S", at.isoformat()] for i, name in enumerate(NAMES)]
    for feed, schema, lines in [
        ("passenger_train", TRAIN_SCHEMA, rows), ("passenger_test", TEST_SCHEMA, [r[:1] + r[2:] for r in rows]),
        ("baseline_predictions", BASELINE_SCHEMA, [[0, 1]]),
    ]:
        with open(tmp_path / f"{feed}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows([schema.names, *lines])
    passengers, baseline = load_csv_manifests(spark, str(tmp_path))
    for split, label in (("train", 1), ("test", None)):
        found = sorted(passengers.where(passengers.split == split).collect())
        assert [r.Name for r in found] == NAMES
        assert all((r.Survived, r.Age, r.Fare, r.Cabin) == (label, 0.1 + r.PassengerId, None, None) for r in found)
        assert {r.recorded_at.timestamp() for r in found} == {at.timestamp()}
    assert [tuple(r) for r in baseline.collect()] == [(0, 1)]
