"""Cover planning on small tables with expected rows worked out by hand."""

from __future__ import annotations

from gymledger.operators.conflicts import professor_substitutes


def test_free_professors_per_slot(spark):
    slots = spark.createDataFrame(
        [(1, 10, 5, 1, 600, 660), (1, 10, 5, 1, 600, 660), (2, 11, 5, 1, 630, 700),
         (3, 10, 5, 1, 660, 720), (4, 12, 5, 2, 0, 60), (5, 99, 5, 2, 0, 60), (6, 10, 5, 9, 0, 60)],
        "slot_id long, activity_id long, room_id long, day_of_week int, start_minute int, "
        "end_minute int")
    activities = spark.createDataFrame([(10,), (11,), (12,)], "activity_id long")
    professors = spark.createDataFrame([(1, "Ann"), (2, None)],
                                       "professor_id long, professor_name string")
    # Ann teaches 10 and 11, whose slots overlap; professor 2 teaches 10 only
    teaching = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 10), (7, 12)],
                                     "professor_id long, activity_id long")
    got = professor_substitutes(slots, activities, teaching, professors)
    assert sorted((r.slot_id, r.professor_id) for r in got.collect() if r.professor_id) == \
        [(1, 2), (3, 2)]
    assert sorted(r.slot_id for r in got.collect() if r.professor_id is None) == [2, 4]
