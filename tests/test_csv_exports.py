import os

from roomsweep.operators import clean
from roomsweep.plans import rosters
from roomsweep.sources import csv_exports

from fixtures import GOLDEN_ONE_WEEK

BOOKINGS_CSV = """Status,day of week of first session,Start Date,Initial Start Time,Initial End Time,Locations
Confirmed,Mon,2025-09-15,9:00 AM,10:00 AM,"ALP 101, GAM 301"
Confirmed,Mon,2025-09-15,8:00 AM,9:00 AM,ALP 102
Tentative,Mon,2025-09-15,9:00 AM,10:00 AM,BET 201
Confirmed,Wed,2025-09-17,1:00 PM,2:00 PM,ALP 101
Confirmed,Tue,2025-09-09,10:00 AM,11:00 AM,GAM 301
Confirmed,Tue,2025-09-16,TBA,TBA,GAM 302
Confirmed,Thu,2025-09-18,9:00 AM,5:00 PM,"ALP 101,BET 202"
"""

SHIFTS_CSV = """person,day,start,end
Ada,M,2025-09-15 09:00,2025-09-15 09:25
Ben,Tu,2025-09-16 10:00,2025-09-16 10:20
Ben,Th,2025-09-18 09:00,2025-09-18 09:30
Ada,W,2025-09-17 13:00,2025-09-17 13:10
Ada,M,2025-09-15 15:00,2025-09-15 15:05
Cy,Sa,2025-09-20 09:00,2025-09-20 10:00
Cy,W,2025-09-17 14:00,2025-09-17 13:00
Cy,F,unknown,2025-09-19 10:00
"""

ROOMS_CSV = """Complete 25Live Room Name, Zone ,Priority,Type
ALP 102,North,1,Lab
 ALP 101 ,North,1,Classroom
BET 201, North ,2,Classroom
BET 202,North,3,Seminar
GAM 301,South,1,Classroom
GAM 302,South,2.9,Lab
Delta 1,South,high,Studio
annex 7,West,,Seminar
EPS 401,West,5,Lab
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_campus_csv_exports_plan_and_round_trip(spark, scratch):
    b = csv_exports.read_booking_csv(spark, _write(scratch, "bookings.csv", BOOKINGS_CSV))
    s = csv_exports.read_shift_csv(spark, _write(scratch, "shifts.csv", SHIFTS_CSV))
    r = csv_exports.read_rooms_csv(spark, _write(scratch, "rooms.csv", ROOMS_CSV))
    assert [x.shift_seq for x in s.orderBy("shift_seq").collect()] == list(range(1, 9))
    assert [x.room_name for x in r.orderBy("room_seq").collect()][:2] == ["ALP 102", " ALP 101 "]
    shifts, rooms, bookings = clean.clean_shifts(s), clean.clean_rooms(r), clean.clean_bookings(b)
    roster = rosters.one_week_roster(shifts, rooms, bookings).orderBy("shift_seq", "pick_seq")
    out = os.path.join(scratch, "one_week")
    csv_exports.write_csv(csv_exports.roster_table(roster).coalesce(1), out)
    back = spark.read.options(header=True, escape='"').csv(out).collect()
    assert [tuple(x) for x in back] == [tuple(str(v) for v in row) for row in GOLDEN_ONE_WEEK]
