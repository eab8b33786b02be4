import os
from collections import defaultdict

import pyarrow as pa

from roomsweep import jobs
from roomsweep.operators import clean
from roomsweep.plans import greedy
from roomsweep.sources.tables import read_tables

import bruteforce


def test_every_setting_matches_a_plan_of_its_own(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = read_tables(spark, folder, "sites", "shifts", "rooms", "bookings")
    shifts, rooms = clean.clean_shifts(raw["shifts"]).collect(), clean.clean_rooms(raw["rooms"]).collect()
    blocked = bruteforce.blocked_pairs(shifts, clean.clean_bookings(raw["bookings"]).collect())
    by_seq = {r.room_seq: r for r in rooms}
    wanted = {}
    for minutes in (5, 10, 15):
        for buffer in (0, 5, 10):
            class Shift:
                def __init__(self, s):
                    self.site_id, self.shift_seq, self.usable_min = s.site_id, s.shift_seq, s.usable_min - buffer
            left = [s for s in map(Shift, shifts) if s.usable_min > 0]
            picks = defaultdict(list)
            for site, shift, _, room in bruteforce.plan(left, rooms, blocked, minutes=minutes):
                picks[site].append((shift, by_seq[room]))
            for s in raw["sites"].collect():
                got = picks[s.site_id]
                taken = {r.room for _, r in got}
                urgent = {r.room for r in rooms if r.site_id == s.site_id and r.priority <= 2}
                wanted[s.site_id, minutes, buffer] = (
                    len({shift for shift, _ in got}), len(got), sum(r.priority <= 2 for _, r in got), len(urgent - taken),
                    sum(x.usable_min for x in left if x.site_id == s.site_id) - minutes * len(got))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.planning_settings_sweep(spark, folder).collect()} == wanted


def test_few_blocked_sets_are_held_at_once():
    """A thousand shift times, each used twice in a row: no more than one set is in memory."""
    rows = []
    for n in range(1000):
        time = {"day": "Monday", "_ws": n, "_we": n + 1}
        rows += [{"kind": 1, "seq": 2 * n, "blocked": [n, n + 1], "uses": 2, **time}]
        rows += [{"kind": 2, "seq": 2 * n + i, "blocked": None, "uses": None, **time} for i in range(2)]
    schema = pa.schema([("kind", pa.int32()), ("seq", pa.int64()), ("blocked", pa.list_(pa.int32())), ("uses", pa.int64()),
                        ("day", pa.string()), ("_ws", pa.int64()), ("_we", pa.int64())])
    windows, most = {}, 0
    for first in range(0, len(rows), 700):
        batch = pa.RecordBatch.from_pylist(rows[first:first + 700], schema)
        shifts = [r for r in rows[first:first + 700] if r["kind"] == 2]
        found = []
        for now in greedy.blocked_in_turn(batch, windows):
            found.append(now)
            most = max(most, len(windows))
        assert found == [{r["_ws"], r["_ws"] + 1} for r in shifts]
    assert most == 1 and not windows
