"""A plain-Python planner that follows the planning rules literally, for comparison in tests.

It works on collected rows of small tables: for every shift it rescans the whole pool,
re-scores every zone and re-sorts the chosen zone, exactly as the rules read.
"""

from __future__ import annotations

from collections import defaultdict


def blocked_pairs(shifts, bookings, weekly=False):
    """{(site_id, shift_seq): set(room)} of rooms with an overlapping booking on the same day label."""
    by_key = defaultdict(list)
    for b in bookings:
        if b.day is None or b.start_ts is None or b.end_ts is None:
            continue
        by_key[(b.site_id, b.day)].append(b)
    out = defaultdict(set)

    def clock(t):
        return t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6

    for s in shifts:
        for b in by_key.get((s.site_id, s.day), []):
            if weekly:
                hit = clock(b.start_ts) < clock(s.end_ts) and clock(b.end_ts) > clock(s.start_ts)
            else:
                hit = b.start_ts < s.end_ts and b.end_ts > s.start_ts
            if hit:
                out[(s.site_id, s.shift_seq)].add(b.room)
    return out


def plan(shifts, rooms, blocked, minutes=10, two_week=False, threshold=2):
    """List of (site_id, shift_seq, pick_seq, room_seq) in pick order."""
    picks = []
    by_site_rooms = defaultdict(list)
    for r in rooms:
        by_site_rooms[r.site_id].append(r)
    by_site_shifts = defaultdict(list)
    for s in shifts:
        by_site_shifts[s.site_id].append(s)
    for site, site_shifts in by_site_shifts.items():
        taken = set()
        for s in sorted(site_shifts, key=lambda x: x.shift_seq):
            pool = [r for r in by_site_rooms[site] if r.room not in taken]
            if not pool:
                continue
            scores = defaultdict(int)
            for r in pool:
                scores[r.zone] += 1 if r.priority <= threshold else 0
            zone = sorted(scores, key=lambda z: (-scores[z], z))[0]
            if two_week:
                key = lambda r: (r.priority, r.building is None, r.building or "", r.room, r.room_seq)
            else:
                key = lambda r: (r.priority, r.room_seq)
            n = 0
            for r in sorted((r for r in pool if r.zone == zone), key=key):
                if r.room in taken:
                    continue
                if r.room in blocked.get((site, s.shift_seq), set()):
                    continue
                if minutes * n + minutes > s.usable_min:
                    break
                n += 1
                taken.add(r.room)
                picks.append((site, s.shift_seq, n, r.room_seq))
    return picks


def plan_trace(shifts, rooms, blocked, minutes=10, threshold=2):
    """Per shift: (zone, picks, blocked rows skipped, outcome) and the zone scores it saw."""
    outcomes, scores = {}, {}
    by_site_rooms = defaultdict(list)
    for r in rooms:
        by_site_rooms[r.site_id].append(r)
    by_site_shifts = defaultdict(list)
    for s in shifts:
        by_site_shifts[s.site_id].append(s)
    for site, site_shifts in by_site_shifts.items():
        taken = set()
        for s in sorted(site_shifts, key=lambda x: x.shift_seq):
            key = (site, s.shift_seq)
            pool = [r for r in by_site_rooms[site] if r.room not in taken]
            if not pool:
                outcomes[key] = (None, 0, 0, "no_rooms_left")
                continue
            zs = defaultdict(int)
            for r in pool:
                zs[r.zone] += 1 if r.priority <= threshold else 0
            zone = sorted(zs, key=lambda z: (-zs[z], z))[0]
            scores[key] = {(z, n, z == zone) for z, n in zs.items()}
            n = skipped = 0
            stopped = False
            for r in sorted((r for r in pool if r.zone == zone), key=lambda r: (r.priority, r.room_seq)):
                if r.room in taken:
                    continue
                if r.room in blocked.get(key, set()):
                    skipped += 1
                    continue
                if minutes * n + minutes > s.usable_min:
                    stopped = True
                    break
                n += 1
                taken.add(r.room)
            if s.usable_min < minutes:
                outcome = "too_short"
            elif stopped:
                outcome = "budget_full"
            elif n == 0:
                outcome = "all_blocked"
            else:
                outcome = "zone_exhausted"
            outcomes[key] = (zone, n, skipped, outcome)
    return outcomes, scores
