"""Sessions, error rates, word pairs and department history on a few made-up lines."""

from line_tables import write_lines_table
from lineflow.plans import access, staff

START = 1_790_812_800  # 2026-10-01 00:00 UTC


def line(ms, phone="13800000000", host="h.com", up=1, down=2, status="200"):
    return f"{START * 1000 + ms} \t{phone}\tAA:net\t10.0.0.1\t{host}\tc\t1\t1\t{up}\t{down}\t{status}"


def test_phone_sessions_split_after_the_gap(spark, scratch):
    times = [0, 1_800_000, 3_600_001, 3_600_900, 9_000_000]
    lines = [line(t) for t in times] + [line(5, phone="13900000000", up=-4), "bad"]
    write_lines_table(spark, scratch, "access_log", lines + [lines[0]], ids=[*range(len(lines)), 0])
    got = access.phone_sessions(spark, scratch).orderBy("phone", "session_no").collect()
    assert [(r.phone[:3], r.session_no, r.duration_s, r["lines"], r.total) for r in got] == [
        ("138", 1, 1800, 2, 6),
        ("138", 2, 0, 2, 6),
        ("138", 3, 0, 1, 3),
        ("139", 1, 0, 1, -2),
    ]


def test_host_error_rates_and_hourly_phones(spark, scratch):
    lines = [line(0), line(1, status="404"), line(2, host="", status="304"), line(3_600_000, phone="13900000000")]
    write_lines_table(spark, scratch, "access_log", lines)
    got = {(r.host, r.hour.hour): (r["lines"], r.errors, r.error_rate) for r in access.host_error_rates(spark, scratch).collect()}
    assert got == {("h.com", 0): (2, 1, 0.5), (None, 0): (1, 1, 1.0), ("h.com", 1): (1, 0, 0.0)}
    hours = access.hourly_unique_phones(spark, scratch).orderBy("hour").collect()
    assert [(r.phones, r["lines"]) for r in hours] == [(1, 3), (1, 1)]


def test_department_history_has_one_row_per_period(spark, scratch):
    names = ["7\tone\tx", "07\tone\tx", "8\tother", "7\ttwo\tx", "bad", "7\tone\tx"]
    write_lines_table(spark, scratch, "dept_lines", names)
    got = sorted(staff.dept_history(spark, scratch).collect(), key=lambda r: r.from_line_id)
    assert got == [(7, "one", 0, 3), (8, "other", 2, None), (7, "two", 3, 5), (7, "one", 5, None)]


def test_traffic_cube_counts_each_phone_once_per_combination(spark, scratch):
    day = 86_400_000
    seen = [(p, d, h, c) for p in ("13", "15", "x", "") for d in (0, 1, None) for h in ("a", "b", "") for c in ("", "k") if (len(p) + (d or 0) + 2 * len(h + c) + (h == "b")) % 3]
    seen += seen[::2] + [("13", 0, "A", "k"), ("", None, "", "")]
    at = lambda d: "-" if d is None else f"{START * 1000 + d * day} "
    lines = [f"{at(d)}\t{p}\tAA:net\t10.0.0.1\t{h}\t{c}\t1\t1\t{i}\t-2\t200" for i, (p, d, h, c) in enumerate(seen)]
    write_lines_table(spark, scratch, "access_log", lines + lines[:3] + ["bad"], ids=[*range(len(lines)), 0, 1, 2, len(lines)])
    want = {}
    for i, (p, d, h, c) in enumerate(seen):
        values = (None if d is None else d + 1, {"13": 0, "15": 1}.get(p, 2), h or None, c or None)
        for subset in range(16):
            inside = [bool(subset >> k & 1) for k in range(4)]
            names = ",".join(name for name, used in zip(access.CUBE, inside) if used)
            cell = want.setdefault((names, *[v if used else None for v, used in zip(values, inside)]), [0, set(), 0])
            cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] | {p}, cell[2] + i - 2
    got = access.traffic_cube(spark, scratch).collect()
    found = {(r.split_by, r.day and r.day.day, r.bucket, r.host, r.category): (r["lines"], r.phones, r.total) for r in got}
    assert len(got) == len(found) and found == {k: (n, len(phones), total) for k, (n, phones, total) in want.items()}


def test_phone_profiles_of_busy_and_other_phones(spark, scratch):
    phones = [f"{13 + i % 3}-{i}" for i in range(240)]
    seen = [(p, i * 7 % 5, i % 3, i * 11 % 4) for i, p in enumerate(phones * 2 + ["", "15-busy"] * 90)]
    seen = [(p, "aB:"[: h % 3] + "x", ["", "h", "H", "é", "a.b"][h], ["", "k", "K"][c], None if t == 3 else t) for p, h, c, t in seen]
    lines = [
        f"{'-' if t is None else f'{START * 1000 + t * 3_600_000} '}\t{p}\t{mac}:net\t10.0.0.1\t{host}\t{c}\t1\t1\t{i % 4}\t-1\t200"
        for i, (p, mac, host, c, t) in enumerate(seen)
    ]
    write_lines_table(spark, scratch, "access_log", lines + lines[:5] + ["bad"], ids=[*range(len(lines)), *range(5), len(lines)])
    sums = {}
    for i, (p, mac, host, c, t) in enumerate(seen):
        of = sums.setdefault(p, {"mac": {}, "host": {}, "category": {}, "hour": {}})
        for kind, value in (("mac", mac.split(":")[0].upper()), ("host", host or None), ("category", c or None), ("hour", t)):
            if value is not None:
                of[kind][value] = of[kind].get(value, 0) + (1 if kind == "hour" else i % 4 - 1)
    most = lambda found: min(found, key=lambda v: (-found[v], v.encode() if isinstance(v, str) else v), default=None)
    want = {
        p: (sum(of["mac"].values()), len(of["mac"]), len(of["host"]), most(of["host"]), most(of["category"]), most(of["mac"]), most(of["hour"]))
        for p, of in sums.items()
    }
    got = access.phone_profiles(spark, scratch).collect()
    assert {r.phone: tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert {r.phone: r["lines"] for r in got} == {p: sum(x[0] == p for x in seen) for p in want}
    write_lines_table(spark, f"{scratch}/empty", "access_log", [])
    assert access.phone_profiles(spark, f"{scratch}/empty").collect() == []
