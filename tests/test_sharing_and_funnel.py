"""Shared phones, visit funnels and file keywords on a few made-up lines."""

import datetime as dt
import math

from line_tables import write_lines_table
from lineflow.plans import devices, hits


def test_devices_count_once_while_attached(spark, scratch):
    lines = [
        "0\t10\tp\taa\tx", "5\t20\tp\tAA\tx", "21\t30\tp\tbb\tx",  # one device without a break, moving
        "30\t30\tp\tbb\ty", "31\t40\tp\tbb\tz",  # y meets x for one millisecond, z comes after both
        "0\t9\troam\ta\td", "10\t19\troam\tb\te",
        "-5\t9223372036854775807\tfixed\ta\td", "0\t9\tfixed\ta\td",
        "9\t0\tbad\ta\td",
    ]
    write_lines_table(spark, scratch, "attach_log", [*lines, lines[3]])
    got = {r.phone: tuple(r)[1:] for r in devices.phone_sharing_report(spark, scratch).collect()}
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    utc = {k: (*v[:3], v[3].astimezone(dt.timezone.utc).replace(tzinfo=None), v[4]) for k, v in got.items()}
    assert utc == {"p": (3, 2, 2, at(30), "shared"), "roam": (2, 2, 1, at(0), "roaming"), "fixed": (1, 1, 1, at(-5), "fixed")}


def test_funnel_takes_steps_in_order(spark, scratch):
    visit = lambda who, start, *pages: [f"{who}\t{page}\t{start + i}" for i, page in enumerate(pages)]
    lines = [
        *visit("a", 0, "/search?q=1", "/x", "/product/1", "/search", "/cart"),
        *visit("a", 50_000, "/search/"),
        *visit("b", 0, "/cart", "/product", "/search"),  # backwards: only the first step
        *visit("c", 0, "search", "/Search", "/searching"),
        *visit("c", 90_000, "/product"),
    ]
    write_lines_table(spark, scratch, "hit_log", lines)
    got = {(r.day.day, r.step): (r.section, r.sessions, r.visitors, r.share) for r in hits.visit_funnel(spark, scratch).collect()}
    assert got == {
        (1, 1): ("search", 3, 2, 0.75), (1, 2): ("product", 1, 1, 0.25), (1, 3): ("cart", 1, 1, 0.25),
        (2, 1): ("search", 0, 0, 0.0), (2, 2): ("product", 0, 0, 0.0), (2, 3): ("cart", 0, 0, 0.0),
    }
