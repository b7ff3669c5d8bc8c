"""Places and their surroundings against trying all pairs."""

from __future__ import annotations

import math
import random

from revstat.operators.nearby import nearby_alternatives

from row_compare import rows_of


def metres(a, b) -> int:
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return round(2 * 6_371_000 * math.atan2(math.sqrt(h), math.sqrt(max(1 - h, 0))))


def test_nearby_alternatives_all_over_the_world(spark):
    """A crowded city, one spot with many places, both sides of longitude 180, the poles and lone islands."""
    draw = random.Random(3)
    spots = [(10 + draw.gauss(0, 0.01), 20 + draw.gauss(0, 0.01)) for _ in range(150)] + [(10.5, 20.5)] * 20
    spots += [(draw.uniform(-3, 3), draw.choice([-1, 1]) * draw.uniform(179, 180)) for _ in range(40)]
    spots += [(draw.choice([-1, 1]) * draw.uniform(89, 90), draw.uniform(-180, 180)) for _ in range(30)]
    spots += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (-90.0, 7.0), (0.0, 180.0), (0.0, -180.0)]
    kinds = ["food", "food, bar", "bar,,bar", "rare", "zoo", "", None]
    rows = [(f"b{i}", 1, *p, draw.choices(kinds, [50, 30, 20, 1, 1, 2, 2])[0]) for i, p in enumerate(spots)]
    left_out = [("moved", 1, 1.0, 1.0, "food"), ("moved", 1, 1.0, 2.0, "food"), ("closed", 0, 10.0, 20.0, "food"), ("lost", 1, 91.0, 0.0, "food"), ("lost", 1, None, 0.0, "food")]
    got = nearby_alternatives(spark.createDataFrame(rows + rows[:9] + left_out, "business_id string, is_open bigint, latitude double, longitude double, categories string"), 4)
    want = []
    sets = {r[0]: {c.strip() for c in (r[4] or "").split(",")} - {""} for r in rows}
    for a in rows:
        near = sorted((metres(a[2:4], b[2:4]), b[0]) for b in rows if a[0] != b[0] and sets[a[0]] & sets[b[0]])
        want += [(a[0], rank, other, far) for rank, (far, other) in enumerate(near[:4], 1)]
    assert rows_of(got) == sorted(want, key=repr)
