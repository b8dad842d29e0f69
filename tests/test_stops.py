"""Stop matching against an all-pairs Python version on small made-up stop lists."""

import math
import random
import unicodedata

from horaire.operators import stops


def _words(name):
    folded = "".join(c for c in unicodedata.normalize("NFD", name.upper()) if unicodedata.category(c) != "Mn")
    out, cur = set(), ""
    for ch in folded:
        if ch.isalnum():
            cur += ch
        elif cur:
            out.add(cur)
            cur = ""
    if cur:
        out.add(cur)
    return out


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_match_stops_equals_all_pairs_search(spark):
    rnd = random.Random(11)
    names = ["Gare du Nord", "Mairie", "Église Saint-Paul", "Place de la République", "Lycée Hugo", "Marché"]
    ops_rows, gtfs_rows = [], []
    for i in range(40):
        lat, lon = 48.85 + rnd.uniform(-0.01, 0.01), 2.35 + rnd.uniform(-0.01, 0.01)
        if i == 0:
            lat, lon = 48.8499999, 2.3519999  # on a grid-cell corner (made-up point)
        ops_rows.append((1 + i % 3, 100 + i, "A" if i % 2 else "R", rnd.choice(names).upper(), lat, lon))
        for j in range(rnd.randint(0, 3)):
            gtfs_rows.append(("F1" if j % 2 else "F2", f"ST:{i}:{j}", rnd.choice(names),
                              lat + rnd.uniform(-0.0016, 0.0016), lon + rnd.uniform(-0.0024, 0.0024)))
    op = spark.createDataFrame(ops_rows, "line int, bdgeo int, dir string, stop_name string, lat double, lon double")
    gt = spark.createDataFrame(gtfs_rows, "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double")

    expected = {}
    for line, bdgeo, d, name, lat, lon in ops_rows:
        best = None
        for feed, sid, tname, tlat, tlon in gtfs_rows:
            dist = _haversine((lat, lon), (tlat, tlon))
            if dist > 150:
                continue
            w1, w2 = _words(name), _words(tname)
            jac = len(w1 & w2) / len(w1 | w2)
            key = (-jac, dist, sid, feed)
            if best is None or key < best[0]:
                best = (key, sid, jac, dist)
        expected[(line, bdgeo, d)] = (best[1], round(best[2], 9), round(best[3], 6)) if best else (None, None, None)

    got = {
        (r.line, r.bdgeo, r.dir): (r.stop_id, None if r.jaccard is None else round(r.jaccard, 9),
                                   None if r.distance is None else round(r.distance, 6))
        for r in stops.match_stops(op, gt).collect()
    }
    assert got == expected
    assert any(v[0] is None for v in expected.values()) and any(v[0] is not None for v in expected.values())
