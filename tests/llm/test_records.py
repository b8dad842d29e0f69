"""Web archive round trip, personal data against plain patterns, and neighbours against all pairs."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from horaire.llm import archive, disclosure, neighbours
from horaire.llm.staging import new_folder


def test_archive_gives_records_back(spark):
    big = "é" * 600
    pages = [(1, "http://a.example/", big), (2, "http://b.example/\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (3, None, "small")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    stored = archive.write_archive(table, new_folder(spark, "test-archive"))
    assert stored.payloads().count() == 3
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in archive.read_archive(stored).collect())
    want = [(i, len(h := (html or "").encode()), hashlib.sha1(h).hexdigest(), *(("revisit", 2) if i == 1 else ("response", 0))) for i, _, html in pages]
    assert got == sorted(want)
    records = [bytes(r.record) for r in archive.restore_records(stored).collect()]
    assert sum(r.endswith(b"\r\n\r\n" + big.encode() + b"\r\n\r\n") for r in records) == 1


def test_personal_data(spark, docs):
    """Addresses and numbers are made up for the test."""
    texts = {
        1: "🙂 mail a.b@c.example, b@c", 2: "1.2.3.4 999.1.1.1 001.002.003.004", 3: "4111 1111 1111 1111 or 4111 1111 1111 1112",
        4: "+1 (743) 555-3824 +12 345", 5: None, 6: "1" * 4000 + "@x.example", 7: "a@b.c%d@e.f",
    }
    got = {r.doc_id: disclosure_text(r.base) for r in disclosure.find_personal_data(docs(list(texts.items()))).collect()}
    assert got == {1: "email:7:20", 2: "ip:0:7,ip:18:33", 3: "card:0:19", 4: "phone:0:17", 5: "", 6: "email:0:4010", 7: "email:0:5,email:5:11"}


def disclosure_text(spans):
    return ",".join(f"{s.kind}:{s.start}:{s.stop}" for s in spans)


def test_words_that_reveal_an_address(docs):
    """A made-up name that only ever stands by one address reveals it; common words don't."""
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["red", "green", "blue", "grey", "pink", "teal"]) for _ in range(12))
    rows = [(i, f"{plain()} Zebulon {rng.choice(['of', 'at', 'by'])} z@home.example {plain()}") for i in range(8)]
    rows += [(100 + i, plain()) for i in range(60)] + [(500, "ask zebulon now")]
    found = {r.doc_id: r for r in disclosure.find_personal_data(docs(rows)).collect()}
    assert [s.value for s in found[500].spans] == ["zebulon"]
    assert not any(s.value in ("red", "green") for r in found.values() for s in r.spans)


def test_a_fixed_signature_reveals_its_address(docs):
    """Made-up letters end with one signature, whose name stands far from the address; copies of one letter prove nothing."""
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice(["red", "green", "blue", "grey", "pink", "teal"]) for _ in range(12))
    rows = [(i, f"{plain()} Quillon red green blue grey pink q@home.example") for i in range(20)]
    rows += [(100 + i, "Marlow red m@away.example") for i in range(20)] + [(200 + i, plain()) for i in range(60)]
    rows += [(500, "ask quillon or marlow at home"), (None, "ask quillon")]
    found = {r.doc_id: r for r in disclosure.find_personal_data(docs(rows)).collect()}
    assert [s.value for s in found[500].spans] == [s.value for s in found[None].spans] == ["quillon"]
    assert found[500].redacted in ("ask [general] or marlow at home", "ask [removed] or marlow at home")
    assert found[100].redacted == "Marlow red [email]"


def test_redacting(spark):
    spans = disclosure.entities(F.col("text"), "email")
    row = spark.createDataFrame([("to a@b.example now",)], "text string").select(disclosure.redact(F.col("text"), spans)).first()
    assert row[0] == "to [email] now"
    both = F.expr("array(named_struct('start', 0, 'stop', 4, 'kind', 'card'), named_struct('start', 2, 'stop', 6, 'kind', 'phone'))")
    assert spark.range(1).select(disclosure.redact(F.lit("12345678"), both)).first()[0] == "[card]78"


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (50, rows[50][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    good = {i: v for i, v in rows if v and any(v) and not math.isnan(v[0])}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    hits = 0
    assert set(got) == {i for i in good if i % 50 == 0}
    for q, found in got.items():
        best = sorted((-round(cosine(good[q], v), 9), i) for i, v in good.items() if i != q)[:5]
        hits += len({i for _, i in best} & set(found.values()))
        assert sorted(found) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * len(got)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
