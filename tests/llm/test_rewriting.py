"""Infilling, sharding and tokenizer alignment against plain versions over small, partly odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from horaire.llm import alignment, infilling, sharding
from horaire.llm.staging import new_folder

ODD_TEXTS = [None, "", "\n", "\n\n", "no line end", "a\n\nb\n", "has <S> inside\nb\n", "<\n<\n>", "é🙂\r\nü\n", "x" * 50_000 + "\n" + "y\n" * 20_000]


def plain_rewrite(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    return n, form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_infilling_equals_a_plain_version_and_restores(docs):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choice("ab<>PSM \n") for _ in range(draw.randrange(300))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(3, "again\n"), (3, "again\n"), (None, "one\ntwo\n")]
    got = infilling.fill_in_middle(docs(rows)).select("*", infilling.restore().alias("back")).collect()
    want = Counter((i, *plain_rewrite("" if i is None else i, t), t or "") for i, t in rows)
    assert Counter(tuple(r) for r in got) == want


def test_line_list_finds_every_rank():
    lines = ["x" * (i % 7) + "\n" for i in range(1000)]
    found = infilling.LineList("".join(lines))
    assert [found.offset(r) for r in range(1001)] == [sum(map(len, lines[:r])) for r in range(1001)]


def test_infilling_of_no_rows(docs):
    assert infilling.fill_in_middle(docs([])).collect() == []


def shard_rows(spark, frame, **options):
    return sharding.assign_shards(frame, new_folder(spark, "maps"), **options).collect()


def test_shards_have_near_equal_bytes_and_gapless_places(spark, docs):
    rows = [(i, "wörd " * (i % 90)) for i in range(3000)] + [(None, None), (None, ""), (1, "wörd ")]
    got = shard_rows(spark, docs(rows))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode()) + 1) for i, t in rows)
    places = defaultdict(list)
    sizes = Counter()
    for r in got:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(places) == list(range(8)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in got)


def test_equal_rows_are_dealt_over_shards(spark, docs):
    got = shard_rows(spark, docs([(5, "the same text")] * 1000 + [(i, "other text") for i in range(1000)]), slots=64)
    per_shard = Counter(r.shard for r in got)
    assert len(per_shard) == 8 and max(per_shard.values()) < 350


def test_no_rows_make_a_map_of_empty_slots(spark, docs):
    folder = new_folder(spark, "maps")
    assert sharding.assign_shards(docs([]), folder, slots=16).collect() == []
    assert spark.read.parquet(f"{folder}/version=1").agg(F.count("*"), F.sum("bytes")).first() == (16, 0)


def test_a_new_shard_only_receives_slots(spark):
    sizes = spark.createDataFrame([(i, 1000 + i % 13) for i in range(256)], "virtual_slot int, bytes long")
    before = {r.virtual_slot: r.shard for r in sharding.rebalance(sizes, 4, slots=256).collect()}
    first = spark.createDataFrame(list(before.items()), "virtual_slot int, shard int")
    after = {r.virtual_slot: r.shard for r in sharding.rebalance(sizes, 5, first, slots=256).collect()}
    assert len(after) == 256 and {after[s] for s in after if after[s] != before[s]} == {4}
    assert max(Counter(after.values()).values()) <= 53


def test_shards_are_written_whole(spark, docs):
    frame = docs([(i, f"text {i}") for i in range(200)])
    folder = new_folder(spark, "shards")
    slot_map = sharding.rebalance(sharding.slot_sizes(sharding.with_slot(frame, 64)), 3, slots=64)
    sharding.write_shards(frame, slot_map, folder, slots=64)
    back = spark.read.parquet(folder)
    assert sorted(tuple(r) for r in back.select(frame.columns).collect()) == sorted(tuple(r) for r in frame.collect())
    assert back.select("shard").distinct().count() == 3


@pytest.fixture(scope="module")
def models():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_alignment(rows, models):
    """All pairs of tokens of each text, with the byte ranges that the tokenizers' own libraries report."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    byte_level.encode_special_tokens = True
    letters = alignment._byte_letters()

    def ranges(tokens):
        ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
        return [(e - len(t), e) for t, e in zip(tokens, ends)]

    counts, per_row = Counter(), []
    for doc_id, text in rows:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        said_a = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        said_b = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(said_a) == b"".join(said_b) == f" {text}".encode():
            a, b, said_a, said_b = [], [], [], []
        at_a, at_b = ranges(said_a), ranges(said_b)
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        within = lambda ids, at, low, high: ",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high)
        groups = [within(a, at_a, low, high) + "|" + within(b, at_b, low, high) for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e]
        counts.update(links)
        per_row.append((doc_id, a, b, groups, links))
    top = defaultdict(int)
    for (_, j), n in counts.items():
        top[j] = max(top[j], n)
    return Counter(
        (d, len(a), len(b), len(g), len(x), sum(counts[p] == top[p[1]] for p in x), sum(counts[p] for p in x), ";".join(g)) for d, a, b, g, x in per_row)


def test_alignment_equals_all_pairs_of_tokens(docs, models):
    draw = random.Random(2)
    words = ["the", "Straße", "12,345", "naïve", "日本語", "🙂", "</s>", "<|endoftext|>", "foo_bar", "\t", "\n\n", "  ", "it's", "x" * 40]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(60)]
    rows = list(enumerate([None, "", " ", "a▁b", "  lead", "nul\0", "z" * 600, *texts])) + [(9, "the the"), (9, "the the"), (None, "the")]
    got = alignment.align_tokenizers(docs(rows).repartition(3), *models).collect()
    assert Counter(tuple(r) for r in got) == plain_alignment(rows, models)


def test_alignment_of_no_rows(docs, models):
    assert alignment.align_tokenizers(docs([]), *models).collect() == []
