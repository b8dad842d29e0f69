"""Language, toxicity and mixing by held-out accuracy and totals; encoding by exact comparison."""

import random

import pytest
from pyspark.sql import functions as F

from horaire.llm import language, mixing, pieces, toxicity
from horaire.llm.sampling import held_out
from horaire.sources.storage import read_table


def test_language_of_held_out_documents(spark, sf_small):
    found = language.identify_documents(spark, sf_small).join(read_table(spark, sf_small, "documents").select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark):
    model = language.LanguageModel(("en",))
    assert [model.predict(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert model.predict("word") == ("en", 1.0)
    table = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    assert language.identify(table, language.fit_language_model(table)).first().lang_pred == "und"


def test_toxicity_of_held_out_documents(spark):
    """Texts made up for the test: toxic ones hold one of three words."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["Nitwit!", "dunce", "blockhead,"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table, table.select("doc_id", "toxic"))
    scored = toxicity.score_texts(table, index).join(table, "doc_id").filter(held_out() & F.col("toxic").isNotNull())
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.98
    assert toxicity.score_texts(table, index).count() == 602


def test_rare_insults_are_found(spark):
    """Texts made up for the test: each of 20 insults is in few examples."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvz") for _ in range(7))
    common, insults = [word() for _ in range(300)], [word() for _ in range(20)]
    rows = [(i, " ".join([*rng.sample(common, 20), *([insults[i // 5 % 20]] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table, table.select("doc_id", "toxic"))
    scored = toxicity.score_texts(table, index).join(table, "doc_id").filter(held_out())
    right = {r.toxic: r.right for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.9 and right[0] > 0.9
    alone, amid = (index.vector(toxicity.TermCounts(index.terms)(t)) for t in (insults[0], " ".join([insults[0], *common])))
    assert index.nearest(*alone, 1)[1][0] > 1.5 * index.nearest(*amid, 1)[1][0]


@pytest.mark.parametrize("shares", [(0.2, 0.2), (0.03, 0.03), (0.3, 0.02)])
def test_block_bounds_find_the_exact_nearest(shares):
    """Terms that are frequent in the examples, rare, or both in turn."""
    import numpy as np

    rng = np.random.default_rng(1)
    share = np.resize(shares, (30, 1))
    weights = np.where(rng.random((30, 1000)) < share, rng.random((30, 1000)), 0).astype(np.float32)
    term, example = np.nonzero(weights)
    postings = toxicity.Postings(term, example, weights[term, example], 30, 1000)
    index = toxicity.ExampleIndex({}, np.ones(30), np.arange(1000), np.zeros(1000), postings, np.zeros(1), np.zeros(1), 0.0)
    at, w = np.array([2, 7, 19]), np.array([0.5, 0.6, 0.4])
    cos = w @ weights[at]
    found, near = index.nearest(at, w, 10)
    assert found.tolist() == np.lexsort((np.arange(1000), -cos.round(6)))[:10].tolist()
    without, _ = index.nearest(at, w, 10, leave=int(found[0]))
    assert without.tolist()[:9] == found.tolist()[1:]


def test_stored_term_counts_are_those_of_the_texts(spark):
    """Texts made up for the test, more than are counted at a time."""
    terms = {t: i for i, t in enumerate(("word", "abcd-", "abcde", "abcdef-", "x"))}
    texts = [None, "", "x X word", "abcdefg abcde, w0rd", *["word " * (i % 3) for i in range(2 * toxicity.TEXTS_TOGETHER)]]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    stored = toxicity.count_terms(table, terms).toPandas().sort_values("doc_id")
    row, at, n = toxicity.read_counts(stored)
    want = [(i, t, c) for i, text in enumerate(texts) for t, c in zip(*(x.tolist() for x in toxicity.TermCounts(terms)(text)))]
    assert list(zip(row.tolist(), at.tolist(), n.tolist())) == want
    assert want[:5] == [(2, 0, 1), (2, 4, 2), (3, 1, 2), (3, 2, 1), (3, 3, 1)]


def test_targets_share_out_what_capped_sources_leave():
    got = mixing.source_targets({"a": 10, "b": 1000, None: 100})
    assert got == {"a": 30.0, "b": pytest.approx(780.0), None: 300.0} or sum(got.values()) == pytest.approx(1110)
    assert all(t <= 3 * s for t, s in zip(got.values(), (10, 1000, 100)))


def test_mix_meets_targets_and_repeats_itself(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    rows = mixing.mix(docs).collect()
    taken = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(v) - target) <= 0.02 * target for (_, target), v in taken.items())
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_encoding_equals_the_library(codec):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    rng = random.Random(2)
    signs = "abetinos  ▁\n.,1'éß日🙂\x00"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    texts += ["", " ", "a" * 3000, "the unbelievable internationalisation", " " * 37 + "q  ", "</s> <0x0A>"]
    for text, ids in zip(texts, library.encode(texts)):
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_new_words_of_many_texts_are_merged_together(codec):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    rng = random.Random(3)
    # Made-up words: with rare letters, and some too long to be merged with others.
    texts = [" ".join("".join(rng.choices("aeinrst.\nß日🙂", k=rng.choice((3, 9, 60)))) for _ in range(5)) for _ in range(2 * pieces.TEXTS_TOGETHER + 1)]
    alone = []
    codec.words.clear()
    codec.words.encode = lambda word: alone.append(word) or codec.encode_word(word)
    assert list(codec.encode_all([None, *texts])) == [[], *library.encode(texts)]
    assert alone and min(map(len, alone)) > pieces.LONGEST_TOGETHER


def test_encoding_a_table(codec, docs):
    got = {r.doc_id: (r.n_tokens, r.decoded) for r in pieces.encode_texts(docs([(1, None), (2, "Hi  there")]), pieces.read_model()).collect()}
    assert got[1] == (1, "") and got[2][1] == "Hi  there"
