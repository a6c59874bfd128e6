"""Languages told apart on made-up sentences, and the odd rows."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from helpers import ODD_ROWS, documents
from strata.llm.language_id import fit_duel, fit_languages, gram_counts, identify_languages

# Common words of each language, from which the tests make up texts.
WORDS = {
    "en": "the of and with that this from have which their would there about when".split(),
    "de": "der die und mit dass dieser von haben welche ihre würde dort über wenn".split(),
    "fr": "le la et avec que ceci depuis avoir lequel leur serait là quand où".split(),
    "es": "el los y con que esto desde haber cual sus sería allí cuando donde".split(),
    "zz": "qua xoq zuu vxi qoq xuz ziv quq xix voz uzq ixo zqa vuv".split(),
}


def corpus(spark, per_language, seed=0):
    draw = random.Random(seed)
    rows = [(lang, " ".join(draw.choices(words, k=draw.randrange(3, 40)))) for lang, words in WORDS.items() for _ in range(per_language)]
    draw.shuffle(rows)
    frame = documents(spark, [(i, text, lang) for i, (lang, text) in enumerate(rows)])
    return frame.withColumn("lang", F.col("source")), dict(enumerate(lang for lang, _ in rows))


def test_held_out_texts_are_told_apart(spark):
    docs, truth = corpus(spark, 120)
    rows = identify_languages(docs).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_hidden_columns_do_not_matter(spark):
    docs, _ = corpus(spark, 40)
    model = fit_languages(docs)
    again = fit_languages(docs.withColumn("source", F.lit("x")).withColumn("n_chars", F.lit(1)))
    assert np.array_equal(model.weights, again.weights)


def test_odd_rows(spark):
    docs, _ = corpus(spark, 40)
    odd = documents(spark, [*ODD_ROWS, (20, "12 345 -- 6!"), (21, "der " * 300_000), (22, "漢")])
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs.where("doc_id >= 30").unionByName(odd)).collect()}
    assert {found[i] for i in (2, 3, 4, 20)} == {"und"}
    assert found[21] == "de" and found[22] in WORDS and found[None] in WORDS


def test_without_a_language_to_learn_all_is_undetermined(spark):
    found = identify_languages(documents(spark, ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS) and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert identify_languages(documents(spark, [])).count() == 0


def test_one_language_wins_every_text(spark):
    docs = documents(spark, ODD_ROWS).withColumn("lang", F.lit("is"))
    assert {r.lang_pred for r in identify_languages(docs).where("doc_id in (1, 5)").collect()} == {"is"}


def test_long_texts_are_counted_whole():
    text = "abc é" * 200_000
    data = f" {text} ".encode()
    assert gram_counts(text).sum() == sum(len(data) - n + 1 for n in (2, 3, 4))


def test_a_duel_separates_its_sides():
    features = [np.array([0, 1]), np.array([0, 2])] * 20
    weights, offset = fit_duel(features, [np.array([0.5, 0.5])] * 40, np.arange(40) % 2 == 0)
    assert weights[1] > 0 > weights[2] and 0.5 * (weights[0] + weights[1]) + offset > 0.9
