import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from smeltery.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from smeltery.llm.queries import document_languages, read_table
from tests.llm.support import documents, generate_random_words, with_clashing_columns
from tests.support import to_multiset, create_df

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abklmnéö", "dd": "абвгдежз"}
LABELLED_COLUMNS = "text string, lang string"


def generate_text(seed, **word_counts):
    rng = random.Random(seed)
    return " ".join(
        " ".join(generate_random_words(rng, n, ALPHABETS[lang]))
        for lang, n in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, **{lang: 3000}), lang)
        for lang in ALPHABETS
        for seed in range(5)
    ]
    rows += [(None, "aa"), ("123", "zz"), (generate_text(0, dd=9000), None)]
    return train_language_model(
        with_clashing_columns(create_df(spark, LABELLED_COLUMNS, rows))
    )


def test_accuracy_on_held_out_documents(spark, medium_folder):
    labels_df = read_table(spark, medium_folder, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, medium_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr = avg((col("lang") == col("lang_pred")).cast("int"))
    count, accuracy = held_out_df.agg(F.count("*"), accuracy_expr).first()
    assert count > 200 and accuracy > 0.97


def test_detects_languages_and_shares_in_multilingual_documents(spark, model):
    mixtures = [
        {"aa": 400},
        {"dd": 3},
        {"aa": 280, "bb": 120},
        {"bb": 100, "cc": 250, "dd": 150},
        {"aa": 1000, "cc": 200_000},
    ]
    rows = [
        (i, generate_text(100 + i, **word_counts).title())
        for i, word_counts in enumerate(mixtures)
    ]
    for row in identify_languages(documents(spark, rows), model).collect():
        word_counts = mixtures[row.doc_id]
        expected_shares = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert row.shares == pytest.approx(expected_shares, abs=0.04)
        assert row.lang_pred == max(word_counts, key=word_counts.get)
        assert row.score == pytest.approx(max(expected_shares.values()), abs=0.04)


def test_single_foreign_word_is_ignored(spark, model):
    row = identify_languages(
        documents(spark, [(1, generate_text(7, aa=300, dd=1))]), model
    ).first()
    assert row.shares == {"aa": 1.0}


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == tuple(ALPHABETS)
    for texts in ([None, ""], [" \n", "12 ?!", "😀 — ١٢٣"]):
        result_df = identify_languages(documents(spark, enumerate(texts)), model)
        assert to_multiset(result_df.select("lang_pred", "score")) == to_multiset(
            [("und", 0.0)] * len(texts)
        )


def test_filter_keeps_full_rows_in_selected_languages(spark, model):
    aa_row = (None, generate_text(1, aa=50))
    bb_row = (2, generate_text(2, bb=50))
    docs_df = with_clashing_columns(
        documents(spark, [aa_row, aa_row, bb_row, (3, None), (4, "404")])
    )
    assert to_multiset(filter_by_language(docs_df, model)) == to_multiset(
        docs_df.filter("length(text) > 3")
    )
    assert to_multiset(filter_by_language(docs_df, model, ["bb"])) == to_multiset(
        docs_df.filter("doc_id = 2")
    )


def test_model_without_labelled_data_predicts_undetermined(spark):
    model = train_language_model(create_df(spark, LABELLED_COLUMNS, [("words", None)]))
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
