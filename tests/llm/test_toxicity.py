"""The "insults" and "threats" in these tests are synthetic nonsense words."""

import random

from pyspark.sql.functions import avg, col

from smeltery.llm.queries import read_table
from smeltery.llm.toxicity import ChainSettings, score_categories, train_chain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import create_df

LABEL_COLUMNS = "doc_id bigint, insult int, toxic int"


def generate_filler_text(rng):
    return " ".join(generate_random_words(rng, rng.randint(20, 60)))


def test_classifies_held_out_documents(spark, large_folder):
    docs, labels = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    chain = train_chain(docs, labels.filter("doc_id % 4 != 0"), ["quality", "toxic"])
    scored_df = score_categories(docs.filter("doc_id % 4 = 0"), chain).join(
        labels, "doc_id"
    )
    flagged_rate = avg((col("toxic_score") > 0.5).cast("int"))
    rates = dict(scored_df.groupBy("toxic").agg(flagged_rate).collect())
    assert rates[1] > 0.9 and rates[0] < 0.01


def test_downstream_classifier_uses_upstream_score(spark):
    """Too few rows have a toxic label to select word features, so the insult score is the only signal."""
    rng = random.Random(2)
    insults = ["qux" + letter * 3 for letter in "klmnopqrst"]
    texts = [
        f"{generate_filler_text(rng)} {insults[i // 2 % 10] if i % 2 else 'fine'}"
        for i in range(800)
    ]
    labels = [(i, i % 2, i % 2 if i < 60 else None) for i in range(600)]
    labels += [(None, 1, 1), (1, None, None), (1, 0, 0), (5000, 1, 1)]
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), (1, texts[1])]))
    chain = train_chain(
        docs,
        with_clashing_columns(create_df(spark, LABEL_COLUMNS, labels)),
        ["insult", "toxic"],
    )
    assert len(chain.cues[1]) == 0
    scores = score_categories(docs.filter("doc_id >= 600"), chain).collect()
    assert all((row.toxic_score > 0.5) == row.doc_id % 2 for row in scores)

    long_text = " ".join(generate_random_words(rng, 200_000) + insults[:3])
    edge_case_df = score_categories(
        documents(spark, enumerate([long_text, *EDGE_CASE_TEXTS])), chain
    ).orderBy("doc_id")
    long_text_score, null_score, empty_score, *other_scores = [
        row.insult_score for row in edge_case_df.collect()
    ]
    assert long_text_score > 0.5 and null_score == empty_score == 0
    assert all(0 <= score <= 1 for score in other_scores)


def test_overfit_upstream_classifier_gets_low_weight(spark):
    rng = random.Random(3)
    docs = documents(spark, [(i, generate_filler_text(rng)) for i in range(400)])
    random_labels = [(i, *[rng.randrange(2)] * 2) for i in range(400)]
    settings = ChainSettings(min_evidence=0, max_cues=60)
    chain = train_chain(
        docs,
        create_df(spark, LABEL_COLUMNS, random_labels),
        ["insult", "toxic"],
        settings,
    )
    upstream_score_weight = chain.weights[1][-len(chain.cues[1]) - 1]
    assert upstream_score_weight < 1


def test_max_rows_limits_training_sample(spark):
    docs = documents(spark, [(i, "quxquux" if i % 2 else "fine") for i in range(200)])
    labels = create_df(spark, LABEL_COLUMNS, [(i, 0, i % 2) for i in range(200)])
    assert len(train_chain(docs, labels, ["toxic"]).cues[0]) > 0
    assert (
        len(train_chain(docs, labels, ["toxic"], ChainSettings(max_rows=4)).cues[0])
        == 0
    )
