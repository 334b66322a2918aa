"""Evaluate the toxicity model on held-out rows. The insults and group names are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.factorization import fit
from tallyworks.llm.tables import DOCUMENT_SCHEMA, LABEL_SCHEMA
from tallyworks.llm.terms import TermHasher
from tallyworks.llm.toxicity import toxicity_score, train_toxicity, remove_toxic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    executed_plan,
    create_df,
    sample_data_dir,
    collect_tuples,
    write_parquet,
)

INSULTS = ["zorb", "quax", "blix"]
GROUPS = ["jyts", "wofs", "hexs"]


def _labelled_texts(count: int) -> list[tuple[str, int]]:
    return [
        (
            generate_text(seed, 40) + (" zorb quax" if seed % 5 == 0 else ""),
            int(seed % 5 == 0),
        )
        for seed in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_flags = zip(*_labelled_texts(200))
    labels_df = create_df(
        spark,
        [(doc_id, 1, label) for doc_id, label in enumerate(toxic_flags)],
        LABEL_SCHEMA,
    )
    return train_toxicity(make_documents(spark, texts), labels_df)


def test_factors_learn_interactions_that_linear_model_cannot():
    rng, texts, labels = random.Random(1), [], []
    for _ in range(1500):
        is_mixed = rng.random() < 0.5
        pool = rng.choice([INSULTS, GROUPS])
        pair = (
            [rng.choice(INSULTS), rng.choice(GROUPS)]
            if is_mixed
            else rng.sample(pool, 2)
        )
        texts.append(" ".join([*pair, *rng.sample("abcdefghijklmnop", 4)]))
        labels.append(int(is_mixed))
    features, labels = TermHasher()(texts), np.array(labels)

    def compute_accuracy(num_factors: int) -> float:
        scores = fit(features[:1000], labels[:1000], num_factors).probabilities(
            features[1000:]
        )
        return np.mean((scores > 0.5) == labels[1000:])

    assert compute_accuracy(0) < 0.75
    assert compute_accuracy(4) > 0.97


def test_score_matches_factorization_machine_formula(model):
    [terms] = TermHasher()([generate_text(999, 30)])
    columns = model.columns_of(terms)
    values = model.evidence[columns] + 0.5 / np.sqrt(len(columns))
    weights, *factors = model.parameters[:, columns] * values
    interaction_sum = np.triu(np.transpose(factors) @ factors, 1).sum()
    expected = 1 / (1 + np.exp(-(model.bias + weights.sum() + interaction_sum)))
    assert model.probabilities([terms])[0] == pytest.approx(expected)


def test_held_out_recall_and_precision_meet_thresholds(spark):
    labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored_rows = collect_tuples(
        queries.toxicity_scores(spark, sample_data_dir("sf0.1"))
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    outcomes = [
        (labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name: str, flip_held_out: bool) -> list[tuple]:
        rows = list(enumerate(_labelled_texts(90)))
        flip_mask = [
            flip_held_out and zlib.crc32(str(doc_id).encode()) % 3 == 1
            for doc_id, _ in rows
        ]
        labels = [(doc_id, 0, label ^ flip_mask[doc_id]) for doc_id, (_, label) in rows]
        documents = [(doc_id, text, name, name) for doc_id, (text, _) in rows]
        write_parquet(tmp_path / name / "labels.parquet", labels, LABEL_SCHEMA)
        write_parquet(tmp_path / name / "documents.parquet", documents, DOCUMENT_SCHEMA)
        return sorted(
            collect_tuples(queries.toxicity_scores(spark, str(tmp_path / name)))
        )

    assert compute_scores("true", False) == compute_scores("flipped", True)


def test_filters_untruncated_long_texts_and_edge_cases_without_shuffle(spark, model):
    long_text = generate_text(7, 200_000)
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "a"), (3, "a")]
    documents_df = create_df(
        spark, [*clean_rows, (99, long_text + " zorb, QUAX!")], TEXT_SCHEMA
    )
    filtered_df = remove_toxic(
        with_conflicting_columns(documents_df, ["score", "key"]), model
    )
    assert_rows_equal(filtered_df, [(*row, "clash", "clash") for row in clean_rows])
    assert "Exchange" not in executed_plan(filtered_df)


def test_score_defaults_to_half_without_valid_labels(spark):
    documents_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), ["toxic", "size"]
    )
    labels_df = create_df(
        spark, [(0, 1, None), (None, 1, 1), (1, 1, 7), (500, 1, 1)], LABEL_SCHEMA
    )
    score = toxicity_score(spark, train_toxicity(documents_df, labels_df), "text")
    assert set(collect_tuples(documents_df.select(score))) == {(0.5,)}
    assert documents_df.limit(0).select(score).isEmpty()


@pytest.mark.parametrize(
    "bounds, rows", [({}, 30), ({"max_rows": 7}, 7), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_limits_and_is_deduplicated(
    spark, monkeypatch, bounds, rows
):
    documents_df = make_documents(spark, [f"{i:010}" for i in range(30)] * 2)
    labels_df = documents_df.union(documents_df).select("doc_id", lit(0).alias("toxic"))
    monkeypatch.setattr(
        "tallyworks.llm.toxicity.fit", lambda sample, labels, factors: len(sample)
    )
    assert train_toxicity(documents_df.union(documents_df), labels_df, **bounds) == rows
