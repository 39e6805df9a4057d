"""Tests for clause-level toxicity scoring. The abusive sentences are synthetic test data."""

import random

import pytest

from latchlog.llm import toxicity
from latchlog.llm.grammar import Role, Transducer
from tests.llm import corpus
from tests.support import collect_records


def sum_clause_weights(text):
    return sum(weight for *_, weight in toxicity.ToxicityModel().clauses(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an idiot", 1),
        ("YOU are an idiot", 2),
        ("idiot, you", 2),
        ("You are not an idiot", 0.3),
        ("You aren’t an idiot", 0.3),
        ("Not clever but stupid", 1),
        ("It is not. Idiot", 1),
        ("They said you are an idiot", 0.4),
        ('They said "hello", you idiot', 2),
        ("I will kill you", 2),
        ("I will never kill you", 0.3),
        ("kill the process", 0.1),
        ("an idiotic skill", 0),
        ("Du Trottel", 2),
    ],
)
def test_clause_weight_depends_on_context(text, expected):
    assert sum_clause_weights(text) == pytest.approx(expected)


def test_transducer_composition_matches_sequential_application():
    rng, roles = random.Random(3), list(Role)

    def make_random_arcs():
        return [(rng.randrange(4), rng.choice(roles), rng.random()) for _ in roles]

    first, second = (
        Transducer([make_random_arcs() for _ in range(4)]) for _ in range(2)
    )
    clause = rng.choices(roles, k=300)
    states = [0, 0]
    expected = 0
    for role in clause:
        states[0], intermediate_role, first_weight = first.arcs[states[0]][role]
        states[1], output_role, second_weight = second.arcs[states[1]][
            intermediate_role
        ]
        expected += first_weight * second_weight * (output_role is Role.HIT)
    assert (
        0
        < expected
        == pytest.approx(first.compose(second).weigh((r, 1) for r in clause))
    )


def test_training_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        slurs = [
            f"grax{rng.choice('aeiou')}{rng.choice('lmnrst')}"
            for _ in range(3 * is_toxic)
        ]
        words = [*corpus.generate_words(rng, 60), "fool", *slurs]
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = (
        make_text(True) + " " + corpus.generate_text(rng, 300) + " bystander"
    )
    texts = [make_text(doc_id % 5 == 0) for doc_id in range(500)]
    texts += [corpus.apply_random_edits(rng, duplicated_text, 1) for _ in range(40)]
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_documents(texts)),
        "toxic",
        "score",
    )
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(100, 540)
    ]
    label_rows += [(None, 1), (1, None), (777, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels_df)

    assert not list(model.clauses("bystander fool"))
    held_out = collect_records(
        toxicity.score_toxicity(docs.filter("doc_id < 100"), model)
    )
    assert {row.doc_id for row in held_out if row.score >= 0.3} == set(range(0, 100, 5))


def test_seed_lexicon_scores_full_text_without_positive_labels(spark):
    long_text = corpus.generate_text(random.Random(3), 50_000) + ". İ you idiot!"
    rows = corpus.make_edge_case_documents() + [corpus.document(1, long_text)]
    docs = corpus.create_documents_df(spark, rows)
    model = toxicity.train_toxicity_model(
        docs, spark.sql("SELECT 1L AS doc_id, 0 AS toxic")
    )
    scored = collect_records(toxicity.score_toxicity(docs, model))
    *non_toxic_rows, toxic_row = sorted(scored, key=lambda row: row.score)
    assert len(non_toxic_rows) == len(rows) - 1
    assert all(0 < row.score < 0.05 and not row.clauses for row in non_toxic_rows)
    assert toxic_row.score > 0.8
    assert [
        long_text[clause["start"] : clause["end"]] for clause in toxic_row.clauses
    ] == [" İ you idiot"]
