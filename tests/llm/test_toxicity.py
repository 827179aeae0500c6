import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm import gru
from moodwire.llm.queries import toxicity_scores
from moodwire.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, generate_words, stored, text

FAST_TRAINING = TrainingConfig(steps_per_phase=40)


def with_insult(length, seed, position, suffix="o"):
    """Generate synthetic text with a made-up insult ("Zorg" plus a suffix) at a word position."""
    words = generate_words(length, seed)
    return " ".join([*words[:position], f"Zorg{suffix}!", *words[position:]])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, with_insult(80, n, n % 80, text(1, n))) for n in range(60)]
    rows += [(n, text(80, n)) for n in range(60, 260)] + [
        (300, None),
        (301, ""),
        (None, "zorg"),
    ]
    label_rows = [(n, int(n < 60)) for n in range(250)] + [
        (250, None),
        (251, 7),
        (300, 1),
        (None, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows * 2), labels(spark, label_rows * 2), FAST_TRAINING
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        key: value.astype(float)
        for key, value in gru.initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 3, 2))
    mask = np.arange(4)[:, None] < [4, 2]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = gru.ForwardPass(weights, inputs, mask).logits
            values[index] += 1e-6
            numerical_grad = (
                (gru.ForwardPass(weights, inputs, mask).logits - base_logits)
                @ logit_grads
                / 1e-6
            )
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def test_detects_unseen_insult_spelling_at_any_position(model):
    toxic_texts = [with_insult(70, 999, position, "qxyz") for position in range(71)]
    assert model.score_texts(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.score_texts(pa.array([text(70, seed) for seed in range(900, 999)])).max()
        < 0.5
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    contents = [
        None,
        "",
        "?!",
        "x" * 100_000,
        text(60_000, 1),
        with_insult(60_000, 1, 60_000),
    ]
    docs = documents(spark, [*enumerate(contents), (None, "")], extra=["toxicity"])
    scores = [row.toxicity for row in score_toxicity(docs, model).collect()]
    assert scores[:3] == [0, 0, 0]
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [
        0,
        1,
        2,
        3,
        4,
        None,
    ]


def test_save_and_load_preserves_scores(model, folder):
    model.save(f"{folder}/model.npz")
    texts = pa.array([text(50, 1), with_insult(50, 2, 9)])
    loaded = ToxicityModel.load(f"{folder}/model.npz")
    assert loaded.score_texts(texts).tolist() == model.score_texts(texts).tolist()


@pytest.mark.parametrize(("marks", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, expected):
    model = train_toxicity_model(
        documents(spark, [(1, "a b")]), labels(spark, marks), FAST_TRAINING
    )
    assert model.score_texts(pa.array(["a b", "c"])) == pytest.approx(
        expected, abs=0.001
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, large_tables):
    labels_by_doc = {row["doc_id"]: row for row in stored(large_tables, "labels")}
    rows = toxicity_scores(spark, large_tables).filter("held_out").collect()
    labelled_predictions = [
        (labels_by_doc[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in labels_by_doc
    ]
    # Exclude low-quality documents from recall: some are labelled toxic but contain no insult.
    predictions_for_toxic = [
        predicted
        for label, predicted in labelled_predictions
        if label["toxic"] and label["quality"]
    ]
    assert np.mean(predictions_for_toxic) > 0.95
    assert (
        np.mean(
            [label["toxic"] for label, predicted in labelled_predictions if predicted]
        )
        > 0.9
    )
