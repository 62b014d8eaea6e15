"""Tests for the toxicity model's gradients, sliding windows and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from demandflow.llm import queries, recurrent
from demandflow.llm.toxicity import (
    SampleConfig,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from demandflow.llm.toxicity_model import NetworkConfig, ToxicityModel
from demandflow.llm.word_windows import WordWindows
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, create_df

# Made-up insults that share a stem.
INSULTS = ["grumpf", "grumpfer", "grumpfing", "grumpfish"]
TEXTS = [
    f"{generate_text(n)} {INSULTS[n % 4] * (n % 5 == 0)} {generate_text(-n, 30)}"
    for n in range(300)
]
TOXICITY_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        TOXICITY_LABELS
        + TOXICITY_LABELS[:9]
        + [(None, 1), (1, None), (2, 7), (999, 1)],
    )
    return train_toxicity(
        documents(spark, [*enumerate(TEXTS), (None, None)]), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1, 1, 0])
    mask = (np.arange(5)[:, None] < [5, 1, 3, 4]).astype(float)

    def compute_loss():
        logits = recurrent.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grad = recurrent.compute_gradients(
        weights, inputs, mask, labels
    )
    for values, grad in [
        (inputs, input_grad),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    windows = WordWindows(pa.array(["A b, c-D e É", "", "?!", "x"]), width=3, stride=2)
    word_ids, mask = windows.take(slice(None))
    words = np.array(windows.words.cast(pa.string()).to_pylist())
    actual = [
        "".join(words[ids[window_mask > 0]])
        for ids, window_mask in zip(word_ids.T, mask.T)
    ]
    assert list(zip(windows.owners, actual)) == [
        (0, "abc"),
        (0, "cde"),
        (0, "eé"),
        (3, "x"),
    ]


def test_detects_unseen_inflection_anywhere_in_long_text(model):
    clean = generate_text(1000, 30_000)
    texts = [
        clean,
        f"Grumpfest {clean}",
        f"{clean} grumpfest {clean}",
        f"{clean} GRUMPFEST!",
    ]
    assert (model.score(pa.array(texts)) >= 0.7).tolist() == [False, True, True, True]


def test_drops_toxic_rows_and_preserves_edge_cases(spark, model):
    docs = documents(spark, edge_case_documents() + [(None, TEXTS[0]), (1, TEXTS[5])])
    assert_rows(drop_toxic(docs, model), documents(spark, edge_case_documents()))
    blank_scores = docs.filter("doc_id IN (2, 3, 4)").select(
        toxicity_score("text", model)
    )
    assert_rows(blank_scores, [(0.0,)] * 3)


def test_training_respects_sample_limits(spark, monkeypatch):
    monkeypatch.setattr(ToxicityModel, "fit", lambda texts, labels, *_: (texts, labels))
    docs = documents(spark, list(enumerate(TEXTS)))
    labels_df = create_df(spark, LABELS_SCHEMA, TOXICITY_LABELS)
    _, labels = train_toxicity(
        docs, labels_df, NetworkConfig(), SampleConfig(texts_per_label=7)
    )
    assert np.bincount(labels).tolist() == [7, 7]
    texts, _ = train_toxicity(
        docs, labels_df, NetworkConfig(), SampleConfig(bytes_per_label=3000)
    )
    assert 4000 < len("".join(texts.to_pylist()).encode()) <= 6000


def test_predicts_non_toxic_when_a_class_is_missing(spark, odd_corpus):
    scores = (
        queries.compute_toxicity_scores(spark, odd_corpus)
        .select("score", "predicted")
        .distinct()
    )
    assert_rows(scores, [(0.0, 0), (0.5, 0)])


def test_training_excludes_held_out_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ToxicityModel, "fit", lambda texts, *_: texts.to_pylist())
    train_texts = queries.train_toxicity_model(
        spark, write_corpus(tmp_path, list(enumerate(TEXTS)), TOXICITY_LABELS)
    )
    assert set(train_texts) == {
        text for n, text in enumerate(TEXTS) if zlib.crc32(b"%d" % n) % 3 != 1
    }


def test_held_out_accuracy_on_generated_documents(spark, medium_dir):
    scores = queries.compute_toxicity_scores(spark, medium_dir)
    rows = scores.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read_table(spark, medium_dir).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    positive_rates = [
        np.mean([r.predicted for r in rows if r.held_out and r.toxic == y])
        for y in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7
