import itertools
import math

import numpy as np
import pytest

from slatecraft.llm import crf, queries
from slatecraft.llm.quality_classifier import LineModel, fit_line_model, score_quality
from tests.llm.support import (
    assert_passed_through,
    documents,
    is_held_out,
    make_documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import frame, load_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_LABELS = [
    (None, 1),
    (0, 0),
    (3, 0),
    (7, None),
    (8, 1),
    (8, 0),
    (10, 1),
    (50, 1),
    (77, 0),
]


def compute_labelling_probabilities(
    emissions: np.ndarray, coupling: float
) -> dict[tuple, float]:
    labellings = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        labellings @ emissions + coupling * (np.diff(labellings) == 0).sum(axis=1)
    )
    return dict(zip(map(tuple, labellings), weights / weights.sum()))


@pytest.mark.parametrize("block", [1, 2, 512])
def test_forward_backward_matches_brute_force(monkeypatch, block):
    monkeypatch.setattr(crf, "_BLOCK", block)
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 2, 4])
    features = rng.normal(size=(13, 3))
    parameters = rng.normal(size=4)
    emissions = features @ parameters[:-1]
    labels = rng.integers(0, 2, 13)
    marginals, loss = [], 0
    for chain in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        probs = compute_labelling_probabilities(emissions[chain], parameters[-1])
        marginals += list(
            sum(np.array(labelling) * p for labelling, p in probs.items())
        )
        loss -= np.log(probs[tuple(labels[chain])])
    assert crf.marginals(emissions, lengths, parameters[-1]) == pytest.approx(marginals)

    def objective(point):
        return crf.loss_and_gradient(point, features, lengths, labels)

    numerical_gradient = [
        (objective(parameters + step)[0] - loss) / 1e-7 for step in 1e-7 * np.eye(4)
    ]
    assert objective(parameters)[0] == pytest.approx(loss)
    assert objective(parameters)[1] == pytest.approx(numerical_gradient, abs=1e-4)
    assert objective(crf.minimize(objective, 4))[1] == pytest.approx(0, abs=1e-3)


def extract_line_features(line: str) -> list[float]:
    words = split_words(line)
    ratios = len(line), len(line) / len(words), len(set(words)) / len(words)
    is_sentence_end = words[-1][-2:-1].isalnum() and words[-1][-1] in ".?!"
    char_classes = "0123456789", ".,", "!#$%&*+<=>@[]^_{|}~"
    counts = [
        sum(map(str.isupper, line)),
        *(sum(c in chars for c in line) for chars in char_classes),
    ]
    return [
        *map(math.log, ratios),
        is_sentence_end,
        *(math.sqrt(n / len(words)) for n in counts),
    ]


def brute_force_score(text: str, model: LineModel) -> float:
    nonblank_lines = [line for line in text.split("\n") if split_words(line)]
    line_features = [
        [*(extract_line_features(line) - model.center) / model.scale, 1]
        for line in nonblank_lines
    ]
    padded = [[0] * 9, *line_features, [0] * 9]
    features = [
        line + before + after
        for before, line, after in zip(padded, line_features, padded[2:])
    ]
    probs = compute_labelling_probabilities(features @ model.weights, model.coupling)
    lengths = list(map(len, nonblank_lines))
    return sum(
        p * np.average(labelling, weights=lengths) for labelling, p in probs.items()
    )


def test_scores_match_brute_force(spark):
    rng = np.random.default_rng(1)
    model = LineModel(
        rng.normal(size=8), rng.uniform(1, 2, 8), rng.normal(0, 0.3, 27), 0.7
    )
    # Synthetic prose, spam and blank lines.
    sample_lines = [
        "A plain line, of 7 words here.",
        "BUY!! $$ <now> BUY!!",
        " \t",
        "Été à 3?",
        "!",
        "a a",
    ]
    texts = [
        "\n".join([generate_text(i, 5), *rng.choice(sample_lines, i % 8)])
        for i in range(30)
    ]
    scored = collect_rows(
        score_quality(documents(spark, make_documents(texts)), model).orderBy("doc_id")
    )
    expected = [brute_force_score(text, model) for text in texts]
    assert [row["score"] for row in scored] == pytest.approx(expected)


def test_held_out_labels_do_not_affect_scores(spark, data_dir, given_rows, tmp_path):
    flipped_labels = [
        row | dict(quality=1 - row["quality"]) if is_held_out(row) else row
        for row in load_rows(data_dir, "labels")
    ]
    folder = write_corpus(tmp_path, documents=given_rows, labels=flipped_labels)
    expected = collect_rows(queries.quality_scores(spark, data_dir))
    assert_same_rows(queries.quality_scores(spark, folder), expected)


def test_high_recall_per_class_on_held_out_documents(spark, data_dir, given_rows):
    scored = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, data_dir))
    }
    assert len(scored) == len(given_rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    held_out = [
        row
        for row in load_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        doc_ids = (row["doc_id"] for row in held_out if row["quality"] == quality)
        predictions = [scored[doc_id]["predicted"] for doc_id in doc_ids]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_mixed_document_score_is_fraction_of_good_text(spark):
    def generate_lines(seed: int, is_good: bool, n: int) -> list[str]:
        # The low-quality lines are synthetic spam.
        texts = (generate_text(f"{seed} {i}", 12) for i in range(n))
        return [
            f"{text}." if is_good else text.upper().replace(" ", "!! ")
            for text in texts
        ]

    train_rows = make_documents(
        "\n".join(generate_lines(i, i % 2, 1 + i % 5)) for i in range(300)
    )
    labels = frame(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(300)])
    model = fit_line_model(
        documents(spark, train_rows), labels, max_docs=200, max_lines=500
    )
    assert model.coupling > 0

    good_lines = generate_lines(-1, True, 6)
    bad_lines = generate_lines(-2, False, 3)
    (row,) = collect_rows(
        score_quality(
            documents(spark, make_documents(["\n".join(good_lines + bad_lines)])), model
        )
    )
    assert np.round(row["line_scores"]).tolist() == [1] * 6 + [0] * 3
    lengths = list(map(len, good_lines + bad_lines))
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


@pytest.mark.parametrize(
    "labels", [EDGE_CASE_LABELS, [(8, 1)], []], ids=["odd", "one", "none"]
)
def test_edge_case_rows(spark, odd_docs, odd_rows, labels):
    rows = collect_rows(
        score_quality(
            odd_docs, fit_line_model(odd_docs, frame(spark, LABELS_SCHEMA, labels))
        )
    )
    assert len(rows) == len(odd_rows)
    assert_passed_through(rows, "score")
    for row in rows:
        assert 0 < row["score"] <= 1 if split_words(row["text"]) else row["score"] == 0
        assert labels or row["line_scores"] == pytest.approx(
            [0.5] * len(row["line_scores"])
        )


def test_empty_input(spark, no_docs):
    model = fit_line_model(no_docs, frame(spark, LABELS_SCHEMA, [(1, 1)]))
    assert collect_rows(score_quality(no_docs, model)) == []
