from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.llm.crf import ChainModel, negative_log_likelihood
from feedloom.llm.line_features import MEASURES, measure_lines
from feedloom.llm.quality import fit_quality_model, score_lines, score_quality
from feedloom.llm.queries import quality_scores, standard_quality_model
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    create_docs_df,
    with_extra_columns,
)
from tests.support import (
    collect_sorted_dicts,
    create_df,
    collect_sorted_rows,
    stored_rows,
)

# Synthetic spam for the tests.
SPAM_TEXT = "buy### now$$$ cheap*** deal&&& click%%% here### win$$$ big*** cash&&& fast%%% free###"


@pytest.fixture(scope="module")
def model(spark, corpus_dir) -> ChainModel:
    return standard_quality_model(spark, corpus_dir)


@pytest.fixture(scope="module")
def prose(corpus_dir) -> list[str]:
    high_quality_ids = {
        row["doc_id"] for row in stored_rows(corpus_dir, "labels") if row["quality"]
    }
    texts = [
        doc["text"]
        for doc in stored_rows(corpus_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    lines = dict.fromkeys(line for text in texts[:30] for line in text.split("\n"))
    return [line for line in lines if len(line) > 200]


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)
    offsets = np.array([0, 1, 1, 6, 9])
    parameters = rng.normal(size=7)

    def compute_loss_and_marginals(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:3]
        transitions = params[3:].reshape(2, 2)
        loss = 0.0
        marginals = []
        for start, stop in pairwise(offsets):
            paths = list(product((0, 1), repeat=stop - start))
            scores = [
                emissions[start:stop] @ path
                + sum(transitions[p] for p in pairwise(path))
                for path in paths
            ]
            probabilities = np.exp(scores) / np.exp(scores).sum()
            loss -= np.log(probabilities[paths.index(tuple(labels[start:stop]))])
            marginals.extend(probabilities @ np.array(paths))
        return loss, np.array(marginals)

    crf = ChainModel(parameters[:3], parameters[3:].reshape(2, 2))
    loss, gradient = negative_log_likelihood(crf, features, labels, offsets)
    numerical_gradient = [
        (compute_loss_and_marginals(parameters + step)[0] - loss) / 1e-6
        for step in np.eye(7) * 1e-6
    ]
    assert crf.marginals([features], offsets) == pytest.approx(
        compute_loss_and_marginals(parameters)[1]
    )
    assert loss == pytest.approx(compute_loss_and_marginals(parameters)[0])
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_line_features_depend_only_on_line_text():
    lines = measure_lines(pa.array([None, "Go go go é 12 #!\n\n  \nEnd.", "", "End."]))
    assert lines.offsets.tolist() == [0, 0, 2, 2, 3]
    assert lines.lengths.tolist() == [11, 4, 4]
    features = dict(zip(MEASURES, lines.measures[0]))
    assert [features[name] * 11 for name in MEASURES[:6]] == pytest.approx(
        [5, 1, 1, 2, 0, 2]
    )
    assert (
        features["words_like_the_one_before"] == 1 / 6
        and features["short_words"] == 4 / 6
    )
    assert lines.measures[1].tolist() == lines.measures[2].tolist()


def test_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in stored_rows(data_dir, "labels")}
    predictions = collect_sorted_dicts(quality_scores(spark, data_dir))
    for row in predictions:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out_rows = [
            row
            for row in predictions
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, model, tmp_path):
    labels = stored_rows(corpus_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert np.array_equal(
        standard_quality_model(spark, str(tmp_path)).weights, model.weights
    )


def test_score_is_length_weighted_mean_of_line_marginals(spark, model, prose):
    lines = [*prose[:4], *[SPAM_TEXT] * 4, *prose[4:8]]
    row = score_lines(
        score_quality(documents(spark, ["\n".join(lines)]), model), model
    ).first()
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert [score > 0.5 for score in row.line_scores] == [
        line != SPAM_TEXT for line in lines
    ]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_adjacent_lines_influence_line_score(spark, model, prose):
    texts = [f"{line}\nNEXT\n{line[::-1]}" for line in (prose[0], SPAM_TEXT)]
    prose_row, spam_row = (
        score_lines(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert prose_row.line_scores[1] > spam_row.line_scores[1] + 0.2


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model, prose):
    long_text = "\n".join([*prose[:5], *[SPAM_TEXT] * 30_000])
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, long_text),
        (None, prose[0]),
        (None, prose[0]),
    ]
    result = score_quality(
        with_extra_columns(create_docs_df(spark, rows), "score"), model
    )
    scores = [
        score for _, score in collect_sorted_rows(result.select("doc_id", "score"))
    ]
    assert (
        scores[0] == scores[1] > 0.9 and scores[2:5] == [0, 0, 0] and scores[5] < 0.05
    )
    assert_extra_columns_preserved(result)
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("texts", [[], ["a b", "c d", None, "e\n" * 11]])
def test_score_is_neutral_without_valid_training_examples(spark, texts):
    label_rows = [(0, 0), (0, 1), (1, None), (1, 7), (2, 1), (3, 1), (None, 1), (99, 0)]
    labels = create_df(spark, "doc_id long, quality int", label_rows)
    untrained_model = fit_quality_model(documents(spark, texts), labels, max_lines=10)
    assert (
        score_quality(documents(spark, [SPAM_TEXT]), untrained_model).first().score
        == 0.5
    )
