"""Test models with holdout, brute-force and synthetic cases. Names and tax IDs are fictitious."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arrears.jobs import models, networks
from arrears.parallel import map_concurrently
from tests.tables import debt, write_tables

CODE_LISTS = {"feed_natures": [(9, "IPTU"), (8, "ISS")], "feed_statuses": [(1, "Paga")]}


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    jobs = (
        models.fill_missing_scores,
        models.predict_debt_payment,
        models.recalibrate_scores,
        models.segment_debtors,
    )
    results = map_concurrently(
        spark, lambda job: job(spark, str(data_dir / "sf0.01")).toPandas(), jobs
    )
    return dict(zip(jobs, results))


def test_imputed_scores_beat_mean_baseline_on_holdout(fitted):
    debts = fitted[models.fill_missing_scores]
    train = debts[debts.role == "train"]
    test = debts[debts.role == "test"]
    assert debts.estimate.between(0, 1).all()
    assert (debts.score.isna() == (debts.role == "unscored")).all()
    assert (test.num_cda % 5 == 0).all() and (train.num_cda % 5 != 0).all()
    baseline_mae = (test.score - train.score.mean()).abs().mean()
    assert (test.score - test.estimate).abs().mean() <= 0.8 * baseline_mae


def test_payment_model_meets_auc_and_calibration_targets_on_holdout(fitted):
    debts = fitted[models.predict_debt_payment]
    test = debts[debts.role == "test"]
    paid, cancelled = (
        test.probability[test.paid == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (np.sign(paid[:, None] - cancelled).mean() + 1) / 2
    assert debts.probability.between(0, 1).all()
    assert roc_auc >= 0.7
    assert test.probability.mean() == pytest.approx(test.paid.mean(), abs=0.05)


def test_recalibration_matches_reference_isotonic_regression(fitted):
    scores = fitted[models.recalibrate_scores].sort_values("score")
    blocks = []
    for paid, closed in zip(scores.paid_debts, scores.closed_debts):
        block = np.array([paid, closed, 1])
        while blocks and blocks[-1][0] * block[1] > block[0] * blocks[-1][1]:
            block += blocks.pop()
        blocks.append(block)
    expected = [paid / closed for paid, closed, length in blocks for _ in range(length)]
    assert list(scores.calibrated) == pytest.approx(expected, abs=1e-12)


def test_five_segments_explain_most_variance(fitted):
    debtors = fitted[models.segment_debtors]
    features = debtors.assign(
        debts=np.log(debtors.debts),
        balance=np.log1p(debtors.balance.astype(float)),
        mean_age=debtors.mean_age.clip(0, 50),
    )[["debts", "balance", "mean_age"]]
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(debtors.segment).transform("mean")
    assert set(debtors.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()


def test_models_handle_minimal_training_data(spark, tmp_path):
    rows = {
        **CODE_LISTS,
        "feed_debts": [debt(1), debt(5, id_natureza_divida=8, cod_fase_cobranca=None)],
        "feed_scores": [(1, 0.25)],
        "feed_links": [(1, 1), (5, 1), (5, 2)],
        "feed_individuals": [(1, "A"), (2, "B")],
    }
    source = write_tables(tmp_path, rows)
    jobs = (
        models.fill_missing_scores,
        models.predict_debt_payment,
        models.segment_debtors,
    )
    scores, predictions, segments = map_concurrently(
        spark, lambda job: job(spark, source).collect(), jobs
    )
    assert [row.estimate for row in scores] == pytest.approx([0.25, 0.25], abs=0.01)
    assert [row.probability for row in predictions] == [0.5, 0.5]
    assert {row.id_devedor: row.segment for row in segments} == {1: 2, 2: 1}


def test_injected_anomalies_rank_first(spark, tmp_path):
    inliers = [debt(debt_id, 100 + debt_id % 20) for debt_id in range(10, 310)]
    large_inliers = [
        debt(debt_id, 10**6, id_natureza_divida=8) for debt_id in range(400, 420)
    ]
    anomalies = [
        debt(1, 10**6),
        debt(2, 100, dat_situacao=datetime(1990, 1, 1)),
        debt(3, 100),
    ]
    rows = {
        **CODE_LISTS,
        "feed_debts": inliers + large_inliers + anomalies,
        "feed_scores": [(3, 1.5)],
    }
    ranked = models.flag_unusual_debts(spark, write_tables(tmp_path, rows)).collect()
    assert sorted(row.rank_no for row in ranked) == list(range(1, 324))
    flagged = {row.num_cda: row.oddest_aspect for row in ranked if row.flagged}
    assert flagged == {1: "balance", 2: "status_date", 3: "score"}


def test_missing_values_are_not_flagged_as_anomalies(spark, tmp_path):
    incomplete_debts = [
        debt(1, dat_cadastramento=None),
        debt(2, dat_cadastramento="1900-01-01"),
        debt(3),
    ]
    rows = {
        **CODE_LISTS,
        "feed_debts": incomplete_debts + [debt(debt_id) for debt_id in range(10, 310)],
        "feed_scores": [(debt_id, 0.5) for debt_id in range(10, 310)],
    }
    ranked_df = models.flag_unusual_debts(spark, write_tables(tmp_path, rows))
    assert {(row.oddness, row.flagged) for row in ranked_df.collect()} == {(0, False)}


def test_matching_precision_and_recall_with_masked_tax_ids(spark, data_dir, tmp_path):
    """Records that share a tax ID are the same person, so the masked IDs serve as ground truth."""
    source = write_tables(tmp_path, {}, base=data_dir / "sf0.01")
    individuals = pq.read_table(tmp_path / "feed_individuals.parquet")
    masked = individuals.drop_columns("num_cpf").append_column(
        "num_cpf", pa.nulls(len(individuals), "string")
    )
    pq.write_table(masked, tmp_path / "feed_individuals.parquet")
    tax_ids = {
        record["id_pessoa"]: re.sub(r"[./-]", "", record["num_cpf"] or "").zfill(11)
        for record in individuals.sort_by([("line_no", "descending")]).to_pylist()
    }
    true_labels = {
        person_id: cpf
        for person_id, cpf in tax_ids.items()
        if cpf.isdigit() and len(set(cpf)) > 1
    }
    matches = (
        networks.match_debtor_records(spark, source)
        .where("tipo_pessoa = 'PF'")
        .collect()
    )
    predicted_labels = {
        row.id_pessoa: row.person_id for row in matches if row.id_pessoa in true_labels
    }

    def get_matching_pairs(labels):
        return {
            (a, b)
            for a, b in combinations(sorted(predicted_labels), 2)
            if labels[a] == labels[b]
        }

    true_pairs = get_matching_pairs(true_labels)
    predicted_pairs = get_matching_pairs(predicted_labels)
    assert len(true_pairs) > 50
    assert len(true_pairs & predicted_pairs) > 0.8 * len(predicted_pairs)
    assert len(true_pairs & predicted_pairs) > 0.8 * len(true_pairs)


PERSONS = [
    (1, "Zulmira Paiva Quaresma", "123"),
    (2, "ZULMIRA PAIVA QUARÉSMO"),
    *(
        (person_id, name)
        for person_id in (3, 4)
        for name in ("Zuzu", "Zulmira Paiva Quaresma")
    ),
    *((person_id, "Maria da Silva") for person_id in range(10, 18)),
    (20, "Duas Pessoas Diferentes", "456"),
    (21, "Duas Pessoas Diferentes", "789"),
    (22, "Duas Pessoas Diferentes"),
    (30, None),
    *((person_id, "Nome não informado") for person_id in (31, 32)),
]
LINKS = [
    *[
        (1, 10),
        (1, 11),
        (2, 12),
        (2, 1000),
        (3, 13),
        (3, 1000),
        (4, 31),
        (4, 32),
        (5, 1),
        (5, 3),
    ],
    *(
        (debt_id, person_id)
        for debt_id in (14, 15, *range(1100, 1400))
        for person_id in (debt_id, 7)
    ),
]
EXPECTED_MATCHES = {
    2: (1, "name"),
    3: (1, "shared debt"),
    10: (10, "shared debt"),
    11: (10, "shared debt"),
    12: (12, "shared co-debtors"),
    13: (12, "shared co-debtors"),
    **{
        unmatched_id: (unmatched_id, None)
        for unmatched_id in (4, 14, 15, 16, 17, 22, 30, 31, 32, 40)
    },
}


def collect_matches(spark, folder, extra_individuals=(), **kwargs):
    rows = {
        "feed_individuals": [*PERSONS, *extra_individuals],
        "feed_companies": [(40, "Zulmira Paiva Quaresma")],
        "feed_links": LINKS,
    }
    matches_df = networks.match_debtor_records(
        spark, write_tables(folder, rows), **kwargs
    )
    return {
        row.id_pessoa: (row.person_id, row.evidence) for row in matches_df.collect()
    }


def test_record_matching_requires_evidence(spark, tmp_path):
    assert collect_matches(spark, tmp_path) == EXPECTED_MATCHES


def test_higher_score_threshold_rejects_weakest_match(spark, tmp_path):
    assert collect_matches(spark, tmp_path, least_score=3) == EXPECTED_MATCHES | {
        2: (2, None)
    }


def test_adding_same_name_and_unrelated_records_preserves_matches(
    spark, tmp_path, tiny_hot_keys
):
    extra_individuals = [
        *((person_id, "Zulmira Paiva Quaresma") for person_id in range(100, 150)),
        *((person_id, "Maria da Silva") for person_id in range(200, 900)),
        *(
            (person, f"Outra {person} {person}", str(person))
            for person in range(2000, 3000)
        ),
    ]
    matches = collect_matches(spark, tmp_path, extra_individuals)
    assert {
        person_id: matches[person_id] for person_id in EXPECTED_MATCHES
    } == EXPECTED_MATCHES
