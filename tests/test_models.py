"""Test queries with no SQL equivalent using brute force, synthetic ground truth or holdout accuracy."""

import math
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from probewatch import apply_rules
from probewatch.functions.flags import ISSUE_FLAGS
from probewatch.functions.times import hour_of_day
from probewatch.models.anomalies import unknown_fault_scores
from probewatch.models.clipping import sigma_clipped_limits
from probewatch.models.clusters import probe_health_clusters
from probewatch.models.drift import correct_drift, drift_change_points
from probewatch.models.dropout_risk import dropout_risk
from probewatch.models.imputation import impute_moisture
from probewatch.models.offsets import probe_offsets
from probewatch.models.verdicts import classify_inspections
from probewatch.operators.cleaning import clean_range
from probewatch.operators.diagnostics import sample_by_quality_state
from probewatch.operators.distributions import (
    build_daily_fault_sketches,
    estimate_faulty_probes_between,
)
from probewatch.queries import learning, quality
from probewatch.schema import BATTERY, MOISTURE, TIMESTAMP
from probewatch.sources.tables import read_readings, read_table
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import (
    at,
    create_df,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def flagged_rows(data_dir):
    return (
        run_reference_sql("flagged", data_dir)
        .to_pandas()
        .sort_values(["probe_id", "place"])
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_sigma_clipping_matches_iterative_outlier_removal(spark, odd_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(learning.clipped_limits(spark, odd_dir))
    }
    measures_pdf = (
        run_reference_sql("measures", odd_dir).to_pandas().dropna(subset="raw")
    )
    groups = measures_pdf.groupby(["probe_id", "metric"])["raw"]
    assert len(actual) == groups.ngroups
    for key, values in groups:
        retained, iterations = list(map(Fraction, values)), 0
        while True:
            mean = sum(retained) / len(retained)
            variance = sum((value - mean) ** 2 for value in retained) / len(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        counts = (len(retained), len(values) - len(retained), iterations)
        assert actual[key] == (
            *counts,
            min(retained),
            max(retained),
            pytest.approx(float(mean)),
        )


def test_sigma_clipping_retains_value_at_exactly_three_sigma(spark):
    rows = build_temperature_telemetry(
        [0.1] * 9 + [0.8], probe=1
    ) + build_temperature_telemetry([0.1] * 10 + [0.8], probe=2)
    limits_df = sigma_clipped_limits(create_readings_df(spark, rows)).where(
        "metric = 'raw_temp_c'"
    )
    assert sorted(collect_tuples(limits_df.select("probe_id", "removed_rows"))) == [
        (1, 0),
        (2, 1),
    ]


def test_offsets_match_least_squares(spark):
    # Plot 1 has three connected components by overlapping hours: four probes, a pair and a singleton.
    hour_ranges = {
        1: (0, 6),
        2: (4, 9),
        3: (8, 14),
        4: (13, 15),
        5: (20, 24),
        6: (22, 25),
        7: (30, 33),
    }
    hour_ranges |= {8: (0, 5), 9: (3, 8)}
    plot_by_probe = {probe_id: 1 if probe_id < 8 else 2 for probe_id in hour_ranges}
    rng = Random(2)
    hourly_means = {
        (probe_id, hour): round(rng.uniform(5, 20), 2)
        for probe_id, hour_range in hour_ranges.items()
        for hour in range(*hour_range)
    }
    readings_df = create_readings_df(
        spark,
        [(p, at(60 * hour), 30, temp, 4) for (p, hour), temp in hourly_means.items()],
    )
    probes_df = create_df(
        spark,
        "probes",
        [(probe_id, 1, plot_id) for probe_id, plot_id in plot_by_probe.items()],
    )
    actual = sorted(collect_tuples(probe_offsets(apply_rules(readings_df), probes_df)))

    expected = []
    for component in ([1, 2, 3, 4], [5, 6], [7], [8, 9]):
        probe_hours = [key for key in hourly_means if key[0] in component]
        design_matrix = [
            [p == member for member in component] + [h == n for n in range(33)]
            for p, h in probe_hours
        ]
        coefficients = np.linalg.lstsq(
            np.array(design_matrix, float), [hourly_means[key] for key in probe_hours]
        )[0]
        offsets = coefficients[: len(component)] - coefficients[: len(component)].mean()
        expected += [
            (
                p,
                plot_by_probe[p],
                len(range(*hour_ranges[p])),
                len(component),
                pytest.approx(offset, abs=1e-6),
            )
            for p, offset in zip(component, offsets)
        ]
    assert actual == expected


def test_recovers_offsets_for_large_plots(spark):
    plot_by_probe = {probe_id: 1 + (probe_id >= 200) for probe_id in range(401)}
    probe_hours = [
        (probe_id, probe_id % 2 + step)
        for probe_id in plot_by_probe
        for step in range(3)
    ]
    readings_df = create_readings_df(
        spark, [(p, at(60 * hour), 30, hour + p / 100, 4) for p, hour in probe_hours]
    )
    probes_df = create_df(
        spark,
        "probes",
        [(probe_id, 1, plot_id) for probe_id, plot_id in plot_by_probe.items()],
    )
    actual = {
        row[0]: row[-1]
        for row in collect_tuples(probe_offsets(apply_rules(readings_df), probes_df))
    }
    expected = {
        probe_id: (probe_id - (99.5, 300)[plot_id - 1]) / 100
        for probe_id, plot_id in plot_by_probe.items()
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_daily_cycle_matches_least_squares(spark, any_dir):
    expected = []
    for probe_id, probe_pdf in (
        flagged_rows(any_dir).dropna(subset="raw_temp_c").groupby("probe_id")
    ):
        timestamps = probe_pdf[TIMESTAMP]
        temps = probe_pdf.raw_temp_c.astype(float)
        fit_mask = ~probe_pdf.frozen
        if timestamps[fit_mask].dt.hour.nunique() < 12:
            continue
        angle = (timestamps - timestamps.dt.floor("D")) / timedelta(days=1) * math.tau
        design_matrix = np.column_stack(
            [np.ones(len(probe_pdf)), np.sin(angle), np.cos(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix[fit_mask], temps[fit_mask])[0]
        residuals = temps - design_matrix @ coefficients
        fit_stats = (
            coefficients[0],
            math.hypot(*coefficients[1:]),
            math.sqrt((residuals[fit_mask] ** 2).mean()),
        )
        approx_stats = (pytest.approx(value, abs=1e-7) for value in fit_stats)
        expected.append(
            (probe_id, fit_mask.sum(), *approx_stats, (residuals.abs() > 3).sum())
        )
    assert expected
    assert (
        sorted(collect_tuples(learning.daily_cycle_model(spark, any_dir))) == expected
    )


def test_clusters_are_a_fixed_point_of_k_means(spark, any_dir):
    clusters_df = learning.probe_health_clusters(spark, any_dir)
    clusters_pdf = to_pandas(clusters_df).set_index("probe_id").sort_index()
    features = (
        flagged_rows(any_dir)
        .groupby("probe_id")[["invalid", "dropout", "frozen"]]
        .mean()
    )
    np.testing.assert_allclose(clusters_pdf.filter(like="_share"), features)

    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]
    np.testing.assert_allclose(
        clusters_pdf.centre_distance, assigned_distances, atol=1e-12
    )
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    repartitioned_df = apply_rules(read_readings(spark, any_dir)).repartition(5)
    assert_same_rows(probe_health_clusters(repartitioned_df), clusters_df)


def test_identical_points_share_a_cluster(spark):
    rows = [
        (probe_id, at(0), 999 if probe_id > 3 else 30, 5, 4) for probe_id in range(6)
    ]
    clusters_df = probe_health_clusters(
        apply_rules(create_readings_df(spark, rows))
    ).orderBy("probe_id")
    assert [row[-2:] for row in collect_tuples(clusters_df)] == [(0, 0)] * 4 + [
        (1, 0)
    ] * 2


def test_dropout_risk_beats_base_rate_without_data_leakage(spark, sample_dir):
    outcomes = (
        flagged_rows(sample_dir).groupby(["probe_id", "day"]).dropout.any().to_dict()
    )
    next_day_keys = {(probe_id, day + timedelta(1)) for probe_id, day in outcomes}
    examples = {
        key: outcome for key, outcome in outcomes.items() if key in next_day_keys
    }
    *_, holdout_start, last_day = sorted({day for _, day in outcomes})
    base_rate = np.mean([y for (_, day), y in examples.items() if day < holdout_start])

    readings_df = read_readings(spark, sample_dir)
    scores = dropout_risk(readings_df)
    holdout_pdf = to_pandas(scores.held_out).set_index(["probe_id", "day"])
    assert holdout_pdf.had_dropout.to_dict() == {
        k: y for k, y in examples.items() if k[1] >= holdout_start
    }
    assert holdout_pdf.risk.between(0, 1).all()
    assert ((holdout_pdf.risk - holdout_pdf.had_dropout) ** 2).mean() < 0.8 * (
        (base_rate - holdout_pdf.had_dropout) ** 2
    ).mean()
    assert {row[:2] for row in collect_tuples(scores.forecast)} == {
        (probe_id, last_day + timedelta(1))
        for probe_id, day in outcomes
        if day == last_day
    }

    is_last_day = col(TIMESTAMP) >= lit(f"{last_day}T00:00:00Z").cast("timestamp")
    low_battery_df = readings_df.withColumn(
        BATTERY, when(is_last_day, 1).otherwise(col(BATTERY))
    )
    rescored_df = dropout_risk(low_battery_df.repartition(5)).held_out
    assert_same_rows(
        rescored_df.drop("had_dropout"), scores.held_out.drop("had_dropout")
    )


def test_dropout_risk_rises_the_day_before_battery_depletion(spark):
    def build_reading(probe_id, step):
        voltage = 2.9 + probe_id / 50 - step / 40
        measurement = 20 if round(voltage, 2) >= 2.8 else None
        return probe_id, at(360 * step), measurement, measurement, voltage

    rows = [
        build_reading(probe_id, step) for probe_id in range(40) for step in range(24)
    ]
    # A probe with no readings on the previous day yields no example, regardless of the outcome.
    rows += [(99, at(360 * 12), 20, 20, 4), (99, at(360 * 20), None, None, 2)]
    holdout_pdf = to_pandas(dropout_risk(create_readings_df(spark, rows * 2)).held_out)
    assert len(holdout_pdf) == 80
    assert (
        holdout_pdf.risk[holdout_pdf.had_dropout].min()
        > holdout_pdf.risk[~holdout_pdf.had_dropout].max()
    )


def test_dropout_risk_is_low_and_constant_without_positive_examples(spark):
    healthy_df = create_readings_df(
        spark, [(1, at(1440 * day), 30, 5, 4) for day in range(11)]
    )
    assert [row[-1] for row in collect_tuples(dropout_risk(healthy_df).held_out)] == [
        0.1,
        0.1,
    ]


@pytest.mark.parametrize(
    ("verdicts", "proposed"),
    [
        (["OK", " power"], ["ok", "power"]),
        (["ok", " "], ["ok", "ok"]),
        ([None, ""], [None, None]),
    ],
)
def test_classifier_predicts_known_labels_for_open_inspections(
    spark, verdicts, proposed
):
    rows = [(1, at(10 * step), 30, step, 4) for step in range(12)]
    rows += [(2, at(10 * step), None, None, 2.5) for step in range(12)]
    labelled_rows = [
        (n, *row[:2], row[1], verdicts[row[0] - 1]) for n, row in enumerate(rows)
    ]
    unlabelled_rows = [
        (100, 1, at(0), at(20)),
        (101, 2, at(0), at(20)),
        (102, 2, at(20), at(0)),
    ]
    inspections_df = create_df(spark, "inspections", labelled_rows + unlabelled_rows)
    predictions_df = classify_inspections(
        create_readings_df(spark, rows), inspections_df
    ).where("inspection_id >= 100")
    assert [row[-1] for row in sorted(collect_tuples(predictions_df))] == proposed


def test_classifier_learns_rarest_of_many_classes(spark):
    readings_df = create_readings_df(
        spark, [(1, at(0), 30, 5, 4), (2, at(0), None, None, 2.5)]
    )
    verdicts = (
        [(2, "power")] * 5 + [(1, f"remark {n % 50}") for n in range(400)] + [(2, None)]
    )
    inspection_rows = [
        (n, probe_id, at(0), at(0), verdict)
        for n, (probe_id, verdict) in enumerate(verdicts)
    ]
    predictions_df = classify_inspections(
        readings_df, create_df(spark, "inspections", inspection_rows)
    )
    assert collect_tuples(
        predictions_df.where("split = 'open'").select("predicted")
    ) == [("power",)]


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir
):
    predictions_df = learning.fault_classifier(spark, sample_dir)
    inspections_df = read_table(spark, sample_dir, "inspections")
    predictions_pdf = to_pandas(predictions_df.join(inspections_df, "inspection_id"))
    ids_with_readings = run_reference_sql("probe_time_slice", sample_dir)[
        "inspection_id"
    ].unique()
    assert sorted(predictions_pdf.inspection_id) == sorted(
        ids_with_readings.to_pylist()
    )

    labelled_pdf = predictions_pdf.dropna(subset="label").sort_values(
        ["window_start", "inspection_id"]
    )
    test_size = len(labelled_pdf) // 5
    assert (
        list(labelled_pdf.split)
        == ["train"] * (len(labelled_pdf) - test_size) + ["test"] * test_size
    )
    assert set(predictions_pdf.split[predictions_pdf.label.isna()]) == {"open"}
    train_pdf = labelled_pdf[:-test_size]
    test_pdf = labelled_pdf[-test_size:]
    assert set(predictions_pdf.predicted) <= set(train_pdf.label)
    baseline_accuracy = (test_pdf.label == train_pdf.label.mode()[0]).mean()
    assert (test_pdf.label == test_pdf.predicted).mean() > baseline_accuracy + 0.25

    in_test_split = col("inspection_id").isin(test_pdf.inspection_id.tolist())
    relabelled_df = inspections_df.withColumn(
        "verdict", when(in_test_split, "x").otherwise(col("verdict"))
    )
    rerun_df = classify_inspections(
        read_readings(spark, sample_dir), relabelled_df.repartition(3)
    )
    assert_same_rows(rerun_df.drop("label"), predictions_df.drop("label"))


def test_imputation_covers_missing_and_held_out_moisture(spark, any_dir):
    flagged_pdf = flagged_rows(any_dir)
    is_held_out = flagged_pdf.trusted_moisture.notna() & (
        flagged_pdf[TIMESTAMP].dt.hour == 12
    )
    is_observed = flagged_pdf.trusted_moisture.notna() & ~is_held_out
    should_impute = ~is_observed & is_observed.groupby(flagged_pdf.probe_id).transform(
        "any"
    )

    imputed_pdf = to_pandas(learning.moisture_imputation(spark, any_dir))
    assert sorted(imputed_pdf.ingestion_id) == sorted(
        flagged_pdf.ingestion_id[should_impute]
    )
    assert sorted(imputed_pdf.ingestion_id[imputed_pdf.held_out]) == sorted(
        flagged_pdf.ingestion_id[should_impute & is_held_out]
    )
    assert (imputed_pdf.true_moisture.notna() == imputed_pdf.held_out).all()
    assert imputed_pdf.estimate.between(0, 100).all()


def compute_mae_relative_to_forward_fill(imputed_df, data_dir):
    flagged_pdf = flagged_rows(data_dir)
    observed_moisture = flagged_pdf.trusted_moisture.astype(float).where(
        flagged_pdf[TIMESTAMP].dt.hour != 12
    )
    flagged_pdf["repeated"] = observed_moisture.groupby(flagged_pdf.probe_id).ffill()
    holdout_pdf = (
        to_pandas(imputed_df.where("held_out"))
        .merge(flagged_pdf)
        .dropna(subset="repeated")
    )
    ground_truth = holdout_pdf.true_moisture.astype(float)
    assert len(holdout_pdf) > 100
    return (holdout_pdf.estimate - ground_truth).abs().mean() / (
        holdout_pdf.repeated - ground_truth
    ).abs().mean()


def test_imputation_beats_forward_fill_on_small_fleet(spark, data_root):
    small_dir = str(data_root / "sf0.001")
    imputed_df = learning.moisture_imputation(spark, small_dir)
    assert compute_mae_relative_to_forward_fill(imputed_df, small_dir) < 1


def test_imputation_beats_forward_fill_without_data_leakage(spark, sample_dir):
    readings_df = read_readings(spark, sample_dir)
    probes_df = read_table(spark, sample_dir, "probes")
    imputed_df = impute_moisture(readings_df, probes_df, hidden_hour=12)
    assert compute_mae_relative_to_forward_fill(imputed_df, sample_dir) < 0.9

    is_held_out = (hour_of_day(TIMESTAMP) == 12) & col(MOISTURE).between(0, 100)
    masked_df = readings_df.withColumn(
        MOISTURE, when(is_held_out, 1).otherwise(col(MOISTURE))
    )
    rerun_df = impute_moisture(masked_df.repartition(5), probes_df, hidden_hour=12)
    assert_same_rows(rerun_df.drop("true_moisture"), imputed_df.drop("true_moisture"))


def generate_irrigated_plot_readings(bias_fn, probes=6, num_hours=120):
    """Yield hourly readings for a plot that is irrigated daily.

    `bias_fn(probe_id, hour)` returns the bias to add to moisture, or None for a missing value.
    """
    rng = Random(9)
    for hour in range(num_hours):
        base_moisture = 30 + 9 * math.exp(-(hour % 24) / 8)
        for probe_id in range(probes):
            bias = bias_fn(probe_id, hour)
            moisture = (
                None
                if bias is None
                else base_moisture + probe_id / 3 + rng.gauss(bias, 0.1)
            )
            yield probe_id, at(60 * hour), moisture, 10, 4


def create_single_plot_probes_df(spark, probes=6):
    return create_df(spark, "probes", [(probe_id, 1, 1) for probe_id in range(probes)])


def test_imputation_tracks_plot_moisture_during_outage(spark):
    outage_rows = generate_irrigated_plot_readings(
        lambda probe_id, hour: None if probe_id == 0 and 44 < hour < 60 else 0
    )
    estimates = dict(
        collect_tuples(
            impute_moisture(
                create_readings_df(spark, outage_rows),
                create_single_plot_probes_df(spark),
            ).select(TIMESTAMP, "estimate")
        )
    )
    assert estimates[at(60 * 48)] == pytest.approx(39, abs=0.6)


def test_distinguishes_drift_from_irrigation_and_step_change(spark):
    def get_bias(probe_id, hour):
        return {0: -3 * max(hour - 50, 0) / 24, 5: 8 * (hour > 70)}.get(probe_id, 0)

    readings_df = create_readings_df(spark, generate_irrigated_plot_readings(get_bias))
    drift_df = drift_change_points(readings_df, create_single_plot_probes_df(spark))
    (drift,) = to_pandas(drift_df.where("status = 'drifting'")).itertuples()
    assert drift.probe_id == 0
    assert abs(drift.drift_start - at(60 * 50)) <= timedelta(hours=2)
    assert drift.drift_pct_per_day == pytest.approx(-3, abs=0.1)
    assert drift.correction_pct == pytest.approx(-get_bias(0, 119), abs=0.3)

    corrected_df = correct_drift(clean_range(readings_df), drift_df).where(
        "probe_id = 0"
    )
    moisture_by_time = dict(
        collect_tuples(corrected_df.select(TIMESTAMP, "corrected_moisture_pct"))
    )
    assert [moisture_by_time[at(60 * hour)] for hour in (24, 96)] == pytest.approx(
        [39, 39], abs=0.4
    )


def test_assigns_drift_status_to_every_probe_and_clamps_corrected_moisture(spark):
    def get_bias(probe_id, hour):
        return -3 * max(hour - 50, 0) / 24 * (probe_id in (6, 8))

    sparse_probe_rows = [(20, at(0), 30, 10, 4), (21, at(0), None, 10, 4)]
    readings_df = create_readings_df(
        spark,
        [*generate_irrigated_plot_readings(get_bias, probes=9), *sparse_probe_rows],
    )
    probes_df = create_df(
        spark, "probes", [(probe_id, 1, 1 + probe_id // 6) for probe_id in range(8)]
    )
    drift_df = drift_change_points(readings_df, probes_df)
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            drift_df.select("probe_id", "status", "compared_with")
        )
    }
    assert actual == {
        **dict.fromkeys(range(6), ("steady", "plot")),
        6: ("drifting", "farm"),
        7: ("steady", "farm"),
        8: ("drifting", "fleet"),
        **dict.fromkeys((20, 21), ("unjudged", None)),
    }

    new_rows = [
        (8, at(60 * 119), 99, 10, 4),
        (8, at(60 * 900), 30, 10, 4),
        (30, at(0), 30, 10, 4),
    ]
    corrected_rows = sorted(
        collect_tuples(
            correct_drift(clean_range(create_readings_df(spark, new_rows)), drift_df)
        )
    )
    assert [row[-2] for row in corrected_rows] == pytest.approx(
        [100, 30 - get_bias(8, 119), 30], abs=0.9
    )
    assert [row[-1] for row in corrected_rows] == ["drifting", "drifting", "unjudged"]


def test_anomaly_scores_flag_only_unknown_faults(spark):
    rng, rows = Random(1), []
    for probe_id in range(30):
        for step in range(144):
            moisture, voltage = rng.gauss(30, 0.3), 4
            temp = rng.gauss(12 + 4 * math.sin(step / 23), 0.1)
            if 40 <= step < 80:
                moisture, temp, voltage = {
                    0: (33, temp, 4),
                    1: (moisture, 15 + step % 2 / 100, 4),
                    2: (moisture + 20 * (step % 10 == 5), temp, 4),
                    3: (None, temp, 4),
                    4: (moisture, 15, 4),
                    5: (999, temp, 4),
                    6: (None, None, 2.5),
                }.get(probe_id, (moisture, temp, voltage))
            rows.append((probe_id, at(10 * step), moisture, temp, voltage))

    scores_df = unknown_fault_scores(create_readings_df(spark, rows))
    assert scores_df.count() == 30
    assert dict(
        collect_tuples(scores_df.where("is_unusual").select("probe_id", "main_signal"))
    ) == {
        0: "moisture_stuck",
        1: "temp_flicker",
        2: "moisture_jump",
        3: "unexplained_gap",
    }


def test_stratified_sample_is_unbiased_and_deterministic(spark, any_dir):
    flagged_df = apply_rules(read_readings(spark, any_dir))
    sample_df = sample_by_quality_state(flagged_df)
    sample_pdf = to_pandas(sample_df)
    for state, stratum_pdf in flagged_rows(any_dir).groupby("state"):
        stratum_sample_pdf = sample_pdf[sample_pdf.state == state]
        assert (
            len(stratum_sample_pdf)
            == stratum_sample_pdf.ingestion_id.nunique()
            == min(100, len(stratum_pdf))
        )
        assert set(stratum_sample_pdf.ingestion_id) <= set(stratum_pdf.ingestion_id)
        assert set(stratum_sample_pdf.state_rows) == {len(stratum_pdf)}
        assert (
            0.25
            <= (
                stratum_sample_pdf.ingestion_id <= stratum_pdf.ingestion_id.median()
            ).mean()
            <= 0.75
        )
    assert_same_rows(sample_by_quality_state(flagged_df.repartition(7)), sample_df)


def test_sketches_estimate_distinct_probes(spark, any_dir):
    flagged_pdf = flagged_rows(any_dir)
    faults_pdf = pd.concat(
        flagged_pdf[flagged_pdf[name]].assign(issue=name) for name in ISSUE_FLAGS
    )

    def get_expected_probe_count(issue, first_day, last_day):
        count = faults_pdf[
            (faults_pdf.issue == issue) & faults_pdf.day.between(first_day, last_day)
        ].probe_id.nunique()
        return pytest.approx(count, rel=0.05, abs=2)

    assert sorted(collect_tuples(quality.approx_faulty_probes(spark, any_dir))) == [
        (
            day,
            issue,
            row_count,
            get_expected_probe_count(issue, day, day),
            get_expected_probe_count(issue, day - timedelta(6), day),
        )
        for (day, issue), row_count in faults_pdf.groupby(["day", "issue"])
        .size()
        .items()
    ]
    date_range = (date(2025, 3, 29), date(2026, 6, 2))
    sketches_df = build_daily_fault_sketches(apply_rules(read_readings(spark, any_dir)))
    for issue, _, estimate in collect_tuples(
        estimate_faulty_probes_between(sketches_df, *date_range)
    ):
        assert estimate == get_expected_probe_count(issue, *date_range)
