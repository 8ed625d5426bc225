"""Validate sketches against exact counts and evaluate models on held-out data."""

import bisect
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from shortlens import schemas
from shortlens.frames import create_summary_df
from shortlens.models.duration import train_duration_model
from shortlens.models.product_risk import area_under_roc as distributed_area
from shortlens.models.product_risk import train_product_risk_model
from shortlens.models.segments import FEATURES, cluster_manufacturers_by_risk
from shortlens.operators import sketches
from shortlens.operators.enrich import enrich_shortages
from shortlens.queries import estimates, inputs
from shortlens.queries import shared_sql as sql
from shortlens.scratch import materialize
from tests.helpers import assert_rows_equal, read_records, rows, sql_rows, table


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, data_folders):
    return data_folders.get(request.param, str(data_root / "sf0.1"))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""SELECT lower(company_name) AS company, count(*), count(DISTINCT package_ndc), count(DISTINCT product_ndc)
            FROM {sql.CURRENT_NOTICES} WHERE company_name IS NOT NULL GROUP BY ROLLUP (company)""",
    )
    estimated = {
        company: counts
        for company, *counts in rows(
            estimates.approx_manufacturer_risk(spark, data_dir)
        )
    }
    assert len(estimated) == len(exact)
    for company, notice_count, *distinct_counts in exact:
        assert estimated[company][0] == notice_count
        assert estimated[company][1:] == pytest.approx(distinct_counts, rel=0.06)


def test_overall_estimate_is_zero_without_notices(spark, data_folders):
    assert rows(estimates.approx_manufacturer_risk(spark, data_folders["empty"])) == [
        (None, 0, 0, 0)
    ]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""SELECT lower(product_type), list(days ORDER BY days)
            FROM (SELECT *, {sql.UPDATED_ON} - {sql.POSTED_ON} AS days FROM {sql.ENRICHED})
            WHERE days IS NOT NULL GROUP BY 1""",
    )
    estimated = {
        product_type: stats
        for product_type, *stats in rows(
            estimates.approx_duration_quartiles(spark, data_dir)
        )
    }
    assert len(estimated) == len(exact)
    for product_type, days in exact:
        count, *quantiles = estimated[product_type]
        assert count == len(days)
        for prob, quantile in zip(sketches.QUANTILES.values(), quantiles):
            lower_rank = bisect.bisect_left(days, quantile)
            upper_rank = bisect.bisect_right(days, quantile)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= prob + 0.01
                and upper_rank / count >= prob - 0.01
            )


def test_finds_all_frequent_values_with_counts_within_tolerance(spark, data_dir):
    estimated = rows(estimates.approx_frequent_values(spark, data_dir))
    notices = read_records(data_dir, schemas.NOTICES)
    for column in ("package_ndc", "company_name"):
        exact_counts = Counter(
            notice[column] for notice in notices if notice[column] is not None
        )
        total = exact_counts.total()
        estimated_counts = {
            value: count for name, value, count in estimated if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.001 * total
        } <= set(estimated_counts)
        for value, count in estimated_counts.items():
            assert (
                exact_counts[value]
                >= 0.0005 * total
                >= abs(count - exact_counts[value])
            )


def baseline_scores(examples):
    training = examples[~examples.held_out]
    return examples.form.map(training.groupby("form").label.mean()).fillna(
        training.label.mean()
    )[examples.held_out]


def test_duration_model_beats_dosage_form_mean_baseline(spark, data_folders):
    examples = pd.DataFrame(
        sql_rows(
            data_folders["sample"],
            f"""SELECT shortage_id, shortage_id % 5 = 0, coalesce(lower(ndc_dosage_form), 'NULL'), ln(1 + days), days
                FROM (SELECT *, {sql.UPDATED_ON} - {sql.POSTED_ON} AS days FROM {sql.ENRICHED})
                WHERE lower(status) = 'resolved' AND days >= 0 ORDER BY 1""",
        ),
        columns=["shortage_id", "held_out", "form", "label", "days"],
    )
    held_out = examples[examples.held_out]
    model = train_duration_model(inputs.load_enriched(spark, data_folders["sample"]))
    ids, actual, predicted = zip(*sorted(rows(model.predictions)))
    assert (list(ids), list(actual)) == (
        list(held_out.shortage_id),
        list(held_out.days),
    )
    log_predictions = np.log1p(predicted), baseline_scores(examples)
    rmses = [
        float(((held_out.label - prediction) ** 2).mean() ** 0.5)
        for prediction in log_predictions
    ]
    assert rmses[0] < rmses[1]
    assert_rows_equal(
        model.quality, [("model", len(ids), rmses[0]), ("baseline", len(ids), rmses[1])]
    )


def test_held_out_durations_do_not_leak_into_training(spark, data_folders):
    enriched_df = inputs.load_enriched(spark, data_folders["sample"])
    altered_df = enriched_df.withColumn(
        "update_date", expr("if(shortage_id % 5 = 0, '20990101', update_date)")
    )
    before, after = (
        dict(rows(train_duration_model(df).predictions.drop("actual_days")))
        for df in (enriched_df, altered_df)
    )
    assert before == pytest.approx(
        {shortage_id: after[shortage_id] for shortage_id in before}
    )


def area_under_curve(labels, scores):
    ranks = pd.Series(list(scores)).rank()
    is_positive = np.array(labels, bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_risk_scores_beat_dosage_form_baseline_auc_and_are_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    products = pd.DataFrame(
        sql_rows(
            data_dir,
            f"""SELECT product_ndc, EXISTS (FROM {sql.CURRENT_NOTICES} AS n WHERE n.product_ndc = raw_ndc.product_ndc),
                       product_ndc[-1] IN ('0', '5'), coalesce(lower(dosage_form), 'NULL')
                FROM raw_ndc ORDER BY 1""",
        ),
        columns=["product_ndc", "label", "held_out", "form"],
    )
    model = train_product_risk_model(
        *inputs.load_notices_and_directory(spark, data_dir)
    )
    predictions = sorted(rows(model.predictions))
    assert [list(row[:3]) for row in predictions] == products.iloc[
        :, :3
    ].values.tolist()
    products["score"] = [row[3] for row in predictions]
    held_out = products[products.held_out]
    training = products[~products.held_out]
    aucs = {"model": area_under_curve(held_out.label, held_out.score)}
    aucs["baseline"] = area_under_curve(held_out.label, baseline_scores(products))
    assert aucs["model"] > aucs["baseline"]
    assert training.score.mean() == pytest.approx(training.label.mean(), abs=0.005)
    assert {name: auc for name, _, auc in rows(model.quality)} == pytest.approx(
        aucs, abs=1e-4
    )


def test_duration_and_risk_models_handle_high_cardinality_features(spark):
    """Dosage form is the only predictive feature; route has the same cardinality but is noise."""
    rng = random.Random(0)
    form_risks = [rng.random() for _ in range(3000)]
    forms = {f"1-{i}": rng.randrange(3000) for i in range(30_000)}
    products = [
        {"product_ndc": ndc, "dosage_form": str(form)} for ndc, form in forms.items()
    ]
    shortage_ndcs = [
        ndc for ndc, form in forms.items() if rng.random() < form_risks[form]
    ]
    notices = [{"package_ndc": ndc, "status": "Current"} for ndc in shortage_ndcs]
    for shortage_id, (ndc, form) in enumerate(forms.items()):
        resolved_date = date(2000, 1, 1) + timedelta(
            np.exp(1 + 5 * form_risks[form] + rng.gauss(0, 0.5))
        )
        dates = {
            "initial_posting_date": "20000101",
            "update_date": resolved_date.isoformat(),
        }
        notices.append(
            {
                "shortage_id": shortage_id,
                "package_ndc": ndc,
                "status": "Resolved",
                **dates,
            }
        )
    tables = (
        table(spark, schemas.NOTICES, notices),
        table(
            spark,
            schemas.PACKAGES,
            [{"package_ndc": ndc, "product_ndc": ndc} for ndc in forms],
        ),
        table(
            spark,
            schemas.PRODUCTS,
            [product | {"route": str(rng.randrange(3000))} for product in products],
        ),
    )
    tables = [materialize(df, "input") for df in tables]
    rmses = {
        name: rmse
        for name, _, rmse in rows(
            train_duration_model(enrich_shortages(*tables)).quality
        )
    }
    aucs = {
        name: auc for name, _, auc in rows(train_product_risk_model(*tables).quality)
    }
    assert rmses["model"] <= 1.02 * rmses["baseline"]
    assert aucs["model"] >= aucs["baseline"] - 0.02


def test_distributed_auc_distinguishes_close_scores_across_partitions(spark):
    rng = random.Random(0)
    scores = [0.5 + rng.randrange(9000) * 1e-12 for _ in range(20_000)]
    labels = [float(rng.random() < (score - 0.5) * 1e8) for score in scores]
    input_df = create_summary_df(
        spark, zip(labels, scores), "label double, score double"
    )
    input_df = input_df.selectExpr("*", "1 weight", "'m' predictor")
    assert_rows_equal(
        distributed_area(input_df),
        [("m", 20_000, float(area_under_curve(labels, scores)))],
    )


@pytest.mark.parametrize(
    ("codes", "score"), [(["1-1", "1-2", "1-5"], 0.0), (["1-0", "1-5"], None)]
)
def test_risk_scores_without_positive_labels_or_training_data(spark, codes, score):
    products_df = table(
        spark, schemas.PRODUCTS, [{"product_ndc": ndc} for ndc in codes]
    )
    model = train_product_risk_model(
        table(spark, schemas.NOTICES), table(spark, schemas.PACKAGES), products_df
    )
    assert [row[-1] for row in rows(model.predictions)] == [score] * len(codes)


def test_feature_that_predicts_shortages_has_the_largest_coefficient(spark):
    forms = {f"1-{i}": "Tablet" if i % 3 else "Injection" for i in range(60)}
    model = train_product_risk_model(
        table(
            spark,
            schemas.NOTICES,
            [{"package_ndc": ndc, "status": "Current"} for ndc in list(forms)[::3]],
        ),
        table(
            spark,
            schemas.PACKAGES,
            [{"package_ndc": ndc, "product_ndc": ndc} for ndc in forms],
        ),
        table(
            spark,
            schemas.PRODUCTS,
            [{"product_ndc": ndc, "dosage_form": form} for ndc, form in forms.items()],
        ),
    )
    ranked_features = [
        feature for feature, _ in rows(model.effects.orderBy("coefficient"))
    ]
    assert (ranked_features[0], ranked_features[-1]) == (
        "form=tablet",
        "form=injection",
    )


def test_clusters_are_compact_and_companies_are_assigned_to_nearest_centroid(
    spark, data_folders
):
    segments_df = estimates.manufacturer_risk_segments(spark, data_folders["sample"])
    features_sql = f"""SELECT lower(company_name), ln(1 + count(DISTINCT package_ndc)),
                          {sql.count_where(sql.CURRENT)} / count(*), count(nullif(brand_name, '')) / count(*)
                   FROM {sql.ENRICHED} WHERE company_name IS NOT NULL GROUP BY 1"""
    assert_rows_equal(
        segments_df.drop("segment"), sql_rows(data_folders["sample"], features_sql)
    )
    companies = segments_df.toPandas()
    points = companies[list(FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(companies.segment).mean()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.sort_values("log_packages").index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == companies.segment).mean() >= 0.98
    assert (
        squared_distances[companies.index, companies.segment].sum()
        <= 0.6 * (points.values**2).sum()
    )


@pytest.mark.parametrize(
    ("statuses", "segments"), [(["Current"] * 3, 1), (["Current", "Current", None], 2)]
)
def test_companies_with_identical_features_share_a_cluster(spark, statuses, segments):
    schema = "company_name string, status string, package_ndc string, brand_name string"
    enriched_df = create_summary_df(
        spark,
        [(name, status, None, None) for name, status in zip("abc", statuses)],
        schema,
    )
    assert (
        len({row[-1] for row in rows(cluster_manufacturers_by_risk(enriched_df))})
        == segments
    )
