"""Check approximate aggregations and fitted models against exact results and held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfindex import Panel, Warehouse
from shelfindex.columns import STORE_KEY
from shelfindex.jobs import training
from shelfindex.models import departments, imputation
from shelfindex.plans import models, prices
from shelfindex.plans.statements import statement
from tests.building import add_row_numbers, make_small_panel
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(prices.approx_assortment_counts(spark, data_dir))
    }
    exact = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            run_sql(statement("exact_assortment_counts"), data_dir)
        )
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    clean_pdf = run_sql(statement("clean_prices"), data_dir).to_pandas()
    groups = (
        clean_pdf.groupby(["product_id", clean_pdf.price_date.astype(str).str[:7]])
        .price.apply(sorted)
        .to_dict()
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(prices.approx_price_quantiles(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for key, (n, min_price, max_price, *quantiles) in estimates.items():
        values = groups[key]
        assert (n, min_price, max_price, quantiles) == (
            len(values),
            values[0],
            values[-1],
            sorted(quantiles),
        )
        for q, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            n_below = bisect_left(values, estimate)
            n_at_or_below = bisect_right(values, estimate)
            assert n_below < n_at_or_below
            assert n_below <= (q + 0.01) * n + 1 and n_at_or_below >= (q - 0.01) * n - 1


def test_store_price_levels_match_pandas_fixed_effects_fit(spark, data_dir):
    prices_pdf = run_sql(statement("monthly_prices"), data_dir).to_pandas()
    store_month_key = [*STORE_KEY, "month"]
    log_price, prices_pdf["effect"] = np.log(prices_pdf.mean_price), 0.0
    for _ in range(10):
        product_effect = (
            (log_price - prices_pdf.effect)
            .groupby([prices_pdf.product_id, prices_pdf.month])
            .transform("mean")
        )
        prices_pdf["effect"] = (
            (log_price - product_effect)
            .groupby([prices_pdf[name] for name in store_month_key])
            .transform("mean")
        )
    stores_pdf = prices_pdf.groupby(store_month_key, as_index=False).agg(
        n=("effect", "size"), effect=("effect", "first")
    )
    stores_pdf["effect"] = 100 * np.exp(
        stores_pdf.effect - stores_pdf.groupby("month").effect.transform("mean")
    )
    assert_rows_equal(
        models.store_price_levels(spark, data_dir), stores_pdf.itertuples(index=False)
    )


def test_price_model_outperforms_national_mean_baseline(spark, sample_dir, warehouse):
    scored_df = training.train_price_model(Panel.open(spark, sample_dir), warehouse)
    assert_rows_equal(
        scored_df.drop("predicted_price"),
        run_sql(statement("held_out_prices"), sample_dir),
    )
    scored_pdf = scored_df.toPandas().dropna(subset="baseline_price")
    model_mape, baseline_mape = (
        (scored_pdf[name] / scored_pdf.actual_price - 1).abs().mean()
        for name in ("predicted_price", "baseline_price")
    )
    assert (
        len(scored_pdf) >= 500
        and scored_pdf.predicted_price.between(0, np.inf, inclusive="neither").all()
    )
    assert model_mape < 0.8 * baseline_mape
    assert_rows_equal(
        warehouse.table("price_model_errors").read(),
        [(len(scored_pdf), float(model_mape), float(baseline_mape))],
    )

    n_imputed = sum(
        run_sql(statement("store_basket"), sample_dir)["n_imputed"].to_pylist()
    )
    assert warehouse.table("imputed_prices").read().count() == n_imputed


def test_predictions_are_independent_of_held_out_prices_and_partitioning(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def train_and_predict(panel: Panel, folder: str) -> list[tuple]:
        scored_df = training.train_price_model(
            panel, Warehouse(spark, str(tmp_path / folder))
        )
        assert scored_df.where(
            "baseline_price IS NOT NULL AND (predicted_price > 0) IS NOT TRUE"
        ).isEmpty()
        return collect_sorted_rows(scored_df.drop("actual_price", "baseline_price"))

    panel = Panel.open(spark, awkward_dir)
    original = train_and_predict(panel, "original")
    factor = when(imputation.is_held_out(panel.basket), 3).otherwise(1)
    monkeypatch.setattr(
        Panel,
        "own_prices",
        panel.own_prices.withColumn(
            "mean_price", col("mean_price") * factor
        ).repartition(5),
    )
    assert train_and_predict(Panel.open(spark, awkward_dir), "tampered") == original


def test_department_model_halves_majority_class_baseline_errors(
    spark, sample_dir, warehouse
):
    scored_pdf = training.train_department_model(
        Panel.open(spark, sample_dir), warehouse
    ).toPandas()
    products_pdf = (
        run_sql(statement("product_dimension"), sample_dir)
        .to_pandas()
        .dropna(subset="description")
    )
    splits = np.select(
        [products_pdf.department.isna(), products_pdf.row_id % 5 == 0],
        ["unlabelled", "test"],
        "train",
    )
    assert dict(zip(scored_pdf.product_id, scored_pdf.split)) == dict(
        zip(products_pdf.product_id, splits)
    )

    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    model_errors = test.predicted_department != test.department
    baseline_errors = test.department != train.department.mode()[0]
    assert len(test) >= 200 and model_errors.sum() <= baseline_errors.sum() / 2
    assert (
        scored_pdf.confidence.between(0, 1).all()
        and scored_pdf.predicted_department.isin(train.department).all()
    )
    assert_rows_equal(
        warehouse.table("department_accuracy").read(),
        [
            (
                len(test),
                float(1 - model_errors.mean()),
                float(1 - baseline_errors.mean()),
            )
        ],
    )


def test_department_model_ignores_case_and_test_labels(spark, warehouse):
    products = [
        ("1", "Jabón suave", "Luma", "Home"),
        ("2", "Jabón fuerte", None, "Home"),
        ("3", "Arroz largo", "Sol", "Pantry"),
        ("4", "", None, "Pantry"),
        ("5", "Jabón rosa", "Luma", "Only in the test split"),
        ("6", "JABÓN ROSA", "LUMA", None),
    ]
    scored_df = training.train_department_model(
        make_small_panel(spark, product_master=add_row_numbers(products)), warehouse
    )
    by_product = {row[0]: row[3:] for row in collect_sorted_rows(scored_df)}
    assert by_product["5"] == by_product["6"] and by_product["5"][0] == "Home"


@pytest.mark.parametrize(
    ("department", "expected"), [(None, (None, None)), ("Home", ("Home", 1.0))]
)
def test_department_model_handles_zero_or_one_class(
    spark, warehouse, department, expected
):
    panel = make_small_panel(
        spark, product_master=[(1, "1", "Jabón", None, department), (2, "2", "Arroz")]
    )
    assert_rows_equal(
        training.train_department_model(panel, warehouse).select(
            "predicted_department", "confidence"
        ),
        [expected] * 2,
    )


def test_department_model_preserves_class_specific_tokens_at_high_cardinality(
    spark, warehouse
):
    unique_token_expr = (
        "concat('word', translate(string(id), '0123456789', 'abcdefghij'))"
    )
    products_df = spark.range(60_000).selectExpr(
        "string(id) AS product_id",
        f"{unique_token_expr} AS description",
        "string(NULL) AS brand",
        "string(id) AS department",
    )
    model = departments.DepartmentModel(warehouse.table("model"))
    model.fit(products_df)
    assert (
        model.predict(products_df).where("predicted_department = department").count()
        == 60_000
    )
