"""Check that sketch-based queries stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from stallwise.cleaning.sql import DEDUPLICATED_RECORDS
from stallwise.columns import PRODUCT_ID
from stallwise.features.price_sketch import with_price_percentile
from stallwise.features.queries import approx_category_price_percentile
from stallwise.features.sql import PRODUCT_FEATURES
from stallwise.labeling.queries import approx_label_thresholds
from tests.support import run_sql


def assert_within_rank_error(values, estimate, quantile, relative_error):
    values = values.dropna()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def assert_price_rank_within_tolerance(df):
    pdf = df.toArrow().to_pandas().sort_values("current_price")
    exact_percentiles = 100 * pdf.groupby("category").current_price.rank(pct=True)
    np.testing.assert_allclose(pdf.price_percentile, exact_percentiles, atol=0.5)
    assert pdf.groupby("category").price_percentile.is_monotonic_increasing.all()


def test_label_thresholds_are_within_rank_error(spark, sample_data):
    features_pdf = pd.DataFrame(run_sql(sample_data, PRODUCT_FEATURES))
    estimates = approx_label_thresholds(spark, sample_data).collect()
    assert len(estimates) == 18
    for feature, percentile, n_values, threshold in estimates:
        assert n_values == features_pdf[feature].count()
        assert_within_rank_error(
            features_pdf[feature], threshold, percentile / 100, 0.001
        )


def test_price_percentiles_on_sample_data(spark, sample_data):
    assert_price_rank_within_tolerance(
        approx_category_price_percentile(spark, sample_data)
    )


def test_price_percentiles_when_category_exceeds_sketch_size(spark):
    products_df = spark.range(0, 300_000, 1, 6).selectExpr(
        f"id AS {PRODUCT_ID}",
        "CASE WHEN id > 20 THEN 'hot' WHEN id > 0 THEN string(int(log2(id))) END AS category",
        "double(IF(id % 3 = 0, 5000, pmod(hash(id), 20000))) AS current_price",
    )
    assert_price_rank_within_tolerance(with_price_percentile(products_df))
