from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.profile import describe_numeric
from shelfcast.operators.sampling import sample_exact
from shelfcast.queries import explore, ingest, sql
from shelfcast.schema import KEY, SERIES_KEY
from shelfcast.sources.tables import read_panel
from tests.builders import make_panel, make_series, table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so even small sorts span many range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_sample_is_uniform_subset_of_exact_size(spark, medium_data):
    sample = explore.sample_temperature_pairs(spark, medium_data).collect()
    population = run_sql(
        f"SELECT {sql.KEY}, avg_temperature, sale_amount FROM {sql.PANEL}", medium_data
    ).to_pylist()
    assert len(sample) == len(set(sample)) == 10_000
    assert set(sample) <= {tuple(row.values()) for row in population}
    for column in ("store_id", "dt"):
        sample_counts = Counter(row[column] for row in sample)
        for group, group_size in Counter(row[column] for row in population).items():
            expected = group_size * len(sample) / len(population)
            assert abs(sample_counts[group] - expected) <= 5 * math.sqrt(expected) + 5


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, small_data):
    keys_df = read_panel(spark, small_data).select(*KEY)
    duplicated_df = (
        keys_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30))))
        .drop("copy")
        .repartition(5)
    )
    sample = set(sample_exact(keys_df, 100).collect())
    assert len(sample) == 100
    assert set(sample_exact(duplicated_df, 100).collect()) == sample
    assert set(sample_exact(keys_df, 100, seed=1).collect()) != sample


def test_sample_size_above_row_count_returns_every_key_once(spark, awkward_data):
    panel_sql = f"SELECT {sql.KEY}, first_category_id, sale_amount FROM {sql.PANEL}"
    assert_same_rows(
        explore.sample_exact(spark, awkward_data), run_sql(panel_sql, awkward_data)
    )
    columns = (
        f"feed_id, {sql.KEY}, first_category_id, sale_amount, {sql.REGRESSOR_LIST}"
    )
    feed_sql = f"SELECT DISTINCT {columns} FROM {ingest.ACCEPTED_ROWS}"
    assert_same_rows(
        ingest.load_source_snapshot(spark, awkward_data),
        run_sql(feed_sql, awkward_data),
    )
    assert sample_exact(make_panel(spark, make_series([]))).isEmpty()


def test_sampled_series_retain_all_rows(spark, medium_data):
    sample = explore.sample_whole_series(spark, medium_data).toArrow()
    population = run_sql(f"SELECT {sql.KEY}, sale_amount FROM {sql.PANEL}", medium_data)
    sampled_series, all_series = (
        rows.group_by(list(SERIES_KEY)).aggregate([]) for rows in (sample, population)
    )
    assert len(sampled_series) == math.ceil(len(all_series) / 20)
    assert_same_rows(
        sample, population.join(sampled_series, list(SERIES_KEY), join_type="left semi")
    )


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(
    uncoalesced,
):
    df = uncoalesced.range(1000).selectExpr("id", "least(id % 7, 2) AS shop")
    assert all(
        row.place == 1000 - row.id
        for row in with_row_number(df, "place", [F.desc("id")]).collect()
    )
    group_counts = Counter()
    for row in sorted(with_row_number(df, "place", ["id"], ["shop"]).collect()):
        group_counts[row.shop] += 1
        assert row.place == group_counts[row.shop]


def test_exact_statistics_match_numpy_across_partitions(uncoalesced):
    rng = np.random.default_rng(0)
    columns = {
        "wide": rng.lognormal(size=998),
        "tied": rng.choice([0.0, 0.0, 0.0, 1.0], 998),
    }
    columns["far"] = 5e9 + rng.integers(0, 9, 998)
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())] + [
        {"single": 3.0}
    ]
    schema = dict.fromkeys([*columns, "single", "empty"], "double")
    stats = {
        row[0]: row[1:]
        for row in describe_numeric(table(uncoalesced, schema, rows)).collect()
    }
    for name, x in columns.items():
        quantiles = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
        assert stats[name] == pytest.approx((998, x.mean(), x.std(ddof=1), *quantiles))
    assert stats["single"] == (1, 3, None, 3, 3, 3, 3, 3)
    assert stats["empty"] == (0, *[None] * 7)


def test_approximate_quartiles_have_rank_error_within_one_percent(spark, medium_data):
    sales_sql = f"SELECT store_id, list(sale_amount) AS sales FROM {sql.PANEL} WHERE sale_amount IS NOT NULL GROUP BY 1"
    sales_by_store = {
        row["store_id"]: np.array(row["sales"])
        for row in run_sql(sales_sql, medium_data).to_pylist()
    }
    quartiles = explore.store_sales_quartiles_approx(spark, medium_data).collect()
    assert {row.store_id for row in quartiles} == set(sales_by_store)
    for row in quartiles:
        sales = sales_by_store[row.store_id]
        assert (row.n, row.min_value, row.max_value) == (
            len(sales),
            sales.min(),
            sales.max(),
        )
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (sales < value).sum() <= (quantile + 0.01) * row.n + 1
            assert (sales <= value).sum() >= (quantile - 0.01) * row.n - 1
