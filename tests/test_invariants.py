"""Invariants of the reports that hold for any input tables."""

from __future__ import annotations

import pandas as pd
import pytest

from ledgerlens.plans import geography, products
from ledgerlens.sources.tables import Tables


def test_shares_sum_to_100(spark, sf01, scratch):
    nations = geography.geographic_revenue(spark, sf01, out_dir=scratch).toPandas()
    assert nations.revenue_pct.sum() == pytest.approx(100.0)
    segments = geography.customer_segments(spark, sf01, out_dir=scratch).toPandas()
    assert segments.revenue_share_pct.sum() == pytest.approx(100.0)
    assert segments.customer_share_pct.sum() == pytest.approx(100.0)
    shares = products.product_mix_share(spark, sf01).toPandas()
    assert shares.groupby("month").revenue_pct.sum().tolist() == pytest.approx([100.0] * shares.month.nunique())


def test_scores_are_bounded_and_first_months_unscored(spark, odd):
    scored = geography.compute_scored_panel(Tables(spark, odd)).toPandas()
    scores = scored.anomaly_score.dropna()
    assert ((scores >= 0) & (scores <= 100)).all()
    first = scored.sort_values("month").groupby("country_key").head(1)
    assert first.anomaly_score.isna().all() and first.anomaly_severity.isna().all()
    assert (scored.anomaly_severity.isna() == scored.anomaly_score.isna()).all()


def test_world_is_at_least_the_sum_of_countries(spark, odd):
    product = products.compute_product_revenue(Tables(spark, odd)).toPandas()
    world = product[product.country == "World"].set_index(["month", "product_id"]).revenue
    countries = product[product.country != "World"].groupby(["month", "product_id"]).revenue.sum()
    joined = pd.concat([world.rename("world"), countries.rename("countries")], axis=1).fillna(0.0)
    assert (joined.world + 1e-6 >= joined.countries).all()


def test_partitioning_changes_nothing(spark, odd):
    """The scored panel is identical, bit for bit, whatever the number of shuffle partitions."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = geography.compute_scored_panel(Tables(spark, odd)).orderBy("month", "country_key")
            results.append([tuple(r) for r in df.collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
