"""The price model on sales that it did not learn from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.plans import price_model as M
from panelwash.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark):
    return read_table(spark, source_dir("sf0.01"), "assessed_sales")


def test_held_out_error_beats_the_city_median(spark, sales):
    held = F.pmod(F.xxhash64("UniqueID"), F.lit(5)) == 0
    known, unseen = sales.where(~held), sales.where(held)
    medians = known.groupBy("Property_City").agg(F.median("SalePrice").alias("city_median"))
    predicted = M.predict_prices(M.fit_price_model(known), unseen).where("SalePrice > 0").select("UniqueID", "predicted_price")
    rows = unseen.join(predicted, "UniqueID").join(medians, "Property_City")

    def error(column):
        return F.median(F.abs(F.log("SalePrice") - F.log(column)))

    model, median = rows.agg(error("predicted_price"), error("city_median")).first()
    assert model < 0.12 and model < median / 2


def test_missing_and_suspicious_prices_are_predicted(spark, sales):
    """Made-up errors: one price loses two digits, one is gone."""
    usual = M.predict_prices(M.fit_price_model(sales), sales).where("price_status = 'plausible'").limit(2).collect()
    slipped, lost = (r["UniqueID"] for r in usual)
    price = F.when(F.col("UniqueID") == slipped, F.floor(F.col("SalePrice") / 100)).when(F.col("UniqueID") != lost, F.col("SalePrice"))
    got = {r["UniqueID"]: r for r in M.sale_price_model(sales.withColumn("SalePrice", price.cast("bigint"))).collect()}
    assert (got[slipped]["price_status"], got[lost]["price_status"]) == ("suspicious", "missing")
    for row in usual:
        assert got[row["UniqueID"]]["predicted_price"] == pytest.approx(row["predicted_price"], rel=0.05)
    assert sum(r["price_status"] == "missing" for r in got.values()) == sales.where("SalePrice IS NULL").count() + 1
