"""Sale prices from the attributes of the parcel.

A linear regression of the log price, fitted by Spark on the assessed values, the
building, the place and the date of each sale. Prices far from the assessed value don't
take part in the fit: sums paid within a family and slips of the keyboard would pull it.
The model then prices the sales that lack a price, and those whose price is out of reach
of their attributes.
"""

from __future__ import annotations

from math import log

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.sources.tables import read_table

# A price this many times above or below the assessed value is no market price.
USABLE_FACTOR = 10
# A price this many times above or below the model's is suspicious.
SUSPICIOUS_FACTOR = 4
REGULARIZATION = 1e-3

CLASSES = ("city", "land_use")
MEASURES = ("log_land", "log_building", "vacant", "log_acreage", "age", "Bedrooms", "FullBath", "HalfBath", "years", "unassessed", "unmeasured")


def _features(sales: DataFrame) -> DataFrame:
    """The columns the model reads; a missing measure is the typical one, with a flag."""
    def logarithm(column, typical):
        return F.log(F.when(F.col(column) > 0, F.col(column)).otherwise(typical))

    return sales.select(
        "UniqueID", "SalePrice",
        F.coalesce(F.upper(F.trim("Property_City")), F.lit("")).alias("city"),
        F.coalesce(F.upper(F.trim("LandUse")), F.lit("")).alias("land_use"),
        logarithm("LandValue", 40_000).alias("log_land"), logarithm("BuildingValue", 100_000).alias("log_building"),
        F.coalesce(F.col("BuildingValue") <= 0, F.lit(False)).cast("double").alias("vacant"),
        logarithm("Acreage", 0.25).alias("log_acreage"),
        F.coalesce((F.year("SaleDate") - F.col("YearBuilt")) / 100, F.lit(0.5)).alias("age"),
        (F.datediff("SaleDate", F.lit("2013-01-01")) / 365.25).alias("years"),
        F.coalesce("LandValue", "BuildingValue").isNull().cast("double").alias("unassessed"),
        F.col("YearBuilt").isNull().cast("double").alias("unmeasured"),
        *[F.coalesce(name, F.lit(typical)).cast("double").alias(name) for name, typical in (("Bedrooms", 3), ("FullBath", 2), ("HalfBath", 0))])


def fit_price_model(sales: DataFrame) -> PipelineModel:
    """Learn log prices from the ``sales`` that have a price near their assessed value."""
    assessed = F.col("LandValue") + F.col("BuildingValue")
    usable = sales.where((F.col("SalePrice") > 0) & F.col("SaleDate").isNotNull() & F.col("SalePrice").between(
        assessed / USABLE_FACTOR, assessed * USABLE_FACTOR))
    indexed = [f"{name}_index" for name in CLASSES]
    coded = [f"{name}_code" for name in CLASSES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CLASSES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded),
        VectorAssembler(inputCols=[*MEASURES, *coded], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_predicted", regParam=REGULARIZATION),
    ]).fit(_features(usable).withColumn("log_price", F.log("SalePrice")))


def predict_prices(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """``UniqueID``, ``SalePrice``, ``predicted_price`` and ``price_status`` of each dated sale.

    The status is ``missing``, ``suspicious`` (far from the prediction) or ``plausible``."""
    predicted = model.transform(_features(sales.where("SaleDate IS NOT NULL"))).withColumn("predicted_price", F.exp("log_predicted"))
    apart = F.abs(F.log("SalePrice") - F.col("log_predicted"))
    status = (F.when(F.col("SalePrice").isNull(), "missing")
              .when((F.col("SalePrice") <= 0) | (apart > log(SUSPICIOUS_FACTOR)), "suspicious").otherwise("plausible"))
    return predicted.select("UniqueID", "SalePrice", "predicted_price", status.alias("price_status"))


def sale_price_model(sales: DataFrame) -> DataFrame:
    """Predicted prices for the sales whose price is missing or suspicious."""
    return predict_prices(fit_price_model(sales), sales).where("price_status != 'plausible'")


def run_sale_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return sale_price_model(read_table(spark, source_dir, "assessed_sales"))
