"""Reports over the cleaned sales table: typed values, prices, volumes and holders.

Most reports read the deduplicated table, so a sale entered twice counts once.
Prices and assessments stay text in the cleaned table; ``typed_sales_values``
and the ``sale_price`` column below read them as numbers where the text is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.functions import (
    digits_to_int,
    money_to_bigint,
    unsigned_decimal_to_double,
)
from panelwash.operators.numbering import number_rows
from panelwash.operators.quantiles import exact_median
from panelwash.plans import sales as S
from panelwash.sources.tables import read_table

# Relative standard deviation asked of the distinct-owner estimate (HyperLogLog++).
DISTINCT_OWNERS_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def sale_price(column: str = "SalePrice"):
    """SalePrice text as a bigint: every ``$`` and ``,`` removed, then digits only."""
    return money_to_bigint(column)


def typed_sales_values(clean: DataFrame) -> DataFrame:
    """One row per UniqueID with prices, assessments, acreage and counts as numbers."""
    return (
        clean.select(
            "UniqueID",
            money_to_bigint("SalePrice").alias("price"),
            money_to_bigint("LandValue").alias("land_value"),
            money_to_bigint("BuildingValue").alias("building_value"),
            money_to_bigint("TotalValue").alias("total_value"),
            unsigned_decimal_to_double("Acreage").alias("acreage"),
            digits_to_int("YearBuilt").alias("year_built"),
            digits_to_int("Bedrooms").alias("bedrooms"),
            digits_to_int("FullBath").alias("full_bath"),
            digits_to_int("HalfBath").alias("half_bath"),
        )
        .dropDuplicates(["UniqueID"])
    )


def assessed_value_mismatch(typed: DataFrame) -> DataFrame:
    """Sales whose total assessment differs from land plus building value."""
    diff = F.col("total_value") - F.col("land_value") - F.col("building_value")
    return (
        typed.where(F.col("land_value").isNotNull() & F.col("building_value").isNotNull()
                    & F.col("total_value").isNotNull() & (diff != 0))
        .select("UniqueID", "land_value", "building_value", "total_value", diff.alias("difference"))
    )


def price_per_acre_by_land_use(dedup: DataFrame) -> DataFrame:
    """Total price per total acre of each land use over sales with both known."""
    usable = dedup.select(
        "LandUse", sale_price().alias("price"), unsigned_decimal_to_double("Acreage").alias("acres")
    ).where(F.col("LandUse").isNotNull() & F.col("price").isNotNull() & (F.col("acres") > 0))
    return (
        usable.groupBy("LandUse")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price"),
             F.sum("acres").alias("total_acres"))
        .withColumn("price_per_acre", F.col("total_price") / F.col("total_acres"))
    )


def monthly_sales_volume(dedup: DataFrame) -> DataFrame:
    """Sales and total price per city and calendar month."""
    rows = dedup.where(F.col("Property_City").isNotNull() & F.col("SaleDate").isNotNull())
    return (
        rows.select("Property_City", F.trunc("SaleDate", "month").alias("month"),
                    sale_price().alias("price"))
        .groupBy("Property_City", "month")
        .agg(F.count(F.lit(1)).alias("sales"), F.count("price").alias("priced_sales"),
             F.sum("price").alias("total_price"))
    )


def vacant_sale_share(dedup: DataFrame) -> DataFrame:
    """Share of sales sold as vacant per city and sale year."""
    rows = dedup.where(F.col("Property_City").isNotNull() & F.col("SaleDate").isNotNull())
    return (
        rows.groupBy("Property_City", F.year("SaleDate").alias("year"))
        .agg(F.count(F.lit(1)).alias("sales"),
             F.count(F.when(F.col("SoldAsVacant") == "Yes", 1)).alias("vacant"))
        .withColumn("vacant_share", F.col("vacant") / F.col("sales"))
    )


def median_price_by_city_year(dedup: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum sale price per city and sale year."""
    usable = (
        dedup.select("Property_City", F.year("SaleDate").alias("year"), sale_price().alias("price"))
        .where(F.col("Property_City").isNotNull() & F.col("year").isNotNull()
               & F.col("price").isNotNull())
    )
    keys = ["Property_City", "year"]
    extremes = usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians = exact_median(usable, keys, "price", "median_price").drop("__n")
    return (
        extremes.join(medians, keys, "inner")
        .select(*keys, "sales", "median_price", "min_price", "max_price")
    )


def sale_price_outliers(dedup: DataFrame, factor: float = 10.0) -> DataFrame:
    """Sales priced below 1/``factor`` or above ``factor`` times their city and year's
    exact median: the suspicious prices to review before modelling or reporting."""
    keys = ["Property_City", "year"]
    usable = (
        dedup.select("UniqueID", "Property_City", F.year("SaleDate").alias("year"),
                     sale_price().alias("price"))
        .where(F.col("Property_City").isNotNull() & F.col("year").isNotNull()
               & F.col("price").isNotNull())
    )
    medians = exact_median(usable, keys, "price", "median_price").drop("__n")
    ratio = F.try_divide(F.col("price").cast("double"), F.col("median_price"))
    return (
        usable.join(medians, keys)
        .withColumn("ratio", ratio)
        .where((F.col("ratio") < 1.0 / factor) | (F.col("ratio") > factor))
        .select("UniqueID", "Property_City", "year", "price", "median_price", "ratio")
    )


def parcel_sale_history(dedup: DataFrame) -> DataFrame:
    """Per parcel: number of sales and its sale dates in order as one text value."""
    dated = F.when(F.col("SaleDate").isNotNull(), F.struct("SaleDate", "UniqueID"))
    return (
        dedup.where(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(F.count(F.lit(1)).alias("sales"), F.collect_list(dated).alias("__dates"))
        .select(
            "ParcelID", "sales",
            F.when(F.size("__dates") > 0, F.array_join(
                F.transform(F.array_sort("__dates"),
                            lambda x: F.date_format(x["SaleDate"], "yyyy-MM-dd")), ";"))
            .alias("sale_dates"),
        )
    )


def repeat_sale_appreciation(dedup: DataFrame) -> DataFrame:
    """For each resale of a parcel, the annualised growth from the previous sale's price.

    The previous sale is found without a window per parcel: usable sales are
    numbered 1..n in (parcel, date, id) order across ranges, and each sale is
    joined with the one numbered just before it when both share the parcel.
    A parcel with a large share of all sales is therefore split over tasks.
    """
    usable = (
        dedup.select("ParcelID", "UniqueID", "SaleDate", sale_price().alias("price"))
        .where(F.col("ParcelID").isNotNull() & F.col("SaleDate").isNotNull() & (F.col("price") > 0))
    )
    numbered = number_rows(usable, [F.col("ParcelID"), F.col("SaleDate"), F.col("UniqueID")], "__n")
    previous = numbered.select(
        (F.col("__n") + 1).alias("__n"), F.col("ParcelID").alias("__parcel"),
        F.col("SaleDate").alias("previous_date"), F.col("price").alias("previous_price"))
    days = F.datediff("sale_date", "previous_date")
    return (
        numbered.join(previous, "__n")
        .where(F.col("ParcelID") == F.col("__parcel"))
        .select("ParcelID", "UniqueID", "previous_date", F.col("SaleDate").alias("sale_date"),
                "previous_price", "price")
        .withColumn(
            "annual_growth",
            F.when(days != 0, F.pow(F.col("price") / F.col("previous_price"), F.lit(365.25) / days) - 1),
        )
    )


def owner_portfolios(normalized: DataFrame) -> DataFrame:
    """Per owner name: distinct parcels and distinct sale records."""
    return (
        normalized.where(F.col("OwnerName").isNotNull())
        .groupBy("OwnerName")
        .agg(F.count_distinct("ParcelID").alias("parcels"),
             F.count_distinct("UniqueID").alias("records"))
    )


def multi_parcel_deeds(normalized: DataFrame) -> DataFrame:
    """Deed references that cover at least two distinct parcels."""
    return (
        normalized.where(F.col("LegalReference").isNotNull())
        .groupBy("LegalReference")
        .agg(F.count_distinct("ParcelID").alias("parcels"),
             F.count_distinct("UniqueID").alias("records"))
        .where(F.col("parcels") >= 2)
    )


def approx_median_sale_price_by_city(dedup: DataFrame) -> DataFrame:
    """Approximate median price per city; rank error at most n / accuracy."""
    usable = dedup.select("Property_City", sale_price().alias("price")).where(
        F.col("Property_City").isNotNull() & F.col("price").isNotNull())
    return usable.groupBy("Property_City").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, PERCENTILE_ACCURACY).cast("bigint").alias("approx_median_price"),
    )


def approx_distinct_owners(clean: DataFrame) -> DataFrame:
    """Records and an estimate of distinct owner names per city (HyperLogLog++)."""
    return (
        clean.where(F.col("Property_City").isNotNull())
        .groupBy("Property_City")
        .agg(F.count(F.lit(1)).alias("records"),
             F.approx_count_distinct("OwnerName", DISTINCT_OWNERS_RSD).alias("approx_owners"))
    )


# ---------------------------------------------------------------------------
# Runners


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_staging")


def _dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.clean_sales_deduplicated(_staging(spark, source_dir))


def run_typed_sales_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_sales_values(S.clean_sales(_staging(spark, source_dir)))


def run_assessed_value_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessed_value_mismatch(run_typed_sales_values(spark, source_dir))


def run_price_per_acre_by_land_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_per_acre_by_land_use(_dedup(spark, source_dir))


def run_monthly_sales_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_volume(_dedup(spark, source_dir))


def run_vacant_sale_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return vacant_sale_share(_dedup(spark, source_dir))


def run_median_price_by_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return median_price_by_city_year(_dedup(spark, source_dir))


def run_sale_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sale_price_outliers(_dedup(spark, source_dir))


def run_parcel_sale_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return parcel_sale_history(_dedup(spark, source_dir))


def run_repeat_sale_appreciation(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_sale_appreciation(_dedup(spark, source_dir))


def run_owner_portfolios(spark: SparkSession, source_dir: str) -> DataFrame:
    return owner_portfolios(S.normalize_null_tokens(_staging(spark, source_dir)))


def run_multi_parcel_deeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return multi_parcel_deeds(S.normalize_null_tokens(_staging(spark, source_dir)))


def run_approx_median_sale_price_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_median_sale_price_by_city(_dedup(spark, source_dir))


def run_approx_distinct_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_owners(S.clean_sales(_staging(spark, source_dir)))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_DEDUP = S.CLEAN_SALES_DEDUPLICATED_SQL
_CLEAN = S.CLEAN_SALES_SQL


def _duck_money(c: str) -> str:
    stripped = f"regexp_replace({c}, '[$,]', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '[0-9]+') THEN TRY_CAST({stripped} AS BIGINT) END"


def _duck_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _duck_acres(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]*\\.?[0-9]*') AND regexp_matches({c}, '[0-9]') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


TYPED_SALES_VALUES_SQL = f"""
SELECT DISTINCT UniqueID, {_duck_money('SalePrice')} AS price, {_duck_money('LandValue')} AS land_value,
       {_duck_money('BuildingValue')} AS building_value, {_duck_money('TotalValue')} AS total_value,
       {_duck_acres('Acreage')} AS acreage, {_duck_int('YearBuilt')} AS year_built,
       {_duck_int('Bedrooms')} AS bedrooms, {_duck_int('FullBath')} AS full_bath,
       {_duck_int('HalfBath')} AS half_bath
FROM ({_CLEAN})
"""

ASSESSED_VALUE_MISMATCH_SQL = f"""
SELECT UniqueID, land_value, building_value, total_value,
       total_value - land_value - building_value AS difference
FROM ({TYPED_SALES_VALUES_SQL})
WHERE land_value IS NOT NULL AND building_value IS NOT NULL AND total_value IS NOT NULL
  AND land_value + building_value <> total_value
"""

PRICE_PER_ACRE_BY_LAND_USE_SQL = f"""
SELECT LandUse, count(*) AS sales, sum(price)::BIGINT AS total_price, sum(acres) AS total_acres,
       sum(price)::DOUBLE / sum(acres) AS price_per_acre
FROM (SELECT LandUse, {_duck_money('SalePrice')} AS price, {_duck_acres('Acreage')} AS acres FROM ({_DEDUP}))
WHERE LandUse IS NOT NULL AND price IS NOT NULL AND acres > 0
GROUP BY LandUse
"""

MONTHLY_SALES_VOLUME_SQL = f"""
SELECT Property_City, date_trunc('month', SaleDate)::DATE AS month, count(*) AS sales,
       count(price) AS priced_sales, sum(price)::BIGINT AS total_price
FROM (SELECT Property_City, SaleDate, {_duck_money('SalePrice')} AS price FROM ({_DEDUP}))
WHERE Property_City IS NOT NULL AND SaleDate IS NOT NULL
GROUP BY 1, 2
"""

VACANT_SALE_SHARE_SQL = f"""
SELECT Property_City, year(SaleDate)::INTEGER AS year, count(*) AS sales,
       count(*) FILTER (WHERE SoldAsVacant = 'Yes') AS vacant,
       (count(*) FILTER (WHERE SoldAsVacant = 'Yes'))::DOUBLE / count(*) AS vacant_share
FROM ({_DEDUP}) WHERE Property_City IS NOT NULL AND SaleDate IS NOT NULL
GROUP BY 1, 2
"""

MEDIAN_PRICE_BY_CITY_YEAR_SQL = f"""
SELECT Property_City, year, count(*) AS sales, median(price)::DOUBLE AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT Property_City, year(SaleDate)::INTEGER AS year, {_duck_money('SalePrice')} AS price
      FROM ({_DEDUP}))
WHERE Property_City IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

PARCEL_SALE_HISTORY_SQL = f"""
SELECT ParcelID, count(*) AS sales,
       string_agg(strftime(SaleDate, '%Y-%m-%d'), ';' ORDER BY SaleDate, UniqueID) AS sale_dates
FROM ({_DEDUP}) WHERE ParcelID IS NOT NULL GROUP BY ParcelID
"""

REPEAT_SALE_APPRECIATION_SQL = f"""
SELECT ParcelID, UniqueID, previous_date, sale_date, previous_price, price,
       CASE WHEN datediff('day', previous_date, sale_date) <> 0
            THEN pow(price::DOUBLE / previous_price::DOUBLE,
                     365.25 / datediff('day', previous_date, sale_date)) - 1 END AS annual_growth
FROM (
  SELECT ParcelID, UniqueID,
         lag(SaleDate) OVER w AS previous_date, SaleDate AS sale_date,
         lag(price) OVER w AS previous_price, price
  FROM (SELECT ParcelID, UniqueID, SaleDate, {_duck_money('SalePrice')} AS price FROM ({_DEDUP}))
  WHERE ParcelID IS NOT NULL AND SaleDate IS NOT NULL AND price > 0
  WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID)
) q
WHERE previous_date IS NOT NULL
"""

OWNER_PORTFOLIOS_SQL = f"""
SELECT OwnerName, count(DISTINCT ParcelID) AS parcels, count(DISTINCT UniqueID) AS records
FROM ({S.NORMALIZE_NULL_TOKENS_SQL}) WHERE OwnerName IS NOT NULL GROUP BY OwnerName
"""

MULTI_PARCEL_DEEDS_SQL = f"""
SELECT LegalReference, count(DISTINCT ParcelID) AS parcels, count(DISTINCT UniqueID) AS records
FROM ({S.NORMALIZE_NULL_TOKENS_SQL}) WHERE LegalReference IS NOT NULL GROUP BY LegalReference
HAVING count(DISTINCT ParcelID) >= 2
"""

SALE_PRICE_OUTLIERS_SQL = f"""
WITH u AS (
  SELECT UniqueID, Property_City, year(SaleDate)::INTEGER AS year, {_duck_money('SalePrice')} AS price
  FROM ({_DEDUP})),
m AS (SELECT Property_City, year, median(price)::DOUBLE AS median_price FROM u
      WHERE Property_City IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT u.UniqueID, u.Property_City, u.year, u.price, m.median_price,
       u.price::DOUBLE / nullif(m.median_price, 0) AS ratio
FROM u JOIN m ON u.Property_City = m.Property_City AND u.year = m.year
WHERE u.price IS NOT NULL
  AND (u.price::DOUBLE / nullif(m.median_price, 0) < 0.1 OR u.price::DOUBLE / nullif(m.median_price, 0) > 10.0)
"""
