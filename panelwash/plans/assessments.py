"""How assessed values and sale prices agree, and what comparable sales say a property is worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.operators.numbering import running_total
from panelwash.operators.quantiles import exact_median
from panelwash.plans.price_model import USABLE_FACTOR
from panelwash.sources.tables import fresh_location, read_table, write_table

COMPARABLES = 5
# How many sales a subject looks through at least on each side of its own assessed value.
NEIGHBOURS = 128
# How many days before the subject's own date a comparable may have been sold.
RECENT_DAYS = 365
# Levels of ever longer periods (1, 2, 4, ... days); the longest fits into RECENT_DAYS.
LEVELS = RECENT_DAYS.bit_length()


def _assessed(sales: DataFrame) -> DataFrame:
    """Sales with an ``assessed`` total above 0."""
    return sales.withColumn("assessed", F.col("LandValue") + F.col("BuildingValue")).where("assessed > 0")


def _has_market_price() -> Column:
    """Whether the price is near enough to the assessed value to be a market price."""
    return (F.col("SalePrice") > 0) & (F.col("SalePrice") * USABLE_FACTOR >= F.col("assessed")) & (
        F.col("SalePrice") <= F.col("assessed") * USABLE_FACTOR)


def assessment_ratio_study(sales: DataFrame) -> DataFrame:
    """Per city, how assessed values relate to the prices paid.

    ``median_ratio`` is the level of assessment, ``dispersion`` the mean distance from it in
    percent, and a ``price_differential`` above 1 says that cheap property is assessed higher."""
    rated = _assessed(sales).where(_has_market_price()).select(
        "Property_City", "assessed", "SalePrice", (F.col("assessed") / F.col("SalePrice")).alias("ratio"))
    medians = exact_median(rated, ["Property_City"], "ratio", "median_ratio").drop("__n")
    return rated.join(medians, "Property_City").groupBy("Property_City").agg(
        F.count("*").alias("sales"), F.first("median_ratio").alias("median_ratio"),
        (F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.first("median_ratio") * 100).alias("dispersion"),
        (F.avg("ratio") / (F.sum("assessed") / F.sum("SalePrice"))).alias("price_differential"))


def _periods() -> Column:
    """The fewest periods that together cover the RECENT_DAYS before ``day``.

    A period of level n is 2^n days long and starts at a multiple of its length, so any span
    of days is made of at most two periods per level."""
    def of_level(level: Column) -> Column:
        length = F.pow(F.lit(2), level)
        first = F.ceil((F.col("day") - RECENT_DAYS) / length)
        end = F.floor(F.col("day") / length)
        return F.filter(F.array(
            F.when((first < end) & (first % 2 != 0), F.struct(level.alias("level"), first.alias("period"))),
            F.when((first < end) & (end % 2 != 0), F.struct(level.alias("level"), (end - 1).alias("period"))),
        ), lambda period: period.isNotNull())
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))


def comparable_sales(sales: DataFrame) -> DataFrame:
    """Every assessed sale's price as its most similar recent sales suggest it.

    Comparables have the same city and land use, another parcel, a market price and a date up to
    a year earlier; the five closest in assessed value count. Most subjects find them among the sales
    next to them by assessed value. Where recent sales are too rare for that, periods are searched.
    """
    spark = sales.sparkSession
    subjects = write_table(_assessed(sales).select(
        "UniqueID", "ParcelID", "Property_City", "LandUse", "SaleDate", "SalePrice", "assessed",
        F.datediff("SaleDate", F.lit("1970-01-01")).alias("day")), fresh_location(spark, "assessed_subjects"))
    near = write_table(_nearest_by_value(subjects), fresh_location(spark, "nearest_sales"))
    rest = subjects.join(near.where("NOT settled").select("UniqueID"), "UniqueID", "left_semi")
    ratios = near.where("settled").select("UniqueID", "ratios").unionByName(_nearest_by_period(rest, subjects))
    # Of an even number of ratios, the median is the mean of the two middle ones.
    ratios = ratios.select("UniqueID", F.size("ratios").cast("bigint").alias("comparables"), F.expr(
        "(get(ratios, (size(ratios) - 1) div 2) + get(ratios, size(ratios) div 2)) / 2").alias("ratio"))
    return subjects.join(ratios, "UniqueID", "left").select(
        "UniqueID", "SalePrice", F.coalesce("comparables", F.lit(0)).alias("comparables"),
        (F.col("assessed") * F.col("ratio")).alias("estimated_price"))


def _nearest_by_value(subjects: DataFrame) -> DataFrame:
    """Per subject, the sorted ``ratios`` of its comparables among its next sales by assessed value.

    Known sales are numbered from each subject outwards, best first: side -1 has its own value and
    those below, side 1 those above. A subject looks through one run of NEIGHBOURS to twice as many
    sales per side. It is ``settled`` if no sale behind them can be better than what it found."""
    market = ["Property_City", "LandUse", "side"]
    sided = subjects.withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1))))
    value = F.col("side") * 2 * F.col("assessed")
    columns = ["UniqueID", "ParcelID", *market, "day", "SalePrice", "assessed", "place", "known"]
    rows = sided.where(_has_market_price()).withColumn("place", value).withColumn("known", F.lit(1)).select(columns).unionByName(
        sided.withColumn("place", value + F.when(F.col("side") == 1, 1).otherwise(0)).withColumn("known", F.lit(0)).select(columns))
    placed = running_total(rows, [*map(F.col, market), F.col("place"), F.desc("day"), F.col("UniqueID")], "known", "position")

    # Each run also holds the next one's sales, so that a subject needs one run wherever it stands in it.
    run = F.floor((F.col("position") - 1) / NEIGHBOURS)
    runs = placed.where("known = 1").withColumn("run", F.explode(F.array(run, run - 1))).groupBy(*market, "run").agg(
        F.array_sort(F.collect_list(F.struct("position", "assessed", "day", "UniqueID", "ParcelID", "SalePrice"))).alias("sales"))
    asked = placed.where("known = 0").select(
        *market, F.floor(F.col("position") / NEIGHBOURS).alias("run"), F.col("position").alias("from"), F.col("UniqueID").alias("subject"),
        F.col("ParcelID").alias("parcel"), F.col("day").alias("sold"), F.col("assessed").alias("value"))

    def rank(sale: Column) -> Column:
        return F.struct(F.abs(sale["assessed"] - F.col("value")).alias("distance"), (-sale["day"]).alias("age"), sale["UniqueID"].alias("id"))

    recent = F.filter("sales", lambda sale: (sale["position"] > F.col("from")) & (sale["day"] < F.col("sold")) & (
        sale["day"] >= F.col("sold") - RECENT_DAYS) & (sale["ParcelID"] != F.col("parcel")))
    found = F.transform(F.slice(recent, 1, COMPARABLES), lambda sale: F.struct(
        rank(sale).alias("rank"), (sale["SalePrice"] / sale["assessed"]).alias("ratio")))
    last = F.element_at("sales", -1)
    # A run that isn't full is the last one of its market: nothing is behind it.
    full = last["position"] == (F.col("run") + 2) * NEIGHBOURS
    best = asked.join(runs, [*market, "run"], "left").select(
        "subject", F.coalesce(found, F.array()).alias("found"), F.when(full, rank(last)).alias("seen")).groupBy("subject").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, COMPARABLES).alias("best"), F.min("seen").alias("seen"))
    return best.select(
        F.col("subject").alias("UniqueID"), F.array_sort(F.col("best.ratio")).alias("ratios"),
        (F.col("seen").isNull() | F.coalesce(F.get("best", F.lit(COMPARABLES - 1))["rank"] <= F.col("seen"), F.lit(False))).alias("settled"))


def _nearest_by_period(subjects: DataFrame, sales: DataFrame) -> DataFrame:
    """Per subject with comparables among ``sales``, their sorted ``ratios``, however rare they are.

    Sales are numbered by assessed value within periods of 1, 2, 4, ... days, and each subject asks the
    few periods that make up its year for its neighbours above and below. No two sales are compared that
    aren't neighbours, so a city with a large share of all sales costs no more per sale than others."""
    cell = ["Property_City", "LandUse", "level", "period", "side"]
    sides = F.explode(F.array(F.lit(1), F.lit(-1))).alias("side")

    asking = subjects.withColumn("at", F.explode(_periods())).select("*", "at.*").drop("at")
    known = sales.where(_has_market_price()).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn(
        "period", F.floor(F.col("day") / F.pow(F.lit(2), F.col("level")))).join(
        asking.select(cell[:4]).distinct(), cell[:4], "left_semi")
    # Of sales of one parcel at one value, no subject can need more than the first few.
    best = Window.partitionBy("Property_City", "LandUse", "level", "period", "ParcelID", "assessed").orderBy(F.desc("day"), "UniqueID")
    known = known.withColumn("n", F.row_number().over(best)).where(F.col("n") <= COMPARABLES).drop("n")
    own = known.groupBy(*cell[:4], "ParcelID").agg(F.count("*").alias("own"))
    asking = asking.join(own, [*cell[:4], "ParcelID"], "left").fillna(0, ["own"])

    # Doubled values leave room for a subject just before the sales of its own value on the
    # upper side, and just behind them on the lower one.
    columns = ["UniqueID", "ParcelID", *cell, "day", "SalePrice", "assessed", "own", "place", "known"]
    rows = known.select("*", sides, F.lit(0).cast("bigint").alias("own"), F.lit(1).alias("known")).withColumn(
        "place", F.col("side") * 2 * F.col("assessed")).select(columns).unionByName(
        asking.select("*", sides, F.lit(0).alias("known")).withColumn(
            "place", F.col("side") * (2 * F.col("assessed") - 1)).select(columns))
    placed = running_total(rows, [*map(F.col, cell), F.col("place"), F.desc("day"), F.col("UniqueID")], "known", "position")

    asked = placed.where("known = 0").select(
        F.col("UniqueID").alias("subject"), F.col("ParcelID").alias("subject_parcel"), F.col("assessed").alias("value"),
        F.struct(*cell).alias("subject_cell"),
        F.explode(F.sequence(F.col("position") + 1, F.col("position") + COMPARABLES + F.col("own"))).alias("position"))
    found = asked.join(placed.where("known = 1").withColumn("cell", F.struct(*cell)), "position").where(
        "cell = subject_cell AND ParcelID != subject_parcel")
    nearest = Window.partitionBy("subject").orderBy(F.abs(F.col("assessed") - F.col("value")), F.desc("day"), "UniqueID")
    return found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= COMPARABLES).groupBy(
        F.col("subject").alias("UniqueID")).agg(F.array_sort(F.collect_list(F.col("SalePrice") / F.col("assessed"))).alias("ratios"))


def run_assessment_ratio_study(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment_ratio_study(read_table(spark, source_dir, "assessed_sales"))


def run_comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparable_sales(read_table(spark, source_dir, "assessed_sales"))


_ASSESSED = "(SELECT *, LandValue + BuildingValue AS assessed FROM assessed_sales WHERE LandValue + BuildingValue > 0)"
_MARKET_PRICE = f"SalePrice > 0 AND SalePrice * {USABLE_FACTOR} >= assessed AND SalePrice <= assessed * {USABLE_FACTOR}"

ASSESSMENT_RATIO_STUDY_SQL = f"""
WITH r AS (SELECT *, assessed / SalePrice AS ratio FROM {_ASSESSED} WHERE {_MARKET_PRICE}),
m AS (SELECT Property_City, median(ratio) AS median_ratio FROM r GROUP BY 1)
SELECT Property_City, count(*) AS sales, any_value(median_ratio) AS median_ratio,
       avg(abs(ratio - median_ratio)) / any_value(median_ratio) * 100 AS dispersion,
       avg(ratio) / (sum(assessed) / sum(SalePrice)) AS price_differential
FROM r JOIN m USING (Property_City) GROUP BY 1
"""

COMPARABLE_SALES_SQL = f"""
WITH s AS (SELECT * FROM {_ASSESSED}),
c AS (SELECT s.UniqueID, o.SalePrice / o.assessed AS ratio
      FROM s JOIN s o ON o.Property_City = s.Property_City AND o.LandUse = s.LandUse AND o.ParcelID != s.ParcelID
        AND o.SaleDate BETWEEN s.SaleDate - {RECENT_DAYS} AND s.SaleDate - 1
      WHERE {_MARKET_PRICE.replace("SalePrice", "o.SalePrice").replace("assessed", "o.assessed")}
      QUALIFY row_number() OVER (PARTITION BY s.UniqueID ORDER BY abs(o.assessed - s.assessed), o.SaleDate DESC, o.UniqueID) <= {COMPARABLES})
SELECT s.UniqueID, any_value(s.SalePrice) AS SalePrice, count(ratio) AS comparables, any_value(s.assessed) * median(ratio) AS estimated_price
FROM s LEFT JOIN c ON s.UniqueID = c.UniqueID GROUP BY s.UniqueID
"""
