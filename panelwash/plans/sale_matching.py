"""Finding the records of one sale among those that several clerks keyed.

1. Identical records become one, so a record entered many times is compared once.
2. Records that agree on a few things together (say, parcel and date) are candidates;
   each such block is small, since all it holds are records of one sale or near ones.
3. A candidate pair is described by how well its fields agree. A logistic regression
   learns from pairs that a reviewer judged how much each kind of agreement weighs.
4. Pairs that are more likely one sale than not are joined, transitively.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.components import connected_components
from panelwash.sources.tables import fresh_location, read_table, write_table

FIELDS = ("ParcelID", "PropertyAddress", "LegalReference", "OwnerName", "SaleDate", "SalePrice")

# Fields that records of one sale share, even when several others are missing or misspelt.
BLOCKS = (
    ("parcel", "day"), ("parcel", "price"), ("parcel", "deed"), ("parcel", "surname"),
    ("number", "day", "street_sound"), ("number", "price", "street_sound"), ("number", "day", "price"), ("number", "deed"),
    ("deed", "day", "price"), ("surname", "day", "price"), ("surname", "parcel_end", "number"),
)
SLIPS = 2
LATE_DAYS = 30
ROUNDED_SHARE = 0.02
REGULARIZATION = 1e-3


def normalized_entries(entries: DataFrame) -> DataFrame:
    """The fields of each record in a comparable form, with its ``UniqueID``."""
    street = F.regexp_extract(F.upper(F.substring_index("PropertyAddress", ",", 1)), r"^\s*[0-9]+\s+(.*?)(\s+[A-Z]+)?\s*$", 1)
    name = F.upper(F.trim("OwnerName"))
    # A name is written "SURNAME, FIRST" or "FIRST SURNAME".
    surname = F.when(name.contains(","), F.substring_index(name, ",", 1)).otherwise(F.substring_index(name, " ", -1))

    def filled(value: Column) -> Column:
        return F.when(value != "", value)

    parcel = filled(F.regexp_replace("ParcelID", "[^0-9]", ""))
    return entries.select(
        "UniqueID", parcel.alias("parcel"), F.right(parcel, F.lit(5)).alias("parcel_end"),
        filled(F.regexp_extract("PropertyAddress", r"^\s*([0-9]+)", 1)).alias("number"),
        filled(street).alias("street"), filled(F.soundex(street)).alias("street_sound"),
        filled(F.trim("LegalReference")).alias("deed"), filled(surname).alias("surname"),
        F.col("SaleDate").alias("day"), F.col("SalePrice").alias("price"))


def _agreements() -> list[Column]:
    """What a pair ``a``, ``b`` of normalized records has in common, as numbers 0 or 1."""
    def equal(name):
        return F.col(f"a.{name}") == F.col(f"b.{name}")

    def close(name):
        return ~equal(name) & (F.levenshtein(F.col(f"a.{name}"), F.col(f"b.{name}")) <= SLIPS)

    days = F.abs(F.datediff("a.day", "b.day"))
    apart = F.abs(F.col("a.price") - F.col("b.price")) / F.greatest("a.price", "b.price", F.lit(1))
    kinds = {f"same_{name}": equal(name) for name in ("parcel", "number", "street", "deed", "surname", "day", "price")}
    kinds |= {f"close_{name}": close(name) for name in ("parcel", "number", "street", "deed", "surname")}
    kinds |= {f"other_{name}": ~equal(name) & ~close(name) for name in ("parcel", "number", "street", "deed", "surname")}
    kinds |= {
        "late": days.between(1, LATE_DAYS), "other_day": days > LATE_DAYS,
        "rounded": ~equal("price") & (apart <= ROUNDED_SHARE), "other_price": apart > ROUNDED_SHARE,
    }
    # A missing field neither agrees nor differs.
    return [F.coalesce(kind, F.lit(False)).cast("double").alias(name) for name, kind in kinds.items()]


def _compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """``pairs`` (``src``, ``dst`` and more) with the agreements of their records."""
    return (
        pairs.join(records.alias("a"), F.col("src") == F.col("a.UniqueID"))
        .join(records.alias("b"), F.col("dst") == F.col("b.UniqueID"))
        .select(*pairs.columns, *_agreements()))


def fit_sale_matcher(entries: DataFrame, judged: DataFrame) -> PipelineModel:
    """Learn from ``judged`` pairs (``UniqueID``, ``OtherID``, ``same_sale``) of ``entries``."""
    pairs = judged.select(F.col("UniqueID").alias("src"), F.col("OtherID").alias("dst"), F.col("same_sale").cast("double").alias("label"))
    compared = _compared(pairs, normalized_entries(entries))
    names = [name for name in compared.columns if name not in ("src", "dst", "label")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(regParam=REGULARIZATION, standardization=False)]).fit(compared)


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs (src, dst) of normalized records that share one of the blocks."""
    keys = F.explode(F.array(*[
        F.when(F.concat(*[F.col(name).cast("string") for name in block]).isNotNull(), F.concat_ws("|", F.lit(str(i)), *block))
        for i, block in enumerate(BLOCKS)])).alias("key")
    blocks = records.select("UniqueID", keys).where("key IS NOT NULL")
    return blocks.select("key", F.col("UniqueID").alias("src")).join(blocks.select("key", F.col("UniqueID").alias("dst")), "key").where(
        "src < dst").select("src", "dst").distinct()


def match_sales(entries: DataFrame, model: PipelineModel) -> DataFrame:
    """Per ``UniqueID`` the sale it belongs to (``sale_id``, its smallest UniqueID in text order)
    and how many ``records`` that sale has."""
    spark = entries.sparkSession
    copies = write_table(entries.groupBy(*FIELDS).agg(F.min("UniqueID").alias("UniqueID")), fresh_location(spark, "distinct_entries"))
    records = normalized_entries(copies)
    scored = model.transform(_compared(candidate_pairs(records), records))
    links = scored.where(vector_to_array("probability")[1] > 0.5).select("src", "dst")
    labels = connected_components(links).select(F.col("node").alias("UniqueID"), "component")
    sales = copies.join(labels, "UniqueID", "left").select(
        *[F.col(name).alias(f"of_{name}") for name in FIELDS], F.coalesce("component", "UniqueID").alias("sale_id"))
    same = F.lit(True)
    for name in FIELDS:
        same &= F.col(name).eqNullSafe(F.col(f"of_{name}"))
    members = entries.join(sales, same).select("UniqueID", "sale_id")
    return members.join(members.groupBy("sale_id").agg(F.count("*").alias("records")), "sale_id").select("UniqueID", "sale_id", "records")


def consolidate_sale_entries(entries: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per sale: the ids of its records, and of each field the value most of them have.

    On ties the value counts that comes first in the order of the ids; missing values never win."""
    rows = entries.join(matched.select("UniqueID", "sale_id"), "UniqueID")
    votes = rows.select("sale_id", "UniqueID", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")) for name in FIELDS])).alias("of")).select(
        "sale_id", "UniqueID", "of.*").where("value IS NOT NULL")
    counted = votes.groupBy("sale_id", "field", "value").agg(F.count("*").alias("n"), F.min("UniqueID").alias("first"))
    chosen = counted.groupBy("sale_id", "field").agg(F.min_by("value", F.struct(-F.col("n"), "first")).alias("value"))
    fields = chosen.groupBy("sale_id").pivot("field", list(FIELDS)).agg(F.first("value"))
    sales = rows.groupBy("sale_id").agg(F.array_sort(F.collect_list("UniqueID")).alias("record_ids"))
    return sales.join(fields, "sale_id", "left").select(
        "sale_id", "record_ids", *[F.col(name).cast(entries.schema[name].dataType).alias(name) for name in FIELDS])


def run_duplicate_sale_matcher(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from the judged pairs and match all sale entries."""
    entries = read_table(spark, source_dir, "sale_entries")
    return match_sales(entries, fit_sale_matcher(entries, read_table(spark, source_dir, "entry_pairs")))


def run_consolidate_sale_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match the sale entries and write one consolidated row per sale."""
    matched = write_table(run_duplicate_sale_matcher(spark, source_dir), fresh_location(spark, "matched_sales"))
    consolidated = consolidate_sale_entries(read_table(spark, source_dir, "sale_entries"), matched)
    return write_table(consolidated, fresh_location(spark, "consolidated_sales"))
