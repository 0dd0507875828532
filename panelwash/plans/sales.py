"""Cleaning staged property sales into the 21-column sales table.

The job is a chain of pure ``DataFrame -> DataFrame`` steps, each of which can
be run, previewed and audited on its own:

1. ``normalize_null_tokens``  -- ``''`` and ``null`` in any case become NULL.
2. ``standardize_sale_dates`` -- month-name date text becomes a date.
3. ``fill_property_address``  -- a missing address is taken from another sale
   of the same parcel.
4. ``split_property_address`` -- street and city columns.
5. ``split_owner_address``    -- street, city and state of the owner address.
6. ``recode_sold_as_vacant``  -- ``Y``/``N`` spelled out.
7. ``to_clean_layout``        -- drop the raw address and tax columns and put
   the rest in the published order.

Every step is a projection except the fill, whose only shuffle is the donor
aggregation plus a join of the rows that miss an address. Catalyst fuses the
projections into the scan's stage, so the whole chain runs as one plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.functions import month_name_date, null_tokens, recode
from panelwash.functions.text import DEFAULT_NULL_TOKENS
from panelwash.operators.duplicates import drop_duplicates, find_duplicates, removed_by_dedup
from panelwash.operators.fill import fill_candidates as _fill_candidates
from panelwash.operators.fill import fill_from_siblings
from panelwash.operators.rewrite import preview_change
from panelwash.sources.schemas import CLEAN_SALES_COLUMNS, SALES_STAGING_COLUMNS
from panelwash.sources.tables import fresh_location, read_table, write_table

# A sale is a duplicate of another with the same parcel, street, date, price and deed.
DUPLICATE_KEYS = ("ParcelID", "Property_Address", "SaleDate", "SalePrice", "LegalReference")

# Spelled-out values of the sold-as-vacant flag.
VACANT_FLAG_CODES = {"Y": "Yes", "N": "No"}

# Raw columns that the cleaned table no longer carries.
DROPPED_COLUMNS = ("PropertyAddress", "OwnerAddress", "TaxDistrict")


# ---------------------------------------------------------------------------
# Steps


def normalize_null_tokens(df: DataFrame, tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
                          columns: Iterable[str] | None = None) -> DataFrame:
    """Turn null tokens into NULL in every text column (or the given ones).

    One projection over the schema; no trimming, so ``' null'`` stays.
    """
    tokens = tuple(tokens)
    wanted = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select([
        null_tokens(F.col(c), tokens).alias(c) if c in wanted else F.col(c) for c in df.columns
    ])


def standardize_sale_dates(df: DataFrame, column: str = "SaleDate") -> DataFrame:
    """Parse month-name date text into a date; text that does not parse becomes NULL."""
    return df.withColumn(column, month_name_date(column))


def sale_date_rejects(normalized: DataFrame, column: str = "SaleDate",
                      id_col: str = "UniqueID") -> DataFrame:
    """Distinct (id, original text) of non-NULL dates that do not parse: the quarantine list."""
    return (
        normalized.where(F.col(column).isNotNull() & month_name_date(column).isNull())
        .select(id_col, column)
        .distinct()
    )


def fill_property_address(df: DataFrame, donor_id_col: str | None = None) -> DataFrame:
    """Fill a missing PropertyAddress from the sale of the same parcel with the smallest id."""
    return fill_from_siblings(df, "ParcelID", "UniqueID", "PropertyAddress", donor_id_col)


def split_property_address(df: DataFrame, column: str = "PropertyAddress") -> DataFrame:
    """Street before the first comma (untrimmed) and city after the last (spaces trimmed)."""
    c = F.col(column)
    return df.withColumns({
        "Property_Address": F.substring_index(c, ",", 1),
        "Property_City": F.trim(F.substring_index(c, ",", -1)),
    })


def split_owner_address(df: DataFrame, column: str = "OwnerAddress", trim: bool = False) -> DataFrame:
    """Owner street, city and state: first field, second field (or the part after the
    only comma) and last field. Leading spaces are kept unless ``trim``."""
    c = F.col(column)
    parts = {
        "Owner_Address": F.substring_index(c, ",", 1),
        "Owner_City": F.substring_index(F.substring_index(c, ",", 2), ",", -1),
        "Owner_State": F.substring_index(c, ",", -1),
    }
    if trim:
        parts = {k: F.trim(v) for k, v in parts.items()}
    return df.withColumns(parts)


def recode_sold_as_vacant(df: DataFrame, column: str = "SoldAsVacant") -> DataFrame:
    """``Y`` becomes ``Yes`` and ``N`` becomes ``No`` ignoring case; the rest passes."""
    return df.withColumn(column, recode(column, VACANT_FLAG_CODES))


def to_clean_layout(df: DataFrame) -> DataFrame:
    """Drop the raw address and tax columns and order the 21 published columns."""
    return df.drop(*DROPPED_COLUMNS).select(*CLEAN_SALES_COLUMNS)


def staged_dated(staging: DataFrame) -> DataFrame:
    """Steps 1-2: null tokens and dates."""
    return standardize_sale_dates(normalize_null_tokens(staging))


def cleaned_wide(staging: DataFrame) -> DataFrame:
    """Steps 1-6: all rewrites, with the raw columns still present (24 columns)."""
    return (
        staging.transform(normalize_null_tokens)
        .transform(standardize_sale_dates)
        .transform(fill_property_address)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_sold_as_vacant)
    )


def clean_sales(staging: DataFrame) -> DataFrame:
    """The whole cleaning chain; one output row per staged row (repeats stay)."""
    return to_clean_layout(cleaned_wide(staging))


def find_duplicate_sales(recoded: DataFrame) -> DataFrame:
    """Every sale after the first (by UniqueID text order) of its duplicate group."""
    return find_duplicates(recoded, DUPLICATE_KEYS, "UniqueID")


def clean_sales_deduplicated(staging: DataFrame) -> DataFrame:
    """The cleaned table keeping only the first record of each duplicate group."""
    return to_clean_layout(drop_duplicates(cleaned_wide(staging), DUPLICATE_KEYS, "UniqueID"))


def removed_duplicate_ids(staging: DataFrame) -> DataFrame:
    """UniqueIDs that deduplication removes."""
    return removed_by_dedup(cleaned_wide(staging), DUPLICATE_KEYS, "UniqueID")


# ---------------------------------------------------------------------------
# Jobs: write results to new locations; the staging input is only read.


def clean_sales_job(staging: DataFrame, location: str, rejects_location: str) -> DataFrame:
    """Write the cleaned table and the list of unparseable sale dates; return the table."""
    write_table(sale_date_rejects(normalize_null_tokens(staging)), rejects_location)
    return write_table(clean_sales(staging), location)


def clean_sales_deduplicated_job(staging: DataFrame, location: str,
                                 removed_location: str) -> DataFrame:
    """Write the deduplicated table and the removed UniqueIDs; return the table."""
    write_table(removed_duplicate_ids(staging), removed_location)
    return write_table(clean_sales_deduplicated(staging), location)


# ---------------------------------------------------------------------------
# Audits and previews


def address_null_audit(staging: DataFrame) -> DataFrame:
    """One row: missing addresses before and after the fill, and those with no donor."""
    before = staged_dated(staging).withColumn("__was_null", F.col("PropertyAddress").isNull())
    after = fill_property_address(before)
    parcels_with_address = (
        before.where(F.col("PropertyAddress").isNotNull())
        .select("ParcelID").distinct()
        .withColumn("__parcel_has_address", F.lit(True))
    )
    still_null = F.col("PropertyAddress").isNull()
    audited = after.join(parcels_with_address, "ParcelID", "left")
    return (
        audited.agg(
            F.count(F.when(F.col("__was_null"), 1)).alias("null_before"),
            F.count(F.when(still_null, 1)).alias("null_after"),
            F.count(F.when(still_null & F.col("__parcel_has_address").isNull(), 1))
            .alias("no_parcel_donor"),
        )
        .select("null_before", "null_after",
                (F.col("null_before") - F.col("null_after")).alias("filled"), "no_parcel_donor")
    )


def preview_address_fill(staging: DataFrame) -> DataFrame:
    """The rows the fill would change, with the value and the donor chosen."""
    before = staged_dated(staging)
    after = fill_property_address(before, donor_id_col="donor_id")
    return (
        after.where(F.col("donor_id").isNotNull() & F.col("PropertyAddress").isNotNull())
        .select("UniqueID", "ParcelID", F.col("PropertyAddress").alias("new_address"), "donor_id")
        .dropDuplicates(["UniqueID"])
    )


def fill_candidates(staging: DataFrame) -> DataFrame:
    """Every (sale missing its address, other sale on the parcel) pair and its filler."""
    return _fill_candidates(staged_dated(staging), "ParcelID", "UniqueID", "PropertyAddress")


def staging_null_profile(staging: DataFrame) -> DataFrame:
    """Per staged column: NULLs as loaded, NULLs after null-token normalisation, rows."""
    cols = [c for c in SALES_STAGING_COLUMNS if c in staging.columns]
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"raw::{c}"))
        aggs.append(F.count(F.when(null_tokens(F.col(c)).isNull(), 1)).alias(f"norm::{c}"))
    wide = staging.agg(*aggs)
    stack = ", ".join(f"'{c}', `raw::{c}`, `norm::{c}`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, raw_nulls, normalized_nulls)",
        "total_rows",
    )


def preview_vacancy_recode(staging: DataFrame) -> DataFrame:
    """The sales whose sold-as-vacant flag the recode would change, old and new value.

    The recode reads only the flag, so the earlier steps that leave it alone are skipped.
    """
    before = normalize_null_tokens(staging).select("UniqueID", "SoldAsVacant")
    after = recode_sold_as_vacant(before)
    changes = preview_change(before, after, "UniqueID")
    return changes.select("UniqueID", F.explode("columns").alias("c")).select(
        "UniqueID", F.col("c.old").alias("SoldAsVacant"), F.col("c.new").alias("recoded"))


def vacant_flag_values(recoded: DataFrame) -> DataFrame:
    """Distinct SoldAsVacant values (NULL one of them) with their row counts."""
    return recoded.groupBy("SoldAsVacant").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# Runners


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_staging")


def run_normalize_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_null_tokens(_staging(spark, source_dir))


def run_standardize_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_dated(_staging(spark, source_dir))


def run_sale_date_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return sale_date_rejects(normalize_null_tokens(_staging(spark, source_dir)))


def run_fill_from_siblings(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_property_address(staged_dated(_staging(spark, source_dir)))


def run_fill_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_candidates(_staging(spark, source_dir))


def run_split_property_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_property_address(run_fill_from_siblings(spark, source_dir))


def run_split_owner_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_owner_address(run_split_property_address(spark, source_dir))


def run_recode_sold_as_vacant(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned_wide(_staging(spark, source_dir))


def run_find_duplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return find_duplicate_sales(cleaned_wide(_staging(spark, source_dir)))


def run_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales_job(
        _staging(spark, source_dir),
        fresh_location(spark, "clean_sales"),
        fresh_location(spark, "sale_date_rejects"),
    )


def run_clean_sales_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales_deduplicated_job(
        _staging(spark, source_dir),
        fresh_location(spark, "clean_sales_deduplicated"),
        fresh_location(spark, "removed_duplicate_sales"),
    )


def run_address_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return address_null_audit(_staging(spark, source_dir))


def run_preview_address_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_address_fill(_staging(spark, source_dir))


def run_staging_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_null_profile(_staging(spark, source_dir))


def run_preview_vacancy_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_vacancy_recode(_staging(spark, source_dir))


def run_vacant_flag_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return vacant_flag_values(cleaned_wide(_staging(spark, source_dir)))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_MONTHS = "['january','february','march','april','may','june','july','august'," \
          "'september','october','november','december']"


def _duck_normalized() -> str:
    cols = ", ".join(
        f"CASE WHEN lower({c}) IN ('', 'null') THEN NULL ELSE {c} END AS {c}"
        for c in SALES_STAGING_COLUMNS
    )
    return f"SELECT {cols} FROM sales_staging"


def _duck_parsed_date(c: str) -> str:
    ok = f"regexp_full_match({c}, '(?i)(january|february|march|april|may|june|july|august|" \
         f"september|october|november|december) [0-9]{{1,2}}, [0-9]{{4}}')"
    m = f"list_position({_MONTHS}, lower(split_part({c}, ' ', 1)))"
    d = f"CAST(rtrim(split_part({c}, ' ', 2), ',') AS INTEGER)"
    y = f"CAST(split_part({c}, ' ', 3) AS INTEGER)"
    valid = f"{d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1)))"
    return f"CASE WHEN {ok} THEN CASE WHEN {valid} THEN make_date({y}, {m}, {d}) END END"


def _duck_dated() -> str:
    cols = ", ".join(
        f"{_duck_parsed_date(c)} AS {c}" if c == "SaleDate" else c for c in SALES_STAGING_COLUMNS
    )
    return f"SELECT {cols} FROM ({_duck_normalized()})"


def _duck_filled() -> str:
    cols = ", ".join(
        "CASE WHEN s.PropertyAddress IS NULL AND s.ParcelID IS NOT NULL AND s.UniqueID IS NOT NULL "
        "THEN d.addr ELSE s.PropertyAddress END AS PropertyAddress" if c == "PropertyAddress"
        else f"s.{c}" for c in SALES_STAGING_COLUMNS
    )
    return f"""SELECT {cols} FROM ({_duck_dated()}) s LEFT JOIN (
        SELECT ParcelID, arg_min(PropertyAddress, UniqueID) AS addr FROM ({_duck_dated()})
        WHERE PropertyAddress IS NOT NULL AND UniqueID IS NOT NULL GROUP BY ParcelID
      ) d ON s.ParcelID = d.ParcelID"""


def _duck_split_property() -> str:
    return f"""SELECT *,
        string_split(PropertyAddress, ',')[1] AS Property_Address,
        trim(string_split(PropertyAddress, ',')[-1], ' ') AS Property_City
      FROM ({_duck_filled()})"""


def _duck_split_owner() -> str:
    return f"""SELECT *,
        string_split(OwnerAddress, ',')[1] AS Owner_Address,
        string_split(OwnerAddress, ',')[least(2, len(string_split(OwnerAddress, ',')))] AS Owner_City,
        string_split(OwnerAddress, ',')[-1] AS Owner_State
      FROM ({_duck_split_property()})"""


def _duck_recoded() -> str:
    return f"""SELECT * REPLACE (CASE WHEN lower(SoldAsVacant) = 'y' THEN 'Yes'
                                WHEN lower(SoldAsVacant) = 'n' THEN 'No'
                                ELSE SoldAsVacant END AS SoldAsVacant)
      FROM ({_duck_split_owner()})"""


def _duck_clean(source: str) -> str:
    return f"SELECT {', '.join(CLEAN_SALES_COLUMNS)} FROM ({source})"


def _duck_numbered() -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY {', '.join(DUPLICATE_KEYS)}
                                        ORDER BY UniqueID)::BIGINT AS row_num
      FROM ({_duck_recoded()})"""


NORMALIZE_NULL_TOKENS_SQL = _duck_normalized()
STANDARDIZE_SALE_DATES_SQL = _duck_dated()
SALE_DATE_REJECTS_SQL = f"""
SELECT DISTINCT UniqueID, SaleDate FROM ({_duck_normalized()}) n
WHERE SaleDate IS NOT NULL AND ({_duck_parsed_date('SaleDate')}) IS NULL
"""
FILL_FROM_SIBLINGS_SQL = _duck_filled()
FILL_CANDIDATES_SQL = f"""
SELECT a.UniqueID, a.ParcelID, a.PropertyAddress, b.UniqueID AS donor_id,
       b.ParcelID AS donor_parcel, b.PropertyAddress AS donor_address,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS filler
FROM ({_duck_dated()}) a JOIN ({_duck_dated()}) b
  ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""
SPLIT_PROPERTY_ADDRESS_SQL = _duck_split_property()
SPLIT_OWNER_ADDRESS_SQL = _duck_split_owner()
RECODE_SOLD_AS_VACANT_SQL = _duck_recoded()
FIND_DUPLICATE_SALES_SQL = f"SELECT * FROM ({_duck_numbered()}) WHERE row_num >= 2"
CLEAN_SALES_SQL = _duck_clean(_duck_recoded())
CLEAN_SALES_DEDUPLICATED_SQL = _duck_clean(f"SELECT * FROM ({_duck_numbered()}) WHERE row_num = 1")
ADDRESS_NULL_AUDIT_SQL = f"""
WITH before AS ({_duck_dated()}), after AS ({_duck_filled()}),
donor_parcels AS (SELECT DISTINCT ParcelID FROM before WHERE PropertyAddress IS NOT NULL)
SELECT (SELECT count(*) FROM before WHERE PropertyAddress IS NULL) AS null_before,
       (SELECT count(*) FROM after WHERE PropertyAddress IS NULL) AS null_after,
       (SELECT count(*) FROM before WHERE PropertyAddress IS NULL)
         - (SELECT count(*) FROM after WHERE PropertyAddress IS NULL) AS filled,
       (SELECT count(*) FROM after a WHERE PropertyAddress IS NULL
          AND a.ParcelID NOT IN (SELECT ParcelID FROM donor_parcels)) AS no_parcel_donor
"""
PREVIEW_ADDRESS_FILL_SQL = f"""
SELECT DISTINCT s.UniqueID, s.ParcelID, d.addr AS new_address, d.donor AS donor_id
FROM ({_duck_dated()}) s JOIN (
  SELECT ParcelID, min(UniqueID) AS donor, arg_min(PropertyAddress, UniqueID) AS addr
  FROM ({_duck_dated()}) WHERE PropertyAddress IS NOT NULL AND UniqueID IS NOT NULL GROUP BY ParcelID
) d ON s.ParcelID = d.ParcelID
WHERE s.PropertyAddress IS NULL AND s.UniqueID IS NOT NULL
"""
STAGING_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL OR lower({c}) IN ('', 'null')) AS normalized_nulls, "
    f"count(*) AS total_rows FROM sales_staging"
    for c in SALES_STAGING_COLUMNS
)
VACANT_FLAG_VALUES_SQL = f"SELECT SoldAsVacant, count(*) AS rows FROM ({_duck_recoded()}) GROUP BY 1"
PREVIEW_VACANCY_RECODE_SQL = f"""
SELECT DISTINCT UniqueID, SoldAsVacant,
       CASE WHEN lower(SoldAsVacant) = 'y' THEN 'Yes' ELSE 'No' END AS recoded
FROM ({_duck_normalized()}) WHERE lower(SoldAsVacant) IN ('y', 'n')
"""
