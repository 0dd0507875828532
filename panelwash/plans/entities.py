"""Entity resolution over the staged sales: records of one property, and owners
that share mailing addresses, each found as connected components.

Links go through value nodes (a parcel, a normalised address), so a parcel or
address shared by a large share of the records adds one edge per record and
never a pair per two records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.functions import address_key, money_to_bigint
from panelwash.operators.components import connected_components
from panelwash.plans import sales as S
from panelwash.sources.tables import read_table


def _edges(df: DataFrame, node: F.Column, values: list[F.Column]) -> DataFrame:
    parts = [df.select(node.alias("src"), v.alias("dst")) for v in values]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def property_entity_resolution(normalized: DataFrame) -> DataFrame:
    """Per UniqueID: the smallest UniqueID of its property (records linked by a shared
    parcel or an equal normalised address, transitively) and the property's size."""
    records = normalized.where(F.col("UniqueID").isNotNull())
    record = F.concat(F.lit("r:"), F.col("UniqueID"))
    edges = _edges(records, record, [
        F.concat(F.lit("p:"), F.col("ParcelID")),
        F.concat(F.lit("a:"), address_key("PropertyAddress")),
    ])
    ids = records.select("UniqueID").distinct()
    loops = ids.select(F.concat(F.lit("r:"), F.col("UniqueID")).alias("src"),
                       F.concat(F.lit("r:"), F.col("UniqueID")).alias("dst"))
    labels = connected_components(edges.unionByName(loops))
    members = (
        labels.where(F.col("node").startswith("r:"))
        .select(F.expr("substring(node, 3)").alias("UniqueID"), "component")
    )
    groups = members.groupBy("component").agg(
        F.min("UniqueID").alias("property_id"), F.count(F.lit(1)).alias("component_size"))
    return members.join(groups, "component").select("UniqueID", "property_id", "component_size")


def owner_address_clusters(normalized: DataFrame) -> DataFrame:
    """Per owner name: the smallest owner name of its cluster (owners linked by a shared
    normalised mailing address, transitively) and the number of owners in it."""
    owned = normalized.where(F.col("OwnerName").isNotNull() & F.col("OwnerAddress").isNotNull())
    edges = owned.select(F.concat(F.lit("o:"), F.col("OwnerName")).alias("src"),
                         F.concat(F.lit("a:"), address_key("OwnerAddress")).alias("dst"))
    labels = connected_components(edges)
    owners = (
        labels.where(F.col("node").startswith("o:"))
        .select(F.expr("substring(node, 3)").alias("OwnerName"), "component")
    )
    groups = owners.groupBy("component").agg(
        F.min("OwnerName").alias("owner_group"), F.count(F.lit(1)).alias("group_size"))
    return owners.join(groups, "component").select("OwnerName", "owner_group", "group_size")


def rule_matched_sales(normalized: DataFrame) -> DataFrame:
    """Group sale records that describe one sale despite differing ids, address
    spelling or a missing field.

    Two records match when they agree on parcel, sale date and price; or on
    normalised address, sale date and price; or on deed reference and parcel.
    Each rule needs all its fields, so a record missing one field can still
    match through another rule. Matches are transitive. Returns per UniqueID
    the sale it belongs to (``sale_id``, the smallest UniqueID in text order)
    and the number of records of that sale.
    """
    dated = S.standardize_sale_dates(normalized).where(F.col("UniqueID").isNotNull())
    day = F.date_format("SaleDate", "yyyy-MM-dd")
    price = money_to_bigint("SalePrice").cast("string")
    keys = [
        F.when(F.col("ParcelID").isNotNull() & F.col("SaleDate").isNotNull() & price.isNotNull(),
               F.concat_ws("|", F.lit("p"), F.col("ParcelID"), day, price)),
        F.when(F.col("PropertyAddress").isNotNull() & F.col("SaleDate").isNotNull() & price.isNotNull(),
               F.concat_ws("|", F.lit("a"), address_key("PropertyAddress"), day, price)),
        F.when(F.col("LegalReference").isNotNull() & F.col("ParcelID").isNotNull(),
               F.concat_ws("|", F.lit("d"), F.col("LegalReference"), F.col("ParcelID"))),
    ]
    record = F.concat(F.lit("r:"), F.col("UniqueID"))
    edges = _edges(dated, record, [F.concat(F.lit("k:"), k) for k in keys])
    loops = dated.select(record.alias("src"), record.alias("dst"))
    labels = connected_components(edges.unionByName(loops))
    members = (
        labels.where(F.col("node").startswith("r:"))
        .select(F.expr("substring(node, 3)").alias("UniqueID"), "component")
    )
    groups = members.groupBy("component").agg(
        F.min("UniqueID").alias("sale_id"), F.count(F.lit(1)).alias("records"))
    return members.join(groups, "component").select("UniqueID", "sale_id", "records")


def run_rule_matched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return rule_matched_sales(
        S.normalize_null_tokens(read_table(spark, source_dir, "sales_staging")))


def run_property_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return property_entity_resolution(
        S.normalize_null_tokens(read_table(spark, source_dir, "sales_staging")))


def run_owner_address_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return owner_address_clusters(
        S.normalize_null_tokens(read_table(spark, source_dir, "sales_staging")))


def _duck_key(c: str) -> str:
    upper = f"translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"trim(regexp_replace({upper}, ' +', ' ', 'g'), ' ')"


_NORMALIZED = S.NORMALIZE_NULL_TOKENS_SQL

PROPERTY_ENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE n AS ({_NORMALIZED}),
e1 AS (
  SELECT 'r:' || UniqueID AS src, 'p:' || ParcelID AS dst FROM n WHERE UniqueID IS NOT NULL AND ParcelID IS NOT NULL
  UNION SELECT 'r:' || UniqueID, 'a:' || {_duck_key('PropertyAddress')} FROM n
  WHERE UniqueID IS NOT NULL AND PropertyAddress IS NOT NULL),
e AS (SELECT src, dst FROM e1 UNION SELECT dst, src FROM e1),
walk(node, comp) AS (
  SELECT DISTINCT 'r:' || UniqueID, 'r:' || UniqueID FROM n WHERE UniqueID IS NOT NULL
  UNION SELECT e.dst, w.comp FROM walk w JOIN e ON e.src = w.node),
lab AS (SELECT node, min(comp) AS comp FROM walk GROUP BY node),
rec AS (SELECT substr(node, 3) AS UniqueID, comp FROM lab WHERE node LIKE 'r:%')
SELECT r.UniqueID, g.property_id, g.component_size FROM rec r JOIN (
  SELECT comp, min(UniqueID) AS property_id, count(*) AS component_size FROM rec GROUP BY comp) g
ON r.comp = g.comp
"""

OWNER_ADDRESS_CLUSTERS_SQL = f"""
WITH RECURSIVE n AS ({_NORMALIZED}),
e1 AS (SELECT DISTINCT 'o:' || OwnerName AS src, 'a:' || {_duck_key('OwnerAddress')} AS dst
       FROM n WHERE OwnerName IS NOT NULL AND OwnerAddress IS NOT NULL),
e AS (SELECT src, dst FROM e1 UNION SELECT dst, src FROM e1),
walk(node, comp) AS (
  SELECT DISTINCT src, src FROM e1
  UNION SELECT e.dst, w.comp FROM walk w JOIN e ON e.src = w.node),
lab AS (SELECT node, min(comp) AS comp FROM walk GROUP BY node),
own AS (SELECT substr(node, 3) AS OwnerName, comp FROM lab WHERE node LIKE 'o:%')
SELECT o.OwnerName, g.owner_group, g.group_size FROM own o JOIN (
  SELECT comp, min(OwnerName) AS owner_group, count(*) AS group_size FROM own GROUP BY comp) g
ON o.comp = g.comp
"""

_DATED = S.STANDARDIZE_SALE_DATES_SQL


def _duck_price(c: str) -> str:
    stripped = f"regexp_replace({c}, '[$,]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({stripped}, '[0-9]+') "
            f"THEN CAST(TRY_CAST({stripped} AS BIGINT) AS VARCHAR) END")


RULE_MATCHED_SALES_SQL = f"""
WITH RECURSIVE n AS (SELECT * FROM ({_DATED}) WHERE UniqueID IS NOT NULL),
k AS (
  SELECT UniqueID,
         CASE WHEN ParcelID IS NOT NULL AND SaleDate IS NOT NULL AND {_duck_price('SalePrice')} IS NOT NULL
              THEN 'k:p|' || ParcelID || '|' || strftime(SaleDate, '%Y-%m-%d') || '|' || {_duck_price('SalePrice')} END AS k1,
         CASE WHEN PropertyAddress IS NOT NULL AND SaleDate IS NOT NULL AND {_duck_price('SalePrice')} IS NOT NULL
              THEN 'k:a|' || {_duck_key('PropertyAddress')} || '|' || strftime(SaleDate, '%Y-%m-%d') || '|' || {_duck_price('SalePrice')} END AS k2,
         CASE WHEN LegalReference IS NOT NULL AND ParcelID IS NOT NULL
              THEN 'k:d|' || LegalReference || '|' || ParcelID END AS k3
  FROM n),
e1 AS (SELECT 'r:' || UniqueID AS src, k1 AS dst FROM k WHERE k1 IS NOT NULL
       UNION SELECT 'r:' || UniqueID, k2 FROM k WHERE k2 IS NOT NULL
       UNION SELECT 'r:' || UniqueID, k3 FROM k WHERE k3 IS NOT NULL),
e AS (SELECT src, dst FROM e1 UNION SELECT dst, src FROM e1),
walk(node, comp) AS (
  SELECT DISTINCT 'r:' || UniqueID, 'r:' || UniqueID FROM n
  UNION SELECT e.dst, w.comp FROM walk w JOIN e ON e.src = w.node),
lab AS (SELECT node, min(comp) AS comp FROM walk GROUP BY node),
rec AS (SELECT substr(node, 3) AS UniqueID, comp FROM lab WHERE node LIKE 'r:%')
SELECT r.UniqueID, g.sale_id, g.records FROM rec r JOIN (
  SELECT comp, min(UniqueID) AS sale_id, count(*) AS records FROM rec GROUP BY comp) g
ON r.comp = g.comp
"""
