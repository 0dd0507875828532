"""Declared layouts of the report feeds and the sales tables.

Column order is the export (file) order: CSV loads bind fields by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 26 columns of a daily case and death export, in file order.
CASE_EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("population", _L), ("total_cases", _L), ("new_cases", _L), ("new_cases_smoothed", _D),
    ("total_deaths", _L), ("new_deaths", _L), ("new_deaths_smoothed", _D),
    ("total_cases_per_million", _D), ("new_cases_per_million", _D),
    ("new_cases_smoothed_per_million", _D), ("total_deaths_per_million", _D),
    ("new_deaths_per_million", _D), ("new_deaths_smoothed_per_million", _D),
    ("reproduction_rate", _D), ("icu_patients", _L), ("icu_patients_per_million", _D),
    ("hosp_patients", _L), ("hosp_patients_per_million", _D),
    ("weekly_icu_admissions", _D), ("weekly_icu_admissions_per_million", _D),
    ("weekly_hosp_admissions", _D), ("weekly_hosp_admissions_per_million", _D),
]

# The 37 columns of a daily testing and vaccination export, in file order.
DOSE_EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("new_tests", _L), ("total_tests", _L), ("total_tests_per_thousand", _D),
    ("new_tests_per_thousand", _D), ("new_tests_smoothed", _L),
    ("new_tests_smoothed_per_thousand", _D), ("positive_rate", _D), ("tests_per_case", _D),
    ("tests_units", _S), ("total_vaccinations", _L), ("people_vaccinated", _L),
    ("people_fully_vaccinated", _L), ("new_vaccinations", _L), ("new_vaccinations_smoothed", _L),
    ("total_vaccinations_per_hundred", _D), ("people_vaccinated_per_hundred", _D),
    ("people_fully_vaccinated_per_hundred", _D), ("new_vaccinations_smoothed_per_million", _L),
    ("stringency_index", _D), ("population_density", _D), ("median_age", _D),
    ("aged_65_older", _D), ("aged_70_older", _D), ("gdp_per_capita", _D),
    ("extreme_poverty", _D), ("cardiovasc_death_rate", _D), ("diabetes_prevalence", _D),
    ("female_smokers", _D), ("male_smokers", _D), ("handwashing_facilities", _D),
    ("hospital_beds_per_thousand", _D), ("life_expectancy", _D), ("human_development_index", _D),
]

CASE_EXPORT_SCHEMA = _struct(CASE_EXPORT_FIELDS)
DOSE_EXPORT_SCHEMA = _struct(DOSE_EXPORT_FIELDS)

# A received report is the export row plus the time it arrived.
CASE_REPORT_SCHEMA = _struct(CASE_EXPORT_FIELDS + [("reported_at", _TS)])
DOSE_REPORT_SCHEMA = _struct(DOSE_EXPORT_FIELDS + [("reported_at", _TS)])

CASE_REPORT_COLUMNS = [f.name for f in CASE_REPORT_SCHEMA.fields]
DOSE_REPORT_COLUMNS = [f.name for f in DOSE_REPORT_SCHEMA.fields]

# The 19 text columns of a staged property sale, in file order.
SALES_STAGING_COLUMNS = [
    "UniqueID", "ParcelID", "LandUse", "PropertyAddress", "SaleDate", "SalePrice",
    "LegalReference", "SoldAsVacant", "OwnerName", "OwnerAddress", "Acreage", "TaxDistrict",
    "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath",
]
SALES_STAGING_SCHEMA = _struct([(c, _S) for c in SALES_STAGING_COLUMNS])

# The 21 columns of the cleaned sales table, in their published order.
CLEAN_SALES_COLUMNS = [
    "UniqueID", "ParcelID", "Property_Address", "Property_City", "LandUse", "SaleDate",
    "SalePrice", "LegalReference", "SoldAsVacant", "OwnerName", "Owner_Address", "Owner_City",
    "Owner_State", "Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt",
    "Bedrooms", "FullBath", "HalfBath",
]

# The five-column snapshot of full vaccination coverage.
COVERAGE_SNAPSHOT_SCHEMA = _struct([
    ("continent", _S), ("location", _S), ("count_of_fully_vaccinated", _L),
    ("population", _L), ("vaccinated_percentage", _D),
])

# Raw lines of an uploaded file.
UPLOAD_LINES_SCHEMA = _struct([("file_name", _S), ("line_no", _L), ("line", _S)])
