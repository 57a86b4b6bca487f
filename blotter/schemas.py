"""Declared schemas of the raw inputs and the stored tables.

Schemas are declared, never inferred: CSV columns bind by position, so the
order of the fields below is the order of the columns in the files.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _D = StringType(), IntegerType(), DoubleType()

# One incident report line: 28 columns, in file order.
INCIDENT_SCHEMA = _schema(
    ("incident_id", _S),
    ("date_reported", _S),
    ("date_occ", _S),
    ("time_occ", _S),
    ("area_code", _S),
    ("area_name", _S),
    ("district_no", _S),
    ("part_1_2", _I),
    ("crime_code", _S),
    ("crime_desc", _S),
    ("mocodes", _S),
    ("victim_age", _S),
    ("victim_sex", _S),
    ("victim_descent", _S),
    ("premise_code", _S),
    ("premise_desc", _S),
    ("weapon_code", _S),
    ("weapon_desc", _S),
    ("status", _S),
    ("status_desc", _S),
    ("crime_code_1", _S),
    ("crime_code_2", _S),
    ("crime_code_3", _S),
    ("crime_code_4", _S),
    ("location", _S),
    ("cross_street", _S),
    ("lat", _D),
    ("lon", _D),
)

INCIDENT_COLUMNS = tuple(INCIDENT_SCHEMA.fieldNames())

# Population by ZIP code.
CENSUS_SCHEMA = _schema(
    ("zip_code", _S),
    ("total_population", _I),
    ("median_age", _D),
    ("total_males", _I),
    ("total_females", _I),
    ("total_households", _I),
    ("avg_household_size", _D),
)

# Income by ZIP code as delivered: the income is currency text such as "$52,431".
INCOME_TEXT_SCHEMA = _schema(
    ("zip_code", _S),
    ("community", _S),
    ("income_text", _S),
)

# Income by ZIP code as stored, with the currency text parsed.
INCOME_SCHEMA = _schema(
    ("zip_code", _S),
    ("community", _S),
    ("median_income", _D),
)

# Police stations; longitude comes first, as in the source file.
STATION_SCHEMA = _schema(
    ("lon", _D),
    ("lat", _D),
    ("station_id", _I),
    ("division", _S),
    ("location", _S),
    ("precinct", _I),
)

# Modus operandi code list as stored.
MO_CODE_SCHEMA = _schema(
    ("code", _S),
    ("description", _S),
)

# The stored tables written by ingest; the audit reads the same list.
STORED_TABLES = ("incidents", "census", "income", "stations", "mo_codes")
