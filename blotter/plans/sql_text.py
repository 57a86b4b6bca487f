"""DuckDB-dialect SQL building blocks for stating what each report returns.

The Spark plans in ``blotter.plans`` are the product.  Next to several of them
sits an independent statement of the same result as plain SQL over the raw
tables (registered as views under their raw names); tests run that SQL in
DuckDB and compare.  These helpers keep the shared rules (strict dates, area
keys, tokens) written once.
"""

# All incident lines of both extracts, repeats kept.
INCIDENTS = "(SELECT * FROM crime_2010_2019 UNION ALL BY NAME SELECT * FROM crime_2020_2025)"

# Characters removed by strip(): space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def area_key(col: str = "area_name") -> str:
    return f"NULLIF(upper({strip(col)}), '')"


def station_key(col: str = "division") -> str:
    return (
        f"CASE upper({col}) WHEN 'NORTH HOLLYWOOD' THEN 'N HOLLYWOOD' "
        f"WHEN 'WEST LOS ANGELES' THEN 'WEST LA' ELSE upper({col}) END"
    )


def strict_ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def strict_date(col: str) -> str:
    return f"CAST({strict_ts(col)} AS DATE)"


def strict_year(col: str = "date_occ") -> str:
    return f"CAST(year({strict_date(col)}) AS INTEGER)"


def token_year(col: str = "date_occ") -> str:
    return f"TRY_CAST(string_split_regex({col}, '[/ ]')[3] AS INTEGER)"


def signed_int(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[ \\t\\n\\x0B\\f\\r]*-?\\d+[ \\t\\n\\x0B\\f\\r]*') "
        f"THEN TRY_CAST({strip(col)} AS BIGINT) END)"
    )


def recorded_age(col: str = "victim_age") -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[ \\t\\n\\x0B\\f\\r]*\\d+[ \\t\\n\\x0B\\f\\r]*') "
        f"AND TRY_CAST({strip(col)} AS BIGINT) BETWEEN 1 AND 120 "
        f"THEN CAST({strip(col)} AS INTEGER) END)"
    )


def age_group(age: str) -> str:
    return (
        f"CASE WHEN {age} IS NULL THEN 'unknown' WHEN {age} < 18 THEN 'children' "
        f"WHEN {age} < 25 THEN 'young adults' WHEN {age} < 65 THEN 'adults' ELSE 'elderly' END"
    )


def closed(col: str = "status_desc") -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ('UNK', 'Invest Cont'))"


def pct(part: str, total: str) -> str:
    return f"(CAST({part} AS DOUBLE) / NULLIF({total}, 0) * 100)"


def tokens(col: str = "mocodes") -> str:
    """Non-empty tokens of a code list; empty list for null."""
    return f"list_filter(coalesce(string_split({col}, ' '), []), lambda x: x <> '')"


def planar_km(lat: str, lon: str, lat0: str, lon0: str, cos_of_degrees: bool = False) -> str:
    scale = f"cos({lat0})" if cos_of_degrees else f"cos(radians({lat0}))"
    return f"(110.25 * sqrt(pow({lat} - {lat0}, 2) + pow(({lon} - {lon0}) * {scale}, 2)))"


def off_null_island(lat: str = "lat", lon: str = "lon") -> str:
    return f"(NOT ({lat} = 0 AND {lon} = 0))"


def located(lat: str = "lat", lon: str = "lon") -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT ({lat} = 0 AND {lon} = 0))"


def parse_currency(col: str) -> str:
    cleaned = f"regexp_replace({col}, '[$,]', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({cleaned}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
        f"THEN TRY_CAST({cleaned} AS DOUBLE) END)"
    )


def code_list() -> str:
    """The parsed modus operandi code list: one row per non-blank line."""
    line = strip("value")
    return (
        f"(SELECT CASE WHEN position(' ' IN l) > 0 THEN substr(l, 1, position(' ' IN l) - 1) ELSE l END AS code, "
        f"CASE WHEN position(' ' IN l) > 0 THEN substr(l, position(' ' IN l) + 1) END AS description "
        f"FROM (SELECT {line} AS l FROM mo_code_lines) WHERE l <> '')"
    )


def weapon_codes() -> str:
    return (
        f"(SELECT * FROM {code_list()} "
        f"WHERE upper(description) LIKE '%GUN%' OR upper(description) LIKE '%WEAPON%')"
    )


def stations() -> str:
    return f"(SELECT *, {station_key()} AS skey FROM police_stations)"
