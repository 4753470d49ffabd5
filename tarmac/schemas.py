"""Column lists and Spark schemas of the warehouse tables."""

# The 31 staging columns in delivery order, with the type each one has in staging.
STAGING_FIELDS = [
    ("TRANSACTIONID", "string"),
    ("FLIGHTDATE", "date"),
    ("AIRLINECODE", "string"),
    ("AIRLINENAME", "string"),
    ("TAILNUM", "string"),
    ("FLIGHTNUM", "string"),
    ("ORIGINAIRPORTCODE", "string"),
    ("ORIGAIRPORTNAME", "string"),
    ("ORIGINCITYNAME", "string"),
    ("ORIGINSTATE", "string"),
    ("ORIGINSTATENAME", "string"),
    ("DESTAIRPORTCODE", "string"),
    ("DESTAIRPORTNAME", "string"),
    ("DESTCITYNAME", "string"),
    ("DESTSTATE", "string"),
    ("DESTSTATENAME", "string"),
    ("CRSDEPTIME", "string"),
    ("DEPTIME", "string"),
    ("DEPDELAY", "bigint"),
    ("TAXIOUT", "string"),
    ("WHEELSOFF", "string"),
    ("WHEELSON", "string"),
    ("TAXIIN", "string"),
    ("CRSARRTIME", "string"),
    ("ARRTIME", "string"),
    ("ARRDELAY", "bigint"),
    ("CRSELAPSEDTIME", "bigint"),
    ("ACTUALELAPSEDTIME", "bigint"),
    ("CANCELLED", "string"),
    ("DIVERTED", "string"),
    ("DISTANCE", "string"),
]
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

# Staged numeric columns that a delivery line must carry as decimal numbers.
STAGING_NUMBERS = ["DEPDELAY", "ARRDELAY", "CRSELAPSEDTIME", "ACTUALELAPSEDTIME"]

# The six HHMM clock columns that the fact parses into 'HH:mm:ss' text.
CLOCK_COLUMNS = ["CRSDEPTIME", "DEPTIME", "WHEELSOFF", "WHEELSON", "CRSARRTIME", "ARRTIME"]

# The seven clock-typed columns of the fact and view (the six above plus TAXIIN).
VIEW_CLOCK_COLUMNS = ["CRSDEPTIME", "DEPTIME", "WHEELSOFF", "WHEELSON", "TAXIIN", "CRSARRTIME", "ARRTIME"]

# Airfield geography, 23 columns in file order.
GEO_FIELDS = [
    ("id", "bigint"),
    ("ident", "string"),
    ("type", "string"),
    ("name", "string"),
    ("latitude_deg", "double"),
    ("longitude_deg", "double"),
    ("elevation_ft", "bigint"),
    ("continent", "string"),
    ("country_name", "string"),
    ("iso_country", "string"),
    ("region_name", "string"),
    ("iso_region", "string"),
    ("local_region", "string"),
    ("municipality", "string"),
    ("scheduled_service", "bigint"),
    ("gps_code", "string"),
    ("iata_code", "string"),
    ("local_code", "string"),
    ("home_link", "string"),
    ("wikipedia_link", "string"),
    ("keywords", "string"),
    ("score", "bigint"),
    ("last_updated", "string"),
]
GEO_COLUMNS = [name for name, _ in GEO_FIELDS]

AIRPORT_DIM_COLUMNS = ["AIRPORTCODE", "AIRPORTNAME", "CITYNAME", "STATE", "STATENAME"]
AIRLINE_DIM_COLUMNS = ["AIRLINECODE", "AIRLINENAME", "AIRLINECOMMENTS"]
DATE_DIM_COLUMNS = [
    "FLIGHTDATE", "DAY_DATE", "YEAR", "MONTH", "MONTH_NAME",
    "DAY_OF_MON", "DAY_OF_WEEK", "WEEK_OF_YEAR", "DAY_OF_YEAR",
]

FACT_COLUMNS = [
    "TRANSACTIONID", "FLIGHTDATE", "AIRLINECODE", "TAILNUM", "FLIGHTNUM",
    "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "CRSDEPTIME", "DEPTIME", "DEPDELAY",
    "DEPDELAYGT15", "TAXIOUT", "WHEELSOFF", "WHEELSON", "TAXIIN", "CRSARRTIME",
    "ARRTIME", "ARRDELAY", "CRSELAPSEDTIME", "ACTUALELAPSEDTIME", "NEXTDAYARR",
    "CANCELLED", "DIVERTED", "DISTANCE", "DISTANCEGROUP",
]

VIEW_COLUMNS = [
    "TRANSACTIONID", "AIRLINECODE", "AIRLINENAME", "FLIGHTDATE", "FLIGHTDATE_DATE",
    "TAILNUM", "FLIGHTNUM",
    "ORIGINAIRPORTCODE", "ORIGINAIRPORTNAME", "ORIGINACITYNAME", "ORIGINSTATENAME",
    "DESTAIRPORTCODE", "DESTAIRPORTNAME", "DESTCITYNAME", "DESTSTATENAME",
    "CRSDEPTIME", "DEPTIME", "DEPDELAY", "TAXIOUT", "WHEELSOFF", "WHEELSON", "TAXIIN",
    "CRSARRTIME", "ARRTIME", "ARRDELAY", "CRSELAPSEDTIME", "ACTUALELAPSEDTIME",
    "CANCELLED", "DIVERTED", "DEPDELAYGT15", "NEXTDAYARR", "DISTANCE", "DISTANCEGROUP",
]

# Declared constraints of the star schema: required columns per table and text widths.
REQUIRED_COLUMNS = {
    "AIRPORT_DIM": ["AIRPORTCODE"],
    "AIRLINE_DIM": ["AIRLINECODE"],
    "DATE_DIM": ["FLIGHTDATE"],
    "FLIGHT_FACT": ["TRANSACTIONID", "FLIGHTDATE", "AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE"],
}
PRIMARY_KEYS = {
    "AIRPORT_DIM": "AIRPORTCODE",
    "AIRLINE_DIM": "AIRLINECODE",
    "DATE_DIM": "FLIGHTDATE",
    "FLIGHT_FACT": "TRANSACTIONID",
}
# FLIGHTDATE is CHAR(10) in both the calendar and the fact; every other text column is VARCHAR(250).
DATE_KEY_WIDTH = 10
TEXT_WIDTH = 250

FLIGHT_LINE_FIELDS = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("received_at", "timestamp_ntz"),
    ("txt", "string"),
]


def ddl_of(fields) -> str:
    """Render (name, type name) pairs as a DDL schema string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


STAGING_DDL = ddl_of(STAGING_FIELDS)
GEO_DDL = ddl_of(GEO_FIELDS)
FLIGHT_LINE_DDL = ddl_of(FLIGHT_LINE_FIELDS)
