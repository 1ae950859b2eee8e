"""RFC 2822 Date headers to UTC instants, without any Python.

Spark's datetime patterns reject day names and trailing comments, so the
fields are pulled out with one regular expression, month and zone names are
mapped with literal maps, and ``try_make_timestamp`` builds the instant
(NULL for impossible dates such as 31 February).  The zone offset is then
subtracted to get UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAME = r"(?i:mon(?:day)?|tue(?:sday)?|wed(?:nesday)?|thu(?:rsday)?|fri(?:day)?|sat(?:urday)?|sun(?:day)?)"
# Comments may hold comments, three deep
COMMENT = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"

# [day name,] day month year hh:mm[:ss] [zone] [(comment)]
DATE_PATTERN = (
    r"^[ \t\r\n]*(?:" + DAY_NAME + r"[ \t]*,?[ \t\r\n]*)?"
    r"([0-9]{1,2})[ \t\r\n]+([A-Za-z]{3})\.?[ \t\r\n]+([0-9]{1,4})[ \t\r\n]+"
    r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?"
    r"(?:[ \t\r\n]*([A-Za-z+-][^ \t\r\n()]*))?"
    r"[ \t\r\n]*(?:" + COMMENT + r"[ \t\r\n]*)?$"
)

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Named zones of RFC 822 and their offsets from UTC in hours.
ZONE_HOURS = {
    "UT": 0, "GMT": 0, "Z": 0,
    "EST": -5, "EDT": -4,
    "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6,
    "PST": -8, "PDT": -7,
}


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def _zone_map() -> Column:
    pairs = []
    for name, hours in ZONE_HOURS.items():
        pairs += [F.lit(name), F.lit(hours * 3600)]
    return F.create_map(*pairs)


def zone_offset_seconds(zone: Column) -> Column:
    """Offset east of UTC in seconds; unknown zones and no zone mean UTC."""
    numeric = zone.rlike(r"^[+-][0-9]{4}$")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(zone, 2, 2).try_cast("int")
    mm = F.substring(zone, 4, 2).try_cast("int")
    named = F.coalesce(F.try_element_at(_zone_map(), F.upper(zone)), F.lit(0))
    return F.when(numeric, sign * (hh * 3600 + mm * 60)).otherwise(named)


def parse_rfc2822_utc(date_text: Column) -> Column:
    """UTC timestamp of a Date header value, or NULL when it cannot be read.

    Years under 100 (including four-digit ``0001``) are 19yy for 69-99 and
    20yy otherwise.  Seconds are whole.
    """
    # A list of one, so that the header is looked up once and not for every part
    return F.transform(F.array(date_text), _utc_of)[0]


def _utc_of(date_text: Column) -> Column:
    # One match gives all seven fields; the zone is last, so whatever it holds stays whole
    fields = F.when(date_text.rlike(DATE_PATTERN), F.split(
        F.regexp_replace(date_text, DATE_PATTERN + "(?s:.*)", "$1 $2 $3 $4 $5 $6 $7"), " ", 7))
    return F.transform(F.array(fields), _utc_of_fields)[0]


def _utc_of_fields(fields: Column) -> Column:
    def part(i: int) -> Column:
        return F.get(fields, i - 1)

    day = part(1).try_cast("int")
    month = F.try_element_at(_month_map(), F.lower(part(2)))
    year_raw = part(3).try_cast("int")
    year = (F.when(year_raw < 69, year_raw + 2000)
            .when(year_raw < 100, year_raw + 1900)
            .otherwise(year_raw))
    hour = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    second = F.when(part(6) == "", F.lit(0)).otherwise(part(6).try_cast("int"))
    local = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"),
                                 F.lit("UTC"))
    offset = zone_offset_seconds(part(7))
    utc = F.timestamp_seconds(F.unix_seconds(local) - offset)
    return F.when(local.isNotNull(), utc)
