"""Telling what the author of a message wrote from what the message quotes or forwards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line such as '----- Original Message -----' or '---- Forwarded by Ann ----'; all below it is quoted.
SEPARATOR = r"(?iU)^\s*+--[-\s]*+(?:original message|forwarded by)"
QUOTED_LINE = r"(?U)^\s*+>"
# Possessive, and tried once for each run of white space, so that long runs inside a text stay cheap
OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def authored_text(body: Column) -> Column:
    """(authored, has_quoted) of a body: the lines that are not quoted, and whether any line was.

    NULL bodies give NULL and false.
    """
    def own_lines(lines: Column) -> Column:
        cut = F.array_position(F.transform(lines, lambda line: line.rlike(SEPARATOR)), F.lit(True))
        above = F.when(cut > 0, F.slice(lines, F.lit(1), F.greatest(cut - 1, F.lit(0)).cast("int"))).otherwise(lines)
        kept = F.filter(above, lambda line: ~line.rlike(QUOTED_LINE))
        return F.struct(F.regexp_replace(F.array_join(kept, "\n"), OUTER_SPACE, "").alias("authored"),
                        F.coalesce(F.size(kept) < F.size(lines), F.lit(False)).alias("has_quoted"))
    return F.transform(F.array(F.split(body, "\n")), own_lines)[0]
