"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Unicode treats as white space, plus the four ASCII
# information separators (0x1C-0x1F) that common "strip" routines also remove:
# tab, line feed, vertical tab, form feed, carriage return, separators,
# space, next line, no-break space, ogham space, the en/em/thin/hair spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind.

    ``F.trim`` only removes the blank; this keeps tabs, no-break spaces and
    line breaks from leaking into group keys. Runs as a JVM string trim, not a
    regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def strip_string_columns(df: DataFrame) -> DataFrame:
    """Strip white space from every header and every string column in one projection.

    Numbers and nulls pass through unchanged; stripping twice changes nothing.
    """
    out = []
    for field in df.schema.fields:
        name = field.name.strip(WHITESPACE)
        src = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            out.append(strip_ws(src).alias(name))
        else:
            out.append(src.alias(name))
    return df.select(*out)
