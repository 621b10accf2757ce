"""Rules for field names and for the text values that the jobs group on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# What ``str.strip`` removes, so that both forms of the naming rule agree.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_name(name: str) -> str:
    """A field name as a column name: lower case, underscores for spaces, then trimmed."""
    return name.lower().replace(" ", "_").strip()


def normalize_name_column(name: Column) -> Column:
    """``normalize_name`` for names that are data."""
    return F.btrim(
        F.replace(lower_case(name), F.lit(" "), F.lit("_")), F.lit(_WHITESPACE)
    )


def lower_case(text: Column) -> Column:
    """Lower case by Unicode's own rules, whatever the executor's locale."""
    unicode_rules = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(unicode_rules).cast("string")


def is_non_empty(column: str) -> Column:
    """A filter that drops null and the empty string, and keeps blank text."""
    return F.col(column) != ""


def is_missing(column: str) -> Column:
    """Whether the value is null, empty or only spaces."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def normalize_sex(column: str = "sex") -> Column:
    """The sex in lower case without surrounding spaces; empty where none is stated."""
    return F.coalesce(F.lower(F.trim(column)), F.lit(""))
