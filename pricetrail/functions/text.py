"""Unicode-aware expressions for cleaning names, labels and price strings."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.tables import MONEY

# Placeholder that scrapers record when a page has no category or brand.
UNKNOWN = "unknown"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or empty. Whitespace-only strings do not count as missing."""
    return text.isNull() | (text == "")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{_SPACE}+", " "))


def clean_label(label: Column | str) -> Column:
    """Trim spaces and lowercase a category, brand or shop name for use as a grouping key in reports."""
    return F.lower(F.trim(label))


def clean_label_or_null(label: Column | str) -> Column:
    """Strip and lowercase a label, returning null if the result is empty or `UNKNOWN`."""
    return F.nullif(
        F.nullif(F.lower(strip_whitespace(label)), F.lit(UNKNOWN)), F.lit("")
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a product name: 'usb-c  HUB, 1TB' becomes 'Usb-C Hub 1Tb'.

    Whitespace is collapsed before punctuation is removed, so double spaces can remain.
    """
    cleaned = F.regexp_replace(
        collapse_whitespace(F.lower(name)), r"[^\p{L}\p{N}_ -]+", ""
    )
    # `initcap` only splits words on spaces, so insert a temporary space at the other word boundaries.
    # A pipe marks each temporary space; any pipes in the original name have already been removed.
    delimited = F.regexp_replace(cleaned, rf"[^{_CASED} ](?=\p{{L}})", "$0| ")
    return F.replace(F.initcap(delimited), F.lit("| "), F.lit(""))


def is_nonblank_after_normalization(name: Column) -> Column:
    """Check whether `normalize_name` would return a non-blank string. Much cheaper than normalizing."""
    return name.rlike(r"[\p{L}\p{N}_-]")


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def parse_digits(label: Column | str) -> Column:
    """Parse all digits in a price label as one number, or 0 if there are none: '1 299,50' gives 129950."""
    return F.coalesce(
        F.regexp_replace(label, "[^0-9]+", "").try_cast("double"), F.lit(0.0)
    )


def parse_price_label(label: Column | str, decimal_separator: str = ",") -> Column:
    """Parse the first amount in a price label, including decimals: '1 299,50 ₽' gives 1299.50."""
    compact = F.regexp_replace(label, f"{_SPACE}+", "")
    amount = F.regexp_extract(
        compact, rf"[0-9]+(?:\Q{decimal_separator}\E[0-9]{{1,2}}(?![0-9]))?", 0
    )
    return F.replace(amount, F.lit(decimal_separator), F.lit(".")).try_cast(MONEY)


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Fill the `{name}` placeholders in `template` with column values."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(fields[name].cast("string"))
    return F.concat(*parts)
