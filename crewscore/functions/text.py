"""Clean and normalize manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Placeholders that exports and spreadsheets use for missing values.
KEY_NULL_TOKENS = ("", "nan")
CELL_NULL_TOKENS = ("", "nan", "None")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def _is_unpadded(text: Column) -> Column:
    """Check that text starts and ends with printable, non-space ASCII. A fast path that covers most values."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def normalize_label(text: Column | str) -> Column:
    """Trim and uppercase a status, source, subcategory or tool mode for comparison."""
    return upper(trim(text))


def bare_id(text: Column | str) -> Column:
    """Strip an ID of surrounding whitespace and the trailing ``.0`` added by spreadsheets."""
    return regexp_replace(strip(text), r"\.0\z", "")


def canonical_key(text: Column, null_tokens: Sequence[str] = KEY_NULL_TOKENS) -> Column:
    """Return the normalized storage key of an exported row, or null if the key is missing."""
    is_clean = _is_unpadded(text) & ~text.endswith(".0") & ~text.isin(*null_tokens)
    return when(is_clean, text).otherwise(_null_if_in(bare_id(text), null_tokens))


def clean_cells(
    cells: Column | str, null_tokens: Sequence[str] = CELL_NULL_TOKENS
) -> Column:
    """Strip whitespace from an array of spreadsheet cells and replace ``null_tokens`` with null."""
    return transform(
        transform(cells, lambda cell: strip(cell)),
        lambda cell: _null_if_in(cell, null_tokens),
    )


def clean_header(text: Column | str) -> Column:
    """Remove byte order marks and surrounding whitespace. Case is preserved because headers are case-sensitive."""
    return strip(replace(text, lit(BYTE_ORDER_MARK)))


def layer_number(layer: Column | str) -> Column:
    """Parse all digits in a layer label as one int, e.g. ``L04`` is 4. Return null on overflow or no digits."""
    digits = regexp_replace(layer, "[^0-9]+", "")
    return regexp_substr(digits, lit(r"^0*[0-9]{1,10}\z")).try_cast("int")


def _null_if_in(text: Column, tokens: Sequence[str]) -> Column:
    return when(~text.isin(*tokens), text)
