"""Strict validation of numeric strings, and text normalization for word matching."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

# Numeric formats allowed in input files. Spark's casts alone also accept "NaN", "1f" or "0x1p3".
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def unquote(value: Column) -> Column:
    """Strip up to one double quote from each end, then trim ASCII whitespace."""
    return btrim(regexp_replace(value, r'\A"|"\z', ""), lit(ASCII_WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Trim ASCII spaces, normalize to Unicode NFC and lowercase, preserving accents.

    Spark SQL has no Unicode normalization. Latin-1 text is already normalized, so only strings with
    other characters are passed to the Arrow UDF.
    """

    @arrow_udf("string")
    def normalize_and_lower(texts: pa.Array) -> pa.Array:
        non_null_texts = texts.drop_null().to_pylist()
        normalized = [
            unicodedata.normalize("NFC", value).lower() for value in non_null_texts
        ]
        return pc.replace_with_mask(
            texts, texts.is_valid(), pa.array(normalized, texts.type)
        )

    trimmed = trim(text)
    non_latin1 = when(trimmed.rlike(r"[^\x00-\xff]"), trimmed)
    return coalesce(normalize_and_lower(non_latin1), lower(trimmed))
