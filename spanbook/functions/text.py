"""Text normalisation. Only spaces count as padding; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address for comparison."""
    return F.lower(F.trim(email))


def mail_domain(email: Column) -> Column:
    """Return the normalised domain after the last ``@``, or null if there is no ``@``."""
    return F.when(
        email.contains("@"), normalize_email(F.substring_index(email, "@", -1))
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return F.regexp_replace(F.trim(text), " {2,}", " ")
