"""Number text as the export writes it, computed from JSON number tokens.

The export prints numbers the way Python prints the parsed JSON value:

* an integer token keeps its digits (``300`` stays ``300``);
* any other number prints as the shortest decimal that reads back as the same
  double, in plain form with at least one digit after the point when
  ``1e-4 <= |x| < 1e16`` (``300.0``, ``1.5``, ``1704196800.25``), else as mantissa,
  ``e``, sign and at least two exponent digits (``1e-05``, ``1.5e+16``).

``from_json`` with a string field returns an integer token's digits and a
non-integer token as Java prints its double (``300.0``, ``1.70419680025E9``).
In Java's plain range (``1e-3 <= |x| < 1e7``) a text of at most 15 significant
digits is already the shortest text of its double (no two such decimals share
a double), and Java's layout there is Python's, so the common case is returned
unchanged.  Other texts are re-laid out; those of 16 or more digits are
shortened by trying 15, 16 and 17 significant digits and keeping the first that
reads back as the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of integer JSON tokens.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Pattern of variant type names that hold a JSON number.
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# An array whose elements are all numbers or nulls (VOID).
NUMBER_ARRAY_PATTERN = (
    r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>$"
)

# A number with a fraction that prints as Spark prints its variant: plain, 1e-4 or more, at most 15 digits.
# Possessive, so that a list of any length is checked in one pass and without recursion.
_FRACTION = r"-?+(?!0\.0000)(?:0|[1-9][0-9]{0,%d}+)\.[0-9]{1,%d}+"
_PLAIN_FRACTION = f"^{_FRACTION % (9, 5)}$"
_PLAIN_FRACTIONS = rf"^\[(?:(?:null|{_FRACTION % (7, 7)})[,\]])++$"

_PLAIN_SHORT = r"^-?(0\.0{0,3}[1-9][0-9]*|[1-9][0-9]*(\.[0-9]+)?)$"


def _lit(v) -> Column:
    return F.lit(v)


def format_digits(negative: Column, digits: Column, exp10: Column) -> Column:
    """Python's ``repr`` layout for the digits ``d.ddd`` times ``10**exp10``."""
    k = F.length(digits)
    whole = exp10 + 1
    plain_pos = F.when(
        k <= whole, F.concat(digits, F.repeat(_lit("0"), whole - k), _lit(".0"))
    ).otherwise(F.concat(F.substr(digits, _lit(1), whole), _lit("."), F.substr(digits, whole + 1, k)))
    plain_neg = F.concat(_lit("0."), F.repeat(_lit("0"), -exp10 - 1), digits)
    magnitude = F.abs(exp10).cast("string")
    sci = F.concat(
        F.substr(digits, _lit(1), _lit(1)),
        F.when(k > 1, F.concat(_lit("."), F.substr(digits, _lit(2), k))).otherwise(_lit("")),
        _lit("e"),
        F.when(exp10 < 0, _lit("-")).otherwise(_lit("+")),
        F.when(F.length(magnitude) < 2, F.concat(_lit("0"), magnitude)).otherwise(magnitude),
    )
    body = (
        F.when(digits == _lit(""), _lit("0.0"))
        .when((exp10 >= 0) & (exp10 < 16), plain_pos)
        .when((exp10 >= -4) & (exp10 < 0), plain_neg)
        .otherwise(sci)
    )
    return F.concat(F.when(negative, _lit("-")).otherwise(_lit("")), body)


def _general_float_text(text: Column) -> Column:
    """Shortest round-trip text of any double, laid out as Python does.

    The value is printed with 15, 16 and 17 significant digits (``%.Ne``); the
    first that reads back as the same double is the shortest.  Its digits, with
    trailing zeros dropped, and its exponent give the layout.
    """
    value = text.try_cast("double")
    mag = F.abs(value)
    c15, c16, c17 = (F.format_string(f"%.{n - 1}e", mag) for n in (15, 16, 17))
    chosen = F.when(c15.try_cast("double") == mag, c15).when(c16.try_cast("double") == mag, c16).otherwise(c17)
    pattern = r"^([0-9])\.([0-9]*)e([-+][0-9]+)$"
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(chosen, pattern, 1), F.regexp_extract(chosen, pattern, 2)), r"0+$", ""
    )
    exp10 = F.regexp_extract(chosen, pattern, 3).cast("int")
    return F.when(value == 0, F.when(text.startswith("-"), _lit("-0.0")).otherwise(_lit("0.0"))).otherwise(
        format_digits(value < 0, digits, exp10)
    )


def float_text(text: Column) -> Column:
    """Shortest round-trip text of the double that decimal ``text`` denotes.

    ``text`` is a plain or E-notation decimal, as Spark prints a variant decimal
    or double.  Plain tokens of at most 15 significant digits in the plain
    range need only a ``.0`` suffix at most; the general path runs inside a
    lambda so that it costs nothing for them.  So do those of 16 digits below
    2**52, such as epoch seconds with microseconds: doubles lie closer together there
    than decimals of that length, so that no two of these share a double.
    """
    digits = F.regexp_replace(text, r"^-?[0.]*|[.]", "")
    distinct = (F.length(digits) <= 15) | ((F.length(digits) == 16) & (digits < str(2**52)))
    fast = text.rlike(_PLAIN_SHORT) & distinct
    fast_text = F.when(F.instr(text, ".") > 0, text).otherwise(F.concat(text, _lit(".0")))
    general = F.element_at(F.transform(F.array(text), _general_float_text), 1)
    return F.when(fast, fast_text).otherwise(general)


def _short_exponent_text(t: Column) -> Column:
    """Number text of a token like ``1.5E-4``, whose few digits are already the shortest."""
    digits = F.rtrim(F.translate(F.substring_index(t, "E", 1), "-.", ""), _lit("0"))
    return format_digits(t.startswith("-"), digits, F.substring_index(t, "E", -1).cast("int"))


def token_number_text(t: Column) -> Column:
    """Python number text of a ``from_json`` string-typed number token."""
    is_integer = ~t.contains(".") & ~t.contains("E")
    plain_short = ~t.contains("E") & (F.length(t) <= 16)
    # At most 15 digits and an exponent of two: far from the doubles with fewer digits.
    exponent_short = t.rlike(r"^-?[0-9]\.[0-9]{1,14}E-?[0-9]{1,2}$")
    general = F.element_at(F.transform(F.array(t), _general_float_text), 1)
    # A number beyond a double's range arrives as the quoted word.
    infinite = F.when(t.contains("-"), _lit("-inf")).otherwise(_lit("inf"))
    return (
        F.when(t.isNull(), t)
        .when(t.contains("Infinity"), infinite)
        .when(is_integer | plain_short, t)
        .when(exponent_short, _short_exponent_text(t))
        .otherwise(general)
    )


def variant_number_text(v: Column) -> Column:
    """Number text of a variant holding a JSON number; null for JSON null."""
    text = v.cast("string")
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), _lit(None).cast("string"))
        .when(text.rlike(_PLAIN_FRACTION), text)  # the common case, which needs no look at the type
        .when(kind.isin(*INTEGER_TYPES), text)
        .otherwise(float_text(text))
    )


def variant_to_double(v: Column) -> Column:
    """The double Python would parse from the token (correctly rounded)."""
    return v.cast("string").try_cast("double")


def samples_text(tokens: Column) -> Column:
    """``[a, b, None]`` list text of an array of number tokens (``from_json`` text).

    Null for a null array, ``[]`` for an empty one.  When no token is in
    E-notation or longer than 16 characters, every token already prints as
    Python prints it and the joined text is the answer; other lists are
    printed token by token.
    """
    plain = F.array_join(tokens, ", ", "None")
    simple = ~plain.contains("E") & ~plain.contains("Infinity") & ~plain.rlike(r"[0-9.]{17}")
    joined = F.when(simple, plain).otherwise(F.array_join(F.transform(tokens, token_number_text), ", ", "None"))
    return F.when(tokens.isNull(), _lit(None).cast("string")).otherwise(
        F.concat(_lit("["), joined, _lit("]"))
    )


def plain_number_text(v: Column) -> Column:
    """Number text of a variant where that is easily told: of whole numbers and short fractions; else null."""
    text = v.cast("string")
    return F.when(text.rlike(_PLAIN_FRACTION) | F.schema_of_variant(v).isin(*INTEGER_TYPES), text)


def is_plain_list(v: Column, text: Column) -> Column:
    """Whether a variant is a list of only short fractions and nulls, given its text.

    Its text then holds each number as the export prints it.  Among fractions, a whole number could have
    been ``1`` or ``1.0``, so such a list is not plain.
    """
    is_list = F.try_variant_get(v, "$[0]", "variant").isNotNull()  # not a string that looks like one
    return text.rlike(_PLAIN_FRACTIONS) & is_list


def spaced_list(listed: Column) -> Column:
    """A list text as Python lays it out, its numbers unchanged."""
    return F.replace(F.replace(listed, _lit(","), _lit(", ")), _lit("null"), _lit("None"))


def listed_tokens(listed: Column) -> Column:
    """The tokens of a list that ``from_json`` gave as one text (``[1,2.5,null]``)."""
    tokens = F.split(F.substr(listed, _lit(2), F.length(listed) - 2), ",")
    return F.when(listed == "[]", F.array().cast("array<string>")).otherwise(F.transform(tokens, lambda t: F.nullif(t, _lit("null"))))


def listed_samples_text(listed: Column) -> Column:
    """``samples_text`` of such a list, without taking it apart where all tokens print as they are."""
    simple = ~listed.contains("E") & ~listed.contains("Infinity") & ~listed.rlike(r"[0-9.]{17}")
    return F.when(simple, spaced_list(listed)).otherwise(samples_text(listed_tokens(listed)))


def listed_count(listed: Column) -> Column:
    """The number of tokens of such a list."""
    commas = F.octet_length(listed) - F.octet_length(F.replace(listed, _lit(","), _lit("")))
    return F.when(listed == "[]", 0).otherwise(commas + 1)
