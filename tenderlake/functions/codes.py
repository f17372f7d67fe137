"""Tax-code checks written as native column expressions.

Two code families occur. The 11-digit organisation code (partita IVA) carries
a Luhn check digit. The 16-character personal code (codice fiscale) carries a
check letter computed from weights per position. Both checks run inside
whole-stage code generation; no value ever leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex anchors: \A and \z, because `$` would also match before a final newline.
ELEVEN_DIGITS = r"\A[0-9]{11}\z"
SHORT_DIGITS = r"\A[0-9]{1,10}\z"
IT_PREFIXED = r"\AIT[0-9]{11}\z"
SIXTEEN_UPPER_ALNUM = r"\A[A-Z0-9]{16}\z"
SIXTEEN_ANY_CASE_ALNUM = r"\A[A-Za-z0-9]{16}\z"
HAS_LETTER = r"[A-Z]"
# Layout of a personal code: 6 letters, 2 digits, letter, 2 digits, letter,
# 3 digits, letter.
PERSONAL_PATTERN = r"\A[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]\z"

# Check-letter weights of the personal code for the odd positions 1, 3, ..., 15,
# listed for the letters A to Z (digits 0-9 weigh as A-J).
PERSONAL_ODD_WEIGHTS = [
    1, 0, 5, 7, 9, 13, 15, 17, 19, 21, 2, 4, 18,
    20, 11, 3, 6, 8, 12, 14, 16, 10, 22, 25, 24, 23,
]

# Leading and trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def is_company_code(c) -> Column:
    """True when the value is exactly 11 ASCII digits with a valid check digit.

    The check digit follows the Luhn rule: odd positions count as they are,
    even positions are doubled (less 9 above 9), and the total must be a
    multiple of 10. Null in, false out.
    """
    c = _col(c)
    return F.coalesce(c.rlike(ELEVEN_DIGITS) & F.call_function("luhn_check", c), F.lit(False))


def padded_company_code(c) -> Column:
    """The value left-padded with zeros to 11 characters (for 1-10 digits only)."""
    return F.lpad(_col(c), 11, "0")


def is_personal_code(c) -> Column:
    """True when the value is a 16-character personal code with a valid check letter.

    Exactly 16 characters of A-Z0-9 (lower case fails). Digits weigh as the
    letters A-J; even positions 2..14 score A=0..Z=25; odd positions 1..15 use
    the odd-weight table; position 16 must be the letter of (total mod 26).
    """
    c = _col(c)
    as_letters = F.translate(c, "0123456789", "ABCDEFGHIJ")
    odd_weights = F.array(*[F.lit(w) for w in PERSONAL_ODD_WEIGHTS])
    terms = []
    for pos in range(1, 16):
        index = F.ascii(F.substring(as_letters, pos, 1)) - F.lit(65)
        if pos % 2 == 1:
            terms.append(F.element_at(odd_weights, index + F.lit(1)))
        else:
            terms.append(index)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    check = F.substring(c, 16, 1)
    expected = F.char(F.lit(65) + F.pmod(total, F.lit(26)))
    return F.coalesce(c.rlike(SIXTEEN_UPPER_ALNUM) & (check == expected), F.lit(False))


def has_personal_shape(c) -> Column:
    """True when the value, trimmed and upper-cased, is 16 characters of A-Z0-9.

    This is the wide rule used to keep persons out of every output: it ignores
    the check letter, the entity label and the role.
    """
    c = _col(c)
    # Upper-casing makes at most three characters of one, so shorter values
    # cannot qualify; the length test spares them the regular expressions.
    return F.coalesce(
        (F.length(c) >= 6) & F.upper(strip_space(c)).rlike(SIXTEEN_UPPER_ALNUM), F.lit(False)
    )


# Winner code kinds, first match wins.
KIND_VALID = "11 digits, valid check"
KIND_BAD_CHECK = "11 digits, bad check"
KIND_SHORT_VALID = "under 11 digits, valid once zero-padded"
KIND_SHORT_INVALID = "under 11 digits, invalid"
KIND_IT_PREFIX = "IT + valid partita IVA"
KIND_PERSON_VALID = "16 chars, personal, valid check"
KIND_PERSON_BAD = "16 chars, personal shape, bad check"
KIND_OTHER = "other (foreign or malformed)"

WINNER_CODE_KINDS = [
    KIND_VALID, KIND_BAD_CHECK, KIND_SHORT_VALID, KIND_SHORT_INVALID,
    KIND_IT_PREFIX, KIND_PERSON_VALID, KIND_PERSON_BAD, KIND_OTHER,
]


def winner_code_kind(c) -> Column:
    """One of eight kinds for a winner's tax code; null for a null code.

    No trimming or case folding: the value is judged exactly as published.
    """
    c = _col(c)
    short = c.rlike(SHORT_DIGITS)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_company_code(c), KIND_VALID)
        .when(c.rlike(ELEVEN_DIGITS), KIND_BAD_CHECK)
        .when(short & is_company_code(padded_company_code(c)), KIND_SHORT_VALID)
        .when(short, KIND_SHORT_INVALID)
        .when(c.rlike(IT_PREFIXED) & is_company_code(F.substring(c, 3, 11)), KIND_IT_PREFIX)
        .when(is_personal_code(c), KIND_PERSON_VALID)
        .when(c.rlike(SIXTEEN_UPPER_ALNUM) & c.rlike(HAS_LETTER), KIND_PERSON_BAD)
        .otherwise(KIND_OTHER)
    )


def authority_code_kind(c) -> Column:
    """One of five kinds for an authority code column value (null stays null)."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_company_code(c), "11 digits, valid check")
        .when(c.rlike(ELEVEN_DIGITS), "11 digits, bad check")
        .when(c.rlike(SHORT_DIGITS), "under 11 digits")
        .when(c.rlike(PERSONAL_PATTERN), "16 chars, personal pattern")
        .otherwise("other")
    )


def normalized_company_code(c) -> Column:
    """Struct (normalized, status) for a raw company code.

    A valid code stays ('valid'); 1-10 digits that validate once zero-padded
    become the padded form ('padded'); 'IT' plus a valid code loses the prefix
    ('prefix_stripped'); anything else is kept as it is ('unvalidated').
    Normalising a normalised value changes nothing.
    """
    c = _col(c)
    padded = padded_company_code(c)
    stripped = F.substring(c, 3, 11)
    is_padded = c.rlike(SHORT_DIGITS) & is_company_code(padded)
    is_prefixed = c.rlike(IT_PREFIXED) & is_company_code(stripped)
    normalized = (
        F.when(is_company_code(c), c)
        .when(is_padded, padded)
        .when(is_prefixed, stripped)
        .otherwise(c)
    )
    status = (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_company_code(c), "valid")
        .when(is_padded, "padded")
        .when(is_prefixed, "prefix_stripped")
        .otherwise("unvalidated")
    )
    return F.struct(normalized.alias("normalized"), status.alias("status"))


VALIDATED_STATUSES = ["valid", "padded", "prefix_stripped"]


def validated_company_code(c) -> Column:
    """The normalised code when it validates, else null. Persons never validate."""
    n = normalized_company_code(c)
    return F.when(n["status"].isin(*VALIDATED_STATUSES), n["normalized"])


def authority_key(cf, ausa) -> Column:
    """Key of a contracting authority.

    The tax code when it is a valid company code or a 'CFAVCP-' placeholder,
    else 'AUSA-' plus the publisher's authority id, else null. A personal code
    can never become a key.
    """
    cf, ausa = _col(cf), _col(ausa)
    return (
        F.when(is_company_code(cf) | F.coalesce(cf.startswith("CFAVCP-"), F.lit(False)), cf)
        .when(ausa.isNotNull(), F.concat(F.lit("AUSA-"), ausa))
    )
