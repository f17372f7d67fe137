"""Tax-code rules: published vectors, all eight winner kinds, normalisation laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlake.functions import codes as C

ODD_WEIGHTS = dict(zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", C.PERSONAL_ODD_WEIGHTS))


def model_company(code: str) -> bool:
    """Independent model of the 11-digit check: Luhn over ASCII digits."""
    if len(code) != 11 or any(ch not in "0123456789" for ch in code):
        return False
    total = 0
    for i, ch in enumerate(code[:10]):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return (total + int(code[10])) % 10 == 0


def model_person(code: str) -> bool:
    if len(code) != 16 or any(ch not in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" for ch in code):
        return False
    letters = code.translate(str.maketrans("0123456789", "ABCDEFGHIJ"))
    total = 0
    for i, ch in enumerate(letters[:15]):
        total += ODD_WEIGHTS[ch] if i % 2 == 0 else ord(ch) - 65
    return chr(65 + total % 26) == code[15]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_company_code_vectors(spark):
    valid = ["81000160465", "03108560925"]
    invalid = ["81000160464", "3108560925", "031085609250", "0310856092A", "RSSMRA80A01H501U", ""]
    assert evaluate(spark, valid + invalid + [None], C.is_company_code) == [True, True] + [False] * 7


def test_person_code_vectors(spark):
    values = ["RSSMRA80A01H501U", "RSSMRA80A01H501V", "rssmra80a01h501u", "RSSMRA80A01H501",
              "03108560925", "", None]
    assert evaluate(spark, values, C.is_personal_code) == [True] + [False] * 6


def test_eleven_zeros_and_line_breaks(spark):
    assert evaluate(spark, ["00000000000", "81000160465\n", "８1000160465"], C.is_company_code) == [
        True, False, False]


def test_all_eight_winner_kinds(spark):
    codes = {
        "81000160465": C.KIND_VALID,
        "81000160464": C.KIND_BAD_CHECK,
        "3108560925": C.KIND_SHORT_VALID,
        "3108560926": C.KIND_SHORT_INVALID,
        "IT81000160465": C.KIND_IT_PREFIX,
        "RSSMRA80A01H501U": C.KIND_PERSON_VALID,
        "RSSMRA80A01H501V": C.KIND_PERSON_BAD,
        "1234567890123456": C.KIND_OTHER,
        "rssmra80a01h501u": C.KIND_OTHER,
        "CHE-123.456.789": C.KIND_OTHER,
        "81000160465 ": C.KIND_OTHER,
    }
    got = evaluate(spark, list(codes) + [None], C.winner_code_kind)
    assert got == list(codes.values()) + [None]


def test_authority_kinds(spark):
    values = ["81000160465", "81000160464", "12345", "RSSMRA80A01H501U", "CFAVCP-12AB", "RSSMRA80A01H5012"]
    got = evaluate(spark, values, C.authority_code_kind)
    assert got == ["11 digits, valid check", "11 digits, bad check", "under 11 digits",
                   "16 chars, personal pattern", "other", "other"]


def test_person_shape_ignores_check_letter_and_case(spark):
    values = ["RSSMRA80A01H501V", " rssmra80a01h501u\t", "81000160465", None, "ABC"]
    assert evaluate(spark, values, C.has_personal_shape) == [True, True, False, False, False]


def test_authority_key_never_personal(spark):
    df = spark.createDataFrame(
        [("81000160465", "001"), ("CFAVCP-1", "002"), ("RSSMRA80A01H501U", "003"), ("RSSMRA80A01H501U", None)],
        "cf string, ausa string",
    )
    got = [r[0] for r in df.select(C.authority_key("cf", "ausa")).collect()]
    assert got == ["81000160465", "CFAVCP-1", "AUSA-003", None]


digit_strings = st.text(alphabet="0123456789", min_size=1, max_size=12)
any_codes = st.one_of(
    digit_strings,
    st.builds(lambda s: "IT" + s, digit_strings),
    st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=16, max_size=16),
    st.text(max_size=18),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(any_codes, min_size=1, max_size=200))
def test_checks_agree_with_independent_model(spark, codes):
    got_company = evaluate(spark, codes, C.is_company_code)
    got_person = evaluate(spark, codes, C.is_personal_code)
    assert got_company == [model_company(c) for c in codes]
    assert got_person == [model_person(c) for c in codes]


@settings(max_examples=5, deadline=None)
@given(st.lists(any_codes, min_size=1, max_size=200))
def test_normalisation_is_idempotent(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    once = df.select(C.normalized_company_code("c")["normalized"].alias("n"))
    twice = once.select("n", C.normalized_company_code("n")["normalized"].alias("n2"))
    assert all(r.n == r.n2 for r in twice.collect())
