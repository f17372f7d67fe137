"""Language, toxicity, secrets and quality on small rows made up for these tests."""

from __future__ import annotations

import base64
import gzip
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest

from tenderlake.llm import secret_scan
from tenderlake.llm.language import Profiler, identify_languages, learn_prototypes
from tenderlake.llm.quality import judge_quality
from tenderlake.llm.samples import bounded_sample, fold_of
from tenderlake.llm.secret_scan import REDACTED, redact, redact_secrets, scan_layers, scan_secrets
from tenderlake.llm.toxicity import Matcher, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.conftest import prose

LETTERS = {"aa": "abcdeiou", "bb": "mnprstuy", "cc": "éèàçlrst"}


def sentence(lang: str, seed: int, words: int = 60) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choice(LETTERS[lang]) for _ in range(pick.randrange(2, 8))) for _ in range(words))


def test_languages(spark, documents, no_documents):
    rows = [(i, sentence(lang, i), lang) for lang in LETTERS for i in range(30)]
    prototypes = learn_prototypes(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert set(prototypes) == set(LETTERS)
    fresh = [(k, sentence(lang, 1000 + k), lang) for k, lang in enumerate([*LETTERS] * 20)]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), prototypes).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in fresh) >= 58
    odd = {r["doc_id"]: r for r in identify_languages(documents, prototypes).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (1, 2, 3, 16))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert identify_languages(no_documents, prototypes).count() == 0
    assert learn_prototypes(no_documents) == {}


def test_a_profile_does_not_depend_on_the_texts_beside_it():
    profiler = Profiler()
    texts = ["ab", "", "un \0 mot", sentence("cc", 1), "\U00010400\U00010428", "z", "İi"]
    alone = [profiler.profiles([text])[0] for text in texts]
    for order in (texts, texts[::-1], [*texts[3:], *texts[:3]]):
        for text, profile in zip(order, profiler.profiles(order), strict=True):
            assert np.array_equal(profile, alone[texts.index(text)])
    assert [bool(profile.any()) for profile in alone] == [True, False, True, True, True, True, True]


def test_learning_and_holding_out_by_fold(spark):
    rows = spark.range(3000).withColumn("fold", fold_of("id", 3)).collect()
    assert all(row["fold"] == zlib.crc32(str(row["id"]).encode()) % 3 for row in rows)
    sample = bounded_sample(spark.range(100_000), "id", 1000)
    assert 800 < sample.count() < 1200 and bounded_sample(spark.range(10), "id", 10).count() == 10


def test_a_text_with_two_labels_counts_as_toxic(spark):
    rows = [(f"{sentence('aa', i)} {'grumblor ' * (i % 5 == 0)}", int(i % 5 == 0)) for i in range(400)]
    copies = [(text, 0) for text, toxic in rows if toxic]
    tables = [spark.createDataFrame(table, "text string, toxic int") for table in ([*rows, *copies], [*copies, *rows], rows)]
    first, second, plain = map(learn_lexicon, tables)
    assert first == second == plain and first


def test_toxicity(spark, documents, no_documents):
    # Two words stand for insults; all texts are made up.
    rows = [(f"{sentence('aa', i)} {'grumblor snarfwit ' * (i % 5 == 0)}{sentence('bb', i)}", int(i % 5 == 0)) for i in range(400)]
    lexicon = learn_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    assert {" grumblor ", " snarfwit "} <= set(lexicon)
    matcher = Matcher(lexicon, exceptions=["grumblor fish"])
    for text in ("you grumblor", "YOU GRUMBLOR!", "you grumbl0r", "you grumblоr", "snarfw1t."):
        assert matcher.score(f"{sentence('aa', 900)} {text}") >= 0.3
    assert matcher.score("the grumblor fish swims") == matcher.score("") == 0
    scored = {r["doc_id"]: (r["score"], r["predicted"]) for r in score_toxicity(documents, lexicon).collect()}
    assert scored[1] == scored[2] == (0.0, 0)
    assert drop_toxic(documents, lexicon).count() == documents.count()
    assert score_toxicity(no_documents, lexicon).count() == 0
    assert learn_lexicon(spark.createDataFrame([], "text string, toxic int")) == {}


#: Credentials made up for these tests.
SECRET = "password = Hunter2Hunter2"
KEY = "AKIA" + "Q7" * 8


def wrapped(text: str) -> dict[str, str]:
    plain = base64.b64encode(text.encode()).decode()
    return {
        "url": quote(text, safe=""),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in text),
        "base64": plain,
        "twice": base64.b64encode(plain.encode()).decode(),
        "zipped": base64.b64encode(gzip.compress(text.encode())).decode(),
        "url_in_base64": base64.b64encode(quote(text, safe="").encode()).decode(),
    }


@pytest.mark.parametrize("kind", wrapped(SECRET))
def test_wrapped_secrets(kind):
    run = wrapped(SECRET)[kind]
    text = f"Some words 漢😀 then {run} and more."
    base, spans = scan_layers(text)
    assert not base
    assert [text[s.start : s.end] for s in spans] == [run]
    assert redact(text) == text.replace(run, REDACTED)


@pytest.mark.parametrize("kind", wrapped(SECRET))
def test_every_copy_of_a_wrapped_secret_is_found(kind):
    run = wrapped(SECRET)[kind]
    text = f"One {run} two {run} three."
    assert [text[s.start : s.end] for s in scan_layers(text)[1]] == [run, run]
    assert redact(text) == f"One {REDACTED} two {REDACTED} three."


def test_secrets_behind_much_compressed_data(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 50)
    for before in range(2960, 3040, 7):  # around the border of two windows, which may cut a character
        run = wrapped("é" * (before // 2) + "\n" + SECRET + " " + "x " * 2000)["zipped"]
        assert redact(f"Then {run} follows.") == f"Then {REDACTED} follows."


def test_the_shortest_wrapped_secret():
    # Made up for the test.
    run = base64.b64encode(b"token:12345678").decode()
    assert redact(f"a {run} b") == f"a {REDACTED} b"


def test_a_secret_inside_two_different_layers_is_found_in_both():
    inner = wrapped(SECRET)["base64"]
    outer = [base64.b64encode(f"{word} {inner}".encode()).decode() for word in ("first", "second")]
    assert redact(" and ".join(outer)) == f"{REDACTED} and {REDACTED}"


@pytest.mark.parametrize("kind", ["base64", "zipped"])
@pytest.mark.parametrize("before", ["Schlüssel:\n", "clé\t", "contraseña\xa0", "Pass\xadwort\r\n"])
def test_wrapped_secrets_in_texts_of_several_lines_and_languages(kind, before):
    run = wrapped(before + SECRET)[kind]
    assert redact(f"Then {run} follows.") == f"Then {REDACTED} follows."


@pytest.mark.parametrize("after", [" and more.", "\nRegards\nJo", "\n-----END", "\n\nMore", ""])
@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("before", [40, 50])
def test_secrets_in_base64_of_several_lines(before, packed, line_break, after):
    # Words made up for the test push the secret across the line break.
    data = f"{prose(5, 40)[:before]} é {SECRET} {prose(6, 60)}".encode()
    plain = base64.b64encode(gzip.compress(data) if packed else data).decode()
    run = line_break.join(plain[i : i + 76] for i in range(0, len(plain), 76))
    text = f"Some words:\n{run}{after}"
    assert [text[s.start : s.end] for s in scan_layers(text)[1]] == [run]
    assert redact(text) == f"Some words:\n{REDACTED}{after}"


def test_lines_of_base64_that_do_not_belong_together_are_read_alone():
    other = "0123456789abcdefABCDEF-_x"  # no text in base64
    run = wrapped(SECRET)["base64"]
    assert redact(f"{other}\n{run}\n{other}") == f"{other}\n{REDACTED}\n{other}"


def test_open_secrets(spark, documents, no_documents):
    cases = {
        SECRET: "assign:0:25", 'API_KEY": "abcdefgh"': "assign:0:19", "token=short": "", KEY: "access:0:20", "AKIA12": "",
        "x" + "0a" * 16: "hex:1:33", "0a" * 15: "", "%%%25%zz \\u12": "", "toKen=abcdefgh": "assign:0:14",
        "to\u212aen=abcdefgh": "",  # the Kelvin sign is no ASCII letter
    }
    for text, expected in cases.items():
        assert ",".join(map(str, scan_layers(text)[0])) == expected, text
    found = {r["doc_id"]: r for r in scan_secrets(documents).collect()}
    assert all(r["spans"] == r["base"] == "" for r in found.values())
    assert redact_secrets(documents).exceptAll(documents).count() == 0
    assert scan_secrets(no_documents).count() == 0


def test_quality_measures(documents, texts, no_documents):
    for row in judge_quality(documents).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])
    assert judge_quality(no_documents).count() == 0
