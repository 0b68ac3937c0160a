"""Quality rules against a plain count over small texts, odd ones included."""

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from kargo.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", " \t\n", "a", "a a", "a a a", "a a a a", "x y \x0b z\x1cq", "é|é <𝄞>\r\né|é <𝄞>", "a b c a b c", "b\n\nb\n b\n"]
    return odd + [" ".join(rng.choice(["a", "b", "c", "dé.\n", "e"]) for _ in range(rng.randrange(1, 90))) for _ in range(60)]


def test_counts_match_plain_python(spark, texts):
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_lines_are_removed_and_lossy_documents_rejected(spark):
    prose = [" ".join(f"w{k}x{i}" for i in range(20)) + "." for k in range(6)]
    docs = [
        (1, "\n".join(prose), "x"),
        (2, "\n".join([*prose, "Home | News | About | Contact.", "All rights reserved."]), "x"),
        (3, "\n".join(" | ".join(p.split()) for p in prose), "x"),
        (4, "\n".join(p.upper().replace(" ", "!! ") for p in prose), "x"),
        (4, None, None),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string, kept string")
    kept = quality.keep_clean(df)
    assert kept.columns == df.columns
    assert {r.doc_id: (r.text, r.kept) for r in kept.collect()} == {1: ("\n".join(prose), "x"), 2: ("\n".join(prose), "x")}


def test_prose_with_everyday_phrases_and_quotes_stays(spark):
    prose = [
        "The design in question was never built.", "A dialog in the second act explains it.", "He wants to read more books.",
        "« Oui », dit-il, « non », dit-elle, « peut-être », dit l'autre.", "»Ja«, »nein« und »vielleicht«, sagte er.",
        "»Ja», »nej» och »kanske», sade hon.",
        "El col·legi, la novel·la i la pel·lícula.", "Some text. " * 40 + "Click here. A | b | c | d. **Bold** and **bold**. Read more.",
    ]
    furniture = [
        "Sign in to continue.", "Read more...", "Copyright 2020 The Very Long Name Company Inc. All rights reserved.",
        "We use cookies to improve your experience.", "Please enable JavaScript to view this page.", "Home » News » Sport » Results: all",
        "Home · News · Sport · Contact.", "a!! b!! c!! d!! e.",
    ]
    df = spark.createDataFrame([(line,) for line in prose + furniture], "line string")
    passes = quality.line_passes(F.col("line"), quality.LineRules())
    assert [r.line for r in df.where(passes).collect()] == prose
    # A long document on one line is kept whole.
    text = " ".join(f"Word{i} and more." for i in range(60)) + " Click here to read the privacy policy."
    assert quality.keep_clean(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == text


def test_wrapped_prose_lists_and_verse_stay(spark):
    """Made up for the test: text whose single lines often lack sentence marks, and menus, which lack them throughout."""
    sentence = "In the evening the boats came back one after the other with lamps at the bow and nobody on the pier said a word until the last was in."
    wrapped = "\n".join(textwrap.wrap(" ".join([sentence] + [sentence.replace("boats", f"boats of village {i}") for i in range(4)]), 72))
    recipe = "What you need\n\nFor the dough:\n- flour from the mill\n- a spoon of salt\n- warm water\n\n" + wrapped
    verse = "The river takes the long way home\nby mill and meadow, stone and loam\nand never asks the hill\nwhy it is standing still."
    menu = "\n".join(["Home", "News", "Sport", "Travel", "Letters to the editor", "Weather", "Contact", "Imprint", "Jobs"])
    texts = [wrapped, verse + "\n\n\n" + wrapped, menu + "\n\n" + wrapped, recipe, "\n\n".join([menu] * 9)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in quality.keep_clean(df, rules=quality.LineRules(max_repeated=1.0)).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: "\n" + wrapped, 3: texts[3]}


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []
