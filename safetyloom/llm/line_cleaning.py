"""Line-first text cleaning with built-in SQL functions only.

Every line is judged by itself: lines that are navigation, boilerplate or
littered with stray symbols are removed.  Documents that lose too much of their text that
way are rejected, and so are very short ones and ones that repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import WORD_GAP

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a line of few words that holds one is boilerplate.
BOILERPLATE = ("accept cookies", "all rights reserved", "alle rechte vorbehalten", "cookie policy", "enable javascript", "javascript is disabled", "lorem ipsum",
               "permission is hereby granted", "privacy policy", "sign up for our newsletter", "skip to content",
               "spdx-license-identifier", "terms of use", "todos los derechos reservados", "tous droits réservés")
#: Notices of a licence or of rights, in lower case.
_NOTICE = (r"\b(?:licen[sc]ed|released|distributed|published) under (?:the |an? )?(?:cc\b|creative commons|[a-z0-9. -]{0,40}\blicen[sc]e)"
           r"|(?:\bcopyright|©|\(c\)) ?(?:©|\(c\))? ?(?:19|20)[0-9]{2}")
#: Symbols that prose hardly uses; shares and prices are prose.
_STRAY, _AMOUNT = _SYMBOLS + "=~^", r"[0-9]%|\$(?=[0-9])"
_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered_words(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs at least twice; ``hashes`` has one for each window in order."""
    def repeated(ordered: Column) -> Column:
        def twin(item: Column, at: Column) -> Column:
            same = lambda other: F.coalesce(F.get(ordered, other)["hash"] == item["hash"], F.lit(False))
            return same(at - 1) | same(at + 1)
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda item: item["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, k: F.least(
            F.coalesce(F.get(starts, k + 1) - start, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
    return _let(F.sort_array(placed), lambda ordered: _let(repeated(ordered), covered))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur at least twice, first occurrences included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (_WINDOW - 1)),
                          lambda at: F.xxhash64(F.slice(words, at, F.lit(_WINDOW))))
    return F.when(F.size(words) <= _WINDOW, F.lit(0)).otherwise(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered_words(h))))


def _littered(line: Column, words: Column) -> Column:
    """Whether stray symbols make up over a fifth of a line's characters, or they or repeated marks end over half of its words."""
    def judge(plain: Column) -> Column:
        stray = F.length(plain) - F.length(_without(plain, _STRAY))
        endings = F.regexp_count(plain, F.lit(rf"(?:[{re.escape(_STRAY)}]|[!?]{{2}})(?=[\x20\x09-\x0D]|$)"))
        return ((stray >= 3) & (stray * 5 > F.length(_without(plain, _BLANKS)))) | ((endings >= 3) & (endings * 2 > words))

    some = F.length(line) - F.length(_without(line, _STRAY + "!?")) >= 3
    return some & (words >= 3) & _let(F.regexp_replace(line, _AMOUNT, "0"), judge)


def bad_line(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or runs out in stray symbols.

    * navigation: three separators or more, and one for every five words
    * boilerplate: at most 20 words, among them a phrase of ``BOILERPLATE`` or a notice of licence or rights
    * punctuation: at least five words, and the line ends in two symbols or shouts with repeated marks
    * symbols: at least three, which make up over a fifth of the characters or, with repeated marks, end over half of the words
    """
    words = F.size(F.split(F.trim(line), WORD_GAP))
    separators = F.length(line) - F.length(_without(line, "|»›"))
    navigation = (separators >= 3) & (separators * 5 >= words)
    lower = F.lower(line)
    furniture = (F.length(line) <= 400) & (words <= 20) & (
        reduce(or_, (F.contains(lower, F.lit(p)) for p in BOILERPLATE)) | lower.rlike(_NOTICE))
    ending = F.substring(F.rtrim(line, F.lit(_BLANKS)), -2, 2)
    marks = ending.rlike(r"^(?:[#*$%&<>=~^]{2}|[!?]{2})$") & (words >= 5)
    return navigation | furniture | marks | _littered(line, words)


def clean_lines(documents: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``documents`` with ``clean_text`` (their lines that pass), ``kept`` and the counts behind the verdict.

    * ``n_words``, ``word_chars``: words between ASCII white space, and their characters
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside eight-word windows that the text repeats
    * ``base_failed``: under 20 words, or over 30% of the words repeated that way
    * ``kept``: not ``base_failed``, and at most the share ``most_lost`` of the word characters was in removed lines

    Null and empty texts count 0 and are not kept.  Columns of those names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, WORD_GAP), "")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: _without(line, _BLANKS) != "")
    counted = documents.withColumns({
        "_words": _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated"))),
        "_lines": _let(lines, lambda ls: F.struct(
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("duplicates"),
            F.filter(ls, lambda line: ~bad_line(line)).alias("good")))})
    left = F.aggregate(F.col("_lines.good"), F.lit(0).cast("long"),
                       lambda total, line: total + F.length(_without(line, _BLANKS)))
    counted = counted.withColumns({
        "n_words": F.col("_words.n"), "word_chars": F.length(_without(whole, _BLANKS)).cast("long"),
        "n_symbols": (F.length(whole) - F.length(_without(whole, _SYMBOLS))).cast("long"),
        "n_dup_lines": F.col("_lines.duplicates"), "n_repeat_words": F.col("_words.repeated"),
        "clean_text": F.concat_ws("\n", "_lines.good"), "_left": left})
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    enough = F.col("_left") >= F.col("word_chars") * (1 - most_lost)
    return counted.withColumns({"base_failed": failed, "kept": ~failed & enough}).drop("_words", "_lines", "_left")
