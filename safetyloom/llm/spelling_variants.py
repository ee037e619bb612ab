"""Groups spellings of the same word: words that one inserted, deleted or replaced character tells apart.

Words are found through an index of grams of variable length.  A gram starts
at every character; as long as many words hold it, it grows by one character, so
that the lists of the index stay short.  One edit touches only the grams that
read its place, at most ``_touched`` of a word's.  Two words one edit apart therefore share one of the
rarest ``_touched + 1`` grams of each, and only those lists are merged and
their pairs compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.llm.columns import lower_letters, materialise

_SHORTEST_GRAM, _LONGEST_GRAM = 2, 8
#: Grams found in fewer words than this are never lengthened.
SHORT_LIST = 20
#: Most grams of each length that the dictionary holds, whatever the number of words.
DICTIONARY = 50_000


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, ``run``) for every longest run of Latin letters in the texts, with A to Z in lower case.

    A null text has none.
    """
    runs = documents.select(id_column, F.explode(F.regexp_extract_all(text, F.lit("([A-Za-z\\u00C0-\\u00FF]+)"))).alias("run"))
    return runs.select(id_column, lower_letters(F.col("run")).alias("run"))


def count_words(runs: DataFrame, run: str = "run", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(``word``, ``n``) for every run of ``shortest`` characters or more that occurs ``fewest`` times or more."""
    return (runs.select(F.col(run).alias("word")).filter(F.length("word") >= shortest)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The grams that many words hold, with their number: those that grow when a word is taken apart.

    A gram is frequent above ``SHORT_LIST`` and above its length's share of all
    grams divided by ``DICTIONARY``, so at most that many of each length are.
    """
    sizes = F.sequence(F.lit(_SHORTEST_GRAM), F.lit(_LONGEST_GRAM - 1))
    grams = words.select("word", F.explode(sizes).alias("size")).filter(F.length("word") >= F.col("size")).select(
        "size", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1),
                                      lambda at: F.substring(F.col("word"), at, F.col("size")))).alias("gram"))
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = grams.groupBy("gram").agg(F.count("*").alias("n"))
    return {r["gram"]: r["n"] for r in counts.filter(F.col("n") > max(SHORT_LIST, total // DICTIONARY)).collect()}


def _grams(word: str, longest: int, frequent: dict[str, int]) -> Iterator[tuple[int, str, int]]:
    """Start, gram and end of what was read for every gram of ``word``; a gram that the word's end stops has read the end too."""
    for start in range(len(word) - _SHORTEST_GRAM + 1):
        end = start + _SHORTEST_GRAM
        while end - start < longest and word[start:end] in frequent:
            end += 1
            if end > len(word):
                break
        yield start, word[start:end], end


def _rarest(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Grams of ``word`` of which a word one edit away shares at least one."""
    grams = list(_grams(word, longest, frequent))
    touched = max(sum(start <= place < end for start, _, end in grams) for place in range(len(word) + 1))
    order = sorted((frequent.get(gram, 0), gram) for _, gram, _ in grams)
    last = order[min(touched, len(order) - 1)]
    return [(start, gram) for start, gram, _ in grams if (frequent.get(gram, 0), gram) <= last]


def _index_entries(frequent: dict[str, int]):
    """Index entries of words.

    Words are compared with those of the same length and those one character
    longer, in an index for each length.  Grams before the edit start at the
    same place in both, grams behind it one place later in the longer word.
    A gram never grows so long that one edit could touch all grams of a word.
    """
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, words, longer = [], [], []
            for word in batch["word"]:
                size = len(word)
                for shorter in (size, size - 1):
                    for start, gram in _rarest(word, min(_LONGEST_GRAM, shorter - 2), frequent):
                        for at in {start} if shorter == size else {start, start - 1}:
                            keys.append(f"{shorter}:{at}:{gram}")
                            words.append(word)
                            longer.append(shorter < size)
            yield pd.DataFrame({"gram": keys, "word": words, "longer": longer})
    return entries


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of ``words`` that one inserted, deleted or replaced character tells apart, in both directions.

    Words need five characters or more and must not repeat.
    """
    frequent = gram_dictionary(words)
    index = materialise(words.sparkSession, words.select("word").mapInPandas(
        _index_entries(frequent), "gram string, word string, longer boolean"), "gram_index")
    first = index.filter("NOT longer").select("gram", "word")
    second = index.select("gram", F.col("word").alias("near"), "longer")
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = first.join(second, "gram").filter((F.col("longer") | (F.col("word") < F.col("near"))) & one_edit)
    pairs = pairs.select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where the links from ``word`` to ``form`` end.

    Each step doubles the distance that every word looks ahead.  Links lead to
    words at least twice as frequent, so there are few steps and no circles.
    """
    spark = forms.sparkSession
    ahead = materialise(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = ahead.join(onward, "root", "left")
        step = materialise(spark, step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                           "spelling_roots")
        if step.filter("moved").isEmpty():
            return step.select("word", "root")
        ahead = step.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) with the more frequent spelling that each is probably a variant of.

    ``words`` are distinct, of five characters or more; repeated rows count
    once with their highest ``n``, and nulls are left out.  Adds

    * ``form``, ``form_n``: the most frequent word one edit away (ties: the first by code points), if it is at least twice as
      frequent, else null
    * ``root``: where the forms lead in the end, or the word itself
    * ``n_near``: number of words one edit away
    """
    spark = words.sparkSession
    words = materialise(spark, words.filter("word IS NOT NULL").groupBy("word").agg(F.max("n").alias("n")), "spelling_words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    better = -F.col("best.rank") >= 2 * F.col("n")
    formed = materialise(spark, joined.select("word", F.when(better, F.col("best.near")).alias("form"), "n", F.coalesce(
        "n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
