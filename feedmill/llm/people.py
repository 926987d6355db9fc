"""Which words of a corpus name people, found with built-in functions only.

A person is recognised by a title, or by a given name before another capitalised word. Given names
are those listed and those that a title has shown anywhere in the corpus. A word that names a person
in one text does so in all texts, unless the corpus mostly writes it in lower case.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.llm.entities import GIVEN_NAMES, WORD_CHARS
from feedmill.llm.tables import staged, stage_and_count
from feedmill.operators.lookup import lookup
from feedmill.operators.sieve import might_match_keys

# Titles that stand before a name, with the gender that each shows.
TITLES = {
    **dict.fromkeys("Mr Sir Herr Monsieur Sr Señor".split(), "male"),
    **dict.fromkeys("Mrs Ms Miss Frau Mme Mlle Madame Sra Señora".split(), "female"),
    **dict.fromkeys("Dr Prof".split()),
}

_TITLE = f"(?:{'|'.join(TITLES)})"
_CAPITALISED = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}+"
_NAME = rf"(?!{_TITLE}(?![{WORD_CHARS}])){_CAPITALISED}(?![{WORD_CHARS}])"
_CANDIDATE = (
    rf"(?=\p{{Lu}})(?<![{WORD_CHARS}])(?={_CAPITALISED}\.? \p{{Lu}})"
    rf"(?=((?:{_TITLE}\.? ){{1,3}}+{_NAME}(?: {_NAME})?|{_NAME} {_NAME}))"
)


@dataclass(frozen=True)
class People:
    """The ``names`` in each of so many ``texts``, by ``text_key``, and the ``genders`` of names."""

    names: DataFrame
    texts: int
    genders: DataFrame

    def added_to(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the array of each text's ``names``. Hardly any text without one is shuffled."""
        nameless = F.array().cast("array<string>")
        if not self.texts:
            return rows.withColumn("names", nameless)
        keyed = rows.withColumn("text_key", _key(text))
        may_name = might_match_keys(self.names, ["text_key"], self.texts)
        joined = keyed.filter(may_name).join(self.names, "text_key", "left")
        both = joined.unionByName(keyed.filter(~may_name), allowMissingColumns=True)
        return both.select(*rows.columns, F.coalesce("names", nameless).alias("names"))


def detect_people(texts: DataFrame, given_names: DataFrame | None = None) -> People:
    """The people in ``text``. ``given_names`` may list more, as ``name`` and ``gender``."""
    candidates = staged(_extract_name_candidates(texts), "name-candidates")
    listed = F.explode(
        F.lit([name for names in GIVEN_NAMES.values() for name in names])
    )
    votes = candidates.filter("is_titled AND family IS NOT NULL").select(
        "name", "gender"
    )
    votes = votes.union(texts.sparkSession.range(1).select(listed, F.lit(None)))
    votes = (
        votes
        if given_names is None
        else votes.union(given_names.select("name", "gender"))
    )
    given = staged(
        votes.groupBy("name").agg(F.mode("gender", True).alias("gender")), "given-names"
    )

    untitled = lookup(
        candidates.filter("NOT is_titled"), given.select("name"), ["name"]
    )
    words = F.explode(F.array_compact(F.array("name", "family"))).alias("name")
    persons = candidates.filter("is_titled").unionByName(untitled)
    named, count = stage_and_count(persons.select("text_key", words), "persons")
    if count:
        named = named.union(_find_name_occurrences(texts, named)).groupBy("text_key")
        named, count = stage_and_count(
            named.agg(F.collect_set("name").alias("names")), "names"
        )
    return People(named, count, given.filter("gender IN ('female', 'male')"))


def _key(text: Column) -> Column:
    return F.xxhash64(text).alias("text_key")


def _extract_name_candidates(texts: DataFrame) -> DataFrame:
    """Each titled name and each two capitalised words, as ``name`` and perhaps ``family``."""
    found = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_CANDIDATE), 1))
    )
    rows = texts.select("text", _key(F.col("text"))).select(
        "text_key", found.alias("found")
    )
    rows = with_columns_no_pushdown(rows, {"words": F.split("found", r"\.? ")})
    words, titles = F.col("words"), list(TITLES)
    names = F.filter(words, lambda word: ~word.isin(titles))
    shown = [
        F.when(F.array_contains(words, title), one)
        for title, one in TITLES.items()
        if one
    ]
    return rows.select(
        "text_key",
        F.get(names, 0).alias("name"),
        F.get(names, 1).alias("family"),
        F.get(words, 0).isin(titles).alias("is_titled"),
        F.coalesce(*shown).alias("gender"),
    )


def _find_name_occurrences(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``text_key`` and ``name`` for every text with a name that is not mostly an ordinary word."""
    names = named.select("name", F.lower("name").alias("word")).distinct()
    names, count = stage_and_count(names, "distinct-names")
    pattern = rf"(?<![{WORD_CHARS}])(?:{_CAPITALISED}|\p{{Ll}}++)"
    spelled = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    uses = texts.select("text", _key(F.col("text"))).select(
        "text_key", spelled.alias("name")
    )
    uses = uses.withColumn("word", F.lower("name")).filter(
        might_match_keys(names, ["word"], count)
    )
    uses = staged(uses.distinct(), "name-uses")
    balance = uses.groupBy("word").agg(
        F.sum(F.expr("if(name = word, -1, 1)")).alias("capitals")
    )
    proper = staged(
        names.join(balance.filter("capitals >= 0"), "word").select("name"), "proper"
    )
    return lookup(uses.select("text_key", "name"), proper, ["name"]).select(
        "text_key", "name"
    )
