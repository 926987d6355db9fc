"""Pseudonymise PII with keyed, format-preserving surrogates, using only built-in Spark functions.

Each distinct entity in the corpus maps to one surrogate, so its mentions stay consistent within
and across documents regardless of formatting. A collision check ensures that different entities
get different surrogates, and that no surrogate equals a real value in the corpus.
"""

import hashlib
import hmac
import itertools
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.binding import bind, with_columns_no_pushdown
from feedmill.llm import entities
from feedmill.llm.entities import ENTITY_KINDS
from feedmill.llm.people import detect_people
from feedmill.llm.tables import staged, stage_and_count
from feedmill.operators.lookup import lookup
from feedmill.operators.sieve import might_match_keys, bloom_filter_rows

# Each character is substituted from the first alphabet that contains it, preserving case.
ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    entities.HAN_SURNAMES,
    entities.HAN_FEMALE_NAME_CHARS,
    entities.HAN_MALE_NAME_CHARS,
)

# Fallback alphabet for each script. The Chinese characters are gender-neutral in names.
OTHER_LETTERS = {
    r"\p{IsHan}": "华明文平安宁晨阳新清思宇嘉子一天",
    r"\p{IsCyrillic}": ALPHABETS[7],
    r"\p{IsGreek}": ALPHABETS[5],
    r"\p{L}": ALPHABETS[2],
}

# Synthetic names alternate consonants and vowels (per script) and end in a kind-specific suffix.
NAME_LETTERS = {
    "Latin": ("bdfgklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
}
NAME_ENDINGS = {
    ("Latin", "female_name"): "a ia ina ella ette".split(),
    ("Latin", "male_name"): "o us an ert ald".split(),
    ("Latin", "family_name"): "er ey ing ard ett".split(),
    ("Cyrillic", "female_name"): "а ия ина".split(),
    ("Cyrillic", "male_name"): "ан им ий".split(),
}

# After this many collisions, assume the format's value space is nearly full and add a character.
ATTEMPTS_PER_LENGTH = 6


def get_session_key(spark: SparkSession) -> str | None:
    """Return the key from ``spark.feedmill.surrogates.secret``, named so Spark logs redact it."""
    return spark.conf.get("spark.feedmill.surrogates.secret", None)


def with_surrogates(
    docs: DataFrame, key: str | None = None, given_names: DataFrame | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add the number of replaced mentions as ``n_replaced``.

    Covers email, IP and MAC addresses; phone, card, bank and social security numbers; secrets; and
    names. Surrogates preserve punctuation, case, script and check digits. See ``people`` for name
    detection. Listed given names are swapped for others of the same gender and script. Other names
    get synthetic replacements, using the majority gender inferred from titles or ``given_names``.

    The same ``key`` produces the same surrogates across corpora, barring collisions. Query plans
    expose only its digest, which must be protected like the key itself. If no key is given, one is
    derived from all entities in the corpus. ``docs`` is scanned several times and must not change
    between scans.

    All rows and columns are preserved, except that an existing ``n_replaced`` is overwritten. Texts
    and values may be any length. Null, empty and PII-free texts are unchanged, and duplicate rows
    get identical texts. If two entities collide on a surrogate, the first in sort order keeps it.
    Empty input produces empty output.
    """
    return _replace_mentions(docs.drop("n_replaced"), key, given_names).select(
        "row.*", "n_replaced"
    )


def pseudonymise(
    docs: DataFrame, key: str | None = None, given_names: DataFrame | None = None
) -> DataFrame:
    """Replace PII as in ``with_surrogates``, returning exactly the columns of ``docs``."""
    return _replace_mentions(docs, key, given_names).select("row.*")


def assign_surrogates(mentions: DataFrame, key: str | None = None) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``entity``, retrying on collisions."""
    distinct_entities = staged(mentions.select("kind", "entity").distinct(), "entities")
    if key is None:
        hash_aggs = [
            F.bit_xor(F.xxhash64(F.lit(seed), "kind", "entity")) for seed in range(4)
        ]
        key = repr(tuple(distinct_entities.agg(*hash_aggs).first()))
    digest = hashlib.sha256(key.encode()).hexdigest()

    # Given names are swapped with each other, so they are the only real values not reserved.
    key_cols = ["kind", "surrogate"]
    reserved = distinct_entities.filter(
        F.col("kind") != entities.GIVEN_NAME_KIND.name
    ).toDF(*key_cols)
    is_first = (
        F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.asc_nulls_first("entity"))
        )
        == 1
    )
    pending, assigned_dfs = distinct_entities, []
    for attempt in itertools.count():
        candidates = with_columns_no_pushdown(
            pending, {"surrogate": _generate_candidate(digest, attempt)}
        )
        conflicts = (
            bloom_filter_rows(reserved, candidates, key_cols) if attempt else reserved
        )
        candidates = candidates.unionByName(
            conflicts, allowMissingColumns=True
        ).withColumn("won", is_first)
        candidates, n_collisions = stage_and_count(
            candidates.filter("entity IS NOT NULL"), "claims", "NOT won"
        )
        assigned_dfs.append(candidates.filter("won").drop("won"))
        if not n_collisions:
            return reduce(DataFrame.union, assigned_dfs)
        reserved = reserved.union(assigned_dfs[-1].select(*key_cols))
        pending = candidates.filter("NOT won").select("kind", "entity")


def _replace_mentions(
    docs: DataFrame, key: str | None, given_names: DataFrame | None
) -> DataFrame:
    """Replace mentions, staging and shuffling only rows that have any. The rest are rescanned."""
    text = F.col("row.text")
    people = detect_people(docs.select("text"), given_names)
    pattern = entities.build_mention_pattern(text, F.col("names"))
    all_docs = people.added_to(docs.select(F.struct("*").alias("row")), text)
    pii_docs = with_columns_no_pushdown(all_docs, {"pattern": pattern})
    pii_docs = with_columns_no_pushdown(
        pii_docs, {"mentions": F.regexp_extract_all(text, F.col("pattern"), 0)}
    )
    pii_docs = pii_docs.filter(F.array_size("mentions") > 0)
    pii_docs = pii_docs.withColumn("number", F.monotonically_increasing_id())
    pii_docs, n_pii_docs = stage_and_count(pii_docs, "documents-with-mentions")
    # A Bloom filter on the matched texts avoids a second regex search for nearly all clean texts.
    has_mention = F.when(
        might_match_keys(pii_docs, ["row.text"], n_pii_docs),
        F.regexp_like(text, pattern),
    )
    clean_docs = all_docs.filter(~has_mention.eqNullSafe(True))

    mentions = pii_docs.selectExpr("number", "posexplode(mentions) AS (place, mention)")
    mentions = with_columns_no_pushdown(
        mentions, {"parsed": entities.parsed(F.col("mention"))}
    )
    mentions = staged(
        mentions.select("number", "place", "mention", "parsed.*"), "mentions"
    )
    if people.texts:
        mentions = staged(_with_genders(mentions, people.genders), "mentions")
    surrogates = assign_surrogates(mentions.filter("entity IS NOT NULL"), key)
    replacement = F.coalesce(
        F.when(F.isnotnull("surrogate"), _format_surrogate()), "mention"
    ).alias("written")
    edits = (
        mentions.join(surrogates, ["kind", "entity"], "left")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", replacement))).alias("edits"),
            F.count("surrogate").alias("n_replaced"),
        )
    )

    segments = F.split(text, F.col("pattern"))
    interleaved = F.zip_with(
        segments, "edits.written", lambda segment, edit: F.concat_ws("", segment, edit)
    )
    updated_docs = pii_docs.join(edits, "number")
    updated_docs = updated_docs.select(
        F.col("row").withField("text", F.array_join(interleaved, "")), "n_replaced"
    )
    return clean_docs.selectExpr("row", "0L AS n_replaced").union(updated_docs)


def _with_genders(mentions: DataFrame, genders: DataFrame) -> DataFrame:
    """Reclassify unlisted given names of known gender as ``female_name`` or ``male_name``."""
    is_name = F.col("kind").eqNullSafe(entities.FAMILY_NAME_KIND.name)
    names = lookup(
        mentions.filter(is_name), genders.toDF("mention", "gender"), ["mention"], "left"
    )
    overrides = dict(
        kind="gender || '_name'", entity="lower(mention)", value="mention", tail="''"
    )
    updates = {
        name: F.expr(f"if(gender IS NULL, {name}, {expr})")
        for name, expr in overrides.items()
    }
    return mentions.filter(~is_name).unionByName(
        names.withColumns(updates).drop("gender")
    )


def _generate_candidate(digest: str, attempt: int) -> Column:
    """Generate a deterministic candidate surrogate per entity, with no state shared across rows."""
    kind, entity = F.col("kind"), F.col("entity")
    seed = F.sha2(
        F.concat_ws("\n", F.lit(digest), F.lit(str(attempt)), kind, entity), 256
    )
    last_alnum = F.regexp_extract(entity, r"([\p{L}\d])[^\p{L}\d]*$", 1)
    template = F.concat(entity, F.repeat(last_alnum, attempt // ATTEMPTS_PER_LENGTH))
    hex_kinds = [spec.name for spec in ENTITY_KINDS if spec.is_hex]
    is_hex = kind.isin(hex_kinds) | (
        (kind == "secret") & entity.rlike(r"^\p{XDigit}+$")
    )

    def scramble(params: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            return _substitute_char(
                char, F.xxhash64(params["seed"], index), params["is_hex"]
            )

        return F.array_join(F.transform(F.split(template, ""), replace_char), "")

    def repair(scrambled: Column) -> Column:
        repair_fns = {spec.name: spec.repair for spec in ENTITY_KINDS if spec.repair}
        repaired = [
            F.when(kind == name, fn(entity, scrambled))
            for name, fn in repair_fns.items()
        ]
        return F.coalesce(*repaired, scrambled)

    scrambled = bind(F.struct(seed.alias("seed"), is_hex.alias("is_hex")), scramble)
    mapped_name = F.try_element_at(_build_given_name_map(digest), entity)
    synthetic_name = bind(seed, lambda bound_seed: _generate_name(template, bound_seed))
    return F.coalesce(
        F.when(kind == entities.GIVEN_NAME_KIND.name, mapped_name),
        F.when(kind.isin([name for _, name in NAME_ENDINGS]), synthetic_name),
        bind(scrambled, repair),
    )


def _generate_name(template: Column, seed: Column) -> Column:
    """Generate a pronounceable name with the template's length, hyphens and script.

    Returns null if the script is unsupported.
    """

    def choose(choices: Sequence[str], index: Column) -> Column:
        return F.get(
            F.lit(list(choices)), F.pmod(F.hash(seed, index), F.lit(len(choices)))
        )

    def generate_for_script(script: str) -> Column:
        consonants, vowels = NAME_LETTERS[script]
        suffixes = [
            F.when(F.col("kind") == kind, choose(choices, F.lit(-1)))
            for (suffix_script, kind), choices in NAME_ENDINGS.items()
            if suffix_script == script
        ]

        def build_name(suffix: Column) -> Column:
            stem_length = F.length(template) - F.length(suffix)

            def generate_letter(char: Column, index: Column) -> Column:
                consonant = F.when(
                    (stem_length - index) % 2 == 1, choose(consonants, index)
                )
                return F.when(char.isin("-", "'"), char).otherwise(
                    consonant.otherwise(choose(vowels, index))
                )

            stem = F.transform(
                F.split(F.left(template, stem_length), ""), generate_letter
            )
            return F.concat(F.array_join(stem, ""), suffix)

        truncated_suffix = F.right(
            F.coalesce(*suffixes, F.lit("")), F.length(template) - 1
        )
        return F.when(
            template.rlike(rf"^\p{{Is{script}}}"), bind(truncated_suffix, build_name)
        )

    return F.coalesce(*map(generate_for_script, NAME_LETTERS))


def _substitute_char(char: Column, hash_value: Column, is_hex: Column) -> Column:
    """Substitute a character of the same alphabet and case, leaving punctuation unchanged."""
    lower_char = F.lower(char)
    alphabet = F.coalesce(
        F.when(is_hex & lower_char.between("a", "f"), "abcdef"),
        *(
            F.when(F.contains(F.lit(letters), lower_char), letters)
            for letters in ALPHABETS
        ),
        *(
            F.when(char.rlike(script), letters)
            for script, letters in OTHER_LETTERS.items()
        ),
        char,
    )
    replacement = bind(
        alphabet,
        lambda chars: F.substr(
            chars, F.pmod(hash_value, F.length(chars)) + 1, F.lit(1)
        ),
    )
    return bind(
        replacement, lambda c: F.when(lower_char == char, c).otherwise(F.upper(c))
    )


def _build_given_name_map(digest: str) -> Column:
    """Map each given name to the next one in its list, in cyclic HMAC order."""
    pairs, key = [], digest.encode()
    for names in entities.GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(ordered, [*ordered[1:], ordered[0]])
        ]
    return F.str_to_map(F.lit(",".join(pairs).lower()))


def _format_surrogate() -> Column:
    """Format the surrogate with the separators and casing of the original mention."""
    escaped_separators = [
        "".join(rf"\x{ord(char):02x}" for char in kind.separators)
        for kind in ENTITY_KINDS
    ]
    segment_patterns = F.lit(
        [f"(?s)[{seps}]*+." if seps else "(?s)." for seps in escaped_separators]
    )
    segments = F.regexp_extract_all("value", segment_patterns[F.col("form")], 0)

    def replace_last_char(segment: Column, new_char: Column) -> Column:
        cased = F.when(F.lower(segment) != segment, F.upper(new_char)).otherwise(
            new_char
        )
        return F.concat_ws("", F.left(segment, F.length(segment) - 1), cased)

    formatted = F.array_join(
        F.zip_with(segments, F.split("surrogate", ""), replace_last_char), ""
    )
    body = F.when(
        F.col("kind") == entities.GIVEN_NAME_KIND.name, F.initcap("surrogate")
    ).otherwise(formatted)
    return F.concat("lead", body, "tail")
