"""PII entity types detectable in text, defined as Java regexes and column functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Abigail Aisha Alice Amanda Amelia Amy Andrea Angela Anna Ashley Barbara Brenda Brigitte
        Carmen Caroline Catherine Charlotte Chloe Christine Claudia Cynthia Deborah Diana Dorothy
        Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Jane Janet Jennifer
        Jessica Julia Karen Katherine Kimberly Laura Lauren Linda Lisa Lucy Margaret Maria Marie
        Mary Megan Melissa Michelle Monika Nancy Natalie Nicole Olivia Pamela Patricia Priya Rachel
        Rebecca Samantha Sandra Sarah Sharon Sofia Sophie Stephanie Susan Teresa Ursula""".split(),
    (
        "latin",
        "male",
    ): """
        Aaron Adam Ahmed Alejandro Alexander Andrew Anthony Antonio Arthur Benjamin Brandon Brian
        Carlos Charles Christopher Daniel David Donald Edward Eric Ethan François Gary George
        Giovanni Gregory Hans Henry Hiroshi Jacob Jacques James Jason Javier Jeffrey John Jonathan
        José Joseph Joshua Juan Jürgen Justin Kenneth Kevin Klaus Luis Marco Matthew Michael Miguel
        Mohammed Nathan Nicholas Oliver Omar Patrick Paul Pedro Peter Pierre Rahul Richard Robert
        Ronald Ryan Samuel Stefan Stephen Steven Thomas Timothy William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Юлия""".split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Евгений Иван Максим Михаил Николай Павел
        Сергей""".split(),
}

# Chinese honorifics, which follow the name.
HAN_HONORIFICS = "先生 女士 小姐 教授".split()

# Common characters in Chinese surnames, female given names and male given names.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐韩冯邓曹彭曾"
HAN_FEMALE_NAME_CHARS = "芳娜敏静丽艳娟霞秀玲婷雪梅慧莉燕萍红兰倩"
HAN_MALE_NAME_CHARS = "伟强磊军勇杰涛超刚辉鹏飞斌浩峰龙波凯俊健"

# Characters used for word boundaries. Chinese is excluded because it is written without spaces.
WORD_CHARS = r"0-9A-Za-zÀ-ԯ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_HEX_GROUP = f"(?::{_HEX}{{1,4}})"
_HAN_NAME = rf"[{HAN_SURNAMES}]\p{{IsHan}}{{0,2}}"
_HAN_HONORIFIC_LOOKAHEAD = f"(?={'|'.join(HAN_HONORIFICS)})"


@dataclass(frozen=True)
class EntityType:
    """A PII pattern: a ``lead`` prefix, a ``value`` and a ``tail`` suffix. Only the value is replaced.

    Values that differ only in ``separators``, or in case unless ``exact_case``, are the same entity.
    ``repair`` builds a well-formed surrogate from the real value and its scrambled form.
    """

    name: str
    value: str
    lead: str = ""
    tail: str = ""
    separators: str = ""
    exact_case: bool = False
    is_hex: bool = False
    is_valid: Callable[[Column], Column] | None = None
    repair: Callable[[Column, Column], Column] | None = None

    @property
    def whole(self) -> str:
        """Anchored regex for a full mention, capturing its prefix, value and suffix."""
        return f"^({self.lead})({self.value})({self.tail})$"


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a card number with a valid check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for an IBAN with valid check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _make_surrogate_card(real: Column, scrambled: Column) -> Column:
    payload = F.concat(F.substring(real, 1, 2), F.substr(scrambled, F.lit(4)))
    return F.concat(
        payload,
        ((10 - luhn_remainder(F.concat(payload, F.lit("0")))) % 10).cast("string"),
    )


def _make_surrogate_iban(real: Column, scrambled: Column) -> Column:
    country_code = F.substring(real, 1, 2)
    account = F.substr(scrambled, F.lit(5))
    check_digits = 98 - iban_remainder(F.concat(country_code, F.lit("00"), account))
    return F.concat(country_code, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _make_surrogate_ipv4(_: Column, scrambled: Column) -> Column:
    def to_valid_octet(digits: Column) -> Column:
        length = F.length(digits)
        number = digits.try_cast("int")
        octet = F.when(length == 2, 10 + number % 90).when(
            length == 3, 100 + number % 156
        )
        return F.coalesce(octet.cast("string"), digits)

    return F.array_join(F.transform(F.split(scrambled, r"\."), to_valid_octet), ".")


def _make_surrogate_phone(real: Column, scrambled: Column) -> Column:
    """Keep the real first digit: it identifies the line type, and not every digit is valid there."""
    return F.concat(F.substring(real, 1, 1), F.substr(scrambled, F.lit(2)))


# Value lengths are unbounded. Matching still takes linear time, because the text scanned by a
# failed attempt never contains another possible start of the same entity type.
_TEXT_KINDS = (
    EntityType(
        "secret",
        lead=r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
        r"""["']? ?[=:] ?["']?""",
        # To exclude ordinary words, an unquoted value after a colon must have a digit or be very long.
        value=r"""(?=(?<=["'=])|[^\s"'\d]{0,64}+[^\s"'])[!#-&(-+\--:<-~]{5,}[0-9A-Za-z=!]""",
        exact_case=True,
    ),
    EntityType("secret", lead="AKIA|ASIA", value="[0-9A-Z]{16}", exact_case=True),
    EntityType(
        "secret",
        lead="gh[pousr]_|sk-|xox[abp]-",
        value=r"[\w-]{19,}\w",
        exact_case=True,
    ),
    EntityType(
        "secret",
        lead="eyJ",
        value=r"(?:(?![_-]eyJ)[\w-]){8,}+\.[\w-]{8,}+\.[\w-]*\w",
        exact_case=True,
    ),
    EntityType(
        "secret",
        lead=r"-----BEGIN [A-Z ]*?PRIVATE KEY-----\s++(?:(?:Proc-Type|DEK-Info): [\w,-]++\s++)*+",
        value=r"[0-9A-Za-z+/\s]{31,}[0-9A-Za-z+/]",
        tail=r"[=\s]++-----END",
        separators=" \t\r\n",
        exact_case=True,
    ),
    EntityType(
        "email",
        lead="(?<![._%+-])",
        value=rf"[{WORD_CHARS}._%+-]++@[{WORD_CHARS}.-]*?",
        tail=rf"(?:(?<=[@.])(?:example|gmail|hotmail|outlook|yahoo)|(?<=[{WORD_CHARS}]))"
        rf"\.[A-Za-z]{{2,}}+(?![.-][{WORD_CHARS}])",
    ),
    EntityType(
        "iban",
        value=r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{0,2}\d)?",
        separators=" ",
        is_valid=lambda iban: iban_remainder(iban) == 1,
        repair=_make_surrogate_iban,
    ),
    EntityType("ipv6", value=f"{_HEX}{{1,4}}+{_HEX_GROUP}{{7}}", is_hex=True),
    # The compressed form requires an assigned prefix to avoid matching identifiers in source code.
    EntityType(
        "ipv6",
        value=rf"(?=[:A-Fa-f]{{0,38}}\d)(?:[23]{_HEX}|[Ff][CDEcde]){_HEX}{{2}}"
        f"{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}",
        is_hex=True,
    ),
    EntityType("mac", value=f"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}", is_hex=True),
)

_PHONE_OPTIONS = {"separators": " .-()", "repair": _make_surrogate_phone}
_NUMERIC_KINDS = (
    EntityType(
        "card",
        value=r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
        separators=" -",
        is_valid=lambda number: luhn_remainder(number) == 0,
        repair=_make_surrogate_card,
    ),
    EntityType(
        "ipv4", value=rf"{_OCTET}(?:\.{_OCTET}){{3}}", repair=_make_surrogate_ipv4
    ),
    EntityType("ssn", value=r"\d{3}-\d{2}-\d{4}"),
    EntityType(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+?1[ .-]?)?",
        **_PHONE_OPTIONS,
    ),
    EntityType(
        "phone",
        r"\(?\d{1,4}\)?(?:[ .-]?\d){6,10}",
        lead=r"\+(?:[17]|\d{2,3}?)[ .-]?",
        **_PHONE_OPTIONS,
    ),
    EntityType("phone", r"[3-9]\d{9}", lead="1", **_PHONE_OPTIONS),
)

GIVEN_NAME_KIND = EntityType(
    "given_name", "|".join(name for names in GIVEN_NAMES.values() for name in names)
)

# Fallback for any other word in a name. The suffix of a Russian family name indicates gender.
FAMILY_NAME_KIND = EntityType(
    "family_name", r"\p{Lu}.+?", tail="(?:ов|ев|ин)а?|ский|ская|"
)

# Listed in order of match precedence.
ENTITY_KINDS = (
    *_TEXT_KINDS,
    *_NUMERIC_KINDS,
    GIVEN_NAME_KIND,
    EntityType("han_name", _HAN_NAME),
    FAMILY_NAME_KIND,
)


def build_mention_pattern(text: Column, person_names: Column) -> Column:
    """Build a regex matching every PII mention in ``text``, including the words in ``person_names``."""
    has_han_honorific = F.greatest(
        *(F.contains(text, F.lit(honorific)) for honorific in HAN_HONORIFICS)
    )
    han_names = F.regexp_extract_all(
        text, F.lit(_HAN_NAME + _HAN_HONORIFIC_LOOKAHEAD), 0
    )
    han_names = F.sort_array(
        F.filter(F.array_distinct(han_names), lambda name: F.length(name) > 1),
        asc=False,
    )

    def build_alternation(kinds: tuple[EntityType, ...]) -> str:
        return "|".join(
            f"(?:{kind.lead})(?:{kind.value})(?:{kind.tail})" for kind in kinds
        )

    numeric_pattern = (
        rf"(?=[\d+(])(?<!\d[.-])(?:{build_alternation(_NUMERIC_KINDS)})(?![.-]\d)"
    )
    word_pattern = F.concat_ws(
        "|",
        F.lit(f"{build_alternation(_TEXT_KINDS)}|{numeric_pattern}"),
        F.sort_array(person_names, False),
    )
    return F.concat_ws(
        "|",
        F.concat(
            F.lit(f"(?<![{WORD_CHARS}])(?:"),
            word_pattern,
            F.lit(f")(?![{WORD_CHARS}])"),
        ),
        F.when(
            has_han_honorific,
            F.concat_ws("|", F.lit(_HAN_NAME + _HAN_HONORIFIC_LOOKAHEAD), han_names),
        ),
    )


def parsed(mention: Column) -> Column:
    """Parse a mention into ``form`` (its index in ``ENTITY_KINDS``), ``kind``, ``entity`` and its parts.

    ``entity`` is null if the value fails checksum validation.
    """

    def parse_as_kind(kind_index: int, kind: EntityType) -> Column:
        prefix, value, suffix = (
            F.regexp_extract(mention, kind.whole, group) for group in (1, 2, 3)
        )
        entity = F.translate(
            value if kind.exact_case else F.lower(value), kind.separators, ""
        )
        entity = F.when(kind.is_valid(entity), entity) if kind.is_valid else entity
        fields = {
            "form": F.lit(kind_index),
            "kind": F.lit(kind.name),
            "entity": entity,
            "lead": prefix,
            "value": value,
            "tail": suffix,
        }
        mention_struct = F.struct(
            *(column.alias(name) for name, column in fields.items())
        )
        return F.when(mention.rlike(kind.whole), mention_struct)

    return F.coalesce(
        *(
            parse_as_kind(kind_index, kind)
            for kind_index, kind in enumerate(ENTITY_KINDS)
        )
    )
