"""Extract values from HTML, including HTML embedded in scripts, and convert them to plain text."""

import json
import re
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.binding import bind

# The site's markup: tags, emoticon labels, and the character it substitutes for "<".
TAG_PATTERN = r"<[^>]+>"
EMOTICON_LABEL_PATTERN = r'alt="([^"]*)"'
POINTER = "☞"

# Escape sequences for line breaks and tabs in script-embedded markup.
SCRIPT_LINE_BREAK = r"\r\n"
SCRIPT_TAB = r"\t"

_NAMED_ENTITIES = {f"&{name};": chr(code) for name, code in name2codepoint.items()} | {
    "&apos;": "'"
}
_PLACEHOLDERS = {
    "{value}": "(.*?)",
    "{text}": "([^<]*)",
    "{digits}": "([0-9]*)",
    "{skip}": ".*?",
    "{attributes}": "[^>]*",
}


def script_pattern(template: str) -> str:
    """Build a regex that matches the script-embedded form of a plain HTML template.

    Quotes and slashes are backslash-escaped in scripts. In the template, ``{value}`` is a
    non-greedy capture, ``{text}`` captures up to the next tag and ``{digits}`` captures digits.
    ``{skip}`` skips text non-greedily and ``{attributes}`` skips the rest of a tag.
    """
    tokens = re.split(r"(\{\w+\})", re.sub(r'(["/])', r"\\\1", template))
    return "(?s)" + "".join(
        _PLACEHOLDERS.get(token) or re.escape(token) for token in tokens
    )


def extract_all_matches(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the given capture group from every match, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return the first match's capture group, which may be empty, or null if there is no match."""
    return F.get(extract_all_matches(text, pattern), 0)


def join_with_commas(values: Column) -> Column:
    """Serialise an array as a comma-separated string for storage; null if the array is empty."""
    return bind(
        values, lambda arr: F.when(F.array_size(arr) > 0, F.array_join(arr, ","))
    )


def replace_literal(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(text, F.lit(old), F.lit(new))


def without(text: Column, *substrings: str) -> Column:
    """Remove each literal substring, in the order given."""
    for substring in substrings:
        text = replace_literal(text, substring, "")
    return text


def unescape_slashes(text: Column) -> Column:
    """Unescape the backslash-escaped forward slashes used in scripts."""
    return replace_literal(text, r"\/", "/")


def html_to_text(html: Column) -> Column:
    """Strip the tags from a post or comment and prepend its emoticon labels.

    Spans that open with ``POINTER`` are stripped like tags. Entities and whitespace are preserved.
    """
    labels = F.array_join(extract_all_matches(html, EMOTICON_LABEL_PATTERN), "")
    stripped = F.regexp_replace(html, TAG_PATTERN, "")
    return F.concat(
        labels,
        F.regexp_replace(replace_literal(stripped, POINTER, "<"), TAG_PATTERN, ""),
    )


def decode_unicode_escapes(text: Column) -> Column:
    r"""Decode ``\uXXXX`` escapes, combining surrogate pairs. Other backslashes are preserved."""
    escaped = F.regexp_replace(text, r'("|\\(?!u\p{XDigit}{4}))', r"\\$1")
    decoded = F.get_json_object(F.concat(F.lit('["'), escaped, F.lit('"]')), "$[0]")
    return F.when(text.contains(r"\u"), decoded).otherwise(text)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities exactly once, leaving unknown entities unchanged."""

    def decode_tokens(encoded: Column) -> Column:
        tokens = extract_all_matches(encoded, r"(&#?\w+;|[^&]+|&)")
        decoded = F.array_join(F.transform(tokens, _decode_entity), "")
        return F.when(encoded.contains("&"), decoded).otherwise(encoded)

    # Nearly all entities in embedded JSON are quotes, and decoding those cannot form a new entity.
    return bind(replace_literal(text, "&quot;", '"'), decode_tokens)


def _decode_entity(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string, string>")
    code = F.coalesce(
        extract_first_match(piece, r"\A&#0*([0-9]{1,7});"),
        F.conv(extract_first_match(piece, r"\A&#[xX]0*(\p{XDigit}{1,6});"), 16, 10),
    ).cast("int")
    decoded = F.coalesce(
        bind(code, _decode_code_point), F.try_element_at(entity_map, piece), piece
    )
    return F.when(piece.startswith("&"), decoded).otherwise(piece)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(is_valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
