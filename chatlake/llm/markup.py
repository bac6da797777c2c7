"""Tokenize HTML into tags and text in linear time, tolerating malformed markup."""

import re
from collections.abc import Iterator
from html import unescape

# Block-level HTML elements and form controls.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
              (.*?)(?:</\1\s*+>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits. Like any value beyond Unicode, they are invalid characters.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


def tokenize_html(html: str) -> Iterator[tuple[str | None, str | None, str]]:
    """Iterate over each tag's name (prefixed with ``/`` for closing tags), attributes and following raw text.

    The name is None for the start of the page, comments, declarations and entire invisible elements such as scripts.
    """
    parts = _MARKUP.split(html)
    return zip(
        [None, *[name and name.lower() for name in parts[3::5]]],
        [None, *parts[4::5]],
        parts[::5],
    )


def extract_title(html: str) -> str | None:
    """Return the text of the page's first ``title`` element, or None if there is none."""
    titles = (
        match[2]
        for match in _MARKUP.finditer(html)
        if match[1] and match[1].lower() == "title"
    )
    return next(map(clean_text, titles), None)


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return a tag's attribute values keyed by lowercase name, keeping the first value of a duplicate attribute."""
    return {
        name.lower(): _decode_char_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }


def clean_text(raw: str) -> str:
    """Decode character references, collapse whitespace into single spaces, and trim."""
    return " ".join(_decode_char_references(raw).split())


def _decode_char_references(raw: str) -> str:
    return unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", raw)) if "&" in raw else raw
