"""Pure-Python reference licence scanner that normalises line by line and searches for each licence text in turn."""

from __future__ import annotations

import re
from hashlib import sha256

from starcast.llm.licenses import LONG_TEXT_CHARS, SPELLINGS

_NON_NAME_WORDS = "also and disclaimer for holder in interest is law licence license line notice of on or owner".split()
_NON_NAME_WORDS += ["permission", "statement"]
_LICENSE_TERMS_PATTERN = r"\b(permission|redistribution|(licen[cs]ed|released|distributed) under|this|everyone|spdx)\b"


def _strip_copyright_prefix(line):
    """Return the text after the line's leading copyright statement, or None if there is no such statement."""
    marker = re.match(
        r"[\W_]*?(copyright:? *(\(c\)|©|[0-9]{4}|[<\[{])|(\(c\)|©) *([0-9]{4}|copyright))",
        line,
    )
    if not marker and (marker := re.match(r"[\W_]*copyright (?=(\w*))", line)):
        marker = (
            None
            if {marker[1], marker[1].removesuffix("s")} & set(_NON_NAME_WORDS)
            else marker
        )
    if not marker:
        return None
    remainder = line[marker.end() :]
    end = (
        terms_match.start()
        if (terms_match := re.search(_LICENSE_TERMS_PATTERN, remainder))
        else len(remainder)
    )
    if end > 160:
        end = remainder.find(".", 0, 161)
    return remainder[end:] if end >= 0 else None


def _normalise_lines(text):
    lines, follows_copyright = [], False
    for line in (text or "").lower().split("\n"):
        if follows_copyright and (
            reserved_match := re.match(r"[\W_]*all rights reserved", line)
        ):
            lines[-1], follows_copyright = line[reserved_match.end() :], False
            continue
        remainder = _strip_copyright_prefix(line)
        lines.append(
            re.sub(r"^[\W_]*?([0-9]{1,2}|[a-h])[.)][ \t]", "", line)
            if remainder is None
            else remainder
        )
        follows_copyright = remainder == ""
    return [
        " ".join(re.findall(r"[^\W_]+", line.replace("&", " and "))) for line in lines
    ]


def _normalise_spelling(words):
    words = " " + " ".join(words.split())
    for variant, standard in SPELLINGS.items():
        words = words.replace(f" {variant}", f" {standard}")
    return words[1:]


def canonicalise(text):
    return _normalise_spelling(" ".join(_normalise_lines(text)))


def scan(text, templates):
    """Match text against (licence id, template) pairs and return (digest, is full match, matched licence ids)."""
    lines = _normalise_lines(text)
    canonical = canonicalise(text)
    segments = set(map(_normalise_spelling, lines + "\n".join(lines).split("\n\n")))
    full_matches = {name for name, template in templates if template == canonical}
    partial_matches = {
        name
        for name, template in templates
        if template in (canonical if len(template) >= LONG_TEXT_CHARS else segments)
    }
    return (
        sha256(canonical.encode()).hexdigest(),
        bool(full_matches),
        sorted(full_matches or partial_matches),
    )
