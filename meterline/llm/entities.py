"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from meterline.llm.names import FAMILY, FEMALE, GIVEN, MALE, TITLES, Lexicon


class Mention(NamedTuple):
    start: int
    end: int
    kind: str


class _Rule(NamedTuple):
    """A detection rule for one kind of entity.

    ``cue`` is a cheap regex prefilter applied to the whole text. The ``value`` group of
    ``pattern`` captures the part to replace.
    """

    kind: str
    cue: str
    pattern: str


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NAME = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{Ll}\p{M}]{0,30}(?:-?\p{Lu}[\p{Ll}\p{M}]{1,30})?"
)
_STREET = r" (?:Street|Road|Avenue|Lane|Drive|Boulevard|St|Rd|Ave|Blvd)"
# Particles that may precede a family name. They are not identifying, so they are not replaced.
_PARTICLES = r"(?:(?:da|de|del|den|der|di|du|la|van|von) ){0,2}"
_SECRET_NAME = (
    r"(?i:key|secret|token|password|passwd|pwd)[\"']?[ \t]{0,8}[:=][ \t]{0,8}"
)
_SECRET_PREFIX = (
    r"(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|sk-|Bearer )"
)

# Rules for structured entities, in priority order: when matches overlap, the earlier rule wins.
_RULES = (
    _Rule(
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]++)-----END",
    ),
    _Rule("secret", "://[^ /]*@", r"://[^\s:/@]{0,64}:(?P<value>[^\s/@\0]{1,256}+)@"),
    _Rule(
        "email",
        "@",
        r"(?<![\w.+-])[.+-]*+(?P<value>\w[\w.%+-]{0,127}@(?:[\w-]{1,63}\.){1,8})\p{L}{2,24}",
    ),
    _Rule(
        "hex_secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME}[\"']?(?P<value>[0-9A-Fa-f]{{16,}}+)(?![\w+/-])",
    ),
    _Rule(
        "secret",
        f"{_SECRET_NAME}|{_SECRET_PREFIX}",
        rf"\b{_SECRET_PREFIX}(?P<value>[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]{{8,}})*)"
        rf"|{_SECRET_NAME}(?![\"']?{_SECRET_PREFIX}[\w-]{{16}})(?:"
        r"[\"'](?P<value>(?=[^\s\"']*?\w)[^\s\"'\0]{8,}+)[\"']"
        r"|(?P<value>(?=[\w+/-]*?[0-9])[\w+/-]{8,}))",
    ),
    _Rule(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?))\b",
    ),
    _Rule(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![\w+])(?<![0-9]\.)(?P<value>[0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
        r"|3[0-9]{3}([ -]?)[0-9]{6}\3[0-9]{4,5})(?!\w)",
    ),
    _Rule(
        "ssn",
        "-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)",
    ),
    _Rule(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?<!\w)(?<![0-9]\.)(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])",
    ),
    _Rule(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        rf"(?<![\w:])(?P<value>[23Ff][0-9A-Fa-f]{{3}}(?:(?::{_HEXTET}){{7}}"
        rf"|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}))(?!:?\w)",
    ),
    _Rule(
        "mac",
        ":[0-9A-Fa-f]{2}:[0-9A-Fa-f]{2}:",
        r"(?<![\w:])(?P<value>(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2})(?!:?\w)",
    ),
    # The value excludes the country code or trunk prefix, so all formats map to the same entity.
    _Rule(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}|\+[0-9]|0[0-9]+[ /-][0-9]{2}",
        r"(?<![\w+])(?:"
        r"(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
        r"|\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?(?:\(0\) ?)?"
        r"(?P<value>(?:\([0-9]{1,4}\)|[0-9])(?:[ .-]?[0-9]){6,11})"
        r"|(?<![0-9][ .,/-])0"
        r"(?P<value>[1-9](?:[0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|(?: [0-9]{2}){4}))"
        r")(?!\w)",
    ),
    _Rule(
        "address",
        "[0-9] [^ 0-9a-z]",
        rf"\b(?P<value>[0-9]{{1,5}}(?: {_NAME}){{1,3}}){_STREET}\b",
    ),
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}})\b")


class Detector:
    """Detects structured entities by regex, and person names by a title or a known given name."""

    def __init__(self, lexicon: Lexicon):
        self._patterns = [regex.compile(rule.pattern) for rule in _RULES]
        self._given = dict.fromkeys(lexicon.female, FEMALE) | dict.fromkeys(
            lexicon.male, MALE
        )
        self._titles = {
            title: kind for kind, titles in TITLES.items() for title in titles
        }
        titles = "|".join(map(regex.escape, self._titles))
        self._person_cue = "|".join(
            [rf"(?:{titles})\.? ", *map(regex.escape, self._given)]
        )
        self._person = regex.compile(
            rf"\b(?:(?P<title>{titles})\.? (?:(?:{titles})\.? )?(?:(?P<given>{_NAME}) ){{0,2}}"
            r"|(?:(?P<given>\L<given>) ){1,3})"
            rf"(?:\p{{Lu}}\. )?{_PARTICLES}(?P<family>{_NAME})\b",
            given=list(self._given) or ["\0"],
        )

    def find(
        self, texts: pa.LargeStringArray
    ) -> Iterator[tuple[int, str, list[Mention]]]:
        """Yield the index, text and sorted mentions of each text with at least one mention."""
        prefilters = [*(rule.cue for rule in _RULES), self._person_cue]
        candidate_idx = np.flatnonzero(
            pc.match_substring_regex(texts, "|".join(prefilters))
        )
        texts = texts.take(candidate_idx)
        hits = zip(
            *(pc.match_substring_regex(texts, p).to_pylist() for p in prefilters)
        )
        for index, text, (*rule_hits, name_hit) in zip(
            candidate_idx.tolist(), texts.to_pylist(), hits
        ):
            mentions, masked = [], text
            for rule, pattern, is_candidate in zip(_RULES, self._patterns, rule_hits):
                if is_candidate:
                    masked = _collect_and_mask_matches(
                        masked, pattern, rule.kind, mentions
                    )
            if name_hit:
                mentions += self._people(masked)
            if mentions:
                yield index, text, sorted(mentions)

    def _people(self, text: str) -> list[Mention]:
        """Find the parts of full or titled names, plus other occurrences of those words."""
        mentions, kind_by_name = {}, {}
        for match in self._person.finditer(text):
            title_kind = self._titles.get(match["title"], GIVEN)
            given_kinds = [
                self._given.get(name, title_kind) for name in match.captures("given")
            ]
            spans = [*match.spans("given"), match.span("family")]
            for (start, end), inferred_kind in zip(spans, [*given_kinds, FAMILY]):
                kind = kind_by_name.setdefault(text[start:end].lower(), inferred_kind)
                mentions[start] = Mention(start, end, kind)
        if kind_by_name:
            # Skip standalone occurrences of names the text also uses as ordinary lowercase words.
            unambiguous = kind_by_name.keys() - set(text.split())
            for match in _CAPITALISED.finditer(text):
                if (word := match[0].lower()) in unambiguous:
                    mentions.setdefault(
                        match.start(), Mention(*match.span(), kind_by_name[word])
                    )
        return list(mentions.values())


def _collect_and_mask_matches(
    text: str, pattern: regex.Pattern, kind: str, mentions: list[Mention]
) -> str:
    """Append matches to ``mentions`` and return the text with them masked by NUL characters."""

    def record_and_mask(match: regex.Match) -> str:
        if any(map(str.isalnum, match["value"])):
            mentions.append(Mention(*match.span("value"), kind))
        return "\0" * len(match[0])

    return pattern.sub(record_and_mask, text)
