"""Keyed surrogate values that preserve an entity's kind, gender, script and format.

An entity is identified by an HMAC digest of its canonical value and by its format mask (``mould``),
in which each letter and digit is replaced by its character class. These are enough to derive an
unbounded sequence of candidate surrogates, so collisions can be resolved without ever storing the
original value.
"""

from __future__ import annotations

import hmac
import string
from random import Random
from typing import NamedTuple

from meterline.llm import names
from meterline.llm.names import FAMILY, FEMALE, GIVEN, MALE, Lexicon

_NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)
_NUMBER_KINDS = ("phone", "card", "ssn", "iban")
_HEX_KINDS = ("hex_secret", "ipv6", "mac")
# Preserve the prefix that identifies the card network, IBAN country or IPv6 address range.
_PRESERVED_PREFIX_LENGTHS = {"card": 1, "iban": 2, "ipv6": 1}
# Sample names from the lexicon for this many attempts, then fall back to synthetic names.
_LEXICON_ATTEMPTS = 3
# After this many collisions, treat the format as exhausted and generate longer surrogates.
_FORMAT_ATTEMPTS = 63


class Entity(NamedTuple):
    kind: str
    mould: str
    digest: bytes


class SurrogateGenerator:
    def __init__(self, key: str | bytes, lexicon: Lexicon):
        if not key:
            raise ValueError("surrogates need a secret key")
        self._key = key.encode() if isinstance(key, str) else key
        self._pools: dict[tuple[str, str], list[str]] = {}
        names_by_kind = {
            FEMALE: lexicon.female,
            MALE: lexicon.male,
            FAMILY: lexicon.family,
        }
        for kind, pool in names_by_kind.items():
            for name in pool:
                self._pools.setdefault((kind, names.get_script(name[0])), []).append(
                    name.lower()
                )

    def entity(self, kind: str, mention: str) -> Entity:
        """Resolve a mention to an entity, normalising case and separators according to its kind."""
        value = _canonicalise(kind, mention)
        prefix_len = _PRESERVED_PREFIX_LENGTHS.get(kind, 0)
        mask = value[:prefix_len] + "".join(
            _get_replacement_alphabet(kind, char)[0] for char in value[prefix_len:]
        )
        return Entity(kind, mask, self.digest(value))

    def digest(self, value: str) -> bytes:
        return hmac.digest(self._key, b"value:" + value.encode(), "sha256")[:16]

    def candidate(self, entity: Entity, attempt: int) -> str:
        """Generate the entity's candidate surrogate for the given attempt, in canonical form."""
        kind, mask, digest = entity
        rng = Random(
            hmac.digest(
                self._key, f"draw:{kind}:{attempt}:".encode() + digest, "sha256"
            )
        )
        extra_len = max(0, (attempt - _FORMAT_ATTEMPTS) // 8 + 1)
        if kind in _NAME_KINDS and (name := self._name(kind, mask[0], attempt, rng)):
            return name
        if kind == "ipv4" and extra_len <= 8:
            return _generate_ipv4_address(mask, not extra_len, rng)
        prefix_len = _PRESERVED_PREFIX_LENGTHS.get(kind, 0)
        last_alnum = max(i for i, char in enumerate(mask) if char.isalnum())
        template = (
            mask[prefix_len:last_alnum]
            + mask[last_alnum] * extra_len
            + mask[last_alnum:]
        )
        value = mask[:prefix_len] + "".join(
            rng.choice(_get_replacement_alphabet(kind, char)) for char in template
        )
        return _fix_validation_digits(kind, value, rng)

    def surrogate(self, entity: Entity, attempt: int, mention: str) -> str:
        """Return the candidate formatted to match the mention's case, separators and inflection."""
        value = self.candidate(entity, attempt)
        if entity.kind in ("secret", "ipv4"):
            return value
        if entity.kind in _NAME_KINDS:
            if _canonicalise(entity.kind, mention) != mention.lower():
                feminine_suffixes = {
                    male: female for female, male in names.FEMININE_ENDINGS.items()
                }
                value = names.replace_suffix(value, feminine_suffixes)
            return value.upper() if mention.isupper() else value.capitalize()
        replacements = [char for char in value if char.isalnum()]
        positions = [i for i, char in enumerate(mention) if char.isalnum()]
        replacements[len(positions) - 1 :] = [
            "".join(replacements[len(positions) - 1 :])
        ]
        output_chars = list(mention)
        all_upper = mention.isupper()
        for i, char in zip(positions, replacements):
            output_chars[i] = (
                char.upper() if all_upper or mention[i].isupper() else char
            )
        return "".join(output_chars)

    def _name(self, kind: str, letter: str, attempt: int, rng: Random) -> str | None:
        script = names.get_script(letter)
        if attempt < _LEXICON_ATTEMPTS and (kind, script) in self._pools:
            return rng.choice(self._pools[kind, script])
        if script not in names.LETTERS:
            return None
        vowels, consonants = names.LETTERS[script]
        stem_alphabets = [consonants, vowels] * max(1, attempt.bit_length() - 1) + [
            consonants
        ]
        return "".join(map(rng.choice, stem_alphabets)) + names.ENDINGS[script][kind]


def _canonicalise(kind: str, mention: str) -> str:
    if kind == "secret":
        return mention
    if kind in _NAME_KINDS:
        return names.replace_suffix(
            mention.lower(), names.FEMININE_ENDINGS if kind == FAMILY else {}
        )
    chars = filter(str.isalnum, mention) if kind in _NUMBER_KINDS else mention
    return "".join(char.lower()[0] for char in chars)


def _get_replacement_alphabet(kind: str, char: str) -> str:
    """Return the valid replacements for ``char``. The first represents them in a format mask."""
    if not char.isalnum():
        return char
    if kind in _HEX_KINDS:
        return "0123456789abcdef"
    if not char.isalpha():
        return string.digits
    if kind in ("secret", "iban"):
        return string.ascii_uppercase if char.isupper() else string.ascii_lowercase
    return names.get_replacement_letters(char)


def _generate_ipv4_address(mask: str, preserve_widths: bool, rng: Random) -> str:
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    ranges = [
        ranges_by_width[len(part)] if preserve_widths else range(256)
        for part in mask.split(".")
    ]
    return ".".join(str(rng.choice(octets)) for octets in ranges)


def _fix_validation_digits(kind: str, value: str, rng: Random) -> str:
    """Return the value with correct check digits or a valid leading digit, depending on kind."""
    if kind == "card":
        luhn_terms = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(value[:-1]))
        )
        return value[:-1] + str(-sum(n // 10 + n % 10 for n in luhn_terms) % 10)
    if kind == "iban":
        number = int("".join(str(int(c, 36)) for c in f"{value[4:]}{value[:2]}00"))
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    if kind in ("phone", "ssn", "address"):
        return rng.choice("2345678") + value[1:]
    return value
