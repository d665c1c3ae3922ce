"""Lexicons and Unicode script helpers for detecting personal names and generating surrogates."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"

# Honorifics, keyed by the type of given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Srta госпожа г-жа κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr господин г-н κύριος".split(),
    GIVEN: "Dr Prof Doctor Professor доктор".split(),
}
# Vowels and consonants used to generate names in each script.
LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιο", "βγδζθκλμνπρστφχ"),
}
# Typical suffixes by script and name type.
ENDINGS = {
    "LATIN": {FEMALE: "ina", MALE: "us", GIVEN: "en", FAMILY: "er"},
    "CYRILLIC": {FEMALE: "ина", MALE: "ий", GIVEN: "я", FAMILY: "ов"},
    "GREEK": {FEMALE: "ία", MALE: "ίας", GIVEN: "ι", FAMILY: "άτος"},
}
# Maps feminine family name suffixes to their masculine forms.
FEMININE_ENDINGS = {"ова": "ов", "ева": "ев", "ина": "ин", "ου": "ος"}


@dataclass(frozen=True)
class Lexicon:
    """Names used as surrogates. The given names are also used to detect people in text."""

    female: tuple[str, ...]
    male: tuple[str, ...]
    family: tuple[str, ...]


# Common names in English, French, German, Spanish, Russian and Greek.
COMMON_NAMES = Lexicon(
    female=tuple(
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Petra Sarah "
        "Sophie Susan Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Ελένη Κατερίνα "
        "Μαρία Σοφία".split()
    ),
    male=tuple(
        "Andreas Antonio Bob Carlos Daniel David François Hans Jacques James Javier John José Juan "
        "Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William "
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей Γιάννης Γιώργος Δημήτρης "
        "Νίκος".split()
    ),
    family=tuple(
        "Anderson Becker Bernard Davis Dubois Fernández Fischer García Hoffmann Johnson Jones "
        "Laurent López Miller Moreau Müller Sánchez Schmidt Smith Taylor Wagner Wilson Волков "
        "Иванов Кузнецов Лебедев Петров Попов Смирнов Βλάχος Γεωργόπουλος Παπαδόπουλος".split()
    ),
)


def get_script(letter: str) -> str:
    return unicodedata.name(letter, "UNKNOWN").split()[0]


def get_replacement_letters(letter: str) -> str:
    """Return candidate replacements for a letter from the same script.

    For scripts in ``LETTERS``, these are the lowercase vowels or consonants, matching the input.
    Other scripts use nearby code points in the same Unicode category.
    """
    script = get_script(letter)
    if script in LETTERS:
        vowels, consonants = LETTERS[script]
        return (
            vowels
            if unicodedata.normalize("NFD", letter.lower())[0] in vowels
            else consonants
        )
    block = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    script_and_category = script, unicodedata.category(letter)
    return "".join(
        c
        for c in block
        if (get_script(c), unicodedata.category(c)) == script_and_category
    )


def replace_suffix(name: str, suffix_map: dict[str, str]) -> str:
    for old, new in suffix_map.items():
        if name.endswith(old):
            return name.removesuffix(old) + new
    return name
