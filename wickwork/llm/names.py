"""Reference data for personal names, by script and gender."""

from __future__ import annotations

from typing import NamedTuple

FEMALE, MALE, ANY = "f", "m", "-"

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Ana Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Hannah Helen Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia
        Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """
        Alain Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward François Hans Henry Jacques James Javier
        John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel Nicolas Pablo Paul Pedro Peter
        Philippe Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that precede a name, by gender.
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Herr Herrn Monsieur Mr Señor Sr Господин господин Κύριος κύριος".split(),
    ANY: "Dr Mx Prof".split(),
}


class Phonology(NamedTuple):
    """Letters for generating pronounceable words, and given-name suffixes by gender."""

    consonants: str
    vowels: str
    endings: dict[str, str]


PHONOLOGY_BY_SCRIPT = {
    "LATIN": Phonology(
        "bcdfghjklmnprstvwz", "aeiou", {FEMALE: "a", MALE: "o", ANY: ""}
    ),
    "CYRILLIC": Phonology("бвгдзклмнпрстфх", "аеиоу", {FEMALE: "а", MALE: "", ANY: ""}),
    "GREEK": Phonology("βγδζθκλμνπρτφχ", "αεηιοω", {FEMALE: "α", MALE: "ος", ANY: ""}),
}

# Gendered suffixes of Russian and Greek surnames, which are preserved when the stem is replaced.
SURNAME_ENDING = "(?:[оеё]ва?|ина?|ский|ская|[οόηήαά]ς|ο[υύ]|[ηήαά])$"
