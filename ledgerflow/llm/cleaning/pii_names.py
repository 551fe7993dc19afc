"""Word lists for detecting person names and generating surrogate names."""

from __future__ import annotations

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Helga Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika
        Nathalie Olga Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Alexander Andrew Antonio Carlos Charles Christopher Daniel David Francisco François George
        Hans Ivan Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew
        Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Наталья Ольга
        Светлана Татьяна Юлия
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил
        Николай Павел Пётр Сергей
    """.split(),
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()

# Gendered suffixes of surnames and patronymics, plus the final vowel of many female names.
GENDERED_ENDINGS = """
    ов ова ев ева ёв ёва ин ина ский ская цкий цкая ович овна евич евна а я
    ov ova ev eva ski sky ska skaya a
""".split()

# Alphabets used to generate surrogates.
LATIN_VOWELS = "aeiou"
LATIN_CONSONANTS = "bcdfghjklmnprstvwz"
CYRILLIC_VOWELS = "аеиоу"
CYRILLIC_CONSONANTS = "бвгджзклмнпрстфхчш"
