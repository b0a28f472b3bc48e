"""Reference data for personal names in the Latin, Cyrillic and Greek scripts."""

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"

# Common given names by script and gender, used both to detect names and as surrogates.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        alice amanda ana anna barbara camille carmen catherine chloé claire claudia elena elizabeth
        emily emma fatima hannah helen isabel jane jennifer jessica julia karen katrin laura linda
        lisa lucía margaret maria maría marie mary monika nancy nathalie olivia patricia petra priya
        sabine sarah sofia sophie susan ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        ahmed alejandro andreas andrew anthony antonio carlos charles christopher daniel david diego
        edward françois george hans henry jacques james javier john josé joseph juan jürgen klaus
        louis luis manuel matthew michael miguel mohammed nicolas pablo paul peter philippe pierre
        rahul richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): """
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия
    """.split(),
    (
        "CYRILLIC",
        MALE,
    ): """
        александр алексей андрей владимир дмитрий иван максим михаил николай павел сергей юрий
    """.split(),
    (
        "GREEK",
        FEMALE,
    ): "αγγελική βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία".split(),
    (
        "GREEK",
        MALE,
    ): "αντώνης βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}

# Honorifics, mapped to the entity kind assumed for a given name that follows them.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra г-жа госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys(
        "Mr Herr Herrn Monsieur Señor Sr г-н господин κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), FAMILY),
}

# Gendered family name suffixes, which are preserved in surrogates.
GENDERED_ENDINGS = (
    "ski ska ova eva ov ev ский ская ова ева ина ов ев ин ος ου ης ας".split()
)

# Consonants and vowels used to generate synthetic family names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstz", "aeiou"),
    "CYRILLIC": ("бгдзклмпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτ", "αειο"),
}


def script_of(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
