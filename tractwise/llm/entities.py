"""Regex patterns and Spark expressions for detecting PII and secrets in text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia "
        "Priya Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Henry James Javier "
        "John José Joseph Juan Jürgen Klaus Luis Matthew Michael Mohammed Paul Peter Pierre Rahul "
        "Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
# Surname suffixes that indicate gender. They are preserved when a name is replaced.
SURNAME_ENDINGS = "ова ева ина ов ев ин ская ский ου ος ης ski ska ová dóttir".split()
# Particles that precede a surname. Like initials, they are preserved.
PARTICLES = "bin da de del della den der di du la le van von".split()
# Country codes, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT LU",
    21: "CH",
    22: "DE GB IE",
    24: "CZ ES RO SE",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_SURNAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? )"
_PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)}) )"
_NAME_PART = rf"(?:\p{{Lu}}\. ){{0,3}}{_PARTICLE}{{0,2}}{_SURNAME}"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_PARTICLE}{{0,2}}\p{{Lu}}){_START}"
    rf"(?:{_TITLE}{{1,3}}+|(?=(?:{_GIVEN}) ))"
    rf"((?:(?:{_GIVEN}) ){{0,3}}{_NAME_PART}(?: (?!{_TITLE}){_NAME_PART})?){_END}"
)
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_HEXTET = r"(?::\p{XDigit}{1,4})"
# Global, unique local and link-local addresses, in full or zero-compressed form.
_IPV6 = (
    rf"(?i:[23]\p{{XDigit}}|f[cde])\p{{XDigit}}{{2}}"
    rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|xox[abp]-)"
_ASSIGNMENT = (
    r"""(?i:passw(?:or)?d|secret|token|api[_-]?key)["']? {0,3}"""
    r"""(?:= {0,3}["']?|: {0,3}(?:["']|(?=\S{0,99}\d)))"""
)


class EntityPattern(NamedTuple):
    """A regex for one entity format. ``core`` matches the identifying value; the rest is formatting."""

    kind: str
    before: str
    core: str
    after: str = ""


# If two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){0,8}",
        r"\.\p{L}{2,24}",
    ),
    EntityPattern(
        "secret", rf"{_ASSIGNMENT}{_KEY_PREFIX}?", r"""[^\s"',;]{5,}[A-Za-z0-9]"""
    ),
    EntityPattern("secret", _KEY_PREFIX, r"[A-Za-z0-9_-]{16,}"),
    EntityPattern("bank_account", r"(?=[A-Z]{2}\d)", _IBAN),
    EntityPattern("ipv6_address", "", _IPV6),
    EntityPattern("mac_address", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern(
        "card", r"(?<!\d\.)", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "ip_address", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"
    ),
    EntityPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", r"\+(?:\d{1,3}[ .-]|\d)", r"(?:\(?\d\)?[ .-]?){6,12}\d"),
)
_NAME_PATTERNS = (
    EntityPattern("given_name", "", _GIVEN),
    EntityPattern("surname", "", ".{2,}?", f"(?:{'|'.join(SURNAME_ENDINGS)})?"),
)


def extract_person_names(text: Column) -> Column:
    """Extract the distinct given names and surnames in a text, joined by ``|``.

    A person is detected as one or two capitalized words that follow titles or known given names.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    name_parts = F.filter(
        F.split(full_names, " "), lambda word: word.rlike(r"^\p{Lu}[^.]")
    )
    return F.array_join(F.sort_array(F.array_distinct(name_parts), asc=False), "|")


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching all ``ENTITY_PATTERNS`` and any of ``names``, even on their own."""
    entity_regex = "|".join(
        f"{pattern.before}(?:{pattern.core}){pattern.after}"
        for pattern in ENTITY_PATTERNS
    )
    names_regex = F.when(
        names != "", F.concat(F.lit(r"|(?=\p{Lu})(?:"), names, F.lit(")"))
    )
    return F.concat_ws(
        "", F.lit(f"{_START}(?:{entity_regex}"), names_regex, F.lit(f"){_END}")
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``before``, ``core`` and ``after``."""
    cases = []
    for pattern in (*ENTITY_PATTERNS, *_NAME_PATTERNS):
        anchored_regex = rf"^({pattern.before})({pattern.core})({pattern.after})\z"
        parts = (
            F.regexp_extract(mention, anchored_regex, i).alias(EntityPattern._fields[i])
            for i in (1, 2, 3)
        )
        cases.append(
            F.when(
                mention.rlike(anchored_regex),
                F.struct(F.lit(pattern.kind).alias("kind"), *parts),
            )
        )
    return F.coalesce(*cases)
