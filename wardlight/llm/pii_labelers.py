"""PII entity types, their candidate patterns, and the three labelers that vote on candidates.

A vote is 1 for PII, -1 for non-PII and 0 to abstain. The regex labeler validates the format, the
gazetteer labeler looks up the span's words in word lists, and the context labeler checks the
preceding words.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("regex", "gazetteer", "context")

# Lowercase gazetteers: common names in English, French, German and Spanish, and other words
# that indicate whether a span is PII.
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara bob carlos carmen charles daniel david elizabeth
    emily emma francisco hans isabel james jane javier jean jennifer jessica john jose joseph josé
    juan julia karen klaus laura linda lisa lucia luis manuel maria marie mary maría matthew michael
    michel mohammed monika nathalie olivia patricia paul peter petra philippe pierre richard robert
    sabine sarah sophie stefan susan thomas ursula wei william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard chen davis doe dubois dupont durand fernandez fischer garcia garcía
    gonzalez hernandez jackson johnson jones kim lopez martin martinez meyer miller moreau müller
    nguyen patel perez rodriguez sanchez schmidt schneider smith taylor thompson wagner wang weber
    williams wilson
"""
ORGANISATION_WORDS = """
    agency airport association bank center city college company corporation county foundation group
    hospital inc institute license ltd public school software street university
"""
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane ln place rd road square st street way"
)
EMAIL_DOMAIN_WORDS = (
    "aol com de edu es fr gmail gmx gov hotmail icloud mail net org outlook uk yahoo"
)
ROLE_ACCOUNTS = "abuse admin info noreply postmaster sales support webmaster"

# Prefixes of the major card networks, and common country calling codes.
CARD_PREFIXES = "4 34 35 36 37 51 52 53 54 55 62 65 6011"
CALLING_CODES = "+1 +7 +31 +33 +34 +39 +41 +44 +49 +52 +55 +61 +81 +86 +91"

# Context words that precede PII, and words that precede numeric false positives.
EMAIL_CUES = "contact correo courriel email mail mailto reach write"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
NEGATIVE_NUMBER_CUES = (
    "build invoice isbn order part release section serial sku tracking version"
)

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?\x20"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_SENTENCE_STARTERS = "Ask|Call|Contact|Dear|From|Hello|Hi|The|To"
_NUMBER_START = r"(?<![0-9-][0-9])"
_NUMBER_END = r"(?!-?[0-9])"
_NOT_DIGIT = "[^0-9]"


@dataclass(frozen=True)
class EntityType:
    """Detection settings for one PII entity type. All word lists are whitespace-separated.

    `check` returns whether a match is well-formed, or null if the format is inconclusive. With
    `is_rule`, a well-formed match is reported regardless of its model score. `clue` is a prefilter
    regex: only texts that match it are searched, so it must occur in every match.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    clue: str = "[0-9]"
    is_rule: bool = False
    words_for: str = ""
    prefixes_for: str = ""
    words_against: str = ""
    cues_for: str = ""
    cues_against: str = NEGATIVE_NUMBER_CUES

    def votes(self, value: Column, preceding_text: Column) -> Column:
        """Return the regex, gazetteer and context votes for a match, given its preceding text."""
        regex_vote = F.coalesce(2 * self.check(value).cast("int") - 1, F.lit(0))
        in_gazetteer = _contains_any(extract_words(value), self.words_for)
        if self.prefixes_for:
            in_gazetteer |= F.exists(
                _as_array(self.prefixes_for), lambda prefix: value.startswith(prefix)
            )
        gazetteer_vote = _vote(
            in_gazetteer, _contains_any(extract_words(value), self.words_against)
        )
        context_words = extract_words(preceding_text)
        context_vote = _vote(
            _contains_any(context_words, self.cues_for),
            _contains_any(context_words, self.cues_against),
        )
        return F.array(regex_vote, gazetteer_vote, context_vote)


def extract_words(text: Column) -> Column:
    """Extract lowercase words, where a word is a sequence of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _as_array(words: str) -> Column:
    return F.split(F.lit(" ".join(words.split())), " ")


def _contains_any(words: Column, vocabulary: str) -> Column:
    return (
        F.arrays_overlap(words, _as_array(vocabulary)) if vocabulary else F.lit(False)
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).otherwise(is_positive.cast("int"))


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(value, _NOT_DIGIT, "")).between(
        min_digits, max_digits
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, _NOT_DIGIT, "")), "").cast(
        "array<int>"
    )
    terms = F.transform(
        digits,
        lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(_has_digit_count_between(value, 14, 19), passes_luhn).otherwise(False)


def _make_format_validator(
    good: str = "(?!)", bad: str = "(?!)"
) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(bad), False).when(value.rlike(good), True)


# The first four patterns match the same text as their unoptimised forms. Possessive quantifiers and
# match-start guards keep Java's regex engine linear-time and its stack shallow on adversarial input.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        clue="@",
        is_rule=True,
        words_for=EMAIL_DOMAIN_WORDS,
        words_against=ROLE_ACCOUNTS,
        cues_for=EMAIL_CUES,
        cues_against="",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        is_rule=True,
        cues_for="address client host ip login server",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _is_card_number,
        is_rule=True,
        prefixes_for=CARD_PREFIXES,
        cues_for="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _has_digit_count_between(value, 10, 15),
        is_rule=True,
        prefixes_for=CALLING_CODES,
        cues_for=PHONE_CUES,
    ),
    EntityType(
        "local_phone",
        rf"(?:\([0-9]{{3}}\)\x20?|[0-9]{_NUMBER_START}[0-9]{{2}}[\x20.-])"
        rf"[0-9]{{3}}[\x20.-][0-9]{{4}}{_NUMBER_END}",
        _make_format_validator(good=r"^\(?[2-9]..(\)\x20?|[.-])[2-9]"),
        cues_for=PHONE_CUES,
    ),
    EntityType(
        "social_security",
        rf"[0-9]{_NUMBER_START}[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        _make_format_validator(good="", bad="^(000|666|9)|-00-|0000$"),
        cues_for="security social ssn",
    ),
    EntityType(
        "birth_date",
        rf"[0-9]{_NUMBER_START}(?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}"
        rf"|[0-9]?[./][0-9]{{1,2}}[./][0-9]{{4}}){_NUMBER_END}",
        _make_format_validator(bad="^(?!.*(19|20)[0-9]{2})"),
        cues_for="birth birthday born dob geboren nacimiento naissance",
        cues_against="created posted published released updated",
    ),
    EntityType(
        "street_address",
        rf"[0-9](?<![0-9.-][0-9])[0-9]{{0,4}}(?:\x20{_CAPITALISED}){{2,4}}",
        _make_format_validator(bad="^0"),
        words_for=STREET_WORDS,
        cues_for="address lives living resides ship",
    ),
    EntityType(
        "spelled_email",
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
        _make_format_validator(good=r"[^A-Za-z0-9-][A-Za-z]{2,6}$"),
        clue=r"at[\])]",
        words_for=EMAIL_DOMAIN_WORDS,
        words_against=ROLE_ACCOUNTS,
        cues_for=EMAIL_CUES,
        cues_against="",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_TITLE}{_CAPITALISED}(?:\x20{_CAPITALISED})?"
        rf"|(?!(?:{_SENTENCE_STARTERS})\x20){_CAPITALISED}(?:\x20(?!{_TITLE}){_CAPITALISED}){{1,2}})",
        _make_format_validator(
            good=f"^{_TITLE}", bad=r"(\p{Lu}\p{Ll}++)\x20\1(?!\p{L})"
        ),
        clue="",
        words_for=GIVEN_NAMES + FAMILY_NAMES,
        words_against=ORGANISATION_WORDS,
        cues_for="contact dear name named patient regards signed sincerely",
        cues_against="",
    ),
)
