"""Personal data (PII) rules: detectors that propose spans and labelers that vote on them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from routecast.llm.expressions import bind_once

# Gazetteers. These need not be exhaustive, since no single labeler determines the result.
GIVEN_NAMES = """Ahmed Alice Andrea Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emma
    Fatima François Hans Isabel James Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura
    Linda Luis Maria Marie Mary María Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang Yuki"""
INSTITUTIONS = """Airport Avenue Bank Church College Company Corporation Foundation Hospital Hotel
    Inc Institute Ltd Museum Park Road School Street University"""
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace"
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo yandex"
)
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 7 20 27 31 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 90 91"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"

# Context words before a span that indicate a personal or a technical value.
PERSONAL_WORDS = (
    "customer dear dr her his ma mein meine mi mon mr mrs ms my patient their your"
)
TECHNICAL_WORDS = (
    "build checksum commit hash invoice isbn order release serial sku token version"
)

_EMAIL_CONTEXT_WORDS = "contact correo courriel e-mail email mail reach write"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


def alternation_pattern(words: str) -> str:
    """Build a regex matching any of the whitespace-separated ``words``, which are not escaped."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class Detector:
    """Proposes the leftmost, non-overlapping matches of ``pattern`` as spans of one ``kind``.

    Attributes:
        needs: a cheap prefilter regex; texts that do not match it are skipped.
        plausible: a regex that a match must satisfy before labelers vote on it.
        check: a checksum or range validation for a match.
        certain: whether matches that pass the check are reported regardless of the votes.
        layout: a regex for the conventional format of such values.
        listed: a regex for values that a gazetteer lists as personal.
        must_be_listed: whether the gazetteer votes against all unlisted values.
        impersonal: a regex for values that a gazetteer lists as non-personal.
        cues: context words that typically precede such a value.
    """

    kind: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    plausible: str = ""
    check: Callable[[Column], Column] | None = None
    certain: bool = False
    layout: str | None = None
    listed: str | None = None
    must_be_listed: bool = False
    impersonal: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
        checksum = F.aggregate(
            F.transform(reversed_digits, luhn_term),
            F.lit(0),
            lambda acc, term: acc + term,
        )
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), is_valid)


def _is_valid_iban(value: Column) -> Column:
    """Return whether the value passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


# Lookbehinds stop matches from starting mid-run, and possessive quantifiers prevent backtracking.
# The matches equal those of the plain forms, in linear time and without recursion on very long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CONTEXT_WORDS,
        needs="@",
        certain=True,
        layout=r"\.[A-Za-z]{2,12}$",
        listed=rf"(?i)@{alternation_pattern(MAIL_PROVIDERS)}\.",
        impersonal=rf"(?i)^{alternation_pattern(ROLE_MAILBOXES)}@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login visitor",
        check=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        certain=True,
        layout=r"^[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}$",
        impersonal=r"^(0|10|127|192\.168|255)\.",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card carte credit debit karte mastercard paid tarjeta visa",
        plausible=r"^(?:[0-9][ -]?){13,19}$",
        check=_is_card_number,
        certain=True,
        layout=r"^([0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$",
        listed=f"^{alternation_pattern(CARD_ISSUER_PREFIXES)}",
        must_be_listed=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CONTEXT_WORDS,
        check=lambda value: F.length(_extract_digits(value)).between(8, 15),
        certain=True,
        layout=r"^\+[0-9]{1,3}([ .-]\(?[0-9]{1,4}\)?){2,5}$",
        listed=rf"^\+{alternation_pattern(CALLING_CODES)}[ (-]",
    ),
    Detector(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        cues=_EMAIL_CONTEXT_WORDS,
        needs=r"[\[(]at[\])]",
        layout="[ .)\\]][A-Za-z]{2,12}$",
        listed=rf"(?i)\b{alternation_pattern(MAIL_PROVIDERS)}\b",
        impersonal=rf"(?i)^{alternation_pattern(ROLE_MAILBOXES)}\b",
    ),
    Detector(
        "phone",
        r"[+(0-9](?<!\w.)[ ().0-9/-]{7,24}[0-9]",
        cues=_PHONE_CONTEXT_WORDS,
        plausible=r"^(?=.*[ /-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){9,11}$",
        layout=r"^(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$|^0[1-9][0-9]{0,3}[ /][0-9 ]{6,}$",
        impersonal=r"^\(?0?8(00|77|88)",
    ),
    Detector(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="id insurance security social ssn taxpayer",
        check=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Detector(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="account compte cuenta iban konto transfer",
        check=_is_valid_iban,
        listed=f"^{alternation_pattern(IBAN_COUNTRIES)}",
        must_be_listed=True,
    ),
    Detector(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}{1,20}+){2,4}",
        cues="address deliver live lives moved resides ship",
        listed=rf" {alternation_pattern(STREET_TYPES)}\b",
        must_be_listed=True,
    ),
    Detector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{1,20}+(?<!\bDear|\bDr|\bMrs?|\bMs) \p{Lu}\p{Ll}{1,30}+",
        cues="called dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        needs="",
        listed=f"^{alternation_pattern(GIVEN_NAMES)} ",
        must_be_listed=True,
        impersonal=f" {alternation_pattern(INSTITUTIONS)}$",
    ),
)

KINDS = list(dict.fromkeys(detector.kind for detector in DETECTORS))


def _regex_vote(
    text: Column, pattern: str | None, match_vote: int, no_match_vote: int = 0
) -> Column:
    return (
        F.when(text.rlike(pattern), match_vote).otherwise(no_match_vote)
        if pattern
        else F.lit(0)
    )


def _preceding_context_pattern(words: str) -> str:
    """Build a regex for context that ends with one of ``words`` and at most two more words."""
    return rf"(?iU)\b{alternation_pattern(words)}\b(\W+\w+){{0,2}}\W*$"


def _validation_vote(detector: Detector, match: Column) -> Column:
    return (
        F.when(detector.check(match.value), 1).otherwise(-1)
        if detector.check
        else F.lit(0)
    )


def _word_boundary_vote(_: Detector, match: Column) -> Column:
    adjacent_chars = F.concat(
        F.right(match.before, F.lit(1)), F.left(match.after, F.lit(1))
    )
    return _regex_vote(adjacent_chars, r"\w", -1)


# Labeling functions: each votes 1 for a proposed span, -1 against it, or 0 to abstain.
LABELERS: dict[str, Callable[[Detector, Column], Column]] = {
    "regex_check": _validation_vote,
    "regex_layout": lambda d, m: _regex_vote(m.value, d.layout, 1),
    "regex_placeholder": lambda _, m: _regex_vote(
        _extract_digits(m.value), r"(.)\1{6}|^0?1234567", -1
    ),
    "gazetteer_listed": lambda d, m: _regex_vote(
        m.value, d.listed, 1, -d.must_be_listed
    ),
    "gazetteer_impersonal": lambda d, m: _regex_vote(m.value, d.impersonal, -1),
    "context_cue": lambda d, m: _regex_vote(
        m.before, _preceding_context_pattern(d.cues), 1
    ),
    "context_personal": lambda _, m: _regex_vote(
        m.before, _preceding_context_pattern(PERSONAL_WORDS), 1
    ),
    "context_technical": lambda _, m: _regex_vote(
        m.before, _preceding_context_pattern(TECHNICAL_WORDS), -1
    ),
    "context_glued": _word_boundary_vote,
}

# Features used by the span classifier in addition to the kind and the votes.
SHAPE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "long": lambda m: F.length(m.value) > 20,
    "grouped": lambda m: m.value.rlike("[ -]"),
    "after_colon": lambda m: m.before.rlike(": ?$"),
    "opens_sentence": lambda m: m.before.rlike(r"(^|[.!?]\s+|\n)\z"),
}
