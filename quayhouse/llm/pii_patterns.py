"""PII detection rules: regexes that generate candidate spans, and the labelers that vote on them.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start of a run, so
long runs of digits or letters take linear time and cannot overflow the stack. Conditions are SQL expressions over a
span's `kind` and `value` and the text `before` and `after` it.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Recognizer:
    """Generates candidates from the leftmost matches of `pattern` in texts that pass the cheaper `only_if` prefilter.

    If `certain` is set, a match that passes the validator for its kind is PII regardless of the labelers' votes.
    """

    kind: str
    pattern: str
    only_if: str = "has_digit"
    certain: bool = False


def _regex_any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names and surnames in English, German, French and Spanish, street suffixes, words that
# indicate a non-person entity, and well-known access key prefixes.
GIVEN_NAMES = _regex_any_of(
    "Alice Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily "
    "Emma Francisco George Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus "
    "Laura Linda Lucía Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Miguel Monika Nathalie Nicolas "
    "Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William"
)
SURNAMES = _regex_any_of(
    "Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González Johnson Jones López "
    "Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Smith Taylor Wagner Weber "
    "Williams Wilson"
)
STREET_WORDS = _regex_any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
NON_PERSON_WORDS = _regex_any_of(
    "Airport Avenue Bank Church College Company Foundation Hospital Inc Institute Licence License Ltd Museum Park "
    "River Road School Square Station Street University"
)
KEY_PREFIXES = _regex_any_of(
    "AIza AKIA ASIA eyJ gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)

# Context words that precede each kind of PII, and negative context words that precede non-PII numbers.
_TITLES = "dear dr frau herr madame monsieur mr mrs ms prof señor señora"
CONTEXT_WORDS = {
    "email": _regex_any_of("contact correo courriel e-?mail mail write"),
    "ip": _regex_any_of("address client host ip login"),
    "card": _regex_any_of(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _regex_any_of(
        "call cell fax mobile phone tel telefon teléfono téléphone telephone"
    ),
    "ssn": _regex_any_of("security ssn"),
    "iban": _regex_any_of("account bank compte cuenta iban konto transfer"),
    "birth_date": _regex_any_of("birth birthday born dob geboren nacid[oa] née?"),
    "secret": _regex_any_of("api_?key bearer key passwd password secret token"),
    "name": _regex_any_of(
        f"{_TITLES} contact name named patient regards signed sincerely"
    ),
    "address": _regex_any_of("address adresse deliver dirección lives? resides?"),
}
NEGATIVE_CONTEXT_WORDS = _regex_any_of(
    "build checksum commit invoice isbn model order part release section serial sku ticket tracking version"
)

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_NAME_STOPWORD_LOOKAHEAD = rf"(?!(?iu:{_regex_any_of(f'{_TITLES} a and ask call contact for from hello hi in of patient the to with')}) )"

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        certain=True,
    ),
    Recognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", certain=True
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", certain=True),
    Recognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", certain=True),
    Recognizer(
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "contains(text, '[at]') OR contains(text, '(at)')",
    ),
    Recognizer(
        "phone",
        rf"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\(\d{{2,4}}\) ?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{4}}(?![ .-]?\d)",
    ),
    Recognizer("ssn", rf"(?=[0-9])(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-])"),
    Recognizer(
        "iban",
        rf"(?=[A-Z]){_WORD_START}[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_WORD_END}",
    ),
    Recognizer(
        "birth_date",
        rf"(?=[0-9]){_WORD_START}(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}){_WORD_END}",
    ),
    Recognizer(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
    Recognizer(
        "address",
        rf"(?=[0-9]){_WORD_START}(?<![.-])\d{{1,5}} (?:{_CAPITALIZED} ){{1,3}}{STREET_WORDS}{_WORD_END}",
    ),
    Recognizer(
        "name",
        rf"(?=\p{{Lu}}){_WORD_START}{_NAME_STOPWORD_LOOKAHEAD}{_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}",
        "has_capitalized_pair",
    ),
)

# Cheap checks that let most recognizers skip texts that cannot match.
TEXT_PREFILTERS = {
    "has_digit": "text RLIKE '[0-9]'",
    "has_capitalized_pair": rf"text RLIKE r'{_CAPITALIZED} \p{{Lu}}'",
}

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + int(term div 10) + term % 10)"""
_IBAN_REMAINDER = """aggregate(
    transform(split(replace(concat(substring(value, 5), left(value, 4)), ' '), ''), sign -> int(conv(sign, 36, 10))),
    0, (rest, number) -> (rest * if(number > 9, 100, 10) + number) % 97)"""

VALIDATORS = {
    "email": "true",
    "ip": r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    "card": f"if(length({_DIGITS}) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
    "ssn": "value NOT RLIKE '^(000|666|9)|-00-|-0000'",
    "iban": f"{_IBAN_REMAINDER} = 1",
}


def case_by_kind(conditions: Mapping[str, str]) -> str:
    """Return a SQL CASE expression that evaluates the condition for a span's kind, or null for unlisted kinds."""
    return f"CASE kind {' '.join(f'WHEN {kind!r} THEN {condition}' for kind, condition in conditions.items())} END"


def _listed(positive_pattern: str | None, negative_pattern: str | None) -> str:
    """Return SQL that votes by regex match. The negative pattern takes precedence, and no match is an abstention."""
    rules = ((negative_pattern, False), (positive_pattern, True))
    cases = [
        f"WHEN value RLIKE r'{pattern}' THEN {vote}"
        for pattern, vote in rules
        if pattern
    ]
    return f"CASE {' '.join(cases)} END"


def _preceded_by(words: str, max_gap_words: int) -> str:
    """Return SQL testing if one of `words` precedes the span on its line, with at most `max_gap_words` in between."""
    separator = r"[^\p{L}\p{N}\n]"
    return rf"before RLIKE r'(?iu)(?<!\p{{L}}){words}(?:{separator}+\p{{L}}+){{0,{max_gap_words}}}{separator}*\z'"


_HAS_CONTEXT_WORD = {
    kind: _preceded_by(words, 1 if kind == "name" else 3)
    for kind, words in CONTEXT_WORDS.items()
}

# Each labeler returns true for PII, false for non-PII, and null to abstain.
LABELERS = {
    "layout": case_by_kind(
        {
            "email": _listed(r"[.\]) ][A-Za-z]{2,}$", r"\.[0-9]+$"),
            "ip": r"value RLIKE r'^([1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}$'",
            "card": r"value RLIKE r'^(\d{4}([ -]?)\d{4}\2\d{4}\2\d{4,7}|\d{4}([ -]?)\d{6}\3\d{5})$'",
            "phone": _listed(
                r"^(\+\d{1,3}[ .-]?)?(\(\d{2,4}\) ?|\d{2,4}[.-])\d{3,4}[ .-]\d{4}$",
                r"^\+\d+\.\d+$",
            ),
            "address": "true",
        }
    ),
    "checksum": "valid",
    "boundary": r"if(before RLIKE r'[\p{L}\p{N}]\z' OR after RLIKE r'^[\p{L}\p{N}]', false, NULL)",
    "gazetteer": case_by_kind(
        {
            "email": _listed(
                r"(?i)[.\]) ](com|de|edu|es|fr|net|org|uk)$",
                "(?i)^(admin|info|no-?reply|sales|support)[@ ]",
            ),
            "ip": _listed(None, r"^(0|127|255)\."),
            "card": "value RLIKE '^(2[2-7]|3[47]|4|5[1-5]|6011|65)'",
            "iban": _listed(
                "^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)", None
            ),
            "secret": _listed(f"^{KEY_PREFIXES}", None),
            "name": _listed(
                f"^{GIVEN_NAMES} | {SURNAMES}$", f"(^| ){NON_PERSON_WORDS}( |$)"
            ),
        }
    ),
    "cue": f"nullif({case_by_kind(_HAS_CONTEXT_WORD)}, false)",
    "decoy": f"if({_preceded_by(NEGATIVE_CONTEXT_WORDS, 1)}, false, NULL)",
}

# Classifier features in addition to the span's kind and the labeler votes.
SPAN_FEATURES = {
    "assigned": r"""before RLIKE r'[:=]\s*["\x27]?\z'""",
    "starts_sentence": r"before RLIKE r'(^|[.!?] |\n)\z'",
    "has_separators": "value RLIKE '[ .-]'",
}
