"""What personal data looks like: strict patterns, loose candidates, and a candidate's features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.llm.spans import as_span, find_matches

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban")

# Lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long character runs.
_STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"
_IPV6 = r"[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}"
_DEFANGED_IPV4 = r"\d{1,3}(?:\[\.\]\d{1,3}){3}"
_LOOSE_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
    "ip": rf"(?i)(?<![\w:])(?:{_IPV6}|{_DEFANGED_IPV4})(?!\w)",
    "card": r"(?<!\w)\d(?:[ .-]?\d){11,18}(?!\w)",
    "phone": r"(?<!\w)\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)",
    "national_id": r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
}

# Keywords that indicate the PII type of the value that follows them.
CONTEXT_KEYWORDS = {
    "phone": (
        "call",
        "phone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "passport", "national id"),
    "email": ("email", "e-mail", "mail", "contact", "write", "reach"),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "ip": ("ip", "host", "client", "address", "login"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "ref",
    "total",
    "sku",
)

_SHAPE_PATTERNS = (
    r"^[+(0]",
    r"^[3-6]",
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)",
    r"^(?:19|20)\d\d ?- ?(?:19|20)\d\d$",
    r"^\d{1,3}(?:[ .]\d{3})+$",
    r"^\d{4}(?:[ .-]\d{4}){3}$",
    r"^\d{3}[ -]\d{2}[ -]\d{4}$",
    r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    r"(?i)[\[(](?:at|dot|\.)[\])]| dot |@",
    r"^(?:\w\w?:)+\w\w$",
)
_CHAR_COUNT_PATTERNS = (r"\d", "[A-Za-z]", " ", r"\.", "-", ":")
_UNIT_SUFFIX_PATTERN = r"^ ?(?:[%€$£]|(?:usd|eur|km|kg|bytes|people|views|units)\b)"


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0)


def _passes_luhn(text: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        weighted = digit * (1 + i % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    weighted_digits = F.transform(
        F.reverse(_extract_digits(text)).cast("array<int>"), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(text: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _apply_prefilter(text: Column, kind: str, matches: Column) -> Column:
    """Skip the regex search on texts with no digits, except when matching emails."""
    return (
        matches
        if kind == "email"
        else F.when(text.rlike("[0-9]"), matches).otherwise(F.array())
    )


def find_strict_spans(text: Column) -> Column:
    """Find plain email addresses, IPv4 addresses, card numbers and international phone numbers.

    Invalid matches are dropped: IP octets must not exceed 255, card numbers must have 12 to 19
    digits and pass the Luhn check, and phone numbers must have 9 to 15 digits.
    """
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    validators = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "card": lambda value: F.size(_extract_digits(value)).between(12, 19)
        & _passes_luhn(value),
        "phone": lambda value: F.size(_extract_digits(value)).between(9, 15),
    }

    def find_valid_spans(kind: str) -> Column:
        matches = F.filter(
            find_matches(text, _STRICT_PATTERNS[kind]),
            lambda match: validators[kind](match["text"]),
        )
        return _apply_prefilter(
            text, kind, F.transform(matches, lambda match: as_span(match, kind))
        )

    return F.concat(*map(find_valid_spans, STRICT_KINDS))


def _featurize_match(match: Column) -> Column:
    text = match["text"]
    kind = match["kind"]
    left_context = F.lower(match["before"])

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return left_context.rlike(rf"(?U)\b(?:{'|'.join(keywords)})\b")

    features = [
        *[kind == name for name in KINDS],
        F.length(text),
        *[F.regexp_count(text, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS],
        *[text.rlike(pattern) for pattern in _SHAPE_PATTERNS],
        ((kind == "card") & _passes_luhn(text))
        | ((kind == "iban") & _passes_mod_97(text)),
        F.coalesce(
            *[
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        left_context.rlike("[#$€£] ?$")
        | F.lower(match["after"]).rlike(_UNIT_SUFFIX_PATTERN),
        left_context.rlike(r"\d[ .:-]$") | match["after"].rlike(r"^[ .:-]\d"),
    ]
    feature_vector = F.array(*[feature.cast("double") for feature in features])
    span_fields = [match[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(*span_fields, feature_vector.alias("features"))


def find_candidate_spans(text: Column) -> Column:
    """Whatever may be personal data, with ``kind``, ``start``, ``end`` and ``features``."""

    def find_candidates(kind: str) -> Column:
        matches = find_matches(text, _LOOSE_PATTERNS[kind])
        tagged = F.transform(
            matches, lambda match: match.withField("kind", F.lit(kind))
        )
        return _apply_prefilter(text, kind, tagged)

    return F.transform(F.concat(*map(find_candidates, KINDS)), _featurize_match)
