"""Text rules for analyst messages: normalisation, intent rules and parameter extraction.

Everything here builds Catalyst expressions (translate, regexp, CASE), so a log
of any size is labelled in one scan without Python on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fullwidth_table() -> tuple[str, str]:
    """Full-width forms U+FF01..U+FF5E and their ASCII counterparts U+0021..U+007E."""
    return "".join(chr(0xFF01 + i) for i in range(94)), "".join(chr(0x21 + i) for i in range(94))


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters U+00C0..U+017F whose canonical decomposition starts with an ASCII letter."""
    src, dst = [], []
    for code in range(0xC0, 0x180):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FW_FROM, _FW_TO = _fullwidth_table()
_ACC_FROM, _ACC_TO = _accent_table()

# Any Unicode white space (non-breaking and ideographic spaces included).
UNICODE_SPACE = r"(?U)\s"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalise(c: Column) -> Column:
    """Lower case, full-width letters to ASCII, accents removed, white space collapsed and trimmed."""
    x = F.translate(c, _FW_FROM, _FW_TO)
    x = F.translate(x, _ACC_FROM, _ACC_TO)
    x = F.regexp_replace(x, f"{UNICODE_SPACE}+", " ")
    return F.lower(trim_unicode(x))


def any_of(text: Column, patterns: tuple[str, ...]) -> Column:
    """True when any pattern (a regular expression; plain phrases match as substrings) occurs in text."""
    return text.rlike("(?:" + "|".join(patterns) + ")")


# What a message can speak of: concepts, each with the word forms that show it.
CONCEPTS = {
    "one_applicant": r"\b(?:applicants?|clients?|customers?|borrowers?)(?: (?:no|number|id))?\.? ?#?\d",
    "verdict": r"\b(?:approv|reject|declin|decid|underwrit|creditworth|grant)\w*",
    "outside_data": r"\b(?:weather|temperature|inflation|gdp|unemployment|econom\w+|interest rates?|exchange rates?"
                    r"|stocks?|shares? price|bitcoin|crypto\w*|fico|equifax|experian)\b",
    "applicants": r"\b(?:applicants|clients|customers|borrowers|people)\b",
    "quantity": r"\b(?:how many|number of|count|share|percent\w*|proportion)\b",
    "ranking": r"\b(?:top|riskiest|highest|most risky|worst)\b",
    "average": r"\b(?:average|mean|typical|statistics|size|sizes)\b",
    "risk": r"\brisk\w*",
    "high_risk": r"\bhigh(?:est)?[- ]risk|\briskiest\b",
    "one_band": r"\b(?:high|medium|low)[- ](?:risk|band)",
    "bands": r"\b(?:bands?|distribution|breakdown)\b",
    "default": r"\bdefault\w*",
    "defaulters": r"\bdefaulters\b",
    "income": r"\b(?:incomes?|earn\w*|salar\w+)\b",
    "limit": r"(?:>|\b(?:above|over|more than|exceed\w*|at least|greater than)) ?\$?\d",
    "segments": r"\b(?:tiers?|brackets?|levels?|groups?|segments?)\b",
    "credit": r"\b(?:credits?|loans?)\b",
    "debt": r"\bdebts?\b",
    "exposure": r"\b(?:exposure|compared|relative)\b",
    "leverage": r"\bleverage\w*|\b(?:credit|loan|debt)[- ]to[- ]income\b",
    "education": r"\b(?:education\w*|degrees?|school\w*|universit\w+)\b",
    "sector": r"\b(?:sectors?|industr\w+|employers?|organi[sz]ations?)\b",
    "refusal": r"\b(?:refus|reject|turned down)\w*",
    "late": r"\b(?:late|delinquen\w+|overdue|arrears|delays?)\b",
    "payments": r"\b(?:pay|pays|paid|payments?|instal\w+)\b",
    "bureau": r"\bbureau\b",
    "earlier": r"\b(?:previous|prior|past|earlier)\b",
    "portfolio": r"\b(?:portfolio|overall)\b",
}

# Topics by the concepts that a message must show, the more specific before the more general.
TOPICS = (
    ("individual_decision_redirect", "verdict one_applicant"),
    ("unsupported_domain", "outside_data"),
    ("high_risk_with_refusals", "high_risk refusal"),
    ("combined_refusal_late_profile", "refusal late"),
    ("bureau_prior_history_profile", "bureau earlier"),
    ("debt_exposure_tiers", "debt exposure"),
    ("default_rate_by_leverage", "leverage"),
    ("bureau_history_coverage", "bureau quantity"),
    ("payment_behaviour_by_outcome", "payments defaulters"),
    ("default_rate_by_delinquency_tier", "late"),
    ("default_rate_by_refusal_history", "refusal"),
    ("default_rate_by_education", "education"),
    ("top_sectors_by_default_rate", "sector"),
    ("income_threshold_report", "income limit applicants"),
    ("income_threshold_report", "income limit default"),
    ("default_rate_by_income_tier", "income segments"),
    ("default_rate_by_income_tier", "income default"),
    ("income_statistics", "income average"),
    ("band_count_share", "one_band quantity"),
    ("top_risk_applicants", "ranking applicants"),
    ("top_risk_applicants", "high_risk applicants"),
    ("band_distribution", "risk bands"),
    ("average_predicted_risk", "average risk"),
    ("average_predicted_risk", "average default"),
    ("credit_statistics", "average credit"),
    ("portfolio_summary", "portfolio"),
    ("portfolio_summary", "default"),
)

UNMATCHED_INTENT = "other"


def intent(text: Column) -> Column:
    """The first topic all of whose concepts occur in the normalised text, else 'other'."""
    shows = lambda names: reduce(lambda a, b: a & b, [text.rlike(CONCEPTS[n]) for n in names.split()])
    return F.coalesce(*(F.when(shows(names), F.lit(topic)) for topic, names in TOPICS), F.lit(UNMATCHED_INTENT))


# Numbers in words, as far as lists are asked for.
NUMBER_WORDS = dict(zip(
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty".split(), range(1, 21))) | dict(zip(
        "thirty forty fifty sixty seventy eighty ninety hundred".split(), range(30, 101, 10)))
DEFAULT_TOP_N = 5
MAX_TOP_N = 100

_COUNT_LEAD = r"\b(?:top|first|show|list|highest|riskiest|most risky)\s+(?:me\s+)?(?:the\s+)?"


def requested_n(text: Column) -> Column:
    """The count asked for after 'top', 'first', 'show', ... as digits or a number word.

    NULL when there is none, or when it is too long for a 64-bit number.
    """
    words = "|".join(NUMBER_WORDS)
    token = F.regexp_extract(text, _COUNT_LEAD + rf"(\d+|{words})\b", 1)
    as_word = F.create_map(*[F.lit(x) for kv in NUMBER_WORDS.items() for x in kv])[token]
    return F.coalesce(token.try_cast("bigint"), as_word.cast("bigint"))


# Multipliers of amount suffixes.
AMOUNT_SUFFIXES = {"k": 1e3, "thousand": 1e3, "m": 1e6, "mn": 1e6, "million": 1e6}

_INCOME_THRESHOLD = (
    r"(?:income|earning|earn|earns|salary|making)[a-z ]*?"
    r"(?:above|over|>|more than|exceeding|greater than|at least)\s*\$?\s*"
    r"(\d[\d,]*(?:\.\d+)?)\s*(k|thousand|million|mn|m)?\b"
)


def income_threshold(text: Column) -> Column:
    """Income threshold in a message ('income above 250k', 'earning over 200,000', '1.5 million'); else NULL."""
    number = F.regexp_extract(text, _INCOME_THRESHOLD, 1)
    suffix = F.regexp_extract(text, _INCOME_THRESHOLD, 2)
    value = F.regexp_replace(number, ",", "").try_cast("double")
    mult = F.create_map(*[F.lit(x) for kv in AMOUNT_SUFFIXES.items() for x in kv])[suffix]
    return F.when(number != "", value * F.coalesce(mult, F.lit(1.0)))


def asked_band(text: Column) -> Column:
    """The risk band that a message speaks of ('high risk', 'the medium band'), the high one when it names none."""
    band = F.regexp_extract(text, r"\b(high|medium|low)(?:est)?[- ](?:risk|band)", 1)
    return F.when(band != "", F.initcap(band)).otherwise("High")


# Openings and references that tie a message to the question before it.
FOLLOW_UP_CUES = (r"^(?:and|but|now|only|just|same|what about|how about)\b", r"\b(?:those|them|that group|the rest|instead)\b")
