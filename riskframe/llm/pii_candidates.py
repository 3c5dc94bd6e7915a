"""Candidate span generation and feature extraction for PII detection.

The patterns use possessive quantifiers and match only at the start of a run of their characters, so
matching takes linear time and cannot overflow the stack on any input.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    flatten,
    from_json,
    left,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from riskframe.llm.expressions import let, prefix_scan

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "id_number",
    "iban",
    "secret",
    "address",
    "birth_date",
    "name",
)

_CONTEXT_CHARS = 32
_GENERATOR_SCHEMA = "array<struct<number: int, kind: string, pattern: string, clue: string, base: boolean>>"


@dataclass(frozen=True)
class CandidateGenerator:
    """Rule that finds leftmost non-overlapping matches of `pattern` in texts passing the prefilter named by `clue`.

    `check` is a format validator, such as a checksum. Matches from a `base` generator are accepted as PII
    if they pass and dropped otherwise. For other generators, the result is one of the classifier's features.
    """

    kind: str
    pattern: str
    clue: str
    check: Callable[[Column], Column] = lambda value: lit(True)
    base: bool = False


def _keep_characters(char_class: str, value: Column) -> Column:
    return regexp_replace(value, f"[^{char_class}]++", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_keep_characters("0-9", value)).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (1 + pos % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_ALONE_BEFORE = r"(?<![\p{L}0-9_])"
_ALONE_AFTER = r"(?![\p{L}0-9_])"
_TOKEN_CHAR = "[A-Za-z0-9_+/-]"
_CAPITALISED = r"\p{Lu}[\p{L}'-]{1,40}+"

# English street suffixes, personal name prefixes, and generic addressees used in place of a name.
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Court Place Square Terrace Way".split()
_TITLES = "Mr Mrs Ms Mx Dr Prof".split()
_NAME_PREFIXES = [
    *(title + suffix for title in _TITLES for suffix in (" ", ". ")),
    "Dear ",
    "Name: ",
    "name: ",
    "name is ",
]
_GENERIC_ADDRESSEES = "Sir Sirs Madam Customer Customers Reader Readers Friend Friends Colleagues Editor Team All".split()

# Cheap prefilters that let most texts skip most regex searches.
_PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "at_sign": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "colon": lambda text: text.contains(":"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
    "spelled_out": lambda text: text.rlike(r"[\[({@]") | text.contains(" dot "),
    "code": lambda text: text.rlike("[0-9]|[A-Z]{16}"),
    "name_lead": lambda text: reduce(or_, map(text.contains, _NAME_PREFIXES)),
}

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        _has_valid_octets,
        base=True,
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "digit",
        lambda v: _has_digit_count(v, 14, 19) & _passes_luhn(v),
        base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        lambda v: _has_digit_count(v, 10, 15),
        base=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:(?:{_OBFUSCATED_DOT}|\.)[A-Za-z0-9-]++)++",
        "spelled_out",
        lambda v: v.rlike(r"[\[({@]| dot (com|org|net|edu|gov|[a-z]{2})$"),
    ),
    CandidateGenerator(
        "ip",
        rf"{_ALONE_BEFORE}[0-9A-Fa-f]{{1,4}}+(?::{{1,2}}+[0-9A-Fa-f]{{1,4}}+){{2,7}}+{_ALONE_AFTER}",
        "colon",
        lambda v: v.contains("::") | (F.length(_keep_characters(":", v)) == 7),
    ),
    CandidateGenerator(
        "card",
        rf"{_ALONE_BEFORE}[0-9]{{4}}(?:[ .-]?[0-9]{{4}}){{3}}{_ALONE_AFTER}",
        "digit",
        _passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        rf"(?=[(0-9]){_ALONE_BEFORE}(?=(?:[ ()./-]{{0,2}}+[0-9]){{7}})\(?[0-9]++\)?(?:[ ./-]?[0-9]++)*+",
        "digit",
        lambda v: _has_digit_count(v, 10, 12),
    ),
    CandidateGenerator(
        "id_number",
        rf"{_ALONE_BEFORE}(?:[0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}|[A-Z]{{1,2}}[0-9]{{6,9}}){_ALONE_AFTER}",
        "digit",
        lambda v: v.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"),
    ),
    CandidateGenerator(
        "iban",
        rf"{_ALONE_BEFORE}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_ALONE_AFTER}",
        "digit",
        _passes_mod_97,
    ),
    CandidateGenerator(
        "secret",
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{{16}}){_TOKEN_CHAR}++={{0,2}}",
        "code",
        lambda v: v.rlike("^(A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|sk[-_]|xox[abp]-|AIza)"),
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:]|[=:] |[=:]["']|[=:] ["'])[^\s"',;]{6,}+""",
        "assignment",
        lambda v: v.rlike(r"\p{L}") & v.rlike(r"[^\p{L}.]"),
    ),
    CandidateGenerator(
        "address",
        rf"(?=[0-9]){_ALONE_BEFORE}[0-9]{{1,5}}+[A-Za-z]?+(?: {_CAPITALISED}){{2,4}}+",
        "digit",
        lambda v: v.rlike(rf" \S++ ({'|'.join(_STREET_SUFFIXES)})( |$)"),
    ),
    CandidateGenerator(
        "birth_date",
        rf"(?=[0-9A-Z]){_ALONE_BEFORE}(?:[0-9]{{1,4}}+[./-][0-9]{{1,2}}+[./-][0-9]{{1,4}}+"
        rf"|(?:[0-9]{{1,2}}+ {_CAPITALISED}|{_CAPITALISED} [0-9]{{1,2}}+,) [0-9]{{4}}){_ALONE_AFTER}",
        "digit",
        lambda v: v.rlike("(19|20)[0-9]{2}"),
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}})(?<={_ALONE_BEFORE}(?:{'|'.join(map(re.escape, _NAME_PREFIXES))}))"
        rf"(?!(?:{'|'.join(_TITLES)})\b){_CAPITALISED}(?: {_CAPITALISED}){{0,2}}+",
        "name_lead",
        lambda v: ~v.rlike(rf"\b({'|'.join(_GENERIC_ADDRESSEES)})\b"),
    ),
)


def _preceded_by(keywords: str) -> Callable[[Column], Column]:
    """Build a predicate that checks for any of `keywords` in the three words before a candidate."""
    return lambda c: c["before"].rlike(
        rf"(?i)(?<![a-z])({keywords})(?![a-z])(\W+\w+){{0,2}}\W*$"
    )


FEATURES: dict[str, Callable[[Column], Column]] = {
    **{f"is_{kind}": (lambda c, kind=kind: c["kind"] == kind) for kind in KINDS},
    "passes_check": lambda c: c["passes_check"],
    "length": lambda c: F.length(c["value"]),
    "digits": lambda c: F.length(_keep_characters("0-9", c["value"])),
    "capitals": lambda c: F.length(_keep_characters("A-Z", c["value"])),
    "small_letters": lambda c: F.length(_keep_characters("a-z", c["value"])),
    "dots": lambda c: F.length(_keep_characters(".", c["value"])),
    "hyphens": lambda c: F.length(_keep_characters("-", c["value"])),
    "slashes": lambda c: F.length(_keep_characters("/", c["value"])),
    "spaces": lambda c: F.length(_keep_characters(" ", c["value"])),
    "digit_groups": lambda c: regexp_count(c["value"], lit("[0-9]++")),
    "first_group": lambda c: F.length(regexp_extract(c["value"], "[0-9]++", 0)),
    "last_group": lambda c: F.length(regexp_extract(reverse(c["value"]), "[0-9]++", 0)),
    "has_area_code": lambda c: c["value"].rlike(
        r"^(\([0-9]+\)|0[1-9]|[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}$)"
    ),
    "is_hexadecimal": lambda c: c["value"].rlike("^[0-9a-fA-F-]++$"),
    "after_assignment": lambda c: c["before"].rlike(r"""[=:] ?["']?$"""),
    "after_secret_cue": _preceded_by(
        "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|credentials?"
    ),
    "after_phone_cue": _preceded_by("phone|telephone|tel|mobile|cell|fax|call|dial"),
    "after_identity_cue": _preceded_by("ssn|security|passport|taxpayer|licen[cs]e"),
    "after_payment_cue": _preceded_by("card|visa|mastercard|iban|account"),
    "after_birth_cue": _preceded_by("born|birth|birthday|birthdate|dob"),
    "after_thing_cue": _preceded_by("file|product|project|company|brand|host|domain"),
    "after_public_cue": _preceded_by(
        "version|isbn|doi|order|invoice|ticket|commit|sha[0-9]*|md5|checksum|pages?|model|part"
    ),
    "before_unit": lambda c: c["after"].rlike(
        r"(?i)^ ?(%|€|(usd|eur|dollars|euros|km|kg|bytes|people|units)\b)"
    ),
}


def features(candidate: Column) -> Column:
    """Return the array of `FEATURES` values for a candidate from `find_candidates`."""
    return array(*(feature(candidate).cast("double") for feature in FEATURES.values()))


def find_candidates(text: Column) -> Column:
    """Return candidate spans from all generators for a non-null text. Candidates may overlap.

    Each has `start` and `end` offsets in code points, `kind`, `is_base`, `passes_check`, the matched `value`,
    and `before` and `after` context, which stops at adjacent matches from the same generator.
    """
    generator_specs = [
        {
            "number": i,
            "kind": gen.kind,
            "pattern": gen.pattern,
            "clue": gen.clue,
            "base": gen.base,
        }
        for i, gen in enumerate(GENERATORS)
    ]
    generators = from_json(lit(json.dumps(generator_specs)), _GENERATOR_SCHEMA)
    prefilter_flags = map_from_arrays(
        lit(list(_PREFILTERS)), array(*(check(text) for check in _PREFILTERS.values()))
    )
    active_generators = let(
        prefilter_flags,
        lambda flags: F.filter(generators, lambda gen: flags[gen["clue"]]),
    )
    candidates = flatten(
        transform(active_generators, lambda gen: _generate_candidates(gen, text))
    )
    return F.filter(
        candidates, lambda candidate: candidate["passes_check"] | ~candidate["is_base"]
    )


def _generate_candidates(generator: Column, text: Column) -> Column:
    """Return one generator's candidates. Spark omits match offsets, so derive them from match and gap lengths."""

    def passes_check(value: Column) -> Column:
        return coalesce(
            *(
                when(generator["number"] == i, gen.check(value))
                for i, gen in enumerate(GENERATORS)
            )
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            return struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                generator["kind"].alias("kind"),
                generator["base"].alias("is_base"),
                passes_check(matches[i]).alias("passes_check"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            build_candidate,
        )

    def build_candidates_if_matched(matches: Column) -> Column:
        candidates = let(
            split(text, generator["pattern"]),
            lambda gaps: locate_matches(matches, gaps),
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(
        regexp_extract_all(text, generator["pattern"], 0), build_candidates_if_matched
    )
