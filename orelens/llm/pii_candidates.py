"""SQL expressions that generate candidate PII spans and extract their format and context features.

Generators favor recall and run independently, so their spans can overlap. All patterns run in
linear time: they only start at the boundary of a run and never backtrack over an unbounded one.
"""

from dataclasses import dataclass

from orelens.llm.array_sql import let, literal, prefix_scan

_CONTEXT_CHARS = 32
_MATCH_DELIMITER = "\x01"
_DIGITS_SQL = "regexp_replace(c.value, '[^0-9]', '')"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"


def _luhn_sum_sql(digits: str) -> str:
    """Build SQL for the Luhn sum of a non-empty digit string. Valid sums are multiples of 10."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
    terms = f"(digit, place) -> if(place % 2 = 0, int(digit), {doubled})"
    return f"aggregate(transform(split(reverse({digits}), ''), {terms}), 0, (a, b) -> a + b)"


_IS_CARD_SQL = f"if(length({_DIGITS_SQL}) BETWEEN 14 AND 19, {_luhn_sum_sql(_DIGITS_SQL)} % 10 = 0, false)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex with a cheap SQL prefilter (``can_occur``) and an optional validator (``certain``).

    A generator with ``certain`` is a base rule: matches that pass validation always count as PII,
    and the rest are dropped. Matches from all other generators are classified by the model.
    """

    kind: str
    pattern: str
    can_occur: str
    certain: str | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(plain, '@')",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        r"forall(split(c.value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "has_digit", _IS_CARD_SQL),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(plain, '+')",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
    CandidateGenerator(
        "masked_email",
        rf"(?i)(?<!{_LOCAL_PART}){_LOCAL_PART}++(?: ?[\[(]at[\])] ?| at | @ )"
        rf"[a-z0-9-]++(?:{_OBFUSCATED_DOT}[a-z0-9-]++)++",
        rf"plain RLIKE {literal(r'(?i)[\[( ](?:at[\])]|dot[\]) ]|@ )')}",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        "has_digit",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+.-])(?:\+[0-9]{1,3} ?)?\(?"
        r"(?:[0-9]{3}\)?[ .-]?[0-9]{3}[.-][0-9]{4}|[0-9]{2,5}\)?(?:[ ./-]?[0-9]){6,9})(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "account",
        r"(?<![\w+.-])(?:[0-9]{8,19}+|[0-9](?:[ -]?[0-9]){7,18})(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "device_address",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){3,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        "contains(plain, ':')",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:]|[=:] |[=:]["']|[=:] ["'])[^\s"'/][^\s"']{5,}+""",
        "contains(plain, '=') OR contains(plain, ':')",
    ),
    CandidateGenerator(
        "access_key",
        r"(?<![\w-])(?=[a-z_-]*+(?:[A-Z][a-z_-]*+)?[A-Z0-9])[\w-]{20,}+",
        "has_digit OR plain RLIKE '[A-Z][A-Z]'",
    ),
)
BASE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.certain)

# Context keywords that precede each type of value, in English, German, French and Spanish.
_CUE_PATTERNS = {
    "phone": r"phone|\btel|tél|\bcall|mobil|móvil|\bcell|\bfax|handy|whatsapp|appel|llam",
    "identity": r"\bssn|social sec|passport|\btax|ausweis|sécurité|seguro",
    "payment": r"card|\bvisa|account|acct|iban|konto|karte|carte|compte|tarjeta|cuenta",
    "secret": r"passw|pwd|secret|token|key|auth|bearer|credential|kennwort|passe|contraseña|clave",
    "harmless": r"\b(?:order|invoice|isbn|sku|version|build|commit|sha[0-9]+|md5|checksum|ticket"
    r"|serial|part|price|total|date|tracking|bestellung|rechnung|commande|factur[ae]|pedido)\b",
}
# Access key prefixes used by well-known services.
_KEY_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abps]-|[sr]k[-_]|eyJ)"
# A valid IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35.
_IBAN_REMAINDER_SQL = (
    "aggregate(split(replace(substring(c.value, 5) || left(c.value, 4), ' '), ''), 0,"
    " (rest, x) -> if(x <= '9', rest * 10 + ascii(x) - 48, rest * 100 + ascii(x) - 55) % 97)"
)


def _char_ratio_sql(char_class: str) -> str:
    return f"regexp_count(c.value, {literal(char_class)}) / length(c.value)"


FEATURES = {
    **{
        f"is_{generator.kind}": f"c.generator = {i}"
        for i, generator in enumerate(GENERATORS)
    },
    "length": "length(c.value)",
    "digits": f"length({_DIGITS_SQL})",
    "digit_groups": "regexp_count(c.value, '[0-9]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "digit_share": _char_ratio_sql("[0-9]"),
    "upper_share": _char_ratio_sql("[A-Z]"),
    "hex_share": _char_ratio_sql("[0-9a-f-]"),
    "symbol_share": _char_ratio_sql(r"[^\p{L}\p{N} ]"),
    "leading_zero": "startswith(c.value, '0')",
    "brackets": f"c.value RLIKE {literal(r'[\[(]')}",
    "passes_luhn": _IS_CARD_SQL,
    "passes_mod_97": f"if(c.value RLIKE '^[A-Z0-9 ]{{12,42}}$', {_IBAN_REMAINDER_SQL} = 1, false)",
    "key_prefix": f"c.value RLIKE {literal(_KEY_PREFIX_PATTERN)}",
    "mail_ending": f"c.value RLIKE {literal(r'\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$')}",
    "assigned": f"c.before RLIKE {literal('[=:] ?.?$')}",
    "quoted": f"c.after RLIKE {literal('^[\"\']')}",
    "unit_follows": f"c.after RLIKE {literal(r'^ ?(?:[€$%]|(?:usd|eur|kg|km|t|bytes|units)\b)')}",
    **{
        f"{name}_cue": f"c.before RLIKE {literal(cue)}"
        for name, cue in _CUE_PATTERNS.items()
    },
}


def candidates_sql(text: str) -> str:
    """Build SQL for candidates with ``generator``, ``start``, ``end``, ``base`` and ``features``.

    Offsets are zero-based code point positions, with an exclusive end. Null text yields an empty array.
    """
    matches = ", ".join(
        _matches_sql(i, generator) for i, generator in enumerate(GENERATORS)
    )
    validation_cases = " ".join(
        f"WHEN {i} THEN {generator.certain}"
        for i, generator in enumerate(GENERATORS)
        if generator.certain
    )
    valid_matches = f"filter(concat({matches}), c -> CASE c.generator {validation_cases} ELSE true END)"
    features = ", ".join(f"double({feature})" for feature in FEATURES.values())
    candidates = f"""transform({valid_matches}, c -> named_struct(
        'generator', c.generator, 'start', c.start, 'end', c.start + length(c.value),
        'base', c.generator < {len(BASE_KINDS)}, 'features', array({features})))"""
    sanitized_text = f"replace(coalesce({text}, ''), '{_MATCH_DELIMITER}', '\x02')"
    return let(
        "plain", sanitized_text, let("has_digit", "plain RLIKE '[0-9]'", candidates)
    )


def _matches_sql(generator_id: int, generator: CandidateGenerator) -> str:
    """Build SQL that delimits matches, splits the text and derives offsets from part lengths."""
    delimited = f"regexp_replace(plain, {literal(generator.pattern)}, '{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}')"
    match_structs = f"""transform(sequence(1, size(parts) - 2, 2), n -> named_struct(
        'generator', {generator_id}, 'start', ends[n - 1], 'value', parts[n],
        'before', lower(right(parts[n - 1], {_CONTEXT_CHARS})),
        'after', lower(left(parts[n + 1], {_CONTEXT_CHARS}))))"""
    with_offsets = let(
        "ends",
        prefix_scan("transform(parts, p -> length(p))", "earlier + later"),
        match_structs,
    )
    matches = let(
        "parts",
        f"split({delimited}, '{_MATCH_DELIMITER}')",
        f"if(size(parts) > 1, {with_offsets}, array())",
    )
    return f"if({generator.can_occur}, {matches}, array())"
