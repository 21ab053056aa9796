"""Synthetic training data for the span model, for use when no labelled text is available.

Each example contains one random value: either PII or a hard negative such as an order number, date
or checksum. None of the values comes from a real person.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from orelens.llm.array_sql import let, literal

# Each template placeholder is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "¹": digits[2:],
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "°": ascii_uppercase + "234567",
    "§": digits + "abcdef",
    "¤": ascii_letters + digits,
}
_GENERIC_PREFIXES = (
    "",
    "~~~~~ ~~~ ",
    "^~~~ ~~ ~~~~~~~, ",
    "~~ ~~~~.\n",
    "of the ~~~~ ",
    "und ~~~~~~ ",
)
_PHONE_CUES = (
    "Phone: ",
    "call me on ",
    "Tel. ",
    "mobile ",
    "Telefon ",
    "tél. : ",
    "llámame al ",
)
_IDENTITY_CUES = ("SSN ", "social security number: ", "passport no. ", "tax id ")
_PAYMENT_CUES = (
    "card number ",
    "Visa ",
    "account no. ",
    "Konto ",
    "compte ",
    "tarjeta ",
)
_SECRET_CUES = (
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "pwd = ",
    "clave=",
)
_NON_SECRET_CUES = (
    "name=",
    "Note: ",
    'title = "',
    "colour: ",
    "lang=",
    "~~~~~~: ",
    "~~~~=",
)
_NON_PII_CUES = (
    "order ",
    "Invoice no. ",
    "ISBN ",
    "ticket ",
    "part ",
    "tracking ",
    "Rechnung ",
)
_DIGEST_CUES = ("commit ", "sha1 ", "checksum: ", "md5=", "build ")
_SUFFIXES = ("", ".", " ~~~ ~~~~~.", ", ~~~~ ~~", "\n^~~~~ ~~~")

_LONG_NUMBERS = (
    "#" * 8,
    "#" * 10,
    "#" * 12,
    "#" * 16,
    "0" + "#" * 15,
    "#### #### #### ####",
)
_HEX_STRINGS = ("§" * 12, "§" * 18, "§" * 24, "§" * 32, "§" * 40, "§" * 64)
_OBFUSCATED_EMAILS = (
    "~~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~~~(at)~~~~~.org",
    "~~~~## at ~~~~~ dot net",
    "~~~~~~ at ~~~~~~~ dot com",
    "~~~~ @ ~~~~~~.de",
)
_PHONES = (
    "(¹##) 555-####",
    "¹##-555-####",
    "¹##.555.####",
    "0¹ ## ## ## ##",
    "0¹## #######",
)
_DATES = ("20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "19##-20##")
_AMOUNTS = ("¹# ### ###", "¹##.######", "¹## ### ###")
_IBANS = ("DE## #### #### #### #### ##", "FR" + "#" * 25, "GB## ^^^^ #### #### #### ##")
_API_KEYS = ("AKIA" + "°" * 16, "AKIA" + "^" * 16, "ghp_" + "¤" * 36, "sk-" + "¤" * 32)
_NON_SECRET_VALUES = (
    "~~~~~~~",
    "^~~~~~~~~,",
    "^~~~~~~-#.#",
    "#.##.#",
    "~~~~_~~~~#",
    "######",
)
_LONG_WORDS = (
    "^" * 20,
    "^" * 23,
    "^" * 30,
    "^~~~~~^~~~~~~^~~~~~~~",
    "~~~~~_~~~~~~_~~~~~~_##",
)
# Published test card numbers and IBANs with valid check digits.
_VALID_CARDS = (
    "4111111111111111",
    "5555555555554444",
    "378282246310005",
    "4012 8888 8888 1881",
)
_VALID_IBANS = ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432")

# Each entry is (PII label, value templates, prefix templates).
_EXAMPLE_TEMPLATES = (
    (
        True,
        ("~~~~~.~~@~~~~.example.com", "1#.1##.¹#.1##", "+1 (¹##) 555-####"),
        _GENERIC_PREFIXES,
    ),
    (True, _OBFUSCATED_EMAILS, (*_GENERIC_PREFIXES, "write to ", "Mail: ")),
    (
        False,
        ("~~~~ at the dot ~~~~~", "~~~~~~ at ~~~ dot ~~~~", "# @ #.##"),
        _GENERIC_PREFIXES,
    ),
    (True, _PHONES, (*_GENERIC_PREFIXES, *_PHONE_CUES)),
    (True, ("¹#########", "¹## ### ###", "0¹#/#######", "¹### ####"), _PHONE_CUES),
    (True, ("¹##-##-####",), (*_GENERIC_PREFIXES, *_IDENTITY_CUES)),
    (True, ("¹## ## ####", "¹########"), _IDENTITY_CUES),
    (True, _VALID_CARDS, _GENERIC_PREFIXES),
    (True, _LONG_NUMBERS, _PAYMENT_CUES),
    (False, _LONG_NUMBERS, (*_GENERIC_PREFIXES, *_NON_PII_CUES)),
    (
        False,
        ("¹##-###-####", "¹##-##-####", "978-#-##-######-#", "0#########"),
        _NON_PII_CUES,
    ),
    (False, (*_DATES, *_AMOUNTS), (*_GENERIC_PREFIXES, "Date: ", "total ")),
    (True, _IBANS, ("IBAN ", "IBAN: ", "account ", "Konto ")),
    (True, _VALID_IBANS, _GENERIC_PREFIXES),
    (
        False,
        ("^^##^^^^####^^^^", "^^## ^^^^ ^^^^", "^^" + "#" * 14),
        _GENERIC_PREFIXES + _NON_PII_CUES,
    ),
    (
        True,
        ("2001:db8:§§§§:§§§:§§§§:§§§§:§§:§§§§", "2001:db8::§§§§", "§§:§§:§§:§§:§§:§§"),
        (*_GENERIC_PREFIXES, "from ", "client "),
    ),
    (False, ("1#:¹#:¹#:##", "#:#:#:#", "0#:##:##:###"), _GENERIC_PREFIXES),
    (True, ("¤" * 10, "¤" * 16, "¤" * 30, "^~~~~~##!", "~~~~~~#"), _SECRET_CUES),
    (True, _HEX_STRINGS, _SECRET_CUES),
    (
        False,
        ("********", "<~~~~~~~~>", "~~~~~~~~", "[^^^^^^]", "%^^^^^^%"),
        _SECRET_CUES,
    ),
    (False, _NON_SECRET_VALUES, _NON_SECRET_CUES),
    (True, _API_KEYS, (*_GENERIC_PREFIXES, "Bearer ", "key ")),
    (
        False,
        (*_HEX_STRINGS, "§§§§§§§§-§§§§-§§§§-§§§§-§§§§§§§§§§§§"),
        (*_GENERIC_PREFIXES, *_DIGEST_CUES),
    ),
    (False, _LONG_WORDS, _GENERIC_PREFIXES),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate deterministic rows of ``text`` and labelled PII ``spans`` for ``fit_span_model``."""
    templates = ", ".join(
        f"named_struct('personal', {is_pii}, 'shapes', {_array_literal_sql(value_templates)}, 'cues', {_array_literal_sql(cues)})"
        for is_pii, value_templates, cues in _EXAMPLE_TEMPLATES
    )
    prefix = f"{_random_choice_sql(_array_literal_sql(_GENERIC_PREFIXES), 'lead')} || {_random_choice_sql('recipe.cues', 'cue')}"
    span = "named_struct('start', length(before), 'end', length(before || value))"
    closing_quote = f"regexp_extract(before, {literal('[\"\']?$')}, 0)"
    return (
        spark.range(count, numPartitions=4)
        .selectExpr(
            "id", f"{_random_choice_sql(f'array({templates})', 'recipe')} AS recipe"
        )
        .selectExpr(
            "recipe.personal",
            f"{_fill_template_sql(prefix, 'before')} AS before",
            f"{_fill_template_sql(_random_choice_sql('recipe.shapes', 'shape'), 'value')} AS value",
            f"{_fill_template_sql(_random_choice_sql(_array_literal_sql(_SUFFIXES), 'ending'), 'after')} AS after",
        )
        .selectExpr(
            f"before || value || {closing_quote} || after AS text",
            f"if(personal, array({span}), array()) AS spans",
        )
    )


def _array_literal_sql(values: tuple[str, ...]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _random_choice_sql(choices: str, salt: str) -> str:
    return f"{choices}[int(pmod(xxhash64(id, '{salt}'), size({choices})))]"


def _fill_template_sql(template: str, salt: str) -> str:
    alphabet_cases = " ".join(
        f"WHEN '{placeholder}' THEN '{alphabet}'"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    random_char = f"substring(letters, int(pmod(xxhash64(id, '{salt}', n), length(letters))) + 1, 1)"
    output_char = let(
        "letters", f"CASE sign {alphabet_cases} ELSE sign END", random_char
    )
    template_chars = f"array_remove(split({template}, ''), '')"
    return f"array_join(transform({template_chars}, (sign, n) -> {output_char}), '')"
