"""Synthetic training sentences, each containing one PII value or one hard negative.

Real PII cannot ship with a library, so Spark fills these templates with pseudo-random
characters. Annotated texts with the same schema can replace or supplement them.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

# Each placeholder in a template is replaced by one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

_NEUTRAL_PREFIXES = "|~~~ |~~~~~, |~~~~.\n"
_NON_PII_PREFIXES = (
    "order |Order no. |invoice |ref: |serial number |part |item |SKU |ISBN |tracking number: |"
    "ticket |version |build |model "
)
_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|#### ###### #####"
)
_UNAMBIGUOUS_PHONE_FORMATS = (
    "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|(0##) #### ####"
)
_AMBIGUOUS_PHONE_FORMATS = "##########|0##########|### ### ###|###-####|0### #######|0##/#######|### ### ####|+## ### ####"
_SECRET_FORMATS = f"{'%' * 32}|{'%' * 40}|{'%' * 64}|{'&' * 40}|{'&' * 20}"
_SECRET_PREFIXES = "token = \"|TOKEN = \"|api_key='|secret: |API key: |Bearer |access_token=|password = '|key="

# (PII type or None for a hard negative, value formats, prefixes). "|" separates alternatives.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "~~~~ [at] ~~~~~ [dot] ~~~|~~~.~~~~~(at)~~~~~~.~~|~~~~##[at]~~~~.~~~",
        _NEUTRAL_PREFIXES,
    ),
    (
        "email",
        "~~~~~ (at) ~~~~ (dot) ~~|~~~~~~~[AT]~~~~~~[DOT]~~~",
        "email: |contact |write to ",
    ),
    (
        "ip",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|2###:%%%::%%%%:%%%:%%%%",
        _NEUTRAL_PREFIXES + "|host ",
    ),
    (
        "ip",
        "fe80::%%%:%%%%:%%%%:%%%%|2###:%%%:%%::%",
        "IP |client |connected from |" + _NEUTRAL_PREFIXES,
    ),
    (
        None,
        "##:##:##|#:##:##|##:##:##:##|::%%%|%:%:%",
        _NEUTRAL_PREFIXES + "|at |server time ",
    ),
    (
        None,
        "#.##.3##.####|##.#.#####.###|9##.###.###.###",
        _NEUTRAL_PREFIXES + "|version |build ",
    ),
    (
        "card",
        _CARD_FORMATS,
        "card |Card number: |credit card no. |Visa |Kreditkarte |carte |tarjeta ",
    ),
    (
        None,
        _CARD_FORMATS + "|#############|##################|978-#-###-#####-#",
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        _CARD_FORMATS
        + "|"
        + _UNAMBIGUOUS_PHONE_FORMATS
        + "|"
        + _AMBIGUOUS_PHONE_FORMATS
        + "|###-##-####",
        _NON_PII_PREFIXES,
    ),
    ("phone", _UNAMBIGUOUS_PHONE_FORMATS, _NEUTRAL_PREFIXES),
    (
        "phone",
        _UNAMBIGUOUS_PHONE_FORMATS + "|" + _AMBIGUOUS_PHONE_FORMATS,
        "call |Call me at |phone: |Tel. |fax |mobile ",
    ),
    (
        "phone",
        _AMBIGUOUS_PHONE_FORMATS,
        "Telefon: |téléphone : |teléfono |phone number is |cell ",
    ),
    (
        None,
        "#######|########|#########|##########|############|####-####|###.#####",
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|20##-1#-2# ##:##",
        _NEUTRAL_PREFIXES + "|on ",
    ),
    (
        None,
        "## ### ###|### ### ###|##.###.###|#######.##|## ## ## ##",
        _NEUTRAL_PREFIXES + "|total |$|price ",
    ),
    ("national_id", "###-##-####", _NEUTRAL_PREFIXES),
    (
        "national_id",
        "###-##-####|#########|### ## ####",
        "SSN: |ssn |social security number ",
    ),
    (
        "iban",
        "^^## #### #### #### #### ##|^^##^^^^##############",
        _NEUTRAL_PREFIXES + "|IBAN: |account ",
    ),
    (
        "iban",
        "^^####################|^^## ^^^^ #### #### #### ##",
        _NEUTRAL_PREFIXES + "|IBAN |Konto ",
    ),
    (
        None,
        "^^## ^^^^ ^^^^|^^##^^^^^^^^|^^##########",
        _NEUTRAL_PREFIXES + "|" + _NON_PII_PREFIXES,
    ),
    ("secret", _SECRET_FORMATS + f"|{'*' * 24}|{'*' * 40}", _SECRET_PREFIXES),
    (
        "secret",
        f"~~_{'*' * 32}|~~~_{'*' * 36}|~~-{'*' * 48}",
        _NEUTRAL_PREFIXES + "|" + _SECRET_PREFIXES,
    ),
    (
        "secret",
        "~~~~~~#|^~~~~~##!|**********|~~~~####",
        'password: |password = "|pwd=|Passwort: ',
    ),
    (
        None,
        _SECRET_FORMATS,
        _NEUTRAL_PREFIXES + '|commit |sha256: |checksum = "|md5=|hash ',
    ),
    (
        None,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|~~~~/~~~~~/20##/~~~~-~~~~~~",
        _NEUTRAL_PREFIXES + "|id=",
    ),
    (
        None,
        "^~~~~^~~~~~^~~~~~~~^~~~#|~~~~~_~~~~~~_~~~~~_20##|~~~-~~~~~~-~~~~-~~~~~-##",
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        "~~~~~~~|^~~~~~~~~|~~~~.~~~~|~~~~~~#|######|~~~_~~~~~(",
        '~~~~ = |~~~~~="|~~~~: ',
    ),
    (
        None,
        "~~~~~~~~|^~~~~~~|~~~_~~~~~()|~~.~~~~~~~[",
        "key: |token = |secret: |password = ",
    ),
    (
        None,
        "//~~~.~~~~~~.~~~/~~~~/####|//~~~~~.~~~/~~~~~~~~-~~~~-20##-~~~~~",
        "https:|see http:",
    ),
)
_SUFFIXES = "| ~~~~ ~~|. ^~~~ ~~~|, ~~~ ~~~~~|\" ~~~~|'\n~~~|\n^~~~~"


def generate_synthetic_examples(spark: SparkSession, n_examples: int) -> DataFrame:
    """Generate ``n_examples`` deterministic rows, each with a ``text`` and its PII ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``.
    """

    def choose_by_hash(choices: Column, *salt: Column) -> Column:
        return get(choices, pmod(xxhash64("id", *salt), size(choices)).cast("int"))

    def render_template(templates: Column, salt: str) -> Column:
        alphabets = create_map(
            *(lit(text) for pair in _PLACEHOLDER_ALPHABETS.items() for text in pair)
        )
        template = choose_by_hash(split(templates, r"\|"), lit(salt))

        def render_char(char: Column, i: Column) -> Column:
            return choose_by_hash(
                split(coalesce(alphabets[char], char), ""), lit(salt), i
            )

        return array_join(transform(split(template, ""), render_char), "")

    pii_type, formats, prefixes = (
        get(array(*map(lit, field)), (col("id") % len(_EXAMPLE_TEMPLATES)).cast("int"))
        for field in zip(*_EXAMPLE_TEMPLATES, strict=True)
    )
    parts_df = spark.range(n_examples).select(
        pii_type.alias("kind"),
        concat(
            render_template(lit("|^~~~~ ~~ "), "lead"),
            render_template(prefixes, "opening"),
        ).alias("before"),
        render_template(formats, "value").alias("value"),
        render_template(lit(_SUFFIXES), "ending").alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
