"""Synthetic sentences with labelled PII, for training a detector when no labelled data exists.

Each has one random value, preceded by a matching cue, a non-PII cue or no cue. They cover only the
templates listed here; annotated documents will give a better detector.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.llm.pii_candidates import CUES, NON_PII_CUES, KINDS, UNITS, passes_luhn

# Each wildcard expands to a random character from its set. A trailing "$" is a Luhn check digit.
_WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "!": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Templates labelled as PII unless preceded by a non-PII cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~~(at)~~~~(dot)org",
        "~~~~##[at]~~~~~~~.net",
        "~~~~~~ at ~~~~~ dot com",
        "~~~ dot ~~~~~~~ at ~~~~~~~~ dot co dot uk",
        "~~~~ AT ~~~~~~~ DOT edu",
        "~~~~~ @ ~~~~~~.de",
    ],
    "ip": [
        "2001:!!!:!!!!:!!!!:!!!!:!!!!:!!!:!!!!",
        "2a0#:!!!!:!!::!!!!",
        "2001:!!!::!",
        "fe80::!!!!:!!!:!!!!:!!!!",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#[.]#",
    ],
    "card": ["4###.####.####.###$", "5### #### #### ###$"],
    "phone": [
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+%# ## ### ####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
    ],
    "ssn": ["%##-##-####", "0##-##-####"],
    "iban": ["DE## #### #### #### #### ##", "GB##^^^^##############", "ES" + "#" * 22],
    "secret": ["AKIA^#^^^^#^^^^^#^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 47],
}
# Templates labelled as PII only when preceded by a matching cue.
_AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~~ at ~~~~~~~.com"],
    "card": ["#### #### #### ####", "####-####-####-####", "#" * 16],
    "phone": ["%##-####", "%#########", "%## ### ###", "%## %## ####", "0##########"],
    "ssn": ["#########", "### ## ####"],
    "secret": ["!" * 32, "!" * 40, "!" * 64, "#" + "*" * 23, "#" + "*" * 39],
}
# Hard negatives: dates, times, amounts, versions, codes and names that resemble PII.
_NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "19##-1#-0% 1#:##:##",
    "1#/0%/20##",
    "0%.1#.19##",
    "19##-20##",
    "%.###.###",
    "% ### ###.##",
    "%#.######",
    "%.#.##.####",
    "9##.%##.#.##",
    "978-#-###-#####-#",
    "# ## # ### ##",
    "#### ####",
    "^^##^^^^####",
    "~~~~~-~~~-~~~~~~-20##-~~~~",
    "~~~/~~~~~/v#/~~~~~~_~~~~",
    "~~~~~~ at ~~~~.~~~~~",
    "~~~~ at the dot ~~~~~~",
]
_FILLERS = (
    "the and of with from was here see use our new for que der les para und".split()
)
_JOINERS = [" ", " ", ": ", " is ", " number ", ' = "', " me on ", "\n"]


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` (``kind``, ``start``, ``end``), deterministic per seed."""
    template_specs = [
        *(
            (kind, template, "telling")
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
            for template in templates
        ),
        *(
            (kind, template, "ambiguous")
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
            for template in templates
        ),
        *((None, template, "harmless") for template in _NON_PII_TEMPLATES),
    ]
    kinds, templates, categories = (
        F.lit(list(column)) for column in zip(*template_specs)
    )

    def choose(options: Column, *salt: Column | str) -> Column:
        row_hash = F.xxhash64(F.lit(seed), "id", *map(F.lit, salt))
        return options[F.pmod(row_hash, F.size(options)).cast("int")]

    def expand_wildcard(char: Column, i: Column) -> Column:
        for wildcard, choices in _WILDCARDS.items():
            replacement = choose(F.split(F.lit(choices), ""), i)
            char = F.replace(char, F.lit(wildcard), replacement)
        return char

    def fill_check_digit(value: Column) -> Column:
        candidates = F.transform(
            F.lit(list(string.digits)), lambda d: F.replace(value, F.lit("$"), d)
        )
        return F.when(
            value.endswith("$"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    category, cue_type, value, prefix = map(
        F.col, ("nature", "setting", "value", "lead")
    )
    fillers = F.lit(_FILLERS)
    all_cues = F.array(*(F.lit(words) for words in CUES.values()))
    cues = (
        F.when(
            cue_type == "fitting",
            F.map_from_arrays(F.lit(KINDS), all_cues)[F.col("kind")],
        )
        .when(cue_type == "misleading", F.lit(NON_PII_CUES))
        .otherwise(fillers)
    )
    is_pii = (category == "telling") & (cue_type != "misleading")
    is_pii |= (category == "ambiguous") & (cue_type == "fitting")
    next_words = F.when(is_pii, fillers).otherwise(F.lit(_FILLERS + UNITS))
    start = F.length(prefix)
    span = F.struct(
        "kind", start.alias("start"), (start + F.length(value)).alias("end")
    )
    prefix_parts = (
        choose(fillers, "first"),
        F.lit(" "),
        choose(cues, "cue"),
        choose(F.lit(_JOINERS), "joiner"),
    )
    suffix_parts = choose(F.lit([" ", " ", ", ", ". ", '" ']), "stop"), choose(
        next_words, "next"
    )
    return (
        spark.range(n_rows, numPartitions=4)
        .select(
            "id",
            F.coalesce(choose(kinds, "format"), choose(F.lit(KINDS), "kind")).alias(
                "kind"
            ),
            choose(categories, "format").alias("nature"),
            choose(F.lit(["fitting", "none", "none", "misleading"]), "setting").alias(
                "setting"
            ),
            F.concat_ws(
                "",
                F.transform(F.split(choose(templates, "format"), ""), expand_wildcard),
            ).alias("value"),
        )
        .withColumns(
            {"value": fill_check_digit(value), "lead": F.concat(*prefix_parts)}
        )
        .select(
            F.concat(prefix, value, *suffix_parts).alias("text"),
            F.when(is_pii, F.array(span)).otherwise(F.array()).alias("spans"),
        )
    )
