"""Generate training data for unlabelled corpora by inserting synthetic PII and hard negatives into their passages.

In a template, ``#`` is any digit, ``%`` a digit from 2 to 9, ``~`` a hexadecimal digit and ``?`` a letter. A trailing
``=`` is a valid Luhn check digit, and a trailing ``!`` an invalid one.
"""

import string

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, with_columns_no_pushdown, project
from vulnsift.functions.sql import let, literal, lookup, struct
from vulnsift.llm.pii.features import NON_PII_CUES, PII_CUES
from vulnsift.llm.pii.generators import extract_digits, passes_luhn

# Formats labelled as PII unless preceded by a non-PII cue.
_PII_TEMPLATES = {
    "email": (
        "????? [at] ??????? [dot] com",
        "????.??????(at)?????.org",
        "??????## at ?????? dot net",
        "???_???? AT ???? DOT ????? DOT de",
        "??????{at}????.??",
        "????? @ ???????.com",
        "????.????? at ??????.fr",
        "?????[@]??????[.]io",
    ),
    "ip": (
        "1##[.]%#[.]1##[.]%",
        "%#.1##.%[.]%#",
        "1##(.)%(.)%#(.)1##",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2~~~:~~~:~~:~:~~~~:~~~:~~~~:~",
        "2~~~:~~~::~~~~:~~",
        "2~~~:~~~~:~~~~::~",
    ),
    "card": (
        "4###.####.####.###=",
        "5###.####.####.###=",
        "37## ###### ####=",
        "34##-######-####=",
        "37############=",
        "36## ###### ###=",
        "4###########=",
    ),
    "phone": (
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "1-%##-%##-####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "0%### ######",
        "0%#/#######",
        "(0%#) #######",
        "00%# ## #######",
    ),
}
# Formats labelled as PII only when preceded by a PII cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%##%######", "%##-####", "%## ### ###", "0%#########")
}
# Card numbers that the standard pattern misses because it also consumes the number that follows.
_RUN_ON_TEMPLATES = {
    "card": (
        "4### #### #### ###=",
        "5###-####-####-###=",
        "4##############=",
        "6##############=",
    )
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "20##-0%-2# 1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "1#:3#:4#",
    "%:2#:0#:1#",
    "~~:~~:~~:~~:~~:~~",
    "#.#",
    "##",
    "####",
    "######",
    "%.##.#",
    "1#.#.#####.####",
    "1##.%#.1##.%#",
    "%#.1##.1##.1##",
    "1##.1##.1##.1##",
    "%.%#.%.%#",
    "9##.4##.7##.%#",
    "9##[.]4##[.]%[.]%",
    "+1 (%##) %##-####",
    "%.######",
    "%###.##",
    "% ### ###",
    "%#.###.###",
    "## ## ##",
    "# # # # # #",
    "(19##)",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "1##############=",
    "9### #### #### ###=",
    "4### #### #### ###!",
    "5###.####.####.###!",
    "4##############!",
    "37############!",
    "4###########!",
    "???-20##-#####",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
    "??%##%######??",
    "????? at ?????.??????",
    "??? at ????.???????.?????",
    "?????? at #.##",
    "????? @ ##.##",
)

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.hexdigits[:16],
    "?": string.ascii_lowercase,
}
_PASSAGE_LENGTH = 60


def _cases() -> list[tuple[str | None, str, tuple[str, ...], str]]:
    """Return ``(kind, template, preceding cues, suffix template)`` tuples. The kind is None for non-PII cases."""
    cases = [
        (None, template, cues, "")
        for template in _NON_PII_TEMPLATES
        for cues in (("",), ("", *NON_PII_CUES))
    ]
    for kind, cues in PII_CUES.items():
        for template in _PII_TEMPLATES[kind]:
            cases += [(kind, template, ("",), ""), (kind, template, cues, "")]
            cases += (
                [(None, template, NON_PII_CUES, "")]
                if kind in ("card", "phone")
                else []
            )
        for template in _AMBIGUOUS_TEMPLATES.get(kind, ()):
            cases += [
                (kind, template, cues, ""),
                (None, template, ("",), ""),
                (None, template, NON_PII_CUES, ""),
            ]
        for template in _RUN_ON_TEMPLATES.get(kind, ()):
            cases += [
                (kind, template, ("", *cues), " ####"),
                (kind, template, ("",), " 0%/2#"),
            ]
    return cases


def _pick_by_hash(options: str, *salt: str) -> str:
    return let(
        "options",
        options,
        f"options[int(pmod(xxhash64(id, {', '.join(salt)}), size(options)))]",
    )


def _fill_template(template: str) -> str:
    alphabet = lookup(
        "mark", {placeholder: list(chars) for placeholder, chars in _ALPHABETS.items()}
    )
    characters = f"transform(split({template}, ''), (mark, n) -> coalesce({_pick_by_hash(alphabet, template, 'n')}, mark))"
    is_luhn_valid = passes_luhn(f"concat({extract_digits('drawn')}, last)")
    check_digit = f"filter({literal(list(string.digits))}, last -> ({is_luhn_valid}) = endswith(drawn, '='))[0]"
    with_check_digit = f"IF(right(drawn, 1) IN ('=', '!'), concat(left(drawn, length(drawn) - 1), {check_digit}), drawn)"
    return let("drawn", f"array_join({characters}, '')", with_check_digit)


def planted_examples(docs: DataFrame, n_examples: int = 12_000) -> DataFrame:
    """Generate ``(text, spans)`` rows, each a short document passage with one synthetic value inserted.

    Digits and at signs are stripped from passages so they add no unlabelled PII. Examples with no passage (e.g. when
    there are fewer documents than examples) get no corpus context. The output depends only on the set of input texts.
    """
    passage = f"substring(text, int(pmod(xxhash64(text, 1), length(text))) + 1, {_PASSAGE_LENGTH})"
    passages_df = project(
        docs.filter("text != ''"),
        id=f"pmod(xxhash64(text), {n_examples})",
        passage=passage,
    )
    passages_df = aggregate(
        passages_df,
        "id",
        passage="regexp_replace(min_by(passage, xxhash64(passage)), '[0-9@]', '')",
    )

    cases = (
        struct(**dict(zip(("kind", "shape", "cues", "sequel"), map(literal, case))))
        for case in _cases()
    )
    examples_df = (
        docs.sparkSession.range(n_examples)
        .join(passages_df, "id", "left")
        .fillna("", "passage")
    )
    examples_df = with_columns_no_pushdown(
        examples_df, drawn_case=_pick_by_hash(f"array({', '.join(cases)})", "'case'")
    )

    cue = _pick_by_hash("drawn_case.cues", "'cue'")
    cue_separator = _pick_by_hash(
        literal([" ", ": ", " is ", " no. ", "="]), "'after cue'"
    )
    cue_prefix = f"coalesce(concat(nullif({cue}, ''), {cue_separator}), '')"
    separator = _pick_by_hash(
        literal([" ", " ", ", ", ". ", "\n", "! ", " | "]), "'gap'"
    )
    parts_df = with_columns_no_pushdown(
        examples_df,
        lead=f"concat(left(passage, {_PASSAGE_LENGTH // 2}), ' ', {cue_prefix})",
        value=_fill_template("drawn_case.shape"),
        rest=f"concat({_fill_template('drawn_case.sequel')}, {separator}, substring(passage, {_PASSAGE_LENGTH // 2 + 1}))",
    )
    span = struct(
        kind="drawn_case.kind", start="length(lead)", end="length(lead) + length(value)"
    )
    return project(
        parts_df,
        text="concat(lead, value, rest)",
        spans=f"filter(array({span}), one -> one.kind IS NOT NULL)",
    )
