"""Replace personal data with keyed surrogates of the same type and format.

Entities are found with patterns, and each distinct one gets one surrogate in
the whole corpus, drawn from a keyed hash: the same person, number or address
keeps the same stand-in everywhere, a phone number also with and without its
country code.  People are found by their titles, and then by their bare names in
the same text.  Card numbers count only with a right check digit.  Surrogates
keep gender, script, case, length and punctuation.  All draws are checked against each other and against
the real values; entities whose draw is taken draw again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import free_name, stored

# Titles before names, by the gender they tell.
MALE = "Mr|Herr|Señor|Monsieur|Signor|господин|г-н|Κύριος|κύριος"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Señorita|Madame|Mme|Signora|госпожа|г-жа|Κυρία|κυρία"
EITHER = "Dr|Prof"
_TITLE = f"(?:{MALE}|{FEMALE}|{EITHER})"
_NAME = r"\p{Lu}[\p{L}’'-]{0,29}\p{L}(?<![’']s)"

PERSON = rf"(?<![\p{{L}}\p{{N}}]){_TITLE}\.?[ \xA0]{_NAME}(?:[ \xA0]{_NAME}){{0,2}}"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
# Four numbers after one of these words are a version.
IP = r"(?<![\p{L}\p{N}.])(?<!(?i:version|release|build|firmware)[ ])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9A-Fa-f:]*[0-9])(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])"
SSN = r"(?<![\p{L}\p{N}+.-])(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])"
# Bank accounts: international numbers, and any number that is called one.
_ACCOUNT = r"(?:account|acct)(?:[ ](?:number|no))?[.]?[ ]?[:=#]?[ ]?"
ACCOUNT = rf"(?<![\p{{L}}\p{{N}}])(?:(?i:{_ACCOUNT})[0-9]{{6,17}}|[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[0-9A-Z]{{4}}){{2}}(?:[ ]?[0-9]{{4}}){{1,5}}(?:[ ]?[0-9A-Z]{{1,3}})?)(?![\p{{L}}\p{{N}}])"
CARD = r"(?<![\p{L}\p{N}])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\p{L}\p{N}])"
PHONE = r"(?<![\p{L}\p{N}+])\+?[0-9]{0,3}[ .-]?\([0-9]{2,5}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}+.-])[0-9]{3}[-.][0-9]{3}[-.][0-9]{4}(?![\p{L}\p{N}])"
_LABEL = r"(?:password|passwd|pwd|token|secret|api[_-]?key)[ ]?[=:][ ]?[\"']?"
# A quoted value ends at its own closing quote, any other at white space or a quote.
_VALUE = r"""(?:(?<=")[^"\r\n]{8,}(?=")|(?<=')[^'\r\n]{8,}(?=')|[^\s"']{8,})"""
SECRET = rf"(?i:{_LABEL}){_VALUE}|(?<![\p{{L}}\p{{N}}])AKIA[0-9A-Z]{{16}}(?![\p{{L}}\p{{N}}])"
ANY = "|".join((EMAIL, SECRET, ACCOUNT, IPV6, IP, CARD, SSN, PHONE, PERSON))
_IS_SECRET = rf"^(?:(?i:{_LABEL})|AKIA[0-9A-Z]{{16}}$)"
# Whatever has an entity has one of these; it is quicker to look for.
_HINT = rf"[0-9@]|{_TITLE}|(?i:password|passwd|pwd|token|secret|api[_-]?key)"

LATIN, CYRILLIC, GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
# Symbols of secrets that are replaced too; those that part a token or pad it stay.
SYMBOLS = "!#$%&*?@^~"
# Consonants, vowels, and endings of male, female and family names, by script.
SCRIPTS = {
    "latin": ("bdfgklmnprstv", "aeiou", "en", "ia", "er"),
    "cyrillic": ("бвгдклмнпрст", "аеиоу", "ан", "ина", "ко"),
    "greek": ("βγδκλμνπρστφ", "αειου", "ος", "ια", "ου"),
}


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _byte(i: str) -> str:
    """One of the 64 bytes of the hash ``h``, by place from 1, as a number."""
    return f"cast(conv(substr(h, pmod({i} - 1, 64) * 2 + 1, 2), 16, 10) as int)"


def _letter(letters: str, i: str) -> str:
    return f"substr('{letters}', {_byte(i)} % {len(letters)} + 1, 1)"


def _scrambled(value: str, symbols: str = "") -> str:
    """Other characters of the same class, script and case in each place;
    symbols stay, unless ``symbols`` has them."""
    other = f"when instr('{symbols}', c) > 0 then {_letter(symbols, 'i + 1')}" if symbols else ""
    return f"""element_at(transform(array({value} rlike '^[0-9a-f:]+$'), hex -> array_join(transform(split({value}, ''), (c, i) -> case
        when c rlike '[0-9]' then cast({_byte('i + 1')} % 10 as string)
        when hex and c != ':' then {_letter('abcdef', 'i + 1')}
        when c rlike '[a-z]' then {_letter(LATIN, 'i + 1')}
        when c rlike '[A-Z]' then upper({_letter(LATIN, 'i + 1')})
        when c rlike '\\\\p{{IsCyrillic}}' then {_letter(CYRILLIC, 'i + 1')}
        when c rlike '\\\\p{{IsGreek}}' then {_letter(GREEK, 'i + 1')}
        when c rlike '\\\\p{{L}}' then {_letter(LATIN, 'i + 1')}
        {other} else c end), '')), 1)"""


def _secret() -> str:
    """Later draws are longer, so that secrets of few characters never run out."""
    longer = f"if(draw = 0, '', array_join(transform(sequence(1, greatest(draw, 1)), i -> {_letter(LATIN, '64 - i')}), ''))"
    return f"concat({_scrambled('value', SYMBOLS)}, {longer})"


def _invented_name() -> str:
    """A name of the value's script with the ending of its kind; later draws
    are longer, so names never run out."""
    cases = []
    for script, (hard, soft, male, female, family) in SCRIPTS.items():
        body = f"array_join(transform(sequence(1, 3 + draw), i -> concat({_letter(hard, '2 * i')}, {_letter(soft, '2 * i + 1')})), '')"
        ending = f"case kind when 'male' then '{male}' when 'female' then '{female}' when 'family' then '{family}' else '' end"
        test = {"latin": "true", "cyrillic": "value rlike '\\\\p{IsCyrillic}'", "greek": "value rlike '\\\\p{IsGreek}'"}[script]
        cases.insert(0, f"when {test} then concat({body}, {ending})")
    return f"case {' '.join(cases)} end"


def _check_sum(digits: str) -> str:
    """The sum that a card's check digit brings to a multiple of ten, over the
    digits before it."""
    doubled = f"cast(substr(reverse({digits}), i, 1) as int) * if(i % 2 = 1, 2, 1)"
    return f"aggregate(sequence(1, length({digits})), 0, (s, i) -> s + {doubled} - if({doubled} > 9, 9, 0))"


def _is_other_number(raw: str) -> str:
    """SQL for whether ``raw`` only looks like a card number."""
    digits = f"regexp_replace({raw}, '[^0-9]', '')"
    total = f"{_check_sum(f'left({digits}, length({digits}) - 1)')} + cast(right({digits}, 1) as int)"
    return f"if({raw} rlike {_quoted('^(?:' + CARD + ')$')}, ({total}) % 10 != 0, false)"


def _surrogate() -> str:
    """SQL for the surrogate of (kind, value) under the hash ``h``."""
    digits = f"concat(left(value, 1), substr({_scrambled('value')}, 2))"
    body = f"left({digits}, length(value) - 1)"
    card = f"element_at(transform(array({body}), b -> concat(b, cast(pmod(-{_check_sum('b')}, 10) as string))), 1)"
    account = f"if(value rlike '^[A-Z]', concat(left(value, 2), substr({_scrambled('value')}, 3)), {digits})"
    host = "pmod(crc32(concat(key, substring_index(value, '@', -1))), 10000)"
    ending = "if(value rlike '[.](com|net|org)$', regexp_extract(value, '([a-z]+)$', 1), 'com')"
    return f"""case kind
        when 'email' then concat({_scrambled("substring_index(value, '@', 1)")}, '@mail', {host}, '.example.', {ending})
        when 'ip' then concat_ws('.', {', '.join(f"{_byte(str(i))} % 254 + 1" for i in range(1, 5))})
        when 'ipv6' then {_scrambled('value')}
        when 'account' then {account}
        when 'phone' then {digits}
        when 'ssn' then {digits}
        when 'card' then {card}
        when 'secret' then if(value like 'AKIA%', concat('AKIA', substr({_scrambled('value')}, 5)), {_secret()})
        else {_invented_name()} end"""


def _parts(raw: str) -> str:
    """SQL for the (kind, value) pairs that one found string stands for."""
    names = f"split(regexp_replace({raw}, {_quoted('^' + _TITLE + r'[.]?[ \xA0]')}, ''), {_quoted('[ \xA0]')})"
    gender = f"case when {raw} rlike {_quoted(f'^({FEMALE})[. \xA0]')} then 'female' when {raw} rlike {_quoted(f'^({MALE})[. \xA0]')} then 'male' else 'given' end"
    one = "array(struct('{}' as kind, {} as value))"
    digits = f"regexp_replace({raw}, '[^0-9]', '')"
    secret = f"regexp_replace({raw}, {_quoted('^(?i:' + _LABEL + ')')}, '')"
    account = f"regexp_replace({raw}, {_quoted('^(?i:' + _ACCOUNT + ')|[ ]')}, '')"
    return f"""case
        when {raw} rlike {_quoted(_IS_SECRET)} then {one.format('secret', secret)}
        when {raw} like '%@%' then {one.format('email', f'lower({raw})')}
        when {raw} rlike {_quoted('^(?:' + IP + ')$')} then {one.format('ip', raw)}
        when {raw} rlike {_quoted('^(?:' + IPV6 + ')$')} then {one.format('ipv6', f'lower({raw})')}
        when {raw} rlike {_quoted('^(?:' + ACCOUNT + ')$')} then {one.format('account', account)}
        when {raw} rlike {_quoted('^(?:' + CARD + ')$')} then {one.format('card', digits)}
        when {raw} rlike {_quoted('^(?:' + SSN + ')$')} then {one.format('ssn', digits)}
        when {raw} rlike '^[+0-9(. -]' then {one.format('phone', f'right({digits}, 10)')}
        else transform({names}, (n, i) -> struct(if(i = size({names}) - 1, 'family', {gender}) as kind, lower(n) as value)) end"""


def _rendered(raw: str, known: str) -> str:
    """SQL for ``raw`` with the surrogates of its parts in its own format."""
    # A first name whose title tells no gender takes the one that the text tells elsewhere.
    male, female = (f"map_contains_key({known}, concat('{kind} ', p.value))" for kind in ("male", "female"))
    kind = f"if(p.kind = 'given' and {male} != {female}, if({male}, 'male', 'female'), p.kind)"
    found = f"transform({_parts(raw)}, p -> element_at({known}, concat({kind}, ' ', p.value)))"
    name = f"regexp_extract({raw}, {_quoted('^' + _TITLE + r'[.]?[ \xA0]')}, 0)"
    label = f"regexp_extract({raw}, {_quoted('^(?i:' + _LABEL + ')')}, 0)"
    bare = f"coalesce({', '.join(f"element_at({known}, concat('{kind} ', lower({raw})))" for kind in ('family', 'male', 'female', 'given'))}, {raw})"
    account = f"regexp_extract({raw}, {_quoted('^(?i:' + _ACCOUNT + ')')}, 0)"
    # Digits go to their places from the right; a country code before them stays.
    right = f"length(regexp_replace(substr(number, i), '[^0-9A-Za-z]', ''))"
    place = f"if(substr(number, i, 1) rlike '[0-9A-Za-z]' and {right} <= length(stand_in), substr(stand_in, length(stand_in) - {right} + 1, 1), substr(number, i, 1))"
    spread = f"array_join(transform(sequence(1, length(number)), i -> {place}), '')"
    number = f"element_at(zip_with(array(substr({raw}, length({account}) + 1)), {found}, (number, stand_in) -> {spread}), 1)"
    return f"""case
        when {_is_other_number(raw)} then {raw}
        when {raw} rlike {_quoted(_IS_SECRET)} then concat({label}, element_at({found}, 1))
        when {raw} like '%@%' or {raw} rlike {_quoted('^(?:' + IP + ')$')} then element_at({found}, 1)
        when {raw} rlike {_quoted('^(?:' + IPV6 + ')$')} then if({raw} = upper({raw}), upper(element_at({found}, 1)), element_at({found}, 1))
        when {raw} rlike '^[+0-9(. -]' or {raw} rlike {_quoted('^(?:' + ACCOUNT + ')$')} then concat({account}, {number})
        when not {raw} rlike {_quoted('[ \xA0]')} then if({raw} = upper({raw}), upper({bare}), initcap({bare}))
        else concat({name}, if(substr({raw}, length({name}) + 1) = upper(substr({raw}, length({name}) + 1)), upper(array_join({found}, ' ')), initcap(array_join({found}, ' ')))) end"""


def _with_names(known: str) -> str:
    """SQL for the pattern of all entities and of the bare names in ``known``."""
    names = f"transform(filter(map_keys({known}), k -> k rlike '^(male|female|given|family) '), k -> substr(k, instr(k, ' ') + 1))"
    # Longer names come first, so that none is taken for its beginning.
    either = f"array_join(sort_array(array_distinct({names}), false), '|')"
    before, after = _quoted(ANY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), _quoted(r")(?![\p{L}\p{N}])")
    return f"if({either} = '', {_quoted(ANY)}, concat({before}, {either}, {after}))"


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, value) of ``entities``.

    No two values of a kind share a surrogate, and none equals a real value.
    A value whose draw is taken draws again until all differ.
    """
    left, done, draw = stored(entities.select("kind", "value").distinct(), "entities"), None, 0
    real = left
    while True:
        drawn = left.select("kind", "value", F.lit(key).alias("key"), F.lit(draw).alias("draw"), F.sha2(F.concat_ws("\0", F.lit(key), "kind", "value", F.lit(draw)), 512).alias("h"))
        drawn = drawn.select("kind", "value", F.expr(_surrogate()).alias("surrogate"))
        taken = real.select("kind", F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).join(taken, ["kind", "surrogate"], "left_anti")
        first = stored(first.select("kind", "value", "surrogate"), "surrogates")
        done = first if done is None else done.union(first)
        left = stored(left.join(first, ["kind", "value"], "left_anti"), "entities")
        if left.isEmpty():
            return done
        if (draw := draw + 1) > 100:
            raise ValueError("more values than their format has surrogates for")


def replace_personal_data(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data and secrets in column ``text``.

    Everything else, null and empty texts included, stays as it is, and so do
    all other columns.  ``count`` names a column to add with the number of
    strings replaced.  Repeated texts are all treated alike.
    """
    columns = df.columns
    digest, known, found = (free_name(df, n) for n in ("digest", "known", "found"))
    pattern = free_name(df, "pattern")
    own = f"`{text}`"
    has = F.expr(f"coalesce({own} rlike {_quoted(_HINT)} and {own} rlike {_quoted(ANY)}, false)")
    without, having = df.where(~has), df.where(has)
    matches = F.expr(f"filter(regexp_extract_all({own}, {_quoted(ANY)}, 0), raw -> not {_is_other_number('raw')})")
    parts = having.select(F.md5(own).alias("digest"), F.explode(F.array_distinct(matches)).alias("raw")).distinct()
    parts = stored(parts.select("digest", F.explode(F.expr(_parts("raw"))).alias("part")).select("digest", "part.*").distinct(), "parts")
    table = surrogate_table(parts, key)
    by_text = parts.join(table, ["kind", "value"]).groupBy(F.col("digest").alias(digest)).agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "value"), "surrogate"))).alias(known)
    )
    joined = having.withColumn(digest, F.md5(own)).join(by_text, digest, "left")
    joined = joined.withColumn(known, F.coalesce(known, F.expr("cast(map() as map<string, string>)"))).withColumn(pattern, F.expr(_with_names(known)))
    joined = joined.withColumn(found, F.expr(f"regexp_extract_all({own}, {pattern}, 0)"))
    between = f"split({own}, {pattern}, -1)"
    stand_ins = f"transform({found}, raw -> {_rendered('raw', known)})"
    replaced = F.expr(f"array_join(flatten(zip_with({between}, {stand_ins}, (before, found) -> array(before, found))), '')")
    extra = [] if count is None else [F.expr(f"size(filter({found}, raw -> not {_is_other_number('raw')}))").alias(count)]
    changed = joined.select(*(replaced.alias(c) if c == text else F.col(f"`{c}`") for c in columns), *extra)
    return without.select("*", *([] if count is None else [F.lit(0).alias(count)])).union(changed)
