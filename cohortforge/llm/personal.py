"""Replacing personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What is looked for, in order of precedence; every entity starts after no letter or digit.
# Repeats are possessive, and an address starts where its run of characters does: so a long run takes one try.
EMAIL = r"(?<![_.%+-])[\p{L}\p{N}_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
PREFIX = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-)"
TOKEN = rf"{PREFIX}[0-9A-Za-z_-]{{16,255}}"
ACCOUNT = r"[A-Z]{2}\d{2}(?:(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?|(?: ?\d{4}){2} ?\d{3})(?![0-9A-Za-z])"
_GROUP = r"[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![0-9A-Za-z:])"
ADDRESS = rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?:3[47]\d{2}[ -]\d{6}[ -]\d{5}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)"
# Numbers with a country code, and national ones as written in France, Germany, Britain, Spain and America.
_NATIONAL = (r"0[1-9](?:[ .-]?\d{2}){4}", r"0\d{2,4}[ /-]\d{5,8}", r"0\d{2,4} \d{3,4} \d{3,4}", r"[6-9]\d{2}(?: \d{3}){2}", r"[6-9]\d{2}(?: \d{2}){3}", r"[2-9]\d{2}[2-9]\d{6}")
OTHER_PHONE = rf"(?<!\d[.,])(?:\+[1-9](?:[ ./()-]{{0,2}}\d){{7,14}}|{'|'.join(_NATIONAL)})(?![.,]?\d)"
SOCIAL = r"\d{3}-\d{2}-\d{4}(?!\d)"
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Herr", "Frau", "Señor", "Señora", "Madame", "Monsieur", "Господин", "Госпожа", "Κύριος", "Κυρία")
PERSON = rf"(?:{'|'.join(x.replace('.', '[.]') for x in TITLES)})(?: \p{{Lu}}\p{{Ll}}+){{1,2}}"
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join((EMAIL, TOKEN, SECRET, ACCOUNT, LONG_ADDRESS, ADDRESS, PHONE, CARD, SOCIAL, OTHER_PHONE, PERSON))})"
# Country codes of one, two and three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
MOST_CLASHES = 10_000


def _digest(key: str, value: Column, attempt: Column) -> Column:
    return F.sha2(F.concat(F.lit(key), F.lit("|"), attempt.cast("string"), F.lit("|"), value), 256)


def _number(hex_digits: Column) -> Column:
    return F.conv(F.substring(hex_digits, 1, 14), 16, 10).cast("long")


def _permuted(key: str, values: Column) -> Column:
    """A keyed one-to-one change of number pairs (left, right) below (many_left, many_right):
    each half in turn is shifted by a digest of the other."""

    def turn(pairs: Column, i: int) -> Column:
        moved, other = ("left", "right") if i % 2 == 0 else ("right", "left")

        def shifted(x: Column) -> Column:
            shift = _number(_digest(key, x[other].cast("string"), F.lit(i)))
            return x.withField(moved, (x[moved] + shift) % x[f"many_{moved}"])

        return F.transform(pairs, shifted)

    return reduce(turn, range(4), values)


def _luhn(digits: Column) -> Column:
    """The check digit of a card number without its last digit."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = backwards.substr(i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return (F.lit(10) - F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10) % 10


def _pair(value: Column) -> Column:
    """A value's changing digits, or an address's halves, as the pair that is permuted."""
    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    digits = _digits(value)
    half = F.floor(F.length(digits) / 2).cast("int")
    ten = lambda n: F.pow(F.lit(10.0), n).cast("long")
    address = F.struct(
        (octet(0) * 256 + octet(1)).alias("left"), (octet(2) * 256 + octet(3)).alias("right"), F.lit(65536).cast("long").alias("many_left"), F.lit(65536).cast("long").alias("many_right")
    )
    number = F.struct(
        digits.substr(F.lit(1), half).cast("long").alias("left"),
        digits.substr(half + 1, F.length(digits)).cast("long").alias("right"),
        ten(half).alias("many_left"),
        ten(F.length(digits) - half).alias("many_right"),
    )
    none = F.struct(*(F.lit(1).cast("long").alias(n) for n in ("left", "right", "many_left", "many_right")))
    return F.when(_is(value, ADDRESS), address).when(_is_number(value), number).otherwise(none)


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _is_number(value: Column) -> Column:
    return value.rlike(r"^[\d+(][\d ()/.+-]*$")


def _is_card(value: Column) -> Column:
    return _is(value, CARD)


def _lead(value: Column) -> Column:
    """What stays of a number: the country code, and the first digit with what is before."""
    return F.regexp_extract(value, rf"^(?:{COUNTRY})?\D*\d", 0)


def _digits(value: Column) -> Column:
    """The digits that change: all after the lead but a card's check digit."""
    plain = F.regexp_replace(value.substr(F.length(_lead(value)) + 1, F.length(value)), r"\D", "")
    return F.when(_is_card(value), plain.substr(F.lit(1), F.length(plain) - 1)).otherwise(plain)


def _in_format(value: Column, pair: Column) -> Column:
    """The permuted digits, written where the old ones stood."""
    lead, digits = _lead(value), _digits(value)
    rest = value.substr(F.length(lead) + 1, F.length(value))
    half = F.floor(F.length(digits) / 2).cast("int")
    fresh = F.concat(F.lpad(pair["left"].cast("string"), half, F.lit("0")), F.lpad(pair["right"].cast("string"), F.length(digits) - half, F.lit("0")))
    # A check digit keeps its distance from the right one, so valid numbers stay valid.
    first = F.regexp_replace(lead, r"\D", "")
    last = F.regexp_extract(value, r"(\d)\D*$", 1)
    check = (_luhn(F.concat(first, fresh)) + last.cast("int") - _luhn(F.concat(first, digits)) + 10) % 10
    fresh = F.when(_is_card(value), F.concat(fresh, check.cast("string"))).otherwise(fresh)
    seen = lambda i: F.length(F.regexp_replace(rest.substr(F.lit(1), i), r"\D", ""))
    one = lambda i: rest.substr(i, F.lit(1))
    written = F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.when(one(i).rlike(r"\d"), fresh.substr(seen(i), F.lit(1))).otherwise(one(i)))
    return F.concat(lead, F.array_join(written, ""))


def _same_kinds(value: Column, digest: Column) -> Column:
    """Digits for digits, and small and capital letters for such, drawn from a digest."""
    drawn = lambda i: digest.substr((i - 1) % 64 + 1, F.lit(1))
    letter = lambda i: F.translate(drawn(i), "0123456789abcdef", "abcdefghijklmnop")

    def one(i: Column) -> Column:
        old = value.substr(i, F.lit(1))
        digit = F.translate(drawn(i), "abcdef", "012345")
        return F.when(old.rlike("[0-9]"), digit).when(old.rlike("[a-z]"), letter(i)).when(old.rlike("[A-Z]"), F.upper(letter(i))).otherwise(old)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), one), "")


def _account(value: Column, digest: Column) -> Column:
    """An account number of the same country and format, with right check digits."""
    country, fresh = value.substr(1, 2), _same_kinds(value.substr(F.lit(5), F.length(value)), digest)
    plain = F.concat(F.replace(fresh, F.lit(" "), F.lit("")), country, F.lit("00"))

    def rest(before: Column, i: Column) -> Column:
        code = F.ascii(plain.substr(i, F.lit(1)))
        return F.when(code >= 65, (before * 100 + code - 55) % 97).otherwise((before * 10 + code - 48) % 97)

    check = F.lit(98) - F.aggregate(F.sequence(F.lit(1), F.length(plain)), F.lit(0), rest)
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), fresh)


def _syllables(digest: Column, last: Column) -> Column:
    """A name of six syllables, in the script and with the final letter of the old one."""
    consonants = F.translate(digest, "0123456789abcdef", "bdfgklmnprstvzhj")
    vowels = F.translate(F.reverse(digest), "0123456789abcdef", "aeiouaeiouaeioua")
    letters = F.array(*(x for i in range(1, 7) for x in (consonants.substr(i, 1), vowels.substr(i, 1))))
    latin = F.array_join(letters, "")
    cyrillic = F.translate(latin, "bdfgklmnprstvzhjaeiou", "бдфгклмнпрствзхжаеиоу")
    greek = F.translate(latin, "bdfgklmnprstvzhjaeiou", "βδφγκλμνπρστχζθξαειου")
    name = F.when(last.rlike(r"\p{IsCyrillic}"), cyrillic).when(last.rlike(r"\p{IsGreek}"), greek).otherwise(latin)
    return F.initcap(F.concat(name, last))


def _name(digest: Column, old: Column) -> Column:
    return _syllables(digest, old.substr(F.length(old), F.lit(1)))


def _other_mentions(text: Column, entities: Column) -> Column:
    """A pattern for the names that a text gives after a title, wherever they stand; NULL if none."""
    persons = F.filter(entities, lambda x: x.rlike(f"^(?:{PERSON})$"))
    names = F.array_distinct(F.flatten(F.transform(persons, lambda x: F.slice(F.split(x, " "), 2, 2))))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, whole)


def _surrogates(key: str, values: Column, attempts: dict[str, int]) -> Column:
    """A surrogate for each value of an array."""
    tries = F.create_map(*(F.lit(x) for item in attempts.items() for x in item)) if attempts else None

    def surrogate(value: Column, pair: Column) -> Column:
        attempt = F.coalesce(tries[_canonical(value)], F.lit(0)) if attempts else F.lit(0)
        of = lambda x: _digest(key, x, attempt)
        letters = lambda x, n: F.translate(of(x).substr(1, n), "0123456789abcdef", "abcdefghijklmnop")
        low = F.lower(value)
        email = F.concat(letters(low, 16), F.lit("@"), letters(F.split(low, "@")[1], 8), F.lit(".example.com"))
        address = F.concat_ws(".", *(F.shiftright(pair[s], n).bitwiseAND(255).cast("string") for s, n in (("left", 8), ("left", 0), ("right", 8), ("right", 0))))
        words = F.split(value, " ")
        named = F.transform(F.slice(words, 2, 2), lambda w: _name(of(w), w))
        person = F.concat_ws(" ", words[0], F.array_join(named, " "))
        return (
            F.when(value.contains("@"), email)
            .when(_is(value, TOKEN), F.concat(F.regexp_extract(value, PREFIX, 0), _same_kinds(F.regexp_replace(value, f"^{PREFIX}", ""), of(value))))
            .when(_is(value, SECRET), F.when(value.rlike("[A-F]"), F.upper(of(value))).otherwise(of(value)).substr(F.lit(1), F.length(value)))
            .when(_is(value, ACCOUNT), _account(value, of(value)))
            .when(_is(value, LONG_ADDRESS), F.concat_ws(":", *(of(low).substr(i, 4) for i in range(1, 33, 4))))
            .when(_is(value, ADDRESS), address)
            .when(_is_number(value), _in_format(value, pair))
            .otherwise(person)
        )

    return F.zip_with(values, _permuted(key, F.transform(values, _pair)), surrogate)


def _canonical(value: Column) -> Column:
    """One form for all spellings of an entity."""
    return F.when(value.contains("@"), F.lower(value)).otherwise(value)


def _entities(text: Column) -> Column:
    """The entities of a text in order. One without digits, @ and titles has none, which
    is much cheaper to see than to search."""
    may = reduce(lambda a, b: a | b, (text.contains(x) for x in TITLES), text.rlike(f"[0-9@]|{PREFIX}"))
    return F.when(may, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _clashes(docs: DataFrame, key: str) -> dict[str, int]:
    """Entities whose first surrogates another entity has too, with the try that is free.
    Clashes are rare by chance, so a number above the bound means a fault and raises."""
    found = docs.select(F.explode_outer(_entities(F.col("text"))).alias("value"))
    # Entities are small but slow to draw for, so they are dealt to all tasks whatever their size.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entities = found.filter("value is not null").select(_canonical(F.col("value")).alias("value")).distinct().repartition(parts, "value")
    attempts: dict[str, int] = {}
    while True:
        given = entities.select("value", _surrogates(key, F.array("value"), attempts)[0].alias("surrogate")).checkpoint()
        shared = given.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n")).filter("n > 1")
        again = given.join(shared, "surrogate").filter("value <> first").select("value").limit(MOST_CLASHES + 1).collect()
        if len(again) > MOST_CLASHES:
            raise ValueError("too many entities share a surrogate")
        if not again:
            return attempts
        attempts |= {r.value: attempts.get(r.value, 0) + 1 for r in again}
        entities = given.select("value")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and network addresses, phone, card, account and social security numbers,
    access tokens and names after a title by surrogates.

    A surrogate depends on the entity and the secret ``key`` only, so all mentions of an
    entity stay linked across the corpus. Numbers go through a keyed one-to-one change
    that keeps their format, country code, first digit and check digit; names keep title, script and
    final letter, and with them their gender. Surrogates that two entities would share
    are found over the whole corpus and drawn again.

    Once a text gives a name after a title, its words are replaced wherever they stand in that text.

    Returns the columns of ``docs`` with ``text`` changed, and ``n_replaced``, which
    replaces a column of that name. A null text stays null with 0 replaced; a text without
    entities stays as it is; repeated rows change alike; an empty table stays empty.
    """
    attempts = _clashes(docs, key)
    columns = [name for name in docs.columns if name != "n_replaced"]
    text = F.col("text")
    found = docs.select(*columns, _entities(text).alias("_entities"))
    # Between the entities, names are looked for that the text gives after a title.
    found = found.withColumn("_names", _other_mentions(text, F.col("_entities")))
    found = found.withColumn("_between", F.when(F.size("_entities") > 0, F.split(text, ENTITY, -1)))
    mentions = lambda part: F.regexp_extract_all(part, F.col("_names"), F.lit(0))
    name = lambda old: _name(_digest(key, old, F.lit(0)), old)
    joined = lambda parts, fresh: F.array_join(F.zip_with(parts, F.concat(fresh, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    renamed = F.transform("_between", lambda part: joined(F.split(part, F.col("_names"), -1), F.transform(mentions(part), name)))
    between = F.when(F.col("_names").isNotNull(), renamed).otherwise(F.col("_between"))
    more = F.aggregate("_between", F.lit(0), lambda n, part: n + F.size(mentions(part)))
    changed = joined(between, _surrogates(key, F.col("_entities"), attempts))
    count = F.coalesce(F.size("_entities"), F.lit(0)) + F.when(F.col("_names").isNotNull(), more).otherwise(0)
    return found.select(*(F.when(count > 0, changed).otherwise(text).alias(x) if x == "text" else F.col(f"`{x}`") for x in columns), count.alias("n_replaced"))
