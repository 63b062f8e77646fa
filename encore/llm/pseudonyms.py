"""Pseudonyms that keep the format of personal data, with built-in Spark functions only.

Each validated value is permuted within its own format by a keyed Feistel network, so a
card number stays a card number with a right check digit, a date stays a date, and an
address a valid address.  The same value gets the same pseudonym in every document, and
different values of a format get different ones.

A Feistel network splits a number in two parts and changes each in turn by a keyed hash of
the other, modulo the part's size; any such chain of steps is a permutation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import free_names

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is looked for, in order of precedence where two could start at one place.
FORMATS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "credential": r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "date": r"(?<![\d.-])(?:(?:1[89]|20|21)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:1[89]|20|21)\d\d)(?![\d-]|[./]\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\d+(-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\d-])",
    "security number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
#: Numbers written like a card's, without and with gaps, and what may not stand before and after them.
UNBROKEN = r"\d{13,19}"
GROUPED = r"\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5}"
BEFORE_CARD, AFTER_CARD = r"(?<![\d.-])", r"(?![\d-]|\.\d)"


#: Country calling codes of one and two digits; all others have three.
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

FIRST_DAY, DAYS = "1800-01-01", (189, 773)  # 400 years of the calendar have 189 * 773 days


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 512)


def _whole(expression: Column) -> Column:
    return expression.cast("bigint")


def permuted_number(number: Column, left: Column, right: Column, key: str, purpose: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right`` (at most 10**18)."""
    def step(state: Column, r: Column) -> Column:
        even = r % 2 == 0
        digest = _digest(key, F.lit(purpose), r, F.when(even, state["b"]).otherwise(state["a"]))
        added = _whole(F.conv(F.substring(digest, 1, 14), 16, 10))
        return F.struct(
            F.when(even, (state["a"] + added) % left).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise((state["b"] + added) % right).alias("b"),
        )

    parts = F.struct(_whole((number - number % right) / right).alias("a"), (number % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), parts, step, lambda s: s["a"] * right + s["b"])


def permuted_characters(value: Column, letters: int, key: str, purpose: str) -> Column:
    """A keyed permutation of the texts with the value's pattern of digits and letters.

    Digits stay digits and letters letters of the same case, the first ``letters`` of the
    alphabet being permuted; other characters stay.
    """
    def moved(part: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            # A digest lasts for 64 characters; longer parts go on with digests of it.
            source = F.when(i < 64, digest).otherwise(F.sha2(F.concat(digest, F.floor(i / 64).cast("string")), 512))
            by = F.conv(F.substr(source, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
            within = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)
            return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", letters))
                    .when(c.between("A", "Z"), within("A", letters)).otherwise(c))

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def step(state: Column, r: Column) -> Column:
        even = r % 2 == 0
        digest = _digest(key, F.lit(purpose), r, F.when(even, state["b"]).otherwise(state["a"]))
        return F.struct(
            F.when(even, moved(state["a"], digest)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved(state["b"], digest)).alias("b"),
        )

    half = F.ceil(F.length(value) / 2).cast("int")
    parts = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), parts, step, lambda s: F.concat(s["a"], s["b"]))


def _permuted_digits(digits: Column, key: str, purpose: str) -> Column:
    """Permute a string of digits; of more than 18 the last 18."""
    count = F.least(F.length(digits), F.lit(18))
    left = _whole(F.pow(F.lit(10), F.floor(count / 2)))
    right = _whole(F.pow(F.lit(10), count - F.floor(count / 2)))
    number = permuted_number(_whole(F.right(digits, count)), left, right, key, purpose)
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - count), F.lpad(number.cast("string"), count, F.lit("0")))


def _check_sum(body: Column) -> Column:
    """Luhn sum of the digits before a check digit: every other one doubled, from the last."""
    def weighed(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(F.split(F.reverse(body), ""), weighed), F.lit(0), lambda a, x: a + x)


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` pass the Luhn check."""
    return F.pmod(-_check_sum(body), F.lit(10)).cast("string")


def _permuted_card(digits: Column, key: str) -> Column:
    """Permute all but the last digit, which becomes the new check digit."""
    new = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.concat(new, _check_digit(new))


def _passes_check(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check, as a card number's do."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.right(digits, F.lit(1)) == _check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1))


def _value_pattern(text: Column) -> Column:
    """The pattern by which the personal values in ``text`` are found.

    A card number or an address can begin within groups of digits that only look like a card
    number, so of grouped numbers the pattern lists those that pass the check.  Nothing begins
    within an unbroken number; these are all found, and checked afterwards.
    """
    alike = F.regexp_extract_all(text, F.lit(f"{BEFORE_CARD}(?=({GROUPED}){AFTER_CARD})"), 1)
    cards = F.concat(F.array(F.lit(UNBROKEN)), F.filter(F.array_distinct(alike), _passes_check))
    return F.concat(F.lit("|".join(FORMATS.values()) + f"|{BEFORE_CARD}(?:"), F.array_join(cards, "|"), F.lit(f"){AFTER_CARD}"))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["used"] + 1, F.lit(1))).otherwise(c)).alias("text"),
            (state["used"] + F.when(is_digit, 1).otherwise(0)).alias("used"),
        )

    return F.aggregate(F.split(value, ""), start, put, lambda s: s["text"])


def _permuted_date(value: Column, key: str) -> Column:
    """Another day of the same 400 years, written alike; what isn't a date stays.

    A date with slashes is read day first where that is possible.  Those that can only be
    read month first are permuted among themselves: again until the day is above 12.
    """
    first = F.lit(FIRST_DAY).cast("date")
    as_date = lambda number: F.date_add(first, number.cast("int"))
    again = lambda number: permuted_number(number, *[F.lit(x).cast("bigint") for x in DAYS], key, "date")
    late = lambda number: F.aggregate(
        F.sequence(F.lit(0), F.lit(99)), number, lambda n, i: F.when((i == 0) | (F.dayofmonth(as_date(n)) <= 12), again(n)).otherwise(n))
    out = value
    for pattern, written, permute in (("MM/dd/yyyy", "/", late), ("dd/MM/yyyy", "/", again), ("dd.MM.yyyy", ".", again), ("yyyy-MM-dd", "-", again)):
        day = F.to_date(F.try_to_timestamp(value, F.lit(pattern)))
        moved = F.date_format(as_date(permute(_whole(F.datediff(day, first)))), pattern)
        out = F.when(value.contains(written) & day.isNotNull(), moved).otherwise(out)
    return out


def _permuted_address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    half = F.lit(2**16).cast("bigint")
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda a, x: a * 256 + _whole(x))
    new = permuted_number(number, half, half, key, "address")
    return F.aggregate(
        F.array(*[F.lit(x) for x in (24, 16, 8, 0)]), F.struct(F.lit("").alias("text"), new.alias("left")),
        lambda s, bits: F.struct(
            F.concat(s["text"], F.when(bits < 24, ".").otherwise(""), F.call_function("shiftright", s["left"], bits).bitwiseAND(F.lit(255)).cast("string")).alias("text"),
            s["left"].alias("left")),
        lambda s: s["text"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value of the ``FORMATS``, or of a card number."""
    digits = F.regexp_replace(value, r"\D", "")
    country = F.regexp_extract(value, CALLING_CODE, 0)
    local = F.substr(value, F.length(country) + 1)
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(permuted_characters(name, 26, key, "email"), F.substr(value, F.length(name) + 1)))
        .when(value.rlike(rf"^{FORMATS['credential']}$"), permuted_characters(value, 6, key, "credential"))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _permuted_address(value, key))
        .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})$"), _permuted_date(value, key))
        .when(value.rlike(r"^[+(]|^\d{3}[-.]\d"), F.concat(country, _refilled(local, _permuted_digits(F.regexp_replace(local, r"\D", ""), key, "phone"))))
        .otherwise(_refilled(value, _permuted_card(digits, key)))
    )


def pseudonymize(docs: DataFrame, text: str, key: str, replaced: str = "replaced") -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its pseudonym.

    Adds ``replaced``, the number of values found (underscores are added if the name is
    taken).  Null stays null with 0 values; a text without such values stays as it is, and so
    do order numbers, times and the like that only look like a card number.
    Whoever has ``key`` can link pseudonyms to values, so it is kept apart from the data.
    """
    replaced, found, pattern = free_names(docs, replaced, "found", "pattern")
    personal = lambda v: ~v.rlike(f"^{UNBROKEN}$") | _passes_check(v)
    values = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.col(pattern), 0)).otherwise(F.array().cast("array<string>"))
    parts = F.zip_with(
        F.split(text, F.col(pattern), -1), F.transform(F.col(found), lambda v: F.when(personal(v), pseudonym(v, key)).otherwise(v)),
        lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))))
    marked = docs.withColumn(pattern, _value_pattern(F.col(text))).withColumn(found, values)
    new = F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(F.col(text))
    return marked.select(*[new.alias(c) if c == text else F.col(c) for c in docs.columns], F.size(F.filter(found, personal)).alias(replaced))
