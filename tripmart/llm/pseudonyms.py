"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, phone numbers, social security numbers, payment cards, IPv4
addresses and dates are found by pattern and checked (card checksum, address
ranges, calendar). Each is replaced by another value of the same format, made
by a keyed Feistel network. That is a permutation: with one key, equal values
get equal pseudonyms in every document, and different values stay different.
Only IPv4 addresses, and dates written without leading zeros, may change their
length.

Phone numbers are found in North American form, with or without separators, and
in international form, from "+" on. Other countries' numbers without their
country code aren't found. Dates are found as 1984-02-29, 29.2.1984, 2/29/1984
and 29/2/1984, also with leading zeros, but not with two-digit years or names of months.

Built from Spark's own functions only. The key is a literal of the query plan,
so keep plans and event logs of such jobs as private as the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8

# A domain has up to 127 labels of up to 63 characters. Without that bound, a long row of dots would exhaust the matcher's stack.
EMAIL = r"[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,}"
# Without separators, only area codes and exchanges that can exist count, which leaves out times in seconds,
# and digits within words and hexadecimal numbers don't.
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?:\+1[ .-]?|(?<!\w)(?:1[ -]?)?)[2-9]\d{2}[2-9]\d{6}(?!\w)"
COUNTRY = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2}"
# Signed decimals, such as positions on a map, aren't phone numbers.
INTERNATIONAL = rf"\+(?!\d+\.\d+(?!\.?\d))(?:{COUNTRY})(?:[ .-]?\(\d{{1,4}}\))?(?:[ ./-]?\d){{6,12}}"
SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}"
# An e-mail address starts where no other character of one precedes; numbers aren't part of longer numbers.
ANY = (
    rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
    rf"|(?<![\d.])(?=[\d(+])(?:{PHONE}|{INTERNATIONAL}|{SOCIAL_SECURITY}|{ADDRESS}|{DATE}|{CARD})(?!\d|\.\d)"
)

# The dates that stay dates: 1900 to 2099 has 17 * 4297 days.
FIRST_DATE = "1900-01-01"
DATE_SIDES = (17, 4297)
# A date is read by the first layout that fits it.
LAYOUTS = ("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy", "d/M/yyyy")
# More steps than any date needs to come to another one on its side of the twelfth.
MOST_STEPS = 200


def keyed_number(key: str, *parts: Column) -> Column:
    """A number of 60 bits that depends on the key and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def permute_pair(key: str, kind: str, left: Column, right: Column, left_size, right_size) -> Column:
    """Permutes pairs of numbers below the two sizes; a struct of ``a`` and ``b``."""
    sizes = [x if isinstance(x, Column) else F.lit(x).cast("long") for x in (left_size, right_size)]

    def one_round(pair: Column, i: Column) -> Column:
        size = F.when(i % 2 == 1, sizes[0]).otherwise(sizes[1])
        moved = (pair["a"] + keyed_number(key, F.lit(kind), i, pair["b"]) % size) % size
        return F.struct(pair["b"].alias("a"), moved.alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permutes the digit strings of each length from 2 to 18."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = permute_pair(key, kind, digits.substr(F.lit(1), half), digits.substr(half + 1, rest), size(half), size(rest))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))[0]


def permute_letters(key: str, kind: str, text: Column) -> Column:
    """Permutes strings of one shape: letters stay letters of the same case, digits stay digits, the rest stays."""
    half = F.floor(F.length(text) / 2).cast("int")

    def shifted(side: Column, i: Column, other: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other), 256)

        def one(char: Column, at: Column) -> Column:
            step = F.conv(F.substr(stream, at % 31 * 2 + 1, F.lit(4)), 16, 10).cast("int")
            turn = lambda first, size: F.char((F.ascii(char) - first + step) % size + first)
            return F.when(char.rlike("[a-z]"), turn(97, 26)).when(char.rlike("[A-Z]"), turn(65, 26)).when(char.rlike("[0-9]"), turn(48, 10)).otherwise(char)

        return F.array_join(F.transform(F.split(side, ""), one), "")

    start = F.struct(text.substr(F.lit(1), half).alias("a"), text.substr(half + 1, F.length(text)).alias("b"))
    ended = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda pair, i: F.struct(pair["b"].alias("a"), shifted(pair["a"], i, pair["b"]).alias("b"))
    )
    return F.transform(F.array(ended), lambda p: F.concat(p["a"], p["b"]))[0]


def checksum(digits: Column, first_weight: int) -> Column:
    """The card checksum's sum, from the last digit on; the last digit weighs ``first_weight``, the one before it the other of 1 and 2."""

    def weighed(char: Column, i: Column) -> Column:
        value = char.cast("int") * ((i + (first_weight - 1)) % 2 + 1)
        return value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda total, x: total + x)


def with_digits(shape: Column, digits: Column) -> Column:
    """Puts the digits in order in place of those of ``shape``."""
    counted = lambda i: F.length(F.regexp_replace(shape.substr(F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(shape, ""), lambda char, i: F.when(char.rlike("[0-9]"), digits.substr(counted(i), F.lit(1))).otherwise(char)), "")


def permute_date(key: str, value: Column) -> Column:
    """Permutes the dates of each layout; null for what isn't a date from 1900 to 2099.

    With slashes, days up to the twelfth could be months. They stay up to the
    twelfth, and later days stay later: the pseudonym can be read in the same
    ways as the date, and no two dates get the same one. For this, the
    permutation is repeated until it comes to such a day.
    """
    first = F.lit(FIRST_DATE).cast("date")
    left, right = DATE_SIDES
    read = {layout: F.try_to_date(value, layout) for layout in LAYOUTS}
    day = F.datediff(F.coalesce(*read.values()), first).cast("long")
    early = lambda x: F.dayofmonth(F.date_add(first, x.cast("int"))) <= 12

    def step(at: Column) -> Column:
        moved = permute_pair(key, "date", F.floor(at / right), at % right, left, right)
        return F.transform(F.array(moved), lambda p: p["a"] * right + p["b"])[0]

    steps = F.sequence(F.lit(1), F.when(value.contains("/"), MOST_STEPS).otherwise(1))
    moved = F.aggregate(steps, day, lambda at, i: F.when((i == 1) | (early(at) != early(day)), step(at)).otherwise(at))
    written = lambda n: F.coalesce(*[F.when(x.isNotNull(), F.date_format(F.date_add(first, n.cast("int")), layout)) for layout, x in read.items()])
    return F.when(day.between(0, left * right - 1), F.transform(F.array(moved), written)[0])


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; a value that fails its check stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")

    local = F.substring_index(value, "@", 1)
    email = F.concat(permute_letters(key, "email", local), value.substr(F.length(local) + 1, F.length(value)))

    country = digits.substr(F.lit(1), F.length(digits) - 10)
    phone = with_digits(value, F.concat(country, permute_digits(key, "phone", F.right(digits, F.lit(10)))))

    code = F.regexp_extract(value, rf"^\+({COUNTRY})", 1)
    national = permute_digits(key, "phone", digits.substr(F.length(code) + 1, F.length(digits)))
    international = with_digits(value, F.concat(code, national))

    payload = permute_digits(key, "card", digits.substr(F.lit(1), F.length(digits) - 1))
    card = F.transform(F.array(payload), lambda p: with_digits(value, F.concat(p, ((10 - checksum(p, 2) % 10) % 10).cast("string"))))[0]

    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    pair = permute_pair(key, "address", octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), 65536, 65536)
    parts = lambda x: [F.floor(x / 256).cast("string"), (x % 256).cast("string")]
    address = F.transform(F.array(pair), lambda p: F.concat_ws(".", *parts(p["a"]), *parts(p["b"])))[0]
    in_range = F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256)

    return (
        F.when(value.contains("@"), email)
        .when(is_a(DATE), F.coalesce(permute_date(key, value), value))
        .when(is_a(SOCIAL_SECURITY), with_digits(value, permute_digits(key, "social", digits)))
        .when(is_a(ADDRESS), F.when(in_range, address).otherwise(value))
        .when(is_a(PHONE), phone)
        .when(is_a(INTERNATIONAL), international)
        .when(checksum(digits, 1) % 10 == 0, card)
        .otherwise(value)
    )


def pseudonymise(documents: DataFrame, text: str, key: str) -> DataFrame:
    """Replaces personal data in a text column; all other columns, and null and clean texts, stay as they are."""
    found, column = "_personal_data", F.col(text)
    marked = documents.withColumn(found, F.regexp_extract_all(column, F.lit(ANY), F.lit(0)))
    others = F.split(column, ANY)
    joined = F.array_join(F.transform(others, lambda part, i: F.concat(part, F.coalesce(pseudonym(key, F.get(F.col(found), i)), F.lit("")))), "")
    return marked.withColumn(text, F.when(F.size(found) > 0, joined).otherwise(column)).drop(found)
