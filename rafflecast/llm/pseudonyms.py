"""Format-preserving pseudonyms for personal data in texts, as SQL expressions.

Each value that passes its check is replaced by a keyed permutation of itself within its
format: card numbers (Luhn digit valid before and after), IBANs (check digits likewise),
social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099, and the
local part of mail addresses. Dates are read day first, or month first where that fails.
The permutations are Feistel networks with SHA-256 rounds, so equal values stay equal in
all documents, however they are spaced, different ones stay different, and only the key
links them to the original.

A null text stays null. Text without such values is returned as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rafflecast.llm.expressions import let

ROUNDS = 8

_START, _END = r"(?<![A-Za-z0-9_])", r"(?![A-Za-z0-9_])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DATE = r"\d{4}-\d{1,2}-\d{1,2}"
DAY_DATE = r"\d{1,2}[/.]\d{1,2}[/.]\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
CARD = r"(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})"
PHONE = (r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}"
         r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\d{3}[ .-]\d{3}[ .-]\d{4}")

#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    last = f" [A-Z0-9]{{{rest}}}" if rest else ""
    return (f"(?:{countries.replace(' ', '|')})\\d\\d"
            f"(?:[A-Z0-9]{{{length - 4}}}|(?: [A-Z0-9]{{4}}){{{groups}}}{last})")


IBAN = f"(?:{'|'.join(_iban_pattern(*x) for x in IBAN_COUNTRIES.items())})"
_ANY = f"{_START}(?:{'|'.join((MAIL, IBAN, ADDRESS, ISO_DATE, DAY_DATE, SOCIAL, CARD, PHONE))}){_END}"

#: Country calling codes: of one digit, of two, and all others of three.
_CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Days from 1900-01-01 to 2099-12-31, as a product for the two halves of the network.
_YEARS = (17, 4297)


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"),
                              half.cast("string")), 256)


def permute_number(value: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to the product of ``sizes``, less one."""
    high, low = sizes

    def moved(half: Column, size: int, turn: Column, other: Column) -> Column:
        mix = F.conv(F.substring(_digest(key, kind, turn, other), 1, 12), 16, 10).cast("long")
        return ((half + mix) % size).cast("long")

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(F.when(even, moved(s.high, high, turn, s.low)).otherwise(s.high).alias("high"),
                        F.when(even, s.low).otherwise(moved(s.low, low, turn, s.high)).alias("low"))

    value = value.cast("long")
    halves = F.struct(F.floor(value / low).cast("long").alias("high"), (value % low).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step,
                       lambda s: s.high * low + s.low)


def permute_characters(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation among texts with the same places of digits, letters and the rest."""
    def moved(half: Column, digest: Column) -> Column:
        def shift(char: Column, i: Column, bytes_: Column) -> Column:
            by = F.conv(F.substring(bytes_, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turned = F.lit(None).cast("string")
            for first, last in ("09", "az", "AZ"):
                size = ord(last) - ord(first) + 1
                turned = F.when(char.between(first, last),
                                F.char((F.ascii(char) - ord(first) + by) % size + ord(first))
                                ).otherwise(turned)
            return F.coalesce(turned, char)
        return let(digest, lambda d: F.array_join(
            F.transform(F.split(half, ""), lambda c, i: shift(c, i, d)), ""))

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, moved(s.left, _digest(key, kind, turn, s.right))).otherwise(s.left).alias("left"),
            F.when(even, s.right).otherwise(moved(s.right, _digest(key, kind, turn, s.left))).alias("right"))

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("left"),
                      F.substring(text, middle + 1, F.length(text)).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step,
                       lambda s: F.concat(s.left, s.right))


def _signs(value: Column) -> Column:
    """The letters and digits of a value."""
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _spaced_like(value: Column, signs: Column) -> Column:
    """As many letters and digits as ``value`` has, with its separators put back between them."""
    def step(s: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9A-Za-z]"), F.struct(
            F.concat(s.text, F.substring(signs, s.used + 1, F.lit(1))).alias("text"), (s.used + 1).alias("used"))
        ).otherwise(F.struct(F.concat(s.text, char).alias("text"), s.used.alias("used")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
                       step, lambda s: s.text)


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right (the last one first) doubled."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                 c.cast("int") + 1)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _card(value: Column, key: str) -> Column:
    """The pseudonym of a valid card number, or the value if its check digit is wrong."""
    def check(body: Column) -> Column:
        return ((10 - _luhn_sum(body) % 10) % 10).cast("string")

    def replaced(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        right = F.length(digits).between(13, 19) & (check(body) == F.right(digits, F.lit(1)))
        return F.when(right, let(permute_characters(body, key, "card"),
                                 lambda b: _spaced_like(value, F.concat(b, check(b))))).otherwise(value)
    return let(_signs(value), replaced)


def _social(value: Column, key: str) -> Column:
    """The pseudonym of a valid social security number, or the value if it can't be one.

    Valid are areas 001 to 899 but 666, groups from 01 and serials from 0001.
    """
    area, group, serial = (part.cast("long") for part in (
        F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        parts = ((place + F.when(place >= 665, 2).otherwise(1), 3), (F.floor(n / 9999) % 99 + 1, 2),
                 (n % 9999 + 1, 4))
        return F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])
    return F.when(valid, let(permute_number(number, (898 * 99, 9999), key, "social"), written)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The pseudonym of a phone number in the same country."""
    code = _signs(F.regexp_extract(F.regexp_replace(value, "[^0-9+]", ""), _CALLING_CODE, 0))

    def replaced(code: Column) -> Column:
        rest = F.substring(_signs(value), F.length(code) + 1, F.length(value))
        return _spaced_like(value, F.concat(code, permute_characters(rest, key, "phone")))
    return let(code, replaced)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    return F.when(F.exists(parts, lambda p: p > 255), value).otherwise(let(
        permute_number(number, (1 << 16, 1 << 16), key, "address"),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string")
                                     for s in (24, 16, 8, 0)])))


def _iban(value: Column, key: str) -> Column:
    """The pseudonym of a valid IBAN in the same country, or the value if its check digits are wrong."""
    def remainder(account: Column, check: Column) -> Column:
        """What 97 leaves of the account, country and check digits, with letters as 10 to 35."""
        signs = F.split(F.concat(account, F.substring(value, 1, 2), check), "")
        return F.aggregate(signs, F.lit(0), lambda total, c: F.when(
            c.between("0", "9"), total * 10 + F.ascii(c) - ord("0"))
            .otherwise(total * 100 + F.ascii(c) - ord("A") + 10) % 97)

    def replaced(account: Column) -> Column:
        return F.when(remainder(account, F.substring(value, 3, 2)) == 1, let(
            permute_characters(account, key, "iban"),
            lambda a: _spaced_like(value, F.concat(F.substring(value, 1, 2), F.lpad(
                (98 - remainder(a, F.lit("00"))).cast("string"), 2, "0"), a)))).otherwise(value)
    return let(F.substring(_signs(value), F.lit(5), F.length(value)), replaced)


def _date(value: Column, key: str) -> Column:
    """The pseudonym of a date, with its order, separators and padding, or the value if it is none."""
    first, days = F.lit("1900-01-01").cast("date"), _YEARS[0] * _YEARS[1]

    def number(year: Column, month: Column, day: Column) -> Column:
        """Days since 1900, or null."""
        text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
        n = F.datediff(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"), first)
        return F.when(n.between(0, days - 1), n)

    def moved(n: Column) -> Column:
        return permute_number(n, _YEARS, key, "date").cast("int")

    def late(n: Column) -> Column:
        return F.dayofmonth(F.date_add(first, n)) > 12

    def moved_late(n: Column) -> Column:
        """A permutation of the dates after the 12th, which alone are surely month first.

        It moves on until it meets one; so many moves in a row never miss them all.
        """
        return F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved(n),
                           lambda m, _: F.when(late(m), m).otherwise(moved(m)))

    def written(n: Column, order: str) -> Column:
        padded = ~value.rlike(r"(^|\D)\d(\D|$)")
        parts = {"y": "yyyy", "m": "MM", "d": "dd"}
        marks = F.split(F.regexp_replace(value, r"\d+", "#"), "#")
        text = [F.date_format(F.date_add(first, n), parts[x]) for x in order]
        text = [F.when(padded, t).otherwise(F.regexp_replace(t, "^0", "")) for t in text]
        return F.concat(text[0], marks[1], text[1], marks[2], text[2])

    def replaced(p: Column) -> Column:
        by_day = let(number(p[2], p[1], p[0]), lambda n: F.when(
            n.isNotNull(), let(moved(n), lambda m: written(m, "dmy"))))
        by_month = let(number(p[2], p[0], p[1]), lambda n: F.when(
            n.isNotNull(), let(moved_late(n), lambda m: written(m, "mdy"))))
        by_year = let(number(p[0], p[1], p[2]), lambda n: F.when(
            n.isNotNull(), let(moved(n), lambda m: written(m, "ymd"))))
        return F.when(F.length(p[0]) == 4, by_year).otherwise(F.coalesce(by_day, by_month))
    return F.coalesce(let(F.split(value, "[-/.]"), replaced), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value in any of the formats, or the value itself if it isn't valid."""
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(permute_characters(F.substring(value, F.lit(1), at - 1), key, "mail"),
                                F.substring(value, at, F.length(value))))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^(?:{ISO_DATE}|{DAY_DATE})$"), _date(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{CARD}$"), _card(value, key))
        .otherwise(_phone(value, key)))


def pseudonymise(text: Column, key: str) -> Column:
    """The text with every valid value replaced by its pseudonym."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)),
                        lambda value: pseudonym(value, key))
    between = F.split(text, _ANY, -1)
    joined = F.array_join(F.zip_with(between, F.concat(found, F.array(F.lit(""))),
                                       lambda kept, new: F.concat(kept, new)), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)
