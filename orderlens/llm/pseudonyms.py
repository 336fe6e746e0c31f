"""Replace personal values in texts by format-preserving pseudonyms.

Mail addresses, phone, card, account and social security numbers, IP addresses
and dates are found by pattern, validated, and permuted within their format by
a keyed Feistel network: one half of the value shifts the other, in turn.  A
value therefore gets the same pseudonym in every document, different values
get different ones, and card and account numbers keep valid check digits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import let, read_documents, text_of

ROUNDS = 8
#: Key of the permutation unless the caller passes one; keep your own secret.
DEFAULT_KEY = "orderlens"
#: Calendar days repeat every 28 years, in blocks of 21 * 487 days from here on.
FIRST_DAY, BLOCK = "1901-01-01", (21, 487)


def _digest(key: str, round_: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), round_.cast("string"), half.cast("string")), 512)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def _feistel(left: Column, right: Column, shift: Callable[[Column, Column, Column], Column]) -> Column:
    """Both halves after all rounds; ``shift(half, other, round)`` has to be
    invertible for a fixed other half.  An even number of swaps puts the
    halves back in place."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")),
                       lambda s, i: F.struct(s["r"].alias("l"), shift(s["l"], s["r"], i).alias("r")))


def permute_characters(value: Column, key: str) -> Column:
    """Permute a string among those with digits, capitals, small letters and
    other characters in the same places; only the first three kinds change."""
    def turn(c: Column, by: Column) -> Column:
        out = c
        for alphabet in ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"):
            at = F.instr(F.lit(alphabet), c)
            out = F.when(at > 0, F.substring(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    def shift(half: Column, other: Column, round_: Column) -> Column:
        return let(_digest(key, round_, other), lambda d: F.array_join(F.transform(
            F.split(half, ""), lambda c, i: turn(c, _number(F.substring(d, i % 42 * 3 + 1, F.lit(3))))), ""))

    middle = F.floor(F.length(value) / 2).cast("int")
    return let(_feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), shift),
               lambda s: F.concat(s["l"], s["r"]))


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute a pair of numbers below ``sizes``; struct of l and r."""
    return _feistel(left.cast("long"), right.cast("long"), lambda half, other, i: (
        half + _number(F.substring(_digest(key, i, other), 1, 15))) % F.when(i % 2 == 1, F.lit(sizes[0])).otherwise(F.lit(sizes[1])))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_digit(c: Column) -> Column:
    return c.between("0", "9")


def _refill(template: Column, characters: Column, replaced: Callable[[Column], Column] = _is_digit) -> Column:
    """``template`` with its digits, or what else is ``replaced``, exchanged
    for ``characters``, in order.  Values are permuted without their layout and
    put back into it, so that one number has one pseudonym however written."""
    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, c: F.when(
        replaced(c), F.struct(F.concat(s["out"], F.substring(characters, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10, 0 for a valid number."""
    def weighted(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(twice - F.when(twice > 9, F.lit(9)).otherwise(F.lit(0)))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighted), F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    body = permute_characters(F.regexp_replace(_digits(value), ".$", ""), key)
    return _refill(value, let(body, checked))


def _mod97(country: Column, check: Column, account: Column) -> Column:
    """Remainder of an account number with its letters read as 10 to 35."""
    return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + c.cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _iban(value: Column, key: str) -> Column:
    country, account = F.substring(value, 1, 2), F.replace(F.substring(value, F.lit(5), F.length(value)), F.lit(" "))
    new = let(permute_characters(account, key), lambda a: F.concat(country, F.lpad(
        (98 - _mod97(country, F.lit("00"), a)).cast("string"), 2, "0"), a))
    return let(new, lambda n: _refill(value, n, lambda c: c != " "))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = let(parts, lambda p: permute_pair(p[0] * 256 + p[1], p[2] * 256 + p[3], (65536, 65536), key))
    return let(pair, lambda s: F.concat_ws(".", *(x.cast("string") for h in (s["l"], s["r"]) for x in (F.floor(h / 256), h % 256))))


def _date(layout: str) -> Callable[[Column, str], Column]:
    """Permute a date within its block of 28 years, so it stays plausible."""
    size = BLOCK[0] * BLOCK[1]

    def permuted(value: Column, key: str) -> Column:
        days = F.datediff(F.to_date(value, layout), F.lit(FIRST_DAY).cast("date"))
        return let(days, lambda n: let(permute_pair(F.floor(n % size / BLOCK[1]), n % BLOCK[1], BLOCK, key), lambda s: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (F.floor(n / size) * size + s["l"] * BLOCK[1] + s["r"]).cast("int")), layout)))
    return permuted


def _month_first(layout: str) -> Callable[[Column, str], Column]:
    """Permute month/day/year among the dates that can't be read as day/month:
    on to the next pseudonym until the day is past 12 again, as it is on three
    days of five."""
    permuted = _date(layout)
    return lambda value, key: F.aggregate(F.sequence(F.lit(1), F.lit(64)), value, lambda v, i: F.when(
        (i == 1) | (F.get(F.split(v, "/"), F.lit(1)).cast("int") <= 12), permuted(v, key)).otherwise(v))


def _is_date(layout: str) -> Callable[[Column], Column]:
    return lambda value: F.coalesce(F.try_to_date(value, layout).between(F.lit(FIRST_DAY), F.lit("2096-12-31")), F.lit(False))


#: Country codes of one and two digits; all others have three.
SHORT_COUNTRY_CODES = ("1|7|20|27|30|31|32|33|34|36|39|40|41|43|44|45|46|47|48|49|51|52|53|54|55|56|57|58|60|61|62|63|64|65|66|"
                       "81|82|84|86|90|91|92|93|94|95|98")


def _phone(value: Column, key: str) -> Column:
    """The country code stays, as does a (0) that is dialled only at home."""
    template = F.replace(value, F.lit("(0)"), F.lit("()"))

    def numbered(digits: Column) -> Column:
        country = F.when(value.startswith("+"), F.regexp_extract(digits, rf"^(?:{SHORT_COUNTRY_CODES}|\d{{3}})", 0)).otherwise(F.lit(""))
        return let(country, lambda c: F.concat(c, permute_characters(F.substring(digits, F.length(c) + 1, F.length(digits)), key)))

    return F.replace(let(let(_digits(template), numbered), lambda n: _refill(template, n)), F.lit("()"), F.lit("(0)"))


class Kind(NamedTuple):
    """Values of one kind: how they look, which are real, what replaces them."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    replace: Callable[[Column, str], Column]


def _any(value: Column) -> Column:
    return F.lit(True)


#: Digits after the country code, where (nearly) all phone numbers have as many.
PHONE_DIGITS = {8: "45|47|65|852", 9: "27|31|33|34|40|41|48|61|351|380|420|421", 10: "1|7|30|44|52|90|91"}
#: What may stand between two digits of a phone number; a value of another kind
#: or a further number that follows it is left whole.
_GAP = (r"(?: ?\(0\) ?|[ ./-](?![\w.%+-]+@|\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}|\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
        r"|\d{3}-\d\d-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}))?")
_PHONE = "|".join([
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    *(rf"\+(?:{codes})(?:{_GAP}\d){{{digits}}}" for digits, codes in PHONE_DIGITS.items()),
    r"\+\d{8,15}", rf"\+\d(?:{_GAP}\d){{7,14}}", r"\+\d{1,3}(?: \d{2,4}){2,4}"])

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Groups of four characters and a shorter rest, up to the country's length."""
    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")
    return "|".join(of_length(*x) for x in IBAN_COUNTRIES.items())


KINDS = [
    Kind("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", _any, permute_characters),
    Kind("ip", r"\d{1,3}(?:\.\d{1,3}){3}",
         lambda v: F.forall(F.split(v, r"\."), lambda x: x.cast("int") <= 255), _ip),
    Kind("date", r"\d{4}-\d{2}-\d{2}", _is_date("yyyy-MM-dd"), _date("yyyy-MM-dd")),
    Kind("date_dots", r"\d{2}\.\d{2}\.\d{4}", _is_date("dd.MM.yyyy"), _date("dd.MM.yyyy")),
    Kind("date_slashes", r"\d{2}/(?:1[3-9]|[23]\d)/\d{4}", _is_date("MM/dd/yyyy"), _month_first("MM/dd/yyyy")),
    Kind("date_slashes", r"\d{2}/\d{2}/\d{4}", _is_date("dd/MM/yyyy"), _date("dd/MM/yyyy")),
    Kind("date_dots", r"\d{1,2}\.\d{1,2}\.\d{4}", _is_date("d.M.yyyy"), _date("d.M.yyyy")),
    Kind("date_slashes", r"\d{1,2}/(?:1[3-9]|[23]\d)/\d{4}", _is_date("M/d/yyyy"), _month_first("M/d/yyyy")),
    Kind("date_slashes", r"\d{1,2}/\d{1,2}/\d{4}", _is_date("d/M/yyyy"), _date("d/M/yyyy")),
    Kind("social_security", r"\d{3}-\d{2}-\d{4}", lambda v: ~v.rlike("^(?:000|666|9)|-00-|0000$"), permute_characters),
    Kind("phone", _PHONE, _any, _phone),
    Kind("card", r"\d{13,19}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{4} \d{4} \d{4}|\d{4}[ -]\d{6}[ -]\d{5}",
         lambda v: _luhn(_digits(v)) == 0, _card),
    Kind("iban", _iban_pattern(),
         lambda v: _mod97(F.substring(v, 1, 2), F.substring(v, 3, 2), F.replace(F.substring(v, F.lit(5), F.length(v)), F.lit(" "))) == 1, _iban),
]


def _bounded(kind: Kind) -> str:
    return kind.pattern if kind.name == "email" else rf"(?<![A-Za-z0-9])(?:{kind.pattern})(?![A-Za-z0-9]|\.\d)"


def pseudonymise(docs: DataFrame, key: str = DEFAULT_KEY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text with its personal values replaced, and ``replaced``, the
    kind of each replaced value in text order.  Texts without such values stay
    as they are; a null text becomes an empty one.  Dates before 1901 and after
    2096 name no living person's day and stay."""
    pattern = "|".join(map(_bounded, KINDS))
    text = F.col("text")

    def pseudonym(value: Column) -> Column:
        new, name = value, F.lit(None).cast("string")
        for kind in reversed(KINDS):
            hit = value.rlike(f"^(?:{kind.pattern})$")
            new = F.when(hit, F.when(kind.valid(value), kind.replace(value, key)).otherwise(value)).otherwise(new)
            name = F.when(hit, F.when(kind.valid(value), F.lit(kind.name))).otherwise(name)
        return F.struct(new.alias("new"), name.alias("kind"))

    found = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text")).withColumn(
        "values", F.when(text.rlike("[0-9@]"), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pseudonym)))
    values = F.col("values")
    between = F.transform(F.split(text, pattern), lambda piece, i: F.concat(piece, F.coalesce(F.get(values, i)["new"], F.lit(""))))
    return found.select("doc_id", F.when(F.size(values) > 0, F.array_join(between, "")).otherwise(text).alias("text"),
                        F.array_compact(F.coalesce(values["kind"], F.array().cast("array<string>"))).alias("replaced"))


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    return pseudonymise(read_documents(spark, data_dir))
